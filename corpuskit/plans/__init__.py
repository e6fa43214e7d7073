"""Jobs that read a folder of tables and return a result, with reference SQL where it can state it."""
