"""Column functions: tokens, trims, dates, JSON-LD fields and the HTML page parse."""
