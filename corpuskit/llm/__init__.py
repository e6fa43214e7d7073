"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames; :mod:`corpuskit.llm.jobs` applies them to a folder
of tables. Nothing outside this package imports it.
"""
