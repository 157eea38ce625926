"""Operators that turn a web crawl into training data for language models.

Each operator takes and returns DataFrames; ``queries`` applies them to the tables in a data
directory. Operators read only the columns they specify, so other columns can have any name. Nothing
else in the library depends on this package.
"""
