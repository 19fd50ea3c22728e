"""Operators that prepare text, web pages and embeddings as training data for language models.

Each operator takes and returns DataFrames. ``queries`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
