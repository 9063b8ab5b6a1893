"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and, at its end, the query that applies it to whole input
tables. Nothing else in the library imports this package.
"""
