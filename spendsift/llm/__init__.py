"""Operators that prepare a text corpus for language-model training.

Row-wise operators return column expressions, leaving other columns unchanged. Operators that
compare rows take a DataFrame, read only the columns they specify, and return a new DataFrame.
Nothing else in the library depends on this package.
"""
