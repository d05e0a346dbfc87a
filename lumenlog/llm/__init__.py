"""Operators that prepare text corpora for training language models.

Every operator is a function over DataFrames.  They stand alone: nothing else
in the library imports this package.
"""
