"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame; none
of them needs the sales lake's tables.  ``queries`` applies them to a folder of
corpus tables.
"""
