"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. Functions that take (spark, base) read the
tables of a folder, `documents` above all, and run an operator over the whole table.
"""
