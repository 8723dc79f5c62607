"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function on DataFrames with its own
parameters, and a ``..._query(spark, folder)`` function that applies it to the
whole table of a folder of Parquet tables.
"""
