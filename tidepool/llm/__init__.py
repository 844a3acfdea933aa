"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and
one job of the signature ``(spark, base)`` that applies it to the tables
below ``base``.
"""
