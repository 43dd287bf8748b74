"""Operators that prepare text and embeddings as training data for language models.

Each module holds one operator on DataFrames and the query that applies it to a
folder of Parquet tables.  Nothing outside this package imports it.
"""
