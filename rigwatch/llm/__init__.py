"""Operators for preparing text corpora and embeddings as training data.

Each module holds one operator over plain DataFrames; ``queries`` applies them to a
folder of Parquet tables.  Nothing else in the library imports this package.
"""
