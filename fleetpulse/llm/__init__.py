"""Preparing text corpora and embeddings for training language models.

Each module holds one operator: it takes DataFrames and column names, and returns a
DataFrame. ``queries`` applies them to the ``documents`` and ``embeddings`` tables.
"""
