"""Preparation of text corpora for language models: filters, de-duplication, mixing, tokens.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables ``documents``, ``pages``, ``embeddings`` and ``labels`` of a folder.
"""
