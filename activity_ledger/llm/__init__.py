"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (or pages, or
conversations); ``jobs`` runs them over a folder of Parquet tables.
"""
