"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames of documents or pages and, at
its end, the job that applies it to the stored tables.
"""
