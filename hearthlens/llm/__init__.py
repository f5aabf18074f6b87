"""Preparation of text and vectors for training language models.

Each module holds one operator over a DataFrame: quality, language and toxicity scores,
licence scans, exact and near deduplication, source mixing, tokenization in two forms and
exact vector search. :mod:`hearthlens.llm.jobs` runs them over a folder of stored tables.
"""
