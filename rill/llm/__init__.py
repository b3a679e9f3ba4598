"""Operators that prepare text corpora and embeddings for training language models.

Every operator takes and returns DataFrames; :mod:`rill.llm.reports` applies
each of them to the stored tables.
"""
