"""Operators that turn a document collection into training data for language models.

Every module holds one operator that takes and returns DataFrames;
:mod:`sessionweave.llm.jobs` applies them to a folder of Parquet tables.
"""
