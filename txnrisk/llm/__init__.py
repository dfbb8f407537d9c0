"""Operators that turn raw text documents into training data for language models.

Each operator takes a DataFrame of documents (``doc_id``, ``text`` and any
other columns) and works on whole texts.  :mod:`txnrisk.llm.jobs` applies them
with production settings to a folder of tables.
"""
