"""Prepare text corpora for language-model training: extract, label, filter, deduplicate, redact, tokenize and pack.

The operators take DataFrames with a ``doc_id`` and a ``text`` column. ``queries`` applies each to a folder of tables.
"""
