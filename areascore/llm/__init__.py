"""Operators that prepare text corpora for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text
is treated as empty, text is never truncated, empty input produces empty output, and extra columns
are never read, regardless of their names. Operators that filter or rewrite documents pass extra
columns through unchanged. Each operator documents how it handles null and duplicate ids.
"""
