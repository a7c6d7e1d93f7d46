"""Prepare a text corpus for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text
is treated as empty, text is always processed in full, and empty input produces empty output.
Extra columns are ignored or passed through, regardless of their names. Each operator documents
how it handles null ids, duplicate rows and ties.

Nothing else in the library depends on this package.
"""
