"""Operators that prepare a text corpus for training language models.

They take documents as a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns are ignored,
regardless of name, and functions that filter or rewrite documents pass them through unchanged.
Empty input produces an empty result, and texts are never truncated.
"""
