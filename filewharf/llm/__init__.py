"""Operators that turn a text corpus into training data for language models.

Most take a DataFrame with ``doc_id`` (BIGINT) and ``text``. They read only the columns they require,
so extra columns may have any name, and filter operators pass them through unchanged.
``queries`` applies each operator to its input table.
"""
