"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Unless documented otherwise, each operator
reads `doc_id` and `text` and ignores all other columns, regardless of name; treats null text as
empty; returns one row per input row, preserving duplicates; and returns no rows for empty input.
"""
