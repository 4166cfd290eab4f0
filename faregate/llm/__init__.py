"""Operators that prepare a text corpus for training a language model.

Operators read only ``doc_id`` and ``text``, so other input columns cannot collide with their internal
column names. Unless documented otherwise, null text is treated as empty, invalid UTF-8 bytes are treated
as U+FFFD, text is never truncated, every input row produces one output row (including duplicates and
rows without an id), and an empty table produces an empty result.
"""
