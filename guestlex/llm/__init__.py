"""Text corpus preparation for language model training.

Operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name.
Unless documented otherwise, rows with a null ``doc_id`` are dropped, null text is treated as
empty, duplicate rows produce duplicate results, texts are never truncated, and empty input
produces empty output.
"""
