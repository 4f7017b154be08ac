"""Operators that turn a text corpus into training data for language models.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they follow these rules:

- Each input row produces one output row: duplicates are preserved, and empty input produces an
  empty DataFrame with the usual output schema.
- Null text is treated as an empty string. Text is never truncated.
- Other columns pass through unchanged, including nulls. An input column with the same name as an
  output column is overwritten.
"""
