"""Operators that turn a large corpus of documents into training data for language models.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, all operators handle edge cases the same way:

- Null text is treated as empty, and text is never truncated, whatever its length.
- A null or duplicate ``doc_id`` is passed through. Duplicate rows are separate documents.
- Empty input produces an empty result.
- Extra columns never cause name collisions. Reports omit them, and functions that return
  documents preserve them.
"""
