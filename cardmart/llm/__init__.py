"""Operators that turn a table of documents into training data for language models.

All operators take a DataFrame with an integer `doc_id` and a `text` column, and handle edge cases the same way:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Rows with a null `doc_id` are dropped, since no result could reference them.
- Rows are deduplicated by `doc_id`, keeping the lexicographically greatest text.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
