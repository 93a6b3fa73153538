"""Text preparation for language-model training: extract, filter, deduplicate, mix, pack and store.

Operators take a DataFrame of documents with a ``doc_id`` (long) and a ``text`` (string) column.
Unless documented otherwise, they all follow these rules:

- Null text is treated as empty, and texts are never truncated.
- A null ``doc_id`` is passed through like any other value.
- Duplicate rows are counted once per occurrence.
- Empty input produces an empty result with the usual schema.
- Other columns are ignored or passed through. An output column replaces an input column of the
  same name.
"""
