"""Text preprocessing for language-model training: filtering, deduplication, tokenization and archiving.

Unless documented otherwise, each operator takes a DataFrame with `doc_id` and `text` and follows these rules:

- Texts are never truncated. A null text is treated as empty, and invalid UTF-8 bytes are
  treated as U+FFFD.
- Each input row produces one output row, so duplicates are preserved. A null `doc_id` is passed through
  like any other id, and rows with the same id but different text are distinct documents.
- Empty input produces an empty DataFrame with the usual output schema.
- Other columns are never read, regardless of their names. Operators that filter or rewrite documents
  pass them through unchanged; all other operators drop them.
"""
