"""Corpus preparation for language models: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- other columns are ignored or passed through unchanged, regardless of their names;
- rows with a null id sort last, and each duplicate row gets its own result;
- empty input produces empty output.

Nothing else in the library imports this package.
"""
