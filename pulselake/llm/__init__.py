"""Corpus preparation for language-model training: filtering, deduplication, tokenization, packing and search.

All operators take a DataFrame of documents with `doc_id` and `text` columns and share these conventions:

- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Texts are always loaded in full,
  so task memory scales with the longest text rather than the row count.
- Empty input produces empty output.
- Other columns pass through regardless of name. An output column overwrites an input column of the same name.
- Data that a job reads twice is materialized under `spark.checkpoint.dir`, so it survives executor loss.
"""
