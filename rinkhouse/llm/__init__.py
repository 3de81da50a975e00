"""Text corpus preparation for LLM training: cleaning, deduplication, scanning, packing and archiving.

The operators take a DataFrame with an integer `doc_id` and a string `text`, and handle edge cases consistently:

- Null text is treated as empty. Texts are always read in full; task memory grows only with the longest text.
- Rows with a null `doc_id` are dropped because they can't be identified in the output.
- Rows are deduplicated by `doc_id`, keeping the one whose text sorts last.
- Other columns are never read, regardless of name, and the `drop_` functions pass them through unchanged.
- Empty input produces empty output.

Nothing else in the library depends on this package.
"""
