"""Text corpus preprocessing for language model training: filter, deduplicate, redact, mix, tokenize and pack.

Operators take a DataFrame of *documents*: a bigint `doc_id`, a string `text` and, where documented, `lang` and
`source`. The following conventions apply to all operators; each docstring covers any additional edge cases.

- A *word* is a run of characters other than the ASCII whitespace U+0009 to U+000D and U+0020.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- IDs may be null or duplicated. Where order matters, rows are sorted by ID, nulls last, with ties broken by row hash.
- Other columns may have any name. An output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
