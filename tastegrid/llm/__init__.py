"""Text corpus preparation for language-model training: filtering, deduplication, redaction, search and mixing.

The text operators take a DataFrame with `doc_id` and `text` and return the same rows with result columns added.
They share these conventions:

- Other columns pass through. An input column with the same name as a result column is overwritten.
- A null `doc_id` is treated as a regular id. Rows with the same `doc_id` and `text` get the same result.
- Texts are never truncated. An empty input produces an empty result with the usual schema.

`queries` applies each operator to the tables in a data directory. Nothing else in the library imports this package.
"""
