"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame of documents with a bigint ``doc_id``, a string ``text`` and any other columns.
Unless documented otherwise, all operators follow these conventions:

- All input rows and columns are preserved, and output columns are appended. An input column with the same
  name as an output column is overwritten; no other column names are reserved.
- Null text is treated as an empty string. Text is never truncated.
- Documents are ordered by ``doc_id``, nulls last, with ties broken by the hash of the text.
- Rows with the same ``doc_id`` and ``text`` are treated as one document and all receive the same result.
- An empty input produces an empty result with the usual output schema.
"""

from airtally.session import register_pickle_by_value

register_pickle_by_value(__name__)
