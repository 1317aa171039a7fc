"""Text preprocessing for language model training: filtering, deduplication, decontamination and packing.

Every operator takes a DataFrame of documents with at least ``doc_id`` (an integer) and ``text``. All
operators handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- An empty input produces an empty result with the usual schema.
- Extra columns are passed through unchanged, but are replaced if they share a name with an output column.
- Per-document operators (quality, toxicity, licenses) evaluate every row, regardless of its ID.
- Cross-document operators identify documents by ``doc_id``. Rows with the same ID count as one
  document (see ``corpus.deduplicate_by_id``). Rows with a null ID are kept but excluded from comparisons.

Word positions are zero-based, and a span's ``end`` is exclusive.
"""
