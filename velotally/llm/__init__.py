"""Operators that prepare a text corpus for training a language model.

Filtering: ``quality``, ``url_filters``, ``language_id``, ``decontamination``, ``secret_scan``.
Deduplication: ``jaccard`` at document level, ``repeated_passages`` at passage level.
Tokenization: ``bpe``, ``token_counts``, ``token_store``.

A documents table has the columns ``doc_id`` and ``text``. These rules apply to every operator
unless its docstring says otherwise:

- There is one output row per input row, including duplicate rows and null or duplicate ids.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual output schema.
- ``keep`` lists the input columns to pass through. On a name collision, the output column
  replaces the passthrough column. All other input columns are ignored.
"""
