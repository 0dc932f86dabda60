"""Prepare text corpora for training language models.

Filtering: ``toxicity``, ``decontamination``. Deduplication: ``near_duplicates``,
``repeated_words``, ``repeated_bytes``. Tokenization: ``bpe``, ``token_counts``, ``token_files``.
Web archives: ``warc``. Vector search: ``search``. ``queries`` applies them to stored tables.

Operators take *documents*: any DataFrame with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise:

- Null text is treated as empty, a null ``doc_id`` sorts last, and text is never truncated.
- Every row is a document and gets a result, including duplicate ids and duplicate rows.
- Other columns are passed through, unless overwritten by a result column with the same name.
- Empty input produces an empty result with the usual schema.
"""
