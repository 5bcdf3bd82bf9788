"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, packing.

A corpus is a DataFrame with a bigint ``doc_id`` and a string ``text``. All operators handle edge
cases consistently: null text is treated as empty, texts are never truncated, empty input produces
empty output, and extra columns are never read by accident, regardless of their names.

Row-level operators return one row per input row and leave its id unchanged.
Cross-document operators first resolve null and duplicate ids, as described in
:func:`rainledger.llm.corpus.with_unique_ids`.
"""
