"""Byte-level extension of duplicate chunks against their first occurrence.

Each pass shuffles only the texts with unfinished matches and compares the context on both sides of
each match. If the full context matches, another pass continues with a larger context.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    least,
    lit,
    octet_length,
    substring,
    when,
)

from rainledger.llm.batches import SLICE_BYTES, Columns, map_partitions
from rainledger.llm.corpus import join_by_id
from rainledger.llm.grouping import stored

# The bytes from `start` to `end` first occur in document `first_id`, offset by `shift` bytes.
# `way` is the extension direction: -1 for left, 1 for right and 0 for both.
_PROBE_COLUMNS = ("first_id", "shift", "start", "end", "way")
_MATCHES_SCHEMA = (
    "doc_id long, matches array<struct<first_id: long, shift: int, start: int, end: int, "
    "low: int, high: int, resume: array<struct<at: int, way: int>>>>"
)
_MATCHES_PER_BATCH = 10_000


def extended_matches(
    texts: DataFrame, duplicates: DataFrame, min_bytes: int
) -> DataFrame:
    """Merge contiguous duplicates of one source and add the extended bounds ``low`` and ``high``.

    ``duplicates`` has columns ``doc_id``, ``start``, ``end``, ``first_id`` and ``shift``. A long
    span may be returned as several overlapping matches, each at least ``min_bytes`` long.
    """
    match_keys = ["doc_id", "first_id", "shift"]
    window = Window.partitionBy(match_keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    probes = (
        duplicates.withColumn("is_apart", col("start") > previous_max_end)
        .withColumn("run", count_if("is_apart").over(window))
        .groupBy(*match_keys, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            lit(0).alias("way"),
        )
    )
    encoded = texts.select("doc_id", col("text").cast("binary").alias("data"))
    matched_texts = stored(_filter_matched_texts(encoded, duplicates))
    results, reach = [], max(min_bytes, 1)
    while not results or not probes.isEmpty():
        active_texts = (
            _filter_matched_texts(matched_texts, probes) if results else matched_texts
        )
        contexts = _extract_match_contexts(active_texts, probes, reach)
        matches = map_partitions(
            contexts, partial(_extend_match_batches, reach), _MATCHES_SCHEMA
        )
        results.append(stored(matches.select("doc_id", inline("matches"))))
        pending = results[-1].select(*match_keys, inline("resume")).distinct()
        probes = pending.withColumns({"start": col("at"), "end": col("at")})
        reach = 2 * reach
    return reduce(DataFrame.union, results).drop("resume")


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans into sorted, disjoint intervals."""
    merged = []
    for start, end in sorted(spans):
        if merged and merged[-1][1] >= start:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _filter_matched_texts(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the texts that contain either occurrence of a match."""
    ids = matches.select(explode(array("doc_id", "first_id")).alias("doc_id"))
    return join_by_id(texts, ids.distinct(), "semi")


def _extract_match_contexts(
    texts: DataFrame, probes: DataFrame, reach: int
) -> DataFrame:
    """Return the bytes around both occurrences of each match, sorted by document and match.

    Contexts are extracted right after the join, so no sort holds a full text per occurrence.
    """
    is_first = col("is_first")
    occurrences = (
        probes.select(
            "doc_id", *_PROBE_COLUMNS, explode(lit([False, True])).alias("is_first")
        )
        .withColumn(
            "other_id", when(is_first, col("doc_id")).otherwise(col("first_id"))
        )
        .withColumn("doc_id", when(is_first, col("first_id")).otherwise(col("doc_id")))
        .drop("first_id")
    )
    start, end = (
        col(name) + is_first.cast("int") * col("shift") for name in ("start", "end")
    )
    left_length = least(start, lit(reach))
    return (
        texts.hint("merge")
        .join(occurrences, "doc_id")
        .filter((start >= 0) & (end <= octet_length("data")))
        .select(
            when(is_first, col("other_id")).otherwise(col("doc_id")).alias("doc_id"),
            when(is_first, col("doc_id")).otherwise(col("other_id")).alias("first_id"),
            *_PROBE_COLUMNS[1:],
            substring("data", start - left_length + 1, left_length).alias("before"),
            substring("data", end + 1, reach).alias("after"),
        )
        .repartition("doc_id")
        .sortWithinPartitions("doc_id", *_PROBE_COLUMNS)
    )


def _extend_match_batches(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    slice_rows = max(SLICE_BYTES // (2 * reach), 1)
    slices = (
        batch.slice(i, slice_rows)
        for batch in batches
        for i in range(0, len(batch), slice_rows)
    )
    rows = (
        row for batch_slice in slices for row in zip(*batch_slice.to_pydict().values())
    )
    doc_ids, matches, match_count = [], [], 0
    for doc_id, doc_rows in groupby(rows, itemgetter(0)):
        doc_ids.append(doc_id)
        matches.append(_extend_document_matches((row[1:] for row in doc_rows), reach))
        match_count += len(matches[-1])
        if match_count >= _MATCHES_PER_BATCH:
            yield {"doc_id": doc_ids, "matches": matches}
            doc_ids, matches, match_count = [], [], 0
    yield {"doc_id": doc_ids, "matches": matches}


def _extend_document_matches(contexts: Iterable[tuple], reach: int) -> list[tuple]:
    """Extend one document's matches, adding resume offsets for those that may extend further."""
    extended = []
    for row, next_row in pairwise(contexts):
        if row[:-2] == next_row[:-2]:
            left = _common_prefix_length(row[-2][::-1], next_row[-2][::-1])
            right = _common_prefix_length(row[-1], next_row[-1])
            extended.append((*row[:-2], row[2] - left, row[3] + right))

    # Resume past known duplicate spans to keep the work linear when a line repeats many times.
    known_spans = merge_spans(
        (low, high) for *_, low, high in extended if high - low >= reach
    )
    matches = []
    for first_id, shift, start, end, direction, low, high in extended:
        resume_points = []
        span_index = bisect_right(known_spans, low, key=lambda span: span[0]) - 1
        if start - low == reach and direction <= 0 and known_spans[span_index][0] > 0:
            resume_points.append((known_spans[span_index][0], -1))
        if high - end == reach and direction >= 0:
            resume_points.append((known_spans[span_index][1], 1))
        matches.append((first_id, shift, start, end, low, high, resume_points))
    return matches


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8
