"""Exact deduplication using counting quotient filters.

Each partition counts its document fingerprints in one filter per shard of the fingerprint space,
and the filters are then merged by shard. A fingerprint with a count of one proves that its document
is unique. The remaining candidates are compared byte for byte, so a fingerprint collision costs
time but never merges different texts.
"""

from collections.abc import Iterator
from dataclasses import asdict
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    lit,
    lower,
    shiftright,
    struct,
    substring,
)

from rainledger.errors import UsageError
from rainledger.llm.batches import (
    Columns,
    to_utf8_bytes,
    map_groups,
    map_partitions,
    map_text_batches,
)
from rainledger.llm.corpus import get_document_texts, join_by_id, with_unique_ids
from rainledger.llm.grouping import stored, with_group_aggregates
from rainledger.llm.quotient_filter import QuotientFilter
from rainledger.llm.words import WHITE_SPACE
from rainledger.operators.joins import lookup_join, shuffle_partitions

# Approximate limit on the fingerprints a task holds while building or merging filters.
MAX_FILTER_ENTRIES = 2_000_000

_HEX_DIGITS = 15


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the document with the most code points in its original text, breaking ties by
    smallest id. Returns every document's ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of its text without whitespace. Null, empty and blank texts form one group.
    Null and duplicate ids are handled by ``with_unique_ids``, so a duplicate row counts once.
    """
    digests, verified = _digest_and_verify(get_document_texts(docs), fingerprint_bits)
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(verified, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` keeps, with all their columns."""
    _, verified = _digest_and_verify(get_document_texts(docs), fingerprint_bits)
    duplicate_ids = verified.filter(col("keep_id") != col("doc_id")).select("doc_id")
    return join_by_id(with_unique_ids(docs), duplicate_ids, "left_anti")


def _digest_and_verify(texts: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """Return the digests of all documents and the verified groups of duplicate candidates."""
    if not 1 <= bits <= 4 * _HEX_DIGITS:
        raise UsageError(f"fingerprint_bits must be from 1 to {4 * _HEX_DIGITS}")
    digests = stored(
        map_text_batches(texts, _compute_digests, "doc_id long, digest binary")
    )
    prefix = conv(substring(F.hex("digest"), 1, _HEX_DIGITS), 16, 10).cast("long")
    fingerprints = digests.select(
        "doc_id", shiftright(prefix, 4 * _HEX_DIGITS - bits).alias("print")
    )
    duplicate_fingerprints = stored(
        _find_duplicate_fingerprints(fingerprints.select("print"), bits)
    )
    candidates = lookup_join(
        fingerprints, duplicate_fingerprints, ["print"], "left_semi"
    )
    return digests, _verify_candidates(join_by_id(texts, candidates))


def _remove_whitespace(texts: pa.Array) -> list[bytes]:
    return [data.translate(None, WHITE_SPACE) for data in to_utf8_bytes(texts)]


def _compute_digests(batch: pa.RecordBatch) -> Columns:
    digests = [sha256(data).digest() for data in _remove_whitespace(batch["text"])]
    return {"doc_id": batch["doc_id"], "digest": digests}


def _find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return the fingerprints that occur more than once.

    A heavily duplicated text takes only one slot per partition, so it does not skew its shard.
    """
    shards = max(
        shuffle_partitions(fingerprints.sparkSession),
        fingerprints.count() // MAX_FILTER_ENTRIES + 1,
    )
    schema = f"shard long, filter {QuotientFilter.SQL_TYPE}"
    filters = map_partitions(
        fingerprints, partial(_build_filters, bits, shards), schema
    )
    return map_groups(filters, ["shard"], _merge_filters, "print long")


def _build_filters(
    bits: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for fingerprints in _chunk_fingerprints(batches):
        fingerprints = fingerprints[np.argsort(fingerprints % shards)]
        shard_ids, offsets = np.unique(fingerprints % shards, return_index=True)
        filters = (
            QuotientFilter.of(shard, bits)
            for shard in np.split(fingerprints, offsets[1:])
        )
        yield {
            "shard": shard_ids,
            "filter": [asdict(shard_filter) for shard_filter in filters],
        }


def _chunk_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints in chunks, flushing at ``MAX_FILTER_ENTRIES``."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch["print"].to_numpy())
        buffered_rows += len(batch)
        if buffered_rows >= MAX_FILTER_ENTRIES:
            yield np.concatenate(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield np.concatenate(buffer)


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Columns:
    merged = QuotientFilter.merge(
        QuotientFilter(**fields)
        for batch in batches
        for fields in batch["filter"].to_pylist()
    )
    fingerprints, counts = merged.entries()
    return {"print": fingerprints[counts > 1]}


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by normalised bytes; the fingerprint key only speeds up comparisons."""

    def normalise_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "print": batch["print"],
            "characters": pc.utf8_length(batch["text"]),
            "bytes": _remove_whitespace(batch["text"]),
        }

    schema = "doc_id long, print long, characters long, bytes binary"
    grouped = with_group_aggregates(
        stored(map_text_batches(candidates, normalise_batch, schema)),
        ["print", "bytes"],
        spread="doc_id",
        best=(F.min, struct(-col("characters"), "doc_id")),
        group_size=(F.sum, lit(1)),
    )
    return grouped.select("doc_id", col("best.doc_id").alias("keep_id"), "group_size")
