"""Substring deduplication using content-defined chunking.

Each text is split wherever its gear rolling hash is the minimum of a window of ``chunk_bytes``
consecutive hashes. A chunk boundary therefore depends only on the surrounding bytes: an insertion
changes nearby boundaries, and the rest shift with the text. Splitting at local minima, rather than
where the hash matches a mask, keeps chunks short. Where words are so short that 51 of them might
not contain a full chunk, overlapping 20-word chunks are selected by the same rule.

Chunks are compared by digest, so only digests and offsets are shuffled to find duplicates. Each
match is extended against its first occurrence before the minimum length is applied. The text
lookup is skipped when hashes of the bytes on either side already prove the match is too short.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    expr,
    inline,
    shiftright,
    struct,
)

from rainledger.errors import UsageError
from rainledger.llm.batches import (
    Columns,
    to_utf8_bytes,
    to_list_array,
    map_partitions,
    map_text_batches,
    lengths_to_offsets,
)
from rainledger.llm.corpus import get_document_texts, join_by_id
from rainledger.llm.grouping import stored, with_first_values
from rainledger.llm.match_extension import extended_matches, merge_spans
from rainledger.llm.words import ODD_MULTIPLIER, WHITE_SPACE, hash_words

# One random value per byte value. The hash has 16 bits, so it depends on only the last 16 bytes.
GEAR = hash_words([bytes([value]) for value in range(256)]).astype(np.uint16)

# Maximum distance to search inwards for a word boundary when trimming a removed passage.
_LONGEST_WORD_BYTES = 40
_GAP = re.compile(b"[%s]" % WHITE_SPACE)
_IS_GAP = bytes(value in WHITE_SPACE for value in range(256))

# A passage has 32 candidate word chunks. None is needed if it spans _AMPLE_WINDOWS byte windows.
_PASSAGE_WORDS = 51
_CHUNK_WORDS = 20
_AMPLE_WINDOWS = 4.5

# Bytes of context hashed on each side of a chunk. The two 16-bit hashes are packed into one int.
_MARGIN_BYTES = 16

_CHUNKS = "doc_id long, digest array<long>, start array<int>, size array<int>, margins array<int>"
_RUNS = "doc_id long, repeated_bytes long, runs array<array<int>>"
_RESULT = (
    "doc_id long, text string, repeated_bytes long, removed_chars long, "
    "removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, chunk_bytes: int = 64, min_run_bytes: int = 120
) -> DataFrame:
    """Deduplicate passages within and across documents, keeping the first occurrence.

    A chunk is a duplicate if it occurs in a document with a smaller id or earlier in the same one.
    Duplicates are extended byte by byte while they match their first occurrence. Extended matches
    and contiguous runs of duplicates of at least ``min_run_bytes`` are removed without splitting
    words; shorter ones are kept as common phrases. With the defaults, every passage of over 50
    words contains a chunk, and shorter ones often do. A single short word repeated many times forms
    one chunk, so it is not treated as a repeated passage and is left to the quality rules.

    Returns each document's remaining ``text``, its ``removed_spans`` and ``removed_chars`` in code
    points, and ``repeated_bytes``, the size of its repeated runs including first occurrences.
    Null and empty texts are returned as empty; null and duplicate ids follow ``with_unique_ids``.
    """
    if chunk_bytes < 8 or chunk_bytes.bit_count() != 1:
        raise UsageError("chunk_bytes must be a power of two, and at least 8")
    texts = get_document_texts(docs)
    chunk_lists = stored(
        map_text_batches(texts, partial(_chunk_batch, chunk_bytes), _CHUNKS)
    )
    duplicates = stored(_find_duplicate_chunks(chunk_lists, min_run_bytes))
    short_matches = duplicates.filter("stays_short").selectExpr(
        "*", "start AS low", "end AS high"
    )
    extended = extended_matches(
        texts, duplicates.filter("NOT stays_short"), min_run_bytes
    )
    matches = extended.unionByName(short_matches.drop("stays_short"))
    offset_cols = ("start", "end", "low", "high")
    copies = matches.selectExpr("doc_id", *offset_cols, "true AS seen")
    originals = matches.selectExpr(
        "first_id", *(f"{col} + shift" for col in offset_cols), "false"
    )
    repeats = (
        copies.union(originals.distinct())
        .groupBy("doc_id")
        .agg(
            collect_list(struct(*offset_cols, "seen")).alias("repeats"),
            expr("sum(high - low) AS size"),
        )
        .filter(F.col("size") >= min_run_bytes)
        .drop("size")
    )
    runs = map_partitions(repeats, partial(_find_repeated_runs, min_run_bytes), _RUNS)
    runs = stored(runs.filter("repeated_bytes > 0"))
    matched, unmatched = (
        join_by_id(texts, runs.select("doc_id"), how) for how in ("semi", "anti")
    )
    texts_with_runs = matched.join(runs, "doc_id").unionByName(
        unmatched, allowMissingColumns=True
    )
    return map_text_batches(texts_with_runs, _remove_runs, _RESULT)


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``h = (h << 1) + GEAR[byte]`` at every byte, in four vectorized steps."""
    hashes = GEAR.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_bounds(data: bytes, chunk_bytes: int) -> np.ndarray:
    """Return the start offset of each chunk, followed by the length of the text."""
    if len(data) <= chunk_bytes:
        return np.array([0, len(data)] if data else [0])
    hashes = gear_hashes(data)
    minima = np.zeros(len(data) + chunk_bytes - 1, np.uint16)
    minima[chunk_bytes - 1 : len(data)] = _sliding_extremum(
        np.minimum, hashes, chunk_bytes
    )
    cuts = (hashes == _sliding_extremum(np.maximum, minima, chunk_bytes))[
        :-1
    ].nonzero()[0] + 1

    # Drop cut points too close to the previous one, since very short chunks match by chance.
    bounds = np.concatenate([[0], cuts, [len(data)]])
    keep_mask = np.ones(len(bounds), bool)
    keep_mask[1:-1] = cuts - bounds[:-2] >= chunk_bytes // 6
    return bounds[keep_mask]


def _sliding_extremum(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding-window minimum or maximum. ``width`` must be a power of two."""
    for power in range(width.bit_length() - 1):
        values = ufunc(values[: -(1 << power)], values[1 << power :])
    return values


def _word_chunks(data: bytes, chunk_bytes: int) -> list[tuple[int, int]]:
    """In each window of 51 short words, select the 20-word span that ends on the minimum hash."""
    is_space = np.frombuffer(b"\1" + data.translate(_IS_GAP) + b"\1", bool)
    starts, ends = (is_space[1:] != is_space[:-1]).nonzero()[0].reshape(-1, 2).T
    passage_sizes = ends[_PASSAGE_WORDS - 1 :] - starts[: 1 - _PASSAGE_WORDS]
    is_short = passage_sizes < _AMPLE_WINDOWS * chunk_bytes
    if not is_short.any():
        return []
    width = _PASSAGE_WORDS - _CHUNK_WORDS + 1
    hashes = gear_hashes(data)[ends[_CHUNK_WORDS - 2 :] - 1].astype(np.int32)
    # Consecutive repeats of a word end on the same hash and are never selected.
    is_new = hashes[1:] != hashes[:-1]
    hashes = np.where(is_new, hashes[1:], 1 << 16)
    minima = np.full(len(hashes) + width - 1, -1, np.int32)
    minima[width - 1 : len(hashes)] = np.where(
        is_short, _sliding_extremum(np.minimum, hashes, width), -1
    )
    selected = (
        is_new & (hashes == _sliding_extremum(np.maximum, minima, width))
    ).nonzero()[0]
    return list(
        zip(starts[selected].tolist(), ends[selected + _CHUNK_WORDS - 1].tolist())
    )


def _chunk_batch(chunk_bytes: int, batch: pa.RecordBatch) -> Columns:
    texts = to_utf8_bytes(batch["text"])
    digests = []
    starts = []
    sizes = []
    for data in texts:
        bounds = chunk_bounds(data, chunk_bytes)
        spans = np.array([bounds[:-1], bounds[1:]], np.int32)
        if word_spans := _word_chunks(data, chunk_bytes):
            spans = np.hstack([spans, np.array(word_spans, np.int32).T])
        chunks = [data[start:end] for start, end in zip(*spans.tolist())]
        digests.append(hash_words(chunks).view(np.int64))
        starts.append(spans[0])
        sizes.append(spans[1] - spans[0])
    return {
        "doc_id": batch["doc_id"],
        "digest": to_list_array(digests),
        "start": to_list_array(starts),
        "size": to_list_array(sizes),
        "margins": _hash_margins(texts, starts, sizes),
    }


def _hash_margins(
    texts: np.ndarray, starts: list[np.ndarray], sizes: list[np.ndarray]
) -> pa.Array:
    """Hash the bytes before and after each chunk into the high and low 16 bits of an int."""
    data = bytes(_MARGIN_BYTES).join([b"", *texts, b""])
    counts = list(map(len, starts))
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    doc_offsets = lengths_to_offsets([_MARGIN_BYTES + len(text) for text in texts])[:-1]
    left_offsets = doc_offsets.repeat(counts) + np.concatenate(starts)
    right_offsets = left_offsets + _MARGIN_BYTES + np.concatenate(sizes)

    def hash_at(offsets: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(offsets), np.uint64)
        for step in range(0, _MARGIN_BYTES, 8):
            hashes = (hashes + uint64_view[offsets + step]) * ODD_MULTIPLIER
        return (hashes >> 48).astype(np.int32)

    margins = hash_at(left_offsets) << 16 | hash_at(right_offsets)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts).astype(np.int32), margins
    )


def _find_duplicate_chunks(chunk_lists: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicate chunk with the location of its first occurrence.

    ``stays_short`` flags matches that provably cannot be extended to ``min_bytes``.
    """
    chunks = chunk_lists.select("doc_id", inline(arrays_zip(*chunk_lists.columns[1:])))
    diff_bits = F.col("margins").bitwiseXOR(F.col("first_margins"))
    both_margins_differ = (shiftright(diff_bits, 16) != 0) & (
        diff_bits.bitwiseAND(0xFFFF) != 0
    )
    stays_short = both_margins_differ & (F.col("size") + 2 * _MARGIN_BYTES <= min_bytes)
    return (
        with_first_values(chunks, "digest", ["doc_id", "start", "margins"])
        .filter("doc_id != first_doc_id OR start != first_start")
        .select(
            "doc_id",
            "start",
            expr("start + size AS end"),
            expr("first_doc_id AS first_id"),
            expr("first_start - start AS shift"),
            stays_short.alias("stays_short"),
        )
    )


def _find_repeated_runs(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each document's total repeated bytes, and the ``runs`` that duplicate earlier text."""
    for batch in batches:
        repeated_bytes, runs = [], []
        for repeats in (matches.as_py() for matches in batch["repeats"]):
            repeated_bytes.append(
                sum(end - start for start, end in _merge_into_runs(repeats, min_bytes))
            )
            runs.append(
                _merge_into_runs(
                    [match for match in repeats if match["seen"]], min_bytes
                )
            )
        yield {
            "doc_id": batch["doc_id"],
            "repeated_bytes": repeated_bytes,
            "runs": runs,
        }


def _remove_runs(batch: pa.RecordBatch) -> Columns:
    texts, removed_spans = [], []
    for data, runs in zip(to_utf8_bytes(batch["text"]), batch["runs"].to_pylist()):
        ranges = [_trim_to_word_boundaries(data, *run) for run in runs or []]
        text, spans = _remove_byte_ranges(
            data, [(start, end) for start, end in ranges if start < end]
        )
        texts.append(text)
        removed_spans.append(spans)
    return {
        "doc_id": batch["doc_id"],
        "text": texts,
        "repeated_bytes": batch["repeated_bytes"].fill_null(0),
        "removed_chars": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed_spans": removed_spans,
    }


def _merge_into_runs(matches: list[dict], min_bytes: int) -> list[list[int]]:
    """Merge the extended matches and contiguous chunk runs that span at least ``min_bytes``."""
    spans = merge_spans((match["start"], match["end"]) for match in matches)
    spans += [(match["low"], match["high"]) for match in matches]
    return merge_spans((start, end) for start, end in spans if end - start >= min_bytes)


def _trim_to_word_boundaries(data: bytes, start: int, end: int) -> tuple[int, int]:
    """Trim a run to word boundaries, or to character boundaries for scripts without spaces."""
    if start and (space := _GAP.search(data, start - 1, start + _LONGEST_WORD_BYTES)):
        start = space.end()
    if end < len(data) and not _IS_GAP[data[end]]:
        spaces = _GAP.finditer(data, end - _LONGEST_WORD_BYTES, end)
        end = max((space.end() for space in spaces), default=end)
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _remove_byte_ranges(
    data: bytes, ranges: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text with the byte ranges removed, and those ranges as code point offsets."""
    bounds = [0, *(offset for span in ranges for offset in span), len(data)]
    segments = [data[start:end].decode() for start, end in pairwise(bounds)]
    ends = np.cumsum([len(segment) for segment in segments]).tolist()
    return "".join(segments[::2]), list(zip(ends[::2], ends[1::2]))
