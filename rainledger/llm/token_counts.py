"""Token counts per field or section, computed by tokenizing each document once.

Tokenizing sections separately gives wrong counts, because tokens merge across section boundaries.
Instead, the whole document is tokenized and the tokens' character spans are joined to the section
spans. Both sides of this interval join come from the same row, so it runs as a sorted merge within
the task and needs no shuffle.
"""

import re
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from rainledger.errors import UsageError
from rainledger.llm.batches import Columns, map_text_batches, lengths_to_offsets
from rainledger.llm.corpus import text_or_empty
from rainledger.llm.tokenization import ByteEncoder

# How to attribute a token that crosses a boundary: to the section containing its first character,
# to the one containing its last character, or to each in proportion to its share of the characters.
CROSSING_RULES = ("first", "last", "proportional")

# Matches a sentence terminator and its trailing whitespace.
SENTENCE_END = r"[.!?]\s+|\n\s*"

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_RESULT_SCHEMA = (
    "doc_id long, n_tokens long, crossing_tokens long, unassigned_tokens double, "
    "sections array<struct<name: string, start: long, end: long, tokens: double>>"
)

Spans = tuple[np.ndarray, np.ndarray]


def count_tokens(
    docs: DataFrame,
    sections: Column | str = SENTENCE_END,
    rule: str = "last",
    vocabulary: str | None = None,
) -> DataFrame:
    """Count each row's tokens and attribute them to its sections.

    ``sections`` is either a regex matching the end of a section, or a column holding an array of
    (name, start, end) in code points, end exclusive. Spans may be nested or leave gaps. They are
    clipped to the text, and a span with a null bound is empty. ``rule`` is one of
    ``CROSSING_RULES``; the default assigns a token with a leading space to its word's section.

    Returns ``n_tokens``, the ``sections`` with their ``tokens``, the number of ``crossing_tokens``,
    and the ``unassigned_tokens`` outside all sections. If sections do not overlap, section tokens
    and unassigned tokens sum to ``n_tokens``. Null and empty texts have no tokens. Null and
    duplicate ids are passed through, with one output row per input row.
    """
    if rule not in CROSSING_RULES:
        raise UsageError(f"rule must be one of {CROSSING_RULES}, not {rule!r}")
    encoder = docs.sparkSession.sparkContext.broadcast(ByteEncoder(vocabulary))
    delimiter = re.compile(sections) if isinstance(sections, str) else None
    section_cols = (
        [] if delimiter else [sections.cast(_SECTIONS_TYPE).alias("sections")]
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        spans = _split_sections(texts, delimiter) if delimiter else batch["sections"]
        return {
            "doc_id": batch["doc_id"],
            **_attribute_tokens(encoder.value, texts, spans, rule),
        }

    return map_text_batches(
        docs.select("doc_id", text_or_empty(), *section_cols),
        count_batch,
        _RESULT_SCHEMA,
    )


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "last",
    vocabulary: str | None = None,
) -> DataFrame:
    """Run :func:`count_tokens` on the concatenated ``fields``, treating null fields as empty."""
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    starts = accumulate(
        (length(value) + len(separator) for value in values), initial=lit(0)
    )
    spans = [
        struct(lit(field), start, start + length(value))
        for field, value, start in zip(fields, values, starts)
    ]
    docs = records.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*spans).alias("fields"),
    )
    return count_tokens(docs, col("fields"), rule, vocabulary)


def _split_sections(texts: list[str], delimiter: re.Pattern) -> pa.ListArray:
    """Split each text after every ``delimiter`` match into unnamed sections that cover it."""
    bounds = [
        sorted({0, len(text), *(m.end() for m in delimiter.finditer(text))})
        for text in texts
    ]
    starts = pa.array(
        [offset for doc_bounds in bounds for offset in doc_bounds[:-1]], pa.int64()
    )
    ends = pa.array(
        [offset for doc_bounds in bounds for offset in doc_bounds[1:]], pa.int64()
    )
    return _to_struct_list_array(
        lengths_to_offsets([len(doc_bounds) - 1 for doc_bounds in bounds]),
        name=pa.nulls(len(starts), pa.string()),
        start=starts,
        end=ends,
    )


def _attribute_tokens(
    encoder: ByteEncoder, texts: list[str], sections: pa.Array, rule: str
) -> Columns:
    """Attribute tokens to sections, using batch-wide offsets so one merge covers all texts."""
    lengths = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(lengths)
    encoded = [encoder.spans(text) for text in texts]
    n_tokens = np.array([len(starts) for starts, _ in encoded])
    tokens = tuple(
        np.concatenate(side) + offsets[:-1].repeat(n_tokens) for side in zip(*encoded)
    )

    n_sections = sections.value_lengths().fill_null(0).to_numpy()
    doc_idx = np.arange(len(texts)).repeat(n_sections)
    names, starts, ends = sections.flatten().flatten()
    starts = np.clip(starts.fill_null(lengths.max()).to_numpy(), 0, lengths[doc_idx])
    ends = np.clip(ends.fill_null(0).to_numpy(), starts, lengths[doc_idx])

    # The text between adjacent boundaries belongs to one document and one set of sections.
    bounds = np.union1d(
        offsets, np.concatenate([offsets[doc_idx] + starts, offsets[doc_idx] + ends])
    )
    start_idx, end_idx = (
        np.searchsorted(bounds, offsets[doc_idx] + side) for side in (starts, ends)
    )
    cum_tokens = _count_tokens_before(tokens, bounds, rule)
    n_starts, n_ends = (
        np.bincount(side, minlength=len(bounds)) for side in (start_idx, end_idx)
    )
    unassigned = np.diff(cum_tokens) * (np.cumsum(n_starts - n_ends)[:-1] == 0)
    cum_unassigned = np.concatenate([[0], np.cumsum(unassigned)])
    return {
        "n_tokens": n_tokens,
        "crossing_tokens": np.diff(
            np.searchsorted(
                _crossing_token_indices(tokens, bounds), lengths_to_offsets(n_tokens)
            )
        ),
        "unassigned_tokens": np.diff(
            cum_unassigned[np.searchsorted(bounds, offsets)]
        ).round(6),
        "sections": _to_struct_list_array(
            lengths_to_offsets(n_sections),
            name=names,
            start=starts,
            end=ends,
            tokens=(cum_tokens[end_idx] - cum_tokens[start_idx]).round(6),
        ),
    }


def _find_boundary_crossings(
    tokens: Spans, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join boundaries to the tokens that cross them, returning the indices of both."""
    starts, ends = tokens
    first_token = np.searchsorted(ends, bounds, side="right")
    counts = np.searchsorted(starts, bounds) - first_token
    bound_idx = np.arange(len(bounds)).repeat(counts)
    return (
        bound_idx,
        first_token[bound_idx]
        + np.arange(len(bound_idx))
        - lengths_to_offsets(counts)[bound_idx],
    )


def _crossing_token_indices(tokens: Spans, bounds: np.ndarray) -> np.ndarray:
    return np.unique(_find_boundary_crossings(tokens, bounds)[1])


def _count_tokens_before(tokens: Spans, bounds: np.ndarray, rule: str) -> np.ndarray:
    """Return the cumulative token count at each boundary, applying ``rule`` to crossing tokens."""
    starts, ends = tokens
    bound_idx, token_idx = _find_boundary_crossings(tokens, bounds)
    fraction = (bounds[bound_idx] - starts[token_idx]) / (
        ends[token_idx] - starts[token_idx]
    )
    weights = {
        "first": np.ceil(fraction),
        "last": np.floor(fraction),
        "proportional": fraction,
    }[rule]
    n_complete = np.searchsorted(ends, bounds, side="right").astype(float)
    return n_complete + np.bincount(bound_idx, weights, len(bounds))


def _to_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
