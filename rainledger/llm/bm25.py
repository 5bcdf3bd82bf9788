"""BM25 corpus statistics, bags of words and an in-memory inverted index."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from rainledger.llm.batches import (
    Columns,
    to_utf8_bytes,
    map_groups,
    map_partitions,
    lengths_to_offsets,
    slice_text_batches,
)
from rainledger.llm.words import Words, hash_words, count_values
from rainledger.session import clone_session
from rainledger.workspace import make_unique_shared_path

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1 = 1.2
B = 0.75

# Document frequencies are stored per term hash bucket, so their size is fixed for any corpus.
TERM_BUCKETS = 1 << 20

# A term is common in a set of documents if it occurs in more than this fraction of them.
LONG_POSTINGS_FRACTION = 0.1

# Minimum score for a neighbour: roughly that of one term that occurs in 90% of documents.
MIN_SCORE = 0.1

# Searches read each bag-of-words file as one partition and clean up shuffle files on completion.
_FILES_PER_CORE = 4
_SEARCH_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_TERM_BITS = 31
_NUM_STRIPES = 64
_STRIPE_SCHEMA = "stripe int, counts binary"
_BAG_SCHEMA = "doc_id long, words long, main_term long, terms binary, uses binary"


@dataclass(frozen=True)
class CorpusStatistics:
    documents: int
    words: int
    idf: np.ndarray


def profile_corpus(texts: DataFrame) -> tuple[CorpusStatistics, DataFrame]:
    """Compute corpus statistics and bags of words in one pass over ``get_texts_with_counts``.

    Each task builds one count vector, and the vectors are summed in stripes. Each bag of words is
    a row with the ``doc_id``, word count (``words``), ``terms`` and term frequencies (``uses``).
    Decode the last two with :func:`unpack_arrays`.
    """
    schema = f"stripe struct<{_STRIPE_SCHEMA}>, bag struct<{_BAG_SCHEMA}>"
    profile_df = _materialize_for_search(
        map_partitions(texts, _profile_partition, schema)
    )
    partial_counts, bags = (
        profile_df.dropna(subset=col_name).select(f"{col_name}.*")
        for col_name in profile_df.columns
    )
    stripes = sorted(
        map_groups(partial_counts, ["stripe"], _sum_stripes, _STRIPE_SCHEMA).collect()
    )
    counts = np.frombuffer(b"".join(data for _, data in stripes), np.int64)
    num_docs, num_words = counts[TERM_BUCKETS:].tolist() or (0, 0)
    # Hash collisions within a document can overcount a bucket, so cap at the document count.
    idf = _idf(np.minimum(counts[:TERM_BUCKETS], num_docs), num_docs)
    return CorpusStatistics(num_docs, num_words, idf.astype(np.float32)), bags


def compute_term_weights(
    terms: np.ndarray,
    term_freqs: np.ndarray,
    doc_lengths: np.ndarray,
    statistics: CorpusStatistics,
) -> np.ndarray:
    """Compute each term's BM25 weight from its IDF, term frequency and document length."""
    length_norm = K1 * (
        1 - B + B * (doc_lengths * statistics.documents / max(statistics.words, 1))
    )
    return (
        statistics.idf[terms % TERM_BUCKETS]
        * term_freqs
        * (K1 + 1)
        / (term_freqs + length_norm)
    )


def unpack_arrays(
    packed: pa.Array, dtype: np.dtype | str = "<i4"
) -> tuple[np.ndarray, np.ndarray]:
    """Decode non-null binary values into a flat zero-copy array and per-row element counts."""
    packed = packed.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(packed) + 1, 8 * packed.offset
    )
    values = np.frombuffer(
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], dtype
    )
    return values, np.diff(offsets) // values.itemsize


def build_postings(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return arrays of terms, document indices and term frequencies, sorted by term and document.

    A term is the 31-bit hash of a lowercased word with surrounding punctuation stripped.
    """
    normalized = pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    terms = (hash_words(to_utf8_bytes(normalized)) >> np.uint64(64 - _TERM_BITS)).view(
        np.int64
    )
    doc_indices = np.arange(len(words.lengths)).repeat(words.lengths)
    pairs, term_freqs = count_values((terms << 32)[words.codes] | doc_indices)
    return pairs >> 32, pairs & 0xFFFFFFFF, term_freqs


class Bm25Index:
    """An in-memory inverted index of all terms in a set of documents, identified by position."""

    def __init__(self, words: Words, statistics: CorpusStatistics):
        terms, self._holders, term_freqs = build_postings(words)
        self._size = len(words.lengths)
        self._weights = compute_term_weights(
            terms, term_freqs, words.lengths[self._holders], statistics
        )

        is_list_start = np.diff(terms, prepend=-1) != 0
        list_ids = np.cumsum(is_list_start) - 1
        self._list_starts = np.append(np.flatnonzero(is_list_start), len(terms))
        list_sizes = np.diff(self._list_starts)

        # Long posting lists are faster to sum as dense rows with one entry per document.
        is_long = list_sizes > max(LONG_POSTINGS_FRACTION * self._size, 1)
        dense_postings = np.flatnonzero(is_long[list_ids])
        self._rows = np.zeros((np.count_nonzero(is_long), self._size), np.float32)
        row_indices = np.cumsum(is_long) - 1
        self._rows[
            row_indices[list_ids[dense_postings]], self._holders[dense_postings]
        ] = self._weights[dense_postings]

        # A term that occurs in only one document cannot match any other, so queries skip it.
        sparse_postings = np.flatnonzero((~is_long & (list_sizes > 1))[list_ids])
        doc_list_pairs = np.sort(
            self._holders[sparse_postings] << 32 | list_ids[sparse_postings]
        )
        self._own_lists = doc_list_pairs & 0xFFFFFFFF
        self._own_starts = np.searchsorted(
            doc_list_pairs, np.arange(self._size + 1) << 32
        )

    def scores(self, query_index: int) -> np.ndarray:
        """Score every other document against all terms of the document at ``query_index``."""
        list_ids = self._own_lists[
            self._own_starts[query_index] : self._own_starts[query_index + 1]
        ]
        list_ends = self._list_starts[list_ids + 1]
        list_sizes = list_ends - self._list_starts[list_ids]
        postings = (list_ends - list_sizes.cumsum()).repeat(list_sizes)
        postings += np.arange(len(postings))
        rare_term_scores = np.bincount(
            self._holders[postings], self._weights[postings], self._size
        )
        return rare_term_scores + self._rows[self._rows[:, query_index] > 0].sum(axis=0)


def _idf(doc_freqs: np.ndarray | float, num_docs: int) -> np.ndarray:
    return np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))


def _materialize_for_search(profile_df: DataFrame) -> DataFrame:
    """Materialize the rows as evenly sized files to avoid straggler tasks during searches.

    Within a file, bags of words are sorted by most frequent term, a proxy for language, and then
    by descending length. This lets a search prune many documents at once.
    """
    spark = profile_df.sparkSession
    path = make_unique_shared_path(profile_df.sparkSession, "corpus")
    num_files = _FILES_PER_CORE * spark.sparkContext.defaultParallelism
    repartitioned_df = profile_df.repartition(num_files, "bag.doc_id", "stripe.stripe")
    repartitioned_df.sortWithinPartitions(
        "bag.main_term", desc("bag.words")
    ).write.parquet(path)
    return (
        clone_session(spark, _SEARCH_SETTINGS)
        .read.schema(profile_df.schema)
        .parquet(path)
    )


def _pack_arrays(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = map(
        pa.py_buffer,
        (lengths_to_offsets(4 * sizes).astype(np.int32), values.astype("<i4")),
    )
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, *buffers])


def _profile_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the partition's bags of words, then its count vector split into stripes.

    The vector holds the document frequency of each term bucket, then the document and word totals.
    """
    counts = np.zeros(TERM_BUCKETS + 2, np.int64)
    for batch in slice_text_batches(batches):
        words = Words.of(batch["text"])
        terms, doc_indices, term_freqs = build_postings(words)
        np.add.at(counts, terms % TERM_BUCKETS, 1)
        counts[TERM_BUCKETS:] += len(batch), len(words.codes)
        bags = _build_bags_of_words(
            batch["doc_id"], words.lengths, terms, doc_indices, term_freqs
        )
        yield {"stripe": [None] * len(batch), "bag": bags}
    if counts[TERM_BUCKETS]:
        stripes = [stripe.tobytes() for stripe in np.array_split(counts, _NUM_STRIPES)]
        yield {"stripe": list(enumerate(stripes)), "bag": [None] * _NUM_STRIPES}


def _build_bags_of_words(
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    terms: np.ndarray,
    doc_indices: np.ndarray,
    term_freqs: np.ndarray,
) -> pa.StructArray:
    doc_order = np.sort(doc_indices << 32 | np.arange(len(doc_indices))) & 0xFFFFFFFF
    terms_per_doc = np.bincount(doc_indices, minlength=len(doc_ids))
    top_terms = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(top_terms, doc_indices, term_freqs << 32 | terms)
    fields = {
        "doc_id": doc_ids.cast(pa.int64()),
        "words": pa.array(doc_lengths),
        "main_term": pa.array(top_terms & 0xFFFFFFFF),
        "terms": _pack_arrays(terms[doc_order], terms_per_doc),
        "uses": _pack_arrays(term_freqs[doc_order], terms_per_doc),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Columns:
    total = 0
    for batch in batches:
        total += sum(
            np.frombuffer(data, np.int64) for data in to_utf8_bytes(batch["counts"])
        )
    return {"stripe": batch["stripe"][:1], "counts": [total.tobytes()]}
