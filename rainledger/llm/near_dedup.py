"""Near-duplicate detection with MinHash LSH, without materializing every pair in a bucket.

Documents with identical shingle sets are deduplicated first. The rest are hashed into LSH buckets,
and buckets with the same minimum document id (the leader) form a *candidate cluster*. Every
candidate pair belongs to at least one cluster. Clusters are split into blocks of bounded size, and
each task compares a pair of blocks (a *tile*), first by signature and then by exact Jaccard
similarity. It skips pairs that are already connected and emits edges only for merged components.

1. Each document is assigned to up to two random tiles of one cluster. This connects most
   near-duplicates in linear time, however many there are.
2. In clusters that still span several components, each document outside the largest component is
   compared with all others. Every candidate pair is thus compared or connected, so none is missed.

The second pass would be quadratic for many distinct pages built from one template. These are pruned
beforehand, using an exact count to show that they have too many unique shingles to match anything.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from rainledger.llm.batches import (
    Columns,
    to_utf8_bytes,
    concat_group_batches,
    to_list_array,
    map_groups,
    map_text_batches,
)
from rainledger.llm.corpus import get_document_texts, join_by_id, with_unique_ids
from rainledger.llm.grouping import find_duplicate_keys, stored, with_group_aggregates
from rainledger.llm.minhash import MinHasher
from rainledger.llm.star_components import find_connected_components
from rainledger.operators.joins import lookup_join
from rainledger.workspace import materialize

# Approximate block capacity in documents and in shingles; whichever is reached first applies.
BLOCK_DOCUMENTS = 64
BLOCK_SHINGLES = 1_000_000
# Pruning is worth its cost when a cluster has more blocks than this outside its largest component.
CROWDED_BLOCKS = 8

_SKETCHES = "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
_SETS = "doc_id long, signature binary, shingles array<long>"
_TILE = ("leader", "low_block", "high_block")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    num_hashes: int = 256,
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Two documents are similar if the Jaccard similarity of their word shingle sets is at least
    ``threshold``. Returns each document's ``n_shingles``, its ``component_id`` (the minimum id in
    the component), and ``kept``, which is true for the document with that id. Null, empty and blank
    texts have no shingles and remain singletons. Null and duplicate ids are handled by
    ``with_unique_ids``.
    """
    hasher = MinHasher(shingle_words, threshold, num_hashes)
    texts = get_document_texts(docs)
    sketches = stored(
        map_text_batches(texts, partial(_compute_sketches, hasher), _SKETCHES)
    )
    non_empty = sketches.filter(col("n_shingles") > 0)
    equal_sets = find_duplicate_keys(
        non_empty.select("doc_id", "set_digest"), "set_digest"
    )
    exact_duplicates = stored(
        equal_sets.filter(col("first_id") < col("doc_id")).drop("set_digest")
    )

    clusters = stored(
        _build_candidate_clusters(
            non_empty.join(exact_duplicates, "doc_id", "left_anti")
        )
    )
    candidates = join_by_id(texts, clusters.select("doc_id"), "left_semi")
    shingle_sets = stored(
        map_text_batches(candidates, partial(_compute_shingle_sets, hasher), _SETS)
    )
    first_pass = find_connected_components(
        _compare_blocks(hasher, _assign_random_blocks(clusters), shingle_sets)
    )
    members = materialize(_relabel(clusters, first_pass))
    second_pass = find_connected_components(
        _compare_blocks(
            hasher,
            _assign_remaining_blocks(hasher, members, shingle_sets),
            shingle_sets,
        )
    )

    labelled = sketches.select("doc_id", "n_shingles", col("doc_id").alias("label"))
    labelled = _relabel(
        labelled,
        _compose_mappings(
            exact_duplicates.toDF("node", "root"),
            _compose_mappings(first_pass, second_pass),
        ),
    )
    is_canonical = col("label") == col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        col("label").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    num_hashes: int = 256,
) -> DataFrame:
    """Return the documents that :func:`find_near_duplicates` keeps, with all their columns."""
    components = find_near_duplicates(docs, shingle_words, threshold, num_hashes)
    duplicate_ids = components.filter(~col("kept")).select("doc_id")
    return join_by_id(with_unique_ids(docs), duplicate_ids, "left_anti")


def _compute_sketches(hasher: MinHasher, batch: pa.RecordBatch) -> Columns:
    shingle_sets = [hasher.shingles(data) for data in to_utf8_bytes(batch["text"])]
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "set_digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        "buckets": to_list_array(
            [hasher.buckets(hasher.signature(shingles)) for shingles in shingle_sets]
        ),
    }


def _compute_shingle_sets(hasher: MinHasher, batch: pa.RecordBatch) -> Columns:
    """Compute shingle sets and their signatures, truncated to one byte per hash.

    Truncation is safe because collisions only send more pairs to the exact check.
    """
    shingle_sets = [hasher.shingles(data) for data in to_utf8_bytes(batch["text"])]
    signatures = [
        hasher.signature(shingles).astype(np.uint8).tobytes()
        for shingles in shingle_sets
    ]
    return {
        "doc_id": batch["doc_id"],
        "signature": signatures,
        "shingles": to_list_array(shingle_sets),
    }


def _build_candidate_clusters(sketches: DataFrame) -> DataFrame:
    """Return cluster members with their ``load`` (block capacity used) and initial ``label``."""
    doc_buckets = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    load = greatest(col("n_shingles"), lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    members = find_duplicate_keys(doc_buckets, "bucket").select(
        col("first_id").alias("leader"), "doc_id", load.alias("load")
    )
    return members.distinct().withColumn("label", col("doc_id"))


def _relabel(labelled: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each ``label`` that matches a ``node`` in ``mapping`` with its ``root``."""
    joined = lookup_join(
        labelled, mapping.toDF("label", "new_label"), ["label"], "left"
    )
    return joined.withColumn("label", coalesce("new_label", "label")).select(
        labelled.columns
    )


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two node-to-root mappings. Nodes remapped by ``first`` must not be in ``second``."""
    return stored(second.union(_relabel(first.toDF("node", "label"), second)))


def _block_count(load: Column) -> Column:
    return ceil(load / BLOCK_SHINGLES)


def _hash_bucket(seed: int, num_buckets: Column) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), num_buckets)


def _assign_random_blocks(clusters: DataFrame) -> DataFrame:
    primary_clusters = clusters.groupBy("doc_id", "label", "load").agg(
        F.min("leader").alias("leader")
    )
    with_cluster_load = with_group_aggregates(
        primary_clusters, ["leader"], "doc_id", circle_load=(F.sum, "load")
    )
    num_blocks = _block_count(col("circle_load"))
    random_block = explode(
        array_distinct(array(_hash_bucket(0, num_blocks), _hash_bucket(1, num_blocks)))
    )
    assignments = with_cluster_load.filter(col("circle_load") > col("load")).withColumn(
        "block", random_block
    )
    return assignments.withColumns(
        {"low_block": col("block"), "high_block": col("block")}
    )


def _assign_remaining_blocks(
    hasher: MinHasher, members: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Pair each block outside a cluster's largest component with every block in the cluster."""
    layouts = _plan_block_layouts(members)
    large_clusters = layouts.filter(col("outer_blocks") > CROWDED_BLOCKS).select(
        "leader"
    )
    if not large_clusters.isEmpty():
        pruned_members = _prune_candidates(
            hasher, lookup_join(members, large_clusters, ["leader"]), shingle_sets
        )
        other_members = lookup_join(members, large_clusters, ["leader"], "left_anti")
        members = materialize(other_members.unionByName(pruned_members))
        layouts = _plan_block_layouts(members)

    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    in_core = col("label") == col("core_label")
    block = when(in_core, outer_blocks + _hash_bucket(2, core_blocks)).otherwise(
        _hash_bucket(2, outer_blocks)
    )
    partner_blocks = sequence(
        lit(0), when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1
    )
    assignments = lookup_join(members, layouts, ["leader"]).withColumn("block", block)
    return assignments.withColumn("partner", explode(partner_blocks)).withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": greatest("block", "partner"),
        }
    )


def _plan_block_layouts(members: DataFrame) -> DataFrame:
    """Return each cluster's largest (core) component and the block counts inside and outside it.

    Clusters with a single component are omitted.
    """
    component_loads = members.groupBy("leader", "label").agg(
        F.sum("load").alias("load")
    )
    layouts = component_loads.groupBy("leader").agg(
        max_by("label", struct("load", "label")).alias("core_label"),
        _block_count(F.max("load")).alias("core_blocks"),
        _block_count(F.sum("load") - F.max("load")).alias("outer_blocks"),
    )
    return materialize(layouts.filter(col("outer_blocks") > 0))


def _prune_candidates(
    hasher: MinHasher, members: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    """Keep members that share enough shingles across all other components to possibly match."""
    docs = members.select("doc_id", "label").distinct().join(shingle_sets, "doc_id")
    shingles = docs.select("doc_id", "label", explode("shingles").alias("shingle"))
    with_label_range = with_group_aggregates(
        shingles,
        ["shingle"],
        "doc_id",
        least=(F.min, "label"),
        greatest=(F.max, "label"),
    )
    shared_count = count_if(col("least") < col("greatest"))
    meets_threshold = (
        shared_count * hasher.threshold.denominator
        >= count("*") * hasher.threshold.numerator
    )
    candidates = (
        with_label_range.groupBy("doc_id")
        .agg(meets_threshold.alias("enough"))
        .filter("enough")
    )
    return members.join(candidates, "doc_id", "left_semi")


def _compare_blocks(
    hasher: MinHasher, assignments: DataFrame, shingle_sets: DataFrame
) -> DataFrame:
    tile_rows = join_by_id(
        shingle_sets, assignments.select(*_TILE, "block", "doc_id", "label")
    )
    return map_groups(
        tile_rows, _TILE, partial(_compare_tile, hasher), "a long, b long"
    )


def _compare_tile(hasher: MinHasher, batches: Iterator[pa.RecordBatch]) -> Columns:
    """Return edges from each component in the tile to the minimum label it is merged with."""
    tile = concat_group_batches(batches)
    signatures = np.frombuffer(b"".join(to_utf8_bytes(tile["signature"])), np.uint8)
    signatures = signatures.reshape(len(tile), -1)
    shingle_sets = tile["shingles"].to_numpy(zero_copy_only=False)
    blocks = tile["block"].to_numpy()
    initial_labels = tile["label"].to_numpy()
    is_single_block = tile["low_block"][0] == tile["high_block"][0]

    labels = initial_labels.copy()
    for i in range(1, len(tile)):
        pair_mask = is_single_block | (blocks[:i] != blocks[i])
        candidates = np.flatnonzero(pair_mask & (labels[:i] != labels[i]))
        for j in candidates[
            hasher.may_be_similar(signatures[i], signatures[candidates])
        ]:
            low, high = sorted((labels[i], labels[j]))
            if low != high and hasher.is_similar(shingle_sets[i], shingle_sets[j]):
                labels[labels == high] = low
    return {
        "a": initial_labels[labels != initial_labels],
        "b": labels[labels != initial_labels],
    }
