"""Temperature-based source mixing.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 keeps
the natural proportions and 0 weights all sources equally; the exponent is found by bisection.

Weights are converted to token quotas. Each source's documents are hashed into blocks, each epoch
reads the blocks in a new seeded order, and sampling stops at the quota. A source of n documents has
about sqrt(n) blocks of sqrt(n) documents, which bounds the size of each sort even for large sources.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from rainledger.errors import UsageError
from rainledger.llm.bisection import bisect_threshold
from rainledger.llm.corpus import null_safe_key, join_by_id, with_unique_ids
from rainledger.llm.grouping import stored
from rainledger.operators.joins import lookup_join
from rainledger.workspace import materialize


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    entropy_gain: float = 0.8,
    max_epochs: float = 4.0,
    budget: int | None = None,
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` tokens (default: the corpus total) using temperature-scaled weights.

    ``entropy_gain`` interpolates the target entropy of the weights between the natural mixture (0)
    and the uniform mixture (1). The per-source ``max_epochs`` limit takes precedence. A source
    never exceeds its quota, and falls short of it by less than one document.

    Returns one row per sampled occurrence of a document, with its ``source``, ``epoch`` and
    ``n_tokens``, the source's ``weight`` and ``quota``, the ``exponent``, and a ``position`` in
    (0, 1]. Sorting by ``position`` interleaves the sources evenly. Null is treated as a separate
    source, and a null or zero ``token_count`` counts as one token. Null and duplicate ids are
    handled by ``with_unique_ids``.
    """
    if not 0 <= entropy_gain <= 1:
        raise UsageError("entropy_gain must be from 0 to 1")
    doc_sizes = stored(
        with_unique_ids(docs).select(
            "doc_id",
            col(source_col).alias("source"),
            null_safe_key(source_col).alias("key"),
            greatest(token_count.cast("long"), lit(1)).alias("n_tokens"),
        )
    )
    source_stats = materialize(
        doc_sizes.groupBy("key").agg(
            F.sum("n_tokens").alias("size"), ceil(sqrt(count("*"))).alias("blocks")
        )
    )
    # Safe to collect for any number of sources: T tokens allow at most sqrt(2 T) distinct sizes.
    sizes, counts = (
        np.array(sorted(source_stats.groupBy("size").count().collect()))
        .reshape(-1, 2)
        .T
    )
    budget = int(sizes @ counts) if budget is None else budget
    exponent = choose_exponent(sizes, counts, budget, entropy_gain, max_epochs)
    weight = F.pow("size", exponent) / max(float(sizes**exponent @ counts), 1.0)
    quotas = source_stats.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("long")}
    )
    sampled = _sample_blocks(lookup_join(doc_sizes, quotas, ["key"]), seed)
    return sampled.withColumn("exponent", lit(exponent))


def resample_documents(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once per occurrence in the output of :func:`mix_sources`."""
    return join_by_id(with_unique_ids(docs), samples.select("doc_id"))


def choose_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    budget: int,
    entropy_gain: float,
    max_epochs: float,
) -> float:
    """Return the mixing exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens each."""
    if len(sizes) and not 0 <= budget <= max_epochs * (sizes @ counts):
        raise UsageError(f"{budget} tokens cannot be drawn in {max_epochs} epochs")
    if len(sizes) < 2:
        return 1.0

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log(weights(exponent))) @ counts

    # Both the entropy and the smallest source's epoch count decrease as the exponent increases.
    target_entropy = entropy(1.0) + entropy_gain * (
        math.log(counts.sum()) - entropy(1.0)
    )
    return bisect_threshold(
        lambda exponent: entropy(exponent) <= target_entropy
        and (budget * weights(exponent) / sizes).max() <= max_epochs
    )


def _sample_blocks(docs: DataFrame, seed: int) -> DataFrame:
    def running_total(value_col: str, partition_cols: list[str], id_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            xxhash64(*partition_cols, id_col, lit(seed)), id_col
        )
        return F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, 0))

    doc_blocks = docs.withColumn("block", pmod(xxhash64("doc_id", lit(seed)), "blocks"))
    epochs = sequence(lit(0), floor(col("quota") / col("size")))
    end_in_epoch = running_total("block_tokens", ["key", "epoch"], "block")
    start_offset = col("epoch") * col("size") + end_in_epoch - col("block_tokens")
    block_offsets = (
        doc_blocks.groupBy("key", "block", "size", "quota")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("epoch", explode(epochs))
        .withColumn("start", start_offset)
        .filter(col("start") < col("quota"))
        .select("key", "block", "epoch", "start")
    )
    doc_offsets = doc_blocks.withColumn(
        "end", running_total("n_tokens", ["key", "block"], "doc_id")
    )
    cumulative_tokens = col("start") + col("end")
    position = (cumulative_tokens / col("quota")).alias("position")
    return (
        doc_offsets.join(block_offsets, ["key", "block"])
        .filter(cumulative_tokens <= col("quota"))
        .select("doc_id", "source", "epoch", "n_tokens", position, "weight", "quota")
    )
