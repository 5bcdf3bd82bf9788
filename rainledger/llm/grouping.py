"""Group aggregates for skewed data, where a single key may account for a third of all rows."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    first,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rainledger.functions import ColumnOrName
from rainledger.operators.joins import shuffle_partitions
from rainledger.session import create_small_df
from rainledger.workspace import make_unique_shared_path

# Maximum number of hot keys to broadcast, and the minimum row count for a key to qualify.
MAX_HOT_KEYS = 100_000
MIN_HOT_KEY_ROWS = 100

# Fraction of rows sampled to detect hot keys when exact counts are not needed.
_HOT_KEY_SAMPLE_FRACTION = 0.02

# Salts hash to arbitrary tasks, so several per task are needed to distribute a key evenly.
_SALTS_PER_TASK = 16


def hot_key_threshold(total_rows: int) -> int:
    """Return the row count above which a key is hot. At most ``MAX_HOT_KEYS`` keys exceed it."""
    return max(total_rows // MAX_HOT_KEYS, MIN_HOT_KEY_ROWS)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the directory shared by all executors, and read it back.

    Like a checkpoint, it survives executor loss, but it also supports column pruning and has a
    known size.
    """
    path = make_unique_shared_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread: str,
    **aggregations: tuple[Callable[[ColumnOrName], Column], ColumnOrName],
) -> DataFrame:
    """Add per-group min, max or sum columns, each specified as ``name=(F.min, column)``.

    Equivalent to a window over the non-null ``keys``, without shuffling a whole group to one task.
    Rows are salted by ``spread``, and only one partial aggregate per salt is merged.
    """
    salt = pmod(xxhash64(spread), lit(shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_salt", salt).repartition(*keys, "_salt")
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        )
    )
    window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return salted.join(group_aggs, [*keys, "_salt"]).drop("_salt")


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col``. The ``order_by`` columns must have no ties.

    Rows are range-partitioned and each range is summed independently; only one total per range is
    collected to the driver.
    """
    partitioned = stored(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(sorted(partitioned.groupBy("_range").sum(value_col).collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0))
    offsets_df = broadcast(
        create_small_df(df.sparkSession, offsets, "_range int, _start long")
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col("_start") + F.sum(value_col).over(window) - col(value_col)
    return partitioned.join(offsets_df, "_range").select(
        *df.columns, prefix_sum.alias(output_col)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate ``key``, adding the key's minimum ``doc_id`` as ``first_id``.

    Hot keys are identified from the counts and broadcast, so the join does not shuffle their rows.
    """
    counts = df.groupBy(key).agg(
        count("*").alias("_rows"), F.min("doc_id").alias("first_id")
    )
    duplicate_keys = stored(counts.filter(col("_rows") > 1))
    total_rows = duplicate_keys.agg(F.sum("_rows")).first()[0] or 0
    is_hot = col("_rows") > hot_key_threshold(total_rows)
    hot_keys = broadcast(duplicate_keys.filter(is_hot))
    non_hot_rows = df.join(hot_keys, key, "left_anti").join(
        duplicate_keys.filter(~is_hot), key
    )
    return df.join(hot_keys, key).unionByName(non_hot_rows).drop("_rows")


def with_first_values(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add each ``order_by`` column from the first row per non-null ``key``, as ``first_<name>``.

    Each row is looked up once and shuffled once, regardless of group size. Hot keys are detected by
    sampling, which affects only the execution path: their first rows are broadcast, and their
    other rows are salted across all tasks.
    """
    sort_key = struct(*order_by)
    sampled = df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
    counts = sampled.groupBy(key).agg(
        count("*").alias("_rows"), F.min(sort_key).alias("_bound")
    )
    frequent = counts.filter(col("_rows") > _HOT_KEY_SAMPLE_FRACTION * MIN_HOT_KEY_ROWS)
    hot_keys = stored(
        frequent.orderBy(desc("_rows")).limit(MAX_HOT_KEYS).select(key, "_bound")
    )
    # Only rows up to a key's first sampled row can be its first: about 50 for any group size.
    candidates = df.join(broadcast(hot_keys), key).filter(sort_key <= col("_bound"))
    first_rows = candidates.groupBy(key).agg(F.min(sort_key).alias("_first"))

    hot_first = col("_first")
    num_salts = _SALTS_PER_TASK * shuffle_partitions(df.sparkSession)
    salt = when(hot_first.isNotNull(), pmod(xxhash64(*order_by), lit(num_salts)))
    window = (
        Window.partitionBy(key, salt)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_values = {
        f"first_{name}": when(hot_first.isNull(), first(name).over(window)).otherwise(
            hot_first[name]
        )
        for name in order_by
    }
    return (
        df.join(broadcast(first_rows), key, "left")
        .withColumns(first_values)
        .drop("_first")
    )
