"""Top-N selection, deduplication and global ranking without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from rainledger.functions import ColumnOrName, as_column
from rainledger.operators.joins import lookup_join
from rainledger.workspace import materialize

# Number of low bits monotonically_increasing_id() uses for the row index within a partition.
_INDEX_BITS = 33


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``. Each task retains only its local top ``k``."""
    return df.orderBy(*order_by).limit(k)


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the rows with the lowest ``key``; the other columns break ties deterministically."""
    other_cols = [name for name in df.columns if name != key]
    return top_k(df, [asc_nulls_last(name) for name in (key, *other_cols)], num_rows)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the highest version. Partially aggregates before the shuffle."""
    payload = struct(*(name for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        max_by(payload, struct(*version_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def arg_max(key: ColumnOrName, value: ColumnOrName, latest: bool = False) -> Column:
    """Return an aggregate expression for the numeric key with the maximum value.

    Ties resolve to the smallest key, or to the largest if ``latest`` is set.
    """
    key, value = as_column(key), as_column(value)
    return max_by(key, when(value.isNotNull(), struct(value, key if latest else -key)))


def arg_min(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Return an aggregate expression for the key with the minimum value.

    Ties resolve to the smallest key.
    """
    value = as_column(value)
    return min_by(key, when(value.isNotNull(), struct(value, key)))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based global row number. ``order_by`` must define a total ordering.

    Rows are range-partitioned, then sorted and numbered within each partition; only partition
    sizes are collected. Checkpointing fixes the sampled range boundaries, so the sizes remain
    valid on retry.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = shiftright("_id", _INDEX_BITS).cast("int")
    row_index = col("_id") % (1 << _INDEX_BITS)

    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = get(array(*map(lit, offsets)), partition_id)
    return indexed_df.withColumn(output_col, offset + row_index).drop("_id")


def with_descending_rank(
    df: DataFrame, value_col: str, within: str, tiebreak: str, output_col: str = "rank"
) -> DataFrame:
    """Add a rank: 1 plus the number of rows in the group with a greater, non-null ``value_col``.

    Equivalent to SQL's ``rank()``, for groups too large for one task. ``tiebreak`` must be unique
    within a group; it only allows many tied rows to be spread across range partitions.
    """
    numbered_df = with_global_row_number(
        df, [within, desc(value_col), tiebreak], "_place"
    )
    group_starts_df = numbered_df.groupBy(within).agg(
        F.min("_place").alias("_group_start")
    )
    tie_starts_df = numbered_df.groupBy(within, value_col).agg(
        F.min("_place").alias("_tie_start")
    )
    joined_df = lookup_join(
        lookup_join(numbered_df, group_starts_df, [within]),
        tie_starts_df,
        [within, value_col],
    )
    return joined_df.select(
        *df.columns, (col("_tie_start") - col("_group_start") + 1).alias(output_col)
    )
