"""Joins that handle skewed keys.

Most analyses aggregate to one row per key before joining and need no skew handling. Use these
operators when every fact row must be joined to its lookup row.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from rainledger.functions import ColumnOrName

FACT_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")

# Keys above this fraction of the rows are salted across all tasks. At most 200 keys can qualify;
# milder skew is left to adaptive query execution.
HOT_KEY_SHARE = 0.005

_ROW_OVERHEAD_BYTES = 24
_CELL_BYTES = 8


def lookup_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a flat lookup table with one row per key.

    If the lookup's estimated size is within the session's broadcast threshold, it is broadcast to
    avoid shuffling the facts. Otherwise, this falls back to :func:`salted_join`.
    """
    if how not in FACT_PRESERVING_JOINS:
        raise ValueError(f"how must be one of {FACT_PRESERVING_JOINS}, not {how!r}")
    threshold_bytes = broadcast_limit(facts.sparkSession)
    if threshold_bytes >= 0 and estimate_size_bytes(lookup) <= threshold_bytes:
        return facts.join(broadcast(lookup), list(join_keys), how)
    return salted_join(facts, lookup, join_keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys, including null, to spread them across tasks.

    Only lookup rows for hot keys are replicated. The salt comes from the input partition id, so it
    also distributes identical rows and is deterministic across task retries.
    """
    num_salts = shuffle_partitions(facts.sparkSession)
    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in join_keys)
    )
    is_hot_key = key_hash.isin(find_hot_keys(facts, key_hash))

    salt = when(is_hot_key, spark_partition_id() % num_salts).otherwise(0)
    salt_values = sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))
    salted_lookup = lookup.withColumn("_salt", explode(salt_values))
    return (
        facts.withColumn("_salt", salt)
        .join(salted_lookup, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def find_hot_keys(facts: DataFrame, key: ColumnOrName) -> list:
    """Return all non-null keys above ``HOT_KEY_SHARE`` of the rows. May include false positives."""
    return (
        facts.select(key)
        .toDF("key")
        .dropna()
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a flat table's in-memory size from its rows rather than its compressed files."""
    fixed_bytes = lit(_ROW_OVERHEAD_BYTES + _CELL_BYTES * len(df.columns))
    string_bytes = (
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    return df.agg(F.sum(sum(string_bytes, fixed_bytes))).first()[0] or 0


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def reindex_to_grid(
    grid: DataFrame, metrics: DataFrame, zeros: Sequence[str] = ()
) -> DataFrame:
    """Left join ``metrics`` onto ``grid``, filling nulls in the ``zeros`` columns with 0.

    The grid's columns are the join keys. The join is null-safe because null keys mark subtotals.
    """
    conditions = [
        col(f"grid.{key}").eqNullSafe(col(f"figures.{key}")) for key in grid.columns
    ]
    value_cols = [
        f"figures.{name}" for name in metrics.columns if name not in grid.columns
    ]
    joined_df = grid.alias("grid").join(metrics.alias("figures"), conditions, "left")
    return joined_df.select("grid.*", *value_cols).fillna(0, list(zeros))
