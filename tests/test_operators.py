"""Tests for joins, ranking and connected components against simple reference implementations."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from rainledger.operators import joins, ranking
from rainledger.operators.components import connected_components
from rainledger.session import create_small_df
from tests.comparing import assert_same_rows, physical_plan


@pytest.fixture
def facts(spark):
    """Build a skewed fact table: 1/3 identical rows, 1/6 null keys, the rest over many keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 1000)
    return spark.range(6000, numPartitions=8).select(
        key.alias("key"), (key * 2).alias("value")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(500).select(col("id").alias("key"), F.hex("id").alias("name"))


@pytest.mark.parametrize("how", joins.FACT_PRESERVING_JOINS)
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted_df = joins.salted_join(facts, lookup, ["key"], how)
    assert_same_rows(salted_df.collect(), facts.join(lookup, "key", how).collect())


def test_salted_join_matches_int_and_long_keys(facts, lookup):
    int_lookup_df = lookup.withColumn("key", col("key").cast("int"))
    salted_df = joins.salted_join(facts, int_lookup_df, ["key"], "inner")
    assert salted_df.count() == facts.join(int_lookup_df, "key").count()


def test_salted_join_distributes_duplicate_rows_across_partitions(
    configure, facts, lookup
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = joins.lookup_join(facts, lookup, ["key"], "left")
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 6000 / 3


@pytest.mark.parametrize(
    "limit, is_broadcast", [("1m", True), ("1kb", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_within_threshold(
    configure, facts, lookup, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    assert (
        "Broadcast" in physical_plan(joins.lookup_join(facts, lookup, ["key"]))
    ) == is_broadcast


def test_rejects_join_types_that_would_duplicate_lookup_rows(facts, lookup):
    with pytest.raises(ValueError):
        joins.lookup_join(facts, lookup, ["key"], "full")


@pytest.fixture
def scores(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(2)
    rows = [(i % 3, f"d{i}", rng.choice([0, 0, rng.randrange(90)])) for i in range(900)]
    return rows, create_small_df(spark, rows, "year int, name string, score int")


def test_global_row_numbers_are_consecutive_across_partitions(scores):
    rows, df = scores
    numbered_df = ranking.with_global_row_number(df, [desc("score"), "name"])
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df.collect(), [(*row, i) for i, row in enumerate(sorted_rows, start=1)]
    )


def test_ties_share_a_rank_across_partitions(scores):
    rows, df = scores
    ranked_df = ranking.with_descending_rank(
        df, "score", within="year", tiebreak="name"
    )
    expected = [
        (y, n, s, 1 + sum(row[0] == y and row[2] > s for row in rows))
        for y, n, s in rows
    ]
    assert_same_rows(ranked_df.collect(), expected)


def test_arg_max_and_arg_min_ignore_nulls_and_break_ties(spark):
    df = create_small_df(
        spark, [(1, None), (2, 5), (3, 5), (4, 1), (5, 1)], "k int, v int"
    )
    result_df = df.agg(
        ranking.arg_max("k", "v"),
        ranking.arg_max("k", "v", True),
        ranking.arg_min("k", "v"),
    )
    assert tuple(result_df.first()) == (2, 3, 4)


def test_preview_is_deterministic_and_sorts_nulls_last(spark):
    df = create_small_df(
        spark, [(None, "a"), (2, "z"), (1, "y"), (1, "x")], "k int, v string"
    )
    assert [tuple(row) for row in ranking.preview(df, "k", 3).collect()] == [
        (1, "x"),
        (1, "y"),
        (2, "z"),
    ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    groups = [range(300), range(1000, 1200), range(-2, 0)]
    edges = (
        [(i, i + 1) for i in range(299)]
        + [(i, 1000) for i in groups[1]]
        + [(-1, -2), (-2, -1)]
    )
    components = {}
    for node, label in connected_components(
        create_small_df(spark, edges, "a long, b long")
    ).collect():
        components.setdefault(label, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(map(list, groups))
    assert all(label in nodes for label, nodes in components.items())
