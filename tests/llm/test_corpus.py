"""Tests for unique document IDs, sampling, and group aggregates on skewed keys."""

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

import rainledger.llm
from rainledger.cli import build_parser
from rainledger.llm import jobs
from rainledger.llm.corpus import (
    DERIVED_ID_BASE,
    bounded_sample,
    get_document_texts,
    with_unique_ids,
)
from rainledger.llm.grouping import (
    find_duplicate_keys,
    with_first_values,
    with_group_aggregates,
    with_prefix_sum,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS


def skewed_df(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 4000)
    return spark.range(6000).select(col("id").alias("doc_id"), key.alias("key"))


def test_distinct_rows_get_unique_ids_and_preserve_text(odd_docs):
    rows = with_unique_ids(odd_docs).collect()
    distinct_inputs = {row[:2] for row in EDGE_CASE_ROWS}
    assert len({row.doc_id for row in rows}) == len(rows) == len(distinct_inputs)
    assert sorted(row.doc_id for row in rows if row.doc_id < DERIVED_ID_BASE) == list(
        range(1, 9)
    )
    assert_same_rows(
        [(row.text,) for row in rows], [(text,) for _, text in distinct_inputs]
    )
    assert list(rows[0].asDict()) == odd_docs.columns
    texts = get_document_texts(odd_docs.repartition(5)).collect()
    assert_same_rows(texts, [(row.doc_id, row.text or "") for row in rows])


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 9000, 1, n), "id", 50).collect() for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 50


def test_group_aggregates_match_window_without_partition_skew(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    df = skewed_df(spark)
    window = Window.partitionBy("key")
    result = with_group_aggregates(
        df, ["key"], "doc_id", low=(F.min, "doc_id"), n=(F.sum, lit(1))
    )
    expected = df.select(
        "key", "doc_id", F.min("doc_id").over(window), count("*").over(window)
    )
    assert_same_rows(result.collect(), expected.collect())
    assert (
        max(size for _, size in result.groupBy(spark_partition_id()).count().collect())
        < 1500
    )


def test_find_duplicate_keys_handles_hot_and_regular_keys(spark):
    df = skewed_df(spark)
    window = Window.partitionBy("key")
    windowed_df = df.select(
        "key", "doc_id", F.min("doc_id").over(window), count("*").over(window)
    )
    expected = [row[:3] for row in windowed_df.collect() if row[3] > 1]
    assert_same_rows(find_duplicate_keys(df, "key").collect(), expected)


def test_jobs_are_registered_as_cli_commands():
    args = build_parser(rainledger.llm, [jobs]).parse_args(["source-mixture", "data"])
    assert (args.plan, args.max_epochs) == (jobs.source_mixture, 4.0)


def test_prefix_sum_accumulates_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = skewed_df(spark).withColumn("size", col("doc_id") % 7)
    exclusive_sum = F.sum("size").over(Window.orderBy("key", "doc_id")) - col("size")
    result = with_prefix_sum(df, ["key", "doc_id"], "size", "start")
    assert sorted(result.collect()) == sorted(
        df.withColumn("start", exclusive_sum).collect()
    )


def test_with_first_values_handles_hot_and_regular_keys(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, -1, id % 700) AS key", "id % 7 AS a", "id"
    )
    first_values_by_key = {
        key: values for key, *values in sorted(df.collect(), reverse=True)
    }
    expected = [(*row, *first_values_by_key[row.key]) for row in df.collect()]
    assert_same_rows(with_first_values(df, "key", ["a", "id"]).collect(), expected)


def count_join_output_rows(plan):
    """Sum ``numOutputRows`` over all join nodes in an executed plan."""
    children = plan.children()
    node_row_count = (
        plan.metrics().apply("numOutputRows").value()
        if "Join" in plan.nodeName()
        else 0
    )
    return node_row_count + sum(
        count_join_output_rows(children.apply(i)) for i in range(children.size())
    )


def test_hot_key_rows_are_joined_once_without_partition_skew(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id < 19000, -1, id) AS key", "IF(id = 777, NULL, id % 7) AS a", "id"
    )
    result = with_first_values(df, "key", ["a", "id"]).withColumn(
        "task", spark_partition_id()
    )
    actual = result.collect()
    expected = [
        (*row, *((None, 777) if row.key < 0 else row[1:])) for row in df.collect()
    ]
    assert Counter(row[:-1] for row in actual) == Counter(expected)
    assert count_join_output_rows(
        result._jdf.queryExecution().executedPlan()
    ) < 1.05 * len(actual)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4
