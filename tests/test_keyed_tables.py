"""Tests for merge-on-read tables: write amplification, compaction and crash recovery."""

import shutil

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, LongType, StringType

from rainledger.schemas import build_schema
from rainledger.session import create_small_df
from rainledger.sinks import keyed
from rainledger.sinks.keyed import MergeOnReadTable
from rainledger.sinks.partitioned import PartitionedTable
from rainledger.stores.monthly_totals import MonthlyTotals
from tests.building import make_delivery, make_df
from tests.comparing import assert_same_rows

SCHEMA = build_schema(
    key=LongType(), version=LongType(), value=StringType(), year=IntegerType()
)


@pytest.fixture
def table(spark, tmp_path):
    return MergeOnReadTable(
        spark, str(tmp_path / "rows"), SCHEMA, ["key"], ["version"], ["year"]
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


def get_parquet_file_sizes(directory):
    return {path: path.stat().st_size for path in directory.rglob("*.parquet")}


def test_correction_write_size_does_not_grow_with_location_count(spark, tmp_path):
    feed = [make_delivery(1, 0, 7, "1/1/2020", precipitation_hours=3.0, temp_mean=25.0)]
    bytes_written = []
    for location_count in (10, 50_000):
        weather_df = spark.range(location_count).selectExpr(
            "id AS location_id",
            "'1/1/2020' AS date_str",
            "rand(1) AS precipitation_hours",
            "rand(2) AS temp_mean",
        )
        store_dir = tmp_path / str(location_count)
        totals = MonthlyTotals(spark, str(store_dir))
        totals.build(weather_df)
        before = get_parquet_file_sizes(store_dir)
        totals.refresh(make_df(spark, "weather_feed", feed))
        assert before.items() < get_parquet_file_sizes(store_dir).items()
        bytes_written.append(
            sum(get_parquet_file_sizes(store_dir).values()) - sum(before.values())
        )
    assert bytes_written[1] <= bytes_written[0]
    assert totals.read().filter("refreshed").collect() == [
        (7, 2020, 1, 1, 3.0, 25.0, True)
    ]


def test_compaction_rewrites_only_heavily_changed_partitions(
    table, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "COMPACT_AFTER_WRITES", 2)
    table.load(
        rows(*((key, 1, "old", 2019) for key in range(100)), (100, 1, "old", 2020))
    )
    large_partition_files = get_parquet_file_sizes(tmp_path / "rows" / "year=2019")
    table.upsert(
        rows((0, 2, "new", 2019), (1, 0, "stale", 2019), (100, 3, "new", 2020))
    )
    table.upsert(rows((0, 2, "newer", 2019), (100, 2, "stale", 2020)))

    updated_df = table.read().filter("value <> 'old'").select("key", "value")
    assert_same_rows(updated_df.collect(), [(0, "newer"), (100, "new")])
    assert (
        get_parquet_file_sizes(tmp_path / "rows" / "year=2019") == large_partition_files
    )
    assert len(get_parquet_file_sizes(tmp_path / "rows_changes" / "year=2019")) == 1
    compacted_df = updated_df.sparkSession.read.parquet(
        str(tmp_path / "rows" / "year=2020")
    )
    assert compacted_df.collect() == [(100, 3, "new")]


def test_insert_new_skips_existing_keys_and_prunes_partitions(table, rows, tmp_path):
    table.insert_new(
        rows((1, 1, "first", 2020), (1, 1, "first", 2020), (2, 1, "far", 2010))
    )
    # Deliberately corrupt this partition so that the job fails if it is scanned.
    for path in get_parquet_file_sizes(tmp_path / "rows" / "year=2010"):
        path.write_text("not Parquet")
    table.insert_new(rows((1, 2, "second", 2020), (3, 1, "new", 2020)))
    assert_same_rows(
        table.read([(2020,)]).select("value").collect(), [("first",), ("new",)]
    )


def test_orphan_files_from_aborted_write_are_not_committed(table, rows, tmp_path):
    table.upsert(rows((1, 1, "old", 2020)))
    orphan_task_dir = (
        tmp_path / "rows_changes/_temporary/0/task_202001010000_0001_m_000000"
    )
    shutil.copytree(tmp_path / "rows" / "year=2020", orphan_task_dir / "year=1999")
    table.upsert(rows((1, 2, "new", 2020)))
    assert table.read().collect() == [(1, 2, "new", 2020)]


def test_recovers_from_crash_before_partition_truncation(
    spark, rows, tmp_path, monkeypatch
):
    def simulate_crash(table, period):
        raise KeyboardInterrupt

    table = PartitionedTable(spark, str(tmp_path), SCHEMA)
    table.load(rows((1, 1, "a", 2019), (2, 1, "b", 2020)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_empty", simulate_crash)
        table.update({(2019,), (2020,)}, lambda df: df.filter(col("key") == 2))
    table.recover()
    assert table.read().collect() == [(2, 1, "b", 2020)]
