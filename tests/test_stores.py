"""Tests for stored tables: idempotent reruns, partition overwrites and interrupted writes."""

import os
import shutil
from pathlib import Path

import pytest

from rainledger.analyses.corrections import get_latest_deliveries, upsert_deliveries
from rainledger.plans import upkeep, upkeep_sql, warehouse
from rainledger.plans.common_sql import with_date
from rainledger.schemas import WEATHER
from rainledger.sinks.partitioned import PartitionedTable
from rainledger.sources.tables import read_table
from rainledger.stores.archive import WeatherArchive
from rainledger.stores.history import ReadingHistory
from rainledger.stores.monthly_totals import MonthlyTotals
from tests.building import (
    make_delivery,
    make_df,
    place,
    make_reading,
    write_tables,
    read_output_lines,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_tables


def rain(location_id, date_str, precipitation_mm):
    return make_reading(location_id, date_str, precipitation_sum=precipitation_mm)


def read_rainfall_rows(archive):
    return sorted(
        map(
            tuple,
            archive.read().select("year", "location_id", "precipitation_sum").collect(),
        )
    )


@pytest.fixture
def archive(spark, tmp_path):
    archive = WeatherArchive(spark, str(tmp_path))
    rows = [
        rain(1, "1/1/2018", 1.0),
        rain(1, "1/1/2019", 2.0),
        rain(2, "1/1/2019", 3.0),
        rain(1, "?", 4.0),
    ]
    archive.load(make_df(spark, "weather_daily", rows))
    return archive


@pytest.mark.parametrize(
    "plan",
    [
        upkeep.weather_archive_by_year,
        upkeep.weather_corrections_merge,
        upkeep.summary_incremental_refresh,
        warehouse.weather_catalog_setup,
        warehouse.temperate_cities_table,
        warehouse.seasonal_evapotranspiration_table,
    ],
)
def test_rerun_into_same_directory_is_idempotent(spark, odd_dir, tmp_path, plan):
    first_run_rows = plan(spark, odd_dir, str(tmp_path)).collect()
    assert_same_rows(plan(spark, odd_dir, str(tmp_path)).collect(), first_run_rows)


def test_result_table_overwrites_stale_files_and_exports_sorted_rows(spark, tmp_path):
    readings = [
        make_reading(1, None, temp_max=25.004),
        make_reading(2, None, temp_max=25.001),
        make_reading(3, None, temp_max=9.0),
    ]
    locations = [place(1, "Alder"), place(2, "Birch, North"), place(3, "Cedar")]
    data_dir = write_tables(
        tmp_path / "data", weather_daily=readings, locations=locations
    )
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "part-stale.csv").write_text("Stale,1.0\n")
    warehouse.temperate_cities_table(spark, data_dir, str(tmp_path), "results")
    assert spark.table("results.temperate_cities").count() == 3
    assert read_output_lines(tmp_path / "table") == [
        "Cedar,9.0",
        "Alder,25.0",
        '"Birch, North",25.0',
    ]
    assert read_output_lines(tmp_path / "export") == [
        "Cedar\t9.0",
        "Alder\t25.0",
        "Birch, North\t25.0",
    ]


def test_catalog_jobs_handle_relative_changed_and_missing_paths(
    spark, empty_dir, odd_dir, tmp_path
):
    output_dir = os.path.relpath(tmp_path)
    assert warehouse.temperate_cities_table(spark, empty_dir, output_dir).count() == 0
    assert (
        warehouse.temperate_cities_table(
            spark, os.path.relpath(odd_dir), output_dir
        ).count()
        == 10
    )
    assert len(read_output_lines(tmp_path / "table")) == 10
    with pytest.raises(FileNotFoundError):
        warehouse.temperate_cities_table(spark, str(tmp_path / "nowhere"), output_dir)


def test_existing_table_keeps_its_location(spark, empty_dir, odd_dir, tmp_path):
    row_count = warehouse.weather_with_season_table(
        spark, odd_dir, str(tmp_path), "kept"
    ).count()
    warehouse.temperate_cities_table(spark, empty_dir, str(tmp_path), "kept")
    assert spark.table("kept.weather_daily").count() > row_count > 0


def test_catalog_setup_rerun_does_not_modify_files(spark, odd_dir, tmp_path):
    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    first_result = warehouse.weather_catalog_setup(
        spark, odd_dir, str(tmp_path)
    ).first()
    (tmp_path / "weather" / "added.csv").write_text("header\n5,1/1/2020\n")
    mtimes_before = get_file_mtimes()
    second_result = warehouse.weather_catalog_setup(
        spark, odd_dir, str(tmp_path)
    ).first()
    assert get_file_mtimes() == mtimes_before
    assert second_result.row_count == first_result.row_count + 1


def test_season_view_is_visible_in_new_session_and_distributes_skewed_key(
    spark, tmp_path
):
    readings = [make_reading(1, f"9/{day}/2020") for day in range(1, 32)] + [
        make_reading(2, "9/1/2020")
    ]
    data_dir = write_tables(
        tmp_path, weather_daily=readings, locations=[place(1, "Alder")]
    )
    warehouse.seasonal_evapotranspiration_table(spark, data_dir, database="seasons")
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    new_session.conf.set("spark.sql.adaptive.enabled", False)
    view_df = new_session.table("seasons.weather_with_season")
    rows = view_df.selectExpr(
        "city_name", "year", "month", "season", "spark_partition_id()"
    ).collect()
    assert [row[:4] for row in rows] == [("Alder", 2020, 9, "September-March")] * 31
    assert len({row[4] for row in rows}) > 2


def test_archive_is_independent_of_feed_order(spark, tmp_path):
    readings = [rain(1, f"1/1/{year}", 1.0) for year in (2018, 2019, 2019, 2020)]
    feeds = [
        [
            (1, 0, 1, "1/1/2019", 100.0),
            (2, 0, 1, "1/1/2020", 5.0),
            (3, 0, None, "1/1/2019", 0.25),
        ],
        [(4, 1, 1, "1/1/2020", 7.0), (5, 1, 1, "?", 0.5)],
    ]
    data_dirs = [
        write_tables(
            tmp_path / f"feed_{i}",
            weather_daily=readings,
            weather_feed=[
                make_delivery(*key, precipitation_sum=amount) for *key, amount in feed
            ],
        )
        for i, feed in enumerate(feeds)
    ]
    for order, (first_dir, second_dir) in {
        "forward": data_dirs,
        "backward": data_dirs[::-1],
    }.items():
        output_dir = tmp_path / order
        upkeep.weather_archive_corrections(spark, first_dir, str(output_dir))
        files_before = set(output_dir.glob("readings/year=*/*"))
        yearly_df = upkeep.weather_archive_corrections(
            spark, second_dir, str(output_dir)
        )
        assert_same_rows(
            yearly_df.select("year", "row_count", "total_precipitation_mm").collect(),
            [(2018, 1, 1.0), (2019, 1, 100.0), (2020, 1, 7.0), (None, 2, 0.75)],
        )
        assert files_before and files_before == set(
            output_dir.glob("readings/year=*/*")
        )


def test_history_from_overlapping_batches_matches_full_load(spark, odd_dir, tmp_path):
    feed = generate_edge_case_tables()["weather_feed"]
    history = ReadingHistory(spark, str(tmp_path))
    for batch in (feed[200:], feed[:250]):
        history.add(make_df(spark, "weather_feed", batch))
    assert_matches_sql(history.read(), upkeep_sql.READING_VERSION_HISTORY, odd_dir)
    valid_ids = {
        row[0]
        for row in run_sql(upkeep_sql.READING_VERSION_HISTORY, odd_dir).fetchall()
    }
    quarantined_ids = sorted(
        row.delivery_id for row in history.quarantine.read().collect()
    )
    assert quarantined_ids == sorted({row["delivery_id"] for row in feed} - valid_ids)

    as_of_ts = "2025-01-01 01:00:00+00:00"
    as_of_sql = f"""
    SELECT delivery_id FROM ({upkeep_sql.READING_VERSION_HISTORY})
    WHERE valid_from <= '{as_of_ts}' AND (is_current OR valid_to > '{as_of_ts}')"""
    as_of_df = upkeep.readings_as_of(spark, str(tmp_path), as_of_ts)
    assert_matches_sql(as_of_df.select("delivery_id"), as_of_sql, odd_dir)


def test_reloading_year_does_not_rewrite_other_partitions(spark, archive, tmp_path):
    files_before = set(tmp_path.glob("readings/year=2018/*"))
    rows = [rain(5, "2/2/2019", 9.0), rain(5, "2/2/2018", 9.0)]
    data_dir = write_tables(tmp_path / "data", weather_daily=rows)
    upkeep.reload_archive_year(spark, data_dir, str(tmp_path), 2019)
    assert read_rainfall_rows(archive) == [(2018, 1, 1.0), (2019, 5, 9.0)]
    assert files_before and files_before == set(tmp_path.glob("readings/year=2018/*"))
    assert archive.read([2019]).count() == archive.quarantined().count() == 1


def test_crash_after_dropping_partition_loses_no_rows(spark, archive, monkeypatch):
    feed_df = make_df(
        spark,
        "weather_feed",
        [make_delivery(1, 0, 1, "01/01/2019", precipitation_sum=7.0)],
    )

    def drop_partition_and_crash(table, staged):
        shutil.rmtree(Path(table.path) / "year=2019")
        raise KeyboardInterrupt

    archive.apply(feed_df)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_publish", drop_partition_and_crash)
        archive.settle()
    archive.apply(feed_df)
    assert read_rainfall_rows(archive) == [
        (2018, 1, 1.0),
        (2019, 1, 7.0),
        (2019, 2, 3.0),
    ]

    for location_id in (3, 4):
        next_feed_df = make_df(
            spark, "weather_feed", [make_delivery(2, 0, location_id, "1/1/2019")]
        )
        archive.apply(next_feed_df)
    assert archive.read([2019]).count() == 4


def test_feed_upsert_is_idempotent_and_quarantines_null_keys(spark, odd_dir, tmp_path):
    merged_df = upkeep.weather_corrections_merge(spark, odd_dir, str(tmp_path))
    remerged_df = upsert_deliveries(
        merged_df, get_latest_deliveries(read_table(spark, odd_dir, "weather_feed"))
    )
    assert_same_rows(
        remerged_df.select(*WEATHER.names).collect(),
        merged_df.select(*WEATHER.names).collect(),
    )
    null_key_sql = f"""
    SELECT delivery_id FROM {with_date("weather_feed")}
    WHERE location_id IS NULL OR obs_date IS NULL"""
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "quarantine")).select("delivery_id"),
        null_key_sql,
        odd_dir,
    )


def test_totals_can_be_refreshed_from_the_archive(spark, odd_dir, tmp_path):
    archive = WeatherArchive(spark, str(tmp_path / "archive"))
    archive.load(read_table(spark, odd_dir, "weather_daily"))
    totals = MonthlyTotals(spark, str(tmp_path / "totals"))
    totals.build(archive.read())
    totals.refresh(read_table(spark, odd_dir, "weather_feed"))
    assert_matches_sql(totals.read(), upkeep_sql.SUMMARY_INCREMENTAL_REFRESH, odd_dir)


def test_incremental_refresh_inserts_and_deletes_only_affected_rows(spark, tmp_path):
    measures = {"precipitation_hours": 1.0, "temp_mean": 20.0}
    weather_df = make_df(
        spark,
        "weather_daily",
        [make_reading(1, f"1/1/{year}", **measures) for year in (2018, 2019)],
    )
    totals = MonthlyTotals(spark, str(tmp_path))
    totals.build(weather_df)
    files_before = set(tmp_path.glob("totals/year=2018/*"))
    feed = [
        make_delivery(1, 0, 1, "1/1/2019"),
        make_delivery(2, 0, 1, "1/1/2020", **measures),
    ]
    totals.refresh(make_df(spark, "weather_feed", feed))
    assert_same_rows(
        totals.read().select("year", "refreshed").collect(),
        [(2018, False), (2020, True)],
    )
    assert files_before and files_before == set(tmp_path.glob("totals/year=2018/*"))
