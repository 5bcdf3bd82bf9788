"""Tests for streaming jobs: out-of-order micro-batches and recovery from a crash before commit."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rainledger.models.cases import FEATURES
from rainledger.plans import streams, streams_sql
from rainledger.plans.common_sql import with_date
from rainledger.sources.tables import stream_table, table_path
from rainledger.streaming.alerts import DeliveryScoring, ExtremeDayAlerts
from rainledger.streaming.corrections import DistrictMonthly, LatestReadings
from rainledger.streaming.ingest import FileIngest
from rainledger.streaming.monthly import HottestMonthWeeks, RadiationShare
from tests import fitting
from tests.building import (
    WEATHER_HEADER,
    make_arrow_table,
    make_delivery,
    make_reading,
    make_weather_line,
    write_files,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.odd_tables import generate_edge_case_tables


def append_table_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Return a runner that streams a table's shuffled edge-case rows in three batches.

    The query crashes after writing the second batch but before committing it, then restarts.
    """

    def run(plan, job_cls, table):
        tables = generate_edge_case_tables()
        data_dir = tmp_path / "data"
        output_dir = str(tmp_path / "out")
        shuffled_rows = random.Random(5).sample(tables[table], len(tables[table]))
        for name in tables.keys() - {table}:
            append_table_file(data_dir, name, tables[name])
        original_store = job_cls.store

        def store_and_crash(self, batch, batch_id):
            original_store(self, batch, batch_id)
            raise RuntimeError("stopped for the test")

        append_table_file(data_dir, table, shuffled_rows[0::3])
        plan(spark, str(data_dir), output_dir)
        append_table_file(data_dir, table, shuffled_rows[1::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(job_cls, "store", store_and_crash)
            plan(spark, str(data_dir), output_dir)
        append_table_file(data_dir, table, shuffled_rows[2::3])
        return plan(spark, str(data_dir), output_dir)

    return run


@pytest.mark.parametrize(
    "plan, job, table",
    [
        (streams.stream_weather_file_ingest, FileIngest, "weather_lines"),
        (streams.stream_latest_readings, LatestReadings, "weather_feed"),
        (streams.stream_district_monthly, DistrictMonthly, "weather_feed"),
        (streams.stream_high_radiation_share, RadiationShare, "weather_daily"),
        (streams.stream_hottest_month_weeks, HottestMonthWeeks, "weather_daily"),
    ],
)
def test_restarted_stream_matches_batch_result(
    run_with_a_crash, odd_dir, plan, job, table
):
    sql = getattr(streams_sql, plan.__name__.upper())
    assert_matches_sql(run_with_a_crash(plan, job, table), sql, odd_dir)


def test_each_extreme_day_triggers_exactly_one_alert(run_with_a_crash, odd_dir):
    alerts = run_with_a_crash(
        streams.stream_extreme_day_alerts, ExtremeDayAlerts, "weather_feed"
    )
    sql = f"""
    SELECT location_id, obs_date, coalesce(city_name, 'Location_' || location_id), delivery_id,
           precipitation_sum, wind_gusts
    FROM {with_date("weather_feed")} LEFT JOIN locations USING (location_id)
    WHERE location_id IS NOT NULL AND obs_date IS NOT NULL AND precipitation_sum > 50
      AND wind_gusts > 50 AND isfinite(precipitation_sum + wind_gusts)"""
    extreme_deliveries, alerts = set(run_sql(sql, odd_dir).fetchall()), alerts.collect()
    assert_same_rows(
        [alert[:2] for alert in alerts], {row[:2] for row in extreme_deliveries}
    )
    assert set(map(tuple, alerts)) < extreme_deliveries


def test_below_threshold_correction_does_not_retract_alert(spark, tmp_path):
    append_table_file(tmp_path, "locations", [])
    for delivery_id, value in enumerate([60.0, 0.0]):
        measures = {"precipitation_sum": value, "wind_gusts": value}
        append_table_file(
            tmp_path,
            "weather_feed",
            [make_delivery(delivery_id, 0, 7, "1/1/2020", **measures)],
        )
        alerts_df = streams.stream_extreme_day_alerts(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert [alert[2:] for alert in alerts_df.collect()] == [
            ("Location_7", 0, 60.0, 60.0)
        ]


def test_each_may_delivery_is_scored_exactly_once(run_with_a_crash, odd_dir):
    scored = run_with_a_crash(
        streams.stream_et_scoring, DeliveryScoring, "weather_feed"
    )
    scored = scored.orderBy("delivery_id").toPandas()
    sql = f"""
    SELECT DISTINCT *, sunshine_duration / 3600 AS sunshine_hours FROM {with_date("weather_feed")}
    WHERE month(obs_date) = 5 AND isfinite({" + ".join(FEATURES)}) ORDER BY delivery_id"""
    deliveries_pdf = run_sql(sql, odd_dir).df()
    expected = fitting.elastic_net(fitting.load_may_samples(odd_dir))[1](deliveries_pdf)
    assert list(scored.delivery_id) == list(deliveries_pdf.delivery_id)
    assert list(scored.predicted_et) == pytest.approx(list(expected), abs=1e-3)
    assert scored.below_target.equals(scored.predicted_et < 1.5)


def test_correction_retracts_superseded_reading_from_aggregates(spark, tmp_path):
    def process_deliveries(*deliveries):
        append_table_file(tmp_path, "weather_feed", list(deliveries))
        result_df = streams.stream_district_monthly(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [row[4:] for row in result_df.collect()]

    append_table_file(tmp_path, "locations", [])
    original_delivery = make_delivery(
        1, 5, 7, "1/1/2020", precipitation_hours=4.0, temp_mean=20.0
    )
    assert process_deliveries(original_delivery) == [(1, 4.0, 20.0)]
    assert process_deliveries(
        make_delivery(2, 6, 7, "01/01/2020", precipitation_hours=1.0, temp_mean=30.0)
    ) == [(1, 1.0, 30.0)]
    assert process_deliveries(original_delivery) == [(1, 1.0, 30.0)]
    assert process_deliveries(make_delivery(3, 6, 7, "1/1/2020", temp_mean=30.0)) == []


def test_new_hottest_month_replaces_previous_results(spark, tmp_path):
    job = HottestMonthWeeks(spark, str(tmp_path / "out"))
    append_table_file(
        tmp_path, "weather_daily", [make_reading(1, "3/30/2020", temp_max=30.0)]
    )
    query = job.start(
        stream_table(spark, str(tmp_path), "weather_daily"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert job.result().collect() == [(2020, 3, 5, 30.0, 30.0)]
    finally:
        query.stop()
    append_table_file(
        tmp_path, "weather_daily", [make_reading(1, "4/1/2020", temp_max=31.0)]
    )
    assert job.catch_up(
        stream_table(spark, str(tmp_path), "weather_daily")
    ).collect() == [(2020, 4, 1, 31.0, 31.0)]


def test_shuffle_partition_override_does_not_affect_shared_session(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 500)
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    job_conf = RadiationShare(spark, str(tmp_path)).spark.conf
    assert job_conf.get("spark.sql.shuffle.partitions") == "8"
    assert job_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_quarantines_null_keys_and_rewrites_only_affected_partitions(spark, tmp_path):
    job = LatestReadings(spark, str(tmp_path / "out"))
    append_table_file(
        tmp_path,
        "weather_feed",
        [make_delivery(1, 0, 7, "1/1/2020"), make_delivery(2, 0, 7, "2/1/2020")],
    )
    job.catch_up(stream_table(spark, str(tmp_path), "weather_feed"))
    january_files = set(tmp_path.glob("out/readings/year=2020/month=1/*"))
    append_table_file(
        tmp_path,
        "weather_feed",
        [make_delivery(3, 1, 7, "2/1/2020"), make_delivery(4, 0, None, "1/1/2020")],
    )
    append_table_file(tmp_path, "weather_feed", [make_delivery(5, 0, 7, "2/30/2020")])
    result_df = job.catch_up(
        stream_table(spark, str(tmp_path), "weather_feed", files_per_batch=1)
    )
    assert {row.delivery_id for row in result_df.collect()} == {1, 3}
    assert {row.delivery_id for row in job.quarantine.read().collect()} == {4, 5}
    assert january_files and january_files == set(
        tmp_path.glob("out/readings/year=2020/month=1/*")
    )


def test_new_csv_files_are_ingested_exactly_once(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    input_dir = write_files(
        tmp_path / "inbox",
        {
            "a.csv": [
                WEATHER_HEADER,
                *[make_weather_line(1, "1/2/2020", temp_max="?")] * 2,
            ]
        },
    )
    streams.ingest_weather_files(spark, input_dir, output_dir)
    write_files(tmp_path / "inbox", {"b.csv": [WEATHER_HEADER, "", "1,1/1/2020"]})
    file_stats_df = streams.ingest_weather_files(spark, input_dir, output_dir)
    assert_same_rows(
        [row[:3] for row in file_stats_df.collect()], [("a.csv", 2, 0), ("b.csv", 0, 1)]
    )
    assert FileIngest(spark, output_dir).quarantine.read().collect() == [
        ("b.csv", "1,1/1/2020", "short")
    ]


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_latest_readings(spark, str(tmp_path))
