"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest

from rainledger.analyses.temperature import find_hottest_months
from rainledger.plans import climate, extremes, loading, modelling, quality
from rainledger.sources.tables import read_table
from rainledger.stores.archive import WeatherArchive
from tests.comparing import physical_plan


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "job",
    [
        loading.weather_with_location,
        loading.overview_csv_load,
        climate.district_monthly_weather,
        climate.district_year_scorecard,
        climate.monthly_anomalies,
        extremes.approx_district_quantiles,
        extremes.extreme_threshold_sweep,
        modelling.et_models_by_district,
        quality.location_reference_audit,
    ],
)
def test_no_forced_broadcast_cross_join_or_python_udf(
    spark, configure, sample_dir, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = physical_plan(job(spark, sample_dir))
    assert not re.search(r"\) (Broadcast|Cartesian|\w+Python|\w+InPandas)", plan)


@pytest.mark.parametrize(
    "job, columns",
    [
        (climate.hottest_month_per_year, {"date_str", "temp_max"}),
        (climate.district_hottest_month_weeks, {"location_id", "date_str", "temp_max"}),
        (quality.yearly_coverage, {"location_id", "date_str"}),
        (
            extremes.approx_extreme_thresholds,
            {"location_id", "precipitation_sum", "wind_gusts"},
        ),
    ],
)
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_single_scan_with_column_pruning(
    spark, configure, sample_dir, job, columns, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    scans = get_scanned_columns(physical_plan(job(spark, sample_dir)))
    assert [scan for scan in scans if "city_name" not in scan] == [columns]


def test_date_parsing_and_line_splitting_are_evaluated_once(spark, sample_dir):
    assert (
        physical_plan(climate.hottest_month_per_year(spark, sample_dir)).count("RLIKE")
        == 1
    )
    assert (
        physical_plan(loading.location_lookup_load(spark, sample_dir)).count("split(")
        == 1
    )


def test_predicate_pushdown(spark, sample_dir):
    may_plan = physical_plan(modelling.may_measure_profile(spark, sample_dir))
    assert re.search(r"PushedFilters: .*StringStartsWith\(date_str,5/\)", may_plan)
    hot_spells_plan = physical_plan(climate.hot_spells(spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThan\(temp_mean,30.0\)", hot_spells_plan)


def test_archive_query_prunes_partitions_and_skips_date_parsing(
    spark, sample_dir, tmp_path
):
    archive = WeatherArchive(spark, str(tmp_path))
    archive.load(read_table(spark, sample_dir, "weather_daily"))
    plan = physical_plan(find_hottest_months(archive.read([2019])))
    assert re.search(r"PartitionFilters: .*year.*2019", plan)
    assert get_scanned_columns(plan) == [{"obs_date", "temp_max"}]
