"""Test approximate counts, quantile sketches and climate zones against exact computations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rainledger.analyses.climate import PROFILE_MEASURES
from rainledger.analyses.extremes import (
    QUANTILE_MEASURES,
    QUANTILES,
    estimate_district_quantiles,
)
from rainledger.models.zones import assign_zones
from rainledger.plans import climate, extremes, quality
from rainledger.plans.common_sql import (
    VALID_DISTRICT_MONTHS,
    DISTRICT_READINGS,
    KEYED_READINGS,
    READINGS,
)
from tests.building import make_df, month, place
from tests.comparing import assert_same_rows, run_sql


def assert_near_quantile(estimate, values, q):
    values = np.asarray(values)
    assert estimate in values
    assert np.mean(values < estimate) <= q + 0.01
    assert np.mean(values <= estimate) >= q - 0.01


def test_coverage_estimates_are_within_five_percent(spark, any_dir):
    sql = f"""
    SELECT year, month, count(*), count(DISTINCT location_id),
           count(DISTINCT (location_id, obs_date))
    FROM {KEYED_READINGS} GROUP BY ROLLUP (year, month) HAVING count(*) > 0"""
    exact = {row[:2]: row[2:] for row in run_sql(sql, any_dir).fetchall()}
    estimated = quality.approx_coverage_counts(spark, any_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        assert row.row_count == exact[row[:2]][0]
        assert row[3:] == pytest.approx(exact[row[:2]][1:], rel=0.05, abs=2)


def test_district_quantile_rank_error_is_within_one_percent(spark, any_dir):
    sql = f"""
    SELECT district, name, list(value)
    FROM (UNPIVOT {DISTRICT_READINGS} ON {", ".join(QUANTILE_MEASURES)}) GROUP BY ALL"""
    values = {row[:2]: row[2] for row in run_sql(sql, any_dir).fetchall()}
    estimated = extremes.approx_district_quantiles(spark, any_dir).collect()
    assert len(estimated) == len(values)
    for row in estimated:
        assert row.value_count == len(values[row[:2]])
        for name, q in QUANTILES.items():
            assert_near_quantile(row[name], values[row[:2]], q)


def test_quantile_sketches_merge_accurately_across_partitions(spark):
    weather_df = spark.range(200_000, numPartitions=16).select(
        lit(1).alias("location_id"),
        lit("1/1/2020").alias("date_str"),
        col("id").cast("double").alias("temp_max"),
    )
    row = estimate_district_quantiles(
        weather_df, make_df(spark, "locations", [place(1, "A")]), ["temp_max"]
    ).first()
    for name, q in QUANTILES.items():
        assert_near_quantile(row[name], np.arange(200_000), q)


def test_local_extreme_counts_match_returned_thresholds(spark, any_dir):
    sql = f"""
    SELECT location_id, list([precipitation_sum, wind_gusts]) FROM {READINGS}
    WHERE location_id + precipitation_sum + wind_gusts IS NOT NULL GROUP BY ALL"""
    readings = dict(run_sql(sql, any_dir).fetchall())
    rows = extremes.approx_extreme_thresholds(spark, any_dir).collect()
    assert len(rows) == len(readings)
    for row in rows:
        rain, gusts = np.array(readings[row.location_id]).T
        assert_near_quantile(row.rain_threshold, rain, 0.95)
        assert_near_quantile(row.gust_threshold, gusts, 0.95)
        assert row.readings == len(rain)
        assert row.local_extremes == np.sum(
            (rain > row.rain_threshold) & (gusts > row.gust_threshold)
        )
        assert row.fixed_extremes == np.sum((rain > 50) & (gusts > 50))


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.1", None])
def test_climate_zones_converge_and_are_ordered_by_temperature(
    spark, data_root, odd_dir, tables
):
    data_dir = str(data_root / tables) if tables else odd_dir
    zone_rows = climate.climate_zones(spark, data_dir).collect()
    means_sql = ", ".join(f"avg({name})" for name in PROFILE_MEASURES)
    profiles = run_sql(
        f"SELECT district, {means_sql} FROM {VALID_DISTRICT_MONTHS} GROUP BY ALL",
        data_dir,
    )
    assert_same_rows(
        [row[:-1] for row in zone_rows],
        [p for p in profiles.fetchall() if None not in p],
    )

    points, zones = np.array([row[1:-1] for row in zone_rows]), np.array(
        [row.zone for row in zone_rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    assert set(zones) == {1, 2, 3, 4}
    centroids = np.array([points[zones == zone].mean(axis=0) for zone in (1, 2, 3, 4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.all(
        distances[np.arange(len(zones)), zones - 1] <= distances.min(axis=1) + 1e-3
    )
    assert np.all(np.diff(centroids[:, 0]) >= 0)


@pytest.mark.parametrize(
    "temperatures, zones",
    [
        ([], []),
        ([20.0, 20.0], [1, 1]),
        ([30.0, 10.0, 30.0, 20.0], [3, 1, 3, 2]),
        ([10.0] * 200 + [10.001, 20.0, 30.0, 40.0], [1] * 201 + [2, 3, 4]),
    ],
)
def test_assigns_zones_with_few_distinct_profiles(spark, temperatures, zones):
    rows = [
        month(
            f"d{i:03}",
            2020,
            1,
            **dict.fromkeys(PROFILE_MEASURES, 1.0) | {"mean_temperature_c": t},
        )
        for i, t in enumerate(temperatures)
    ]
    zones_df = assign_zones(make_df(spark, "district_months", rows))
    assert [row.zone for row in sorted(zones_df.collect())] == zones
