"""Tests for storm clustering against a brute-force pairwise reference implementation."""

import math
import random

import pytest

from rainledger.analyses.extremes import find_storms
from rainledger.plans.common_sql import KEYED_READINGS
from rainledger.plans.extremes import storm_systems
from rainledger.sources.tables import read_weather_and_locations
from tests.building import place, make_reading, write_tables
from tests.comparing import assert_same_rows, run_sql

EVENTS_SQL = f"""
SELECT obs_date, location_id, latitude, longitude, max(precipitation_sum), max(wind_gusts)
FROM {KEYED_READINGS} JOIN locations USING (location_id)
WHERE precipitation_sum > 50 AND wind_gusts > 50 AND isfinite(latitude) AND isfinite(longitude)
GROUP BY ALL"""
DEGREES_PER_KM = math.degrees(1 / 6371)


def haversine_km(event_a, event_b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, event[2:4]) for event in (event_a, event_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def brute_force_storms(data_dir, distance_km=50, gap_days=1):
    unvisited = set(run_sql(EVENTS_SQL, data_dir).fetchall())
    while unvisited:
        storm_events = [unvisited.pop()]
        for event in storm_events:
            close_in_time = (
                e for e in unvisited if abs((e[0] - event[0]).days) <= gap_days
            )
            neighbours = [
                e for e in close_in_time if haversine_km(e, event) <= distance_km
            ]
            unvisited.difference_update(neighbours)
            storm_events += neighbours
        dates, location_ids, _, _, rain, gusts = zip(*storm_events)
        yield (
            *min(storm_events)[:2],
            max(dates),
            len(set(location_ids)),
            len(storm_events),
            max(rain),
            max(gusts),
        )


def write_storm_tables(data_dir, points, days_by_location):
    return write_tables(
        data_dir,
        locations=[
            place(i, None, latitude=lat, longitude=lon)
            for i, (lat, lon) in enumerate(points)
        ],
        weather_daily=[
            make_reading(
                i, f"1/{day}/2020", precipitation_sum=60.0 + i, wind_gusts=60.0 + day
            )
            for i, event_days in enumerate(days_by_location)
            for day in event_days
        ],
    )


def test_storms_match_brute_force_on_full_datasets(spark, any_dir):
    assert_same_rows(
        storm_systems(spark, any_dir).collect(), brute_force_storms(any_dir)
    )


@pytest.mark.parametrize("distance_km, gap_days", [(50, 1), (20, 0), (35, 3)])
def test_clusters_sparse_dense_antimeridian_and_polar_locations(
    spark, tmp_path, distance_km, gap_days
):
    rng = random.Random(3)
    points = [(rng.uniform(5, 10), rng.uniform(79, 84)) for _ in range(300)]
    points += [(rng.gauss(7, 0.05), rng.gauss(80, 0.05)) for _ in range(300)]
    points += [
        (rng.uniform(-1, 1), (rng.uniform(179, 181) + 180) % 360 - 180)
        for _ in range(80)
    ]
    points += [(rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(80)]
    data_dir = write_storm_tables(
        tmp_path, points, [rng.sample(range(1, 15), 2) for _ in points]
    )
    storms_df = find_storms(
        *read_weather_and_locations(spark, data_dir), distance_km, gap_days
    )
    assert_same_rows(
        storms_df.collect(), brute_force_storms(data_dir, distance_km, gap_days)
    )


@pytest.mark.parametrize("nearest_km, storms", [(49.999, 1), (50.001, 2)])
def test_point_to_arc_distance_threshold_is_accurate_to_one_metre(
    spark, tmp_path, nearest_km, storms
):
    arc = [(90 - 50.002 * DEGREES_PER_KM, 40 + i / 20) for i in range(200)]
    points = [(90.0, 0.0), (90 - nearest_km * DEGREES_PER_KM, 45.01), *arc]
    data_dir = write_storm_tables(tmp_path, points, [[1]] * len(points))
    assert storm_systems(spark, data_dir).count() == storms
