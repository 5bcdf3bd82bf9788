"""Test jobs on small synthetic edge-case datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from rainledger.plans import (
    climate,
    extremes,
    loading,
    modelling,
    quality,
    scenarios,
    upkeep,
)
from tests.building import (
    make_delivery,
    month,
    place,
    make_reading,
    write_tables,
    read_output_rows,
)
from tests.comparing import assert_same_rows

SUMMER, WINTER = "April-August", "September-March"
# Locations 1 and 2 are in Alder, 3 is in Birch, and 4 has a null name. ID 9 has no lookup row.
LOCATION_ROWS = [
    place(1, "Alder"),
    place(2, "Alder"),
    place(3, "Birch"),
    place(4, None),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, weather=(), **tables):
        tables = {"weather_daily": weather, "locations": LOCATION_ROWS, **tables}
        return plan(spark, write_tables(tmp_path / "data", **tables))

    return run_plan


def assert_result_rows(result_df, *expected):
    assert_same_rows(result_df.collect(), expected)


def make_labeled_reading(location_id, date_str, label, hours=2.0, **overrides):
    measures = {
        "sunshine_duration": 7200.0,
        "wind_speed": 10.0,
        "temp_mean": 20.0,
        "shortwave_radiation": 5.0,
        **overrides,
    }
    return make_reading(
        location_id,
        date_str,
        evapotranspiration=label,
        precipitation_hours=hours,
        **measures,
    )


def make_water_balance_reading(date_str, rain, evapotranspiration):
    return make_reading(
        1, date_str, precipitation_sum=rain, evapotranspiration=evapotranspiration
    )


def test_calendar_attributes_use_pattern_extraction_and_date_parsing(run):
    date_strings = ["5/8/2019", "5/8/2019", "2/30/2019", "junk", None]
    assert_result_rows(
        run(
            loading.calendar_attributes,
            [make_reading(1, date_str) for date_str in date_strings],
        ),
        ("5/8/2019", 2, 5, 8, 2019, SUMMER, date(2019, 5, 8), 2, "2019-05", "May"),
        ("2/30/2019", 1, 2, 30, 2019, WINTER, None, None, None, None),
        ("junk", 1, None, None, None, SUMMER, None, None, None, None),
    )


def test_enrichment_keeps_readings_with_unmatched_locations(run):
    weather = [
        make_reading(3, "05/03/2019", sunshine_duration=5400.0),
        make_reading(9, "junk", sunshine_duration=math.nan),
    ]
    enriched_df = run(loading.weather_with_location, weather)
    assert_result_rows(
        enriched_df.select(
            "location_id", "obs_date", "year", "sunshine_hours", "city_name"
        ),
        (3, date(2019, 5, 3), 2019, 1.5, "Birch"),
        (9, None, None, None, None),
    )


def test_daily_consolidation_does_not_double_count_rainfall(run):
    weather = [
        make_reading(
            1, "1/2/2020", temp_max=30.0, temp_min=20.0, precipitation_sum=4.0
        ),
        make_reading(
            1, "01/02/2020", temp_max=31.0, temp_min=math.nan, precipitation_sum=6.0
        ),
        make_reading(None, "1/2/2020", temp_max=99.0),
    ]
    daily_df = run(upkeep.daily_consolidation, weather)
    metrics_df = daily_df.select(
        "readings", "temp_max", "temp_min", "precipitation_sum"
    )
    assert_result_rows(metrics_df, (2, 31.0, 20.0, 5.0))


def test_cities_with_equal_means_are_ranked_by_name(run):
    maxima = [(1, 0.1), (2, 0.5), (3, 0.3), (3, math.nan), (4, 0.3), (9, -5.0)]
    weather = [make_reading(i, None, temp_max=value) for i, value in maxima]
    ranking_df = run(climate.city_temperature_ranking, weather)
    assert_result_rows(
        ranking_df, ("Alder", 2, 0.3, 1), ("Birch", 1, 0.3, 2), (None, 1, 0.3, 3)
    )


def test_aggregations_include_sentinel_fill_values(run):
    weather = [
        make_reading(
            3, "1/1/2020", temp_max=value, temp_mean=value, precipitation_hours=hours
        )
        for value, hours in [(1e18, 5.0), (9.97e36, 2.0), (20.0, 1.0)]
    ]
    assert_result_rows(
        run(climate.district_monthly_weather, weather),
        (3, "Birch", 2020, 1, 8.0, 9.97e36 / 3),
    )
    assert_result_rows(
        run(climate.city_temperature_ranking, weather), ("Birch", 3, 9.97e36 / 3, 1)
    )
    assert_result_rows(
        run(extremes.approx_district_quantiles, weather),
        ("Birch", "temp_max", 3, 20.0, 1e18, 9.97e36),
    )


def test_hottest_month_breaks_ties_by_earliest_month(run):
    maxima = {"3/1/2020": 29.0, "3/2/2020": 31.0, "7/1/2020": 30.0, "1/1/2021": None}
    weather = [make_reading(None, day, temp_max=value) for day, value in maxima.items()]
    assert_result_rows(run(climate.hottest_month_per_year, weather), (2020, 3, 30.0))


def test_hottest_month_is_selected_per_district(run):
    maxima = [(1, "3/7", 30.0), (2, "3/8", 34.0), (1, "4/1", 31.0)]
    maxima += [(3, "3/1", 20.0), (3, "4/29", 21.0)]
    weather = [
        make_reading(i, f"{day}/2020", temp_max=value) for i, day, value in maxima
    ]
    assert_result_rows(
        run(climate.district_hottest_month_weeks, weather),
        ("Alder", 2020, 3, 1, 32.0, 30.0),
        ("Alder", 2020, 3, 2, 32.0, 34.0),
        ("Birch", 2020, 4, 5, 21.0, 21.0),
    )


def test_districts_with_equal_rainfall_share_a_rank(run):
    weather = [
        make_reading(
            1,
            "1/1/2020",
            precipitation_sum=30.0,
            temp_mean=30.0,
            shortwave_radiation=15.0,
        ),
        make_reading(
            2,
            "2/1/2020",
            precipitation_sum=30.0,
            temp_mean=30.1,
            shortwave_radiation=15.1,
        ),
        make_reading(3, "1/1/2020", precipitation_sum=60.0, wind_gusts=50.1),
        make_reading(5, "1/1/2020"),
    ]
    assert_result_rows(
        run(
            climate.district_year_scorecard,
            weather,
            locations=[*LOCATION_ROWS, place(5, "Cedar")],
        ),
        ("Alder", 2020, 2, 1, 60.0, 2, 50.0, 0, 1),
        ("Birch", 2020, 1, 0, 60.0, 1, 0.0, 1, 1),
        ("Cedar", 2020, 1, 0, 0.0, 1, 0.0, 0, 3),
    )


def test_hot_spell_spans_year_boundary_and_ends_at_threshold(run):
    means = {
        "12/30/2019": 31.0,
        "12/31/2019": 33.0,
        "1/1/2020": 30.1,
        "01/01/2020": 20.0,
    }
    means |= {"1/2/2020": 30.0, "1/3/2020": 35.0, "1/4/2020": 35.0}
    weather = [make_reading(1, day, temp_mean=value) for day, value in means.items()]
    assert_result_rows(
        run(climate.hot_spells, weather),
        (1, date(2019, 12, 30), date(2020, 1, 1), 3, 33.0),
    )


def test_seasonal_water_balance_groups_by_season_start_year(run):
    weather = [
        make_water_balance_reading("9/1/2019", 5.0, 1.0),
        make_water_balance_reading("3/31/2020", 1.0, 2.0),
    ]
    weather += [
        make_water_balance_reading("4/1/2020", 0.0, 4.0),
        make_water_balance_reading("4/2/2020", 9.0, None),
    ]
    assert_result_rows(
        run(climate.seasonal_water_balance, weather),
        (1, 2019, WINTER, 2, 6.0, 3.0, 3.0),
        (1, 2020, SUMMER, 1, 0.0, 4.0, -4.0),
    )


def test_rolling_window_spans_30_calendar_days_not_rows(run):
    daily_values = [
        ("1/1/2020", 6.0, 0.0),
        ("1/30/2020", 2.0, 4.0),
        ("1/31/2020", 1.0, 2.0),
    ]
    weather = [make_water_balance_reading(*values) for values in daily_values]
    assert_result_rows(
        run(climate.rolling_water_balance, weather),
        (1, date(2020, 1, 1), 1, 6.0, 0.0, None),
        (1, date(2020, 1, 30), 2, 8.0, 4.0, 2.0),
        (1, date(2020, 1, 31), 2, 3.0, 6.0, 0.5),
    )


def test_missing_day_breaks_dry_spell_and_five_day_window(run):
    amounts = {1: 20.0, 2: 1.0, 3: 0.9, 4: 0.0, 5: 0.0, 7: 0.0, 8: 0.0, 9: 30.0}
    weather = [
        make_water_balance_reading(f"1/{day}/2020", rain, None)
        for day, rain in amounts.items()
    ]
    assert_result_rows(
        run(climate.rainfall_indices, weather), (1, 2020, 8, 3, 2, 17.0, 30.0, 21.9, 3)
    )


def test_anomalies_round_halves_away_from_zero(run):
    months = [
        month("Alder", 2019, 5, mean_temperature_c=20.0, precipitation_sum_mm=50.0),
        month("Alder", 2020, 5, mean_temperature_c=20.01, precipitation_sum_mm=150.0),
        month("Alder", 2020, 6, precipitation_sum_mm=0.0),
    ]
    assert_result_rows(
        run(climate.monthly_anomalies, district_months=months),
        ("Alder", 2019, 5, 20.005, -0.01, 100.0, 50.0),
        ("Alder", 2020, 5, 20.005, 0.01, 100.0, 150.0),
        ("Alder", 2020, 6, None, None, 0.0, None),
    )


def test_warming_trend_is_not_biased_by_hot_month_observed_only_in_last_year(run):
    means = [(2010, 1, 10.0), (2020, 1, 10.5), (2021, 7, 35.0)]
    months = [
        month("Alder", year, m, mean_temperature_c=value) for year, m, value in means
    ]
    months.append(month("Birch", 2020, 1, mean_temperature_c=9.0))
    assert_result_rows(
        run(climate.district_warming_trend, district_months=months),
        ("Alder", 3, 2010, 2021, 0.5),
        ("Birch", 1, 2020, 2020, None),
    )


def test_wettest_month_ignores_floating_point_error(run):
    amounts = {"1/1/2020": 0.3, "2/1/2020": 0.1, "2/2/2020": 0.2}
    weather = [
        make_water_balance_reading(day, rain, None) for day, rain in amounts.items()
    ]
    assert_result_rows(run(climate.wettest_month_by_volume, weather), (2020, 1, 0.3))


def test_weather_records_break_ties_by_earliest_date_and_lowest_id(run):
    weather = [
        make_reading(1, "1/2/2020", temp_max=35.0, temp_min=-1.0, wind_gusts=math.inf),
        make_reading(2, "1/1/2020", temp_max=35.0, temp_min=5.0),
        make_reading(2, "1/2/2020", temp_min=-1.0),
    ]
    assert_result_rows(
        run(extremes.district_weather_records, weather),
        ("Alder", "hottest", 35.0, date(2020, 1, 1), 2),
        ("Alder", "coldest", -1.0, date(2020, 1, 2), 1),
    )


def test_threshold_sweep_excludes_readings_equal_to_threshold(run):
    storm = make_reading(1, "1/1/2020", precipitation_sum=50.0, wind_gusts=50.1)
    sweep_rows = run(
        extremes.extreme_threshold_sweep, [storm, storm, make_reading(1, "1/1/2021")]
    ).collect()
    assert len(sweep_rows) == 2 * 4 * 4
    exceedance_rows = [row for row in sweep_rows if row.extreme_rows]
    assert_same_rows(
        exceedance_rows, [(2020, 25, 40, 2, 1, 1), (2020, 25, 50, 2, 1, 1)]
    )


def test_coverage_counts_distinct_locations_and_dates(run):
    keys = [
        (1, "1/1/2020"),
        (1, "01/01/2020"),
        (2, "1/1/2020"),
        (None, "1/1/2020"),
        (1, "junk"),
    ]
    weather = [make_reading(*key) for key in [*keys, (1, "1/1/2021"), (9, "1/1/2021")]]
    assert_result_rows(
        run(quality.yearly_coverage, weather),
        (2020, 4, 2, 1, 2),
        (2021, 2, 2, 1, 2),
        (None, 6, 3, 1, 4),
    )


def test_reporting_gap_spans_month_boundary(run):
    days = ["1/31/2020", "2/1/2020", "2/27/2020", "2/28/2020", "2/30/2020", "3/2/2020"]
    assert_result_rows(
        run(quality.reporting_gaps, [make_reading(1, day) for day in days]),
        (1, date(2020, 2, 2), date(2020, 2, 26), 25),
        (1, date(2020, 2, 29), date(2020, 3, 1), 2),
    )


def test_plausibility_rules_skip_readings_missing_required_measures(run):
    weather = [
        make_reading(1, None, precipitation_hours=24.0, temp_min=20.0, temp_max=20.0),
        make_reading(
            1, None, precipitation_hours=24.1, temp_min=math.nan, temp_max=20.0
        ),
        make_reading(None, None, temp_min=21.0, temp_max=20.0),
    ]
    assert_result_rows(
        run(quality.reading_plausibility_audit, weather),
        (1, "hours_out_of_range", 2, 1),
        (None, "min_above_max", 1, 1),
    )


def test_location_reference_audit_reports_each_status(run):
    assert_result_rows(
        run(
            quality.location_reference_audit,
            [make_reading(i, None) for i in (1, 1, 3, 4, 9, None)],
        ),
        (1, "Alder", "ok", 2, 2),
        (2, "Alder", "silent", 0, 2),
        (3, "Birch", "ok", 1, 1),
        (4, None, "unnamed", 1, None),
        (9, None, "unlisted", 1, None),
        (None, None, "no_id", 1, None),
    )


def test_duplicate_delivery_is_not_counted_as_correction(run):
    first_delivery = make_delivery(1, 23, 1, "12/30/2024")
    feed = [
        first_delivery,
        first_delivery,
        make_delivery(2, 24, 1, "12/30/2024"),
        make_delivery(3, 0, 2, "12/31/2024"),
    ]
    assert_result_rows(
        run(
            quality.feed_delivery_audit,
            weather_feed=[*feed, make_delivery(4, 0, None, "1/1/2020")],
        ),
        (2024, 12, 3, 1, 2, 1, 1.5, 3),
        (None, None, 1, 0, 0, 0, None, None),
    )


def test_may_profile_counts_nan_as_null(run):
    weather = [
        make_labeled_reading(1, "5/1/2020", label)
        for label in (1.0, 3.0, 5.0, math.nan)
    ]
    profile_df = run(
        modelling.may_measure_profile,
        [*weather, make_labeled_reading(1, "6/1/2020", 9.0)],
    )
    assert_result_rows(
        profile_df.filter("measure IN ('evapotranspiration', 'sunshine_hours')"),
        ("evapotranspiration", 3, 1, 3.0, 2.0, 1.0, 5.0),
        ("sunshine_hours", 4, 0, 2.0, 0.0, 2.0, 2.0),
    )


def test_training_table_keeps_complete_may_readings_from_any_location(run):
    weather = [
        make_labeled_reading(3, "05/31/2020", 1.0),
        make_labeled_reading(9, "5/1/2019", 2.0),
        make_labeled_reading(3, "5/32/2020", 1.0),
    ]
    assert_result_rows(
        run(
            modelling.may_training_table,
            [*weather, make_labeled_reading(3, "5/1/2020", 1.0, wind_speed=None)],
        ),
        (3, "Birch", date(2020, 5, 31), 2020, 2.0, 2.0, 10.0, 20.0, 5.0, 1.0),
        (9, None, date(2019, 5, 1), 2019, 2.0, 2.0, 10.0, 20.0, 5.0, 2.0),
    )


def test_low_et_profile_uses_strict_threshold_and_writes_two_fixed_values(
    spark, tmp_path
):
    samples = [(1.0, 20.0), (1.49, 20.25), (1.5, 40.0), (4.0, 40.0)]
    weather = [
        make_labeled_reading(1, "5/1/2020", label, temp_mean=temp_mean)
        for label, temp_mean in samples
    ]
    data_dir = write_tables(tmp_path, weather_daily=weather)
    profile_df = scenarios.low_et_profile(spark, data_dir, str(tmp_path))
    assert_result_rows(
        profile_df.filter("measure = 'temp_mean'"),
        ("temp_mean", 4, 2, 50.0, 20.125, 0.25 / math.sqrt(2), 20.0, 20.25),
    )
    assert [
        tuple(row.values())[:3] for row in read_output_rows(tmp_path / "fixed_values")
    ] == [
        ("Shortwave Radiation", "5.00", "MJ/m²"),
        ("Temperature Mean", "20.13", "°C"),
    ]


def test_low_et_by_district_month_aggregates_across_years(run):
    weather = [
        make_labeled_reading(1, "1/1/2019", 1.0, hours=10.0),
        make_labeled_reading(2, "1/1/2020", 1.0, hours=20.0),
        *[make_labeled_reading(2, "1/2/2020", 1.5)] * 2,
        make_labeled_reading(3, "7/1/2020", 4.0),
    ]
    assert_result_rows(
        run(scenarios.low_et_by_district_month, weather),
        ("Alder", 1, 4, 2, 50.0, 15.0, 2.0, 10.0),
        ("Birch", 7, 1, 0, 0.0, None, None, None),
    )


def test_stuck_sensor_runs_can_overlap_and_ignore_all_null_readings(run):
    samples = [
        ("12/31/2019", 30.0, None),
        ("1/1/2020", 30.0, math.nan),
        ("01/01/2020", 30.0, None),
        ("1/1/2020", 0.0, 5.0),
        ("1/2/2020", -0.0, 5.0),
        ("1/3/2020", 30.0, None),
        ("1/4/2020", None, None),
        ("1/5/2020", None, None),
    ]
    rows = [
        make_reading(1, day, gauge_id=7, temp_max=high, temp_min=low)
        for day, high, low in samples
    ]
    rows.append(make_reading(1, "1/2/2020", gauge_id=8, temp_max=30.0))
    runs_df = run(quality.stuck_sensor_runs, gauge_daily=rows)
    assert_result_rows(
        runs_df.select(runs_df.columns[1:8]),
        (7, date(2019, 12, 31), date(2020, 1, 1), 2, 3, 30.0, None),
        (7, date(2020, 1, 1), date(2020, 1, 2), 2, 2, 0.0, 5.0),
    )


def test_gauge_is_compared_with_peer_mean_on_shared_days(run):
    def get_gauge_temperature(gauge, day):
        """Gauge 1 reads 3 degrees high on exactly 90% of days; gauge 3 reads NaN on day 1."""
        return (
            23.1
            if gauge == 1 and day <= 27
            else math.nan if (gauge, day) == (3, 1) else 20.1
        )

    rows = [
        make_reading(
            1,
            f"4/{day}/2020",
            gauge_id=gauge,
            temp_mean=get_gauge_temperature(gauge, day),
        )
        for gauge in (1, 2, 2, 3)
        for day in range(1, 31)
    ]
    unmatched_keys = [
        (1, "5/1/2020", 1),
        (2, "4/1/2020", 4),
        (None, "4/1/2020", 5),
        (None, "4/1/2020", 6),
    ]
    rows += [
        make_reading(*key, gauge_id=gauge, temp_mean=0.0)
        for *key, gauge in unmatched_keys
    ]
    assert_result_rows(
        run(quality.gauge_disagreement, gauge_daily=rows),
        (1, 1, "temp_mean", 30, 27, 0, 27 * 3 / 30, "high"),
        (1, 2, "temp_mean", 30, 0, 27, -(3 + 26 * 1.5) / 30, "low"),
        (1, 3, "temp_mean", 29, 0, 26, -26 * 1.5 / 29, None),
    )


def test_gaps_are_filled_across_antimeridian_from_observed_values_only(run):
    def make_equator_location(location_id, offset_km):
        longitude = (math.degrees(offset_km / 6371) + 359.99) % 360 - 180
        return place(location_id, None, latitude=0.0, longitude=longitude)

    locations = [
        make_equator_location(1, 0),
        make_equator_location(2, 0.5),
        make_equator_location(3, 2),
        make_equator_location(4, 2),
        make_equator_location(5, 50.01),
        make_equator_location(6, -49.99),
        place(7, None),
    ]
    boundary_readings = [
        make_reading(i, f"1/{day}/2020", temp_mean=0.0)
        for i in (1, 6, 7)
        for day in (1, 3)
    ]
    observed_temps = {2: 9.0, 3: 20.0, 4: 34.0, 5: 99.0}
    donor_readings = [
        make_reading(i, "1/2/2020", temp_mean=value)
        for i, value in observed_temps.items()
    ]
    gaps_df = run(
        quality.neighbour_gap_filling,
        boundary_readings + donor_readings,
        locations=locations,
    )
    assert_result_rows(
        gaps_df.filter("measure = 'temp_mean'").select(
            "location_id", "donor_count", "estimate"
        ),
        (1, 3, (9 + 54 / 4) / 1.5),
        (6, 0, None),
        (7, 0, None),
    )
