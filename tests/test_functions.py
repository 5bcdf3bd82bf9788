"""Test column expressions against hand-computed values. Invalid inputs are synthetic."""

import math
import random
from datetime import date
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from rainledger.functions import dates, numbers
from rainledger.schemas import WEATHER
from rainledger.session import create_small_df
from tests.odd_tables import BAD_DATES


def make_single_column_df(spark, values, sql_type):
    return create_small_df(spark, [(value,) for value in values], f"v {sql_type}")


def evaluate(spark, expression, values, sql_type):
    return [
        row[0]
        for row in make_single_column_df(spark, values, sql_type)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_parses_only_valid_dates_under_any_parser_policy(spark, configure, policy):
    configure("spark.sql.legacy.timeParserPolicy", policy)
    valid_dates = {
        "5/3/2019": date(2019, 5, 3),
        "05/03/2019": date(2019, 5, 3),
        "2/29/2000": date(2000, 2, 29),
    }
    invalid_dates = [*BAD_DATES, "2/29/1900", "4/31/2019", "5/3/2019\n"]
    parsed = evaluate(
        spark, dates.parse_date("v"), [*valid_dates, *invalid_dates], "string"
    )
    assert parsed == [*valid_dates.values(), *[None] * len(invalid_dates)]


def test_week_of_month_uses_seven_day_buckets(spark):
    days = [date(2019, 5, day) for day in (1, 7, 8, 28, 29, 31)]
    assert evaluate(spark, dates.week_of_month("v"), days, "date") == [1, 1, 2, 4, 5, 5]


def test_seasons_change_in_april_and_september(spark):
    seasons = evaluate(spark, dates.season("v"), [3, 4, 8, 9, None], "int")
    winter, summer = "September-March", "April-August"
    assert seasons == [winter, summer, summer, winter, summer]


def test_nan_and_infinity_never_exceed_threshold(spark):
    values = [15.0, 15.1, math.nan, math.inf, None]
    assert evaluate(spark, numbers.above("v", 15), values, "double") == [
        False,
        True,
        False,
        False,
        None,
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sum_and_count_matches_decimal_arithmetic(spark, partitions):
    rng = random.Random(1)
    decimals = [Decimal(rng.randint(-(10**12), 10**12)) / 10**6 for _ in range(2000)]
    values = [*map(float, decimals), 117000000500055.0, None, math.nan, math.inf]
    agg_df = (
        make_single_column_df(spark, values, "double")
        .repartition(partitions)
        .agg(numbers.sum_and_count("v"))
    )
    assert agg_df.first()[0] == (sum(decimals) + 117000000500055, 0, 2001)


@pytest.mark.parametrize(
    "values, mean",
    [
        ([1.0, 1.01], 1.01),
        ([-1.0, -1.01], -1.01),
        ([1.004999], 1.0),
        ([None, math.nan], None),
    ],
)
def test_exact_mean_rounds_half_away_from_zero(spark, values, mean):
    mean_col = numbers.exact_mean("v", places=2)
    assert (
        make_single_column_df(spark, values, "double").agg(mean_col).first()[0] == mean
    )


@pytest.mark.parametrize("large", [1e18, 2.0**62, -9.96921e36, 1.7e308])
def test_aggregates_include_large_finite_values(spark, large):
    agg_exprs = (
        numbers.exact_sum("v"),
        numbers.exact_mean("v"),
        numbers.value_count("v"),
    )
    values_df = make_single_column_df(spark, [1.0, 2.0, large, large], "double")
    assert values_df.agg(*agg_exprs).first() == (2 * large, large / 2, 4)


def test_large_values_cancel_in_any_order_and_across_groups(spark):
    orderings = [
        ordering
        for large in (1e16, 9.97e36)
        for ordering in permutations([large, 1.0, -large])
    ]
    rows = [
        (i, j // 2, value)
        for i, ordering in enumerate(orderings)
        for j, value in enumerate(ordering)
    ]
    values_df = create_small_df(spark, rows, "i int, part int, v double").coalesce(1)
    partial_agg_df = values_df.groupBy("i", "part").agg(
        numbers.sum_and_count("v").alias("t")
    )
    single_stage_df = values_df.groupBy("i").agg(numbers.exact_sum("v"))
    two_stage_df = partial_agg_df.groupBy("i").agg(
        numbers.finalize_sum(numbers.pooled("t"))
    )
    assert {total for _, total in single_stage_df.union(two_stage_df).collect()} == {
        1.0
    }


def test_exact_ratio_avoids_double_rounding(spark):
    total = lit(Decimal("27004999999.9"))
    count = lit(10**9).cast("long")
    assert (
        spark.range(1).select(numbers.exact_ratio(total, count, places=2)).first()[0]
        == 27.0
    )
