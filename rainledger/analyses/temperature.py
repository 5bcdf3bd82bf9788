"""Temperature analyses: coolest cities, hottest months and hot spells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, count, desc, rank, unix_date

from rainledger.analyses.readings import (
    DAY_KEY,
    select_city_names,
    filter_valid_dates,
    select_districts,
    filter_valid_keys,
    preaggregate_by_date,
)
from rainledger.functions.dates import week_of_month
from rainledger.functions.numbers import (
    above,
    finite_or_null,
    is_finite,
    finalize_mean,
    pooled,
    sum_and_count,
)
from rainledger.operators.ranking import top_k, top_per_group, with_global_row_number
from rainledger.thresholds import HOT_CELSIUS


def most_temperate_cities(
    weather: DataFrame, locations: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` cities with the lowest mean daily maximum, compared at two decimals."""
    mean = finalize_mean("heat", places=2).alias("avg_max_temperature")
    return top_k(
        _avg_max_temperature_by_city(weather, locations).select("city_name", mean),
        coolest_first_order(),
        k,
    )


def rank_cities(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Assign each city a ``position`` from coolest to hottest, using the unrounded mean."""
    city_means = _avg_max_temperature_by_city(weather, locations).select(
        "city_name",
        col("heat.count").alias("readings"),
        finalize_mean("heat").alias("avg_max_temperature"),
    )
    return with_global_row_number(city_means, coolest_first_order())


def coolest_first_order() -> list[Column]:
    return [asc("avg_max_temperature"), asc_nulls_last("city_name")]


def _avg_max_temperature_by_city(weather: DataFrame, locations: DataFrame) -> DataFrame:
    return (
        weather.filter(is_finite("temp_max"))
        .groupBy("location_id")
        .agg(sum_and_count("temp_max").alias("heat"))
        .join(select_city_names(locations), "location_id")
        .groupBy("city_name")
        .agg(pooled("heat").alias("heat"))
    )


def find_hottest_months(weather: DataFrame) -> DataFrame:
    """Return each year's month with the highest mean daily maximum across all locations.

    Ties go to the earliest month.
    """
    monthly_means = (
        preaggregate_by_date(weather, heat=sum_and_count("temp_max"))
        .groupBy("year", "month")
        .agg(finalize_mean(pooled("heat")).alias("avg_max_temp"))
        .dropna()
    )
    return top_per_group(monthly_means, ["year"], [desc("avg_max_temp"), "month"])


def aggregate_weekly_temperatures(
    weather: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the sum, count and max of ``temp_max`` per week of month. Supports streaming."""
    week = week_of_month("obs_date").alias("week_of_month")
    return (
        filter_valid_dates(weather)
        .groupBy(*group_cols, "year", "month", week)
        .agg(
            sum_and_count("temp_max").alias("heat"),
            F.max(finite_or_null("temp_max")).alias("peak"),
        )
    )


def filter_hottest_month_weeks(
    weekly_stats: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Filter the output of :func:`aggregate_weekly_temperatures` to each year's hottest month.

    Months are ranked from the weekly sums, so the readings are scanned once and each window
    partition has at most 60 rows, one per week of month.
    """
    year_window = Window.partitionBy(*group_cols, "year")
    month_window = year_window.orderBy("month").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return (
        weekly_stats.withColumn("heat", pooled("heat", month_window))
        .withColumn("mean", finalize_mean("heat"))
        .withColumn("place", rank().over(year_window.orderBy(desc("mean"), "month")))
        .filter((col("place") == 1) & col("mean").isNotNull())
        .select(
            *group_cols,
            "year",
            "month",
            "week_of_month",
            col("mean").alias("avg_max_temp"),
            col("peak").alias("weekly_max_temperature"),
        )
    )


def find_hottest_month_weeks_by_district(
    weather: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the weekly maxima of the hottest month for each district and year."""
    weekly_stats = (
        aggregate_weekly_temperatures(weather, ["location_id"])
        .join(select_districts(locations), "location_id")
        .groupBy("district", "year", "month", "week_of_month")
        .agg(pooled("heat").alias("heat"), F.max("peak").alias("peak"))
    )
    return filter_hottest_month_weeks(weekly_stats, ["district"])


def find_hot_spells(
    weather: DataFrame, threshold: float = HOT_CELSIUS, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days on which a location's mean temperature exceeded the threshold.

    Readings are deduplicated first, so each window partition has at most one row per calendar day.
    """
    hot_days = (
        filter_valid_keys(weather.filter(above("temp_mean", threshold)))
        .groupBy(*DAY_KEY)
        .agg(F.max("temp_mean").alias("peak"))
    )
    # Gaps and islands: date minus row number is constant within a spell, so it is the group key.
    row_number = F.row_number().over(
        Window.partitionBy("location_id").orderBy("obs_date")
    )
    return (
        hot_days.withColumn("spell", unix_date("obs_date") - row_number)
        .groupBy("location_id", "spell")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            F.max("peak").alias("peak_temp_mean"),
        )
        .filter(col("day_count") >= min_days)
        .drop("spell")
    )
