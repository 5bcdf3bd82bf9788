"""Precipitation, evapotranspiration and water balance analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    month,
    try_divide,
    unix_date,
    when,
)

from rainledger.analyses.readings import (
    DAY_KEY,
    select_city_names,
    filter_valid_dates,
    filter_valid_keys,
)
from rainledger.functions.dates import season, season_year
from rainledger.functions.numbers import (
    exact_mean,
    finalize_mean,
    pooled,
    sum_and_count,
)
from rainledger.operators.columns import filter_finite_rows

# Standard minimum precipitation for a wet day and for a very heavy rain day.
WET_DAY_MM = 1.0
HEAVY_RAIN_DAY_MM = 20.0


def seasonal_evapotranspiration(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute mean evapotranspiration per district and season over all years, to two decimals."""
    return (
        filter_valid_dates(weather)
        .groupBy("location_id", season("month").alias("season"))
        .agg(sum_and_count("evapotranspiration").alias("loss"))
        .join(select_city_names(locations), "location_id")
        .groupBy(col("city_name").alias("district"), "season")
        .agg(finalize_mean(pooled("loss"), places=2).alias("avg_evapotranspiration"))
    )


def compute_seasonal_balance(weather: DataFrame) -> DataFrame:
    """Compute precipitation minus evapotranspiration per location, season year and season."""
    return (
        _aggregate_daily_water(weather)
        .groupBy(
            "location_id",
            season_year("obs_date").alias("season_year"),
            season(month("obs_date")).alias("season"),
        )
        .agg(
            count("*").cast("int").alias("day_count"),
            F.sum("gain").alias("precipitation_mm"),
            F.sum("loss").alias("evapotranspiration_mm"),
            (F.sum("gain") - F.sum("loss")).alias("balance_mm"),
        )
    )


def compute_rolling_balance(weather: DataFrame, days: int = 30) -> DataFrame:
    """Compute rolling precipitation and evapotranspiration over the last ``days`` calendar days."""
    rolling_window = (
        Window.partitionBy("location_id")
        .orderBy(col("day_number"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    precipitation_col = f"precipitation_{days}d"
    evapotranspiration_col = f"evapotranspiration_{days}d"
    return (
        _aggregate_daily_water(weather)
        .withColumn("day_number", unix_date("obs_date"))
        .select(
            *DAY_KEY,
            count("*").over(rolling_window).cast("int").alias("day_count"),
            F.sum("gain").over(rolling_window).alias(precipitation_col),
            F.sum("loss").over(rolling_window).alias(evapotranspiration_col),
        )
        .withColumn(
            "moisture_ratio", try_divide(precipitation_col, evapotranspiration_col)
        )
    )


def compute_rainfall_indices(weather: DataFrame) -> DataFrame:
    """Compute rainfall indices per location and year to expose extremes that annual totals hide.

    Five-day totals and dry spells do not cross year boundaries. A five-day total requires all five
    days, and a missing value ends a dry spell.
    """
    year_window = Window.partitionBy("location_id", "year").orderBy("day_number")
    five_day_window = year_window.rangeBetween(-4, Window.currentRow)
    five_day_total = when(
        count("*").over(five_day_window) == 5, F.sum("mm").over(five_day_window)
    )
    day = col("day_number")
    is_wet = col("mm") >= WET_DAY_MM
    follows_gap = ~lag(day).over(year_window).eqNullSafe(day - 1)
    return (
        filter_valid_keys(filter_finite_rows(weather, ["precipitation_sum"]))
        .groupBy("location_id", "year", unix_date("obs_date").alias("day_number"))
        .agg(exact_mean("precipitation_sum").alias("mm"))
        .withColumn("five_day_mm", five_day_total)
        .withColumn("interruption", when(is_wet, day).when(follows_gap, day - 1))
        .withColumn("dry_days_so_far", day - F.max("interruption").over(year_window))
        .groupBy("location_id", "year")
        .agg(
            count("*").alias("day_count"),
            count_if(is_wet).alias("wet_days"),
            count_if(col("mm") >= HEAVY_RAIN_DAY_MM).alias("heavy_rain_days"),
            avg(when(is_wet, col("mm"))).alias("mean_wet_day_mm"),
            F.max("mm").alias("max_1_day_mm"),
            F.max("five_day_mm").alias("max_5_day_mm"),
            F.max("dry_days_so_far").alias("longest_dry_spell"),
        )
    )


def _aggregate_daily_water(weather: DataFrame) -> DataFrame:
    """Aggregate to one row per location and day, so the date range bounds each location's rows."""
    valid_readings = filter_valid_keys(
        filter_finite_rows(weather, ["precipitation_sum", "evapotranspiration"])
    )
    return valid_readings.groupBy(*DAY_KEY).agg(
        avg("precipitation_sum").alias("gain"), avg("evapotranspiration").alias("loss")
    )
