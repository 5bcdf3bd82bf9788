"""Shared preprocessing for daily readings: date parsing, key validation and location joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, year

from rainledger.functions import dates
from rainledger.functions.numbers import finite_or_null
from rainledger.functions.weather import district_label, sunshine_hours
from rainledger.operators.columns import with_computed, nullify_non_finite
from rainledger.operators.joins import lookup_join
from rainledger.schemas import WEATHER

DAY_KEY = ["location_id", "obs_date"]
MONTH_KEY = ["location_id", "year", "month"]

# Aggregate function per measure for a location-day. Totals are averaged to avoid double counting.
DAILY_AGGREGATIONS = {
    "temp_max": F.max,
    "temp_min": F.min,
    "temp_mean": avg,
    "precipitation_sum": avg,
    "precipitation_hours": avg,
    "sunshine_duration": avg,
    "wind_speed": avg,
    "wind_gusts": F.max,
    "shortwave_radiation": avg,
    "evapotranspiration": avg,
}


def with_date_columns(weather: DataFrame) -> DataFrame:
    """Add ``obs_date``, ``year`` and ``month``, all null where ``date_str`` is not a valid date.

    Existing columns are preserved, so dates in archived tables are not parsed again.
    """
    if "obs_date" not in weather.columns:
        weather = with_computed(weather, {"obs_date": dates.parse_date("date_str")})
    parts = {"year": year("obs_date"), "month": F.month("obs_date")}
    return weather.withColumns(
        {k: part for k, part in parts.items() if k not in weather.columns}
    )


def filter_valid_dates(weather: DataFrame) -> DataFrame:
    """Return the readings with a valid date."""
    return with_date_columns(weather).filter(col("obs_date").isNotNull())


def has_valid_key() -> Column:
    return col("location_id").isNotNull() & col("obs_date").isNotNull()


def filter_valid_keys(weather: DataFrame) -> DataFrame:
    """Return the readings with a non-null location id and a valid date."""
    return with_date_columns(weather).filter(has_valid_key())


def preaggregate_by_date(weather: DataFrame, **metrics: Column) -> DataFrame:
    """Pre-aggregate by valid date across all locations, for a later monthly or yearly rollup.

    Grouping happens before parsing, so dates are parsed per distinct string, not per reading.
    """
    key = "obs_date" if "obs_date" in weather.columns else "date_str"
    return filter_valid_dates(
        weather.groupBy(key).agg(*(expr.alias(name) for name, expr in metrics.items()))
    )


def filter_by_month(weather: DataFrame, month: int) -> DataFrame:
    """Return the readings for one calendar month across all years, filtering before date parsing."""
    return filter_valid_dates(
        weather.filter(dates.starts_with_month("date_str", month))
    )


def select_city_names(locations: DataFrame) -> DataFrame:
    return locations.select("location_id", "city_name")


def select_districts(locations: DataFrame) -> DataFrame:
    """Map each named location to its ``district``. Locations that share a name form one district."""
    return locations.select("location_id", col("city_name").alias("district")).dropna()


def with_district_label(metrics: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``district`` after the id in aggregated metrics, defaulting to 'Location_<id>'."""
    other_columns = [name for name in metrics.columns if name != "location_id"]
    joined = metrics.join(select_city_names(locations), "location_id", "left")
    return joined.select(
        "location_id", district_label().alias("district"), *other_columns
    )


def with_location(
    weather: DataFrame, locations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join location attributes to individual readings. A left join keeps unmatched readings."""
    return lookup_join(weather, locations, ["location_id"], how)


def enrich(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Add parsed date columns, sunshine hours and location attributes to every reading."""
    joined = with_date_columns(
        with_location(nullify_non_finite(weather), locations, "left")
    )
    derived_columns = [
        "obs_date",
        "year",
        "month",
        sunshine_hours().alias("sunshine_hours"),
    ]
    return joined.select(
        *weather.columns, *derived_columns, *locations.drop("location_id").columns
    )


def build_season_query(
    weather: str, locations: str, skewed_ids: Sequence[int], num_salts: int
) -> str:
    """Build a SQL query adding city, month, year, season and date to readings of known locations.

    Month and year are extracted from the date string without validation. The join salts
    ``skewed_ids`` by date into ``num_salts`` buckets. Results remain correct if the skew shifts to
    other ids.
    """
    is_skewed = f"location_id IN ({', '.join(map(str, skewed_ids)) or 'null'})"
    parts = dates.date_text_parts_sql("date_str")
    return f"""
        SELECT {", ".join(WEATHER.names)}, city_name,
               {parts["month"]} AS month, {parts["year"]} AS year,
               {dates.season_sql(parts["month"])} AS season,
               {dates.parse_date_sql("date_str")} AS obs_date
        FROM (SELECT *, if({is_skewed}, pmod(hash(date_str), {num_salts}), 0) AS salt FROM {weather})
        JOIN (SELECT location_id, city_name,
                     explode(sequence(0, if({is_skewed}, {num_salts - 1}, 0))) AS salt FROM {locations})
        USING (location_id, salt)"""


def enrich_readings(weather: DataFrame) -> DataFrame:
    """Aggregate readings to one row per location and day, merging duplicates and conflicts."""
    measures = (
        agg_func(finite_or_null(name)).alias(name)
        for name, agg_func in DAILY_AGGREGATIONS.items()
    )
    return (
        filter_valid_keys(weather)
        .groupBy(*DAY_KEY)
        .agg(count("*").alias("readings"), *measures)
    )


def profile_date_strings(weather: DataFrame) -> DataFrame:
    """Profile each distinct date string with its pattern-extracted parts and its validated date."""
    date_counts = weather.dropna(subset="date_str").groupBy("date_str").count()
    parts = dates.date_text_parts_sql("date_str")
    with_parts = date_counts.withColumns(
        {f"text_{part}": F.expr(sql) for part, sql in parts.items()}
    )
    return with_date_columns(with_parts).select(
        "date_str",
        col("count").alias("row_count"),
        "text_month",
        "text_day",
        "text_year",
        dates.season("text_month").alias("season"),
        "obs_date",
        dates.week_of_month("obs_date").alias("week_of_month"),
        dates.year_month("year", "month").alias("year_month"),
        dates.month_name("month").alias("month_name"),
    )
