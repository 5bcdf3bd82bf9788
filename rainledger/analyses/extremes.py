"""Extreme weather analyses: records, quantiles, threshold sensitivity and storm detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    inline,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from rainledger.analyses.readings import (
    DAY_KEY,
    filter_valid_dates,
    select_districts,
    filter_valid_keys,
    preaggregate_by_date,
    with_location,
)
from rainledger.functions.numbers import finite_or_null, is_finite, value_count
from rainledger.functions.weather import is_extreme
from rainledger.operators.columns import filter_finite_rows, stack
from rainledger.operators.joins import reindex_to_grid
from rainledger.operators.proximity import with_cluster
from rainledger.workspace import materialize

# Maps each record type to (measure, sign). The record is the reading that minimizes measure * sign.
RECORD_TYPES = {
    "hottest": ("temp_max", -1),
    "coldest": ("temp_min", 1),
    "wettest": ("precipitation_sum", -1),
    "windiest": ("wind_gusts", -1),
}
QUANTILE_MEASURES = (
    "temp_max",
    "precipitation_sum",
    "wind_gusts",
    "shortwave_radiation",
    "evapotranspiration",
)
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 400

# Maximum distance and time gap for linking two extreme location-days into the same storm.
STORM_DISTANCE_KM = 50.0
STORM_GAP_DAYS = 1


def find_district_records(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each district's weather records, breaking ties by earliest date, then lowest id."""

    def record_candidate(measure: str, sign: int) -> Column:
        value = col(measure)
        fields = (
            (value * sign).alias("order"),
            "obs_date",
            "location_id",
            value.alias("value"),
        )
        return when(is_finite(value), struct(*fields))

    return (
        filter_valid_dates(weather)
        .groupBy("location_id")
        .agg(
            *(
                F.min(record_candidate(*spec)).alias(record_type)
                for record_type, spec in RECORD_TYPES.items()
            )
        )
        .join(select_districts(locations), "location_id")
        .groupBy("district")
        .agg(*(F.min(record_type).alias(record_type) for record_type in RECORD_TYPES))
        .select(
            "district",
            stack("record_type", {r: {"holder": col(r)} for r in RECORD_TYPES}),
        )
        .filter(col("holder").isNotNull())
        .select(
            "district",
            "record_type",
            col("holder.value").alias("record_value"),
            "holder.obs_date",
            "holder.location_id",
        )
    )


def estimate_district_quantiles(
    weather: DataFrame,
    locations: DataFrame,
    measures: Sequence[str] = QUANTILE_MEASURES,
) -> DataFrame:
    """Compute approximate p05, p50 and p95 per district and measure. Only sketches are shuffled."""

    def aggregate_quantiles(measure: str) -> Column:
        quantiles = percentile_approx(
            finite_or_null(measure), list(QUANTILES.values()), SKETCH_ACCURACY
        )
        return struct(
            lit(measure).alias("measure"),
            value_count(measure).alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )

    return (
        filter_valid_dates(with_location(weather, select_districts(locations)))
        .groupBy("district")
        .agg(array(*map(aggregate_quantiles, measures)).alias("rows"))
        .select("district", inline("rows"))
        .filter(col("value_count") > 0)
    )


def count_local_extremes(weather: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Count extreme readings per location, using both local quantile and fixed thresholds."""
    readings = filter_finite_rows(weather, ["precipitation_sum", "wind_gusts"])
    readings = readings.select(
        "location_id", "precipitation_sum", "wind_gusts"
    ).dropna()
    # Sketch merge order is nondeterministic, so materialize the thresholds before the join.
    thresholds = materialize(
        readings.groupBy("location_id").agg(
            percentile_approx("precipitation_sum", quantile, SKETCH_ACCURACY).alias(
                "rain"
            ),
            percentile_approx("wind_gusts", quantile, SKETCH_ACCURACY).alias("gust"),
        )
    )
    return (
        with_location(readings, thresholds)
        .groupBy("location_id")
        .agg(
            count("*").alias("readings"),
            first("rain").alias("rain_threshold"),
            first("gust").alias("gust_threshold"),
            count_if(is_extreme(col("rain"), col("gust"))).alias("local_extremes"),
            count_if(is_extreme()).alias("fixed_extremes"),
        )
    )


def sweep_thresholds(
    weather: DataFrame,
    rain_mm: Sequence[int] = (25, 50, 75, 100),
    gust_kmh: Sequence[int] = (40, 50, 60, 70),
) -> DataFrame:
    """Count extreme readings, location-days and locations per year and threshold pair."""

    def explode_threshold_pairs(df: DataFrame) -> DataFrame:
        by_rain = df.withColumn("rain_mm", explode(lit(list(rain_mm))))
        return by_rain.withColumn("gust_kmh", explode(lit(list(gust_kmh))))

    group_keys = ["year", "rain_mm", "gust_kmh"]
    # Prefilter on the lowest thresholds so that only a few readings are exploded.
    candidates = filter_valid_keys(
        weather.filter(is_extreme(min(rain_mm), min(gust_kmh)))
    )
    counts = (
        explode_threshold_pairs(candidates)
        .filter(is_extreme(col("rain_mm"), col("gust_kmh")))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("extreme_rows"),
            count_distinct(*DAY_KEY).alias("location_days"),
            count_distinct("location_id").alias("location_count"),
        )
    )
    daily_counts = preaggregate_by_date(
        weather.dropna(subset="location_id"), rows=count("*")
    )
    grid = explode_threshold_pairs(daily_counts.select("year").distinct())
    return reindex_to_grid(
        grid, counts, zeros=["extreme_rows", "location_days", "location_count"]
    )


def find_storms(
    weather: DataFrame,
    locations: DataFrame,
    distance_km: float = STORM_DISTANCE_KM,
    gap_days: int = STORM_GAP_DAYS,
) -> DataFrame:
    """Cluster extreme location-days transitively by distance and date into one row per storm."""
    geolocated = filter_finite_rows(locations, ["latitude", "longitude"])
    events = (
        filter_valid_keys(weather.filter(is_extreme()))
        .groupBy(*DAY_KEY)
        .agg(
            F.max("precipitation_sum").alias("rain"), F.max("wind_gusts").alias("gust")
        )
        .join(geolocated.select("location_id", "latitude", "longitude"), "location_id")
    )
    location_stats = (
        with_cluster(events, "obs_date", distance_km, gap_days)
        .groupBy("cluster", "location_id")
        .agg(
            F.min("obs_date").alias("arrival"),
            F.max("obs_date").alias("departure"),
            count("*").alias("events"),
            F.max("rain").alias("rain"),
            F.max("gust").alias("gust"),
        )
    )
    return (
        location_stats.groupBy("cluster")
        .agg(
            F.min("arrival").alias("first_date"),
            min_by("location_id", struct("arrival", "location_id")).alias(
                "first_location_id"
            ),
            F.max("departure").alias("last_date"),
            count("*").alias("location_count"),
            F.sum("events").alias("event_count"),
            F.max("rain").alias("peak_precipitation"),
            F.max("gust").alias("peak_gusts"),
        )
        .drop("cluster")
    )
