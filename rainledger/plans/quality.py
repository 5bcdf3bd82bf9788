"""Data quality audits and gap imputation for the daily readings."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.analyses import quality
from rainledger.analyses.gauges import (
    MIN_COMPARED_DAYS,
    CONSISTENT_BIAS_PERCENT,
    compare_gauges,
)
from rainledger.analyses.neighbours import NEIGHBOUR_RADIUS_KM, impute_from_neighbours
from rainledger.sinks.files import write_parquet
from rainledger.sources.tables import read_table, read_weather_and_locations
from rainledger.workspace import get_output_path


def yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, locations, districts and location-days per year and overall."""
    return quality.compute_exact_coverage(*read_weather_and_locations(spark, data_dir))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location and location-day counts per month, per year and overall."""
    return quality.estimate_coverage(read_table(spark, data_dir, "weather_daily"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges in which a location has no readings."""
    return quality.find_gaps(read_table(spark, data_dir, "weather_daily"))


def reading_plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physically impossible readings per location and rule."""
    return quality.audit_readings(read_table(spark, data_dir, "weather_daily"))


def location_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location ids that are null, unmatched or unnamed, lack readings, or share a name."""
    return quality.audit_locations(*read_weather_and_locations(spark, data_dir))


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate deliveries, corrections and arrival delays per observation month."""
    return quality.audit_feed(read_table(spark, data_dir, "weather_feed"))


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_days: int = 2
) -> DataFrame:
    """List runs of consecutive days on which a gauge reported identical values."""
    return quality.find_stuck_runs(read_table(spark, data_dir, "gauge_daily"), min_days)


def gauge_disagreement(
    spark: SparkSession,
    data_dir: str,
    min_days: int = MIN_COMPARED_DAYS,
    steady_percent: int = CONSISTENT_BIAS_PERCENT,
) -> DataFrame:
    """Flag gauges that read consistently higher or lower than others at the same location."""
    gauge_df = read_table(spark, data_dir, "gauge_daily")
    return compare_gauges(gauge_df, min_days=min_days, steady_percent=steady_percent)


def neighbour_gap_filling(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    distance_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Write each location's daily series with gaps imputed from neighbours; return the gap rows."""
    imputed_df = impute_from_neighbours(
        *read_weather_and_locations(spark, data_dir), distance_km
    )
    saved_df = write_parquet(
        imputed_df, get_output_path(spark, output, "completed_series")
    )
    gaps_df = saved_df.filter("origin <> 'observed'").withColumnRenamed(
        "value", "estimate"
    )
    return gaps_df.select(
        "location_id", "obs_date", "measure", "donor_count", "estimate"
    )
