"""Jobs for record weather readings, percentiles and storm detection."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.analyses import extremes
from rainledger.sources.tables import read_table, read_weather_and_locations


def district_weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's hottest, coldest, wettest and windiest reading."""
    return extremes.find_district_records(*read_weather_and_locations(spark, data_dir))


def approx_district_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the main measures per district."""
    return extremes.estimate_district_quantiles(
        *read_weather_and_locations(spark, data_dir)
    )


def approx_extreme_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extreme readings using both per-location 95th percentiles and fixed thresholds."""
    return extremes.count_local_extremes(read_table(spark, data_dir, "weather_daily"))


def extreme_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extreme days per year for each combination of rainfall and gust thresholds."""
    return extremes.sweep_thresholds(read_table(spark, data_dir, "weather_daily"))


def storm_systems(
    spark: SparkSession,
    data_dir: str,
    distance_km: float = extremes.STORM_DISTANCE_KM,
    gap_days: int = extremes.STORM_GAP_DAYS,
) -> DataFrame:
    """Cluster extreme days by distance and date so that each storm is counted once."""
    return extremes.find_storms(
        *read_weather_and_locations(spark, data_dir), distance_km, gap_days
    )
