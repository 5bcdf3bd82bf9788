"""Batch jobs that build stored tables and apply corrections to them."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rainledger.analyses import corrections, readings
from rainledger.errors import UsageError
from rainledger.filesystem import require_input
from rainledger.session import run_concurrently
from rainledger.sinks.files import write_parquet
from rainledger.sources.tables import read_table
from rainledger.stores.archive import WeatherArchive
from rainledger.stores.history import ReadingHistory
from rainledger.stores.monthly_totals import MonthlyTotals
from rainledger.workspace import materialize, make_unique_shared_path, get_output_path


def daily_consolidation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per location and day, aggregating duplicate and conflicting readings."""
    daily_df = readings.enrich_readings(read_table(spark, data_dir, "weather_daily"))
    return write_parquet(daily_df, get_output_path(spark, output, "consolidated_days"))


def weather_archive_by_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = "export",
) -> DataFrame:
    """Archive the readings by year and return per-year counts of stored or quarantined rows.

    Year partitions absent from the input and other sources' quarantined rows are left unchanged.
    """
    archive = WeatherArchive(spark, output or make_unique_shared_path(spark, "archive"))
    archive.load(read_table(spark, data_dir, "weather_daily"), source)
    return archive.reconciliation()


def reload_archive_year(
    spark: SparkSession, data_dir: str, output: str, year: int
) -> DataFrame:
    """Overwrite one year partition of the archive in ``output`` with readings from ``data_dir``."""
    archive = WeatherArchive(spark, output)
    archive.reload_years(read_table(spark, data_dir, "weather_daily"), [year])
    return archive.reconciliation()


def weather_archive_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the feed to the archive, retaining earlier corrections, and return per-year counts.

    The daily readings are loaded first only if the archive does not exist yet.
    """
    archive = WeatherArchive(spark, output or make_unique_shared_path(spark, "archive"))
    if not archive.is_loaded():
        archive.load(read_table(spark, data_dir, "weather_daily"))
    archive.apply(read_table(spark, data_dir, "weather_feed"))
    return archive.reconciliation()


def settle_archive(spark: SparkSession, output: str) -> DataFrame:
    """Compact all corrections into the archive's year partitions for plain Parquet readers."""
    require_input(spark, output)
    archive = WeatherArchive(spark, output)
    archive.settle()
    return archive.reconciliation()


def reading_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the feed to the history table and return every version with its validity interval."""
    history = ReadingHistory(spark, output or make_unique_shared_path(spark, "history"))
    history.add(read_table(spark, data_dir, "weather_feed"))
    return history.read()


def readings_as_of(spark: SparkSession, history: str, instant: str) -> DataFrame:
    """Return readings from the history table as of an ISO timestamp (UTC if it has no offset)."""
    require_input(spark, history)
    try:
        timestamp = datetime.fromisoformat(instant)
    except ValueError as error:
        raise UsageError(f"not an ISO date and time: {instant}") from error
    aware_timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    return ReadingHistory(spark, history).as_of(aware_timestamp)


def weather_corrections_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed's late and corrected records into the readings and write the result.

    The inputs are not modified, so an interrupted run can safely be retried.
    """
    output = output or make_unique_shared_path(spark, "merged-weather")
    feed_df = read_table(spark, data_dir, "weather_feed")
    latest_df = materialize(corrections.get_latest_deliveries(feed_df))
    merged_df = corrections.upsert_deliveries(
        read_table(spark, data_dir, "weather_daily"), latest_df
    )
    saved_df, _ = run_concurrently(
        spark,
        [
            partial(write_parquet, merged_df, f"{output}/readings"),
            partial(
                write_parquet,
                corrections.get_invalid_key_deliveries(feed_df),
                f"{output}/quarantine",
            ),
        ],
    )
    return saved_df


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build monthly totals per location once, then recompute only months affected by the feed."""
    totals = MonthlyTotals(spark, get_output_path(spark, output, "monthly_totals"))
    if not totals.is_built():
        totals.build(read_table(spark, data_dir, "weather_daily"))
    totals.refresh(read_table(spark, data_dir, "weather_feed"))
    return totals.read()
