"""Readers for the Parquet tables in a data directory, each stored at ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rainledger import schemas
from rainledger.filesystem import require_input

TABLES = {
    "weather_daily": schemas.WEATHER,
    "locations": schemas.LOCATIONS,
    "weather_feed": schemas.FEED,
    "gauge_daily": schemas.GAUGE_READINGS,
    "district_months": schemas.DISTRICT_MONTHS,
    "weather_lines": schemas.LINES,
    "location_lines": schemas.LINES,
    "overview_lines": schemas.LINES,
}

# Process a backlog in micro-batches of this many files to limit reprocessing after a failure.
FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a job to infer it from Parquet footers."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_weather_and_locations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "weather_daily"), read_table(
        spark, data_dir, "locations"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream that processes each file once."""
    require_input(spark, table_path(data_dir, name))
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(pattern)
