"""Jobs for ingesting and validating raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from rainledger.analyses import readings
from rainledger.analyses.monthly import summarize_district_months
from rainledger.filesystem import Folder, require_new_folder
from rainledger.schemas import WEATHER
from rainledger.sources import weather_csv
from rainledger.sources.catalog import open_database
from rainledger.sources.inference import infer_table
from rainledger.sources.raw_csv import open_csv
from rainledger.sources.summary_csv import read_district_months
from rainledger.sources.tables import read_table, table_path, read_weather_and_locations
from rainledger.workspace import make_unique_shared_path

INFERRED_VIEW = "weather_inferred"


def weather_csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse weather lines using the fixed 21-column schema; malformed values become null."""
    return weather_csv.read_weather(
        open_csv(spark, table_path(data_dir, "weather_lines"))
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read unquoted CSV files, normalising column names and inferring types from all values."""
    return infer_table(open_csv(spark, path)).rows


def weather_csv_schema_inference(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Infer the weather files' schema and report empty and non-numeric value counts per column.

    Registers the data, with normalised column names and inferred types, as the temporary view
    'weather_inferred'. If ``output`` is set, also saves it as a persistent table in that
    directory's database.
    """
    inferred = infer_table(
        open_csv(spark, table_path(data_dir, "weather_lines")), WEATHER.names
    )
    inferred.rows.createOrReplaceTempView(INFERRED_VIEW)
    if output and inferred.rows.columns:
        table_name = open_database(spark, output, database).qualified(INFERRED_VIEW)
        path = Folder(spark, f"{output}/{INFERRED_VIEW}").url()
        inferred.rows.write.mode("overwrite").option("path", path).saveAsTable(
            table_name
        )
    return inferred.evidence


def validate_weather_files(
    spark: SparkSession, weather_path: str, output: str
) -> DataFrame:
    """Validate weather lines, quarantine invalid ones and return counts by file and status.

    Writes three partitions under ``output/lines`` in one pass: 'outcome=valid' with typed rows,
    'outcome=quarantined' with the original text, and 'outcome=skipped' for headers and blanks.
    """
    is_valid = col("status") == "valid"
    outcome = (
        when(is_valid, "valid")
        .when(col("status").isin("header", "blank"), "skipped")
        .otherwise("quarantined")
    )
    lines_df = weather_csv.validate_lines(open_csv(spark, weather_path)).select(
        "file_name",
        "line_no",
        "status",
        when(~is_valid, col("line")).alias("line"),
        *(when(is_valid, col(name)).alias(name) for name in WEATHER.names),
        outcome.alias("outcome"),
    )
    writer = lines_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("outcome").parquet(f"{output}/lines")
    return (
        spark.read.schema(lines_df.schema)
        .parquet(f"{output}/lines")
        .groupBy("file_name", "status")
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


def weather_line_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the weather lines in ``data_dir`` and return counts by file and status."""
    output = output or make_unique_shared_path(spark, "line-validation")
    return validate_weather_files(spark, table_path(data_dir, "weather_lines"), output)


def location_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load location names from the raw location lines, keeping the last entry per location."""
    return weather_csv.read_location_names(
        open_csv(spark, table_path(data_dir, "location_lines"))
    )


def overview_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard's district-month files, resolving columns from each file's header."""
    return read_district_months(open_csv(spark, table_path(data_dir, "overview_lines")))


def import_csv_files(
    spark: SparkSession, weather_path: str, location_path: str, data_dir: str
) -> DataFrame:
    """Import weather and location CSVs into a new data directory and build the monthly summary."""
    require_new_folder(spark, data_dir)
    weather_df = weather_csv.read_weather(open_csv(spark, weather_path))
    locations_df = weather_csv.read_locations(open_csv(spark, location_path))
    weather_df.write.parquet(table_path(data_dir, "weather_daily"))
    locations_df.write.parquet(table_path(data_dir, "locations"))
    summary_df = summarize_district_months(*read_weather_and_locations(spark, data_dir))
    summary_df.write.parquet(table_path(data_dir, "district_months"))
    return read_table(spark, data_dir, "weather_daily")


def weather_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its parsed date, sunshine hours and location attributes."""
    return readings.enrich(*read_weather_and_locations(spark, data_dir))


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar attributes for each distinct date string by strict parsing and by regex."""
    return readings.profile_date_strings(read_table(spark, data_dir, "weather_daily"))
