"""Formatting, writing and parsing of text reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    nullif,
    raise_error,
    regexp_extract,
)

from rainledger.functions.dates import year_month

# Both report formats are tab-separated key-value pairs.
DISTRICT_MONTH_FORMAT = (
    "%s - %s\tTotal Precipitation: %.2f hours, Mean Temperature: %.2f°C"
)
WETTEST_MONTH_FORMAT = (
    "Highest Precipitation\tMonth: %02d, Year: %04d, Total Precipitation: %.2f hours"
)

# Anchored at the end of the line so that district names can contain anything, including ' - '.
DISTRICT_MONTH_PATTERN = (
    r"(?s)\A(.*) - (\d{4}-\d{2})\tTotal Precipitation: (-?\d+(?:\.\d+)?) (?:hours|mm), "
    r"Mean Temperature: (-?\d+(?:\.\d+)?)°C\r?\z"
)


def format_district_month_line() -> Column:
    period = year_month("year", "month")
    measure_columns = ("total_precipitation_hours", "mean_temperature")
    return format_string(DISTRICT_MONTH_FORMAT, "district", period, *measure_columns)


def format_wettest_month_line() -> Column:
    return format_string(
        WETTEST_MONTH_FORMAT, "month", "year", "total_precipitation_hours"
    )


def write_report(report: DataFrame, path: str) -> None:
    """Write the ``report_line`` column as UTF-8 text, failing if ``path`` already exists."""
    report.select("report_line").write.mode("errorifexists").text(path)


def read_district_month_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a report into typed rows. A malformed line fails the job and is quoted in the error."""
    lines = spark.read.text(path, lineSep="\n").filter(col("value").rlike(r"\S"))
    parse_error = raise_error(
        concat(lit("not a district-month report line: "), "value")
    )

    def extract_group(index: int) -> Column:
        return regexp_extract("value", DISTRICT_MONTH_PATTERN, index)

    return lines.select(
        extract_group(1).alias("district"),
        coalesce(nullif(extract_group(2), lit("")), parse_error).alias("year_month"),
        extract_group(3).try_cast("double").alias("total_precipitation_hours"),
        extract_group(4).try_cast("double").alias("mean_temperature"),
    )
