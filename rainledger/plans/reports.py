"""Reports generated directly from raw CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rainledger import text_reports
from rainledger.analyses import monthly, temperature
from rainledger.analyses.readings import MONTH_KEY
from rainledger.filesystem import require_input_outside_output, require_new_folder
from rainledger.sinks.files import read_csv, write_csv, write_single_csv
from rainledger.sources.raw_csv import open_csv
from rainledger.sources.tables import table_path
from rainledger.sources.weather_csv import (
    read_location_names,
    read_measure,
    read_weather,
)
from rainledger.thresholds import HIGH_RADIATION_MJ
from rainledger.workspace import materialize, make_unique_shared_path

log = logging.getLogger(__name__)

# Text used to identify each measure's column in a CSV header.
RADIATION_HEADER = "shortwave"
MAX_TEMPERATURE_HEADER = "temperature_2m_max"


def write_district_monthly_report(
    spark: SparkSession, weather_path: str, location_path: str, output: str
) -> DataFrame:
    """Write a text report of precipitation hours and mean temperature per location and month."""
    require_new_folder(spark, output)
    weather_df = read_weather(open_csv(spark, weather_path), monthly.TOTALS_INPUT)
    location_names_df = read_location_names(open_csv(spark, location_path))
    monthly_df = monthly.district_monthly_weather(weather_df, location_names_df)
    report_df = materialize(monthly_df).withColumn(
        "report_line", text_reports.format_district_month_line()
    )
    text_reports.write_report(report_df.orderBy(*MONTH_KEY), output)
    return report_df


def write_wettest_month_report(
    spark: SparkSession, weather_path: str, output: str
) -> DataFrame:
    """Write a one-line report of the month with the most precipitation hours across locations."""
    require_new_folder(spark, output)
    weather_df = read_weather(
        open_csv(spark, weather_path), ["date_str", "precipitation_hours"]
    )
    wettest_month_df = materialize(monthly.wettest_month(weather_df))
    report_df = wettest_month_df.withColumn(
        "report_line", text_reports.format_wettest_month_line()
    )
    text_reports.write_report(report_df, output)
    return report_df


def export_district_report(
    spark: SparkSession, report_path: str, output: str
) -> DataFrame:
    """Convert a district-month text report into a CSV table with typed columns."""
    require_new_folder(spark, output)
    report_df = text_reports.read_district_month_report(spark, report_path)
    write_csv(report_df, output)
    return read_csv(spark, output, report_df.schema)


def write_radiation_share(
    spark: SparkSession,
    weather_path: str,
    output: str,
    threshold: float = HIGH_RADIATION_MJ,
) -> DataFrame:
    """Overwrite ``output`` with a CSV file of each month's share of high-radiation readings."""
    require_input_outside_output(spark, weather_path, output)
    weather_df = read_measure(
        open_csv(spark, weather_path), "shortwave_radiation", RADIATION_HEADER
    )
    shares_df = monthly.high_radiation_share(weather_df, threshold).select(
        "year", "month", "percentage"
    )
    write_single_csv(shares_df, output, order=["year", "month"])
    return read_csv(spark, output, shares_df.schema)


def write_hottest_month_weeks(
    spark: SparkSession, weather_path: str, output: str
) -> DataFrame:
    """Overwrite ``output`` with a CSV file of the weekly maxima in each year's hottest month."""
    require_input_outside_output(spark, weather_path, output)
    weather_df = read_measure(
        open_csv(spark, weather_path), "temp_max", MAX_TEMPERATURE_HEADER
    )
    weekly_df = temperature.filter_hottest_month_weeks(
        temperature.aggregate_weekly_temperatures(weather_df)
    )
    weekly_df = materialize(weekly_df)
    for year, month, mean in sorted(
        set(weekly_df.select("year", "month", "avg_max_temp").collect())
    ):
        log.info(
            "hottest month of %d: %d, with a mean daily maximum of %s °C",
            year,
            month,
            mean,
        )
    weekly_max_df = weekly_df.drop("avg_max_temp")
    write_single_csv(weekly_max_df, output, order=["year", "month", "week_of_month"])
    return weekly_max_df


def district_monthly_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the district-month text report from the weather and location lines in ``data_dir``."""
    return write_district_monthly_report(
        spark,
        table_path(data_dir, "weather_lines"),
        table_path(data_dir, "location_lines"),
        output or make_unique_shared_path(spark, "district-monthly-report"),
    )


def wettest_month_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the wettest-month text report from the weather lines in ``data_dir``."""
    output = output or make_unique_shared_path(spark, "wettest-month-report")
    return write_wettest_month_report(
        spark, table_path(data_dir, "weather_lines"), output
    )


def high_radiation_share(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the monthly share of high-radiation readings from the weather lines in ``data_dir``."""
    output = output or make_unique_shared_path(spark, "radiation-share")
    return write_radiation_share(spark, table_path(data_dir, "weather_lines"), output)


def hottest_month_weekly_max(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the hottest months' weekly maxima from the weather lines in ``data_dir``."""
    output = output or make_unique_shared_path(spark, "hottest-month-weeks")
    return write_hottest_month_weeks(
        spark, table_path(data_dir, "weather_lines"), output
    )
