"""Parsing and validation of raw weather and location CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from rainledger.functions.cells import is_blank
from rainledger.functions.dates import parse_date
from rainledger.operators.ranking import latest_per_key
from rainledger.schemas import LOCATIONS, CANONICAL_COLUMN_NAMES, WEATHER
from rainledger.sources.binding import (
    Header,
    positions_in,
    read_columns,
    with_typed_columns,
)
from rainledger.sources.raw_csv import RawCsv

# A line must have all cells through precipitation_hours, the last one the monthly report needs.
MIN_CELLS = WEATHER.names.index("precipitation_hours") + 1


def read_weather(
    source: RawCsv, columns: Sequence[str] = tuple(WEATHER.names)
) -> DataFrame:
    """Parse data lines by column position. Invalid cells become null without affecting others."""
    return read_columns(source, WEATHER, positions_in(WEATHER, columns))


def read_weather_by_header(source: RawCsv, columns: Sequence[str]) -> DataFrame:
    """Read the given columns, matching on either export headers or canonical names."""
    export_headers = {
        canonical: header for header, canonical in CANONICAL_COLUMN_NAMES.items()
    }
    headers = {
        name: Header.named(name, export_headers.get(name, name)) for name in columns
    }
    return read_columns(source, WEATHER, headers)


def read_measure(source: RawCsv, measure: str, header_fragment: str) -> DataFrame:
    """Read ``date_str`` and one measure. Exactly one header must contain ``header_fragment``."""
    date_position = WEATHER.names.index("date_str")
    columns = {"date_str": date_position, measure: Header.containing(header_fragment)}
    return read_columns(source, WEATHER, columns)


def read_locations(
    source: RawCsv, columns: Sequence[str] = tuple(LOCATIONS.names)
) -> DataFrame:
    """Return the latest row with a city name per ``location_id``, by file name and line number."""
    lines = source.numbered_lines().filter(col("line_no") != 1)
    typed_df = with_typed_columns(lines, LOCATIONS, positions_in(LOCATIONS, columns))
    valid_df = typed_df.filter(
        col("location_id").isNotNull() & (col("city_name") != "")
    )
    order = ["file_name", "line_no"]
    return latest_per_key(
        valid_df.select(*columns, *order), ["location_id"], order
    ).drop(*order)


def read_location_names(source: RawCsv) -> DataFrame:
    """Read the ``location_id`` to ``city_name`` lookup table."""
    return read_locations(source, ["location_id", "city_name"])


def parse_lines(
    lines: DataFrame, columns: Sequence[str] = tuple(WEATHER.names)
) -> DataFrame:
    """Add typed columns, ``obs_date`` and a ``fault`` code for short lines or invalid keys.

    ``columns`` must include ``location_id`` and ``date_str``.
    """
    typed_df = with_typed_columns(lines, WEATHER, positions_in(WEATHER, columns))
    error_code = (
        when(col("cell_count") < MIN_CELLS, "short")
        .when(col("location_id").isNull(), "bad_id")
        .when(col("obs_date").isNull(), "bad_date")
    )
    return typed_df.withColumn("obs_date", parse_date("date_str")).withColumn(
        "fault", error_code
    )


def validate_lines(source: RawCsv) -> DataFrame:
    """Parse every line and add a ``status`` of 'valid' or the first rejection reason."""
    status = coalesce(
        when(col("line_no") == 1, "header").when(is_blank("line"), "blank"),
        "fault",
        when(col("temp_mean").isNull(), "bad_temperature"),
        when(col("precipitation_hours").isNull(), "bad_precipitation"),
        lit("valid"),
    )
    return parse_lines(source.numbered_lines()).withColumn("status", status)
