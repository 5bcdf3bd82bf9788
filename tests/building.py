"""Builders for small test tables. All values are synthetic."""

import csv
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rainledger.schemas import CANONICAL_COLUMN_NAMES, WEATHER
from rainledger.sources.tables import TABLES, table_path

_RAW_HEADER_BY_COLUMN = {
    column: header for header, column in CANONICAL_COLUMN_NAMES.items()
}
WEATHER_HEADER = ",".join(
    _RAW_HEADER_BY_COLUMN.get(name, name) for name in WEATHER.names
)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    rows = list(rows)
    unknown_columns = {column for row in rows for column in row} - set(
        TABLES[name].names
    )
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def make_reading(
    location_id: int | None, date_str: str | None, **measures: float | None
) -> dict:
    return {"location_id": location_id, "date_str": date_str, **measures}


def make_delivery(
    delivery_id: int, hour_offset: int, *key: int | str | None, **measures: float | None
) -> dict:
    received_at = datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(
        hours=hour_offset
    )
    return {
        "delivery_id": delivery_id,
        "received_at": received_at,
        **make_reading(*key, **measures),
    }


def place(location_id: int, city_name: str | None, **attributes: object) -> dict:
    return {"location_id": location_id, "city_name": city_name, **attributes}


def month(
    district: str | None, year: int | None, month_number: int | None, **measures: object
) -> dict:
    return {"district": district, "year": year, "month": month_number, **measures}


def make_weather_line(
    location_id: object, date_str: object, cells: int = 21, **measures: object
) -> str:
    reading = make_reading(location_id, date_str, **measures)
    fields = (
        "" if reading.get(name) is None else str(reading[name])
        for name in WEATHER.names
    )
    return ",".join(list(fields)[:cells])


def lines(files: Mapping[str, Iterable[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]


def write_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in content).encode())
    return str(folder)


def read_output_lines(folder: Path | str) -> list[str]:
    """Read all lines from a Spark output directory in part-file order."""
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def read_output_rows(folder: Path | str) -> list[dict[str, str]]:
    """Read the rows from an output directory containing a single CSV file."""
    return list(csv.DictReader(read_output_lines(folder)))
