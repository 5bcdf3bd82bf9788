"""Helpers for comparing Spark results against DuckDB."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "BOOLEAN": "boolean",
}


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    expected_types = [
        SPARK_TYPES.get(str(sql_type), str(sql_type)) for sql_type in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _normalize_row(row: Sequence) -> tuple:
    """Convert timestamps to UTC: Spark's are naive local times and DuckDB's are timezone-aware."""
    return tuple(
        v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so that floating-point error rarely affects row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{value + math.pi:.7g}" for value in row if isinstance(value, float)
    ]
    return exact_values, [value is None for value in row], rounded_floats
