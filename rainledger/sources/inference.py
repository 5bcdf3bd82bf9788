"""Schema inference from a full scan of a CSV input, with per-column diagnostics."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, posexplode, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from rainledger.functions.cells import (
    is_blank,
    is_integer,
    is_number,
    split_cells,
    trimmed,
    split_trimmed_cells,
)
from rainledger.schemas import CANONICAL_COLUMN_NAMES
from rainledger.session import create_small_df
from rainledger.sources.binding import positions_in, with_typed_columns
from rainledger.sources.raw_csv import RawCsv

# Ordered widest to narrowest: a column gets the widest type required by any of its values.
SPARK_TYPES = {"string": StringType(), "double": DoubleType(), "integer": LongType()}
DIAGNOSTICS_SCHEMA = (
    "position int, header_name string, column_name string, inferred_type string, "
    "empty_cells bigint, text_cells bigint"
)


@dataclass(frozen=True)
class InferredTable:
    """Typed data (``rows``) and inference diagnostics with one row per column (``evidence``)."""

    rows: DataFrame
    evidence: DataFrame


def infer_table(source: RawCsv, names: Sequence[str] | None = None) -> InferredTable:
    """Infer types for the columns in the first file's header. Any text value forces string type.

    Columns are named from ``names`` by position, or else from their headers, with export headers
    mapped to canonical names. Repeated header lines are dropped.
    """
    first_header = source.headers().agg(
        split_trimmed_cells(min_by("line", "file_name"))
    )
    header = first_header.first()[0] or []
    lines = source.data_lines().filter(~_is_repeated_header(header))
    aliases = dict(
        enumerate(names or (CANONICAL_COLUMN_NAMES.get(name, name) for name in header))
    )

    type_counts = [Counter() for _ in header]
    for position, cell_type, count in _count_cell_types(lines, len(header)).collect():
        type_counts[position][cell_type] = count

    schema, stats = StructType(), []
    for position, (name, counts) in enumerate(zip(header, type_counts)):
        dtype = next(
            (cell_type for cell_type in SPARK_TYPES if counts[cell_type]), "string"
        )
        # Every line has a first cell, so the first column's total equals the line count.
        empty_count = type_counts[0].total() - counts.total() + counts["empty"]
        schema.add(f"column_{position}", SPARK_TYPES[dtype])
        stats.append(
            (
                position,
                name,
                aliases.get(position),
                dtype,
                empty_count,
                counts["string"],
            )
        )

    typed_df = with_typed_columns(lines, schema, positions_in(schema, schema.names))
    columns = (
        col(name).alias(aliases.get(i, name)) for i, name in enumerate(schema.names)
    )
    return InferredTable(
        rows=typed_df.select(*columns),
        evidence=create_small_df(lines.sparkSession, stats, DIAGNOSTICS_SCHEMA),
    )


def _is_repeated_header(header: list[str]) -> Column:
    """Match repeated header lines. The substring check avoids splitting most lines."""
    if not header:
        return lit(False)
    return col("line").contains(header[0]) & (
        split_trimmed_cells("line") == lit(header)
    )


def _count_cell_types(lines: DataFrame, num_columns: int) -> DataFrame:
    """Count cells by position and inferred type for the first ``num_columns`` columns."""
    cell_type = (
        when(~col("cell").contains(".") & is_integer("cell"), "integer")
        .when(is_number("cell") | (trimmed("cell") == "NaN"), "double")
        .when(is_blank("cell"), "empty")
        .otherwise("string")
    )
    cells = posexplode(F.slice(split_cells("line"), 1, num_columns)).alias(
        "position", "cell"
    )
    return lines.select(cells).groupBy("position", cell_type).count()
