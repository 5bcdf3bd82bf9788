"""Helpers for deriving, renaming and cleaning columns, and related row filters."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from rainledger.functions.numbers import finite_or_null, is_finite


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns that are expensive to compute, evaluating each once per row.

    Catalyst inlines a projected expression into every filter that uses it, which doubles the cost
    of parsing. Generator output is not inlined, and filters on the other columns are still pushed
    down to the scan.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def all_finite(col_names: Sequence[str]) -> Column:
    return reduce(and_, map(is_finite, col_names))


def filter_finite_rows(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Keep rows that have a finite value in all of the given columns."""
    return df.filter(all_finite(col_names))


def with_constant_columns(
    df: DataFrame, values: Mapping[str, float | None]
) -> DataFrame:
    """Add or replace columns with constant double values."""
    return df.withColumns(
        {name: lit(value).cast("double") for name, value in values.items()}
    )


def stack(label_col: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Build a generator that unpivots one row into several, with each key in ``label_col``."""
    return inline(
        array(
            *(
                struct(
                    lit(key).alias(label_col),
                    *(v.alias(name) for name, v in row.items())
                )
                for key, row in rows.items()
            )
        )
    )
