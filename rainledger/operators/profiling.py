"""Descriptive statistics. Each operator makes a single pass regardless of the column count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from rainledger.functions.numbers import finite_or_null, percentage
from rainledger.operators.columns import all_finite, stack


def percentage_where(
    df: DataFrame,
    condition: Column,
    keys: Sequence[str] = (),
    places: int | None = None,
) -> DataFrame:
    """Return ``row_count``, ``matching_rows`` and the matching ``percentage`` for each group.

    Rows where the condition is null count in the denominator only.
    """
    counts = df.groupBy(*keys).agg(
        count("*").alias("row_count"), count_if(condition).alias("matching_rows")
    )
    return counts.withColumn(
        "percentage", percentage("matching_rows", "row_count", places)
    )


def describe_measures(
    df: DataFrame, measures: Sequence[str], among: Column | None = None
) -> DataFrame:
    """Return one row per measure with its counts, mean, sample standard deviation, min and max.

    ``row_count`` counts all rows and ``selected_rows`` counts those matching ``among``. The other
    statistics cover only the selected rows and treat non-finite values as null.
    """
    among = lit(True) if among is None else among

    def build_stats(measure: str) -> Column:
        value = when(among, finite_or_null(measure)).cast("double")
        return struct(
            lit(measure).alias("measure"),
            count("*").alias("row_count"),
            count_if(among).alias("selected_rows"),
            count(value).alias("value_count"),
            (count_if(among) - count(value)).alias("null_count"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return df.agg(array(*map(build_stats, measures)).alias("rows")).select(
        inline("rows")
    )


def correlations(df: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """Return each feature's Pearson correlation with the label, or null if either is constant."""

    def pearson_corr(feature: str) -> Column:
        both_finite = all_finite([feature, label_col])
        x = when(both_finite, col(feature))
        y = when(both_finite, col(label_col))
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return when(
            both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )

    wide_df = df.agg(*(pearson_corr(feature).alias(feature) for feature in features))
    return wide_df.select(
        stack("feature", {name: {"correlation": col(name)} for name in features})
    )


def distinct_values(df: DataFrame, col_name: str) -> DataFrame:
    """Return the column's distinct non-null values."""
    return df.select(col_name).dropna().distinct()


def distinct_count(df: DataFrame, col_name: str) -> Column:
    """Return the column's exact distinct count as a scalar subquery usable in any DataFrame."""
    return df.agg(count_distinct(col_name)).scalar()
