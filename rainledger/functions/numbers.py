"""Missing value handling, exact aggregation and rounding.

A floating-point sum depends on task completion order, which can change a rounded value or a
tie-break between runs. Totals that are rounded or ranked are therefore computed as exact decimals,
with inputs rounded to six decimal places, and cast to double only at the end.

A *partial aggregate* is a struct holding such a sum and its count. Partial aggregates can be
merged to roll small groups up into larger ones.
"""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, expr, struct, try_divide, when

from rainledger.functions import ColumnOrName, as_column

# Dividing this type by a count gives a quotient with 16 decimal places.
EXACT_TYPE = "decimal(28,6)"

# Integer parts are summed as three limbs of this many bits, so large row counts do not overflow.
_LIMB_BITS = 21
# Values of at least this magnitude, such as the fill value 9.97e36, are too large for integer sums.
# They are summed as doubles, scaled down by this factor so that even the largest have a finite mean.
_OVERFLOW_THRESHOLD = 2.0**62


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so NaN is excluded."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def above(value: ColumnOrName, threshold: Column | float) -> Column:
    """Check whether a value is finite and exceeds ``threshold``; a bare ``>`` would match NaN."""
    value = as_column(value)
    return (value > threshold) & (value < math.inf)


def sum_and_count(col_name: str) -> Column:
    """Compute a partial aggregate holding the sum and count of a column's finite values.

    Integer parts and millionths are summed separately. Integer sums are order-independent and use
    primitive aggregation buffers, which is several times faster than summing decimals.
    """
    in_range_value = f"if(abs({col_name}) < {_OVERFLOW_THRESHOLD!r}D, {col_name}, null)"
    integer_part = f"bigint(rint({in_range_value}))"
    limb_base = 1 << _LIMB_BITS
    low, middle, high, millionths = (
        f"cast(sum({part}) AS decimal(19,0))"
        for part in (
            f"{integer_part} % {limb_base}",
            f"{integer_part} div {limb_base} % {limb_base}",
            f"{integer_part} div {limb_base**2}",
            f"bigint(rint(({in_range_value} - rint({in_range_value})) * 1e6))",
        )
    )
    integer_sum = f"cast(({high} * {limb_base} + {middle}) * {limb_base} + {low} AS decimal(31,0))"
    is_finite_sql = f"abs({col_name}) < double('inf')"
    overflow_sum = f"sum(if(abs({col_name}) >= {_OVERFLOW_THRESHOLD!r}D AND {is_finite_sql}, {col_name} / {_OVERFLOW_THRESHOLD!r}D, 0D))"
    return expr(
        f"struct(coalesce({integer_sum} + {millionths} * 0.000001, 0) AS exact, "
        f"{overflow_sum} AS huge, count_if({is_finite_sql}) AS count)"
    )


def pooled(col_name: str, window: WindowSpec | None = None) -> Column:
    """Merge a column of partial aggregates per group, or over ``window`` if given."""
    sums = {field: F.sum(f"{col_name}.{field}") for field in ("exact", "huge", "count")}
    return struct(
        *((s.over(window) if window else s).alias(field) for field, s in sums.items())
    )


def finalize_sum(partial_agg: ColumnOrName, places: int | None = None) -> Column:
    """Return a partial aggregate's sum as a double, optionally rounded, or null if it is empty."""
    partial_agg = as_column(partial_agg)
    exact = (
        partial_agg["exact"]
        if places is None
        else F.round(partial_agg["exact"], places)
    )
    return when(
        partial_agg["count"] > 0,
        exact.cast("double") + partial_agg["huge"] * _OVERFLOW_THRESHOLD,
    )


def finalize_mean(partial_agg: ColumnOrName, places: int | None = None) -> Column:
    """Return a partial aggregate's mean as a double, optionally rounded, or null if it is empty."""
    partial_agg = as_column(partial_agg)
    overflow_part = (
        try_divide(partial_agg["huge"], partial_agg["count"]) * _OVERFLOW_THRESHOLD
    )
    return (
        exact_ratio(partial_agg["exact"], partial_agg["count"], places) + overflow_part
    )


def deviation_from_mean(
    value: ColumnOrName, partial_agg: ColumnOrName, places: int = 2
) -> Column:
    """Subtract a partial aggregate's mean from a value, rounding only once."""
    value = as_column(value)
    partial_agg = as_column(partial_agg)
    mean = try_divide(partial_agg["exact"].try_cast(EXACT_TYPE), partial_agg["count"])
    exact = when(
        partial_agg["huge"] == 0,
        round_half_up(value.try_cast(EXACT_TYPE) - mean, places),
    )
    return coalesce(exact, value - finalize_mean(partial_agg))


def exact_sum(col_name: str, places: int | None = None) -> Column:
    """Aggregate function: return the sum of the finite values, or null if there are none."""
    return finalize_sum(sum_and_count(col_name), places)


def exact_mean(col_name: str, places: int | None = None) -> Column:
    """Aggregate function: return the mean of the finite values, or null if there are none."""
    return finalize_mean(sum_and_count(col_name), places)


def value_count(value: ColumnOrName) -> Column:
    """Aggregate function: return the number of finite values."""
    return count_if(is_finite(value))


def exact_ratio(
    total: ColumnOrName, count: ColumnOrName, places: int | None = None
) -> Column:
    """Compute ``total / count`` with decimal division and rounding, so equal fractions match.

    Returns null if the count is 0. Totals of 10^22 or more fall back to double division.
    """
    total = as_column(total)
    ratios = (
        try_divide(total.try_cast(sql_type), count)
        for sql_type in (EXACT_TYPE, "double")
    )
    return coalesce(
        *(
            r.cast("double") if places is None else round_half_up(r, places)
            for r in ratios
        )
    )


def round_half_up(value: ColumnOrName, places: int = 2) -> Column:
    """Round a value, with ties away from zero, and cast it to double."""
    return F.round(value, places).cast("double")


def percentage(
    count: ColumnOrName, total: ColumnOrName, places: int | None = None
) -> Column:
    """Return ``count`` as a percentage of ``total``. With ``places``, round the exact fraction."""
    scaled_count = as_column(count) * 100
    if places is None:
        return try_divide(scaled_count, total)
    return exact_ratio(scaled_count, total, places)
