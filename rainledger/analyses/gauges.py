"""Detect bias by comparing gauges at the same location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, try_divide, when

from rainledger.analyses.readings import DAY_KEY, filter_valid_keys
from rainledger.errors import UsageError
from rainledger.functions.numbers import finite_or_null
from rainledger.operators.columns import stack
from rainledger.operators.joins import lookup_join
from rainledger.workspace import materialize

COMPARED_MEASURES = (
    "temp_mean",
    "precipitation_sum",
    "wind_speed",
    "shortwave_radiation",
)

# A gauge is biased if it deviates in the same direction on at least this percentage of days,
# given a sample of at least MIN_COMPARED_DAYS.
CONSISTENT_BIAS_PERCENT = 90
MIN_COMPARED_DAYS = 30

_DIFFERENCE_METRICS = ("compared_days", "days_above", "days_below", "mean_difference")
# Smaller differences are treated as floating-point error in the mean of the other gauges.
_TOLERANCE = 1e-7


def compare_gauges(
    gauge_readings: DataFrame,
    measures: Sequence[str] = COMPARED_MEASURES,
    min_days: int = MIN_COMPARED_DAYS,
    steady_percent: int = CONSISTENT_BIAS_PERCENT,
) -> DataFrame:
    """Compare each gauge with the mean of the other gauges at its location, per measure.

    A gauge's daily value is the mean of its finite readings. A day is compared only if another
    gauge also has a value. ``bias`` is 'high' or 'low' if the gauge deviates in that direction on
    at least ``steady_percent`` percent of ``min_days`` or more compared days, and null otherwise.
    With few gauges, a faulty one can cause false positives for the others. The faulty gauge has
    the largest absolute ``mean_difference``, unless there are only two.

    The leave-one-out mean is derived from the daily total minus the gauge's own value, which
    avoids a pairwise self-join.
    """
    if not 50 < steady_percent <= 100:
        raise UsageError("steady_percent must be above 50 and at most 100")
    means = (avg(finite_or_null(name)).alias(name) for name in measures)
    daily_means = materialize(
        filter_valid_keys(gauge_readings).groupBy(*DAY_KEY, "gauge_id").agg(*means)
    )
    totals = daily_means.groupBy(*DAY_KEY).agg(
        count("*").alias("gauges"),
        *(F.sum(name).alias(f"{name}_total") for name in measures),
        *(count(name).alias(f"{name}_count") for name in measures),
    )
    comparisons = (
        lookup_join(daily_means, materialize(totals.filter(col("gauges") > 1)), DAY_KEY)
        .groupBy("location_id", "gauge_id")
        .agg(*(_aggregate_differences(name).alias(name) for name in measures))
    )

    def has_consistent_bias(count_column: str) -> Column:
        has_enough_days = col("compared_days") >= min_days
        return has_enough_days & (
            100 * col(count_column) >= steady_percent * col("compared_days")
        )

    metrics_by_measure = {
        name: {metric: col(name)[metric] for metric in _DIFFERENCE_METRICS}
        for name in measures
    }
    bias = when(has_consistent_bias("days_above"), "high").when(
        has_consistent_bias("days_below"), "low"
    )
    return (
        comparisons.select(
            "location_id", "gauge_id", stack("measure", metrics_by_measure)
        )
        .filter(col("compared_days") > 0)
        .withColumn("bias", bias)
    )


def _aggregate_differences(measure: str) -> Column:
    """Aggregate one measure's differences into a struct of ``_DIFFERENCE_METRICS``."""
    value = col(measure)
    difference = value - try_divide(
        col(f"{measure}_total") - value, col(f"{measure}_count") - 1
    )
    metrics = (
        count(difference),
        count_if(difference > _TOLERANCE),
        count_if(difference < -_TOLERANCE),
        avg(difference),
    )
    return struct(
        *(metric.alias(name) for metric, name in zip(metrics, _DIFFERENCE_METRICS))
    )
