"""What-if analysis of the rain, sunshine and wind that keep evapotranspiration (ET) below a target.

Temperature and radiation are fixed at their means on low-ET days. A model then predicts which
combinations of the other three features stay below the target. Any fitted model is supported.
"""

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    first,
    lit,
    try_divide,
    when,
)

from rainledger.analyses.readings import filter_valid_dates, select_districts
from rainledger.functions.numbers import percentage
from rainledger.models.cases import (
    FREE_FEATURES,
    LABEL,
    MEASURES,
    FIXED_FEATURES,
    PREDICTION,
    filter_complete_readings,
)
from rainledger.models.estimators import predict
from rainledger.operators.columns import with_constant_columns
from rainledger.operators.profiling import describe_measures
from rainledger.thresholds import LOW_ET_MM

STATISTICS = ("mean_value", "stddev_value", "min_value", "max_value")
FIXED_NAMES = {"temp_mean": "fixed_temp", "shortwave_radiation": "fixed_radiation"}
TARGET_ACHIEVED = "TARGET ACHIEVED"
TARGET_NOT_MET = "TARGET NOT MET"


def profile_low_et(samples: DataFrame, target: float = LOW_ET_MM) -> DataFrame:
    """Return summary statistics per measure for samples with observed ET below the target."""
    return describe_measures(samples, MEASURES, among=col(LABEL) < target).select(
        "measure",
        col("row_count").alias("cases"),
        col("selected_rows").alias("low_cases"),
        percentage("selected_rows", "row_count").alias("low_pct"),
        *STATISTICS,
    )


def profile_low_et_by_district_month(
    weather: DataFrame, locations: DataFrame, target: float = LOW_ET_MM
) -> DataFrame:
    """Return the frequency and mean weather of low-ET days per district and calendar month."""
    is_low = col(LABEL) < target
    low_sums = (F.sum(when(is_low, col(name))).alias(name) for name in FREE_FEATURES)
    low_means = (
        try_divide(F.sum(name), F.sum("low")).alias(name) for name in FREE_FEATURES
    )
    return (
        filter_valid_dates(filter_complete_readings(weather))
        .groupBy("location_id", "month")
        .agg(count("*").alias("rows"), count_if(is_low).alias("low"), *low_sums)
        .join(select_districts(locations), "location_id")
        .groupBy("district", "month")
        .agg(
            F.sum("rows").alias("cases"),
            F.sum("low").alias("low_cases"),
            percentage(F.sum("low"), F.sum("rows")).alias("low_pct"),
            *low_means,
        )
    )


def baseline(
    samples: DataFrame, model: Transformer | None, target: float = LOW_ET_MM
) -> DataFrame:
    """Score mean low-ET rain, sunshine and wind at the overall mean temperature and radiation.

    Returns one row, which includes each measure's overall mean in a ``typical_`` column, or no
    rows if there are no low-ET samples.
    """
    is_low = col(LABEL) < target
    means_df = samples.agg(
        bool_or(is_low).alias("any_low"),
        *(_mean_where(name, is_low) for name in FREE_FEATURES),
        *(avg(name).alias(name) for name in FIXED_FEATURES),
        *(avg(name).alias(f"typical_{name}") for name in MEASURES),
    )
    scored_df = predict(model, means_df.filter("any_low")).drop(
        "any_low", *FIXED_FEATURES
    )
    return scored_df.withColumn("target_met", col(PREDICTION) < target)


def fixed_values(
    samples: DataFrame, target: float = LOW_ET_MM
) -> dict[str, float | None]:
    """Return each fixed feature's mean over the low-ET samples (``None`` if there are none)."""
    low_et_df = samples.filter(col(LABEL) < target)
    return (
        low_et_df.agg(*(avg(name).alias(name) for name in FIXED_FEATURES))
        .first()
        .asDict()
    )


def what_if(
    samples: DataFrame,
    model: Transformer | None,
    fixed: Mapping[str, float | None],
    target: float = LOW_ET_MM,
) -> DataFrame:
    """Score all samples with the ``fixed`` values substituted. Empty if any value is ``None``."""
    scenario_df = with_constant_columns(samples, fixed).filter(
        lit(None not in fixed.values())
    )
    return predict(model, scenario_df).withColumn(
        "below_target", col(PREDICTION) < target
    )


def profile_what_if(scored_df: DataFrame) -> DataFrame:
    """Summarise each free feature and the prediction over :func:`what_if` rows below the target."""
    stats_df = describe_measures(
        scored_df, [*FREE_FEATURES, PREDICTION], col("below_target")
    )
    return stats_df.filter(col("row_count") > 0).select(
        "measure",
        col("row_count").alias("cases"),
        col("selected_rows").alias("valid_cases"),
        percentage("selected_rows", "row_count").alias("success_pct"),
        *STATISTICS,
    )


def recommend(
    scored_df: DataFrame, model: Transformer | None, target: float = LOW_ET_MM
) -> DataFrame:
    """Average the features of the :func:`what_if` rows below the target and score the result.

    For a nonlinear model, the prediction at the mean differs from the mean of the predictions.
    """
    is_valid = col("below_target")
    means_df = scored_df.agg(
        count("*").alias("cases"),
        count_if(is_valid).alias("valid_cases"),
        *(first(name).alias(name) for name in FIXED_FEATURES),
        *(_mean_where(name, is_valid) for name in FREE_FEATURES),
    )
    status = when(col(PREDICTION) < target, TARGET_ACHIEVED).otherwise(TARGET_NOT_MET)
    recommendation_df = predict(model, means_df.filter(col("cases") > 0))
    return recommendation_df.withColumn("status", status).withColumnsRenamed(
        FIXED_NAMES
    )


def _mean_where(col_name: str, condition: Column) -> Column:
    return avg(when(condition, col(col_name))).alias(col_name)
