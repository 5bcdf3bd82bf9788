"""Measure data drift and residual drift relative to a model's training data."""

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rainledger.models.cases import LABEL, MEASURES, PREDICTION
from rainledger.models.estimators import predict
from rainledger.session import create_small_df

RESIDUAL = "residual"

# Number of approximate quantiles per distribution; keeps the KS distance error within 0.003.
_QUANTILES = 500
_SKETCH_ACCURACY = 2000

_REPORT_SCHEMA = (
    "year int, measure string, training_cases bigint, new_cases bigint, "
    "mean_shift double, distance double"
)


def drift_by_year(
    model: Transformer | None, training: DataFrame, new_samples: DataFrame
) -> DataFrame:
    """Compare each year's new samples with the training set on every measure and the residual.

    Returns the mean shift and Kolmogorov-Smirnov ``distance``, or no rows if ``model`` is None.
    Each input is scanned once, and only summary sketches are shuffled or collected.
    """
    rows = []
    for baseline in _collect_profiles(model, training, lit(None)) if model else ():
        for current in _collect_profiles(model, new_samples, F.year("obs_date")):
            for name in (*MEASURES, RESIDUAL):
                mean_shift = current[name].mean - baseline[name].mean
                distance = _ks_distance(
                    baseline[name].quantiles, current[name].quantiles
                )
                rows.append(
                    (
                        current.year,
                        name,
                        baseline.cases,
                        current.cases,
                        mean_shift,
                        distance,
                    )
                )
    return create_small_df(training.sparkSession, rows, _REPORT_SCHEMA)


def _collect_profiles(
    model: Transformer, samples: DataFrame, year: Column
) -> list[Row]:
    percentiles = ", ".join(f"{(i + 0.5) / _QUANTILES}D" for i in range(_QUANTILES))
    aggregates = (
        f"struct(avg({name}) AS mean, "
        f"percentile_approx({name}, array({percentiles}), {_SKETCH_ACCURACY}) AS quantiles) AS {name}"
        for name in (*MEASURES, RESIDUAL)
    )
    scored = predict(model, samples).withColumn(RESIDUAL, col(LABEL) - col(PREDICTION))
    grouped = scored.groupBy(year.cast("int").alias("year"))
    return sorted(
        grouped.agg(count("*").alias("cases"), *map(expr, aggregates)).collect()
    )


def _ks_distance(left: list[float], right: list[float]) -> float:
    left_ranks, right_ranks = (
        np.searchsorted(quantiles, left + right, "right") for quantiles in (left, right)
    )
    return float(np.abs(left_ranks - right_ranks).max() / _QUANTILES)
