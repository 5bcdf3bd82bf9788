"""Spatial and temporal validation and regularisation tuning of linear evapotranspiration models."""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from rainledger.analyses.readings import (
    filter_valid_dates,
    select_districts,
    with_location,
)
from rainledger.functions.dates import season
from rainledger.models.cases import FEATURES, PREDICTION, filter_complete_readings
from rainledger.models.estimators import fit_least_squares, predict
from rainledger.models.evaluation import error_metrics
from rainledger.models.moments import (
    Moments,
    compute_moments,
    pool_moments,
    solve_least_squares,
)
from rainledger.session import create_small_df

REG_PARAM_GRID = (0.001, 0.01, 0.1)
ELASTIC_NET_PARAM_GRID = (0.0, 0.5, 1.0)


def errors_by_district(samples: DataFrame, locations: DataFrame) -> DataFrame:
    """Return per-district errors of a global least-squares model. A null district means unknown."""
    scored_df = with_location(
        predict(fit_least_squares(samples), samples),
        select_districts(locations),
        "left",
    )
    return error_metrics(scored_df, ["district"]).drop("r2")


def leave_one_year_out(samples: DataFrame) -> DataFrame:
    """Evaluate each year with a least-squares model fitted on all other years, in two passes."""
    moments_by_year = Moments.by(samples, F.year("obs_date"))
    rows = []
    for year in moments_by_year:
        train_moments = Moments.pooled(
            m for other, m in moments_by_year.items() if other != year
        )
        if train_moments.determines_one_fit():
            fit = train_moments.least_squares()
            rows.append((year, train_moments.count, fit.intercept, fit.slopes))
        else:
            rows.append((year, train_moments.count, None, None))
    schema = "year int, training_cases bigint, intercept double, slopes array<double>"
    # Safe to broadcast: years have four digits, so this table has fewer than 10,000 rows.
    coefficients_df = broadcast(create_small_df(samples.sparkSession, rows, schema))

    terms = (col("slopes")[i] * col(feature) for i, feature in enumerate(FEATURES))
    scored_df = (
        samples.withColumn("year", F.year("obs_date"))
        .join(coefficients_df, "year")
        .withColumn(PREDICTION, sum(terms, col("intercept")))
    )
    return error_metrics(scored_df, ["year", "training_cases"]).select(
        "year",
        "training_cases",
        col("cases").alias("validation_cases"),
        "rmse",
        "mae",
        "r2",
    )


def cross_validate(
    samples: DataFrame,
    reg_params: Sequence[float] = REG_PARAM_GRID,
    l1_ratios: Sequence[float] = ELASTIC_NET_PARAM_GRID,
    num_folds: int = 3,
) -> DataFrame:
    """Cross-validate the elastic net parameter grid in one pass. Empty if any fold is too small.

    Folds contain whole years to avoid leakage between correlated days of the same year.
    """
    moments_by_fold = Moments.by(samples, F.year("obs_date") % num_folds)
    results = []
    if len(moments_by_fold) == num_folds and all(
        m.count >= 2 for m in moments_by_fold.values()
    ):
        sample_count = sum(m.count for m in moments_by_fold.values())
        for reg_param, l1_ratio in product(reg_params, l1_ratios):
            squared_error = 0.0
            for fold, held_out in moments_by_fold.items():
                train_moments = Moments.pooled(
                    m for other, m in moments_by_fold.items() if other != fold
                )
                squared_error += held_out.squared_error(
                    train_moments.elastic_net(reg_param, l1_ratio)
                )
            results.append(
                (math.sqrt(squared_error / sample_count), reg_param, l1_ratio)
            )
    best = min(results, default=None)
    rows = [(reg, l1, rmse, (rmse, reg, l1) == best) for rmse, reg, l1 in results]
    schema = "penalty double, mix double, cv_rmse double, is_best boolean"
    return create_small_df(samples.sparkSession, rows, schema)


def fit_by_district(
    weather: DataFrame, locations: DataFrame, min_samples: int = 50
) -> DataFrame:
    """Fit a least-squares model per district and season with at least ``min_samples`` samples."""
    samples = filter_valid_dates(filter_complete_readings(weather))
    keys = ["district", "season"]
    location_moments = compute_moments(
        samples, "location_id", season("month").alias("season")
    )
    district_moments = pool_moments(
        location_moments.join(select_districts(locations), "location_id"), keys
    )
    return solve_least_squares(
        district_moments.filter(col("cases") >= min_samples), keys
    )
