"""Evaluation metrics, coefficients and feature importances for fitted models."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from rainledger.functions.numbers import round_half_up
from rainledger.models.cases import FEATURES, LABEL, PREDICTION
from rainledger.models.estimators import predict
from rainledger.models.moments import LinearFit
from rainledger.operators.profiling import correlations
from rainledger.session import run_concurrently, create_small_df

# Absolute correlation thresholds above which a correlation is rated strong or moderate.
STRONG_CORRELATION = 0.5
MODERATE_CORRELATION = 0.3

INTERCEPT = "Intercept"


def feature_correlations(samples: DataFrame) -> DataFrame:
    """Compute each feature's correlation with the label, rounded to four decimal places.

    Strength and direction are classified before rounding.
    """
    r = col("correlation")
    strength = (
        when(F.abs(r) > STRONG_CORRELATION, "Strong")
        .when(F.abs(r) > MODERATE_CORRELATION, "Moderate")
        .when(r.isNotNull(), "Weak")
    )
    return correlations(samples, FEATURES, LABEL).select(
        "feature",
        round_half_up(r, 4).alias("correlation"),
        strength.alias("strength"),
        when(r > 0, "Positive").when(r <= 0, "Negative").alias("direction"),
    )


def error_metrics(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute per-group count, label and prediction means, RMSE, MAE and R-squared in one pass."""
    error = col(LABEL) - col(PREDICTION)
    mse = avg(error * error)
    r2 = 1 - try_divide(mse, var_pop(LABEL))
    return scored.groupBy(*group_cols).agg(
        count("*").alias("cases"),
        avg(LABEL).alias("mean_observed"),
        avg(PREDICTION).alias("mean_predicted"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(F.min(LABEL) < F.max(LABEL), r2).alias("r2"),
    )


def evaluate(model: Transformer | None, validation: DataFrame) -> Row:
    """Return the model's :func:`error_metrics` on the validation set."""
    return error_metrics(predict(model, validation)).first()


def evaluate_all(
    models: Mapping[str, Transformer], validation: DataFrame
) -> dict[str, Row]:
    actions = [partial(evaluate, model, validation) for model in models.values()]
    return dict(zip(models, run_concurrently(validation.sparkSession, actions)))


def select_best_model(scores: Mapping[str, Row]) -> str | None:
    """Return the name of the model with the highest R-squared, breaking ties by input order.

    Falls back to the first model if R-squared is undefined for all of them.
    """
    r2_by_model = {
        name: score.r2 for name, score in scores.items() if score.r2 is not None
    }
    return max(r2_by_model, key=r2_by_model.get, default=next(iter(scores), None))


def build_comparison_table(
    spark: SparkSession, scores: Mapping[str, Row], num_samples: int
) -> DataFrame:
    """Build one row per model with metrics rounded to four decimal places, flagging the best."""
    best = select_best_model(scores)
    rows = [
        (m, num_samples, s.cases, s.rmse, s.r2, s.mae, m == best)
        for m, s in scores.items()
    ]
    schema = (
        "model string, cases bigint, validation_cases bigint, "
        "rmse double, r2 double, mae double, is_best boolean"
    )
    df = create_small_df(spark, rows, schema)
    return df.withColumns(
        {metric: round_half_up(metric, 4) for metric in ("rmse", "r2", "mae")}
    )


def extract_standardized_fit(model: PipelineModel | None) -> LinearFit | None:
    """Extract the intercept and standardized-feature coefficients of a ``fit_linear`` model."""
    if model is None:
        return None
    regression = model.stages[-1]
    return LinearFit(regression.intercept, tuple(regression.coefficients.toArray()))


def linear_coefficients(spark: SparkSession, fit: LinearFit | None) -> DataFrame:
    """Return each standardized feature's coefficient and direction, followed by the intercept."""
    rows = [*zip(FEATURES, fit.slopes), (INTERCEPT, fit.intercept)] if fit else []
    impact = (
        when(col("feature") == INTERCEPT, "-")
        .when(col("coefficient") > 0, "Increases ET")
        .otherwise("Decreases ET")
    )
    df = create_small_df(spark, rows, "feature string, coefficient double")
    return df.withColumn("coefficient", round_half_up("coefficient", 6)).withColumn(
        "impact", impact
    )


def feature_importances(
    spark: SparkSession, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Return each tree model's impurity-based feature importances in descending order."""
    rows = []
    for name, model in models.items():
        importances = model.stages[-1].featureImportances.toArray().round(4)
        ranked = sorted(zip(FEATURES, importances), key=lambda entry: -entry[1])
        rows += [(name, *entry, rank) for rank, entry in enumerate(ranked, start=1)]
    return create_small_df(
        spark, rows, "model string, feature string, importance double, position int"
    )
