"""MLlib pipelines for evapotranspiration regression.

Each ``fit_`` function returns a persistable ``PipelineModel`` that scores raw feature columns,
or ``None`` if the training set is empty.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from rainledger.functions.numbers import finite_or_null
from rainledger.models.cases import FEATURES, LABEL, PREDICTION, SEED
from rainledger.models.moments import LinearFit, Moments
from rainledger.operators.columns import all_finite
from rainledger.session import run_concurrently

LINEAR = "Linear Regression"
FOREST = "Random Forest"
BOOSTED = "Gradient Boosted Trees"

REG_PARAM = 0.01
ELASTIC_NET_PARAM = 0.5

_RAW_FEATURES_COL = "_raw_features"
_FEATURES_COL = "_features"
_COLUMN_PARAMS = {
    "featuresCol": _FEATURES_COL,
    "labelCol": LABEL,
    "predictionCol": PREDICTION,
}


def fit_scaler(training: DataFrame) -> PipelineModel | None:
    """Fit a scaler using each feature's mean and sample standard deviation."""
    return (
        None
        if training.isEmpty()
        else Pipeline(stages=_build_scaling_stages()).fit(training)
    )


def standardize(scaler: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Replace each feature with its z-score, ``z_<feature>``; zero-variance features become 0."""
    if scaler is None:
        scaled = df.withColumn("_z", lit(None).cast("array<double>"))
    else:
        scaled = scaler.transform(df).withColumn(
            "_z", vector_to_array(col(_FEATURES_COL))
        )
    z_scores = {
        name: col("_z")[i].alias(f"z_{name}") for i, name in enumerate(FEATURES)
    }
    return scaled.select(*(z_scores.get(name, name) for name in df.columns))


def fit_linear(
    training: DataFrame, penalty: float = REG_PARAM, mix: float = ELASTIC_NET_PARAM
) -> PipelineModel | None:
    """Fit an elastic net on standardized features; ``mix`` is the L1 ratio."""
    if training.isEmpty():
        return None
    regression = LinearRegression(
        **_COLUMN_PARAMS,
        regParam=penalty,
        elasticNetParam=mix,
        # This solver iterates on sufficient statistics, so convergence needs no extra data scans.
        solver="normal",
        maxIter=2000,
        tol=1e-12,
        standardization=False,
    )
    return Pipeline(stages=[*_build_scaling_stages(), regression]).fit(training)


def fit_least_squares(training: DataFrame) -> PipelineModel | None:
    """Fit ordinary least squares in one pass; the model scores rows with a SQL expression."""
    moments = Moments.of(training)
    return build_linear_model(moments.least_squares()) if moments.count else None


def build_linear_model(fit: LinearFit) -> PipelineModel:
    terms = (f"{slope!r}D * {feature}" for slope, feature in zip(fit.slopes, FEATURES))
    return PipelineModel(
        [
            _build_sql_transformer(
                {PREDICTION: " + ".join([f"{fit.intercept!r}D", *terms])}
            )
        ]
    )


def fit_forest(
    training: DataFrame, trees: int = 100, depth: int = 10, seed: int = SEED
) -> PipelineModel | None:
    """Fit a random forest, training each tree on its own bootstrap sample."""
    forest = RandomForestRegressor(
        **_COLUMN_PARAMS, numTrees=trees, maxDepth=depth, seed=seed, cacheNodeIds=True
    )
    return _fit_trees(training, forest)


def fit_boosted(
    training: DataFrame, trees: int = 100, depth: int = 5, seed: int = SEED
) -> PipelineModel | None:
    """Fit gradient-boosted trees with squared error loss."""
    return _fit_trees(
        training,
        GBTRegressor(**_COLUMN_PARAMS, maxIter=trees, maxDepth=depth, seed=seed),
    )


FitFunction = Callable[[DataFrame], PipelineModel | None]

# Candidate models in tie-breaking order.
CANDIDATES: Mapping[str, FitFunction] = {
    LINEAR: fit_linear,
    FOREST: fit_forest,
    BOOSTED: fit_boosted,
}


def fit_all(
    training: DataFrame, candidates: Mapping[str, FitFunction] = CANDIDATES
) -> dict[str, PipelineModel]:
    """Fit the candidates concurrently, since boosting's many small jobs underuse the cluster."""
    actions = [partial(fit, training) for fit in candidates.values()]
    models = zip(candidates, run_concurrently(training.sparkSession, actions))
    return {name: model for name, model in models if model is not None}


def predict(
    model: Transformer | None, df: DataFrame, output_col: str = PREDICTION
) -> DataFrame:
    """Add predictions as ``output_col``; null if there is no model or any feature is not finite."""
    if model is None:
        return df.withColumn(output_col, lit(None).cast("double"))
    prediction = when(all_finite(FEATURES), col(PREDICTION))
    return model.transform(df).select(*df.columns, prediction.alias(output_col))


def save_model(model: PipelineModel | None, path: str) -> None:
    """Save the model to ``path`` for ``PipelineModel.load``, overwriting any existing model."""
    if model is not None:
        model.write().overwrite().save(path)


def stored_copy(model: PipelineModel | None, path: str) -> PipelineModel | None:
    """Save and reload the model so this run and later runs score with the same artifact."""
    save_model(model, path)
    return None if model is None else PipelineModel.load(path)


def impute_missing_et(readings: DataFrame, model: Transformer | None) -> DataFrame:
    """Add ``et_value``, imputing missing observations with model predictions.

    The ``origin`` column marks each value as 'observed', 'estimated' or 'missing'.
    """
    observed = finite_or_null(LABEL)
    imputed = predict(model, readings).withColumn(
        "et_value", coalesce(observed, PREDICTION)
    )
    origin = (
        when(observed.isNotNull(), "observed")
        .when(col("et_value").isNotNull(), "estimated")
        .otherwise("missing")
    )
    return imputed.select(*readings.columns, origin.alias("origin"), "et_value")


def _build_sql_transformer(expressions: Mapping[str, str]) -> SQLTransformer:
    """Build a pipeline stage that adds one column per SQL expression."""
    projection = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")


def _build_assembler(input_cols: Iterable[str], output_col: str) -> VectorAssembler:
    return VectorAssembler(
        inputCols=list(input_cols), outputCol=output_col, handleInvalid="keep"
    )


def _build_scaling_stages() -> list[Estimator | Transformer]:
    scaler = StandardScaler(
        inputCol=_RAW_FEATURES_COL, outputCol=_FEATURES_COL, withMean=True
    )
    return [_build_assembler(FEATURES, _RAW_FEATURES_COL), scaler]


def _fit_trees(training: DataFrame, ensemble: Estimator) -> PipelineModel | None:
    """Fit a tree ensemble on unscaled features, since tree splits are scale-invariant."""
    if training.isEmpty():
        return None
    return Pipeline(stages=[_build_assembler(FEATURES, _FEATURES_COL), ensemble]).fit(
        training
    )
