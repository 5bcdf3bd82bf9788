"""Feature preparation, training and evaluation jobs for the May evapotranspiration models."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from rainledger.models import (
    cases,
    drift,
    estimators,
    evaluation,
    result_files,
    validation,
)
from rainledger.models.estimators import (
    BOOSTED,
    CANDIDATES,
    FOREST,
    ELASTIC_NET_PARAM,
    REG_PARAM,
)
from rainledger.models.moments import Moments
from rainledger.models.study import Comparison
from rainledger.sinks.files import read_csv, write_parquet, write_single_csv
from rainledger.sources.tables import read_table, read_weather_and_locations
from rainledger.workspace import materialize, make_unique_shared_path, get_output_path

log = logging.getLogger(__name__)


def may_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four key measures across all May readings, before any cleaning."""
    return cases.profile_month(read_table(spark, data_dir, "weather_daily"))


def may_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete May readings with their features, label and city."""
    return cases.build_training_table(*read_weather_and_locations(spark, data_dir))


def feature_correlations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Correlate each feature with May evapotranspiration and write the result as CSV."""
    output = output or make_unique_shared_path(spark, "correlations")
    correlations_df = evaluation.feature_correlations(
        _load_may_samples(spark, data_dir)
    )
    result_files.write(spark, output, feature_correlations=correlations_df)
    return read_csv(spark, f"{output}/feature_correlations", correlations_df.schema)


def train_validation_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the May samples 80/20 deterministically and write the split sizes as CSV."""
    split_df = cases.split_samples(_load_may_samples(spark, data_dir))
    result_files.write(spark, output, split_sizes=result_files.split_sizes(split_df))
    return split_df


def standardized_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardise the features of the May samples and save the fitted scaler for reuse."""
    samples_df = _load_may_samples(spark, data_dir)
    scaler = estimators.fit_scaler(samples_df)
    estimators.save_model(scaler, get_output_path(spark, output, "scaler"))
    return estimators.standardize(scaler, samples_df)


def linear_et_coefficients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the elastic net to all May samples and write its coefficients as CSV.

    Returns no rows for fewer than two samples, since the standard deviation needed for scaling
    is undefined.
    """
    moments = Moments.of(_load_may_samples(spark, data_dir))
    fit = (
        moments.standardized_elastic_net(REG_PARAM, ELASTIC_NET_PARAM)
        if moments.count >= 2
        else None
    )
    coefficients_df = evaluation.linear_coefficients(spark, fit)
    result_files.write(spark, output, linear_coefficients=coefficients_df)
    return coefficients_df


def forest_et_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the random forest, write validation metrics as CSV and score all May samples."""
    return _compute_predictions(spark, data_dir, FOREST, output)


def boosted_et_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees, write validation metrics as CSV and score all May samples."""
    return _compute_predictions(spark, data_dir, BOOSTED, output)


def tree_feature_importances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank feature importances for both tree models and write the random forest's as CSV."""
    train_df = cases.split_samples(_load_may_samples(spark, data_dir)).filter(
        cases.is_training()
    )
    models = estimators.fit_all(
        train_df, {name: CANDIDATES[name] for name in (FOREST, BOOSTED)}
    )
    importances_df = evaluation.feature_importances(spark, models)
    result_files.write(
        spark,
        output,
        forest_importances=result_files.select_model_importances(
            importances_df, FOREST
        ),
    )
    return importances_df


def et_model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the three models on one holdout set, write the metrics and save the best model."""
    output = output or make_unique_shared_path(spark, "model-comparison")
    comparison = Comparison.run(_load_may_samples(spark, data_dir))
    metrics_df = comparison.table()
    result_files.write(
        spark, output, model_comparison=result_files.model_comparison(metrics_df)
    )
    comparison.best.save(spark, f"{output}/best_model")
    return metrics_df


def score_readings(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Predict evapotranspiration for every reading using a previously saved model."""
    features_df = cases.with_features(read_table(spark, data_dir, "weather_daily"))
    scored_df = estimators.predict(PipelineModel.load(model_path), features_df)
    return scored_df.select(
        "location_id", "date_str", *cases.MEASURES, cases.PREDICTION
    )


def et_errors_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-district error metrics for a single global linear model."""
    locations_df = read_table(spark, data_dir, "locations")
    return validation.errors_by_district(
        _load_may_samples(spark, data_dir), locations_df
    )


def et_year_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a linear model with leave-one-year-out cross-validation."""
    return validation.leave_one_year_out(_load_may_samples(spark, data_dir))


def et_model_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate regularisation strength and L1 ratio, then refit and save the best model."""
    samples_df = materialize(_load_may_samples(spark, data_dir))
    cv_results_df = validation.cross_validate(samples_df)
    best_params = cv_results_df.filter("is_best").first()
    if best_params:
        model = estimators.fit_linear(samples_df, best_params.penalty, best_params.mix)
        estimators.save_model(model, get_output_path(spark, output, "tuned_model"))
    return cv_results_df


def et_models_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear evapotranspiration model for every district and season."""
    return validation.fit_by_district(*read_weather_and_locations(spark, data_dir))


def et_gap_filling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a linear model, impute missing evapotranspiration and write all values."""
    output = output or make_unique_shared_path(spark, "gap-filling")
    weather_df = read_table(spark, data_dir, "weather_daily")
    fitted_model = estimators.fit_least_squares(
        cases.filter_complete_readings(weather_df)
    )
    model = estimators.stored_copy(fitted_model, f"{output}/model")
    imputed_df = estimators.impute_missing_et(cases.with_features(weather_df), model)
    result_df = imputed_df.select("location_id", "date_str", "origin", "et_value")
    return write_parquet(result_df, f"{output}/filled")


def et_model_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a yearly drift report comparing May feed readings with a saved model's training data.

    The report is empty unless the daily May readings have a unique least-squares solution.
    """
    output = output or make_unique_shared_path(spark, "drift")
    train_df = _load_may_samples(spark, data_dir)
    moments = Moments.of(train_df)
    model = None
    if moments.determines_one_fit():
        fitted_model = estimators.build_linear_model(moments.least_squares())
        model = estimators.stored_copy(fitted_model, f"{output}/model")
    feed_df = cases.select_feed_samples(read_table(spark, data_dir, "weather_feed"))
    report_df = drift.drift_by_year(model, train_df, feed_df)
    write_single_csv(report_df, f"{output}/drift_report")
    return report_df


def _load_may_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases.select_month_samples(read_table(spark, data_dir, "weather_daily"))


def _compute_predictions(
    spark: SparkSession, data_dir: str, name: str, output: str | None
) -> DataFrame:
    split_df = cases.split_samples(_load_may_samples(spark, data_dir))
    model = CANDIDATES[name](split_df.filter(cases.is_training()))
    scored_df = materialize(estimators.predict(model, split_df))
    metrics_df = evaluation.error_metrics(scored_df.filter(~cases.is_training()))
    metrics_df = materialize(metrics_df.select("rmse", "r2", "mae"))
    log.info("%s on the validation cases: %s", name, metrics_df.first().asDict())
    write_single_csv(metrics_df, get_output_path(spark, output, "validation_errors"))
    return scored_df
