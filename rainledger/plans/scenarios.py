"""Scenario analyses for May evapotranspiration below 1.5 mm, and the end-to-end study."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from rainledger.analyses.readings import filter_by_month
from rainledger.models import cases, estimators, evaluation, result_files, scenarios
from rainledger.models.cases import FREE_FEATURES, LABEL, MAY, MEASURES, PREDICTION
from rainledger.models.stored import RatedModel
from rainledger.models.study import Comparison, Findings, Study
from rainledger.sources.raw_csv import open_csv
from rainledger.sources.tables import read_table, table_path, read_weather_and_locations
from rainledger.sources.weather_csv import read_weather_by_header
from rainledger.thresholds import LOW_ET_MM
from rainledger.workspace import materialize, make_unique_shared_path

log = logging.getLogger(__name__)


def run_study(
    spark: SparkSession,
    weather_path: str,
    output: str,
    month: int = MAY,
    target: float = LOW_ET_MM,
) -> DataFrame:
    """Compare three models on CSV input, recommend conditions and write ten result files."""
    weather_df = read_weather_by_header(
        open_csv(spark, weather_path), cases.INPUT_COLUMNS
    )
    readings_df = materialize(filter_by_month(weather_df, month))
    counts_by_year = dict(readings_df.groupBy("year").count().collect())
    log.info(
        "%d readings of month %d, from %s",
        sum(counts_by_year.values()),
        month,
        sorted(counts_by_year),
    )
    for measure_stats in cases.profile_month(readings_df, month).collect():
        log.info("before cleaning: %s", measure_stats.asDict())

    study = Study.run(cases.select_month_samples(readings_df, month), target)
    study.write(output)
    return study.findings.outcome()


def evapotranspiration_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full study on the weather lines in ``data_dir``."""
    output = output or make_unique_shared_path(spark, "study")
    return run_study(spark, table_path(data_dir, "weather_lines"), output)


def methodology_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the study on the daily readings and write its seven steps, each with its result."""
    samples_df = cases.select_month_samples(
        read_table(spark, data_dir, "weather_daily")
    )
    steps_df = Study.run(samples_df).findings.steps()
    result_files.write(spark, output, step_summary=steps_df)
    return steps_df


def run_scenarios(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output: str,
    target: float = LOW_ET_MM,
) -> DataFrame:
    """Run the baseline, what-if and recommendation steps on a saved model without retraining."""
    rated_model = RatedModel.load(spark, model_path)
    samples_df = materialize(
        cases.select_month_samples(read_table(spark, data_dir, "weather_daily"))
    )
    return _write_scenarios(Findings.of(samples_df, rated_model, target), output)


def stored_model_scenarios(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the scenario steps on the best model saved in ``output`` by et-model-comparison.

    If no saved model exists, compare the models and save the best one first.
    """
    output = output or make_unique_shared_path(spark, "scenarios")
    model_path = f"{output}/best_model"
    if RatedModel.is_stored(spark, model_path):
        return run_scenarios(spark, data_dir, model_path, output)
    comparison = Comparison.run(
        cases.select_month_samples(read_table(spark, data_dir, "weather_daily"))
    )
    saved_model = comparison.best.stored_copy(spark, model_path)
    return _write_scenarios(Findings.of(comparison.split, saved_model), output)


def low_et_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile May samples with observed ET below the target and write their fixed values as CSV."""
    samples_df = cases.select_month_samples(
        read_table(spark, data_dir, "weather_daily")
    )
    profile_df = materialize(scenarios.profile_low_et(samples_df))
    means = dict(profile_df.select("measure", "mean_value").collect())
    fixed_values_df = result_files.fixed_values(spark, means, LOW_ET_MM)
    result_files.write(spark, output, fixed_values=fixed_values_df)
    return profile_df


def low_et_by_district_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report low-evapotranspiration frequency and weather conditions per district and month."""
    return scenarios.profile_low_et_by_district_month(
        *read_weather_and_locations(spark, data_dir)
    )


def baseline_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score low-ET days' rain, sunshine and wind under typical May temperature and radiation."""
    baseline_df = scenarios.baseline(*_load_samples_and_fit_linear(spark, data_dir))
    return baseline_df.withColumnsRenamed(
        {f"typical_{name}": f"may_{name}" for name in MEASURES}
    )


def what_if_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescore May samples with a random forest and fixed values; write below-target rows as CSV."""
    split_df = cases.split_samples(
        cases.select_month_samples(read_table(spark, data_dir, "weather_daily"))
    )
    forest = estimators.fit_forest(split_df.filter(cases.is_training()))
    fitted_df = estimators.predict(forest, split_df, "fitted_et")
    scored_df = materialize(
        scenarios.what_if(fitted_df, forest, scenarios.fixed_values(split_df))
    )
    result_files.write(
        spark, output, valid_combinations=result_files.valid_combinations(scored_df)
    )
    return scored_df.withColumnsRenamed(scenarios.FIXED_NAMES).select(
        "location_id",
        "obs_date",
        *FREE_FEATURES,
        LABEL,
        *scenarios.FIXED_NAMES.values(),
        "fitted_et",
        PREDICTION,
        "below_target",
    )


def what_if_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Describe the combinations that the linear model predicts below the target, also as CSV."""
    samples_df, model = _load_samples_and_fit_linear(spark, data_dir)
    scored_df = scenarios.what_if(samples_df, model, scenarios.fixed_values(samples_df))
    profile_df = materialize(scenarios.profile_what_if(scored_df))
    result_files.write(
        spark, output, what_if_statistics=result_files.what_if_statistics(profile_df)
    )
    return profile_df


def recommended_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend May rain, sunshine and wind using the linear model and write the report as CSV.

    The model is trained on all samples, so the reported R-squared is in-sample, unlike the
    study's held-out score.
    """
    samples_df, model = _load_samples_and_fit_linear(spark, data_dir)
    scored_df = scenarios.what_if(samples_df, model, scenarios.fixed_values(samples_df))
    recommendation_df = materialize(scenarios.recommend(scored_df, model))
    r2 = evaluation.evaluate(model, samples_df).r2
    report_df = result_files.final_report(
        spark, recommendation_df.first(), estimators.LINEAR, r2, LOW_ET_MM
    )
    result_files.write(spark, output, final_report=report_df)
    return recommendation_df


def _write_scenarios(findings: Findings, output: str) -> DataFrame:
    result_files.write(findings.cases.sparkSession, output, **findings.files())
    return findings.predictions()


def _load_samples_and_fit_linear(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PipelineModel | None]:
    samples_df = materialize(
        cases.select_month_samples(read_table(spark, data_dir, "weather_daily"))
    )
    return samples_df, estimators.fit_linear(samples_df)
