"""Tests for tree ensemble validation accuracy and the end-to-end evapotranspiration study."""

from functools import partial

import pytest
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import Row
from pyspark.sql.functions import col

from rainledger.models import cases, estimators, evaluation
from rainledger.models.cases import FEATURES, FREE_FEATURES, LABEL, MEASURES
from rainledger.models.estimators import BOOSTED, FOREST, LINEAR
from rainledger.models.study import Study
from rainledger.plans import modelling, scenarios
from rainledger.plans.common_sql import IS_COMPLETE
from rainledger.plans.reports_sql import DATED_LINES
from rainledger.session import run_concurrently
from rainledger.sources.tables import read_table
from tests import fitting
from tests.building import make_df, make_reading, read_output_lines, read_output_rows
from tests.comparing import assert_same_rows, run_sql

SMALL_MODELS = {
    LINEAR: estimators.fit_linear,
    FOREST: partial(estimators.fit_forest, trees=3, depth=3),
    BOOSTED: partial(estimators.fit_boosted, trees=3, depth=3),
}
FILE_HEADERS = {
    "feature_correlations": "Feature,Correlation,Strength,Direction",
    "split_sizes": "Dataset,Records,Percentage",
    "model_comparison": "Model,RMSE,R2,MAE",
    "linear_coefficients": "Feature,Coefficient,Impact",
    "forest_importances": "Feature,Importance",
    "fixed_values": "Parameter,Value,Unit,Source",
    "valid_combinations": "Precipitation_Hours,Sunshine_Hours,Wind_Speed,Predicted_ET",
    "what_if_statistics": "Metric,Precipitation_Hours,Sunshine_Hours,Wind_Speed,Predicted_ET",
    "final_report": "Parameter,Value,Unit",
    "step_summary": "Step,Description,Result",
}


@pytest.fixture
def may(spark, sample_dir):
    return cases.select_month_samples(read_table(spark, sample_dir, "weather_daily"))


@pytest.fixture(scope="module")
def full_runs(spark, sample_dir, tmp_path_factory):
    """Map each full-size job to its result and output directory.

    The jobs run concurrently to save time.
    """
    plans = [
        modelling.forest_et_predictions,
        modelling.boosted_et_predictions,
        modelling.et_model_comparison,
        modelling.tree_feature_importances,
        scenarios.what_if_predictions,
        scenarios.evapotranspiration_study,
    ]
    output_dirs = [tmp_path_factory.mktemp(plan.__name__) for plan in plans]
    jobs = [
        partial(plan, spark, sample_dir, str(path))
        for plan, path in zip(plans, output_dirs)
    ]
    return dict(zip(plans, zip(run_concurrently(spark, jobs), output_dirs)))


def compute_linear_r2(train_pdf, validation_pdf):
    predictions = fitting.build_design_matrix(validation_pdf) @ fitting.least_squares(
        train_pdf
    )
    return fitting.metrics(validation_pdf[LABEL], predictions)[2]


@pytest.mark.slow
@pytest.mark.parametrize(
    "plan", [modelling.forest_et_predictions, modelling.boosted_et_predictions]
)
def test_validation_r2_is_comparable_to_linear_baseline(sample_dir, full_runs, plan):
    result_df, output_dir = full_runs[plan]
    result_pdf = result_df.toPandas()
    train_pdf = result_pdf[result_pdf.dataset == "training"]
    validation_pdf = result_pdf[result_pdf.dataset == "validation"]
    assert len(result_pdf) == len(fitting.load_may_samples(sample_dir))
    rmse, mae, r2 = fitting.metrics(validation_pdf[LABEL], validation_pdf.predicted_et)
    assert r2 >= compute_linear_r2(train_pdf, validation_pdf) - 0.05
    assert result_pdf.groupby(list(FEATURES)).predicted_et.nunique().max() == 1
    (reported_metrics,) = read_output_rows(output_dir / "validation_errors")
    assert [
        float(reported_metrics[name]) for name in ("rmse", "mae", "r2")
    ] == pytest.approx([rmse, mae, r2])


@pytest.mark.slow
def test_comparison_flags_and_saves_best_model(may, full_runs):
    result_df, output_dir = full_runs[modelling.et_model_comparison]
    rows = result_df.collect()
    assert [row.model for row in rows] == [LINEAR, FOREST, BOOSTED]
    assert all(
        row.mae <= row.rmse and 0.15 < row.validation_cases / row.cases < 0.25
        for row in rows
    )
    (best_row,) = (row for row in rows if row.is_best)
    assert best_row.r2 == max(row.r2 for row in rows)
    loaded_model = PipelineModel.load(str(output_dir / "best_model"))
    validation_df = cases.split_samples(may).where(~cases.is_training())
    assert evaluation.evaluate(loaded_model, validation_df).r2 == pytest.approx(
        best_row.r2, abs=1e-4
    )


@pytest.mark.slow
def test_importances_sum_to_one_and_favour_correlated_feature(sample_dir, full_runs):
    result_df, output_dir = full_runs[modelling.tree_feature_importances]
    result_pdf = result_df.toPandas()
    observed_pdf = fitting.load_may_samples(sample_dir)
    abs_correlations = observed_pdf[list(FEATURES)].corrwith(observed_pdf[LABEL]).abs()
    assert set(result_pdf.model) == {FOREST, BOOSTED}
    for _, ranking in result_pdf.set_index("feature").groupby("model"):
        assert ranking.importance.sum() == pytest.approx(1, abs=1e-3)
        assert ranking.sort_values("position").importance.is_monotonic_decreasing
        assert (
            ranking.position[abs_correlations.idxmax()]
            < ranking.position[abs_correlations.idxmin()]
        )
    written_features = [
        row["Feature"] for row in read_output_rows(output_dir / "forest_importances")
    ]
    assert written_features == list(
        result_pdf[result_pdf.model == FOREST].sort_values("position").feature
    )


@pytest.mark.slow
def test_what_if_predictions_depend_only_on_free_features(spark, sample_dir, full_runs):
    result_df, output_dir = full_runs[scenarios.what_if_predictions]
    result_pdf = result_df.toPandas()
    observed_pdf = fitting.load_may_samples(sample_dir)
    assert len(result_pdf) == len(observed_pdf)
    assert list(result_pdf.fixed_temp.unique()) == pytest.approx(
        [observed_pdf[observed_pdf[LABEL] < 1.5].temp_mean.mean()]
    )
    assert (
        fitting.metrics(result_pdf[LABEL], result_pdf.fitted_et)[2]
        >= compute_linear_r2(observed_pdf, observed_pdf) - 0.05
    )
    assert result_pdf.predicted_et.between(
        result_pdf[LABEL].min(), result_pdf[LABEL].max()
    ).all()
    assert result_pdf.groupby(list(FREE_FEATURES)).predicted_et.nunique().max() == 1
    written_df = spark.read.csv(str(output_dir / "valid_combinations"), header=True)
    assert (
        written_df.count()
        == result_pdf.below_target.sum()
        == (result_pdf.predicted_et < 1.5).sum()
        > 0
    )


@pytest.mark.slow
def test_study_runs_end_to_end_from_raw_lines(spark, sample_dir, full_runs):
    result_df, output_dir = full_runs[scenarios.evapotranspiration_study]
    (outcome,) = result_df.collect()
    sql = f"""
    SELECT *, sunshine_duration / 3600 AS sunshine_hours
    FROM {DATED_LINES} WHERE month = 5 AND {IS_COMPLETE}"""
    observed_pdf = run_sql(sql, sample_dir).df()
    low_et_pdf = observed_pdf[observed_pdf[LABEL] < 1.5]
    assert outcome[:4] == pytest.approx(
        (
            len(observed_pdf),
            len(low_et_pdf),
            low_et_pdf.temp_mean.mean(),
            low_et_pdf.shortwave_radiation.mean(),
        )
    )
    assert outcome.r2 >= compute_linear_r2(observed_pdf, observed_pdf) - 0.05
    tables = {
        path.name: spark.read.csv(str(path), header=True)
        for path in output_dir.iterdir()
    }
    assert {name: df.count() for name, df in tables.items()} == {
        "feature_correlations": 5,
        "split_sizes": 3,
        "model_comparison": 3,
        "linear_coefficients": 6,
        "forest_importances": 5,
        "fixed_values": 2,
        "valid_combinations": outcome.valid_cases,
        "what_if_statistics": 4,
        "final_report": 13,
        "step_summary": 7,
    }


@pytest.mark.slow
def test_scenarios_use_saved_best_model_without_retraining(
    spark, sample_dir, full_runs, monkeypatch
):
    comparison_df, output_dir = full_runs[modelling.et_model_comparison]
    best_row = comparison_df.where("is_best").first()
    monkeypatch.delattr(Estimator, "fit")
    result_pdf = scenarios.stored_model_scenarios(
        spark, sample_dir, str(output_dir)
    ).toPandas()

    may_pdf = fitting.load_may_samples(sample_dir)
    overall_means = may_pdf[list(FEATURES)].mean()
    low_et_means = may_pdf[may_pdf[LABEL] < 1.5][list(FEATURES)].mean()
    baseline_pdf, observed_pdf, what_if_pdf = (
        group for _, group in result_pdf.groupby("scenario")
    )
    assert set(result_pdf.model) == {best_row.model} and len(what_if_pdf) == len(
        may_pdf
    )
    assert_same_rows(
        observed_pdf[list(MEASURES)].values, may_pdf[list(MEASURES)].values
    )
    assert (
        fitting.metrics(observed_pdf[LABEL], observed_pdf.predicted_et)[2]
        > compute_linear_r2(may_pdf, may_pdf) - 0.05
    )
    assert_same_rows(
        baseline_pdf[list(FEATURES)].values, [[*low_et_means[:3], *overall_means[3:]]]
    )
    assert_same_rows(
        what_if_pdf[list(FEATURES[3:])].drop_duplicates().values, [low_et_means[3:]]
    )
    below_target_pdf = what_if_pdf[what_if_pdf.below_target]
    assert list(result_pdf.recommended_wind_speed.unique()) == pytest.approx(
        [below_target_pdf.wind_speed.mean()]
    )
    report = {
        row["Parameter"]: row["Value"]
        for row in read_output_rows(output_dir / "final_report")
    }
    assert (report["Best Model Used"], float(report["Model R² Score"])) == (
        best_row.model,
        best_row.r2,
    )


@pytest.mark.slow
@pytest.mark.parametrize("fit", [estimators.fit_forest, estimators.fit_boosted])
def test_rare_outliers_do_not_degrade_accuracy_on_larger_training_set(spark, fit):
    def make_samples_with_outliers(num_rows, seed):
        signal_expr = f"round(rand({seed}) * 20, 1)"
        outlier_template = "if(rand({}) < 0.003, 100 + id, level) AS {}"
        feature_exprs = (
            outlier_template.format(seed + 1000 * (i + 1), name)
            for i, name in enumerate(FEATURES)
        )
        signal_df = spark.range(num_rows, numPartitions=4).selectExpr(
            "id", f"{signal_expr} AS level"
        )
        return signal_df.selectExpr(*feature_exprs, f"level / 4 AS {LABEL}")

    small_set_metrics, large_set_metrics = (
        evaluation.evaluate(
            fit(make_samples_with_outliers(num_rows, 0), trees=2, depth=5),
            make_samples_with_outliers(5000, 100),
        )
        for num_rows in (10_000, 400_000)
    )
    assert large_set_metrics.mae < 1.1 * small_set_metrics.mae


def test_study_output_files_contain_expected_values(spark, sample_dir, may, tmp_path):
    study = Study.run(
        may, candidates={name: SMALL_MODELS[name] for name in (LINEAR, FOREST)}
    )
    study.write(str(tmp_path))
    split_pdf = study.comparison.split.toPandas()
    train_pdf = split_pdf[split_pdf.dataset == "training"]
    validation_pdf = split_pdf[split_pdf.dataset != "training"]
    coefficients, predict_linear = fitting.elastic_net(train_pdf)
    fixed_values = split_pdf[split_pdf[LABEL] < 1.5][
        ["shortwave_radiation", "temp_mean"]
    ].mean()
    what_if_pdf = split_pdf.assign(
        predicted_et=predict_linear(split_pdf.assign(**fixed_values))
    )
    below_target_pdf = what_if_pdf[what_if_pdf.predicted_et < 1.5]

    def read_output_column(name, column, limit=None):
        return [float(row[column]) for row in read_output_rows(tmp_path / name)[:limit]]

    def approx(values, decimals):
        return pytest.approx(list(values), abs=10**-decimals)

    assert {
        path.name: read_output_lines(path)[0] for path in tmp_path.iterdir()
    } == FILE_HEADERS
    correlations = split_pdf[list(FEATURES)].corrwith(split_pdf[LABEL])
    assert read_output_column("feature_correlations", "Correlation") == approx(
        correlations, 4
    )
    assert read_output_column("split_sizes", "Records") == [
        len(train_pdf),
        len(validation_pdf),
        len(split_pdf),
    ]
    linear_metrics = [
        read_output_column("model_comparison", name)[0]
        for name in ("RMSE", "MAE", "R2")
    ]
    assert linear_metrics == approx(
        fitting.metrics(validation_pdf[LABEL], predict_linear(validation_pdf)), 3
    )
    assert read_output_column("linear_coefficients", "Coefficient", 5) == approx(
        coefficients, 3
    )
    importances = (
        study.comparison.models[FOREST].stages[-1].featureImportances.toArray()
    )
    assert read_output_column("forest_importances", "Importance") == approx(
        sorted(importances)[::-1], 4
    )
    assert read_output_column("fixed_values", "Value") == approx(fixed_values, 2)
    combinations_pdf = spark.read.csv(
        str(tmp_path / "valid_combinations"), header=True
    ).toPandas()
    assert sorted(combinations_pdf.Predicted_ET.astype(float)) == approx(
        sorted(below_target_pdf.predicted_et), 3
    )
    wind_stats = below_target_pdf.wind_speed.agg(["mean", "std", "min", "max"])
    assert read_output_column("what_if_statistics", "Wind_Speed") == approx(
        wind_stats, 2
    )
    assert read_output_column("final_report", "Value", 3) == approx(
        below_target_pdf[list(FREE_FEATURES)].mean(), 2
    )
    steps = read_output_rows(tmp_path / "step_summary")
    assert steps[4]["Result"].startswith(f"{len(below_target_pdf):,} combinations kept")


def test_standalone_jobs_match_study_output_names_and_headers(
    spark, empty_dir, tmp_path
):
    plans = [
        modelling.feature_correlations,
        modelling.train_validation_split,
        modelling.et_model_comparison,
        modelling.linear_et_coefficients,
        modelling.tree_feature_importances,
        scenarios.low_et_profile,
        scenarios.what_if_predictions,
        scenarios.what_if_profile,
        scenarios.recommended_conditions,
        scenarios.methodology_summary,
    ]
    run_concurrently(
        spark, [partial(plan, spark, empty_dir, str(tmp_path)) for plan in plans]
    )
    assert {
        path.name: read_output_lines(path)[0] for path in tmp_path.iterdir()
    } == FILE_HEADERS


@pytest.mark.parametrize("name", [FOREST, BOOSTED])
def test_predictions_are_reproducible_after_refit_and_reload(may, tmp_path, name):
    first_model, second_model = (SMALL_MODELS[name](may) for _ in range(2))
    loaded_model = estimators.stored_copy(second_model, str(tmp_path / "model"))
    assert_same_rows(
        estimators.predict(loaded_model, may).collect(),
        estimators.predict(first_model, may).collect(),
    )


def test_split_is_independent_of_labels(may):
    relabelled_df = may.withColumn(LABEL, -col(LABEL))
    assert_same_rows(
        *(cases.split_samples(df).drop(LABEL).collect() for df in (may, relabelled_df))
    )


@pytest.mark.parametrize(
    "r2, best",
    [([0.5, 0.7, 0.7], FOREST), ([None] * 3, LINEAR), ([-2.0, -1.0, 0.0], BOOSTED)],
)
def test_model_selection_breaks_ties_by_candidate_order(r2, best):
    assert (
        evaluation.select_best_model(
            {name: Row(r2=value) for name, value in zip(SMALL_MODELS, r2)}
        )
        == best
    )


def test_step_summary_reports_current_run_results(may):
    study = Study.run(may, candidates={FOREST: partial(estimators.fit_forest, trees=5)})
    outcome = study.findings.outcome().first()
    steps = study.findings.steps().collect()
    assert [step.step for step in steps] == list(range(1, 8))
    assert steps[0].result.startswith(f"{outcome.low_cases} cases")
    assert FOREST in steps[4].description
    assert steps[4].result.startswith(f"{outcome.valid_cases} combinations")
    assert steps[6].result.startswith(f"{outcome.predicted_et:.4f} mm")


@pytest.mark.parametrize(
    "labels, outcomes", [([], 0), ([4.0, 5.0], 0), ([1.0], 1), ([1.0] * 9, 1)]
)
def test_study_handles_few_or_no_samples(spark, tmp_path, labels, outcomes):
    features = dict.fromkeys(cases.INPUT_COLUMNS[2:-1], 1.0)
    readings = [
        make_reading(1, "5/1/2020", **features, evapotranspiration=label)
        for label in labels
    ]
    study = Study.run(
        cases.select_month_samples(make_df(spark, "weather_daily", readings)),
        candidates=SMALL_MODELS,
    )
    study.write(str(tmp_path))
    assert study.findings.outcome().count() == outcomes
    assert (study.findings.steps().collect()[-1].result == "Not reached") == (
        not outcomes
    )


@pytest.mark.parametrize(
    "plan, rows",
    [
        (modelling.forest_et_predictions, 0),
        (modelling.boosted_et_predictions, 0),
        (modelling.tree_feature_importances, 0),
        (modelling.et_model_comparison, 0),
        (scenarios.what_if_predictions, 0),
        (scenarios.evapotranspiration_study, 0),
        (scenarios.stored_model_scenarios, 0),
        (scenarios.methodology_summary, 7),
    ],
)
def test_jobs_handle_empty_input(spark, empty_dir, plan, rows):
    assert len(plan(spark, empty_dir).collect()) == rows
