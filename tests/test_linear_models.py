"""Tests for the train/validation split and linear model jobs, using NumPy reference fits."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import col, lit

from rainledger.functions.numbers import finite_or_null
from rainledger.models import cases, estimators, evaluation, moments, validation
from rainledger.models.cases import (
    FEATURES,
    FREE_FEATURES,
    LABEL,
    MEASURES,
    FIXED_FEATURES,
)
from rainledger.models.moments import Moments
from rainledger.plans import modelling, scenarios, streams
from rainledger.plans.common_sql import DISTRICT_READINGS, IS_COMPLETE, READINGS, SEASON
from rainledger.sources.tables import read_table
from tests import fitting
from tests.building import (
    make_df,
    place,
    make_reading,
    write_tables,
    read_output_lines,
    read_output_rows,
)
from tests.comparing import assert_same_rows, run_sql


def make_may_reading(i: int, year: int = 2020, **overrides: float) -> dict:
    """Return the i-th in a series of complete May readings whose features vary independently."""
    columns = (
        name for name in cases.INPUT_COLUMNS if name not in ("location_id", "date_str")
    )
    measures = {name: 4 + math.sin(i * (k + 1.5)) for k, name in enumerate(columns)}
    return make_reading(1, f"5/1/{year}", **measures | overrides)


def test_split_preserves_all_samples_and_ratio_per_group(spark, filled_dir, tmp_path):
    split_df = modelling.train_validation_split(spark, filled_dir, str(tmp_path))
    may_df = cases.select_month_samples(read_table(spark, filled_dir, "weather_daily"))
    assert_same_rows(split_df.drop("dataset").collect(), may_df.collect())

    split_pdf = split_df.toPandas()
    is_training = split_pdf.dataset == "training"
    by_year = [
        group
        for _, group in is_training.groupby([day.year for day in split_pdf.obs_date])
    ]
    for group in [is_training, is_training[split_pdf[LABEL] < 1.5], *by_year]:
        assert abs(group.mean() - 0.8) <= 0.02 + 2 / math.sqrt(len(group))
    assert read_output_lines(tmp_path / "split_sizes") == [
        "Dataset,Records,Percentage",
        f"Training Set,{is_training.sum()},{100 * is_training.mean():.1f}",
        f"Validation Set,{(~is_training).sum()},{100 * (~is_training).mean():.1f}",
        f"Total,{len(is_training)},100.0",
    ]


def test_split_depends_on_seed_but_not_partitioning(spark, odd_dir):
    may_df = cases.select_month_samples(read_table(spark, odd_dir, "weather_daily"))
    split_df = cases.split_samples(may_df)
    assert_same_rows(
        cases.split_samples(may_df.repartition(5)).collect(), split_df.collect()
    )
    assert not cases.split_samples(may_df, seed=1).exceptAll(split_df).isEmpty()


def test_split_ratio_holds_for_duplicate_samples(spark):
    duplicates_df = spark.range(200_001).select(
        lit(1.0).alias("x"), lit(2.0).alias(LABEL)
    )
    sizes = dict(
        cases.split_samples(duplicates_df).groupBy("dataset").count().collect()
    )
    assert sum(sizes.values()) == 200_001
    assert sizes["training"] == pytest.approx(160_000, rel=0.01)


def test_split_ratio_holds_for_samples_differing_only_in_label(spark):
    samples_df = spark.range(5000).select(
        lit(1.0).alias("x"), (col("id") / 1000).alias(LABEL)
    )
    split_pdf = cases.split_samples(samples_df).toPandas()
    assert split_pdf[LABEL].nunique() == len(split_pdf) == 5000
    for group in (split_pdf, split_pdf[split_pdf[LABEL] < 1.5]):
        assert (group.dataset == "training").mean() == pytest.approx(0.8, abs=0.03)


def test_zero_training_share_assigns_all_samples_to_validation(spark):
    df = spark.range(3).select(col("id").alias("x"), lit(2.0).alias(LABEL))
    assert [row.dataset for row in cases.split_samples(df, share=0).collect()] == [
        "validation"
    ] * 3


def test_saved_scaler_applies_fitted_statistics_to_new_rows(
    spark, sample_dir, tmp_path
):
    modelling.standardized_features(spark, sample_dir, str(tmp_path))
    new_df = spark.range(1).select(*(lit(10.0).alias(name) for name in FEATURES))
    scaled = estimators.standardize(
        PipelineModel.load(str(tmp_path / "scaler")), new_df
    ).first()
    features = fitting.load_may_samples(sample_dir)[list(FEATURES)]
    assert list(scaled) == pytest.approx(list((10 - features.mean()) / features.std()))


def test_coefficients_minimise_the_elastic_net_objective(spark, filled_dir, tmp_path):
    rows = modelling.linear_et_coefficients(spark, filled_dir, str(tmp_path)).collect()
    may_pdf = fitting.load_may_samples(filled_dir)
    expected = [*fitting.elastic_net(may_pdf)[0], may_pdf[LABEL].mean()]
    assert [row.coefficient for row in rows] == pytest.approx(expected, abs=1e-3)
    impacts = [
        "Increases ET" if row.coefficient > 0 else "Decreases ET" for row in rows[:-1]
    ]
    assert [row.impact for row in rows] == [*impacts, "-"]
    output_rows = read_output_rows(tmp_path / "linear_coefficients")
    assert [row["Feature"] for row in output_rows] == [*FEATURES, "Intercept"]


def test_elastic_net_solvers_agree_on_nearly_collinear_features(spark, sample_dir):
    may_df = cases.select_month_samples(read_table(spark, sample_dir, "weather_daily"))
    outliers_df = spark.range(12_000).select(
        *(lit(1.0).alias(name) for name in MEASURES)
    )
    skewed_df = may_df.select(*MEASURES).union(outliers_df)
    *_, scaler, regression = estimators.fit_linear(skewed_df).stages
    slopes = regression.coefficients.toArray() / scaler.std.toArray()
    assert list(slopes) == pytest.approx(
        Moments.of(skewed_df).elastic_net(0.01, 0.5).slopes, abs=1e-5
    )


def test_metrics_match_regression_evaluator(spark, sample_dir):
    may_df = cases.select_month_samples(read_table(spark, sample_dir, "weather_daily"))
    model = estimators.fit_linear(may_df)
    metrics = evaluation.evaluate(model, may_df)
    evaluator = RegressionEvaluator(labelCol=LABEL, predictionCol=cases.PREDICTION)
    for metric in ("rmse", "r2", "mae"):
        assert metrics[metric] == pytest.approx(
            evaluator.setMetricName(metric).evaluate(model.transform(may_df))
        )


def test_errors_by_district(spark, filled_dir):
    may_pdf = fitting.load_may_samples(filled_dir)
    may_pdf["fitted"] = fitting.build_design_matrix(may_pdf) @ fitting.least_squares(
        may_pdf
    )
    expected = [
        (
            group.city_name.iloc[0],
            len(group),
            group[LABEL].mean(),
            group.fitted.mean(),
            *fitting.metrics(group[LABEL], group.fitted)[:2],
        )
        for _, group in may_pdf.groupby("city_name", dropna=False)
    ]
    assert_same_rows(
        modelling.et_errors_by_district(spark, filled_dir).collect(), expected
    )


def test_leave_one_year_out_validation(spark, filled_dir):
    may_pdf = fitting.load_may_samples(filled_dir)
    expected = []
    for year, holdout in may_pdf.groupby("year"):
        predicted = fitting.build_design_matrix(holdout) @ fitting.least_squares(
            may_pdf[may_pdf.year != year]
        )
        rmse, mae, r2 = fitting.metrics(holdout[LABEL], predicted)
        expected.append(
            (
                int(year),
                len(may_pdf) - len(holdout),
                len(holdout),
                rmse,
                mae,
                None if np.isnan(r2) else r2,
            )
        )
    assert_same_rows(
        modelling.et_year_holdout_validation(spark, filled_dir).collect(), expected
    )


def test_models_by_district(spark, filled_dir):
    sql = f"SELECT *, {SEASON} AS season FROM {DISTRICT_READINGS} WHERE {IS_COMPLETE}"
    expected = []
    for key, group in run_sql(sql, filled_dir).df().groupby(["district", "season"]):
        if len(group) >= 50:
            coefs = fitting.least_squares(group)
            expected.append(
                (
                    *key,
                    len(group),
                    *coefs,
                    fitting.metrics(
                        group[LABEL], fitting.build_design_matrix(group) @ coefs
                    )[0],
                )
            )
    assert expected
    assert_same_rows(
        modelling.et_models_by_district(spark, filled_dir).collect(), expected
    )


@pytest.mark.parametrize(
    "flaw",
    [
        lambda i: {"wind_speed": 0.0},
        lambda i: {"temp_mean": 27.3},
        lambda i: {"temp_mean": i / 10, "shortwave_radiation": 3 - i / 5},
    ],
    ids=["zero", "constant", "collinear"],
)
def test_rank_deficient_features_have_no_unique_fit(spark, tmp_path, flaw):
    readings = [make_may_reading(i, 2019 + i % 2, **flaw(i)) for i in range(60)]
    data_dir = write_tables(
        tmp_path, weather_daily=readings, locations=[place(1, "Alder")]
    )
    assert modelling.et_models_by_district(spark, data_dir).first()[2:] == (
        60,
        *[None] * 7,
    )
    assert modelling.et_year_holdout_validation(spark, data_dir).first()[1:] == (
        30,
        30,
        None,
        None,
        None,
    )
    may_pdf = fitting.load_may_samples(data_dir)
    rmse = fitting.metrics(
        may_pdf[LABEL],
        fitting.build_design_matrix(may_pdf) @ fitting.least_squares(may_pdf),
    )[0]
    assert modelling.et_errors_by_district(
        spark, data_dir
    ).first().rmse == pytest.approx(rmse)


@pytest.mark.slow
def test_constant_feature_has_no_unique_fit_at_scale(spark):
    varying_cols = (name for name in cases.INPUT_COLUMNS[2:] if name != "wind_speed")
    weather_df = spark.range(5_000_001, numPartitions=1).selectExpr(
        "1L AS location_id",
        "if(id = 0, date'2019-05-01', date'2020-05-01') AS obs_date",
        "12.3D AS wind_speed",
        *(
            f"id % {cycle} / 3 AS {name}"
            for cycle, name in zip((7, 11, 13, 17, 19), varying_cols)
        ),
    )
    locations_df = make_df(spark, "locations", [place(1, "Alder")])
    by_district_df = validation.fit_by_district(weather_df, locations_df)
    assert by_district_df.first()[2:] == (5_000_001, *[None] * 7)
    by_year_df = validation.leave_one_year_out(cases.with_features(weather_df))
    assert by_year_df.where("year = 2019").first() == (
        2019,
        5_000_000,
        1,
        None,
        None,
        None,
    )


def test_coordinate_descent_raises_if_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(moments, "_DESCENT_SWEEPS", 2)
    with pytest.raises(ArithmeticError):
        modelling.linear_et_coefficients(spark, sample_dir)


def test_constant_feature_has_null_correlation_and_zero_coefficient_and_z_score(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, weather_daily=[make_may_reading(i, wind_speed=0.1) for i in range(30)]
    )
    assert modelling.feature_correlations(spark, data_dir).collect()[2] == (
        "wind_speed",
        None,
        None,
        None,
    )
    assert modelling.linear_et_coefficients(spark, data_dir).collect()[2] == (
        "wind_speed",
        0,
        "Decreases ET",
    )
    assert {
        row.z_wind_speed
        for row in modelling.standardized_features(spark, data_dir).collect()
    } == {0}


def test_tuning_cross_validates_by_year_and_saves_best_model(
    spark, filled_dir, tmp_path
):
    rows = modelling.et_model_tuning(spark, filled_dir, str(tmp_path)).collect()
    may_pdf = fitting.load_may_samples(filled_dir)
    assert len(rows) == 9
    for row in rows:
        predicted = np.zeros(len(may_pdf))
        for is_holdout in (may_pdf.year % 3 == fold for fold in range(3)):
            predicted[is_holdout] = fitting.elastic_net(
                may_pdf[~is_holdout], row.penalty, row.mix
            )[1](may_pdf[is_holdout])
        assert row.cv_rmse == pytest.approx(
            fitting.metrics(may_pdf[LABEL], predicted)[0], rel=1e-6
        )
    (best,) = (row for row in rows if row.is_best)
    assert best.cv_rmse == min(row.cv_rmse for row in rows)
    saved_model = PipelineModel.load(str(tmp_path / "tuned_model")).stages[-1]
    assert (saved_model.getRegParam(), saved_model.getElasticNetParam()) == (
        best.penalty,
        best.mix,
    )


def test_imputes_missing_labels_when_all_features_are_present(spark, filled_dir):
    pdf = run_sql(
        f"SELECT * REPLACE (location_id::VARCHAR AS location_id) FROM {READINGS}",
        filled_dir,
    ).df()
    estimates = fitting.build_design_matrix(pdf) @ fitting.least_squares(
        pdf.dropna(subset=list(MEASURES))
    )
    expected = []
    for location_id, date_str, *values in zip(
        pdf.location_id, pdf.date_str, pdf[LABEL], estimates
    ):
        non_null = [
            pair
            for pair in zip(("observed", "estimated"), values)
            if not np.isnan(pair[1])
        ]
        expected.append(
            (
                location_id and int(location_id),
                date_str,
                *next(iter(non_null), ("missing", None)),
            )
        )
    assert {row[2] for row in expected} == {"observed", "estimated", "missing"}
    assert_same_rows(modelling.et_gap_filling(spark, filled_dir).collect(), expected)


def test_saved_model_predictions_match_imputed_values(spark, odd_dir, tmp_path):
    imputed_df = modelling.et_gap_filling(spark, odd_dir, str(tmp_path))
    scored_df = modelling.score_readings(spark, odd_dir, str(tmp_path / "model"))
    unlabeled_df = scored_df.where(finite_or_null(LABEL).isNull()).select(
        cases.PREDICTION
    )
    assert_same_rows(
        unlabeled_df.collect(),
        imputed_df.where("origin <> 'observed'").select("et_value").collect(),
    )


def test_baseline_scenario(spark, filled_dir):
    may_pdf = fitting.load_may_samples(filled_dir)
    means = may_pdf[list(MEASURES)].mean()
    low_et_means = may_pdf[may_pdf[LABEL] < 1.5][list(FREE_FEATURES)].mean()
    (predicted,) = fitting.elastic_net(may_pdf)[1](
        pd.DataFrame([{**means, **low_et_means}])
    )
    row = scenarios.baseline_scenario(spark, filled_dir).first()
    assert list(row[:-2]) == pytest.approx([*low_et_means, *means])
    assert (row.predicted_et, row.target_met) == (
        pytest.approx(predicted, abs=1e-3),
        predicted < 1.5,
    )


def test_what_if_profile_and_recommendation(spark, sample_dir, tmp_path):
    may_pdf = fitting.load_may_samples(sample_dir)
    fixed_means = may_pdf[may_pdf[LABEL] < 1.5][list(FIXED_FEATURES)].mean()
    may_pdf["predicted_et"] = fitting.elastic_net(may_pdf)[1](
        may_pdf.assign(**fixed_means)
    )
    valid_pdf = may_pdf[may_pdf.predicted_et < 1.5][[*FREE_FEATURES, "predicted_et"]]

    profile = scenarios.what_if_profile(spark, sample_dir).collect()
    assert [row.measure for row in profile] == list(valid_pdf)
    for row in profile:
        stats = valid_pdf[row.measure].agg(["mean", "std", "min", "max"])
        assert list(row[1:]) == pytest.approx(
            [len(may_pdf), len(valid_pdf), 100 * len(valid_pdf) / len(may_pdf), *stats],
            abs=1e-3,
        )

    recommendation = scenarios.recommended_conditions(
        spark, sample_dir, str(tmp_path)
    ).first()
    assert list(recommendation[:-1]) == pytest.approx(
        [len(may_pdf), len(valid_pdf), *fixed_means, *valid_pdf.mean()], abs=1e-3
    )
    report = {
        row["Parameter"]: row["Value"]
        for row in read_output_rows(tmp_path / "final_report")
    }
    assert len(report) == 13
    assert report["Status"] == recommendation.status == "TARGET ACHIEVED"
    assert report["Mean Wind Speed"] == f"{valid_pdf.wind_speed.mean():.2f}"


def test_recommendation_reports_unmet_target(spark, tmp_path):
    readings = [make_may_reading(i) for i in range(200)] + [
        make_may_reading(0, evapotranspiration=1.0)
    ]
    result_df = scenarios.recommended_conditions(
        spark, write_tables(tmp_path, weather_daily=readings)
    )
    assert result_df.first() == (
        201,
        0,
        4.0,
        4.0,
        None,
        None,
        None,
        None,
        "TARGET NOT MET",
    )


@pytest.mark.parametrize("case_count", [0, 1])
@pytest.mark.parametrize(
    "plan, rows_per_case",
    [
        (modelling.train_validation_split, 1),
        (modelling.linear_et_coefficients, 0),
        (modelling.et_errors_by_district, 1),
        (modelling.et_year_holdout_validation, 1),
        (modelling.et_model_tuning, 0),
        (modelling.et_models_by_district, 0),
        (modelling.et_gap_filling, 1),
        (scenarios.baseline_scenario, 0),
        (scenarios.what_if_profile, 0),
        (scenarios.recommended_conditions, 0),
        (streams.stream_et_scoring, 0),
    ],
)
def test_too_few_samples_and_none_below_target(
    spark, tmp_path, plan, rows_per_case, case_count
):
    data_dir = write_tables(tmp_path, weather_daily=[make_may_reading(1)] * case_count)
    assert len(plan(spark, data_dir).collect()) == rows_per_case * case_count
