"""Backtest forecasts, and test drift detection and gap filling against brute-force results."""

import numpy as np
import pytest

from rainledger.models.cases import LABEL, MEASURES
from rainledger.models.forecast import INITIAL_INTERVAL_WIDTHS, RAIN, forecast_months
from rainledger.plans import climate, modelling, quality, quality_sql
from rainledger.plans.common_sql import VALID_DISTRICT_MONTHS, with_date
from rainledger.sources.tables import read_table
from tests import fitting
from tests.building import read_output_rows
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

SERIES_KEYS = ["district", "measure", "month"]


def root_mean_square(errors):
    return np.sqrt(np.mean(errors**2))


def test_forecasts_use_expanding_window_of_prior_years(spark, odd_dir):
    monthly_pdf = run_sql(f"FROM {VALID_DISTRICT_MONTHS}", odd_dir).df()
    next_year = int(monthly_pdf.year.max()) + 1
    monthly_pdf = monthly_pdf.melt(
        ["district", "year", "month"], list(INITIAL_INTERVAL_WIDTHS), "measure"
    ).dropna()
    expected = []
    for (district, measure, month_number), series in monthly_pdf.groupby(SERIES_KEYS):
        for year in [*sorted(set(series.year))[1:], next_year]:
            observed = (
                None if year == next_year else series.value[series.year == year].mean()
            )
            historical_mean = series.value[series.year < year].mean()
            expected.append(
                (district, measure, year, int(month_number), historical_mean, observed)
            )
    forecasts = climate.district_monthly_forecast(spark, odd_dir).collect()
    assert_same_rows([row[:6] for row in forecasts], expected)


def test_forecasts_pass_backtest_without_data_leakage(spark, sample_dir, tmp_path):
    forecasts_df = climate.district_monthly_forecast(spark, sample_dir, str(tmp_path))
    forecasts_pdf = forecasts_df.toPandas()
    assert forecasts_pdf.forecast.between(
        forecasts_pdf.range_low, forecasts_pdf.range_high
    ).all()
    assert forecasts_pdf[forecasts_pdf.measure == RAIN].range_low.min() >= 0
    metrics = {row["measure"]: row for row in read_output_rows(tmp_path / "skill")}
    for measure, backtest_pdf in forecasts_pdf.dropna().groupby("measure"):
        interval_coverage = backtest_pdf.observed.between(
            backtest_pdf.range_low, backtest_pdf.range_high
        ).mean()
        rmse = root_mean_square(backtest_pdf.observed - backtest_pdf.forecast)
        assert 0.85 < interval_coverage < 0.95
        assert rmse < 1.03 * root_mean_square(
            backtest_pdf.observed - backtest_pdf.normal
        )
        reported = [
            float(metrics[measure][name]) for name in ("forecast_rmse", "in_range")
        ]
        assert reported == pytest.approx([rmse, interval_coverage])

    monthly_df = read_table(spark, sample_dir, "district_months")
    truncated_forecasts_df = forecast_months(monthly_df.where("year < 2020"))
    assert_same_rows(
        *(
            df.where("year = 2019").collect()
            for df in (truncated_forecasts_df, forecasts_df)
        )
    )


def test_drift_metrics_match_exact_mean_shift_and_ks_statistic(spark, filled_dir):
    training_pdf = fitting.load_may_samples(filled_dir)
    sql = f"""
    SELECT DISTINCT *, sunshine_duration / 3600 AS sunshine_hours, year(obs_date) AS year
    FROM {with_date("weather_feed")}
    WHERE month(obs_date) = 5 AND isfinite({" + ".join(MEASURES)})"""
    feed_pdf = run_sql(sql, filled_dir).df()
    for samples_pdf in (training_pdf, feed_pdf):
        predicted = fitting.build_design_matrix(samples_pdf) @ fitting.least_squares(
            training_pdf
        )
        samples_pdf["residual"] = (samples_pdf[LABEL] - predicted).round(9)

    report = modelling.et_model_drift(spark, filled_dir).collect()
    assert len(report) == 7 * feed_pdf.year.nunique() > 0
    for row in report:
        baseline, current = (
            training_pdf[row.measure],
            feed_pdf[row.measure][feed_pdf.year == row.year],
        )
        ecdfs = [
            np.searchsorted(np.sort(v), [*baseline, *current], "right") / len(v)
            for v in (baseline, current)
        ]
        assert (row.training_cases, row.new_cases) == (len(baseline), len(current))
        assert row.mean_shift == pytest.approx(
            current.mean() - baseline.mean(), abs=1e-6
        )
        assert row.distance == pytest.approx(
            np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.005
        )


def test_neighbour_gap_filling_matches_all_pairs_sql(spark, sample_dir):
    imputed_df = quality.neighbour_gap_filling(spark, sample_dir)
    assert_matches_sql(imputed_df, quality_sql.ESTIMATES_FROM_NEIGHBOURS, sample_dir)


@pytest.mark.parametrize(
    "plan",
    [
        climate.district_monthly_forecast,
        modelling.et_model_drift,
        quality.neighbour_gap_filling,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).collect() == []
