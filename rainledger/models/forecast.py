"""Year-ahead monthly forecasts per district, backtested on all past years.

Each series is keyed by district, measure and calendar month. Its forecast is an exponentially
weighted mean of prior years that slightly favors recent ones. Conformal prediction intervals are
calibrated to the target coverage on prior years' errors, pooled across all series of a measure.
"""

import math
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    greatest,
    lead,
    log,
    row_number,
    sqrt,
    when,
)

from rainledger.analyses.dashboard import clean_monthly_summary
from rainledger.errors import UsageError
from rainledger.operators.joins import lookup_join
from rainledger.session import create_small_df
from rainledger.workspace import materialize

RAIN = "precipitation_sum_mm"
# Measures to forecast, with the unscaled interval half-widths used until enough errors accumulate.
INITIAL_INTERVAL_WIDTHS = {
    "mean_temperature_c": 1.5,
    RAIN: 10.0,
    "avg_evapotranspiration_mm": 0.7,
}
# Weight of each observed year relative to the previous one.
RECENCY_FACTOR = 1.05

_SERIES_KEY = ("district", "measure", "month")
_MIN_ERROR_SAMPLES = 20
# Ratio between consecutive bin edges in the log-scale error histogram.
_BIN_RATIO = 1.01
_ERROR_FLOOR = 1e-9


def forecast_months(summary: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Backtest each series from its second year and forecast the year after the summary ends.

    Returns the ``forecast``, its prediction interval, the ``observed`` value (null for the future
    year) and the ``normal`` baseline, which is the unweighted mean of all prior values.
    """
    if not 0 < coverage < 1:
        raise UsageError("coverage must lie between 0 and 1")
    forecasts = materialize(_point_forecasts(clean_monthly_summary(summary)))
    with_widths = lookup_join(
        forecasts, _compute_interval_widths(forecasts, coverage), ["measure", "year"]
    )
    forecast = col("forecast")
    margin = col("width") * col("scale")
    return with_widths.select(
        *("district", "measure", "year", "month", "normal", "observed", "forecast"),
        greatest(forecast - margin, "floor").alias("range_low"),
        (forecast + margin).alias("range_high"),
    )


def forecast_skill(forecasts: DataFrame) -> DataFrame:
    """Compute backtest metrics per measure: forecast RMSE, baseline RMSE and interval coverage."""
    observed = col("observed")
    rmse_cols = (
        sqrt(avg((observed - col(name)) ** 2)).alias(f"{name}_rmse")
        for name in ("forecast", "normal")
    )
    in_range = observed.between(col("range_low"), col("range_high")).cast("int")
    backtests = forecasts.filter(observed.isNotNull()).groupBy("measure")
    return backtests.agg(
        F.count("*").alias("forecasts"), *rmse_cols, avg(in_range).alias("in_range")
    )


def _point_forecasts(summary: DataFrame) -> DataFrame:
    """Compute a one-step-ahead forecast from each observed year of each series."""
    window = Window.partitionBy(*_SERIES_KEY).orderBy("year")
    future_year = summary.agg(F.max("year") + 1).scalar()
    is_rain = col("measure") == RAIN
    floor = when(is_rain, 0.0)
    weight = F.pow(RECENCY_FACTOR, "years")
    smoothed = F.sum(weight * col("mean")).over(window) / F.sum(weight).over(window)
    forecast = greatest(smoothed, floor)
    # Variance is higher for short histories and, for precipitation, grows with the forecast.
    variance = (1 + 1 / col("years")) * when(is_rain, 1 + forecast).otherwise(1)
    return (
        summary.unpivot(
            ["district", "year", "month"],
            list(INITIAL_INTERVAL_WIDTHS),
            "measure",
            "value",
        )
        .dropna()
        .groupBy(*_SERIES_KEY, "year")
        .agg(F.sum("value").alias("total"), F.count("*").alias("values"))
        .withColumn("mean", col("total") / col("values"))
        .withColumn("years", row_number().over(window))
        .select(
            *_SERIES_KEY,
            lead("year").over(window).alias("next_year"),
            lead("mean").over(window).alias("observed"),
            (F.sum("total").over(window) / F.sum("values").over(window)).alias(
                "normal"
            ),
            forecast.alias("forecast"),
            sqrt(variance).alias("scale"),
            floor.alias("floor"),
        )
        .withColumn("year", coalesce("next_year", future_year))
    )


def _compute_interval_widths(forecasts: DataFrame, coverage: float) -> DataFrame:
    """Compute the unscaled interval half-width, ``width``, per measure and year.

    The data collected to the driver is bounded by the number of years and histogram bins.
    """
    error = F.abs(col("observed") - col("forecast")) / col("scale")
    error_bin = ceil(log(_BIN_RATIO, error + _ERROR_FLOOR))
    bin_counts = forecasts.groupBy("measure", "year", error_bin).count()
    histograms = defaultdict(Counter)
    for measure, year, index, count in bin_counts.collect():
        histograms[measure, year].update({} if index is None else {index: count})

    rows = []
    cumulative_histograms = defaultdict(Counter)
    for measure, year in sorted(histograms):
        prior_errors = cumulative_histograms[measure]
        can_calibrate = prior_errors.total() >= _MIN_ERROR_SAMPLES
        width = (
            _histogram_quantile(prior_errors, coverage)
            if can_calibrate
            else INITIAL_INTERVAL_WIDTHS[measure]
        )
        rows.append((measure, year, width))
        prior_errors.update(histograms[measure, year])
    return create_small_df(
        forecasts.sparkSession, rows, "measure string, year int, width double"
    )


def _histogram_quantile(histogram: Counter, quantile: float) -> float:
    bins = sorted(histogram)
    rank = math.ceil(quantile * histogram.total())
    cumulative_counts = accumulate(histogram[index] for index in bins)
    return _BIN_RATIO ** next(
        index for index, count in zip(bins, cumulative_counts) if count >= rank
    )
