"""CSV outputs of the evapotranspiration study, with one schema per file shared by all jobs."""

from collections.abc import Mapping
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if

from rainledger.functions.numbers import percentage, round_half_up
from rainledger.models.cases import FREE_FEATURES, PREDICTION, is_training
from rainledger.operators.columns import stack
from rainledger.session import run_concurrently, create_small_df
from rainledger.sinks.files import write_csv, write_single_csv
from rainledger.workspace import get_output_path

# Header overrides. All other headers are the column name in title case.
HEADERS = {"rmse": "RMSE", "mae": "MAE", PREDICTION: "Predicted_ET"}
# Maps each row label in the statistics file to its profile column.
METRICS = {
    "Mean": "mean_value",
    "Std Dev": "stddev_value",
    "Min": "min_value",
    "Max": "max_value",
}
MISSING_VALUE = "-"


def write(spark: SparkSession, output: str | None, **tables: DataFrame) -> None:
    """Write each table to a CSV directory of the same name, using the standard result headers.

    ``valid_combinations`` grows with the input and is written in parallel; the rest are single files.
    """

    def write_table(name: str, df: DataFrame) -> None:
        renamed_df = df.toDF(
            *(HEADERS.get(column, column.title()) for column in df.columns)
        )
        writer = write_csv if name == "valid_combinations" else write_single_csv
        writer(renamed_df, get_output_path(spark, output, name))

    run_concurrently(spark, [partial(write_table, *entry) for entry in tables.items()])


def format_number(value: float | None, places: int = 2) -> str:
    """Format a number to fixed decimal places, using the project-wide half-up rounding."""
    if value is None:
        return MISSING_VALUE
    with localcontext() as context:
        context.rounding = ROUND_HALF_UP
        return f"{Decimal(repr(value)):.{places}f}"


def split_sizes(split_df: DataFrame) -> DataFrame:
    counts = split_df.agg(
        count_if(is_training()).alias("training"), count("*").alias("total")
    )
    sizes = {
        "Training Set": col("training"),
        "Validation Set": col("total") - col("training"),
        "Total": col("total"),
    }
    rows = {
        name: {"records": size, "percentage": percentage(size, "total", places=1)}
        for name, size in sizes.items()
    }
    return counts.select(stack("dataset", rows))


def model_comparison(comparison_df: DataFrame) -> DataFrame:
    return comparison_df.select("model", "rmse", "r2", "mae")


def select_model_importances(importances_df: DataFrame, model_name: str) -> DataFrame:
    return importances_df.filter(col("model") == model_name).select(
        "feature", "importance"
    )


def fixed_values(
    spark: SparkSession, fixed: Mapping[str, float | None], target: float
) -> DataFrame:
    source = f"Mean over cases with observed ET below {target} mm"
    rows = [
        (
            "Shortwave Radiation",
            format_number(fixed["shortwave_radiation"]),
            "MJ/m²",
            source,
        ),
        ("Temperature Mean", format_number(fixed["temp_mean"]), "°C", source),
    ]
    return create_small_df(
        spark, rows, "Parameter string, Value string, Unit string, Source string"
    )


def valid_combinations(scored_df: DataFrame) -> DataFrame:
    """Return all what-if rows below the target, including duplicates. Grows with the input."""
    rounded_cols = (
        round_half_up(name, 4).alias(name) for name in (*FREE_FEATURES, PREDICTION)
    )
    return scored_df.filter("below_target").select(*rounded_cols)


def what_if_statistics(profile_df: DataFrame) -> DataFrame:
    """Transpose the four-row what-if profile to one row per statistic."""
    places = {**dict.fromkeys(FREE_FEATURES, 2), PREDICTION: 4}
    stats = {row.measure: row.asDict() for row in profile_df.collect()}
    rows = [
        (
            metric,
            *(
                format_number(stats.get(m, {}).get(column), p)
                for m, p in places.items()
            ),
        )
        for metric, column in METRICS.items()
    ]
    schema = ", ".join(f"{name} string" for name in ("metric", *places))
    return create_small_df(profile_df.sparkSession, rows, schema)


def final_report(
    spark: SparkSession,
    recommendation: Row | None,
    model_name: str | None,
    r2: float | None,
    target: float,
) -> DataFrame:
    """Format the recommendation as 13 (parameter, value, unit) rows, or no rows if it is None."""
    rows = []
    if recommendation is not None:
        # The report's parameters and their units.
        rows = [
            (
                "Mean Precipitation Hours",
                format_number(recommendation.precipitation_hours),
                "hours",
            ),
            (
                "Mean Sunshine Duration",
                format_number(recommendation.sunshine_hours),
                "hours",
            ),
            ("Mean Wind Speed", format_number(recommendation.wind_speed), "km/h"),
            ("Fixed Temperature", format_number(recommendation.fixed_temp), "°C"),
            (
                "Fixed Shortwave Radiation",
                format_number(recommendation.fixed_radiation),
                "MJ/m²",
            ),
            (
                "Predicted Evapotranspiration",
                format_number(recommendation.predicted_et, 4),
                "mm",
            ),
            ("Target Evapotranspiration", f"< {target}", "mm"),
            ("Status", recommendation.status, MISSING_VALUE),
            ("Best Model Used", model_name, MISSING_VALUE),
            ("Model R² Score", format_number(r2, 4), MISSING_VALUE),
            ("Valid Combinations Found", str(recommendation.valid_cases), "records"),
            ("Total Predictions Made", str(recommendation.cases), "records"),
            ("Success Rate", format_success_rate(recommendation), MISSING_VALUE),
        ]
    return create_small_df(spark, rows, "Parameter string, Value string, Unit string")


def format_success_rate(recommendation: Row) -> str:
    return f"{format_number(100 * recommendation.valid_cases / recommendation.cases)}%"
