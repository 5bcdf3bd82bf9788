"""Long-term district climate statistics, computed from the district-month summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_sxx, regr_sxy, try_divide, when

from rainledger.analyses.dashboard import clean_monthly_summary
from rainledger.functions.numbers import (
    exact_mean,
    deviation_from_mean,
    finalize_mean,
    sum_and_count,
)
from rainledger.operators.joins import lookup_join
from rainledger.workspace import materialize

PROFILE_MEASURES = (
    "mean_temperature_c",
    "precipitation_sum_mm",
    "avg_wind_speed_kmh",
    "avg_shortwave_radiation_mj_m2",
    "avg_evapotranspiration_mm",
)
YEARS_PER_DECADE = 10


def compute_monthly_anomalies(summary: DataFrame) -> DataFrame:
    """Compare each district-month with the district's climate normal for that calendar month."""
    monthly = clean_monthly_summary(summary)
    normals = monthly.groupBy("district", "month").agg(
        sum_and_count("mean_temperature_c").alias("normal_heat"),
        exact_mean("precipitation_sum_mm").alias("normal_precipitation_mm"),
    )
    pct_of_normal = try_divide(
        100 * col("precipitation_sum_mm"), "normal_precipitation_mm"
    )
    return lookup_join(monthly, materialize(normals), ["district", "month"]).select(
        "district",
        "year",
        "month",
        finalize_mean("normal_heat").alias("normal_temperature_c"),
        deviation_from_mean("mean_temperature_c", "normal_heat").alias(
            "temperature_anomaly_c"
        ),
        "normal_precipitation_mm",
        pct_of_normal.alias("precipitation_pct_of_normal"),
    )


def compute_warming_trends(summary: DataFrame) -> DataFrame:
    """Estimate each district's warming per decade by least-squares regression.

    Fitting one intercept per calendar month prevents seasonality and missing months from biasing
    the slope.
    """
    has_multiple_years = F.min("year") < F.max("year")
    by_month = (
        clean_monthly_summary(summary)
        .dropna(subset="mean_temperature_c")
        .groupBy("district", "month")
        .agg(
            count("*").alias("rows"),
            F.min("year").alias("first"),
            F.max("year").alias("last"),
            when(has_multiple_years, regr_sxy("mean_temperature_c", "year")).alias(
                "covariation"
            ),
            when(has_multiple_years, regr_sxx("mean_temperature_c", "year")).alias(
                "variation"
            ),
        )
    )
    slope = try_divide(F.sum("covariation"), F.sum("variation"))
    return by_month.groupBy("district").agg(
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_year"),
        F.max("last").alias("last_year"),
        (YEARS_PER_DECADE * slope).alias("warming_c_per_decade"),
    )


def build_district_profiles(summary: DataFrame) -> DataFrame:
    """Return long-term means for the districts that have data for all ``PROFILE_MEASURES``."""
    means = (exact_mean(name).alias(name) for name in PROFILE_MEASURES)
    return clean_monthly_summary(summary).groupBy("district").agg(*means).dropna()
