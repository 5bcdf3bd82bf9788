"""Jobs for district temperature, water balance and long-term climate analysis."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.analyses import climate, monthly, temperature, water
from rainledger.models.forecast import forecast_months, forecast_skill
from rainledger.models.zones import assign_zones
from rainledger.sinks.files import write_csv, write_single_csv
from rainledger.sources.tables import read_table, read_weather_and_locations
from rainledger.thresholds import HOT_CELSIUS
from rainledger.workspace import make_unique_shared_path


def district_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precipitation hours and mean temperature per location and month."""
    return monthly.district_monthly_weather(
        *read_weather_and_locations(spark, data_dir)
    )


def wettest_month_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the most precipitation (millimetres, not hours) across all locations."""
    return monthly.wettest_month(
        read_table(spark, data_dir, "weather_daily"), "precipitation_sum"
    )


def district_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise heat, rainfall, radiation and extreme days per district-year, ranked by rainfall."""
    return monthly.yearly_scorecards(*read_weather_and_locations(spark, data_dir))


def hottest_month_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's hottest month across all locations."""
    return temperature.find_hottest_months(read_table(spark, data_dir, "weather_daily"))


def district_hottest_month_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly maximum temperatures for the hottest month of each district and year."""
    return temperature.find_hottest_month_weeks_by_district(
        *read_weather_and_locations(spark, data_dir)
    )


def city_temperature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities from coolest to hottest by mean daily maximum temperature."""
    return temperature.rank_cities(*read_weather_and_locations(spark, data_dir))


def hot_spells(
    spark: SparkSession,
    data_dir: str,
    threshold: float = HOT_CELSIUS,
    min_days: int = 3,
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive hot days per location."""
    weather_df = read_table(spark, data_dir, "weather_daily")
    return temperature.find_hot_spells(weather_df, threshold, min_days)


def seasonal_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precipitation minus evapotranspiration per location and season."""
    return water.compute_seasonal_balance(read_table(spark, data_dir, "weather_daily"))


def rolling_water_balance(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compute rolling precipitation and evapotranspiration per location to track drought."""
    return water.compute_rolling_balance(
        read_table(spark, data_dir, "weather_daily"), days
    )


def rainfall_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wet days, peak rainfall and the longest dry spell per location and year."""
    return water.compute_rainfall_indices(read_table(spark, data_dir, "weather_daily"))


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district-month with the district's climate normal for that calendar month."""
    return climate.compute_monthly_anomalies(
        read_table(spark, data_dir, "district_months")
    )


def district_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each district's seasonally adjusted warming per decade."""
    return climate.compute_warming_trends(
        read_table(spark, data_dir, "district_months")
    )


def climate_zones(spark: SparkSession, data_dir: str, zones: int = 4) -> DataFrame:
    """Cluster districts into climate zones by their long-term means."""
    return assign_zones(read_table(spark, data_dir, "district_months"), zones)


def district_monthly_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None, coverage: float = 0.9
) -> DataFrame:
    """Forecast next year's monthly weather per district and backtest on every past year.

    Writes next year's forecasts and the backtest skill metrics per measure as CSV.
    """
    output = output or make_unique_shared_path(spark, "forecast")
    forecasts_df = forecast_months(
        read_table(spark, data_dir, "district_months"), coverage
    )
    write_csv(
        forecasts_df.filter("observed IS NULL").drop("observed"),
        f"{output}/coming_year",
    )
    write_single_csv(forecast_skill(forecasts_df), f"{output}/skill", order=["measure"])
    return forecasts_df
