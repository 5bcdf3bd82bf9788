"""Streaming jobs that process all available data and stop. Reuse the same ``output`` to resume."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from rainledger.filesystem import Folder
from rainledger.models import cases, estimators
from rainledger.sources.raw_csv import LineTable, TextFiles
from rainledger.sources.tables import read_table, stream_table
from rainledger.streaming.alerts import DeliveryScoring, ExtremeDayAlerts
from rainledger.streaming.corrections import DistrictMonthly, LatestReadings
from rainledger.streaming.ingest import FileIngest
from rainledger.streaming.monthly import HottestMonthWeeks, RadiationShare
from rainledger.workspace import materialize, make_unique_shared_path

_MODEL_COMPLETE = "_COMPLETE"


def ingest_weather_files(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Ingest the weather CSV files added to ``inbox`` since the last run."""
    return FileIngest(spark, output).catch_up(
        TextFiles(spark, inbox).stream_data_lines()
    )


def stream_weather_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the weather lines in ``data_dir`` into a typed table, quarantining invalid lines."""
    lines_df = LineTable(stream_table(spark, data_dir, "weather_lines")).data_lines()
    return FileIngest(
        spark, output or make_unique_shared_path(spark, "file-ingest")
    ).catch_up(lines_df)


def stream_latest_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest reading per location and day from the delivery stream."""
    job = LatestReadings(
        spark, output or make_unique_shared_path(spark, "latest-readings")
    )
    return job.catch_up(stream_table(spark, data_dir, "weather_feed"))


def stream_district_monthly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update monthly precipitation hours and temperature, applying corrections."""
    output = output or make_unique_shared_path(spark, "district-monthly")
    job = DistrictMonthly(spark, output, read_table(spark, data_dir, "locations"))
    return job.catch_up(stream_table(spark, data_dir, "weather_feed"))


def stream_extreme_day_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per location and day with heavy rain and strong gusts."""
    output = output or make_unique_shared_path(spark, "alerts")
    job = ExtremeDayAlerts(spark, output, read_table(spark, data_dir, "locations"))
    return job.catch_up(stream_table(spark, data_dir, "weather_feed"))


def stream_high_radiation_share(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each month's share of high-radiation readings."""
    job = RadiationShare(
        spark, output or make_unique_shared_path(spark, "radiation-stream")
    )
    return job.catch_up(stream_table(job.spark, data_dir, "weather_daily"))


def stream_hottest_month_weeks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each year's hottest month and its weekly maxima."""
    job = HottestMonthWeeks(
        spark, output or make_unique_shared_path(spark, "hottest-month-stream")
    )
    return job.catch_up(stream_table(job.spark, data_dir, "weather_daily"))


def stream_et_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming May deliveries with a saved linear model and flag those below 1.5 mm."""
    output = output or make_unique_shared_path(spark, "delivery-scoring")
    job = DeliveryScoring(
        spark, output, _scoring_model(spark, data_dir, f"{output}/model")
    )
    return job.catch_up(stream_table(spark, data_dir, "weather_feed"))


def _scoring_model(
    spark: SparkSession, data_dir: str, path: str
) -> PipelineModel | None:
    """Load the saved model, or train and save one, so a resumed stream uses the same model."""
    model_folder = Folder(spark, path)
    if model_folder.is_marked(_MODEL_COMPLETE):
        return PipelineModel.load(path)
    samples_df = materialize(
        cases.select_month_samples(read_table(spark, data_dir, "weather_daily"))
    )
    model = estimators.stored_copy(estimators.fit_linear(samples_df), path)
    if model is not None:
        model_folder.mark(_MODEL_COMPLETE)
    return model
