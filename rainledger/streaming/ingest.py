"""Streaming ingestion of weather CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import DateType, StringType

from rainledger.schemas import WEATHER, extend_schema, build_schema
from rainledger.session import run_concurrently
from rainledger.sinks.partitioned import BatchLog
from rainledger.sources.weather_csv import parse_lines
from rainledger.streaming.job import StreamJob

ACCEPTED_SCHEMA = extend_schema(WEATHER, obs_date=DateType(), file_name=StringType())
REJECTED_SCHEMA = build_schema(
    file_name=StringType(), line=StringType(), fault=StringType()
)


class FileIngest(StreamJob):
    """Parses data lines with a valid location and date into typed rows and quarantines the rest."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = BatchLog(spark, f"{folder}/readings", ACCEPTED_SCHEMA)
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", REJECTED_SCHEMA)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        accepted_df = parse_lines(batch).filter(col("fault").isNull())
        rejected_df = parse_lines(batch, ["location_id", "date_str"]).dropna(
            subset="fault"
        )
        run_concurrently(
            self.spark,
            [
                partial(self.readings.append, accepted_df, batch_id),
                partial(self.quarantine.append, rejected_df, batch_id),
            ],
        )

    def result(self) -> DataFrame:
        """Return accepted and rejected line counts and the accepted date range for each file."""
        lines = self.readings.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return lines.groupBy("file_name").agg(
            count("obs_date").alias("accepted_lines"),
            count("fault").alias("rejected_lines"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
