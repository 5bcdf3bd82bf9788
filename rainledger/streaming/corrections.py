"""Streaming jobs that upsert late, duplicate and corrected deliveries.

The stored readings serve as the streaming state. Because they grow with the data, they are kept in
a Parquet table that each micro-batch appends its changes to, rather than in Spark's state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainledger.analyses.corrections import (
    VERSION_COLUMNS,
    get_latest_deliveries,
    get_invalid_key_deliveries,
)
from rainledger.analyses.monthly import TOTALS_INPUT
from rainledger.analyses.readings import DAY_KEY, with_district_label
from rainledger.schemas import DATED_FEED, FEED, WEATHER
from rainledger.sinks.keyed import MergeOnReadTable
from rainledger.sinks.partitioned import BatchLog
from rainledger.stores.monthly_totals import MonthlyTotals
from rainledger.streaming.job import StreamJob


class LatestReadings(StreamJob):
    """Keeps the latest delivery per location and day, and quarantines rows with invalid keys."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.readings = MergeOnReadTable(
            spark, f"{folder}/readings", DATED_FEED, DAY_KEY, VERSION_COLUMNS
        )
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", FEED)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.append(get_invalid_key_deliveries(batch), batch_id)
        self.readings.upsert(get_latest_deliveries(batch))

    def result(self) -> DataFrame:
        return self.readings.read().select(*WEATHER.names, "obs_date", "delivery_id")


class DistrictMonthly(StreamJob):
    """Maintains monthly precipitation hours and mean temperature per location.

    Each affected month is recomputed from its latest readings, so superseded readings no longer
    contribute to the aggregates.
    """

    def __init__(self, spark: SparkSession, folder: str, locations: DataFrame):
        super().__init__(spark, folder)
        self.locations = locations
        self.totals = MonthlyTotals(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*VERSION_COLUMNS, *TOTALS_INPUT)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.refresh(batch)

    def result(self) -> DataFrame:
        monthly_totals = self.totals.read().select(
            "location_id",
            "year",
            "month",
            col("readings").cast("int").alias("day_count"),
            "total_precipitation_hours",
            "mean_temperature",
        )
        return with_district_label(monthly_totals, self.locations)
