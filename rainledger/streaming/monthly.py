"""Streaming aggregations by calendar month across all locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rainledger.analyses.monthly import high_radiation_share
from rainledger.analyses.temperature import (
    aggregate_weekly_temperatures,
    filter_hottest_month_weeks,
)
from rainledger.session import clone_session
from rainledger.sinks.partitioned import PartitionedTable
from rainledger.streaming.job import StreamJob

STATE_PARTITIONS = 8
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class _CalendarAggregationJob(StreamJob):
    """A streaming aggregation whose state is bounded by the number of calendar periods.

    Each micro-batch overwrites the full result; the previous one stays readable until the write
    completes. Every shuffle partition commits a state store after each batch, so create the stream
    in the job's own session, ``spark``, which caps the number of shuffle partitions.
    """

    output_mode = "complete"
    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), STATE_PARTITIONS
        )
        super().__init__(
            clone_session(spark, {_SHUFFLE_PARTITIONS_KEY: num_partitions}), folder
        )
        self.figures = PartitionedTable(
            spark, f"{folder}/figures", StructType.fromDDL(self.schema)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.figures.load(batch)

    def result(self) -> DataFrame:
        return self.figures.read()


class RadiationShare(_CalendarAggregationJob):
    """Computes the percentage of high-radiation readings per month."""

    schema = (
        "year int, month int, row_count bigint, high_rows bigint, percentage double"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return high_radiation_share(stream)


class HottestMonthWeeks(_CalendarAggregationJob):
    """Computes weekly temperatures for each year's hottest month.

    All weeks are kept in state because later data can change which month is hottest.
    """

    schema = "year int, month int, week_of_month int, avg_max_temp double, weekly_max_temperature double"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_weekly_temperatures(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(filter_hottest_month_weeks(batch), batch_id)
