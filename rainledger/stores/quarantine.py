"""Quarantine table for deliveries with a missing location or invalid date, across all feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    unix_seconds,
    year,
    zeroifnull,
)
from pyspark.sql.types import IntegerType

from rainledger.analyses.corrections import get_invalid_key_deliveries
from rainledger.schemas import FEED, extend_schema
from rainledger.sinks.keyed import MergeOnReadTable


class FeedQuarantine:
    """Stores invalid deliveries, deduplicated across feeds and partitioned by year received."""

    def __init__(self, spark: SparkSession, path: str):
        schema = extend_schema(FEED, year=IntegerType())
        self._table = MergeOnReadTable(
            spark, path, schema, ["delivery_id"], period=["year"]
        )

    def add_from(self, feed: DataFrame) -> None:
        utc_date = date_from_unix_date(
            floor(unix_seconds("received_at") / 86_400).cast("int")
        )
        self._table.insert_new(
            get_invalid_key_deliveries(feed).withColumn(
                "year", zeroifnull(year(utc_date))
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("year")
