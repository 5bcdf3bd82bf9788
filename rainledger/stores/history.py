"""Full version history of readings per location and day, for point-in-time queries."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainledger.analyses.corrections import (
    get_latest_deliveries,
    with_validity_intervals,
)
from rainledger.analyses.readings import filter_valid_keys
from rainledger.schemas import DATED_FEED, WEATHER
from rainledger.session import run_concurrently
from rainledger.sinks.keyed import MergeOnReadTable
from rainledger.stores.quarantine import FeedQuarantine


class ReadingHistory:
    """An append-only history at ``folder/deliveries``, with invalid rows in ``folder/quarantine``.

    A late-arriving delivery renumbers subsequent versions. Version numbers and validity intervals
    are therefore computed at read time, so loads never need to rewrite existing data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._deliveries = MergeOnReadTable(
            spark, f"{folder}/deliveries", DATED_FEED, ["delivery_id"], period=["year"]
        )
        self.quarantine = FeedQuarantine(spark, f"{folder}/quarantine")

    def add(self, feed: DataFrame) -> None:
        """Insert new deliveries. Feeds may overlap and arrive out of order."""
        insert = partial(self._deliveries.insert_new, filter_valid_keys(feed))
        run_concurrently(
            feed.sparkSession, [insert, partial(self.quarantine.add_from, feed)]
        )

    def read(self) -> DataFrame:
        deliveries = self._deliveries.read()
        return with_validity_intervals(deliveries.drop("year", "month")).drop(
            "received_at"
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the latest reading for each location and day as of ``timestamp``."""
        deliveries = self._deliveries.read().filter(col("received_at") <= timestamp)
        return get_latest_deliveries(deliveries).select(
            *WEATHER.names, "obs_date", "delivery_id"
        )
