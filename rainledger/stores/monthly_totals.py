"""Persisted monthly totals per location, updated incrementally as corrections arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructType

from rainledger.analyses.corrections import (
    VERSION_COLUMNS,
    get_latest_deliveries,
    with_null_version,
)
from rainledger.analyses.monthly import location_month_totals
from rainledger.analyses.readings import DAY_KEY, MONTH_KEY, filter_valid_keys
from rainledger.filesystem import Folder
from rainledger.schemas import DATED_FEED, build_schema
from rainledger.session import run_concurrently
from rainledger.sinks.keyed import MergeOnReadTable
from rainledger.workspace import materialize

MONTHLY_TOTALS = build_schema(
    location_id=LongType(),
    year=IntegerType(),
    month=IntegerType(),
    readings=LongType(),
    total_precipitation_hours=DoubleType(),
    mean_temperature=DoubleType(),
    refreshed=BooleanType(),
)

_DAY_COLUMNS = (
    *DAY_KEY,
    "precipitation_hours",
    "temp_mean",
    *VERSION_COLUMNS,
    "year",
    "month",
)
_DAY_SCHEMA = StructType([DATED_FEED[name] for name in _DAY_COLUMNS])
_BUILT = "_BUILT"


class MonthlyTotals:
    """One row per location and month in ``folder/totals``; ``refreshed`` flags recomputed rows.

    ``folder/days`` stores the two underlying daily measures, partitioned by month, so a refresh
    reads only the affected months and writes only the changed days and totals.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        self._days = MergeOnReadTable(
            spark, f"{folder}/days", _DAY_SCHEMA, DAY_KEY, VERSION_COLUMNS
        )
        self._totals = MergeOnReadTable(
            spark, f"{folder}/totals", MONTHLY_TOTALS, MONTH_KEY, period=["year"]
        )

    def is_built(self) -> bool:
        """Return whether :meth:`build` has completed."""
        return self._folder.is_marked(_BUILT)

    def build(self, weather: DataFrame) -> None:
        """Run a full load of the daily readings and their monthly totals."""
        totals = location_month_totals(weather).withColumn("refreshed", lit(False))
        load_days = partial(
            self._days.load, with_null_version(filter_valid_keys(weather))
        )
        run_concurrently(
            weather.sparkSession, [load_days, partial(self._totals.load, totals)]
        )
        self._folder.mark(_BUILT)

    def refresh(self, feed: DataFrame) -> None:
        """Upsert a feed and recompute the affected location-months. Feeds may arrive out of order.

        Totals are recomputed rather than adjusted by deltas, so the refresh is idempotent.
        """
        deliveries = materialize(
            get_latest_deliveries(filter_valid_keys(feed).select(*_DAY_COLUMNS))
        )
        self._days.upsert(deliveries)
        affected_months = materialize(deliveries.select(*MONTH_KEY).distinct())
        totals = location_month_totals(self._days.read_matching(affected_months))
        # A month with no remaining readings gets null aggregates, which act as a tombstone.
        updates = affected_months.join(totals, MONTH_KEY, "left")
        self._totals.upsert(updates.withColumn("refreshed", lit(True)))

    def read(self) -> DataFrame:
        return self._totals.read().dropna(subset="readings")
