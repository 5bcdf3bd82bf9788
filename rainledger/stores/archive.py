"""Archive of daily readings, partitioned so each year can be read or overwritten independently."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from rainledger.analyses.corrections import (
    VERSION_COLUMNS,
    get_latest_deliveries,
    with_null_version,
)
from rainledger.analyses.readings import DAY_KEY, filter_valid_dates, with_date_columns
from rainledger.filesystem import Folder
from rainledger.functions.numbers import exact_sum
from rainledger.operators.columns import nullify_non_finite
from rainledger.schemas import DATED_FEED, WEATHER
from rainledger.session import run_concurrently
from rainledger.sinks.files import write_parquet
from rainledger.sinks.keyed import MergeOnReadTable
from rainledger.sinks.partitioned import read_parquet_or_empty
from rainledger.stores.quarantine import FeedQuarantine

# Version columns are null for rows from an export; corrected rows carry their delivery's version.
ARCHIVE = StructType(
    [
        DATED_FEED[name]
        for name in (*WEATHER.names, "obs_date", *VERSION_COLUMNS, "year")
    ]
)

_LOADED = "_LOADED"


class WeatherArchive:
    """Readings partitioned by year at ``folder/readings``, with quarantines for invalid rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._table = MergeOnReadTable(
            spark, f"{folder}/readings", ARCHIVE, DAY_KEY, VERSION_COLUMNS, ["year"]
        )
        self._undated = f"{folder}/quarantine"
        self._keyless = FeedQuarantine(spark, f"{folder}/feed_quarantine")

    def is_loaded(self) -> bool:
        """Return whether a :meth:`load` has completed."""
        return self._folder.is_marked(_LOADED)

    def load(self, weather: DataFrame, source: str = "export") -> None:
        """Overwrite the years present in ``weather`` and the quarantined rows for ``source``."""
        readings = with_date_columns(nullify_non_finite(weather))
        invalid_date_df = readings.filter(col("obs_date").isNull()).select(
            *WEATHER.names
        )
        run_concurrently(
            self._spark,
            [
                partial(
                    self._table.load, with_null_version(filter_valid_dates(readings))
                ),
                partial(
                    write_parquet, invalid_date_df, f"{self._undated}/source={source}"
                ),
            ],
        )
        self._folder.mark(_LOADED)

    def reload_years(self, weather: DataFrame, years: Collection[int]) -> None:
        """Overwrite exactly these years from ``weather``, truncating any that have no rows."""
        df = filter_valid_dates(nullify_non_finite(weather)).filter(
            col("year").isin(list(years))
        )
        self._table.replace({(year,) for year in years}, with_null_version(df))

    def apply(self, feed: DataFrame) -> None:
        """Upsert the daily readings in ``feed`` without rewriting other rows.

        The latest delivery per key takes precedence, so this is idempotent and order-independent.
        """
        upsert = partial(
            self._table.upsert, nullify_non_finite(get_latest_deliveries(feed))
        )
        run_concurrently(self._spark, [upsert, partial(self._keyless.add_from, feed)])

    def settle(self) -> None:
        """Merge pending corrections into ``folder/readings`` so it can be read directly."""
        self._table.settle()

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        return self._table.read(None if years is None else {(year,) for year in years})

    def quarantined(self) -> DataFrame:
        undated = read_parquet_or_empty(self._spark, self._undated, WEATHER).select(
            *WEATHER.names
        )
        return undated.union(self._keyless.read().select(*WEATHER.names))

    def reconciliation(self) -> DataFrame:
        """Return row count, date range and total precipitation per year (null for quarantine)."""
        return (
            self.read()
            .unionByName(self.quarantined(), allowMissingColumns=True)
            .groupBy("year")
            .agg(
                count("*").alias("row_count"),
                F.min("obs_date").alias("first_date"),
                F.max("obs_date").alias("last_date"),
                exact_sum("precipitation_sum").alias("total_precipitation_mm"),
            )
        )
