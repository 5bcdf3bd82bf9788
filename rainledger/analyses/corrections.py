"""Apply late-arriving and corrected deliveries to daily readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rainledger.analyses.readings import (
    DAY_KEY,
    has_valid_key,
    filter_valid_keys,
    with_date_columns,
)
from rainledger.operators.joins import lookup_join
from rainledger.operators.ranking import latest_per_key, with_global_row_number
from rainledger.schemas import FEED

VERSION_COLUMNS = ["received_at", "delivery_id"]


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery per location and day, breaking ties by highest delivery id."""
    return latest_per_key(filter_valid_keys(feed), DAY_KEY, VERSION_COLUMNS)


def get_invalid_key_deliveries(feed: DataFrame) -> DataFrame:
    """Return the deliveries with a null location id or no valid date, unmodified."""
    return with_date_columns(feed).filter(~has_valid_key()).select(*feed.columns)


def with_null_version(weather: DataFrame) -> DataFrame:
    """Add missing version columns as nulls, so any delivery supersedes unversioned readings."""
    missing_columns = (name for name in VERSION_COLUMNS if name not in weather.columns)
    return weather.withColumns(
        {name: lit(None).cast(FEED[name].dataType) for name in missing_columns}
    )


def with_validity_intervals(deliveries: DataFrame) -> DataFrame:
    """Add ``version``, ``valid_from``, ``valid_to`` and ``is_current`` to deduplicated deliveries.

    The number of deliveries per day is unbounded, so this uses a global row number instead of a
    window partitioned by day. The version is the 1-based offset from the location-day's first row,
    and each version is valid until the next one is received.
    """
    numbered = with_global_row_number(
        deliveries, [*DAY_KEY, *VERSION_COLUMNS], "_place"
    )
    first_row_numbers = numbered.groupBy(*DAY_KEY).agg(F.min("_place").alias("_first"))
    next_versions = numbered.select(
        *DAY_KEY,
        (col("_place") - 1).alias("_place"),
        col("received_at").alias("valid_to"),
    )
    joined = lookup_join(numbered, first_row_numbers, DAY_KEY).join(
        next_versions, [*DAY_KEY, "_place"], "left"
    )
    return joined.select(
        *deliveries.columns,
        (col("_place") - col("_first") + 1).alias("version"),
        col("received_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def upsert_deliveries(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_deliveries` into the readings by location and day.

    Each row gets a ``delivery_id`` and an ``action`` of 'kept', 'updated' or 'inserted'. These
    audit columns overwrite those from any previous upsert.
    """
    existing = with_date_columns(existing).drop(
        "year", "month", "delivery_id", "action"
    )
    updates = deliveries.select(*DAY_KEY, lit("updated").alias("action"))
    flagged = lookup_join(existing, updates, DAY_KEY, "left")

    unchanged = flagged.filter(col("action").isNull()).withColumns(
        {"delivery_id": lit(None).cast("long"), "action": lit("kept")}
    )
    matched_keys = flagged.select(*updates.columns).dropna().distinct()
    upserts = deliveries.join(matched_keys, DAY_KEY, "left").fillna(
        {"action": "inserted"}
    )
    columns = [*existing.columns, "delivery_id", "action"]
    return unchanged.select(*columns).union(upserts.select(*columns))
