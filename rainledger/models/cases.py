"""Sample preparation and train/validation splitting for the evapotranspiration models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from rainledger.analyses.readings import (
    select_city_names,
    filter_by_month,
    with_location,
)
from rainledger.functions.weather import sunshine_hours
from rainledger.operators.columns import filter_finite_rows
from rainledger.operators.profiling import describe_measures
from rainledger.workspace import materialize

# Scenarios vary FREE_FEATURES and hold FIXED_FEATURES constant; LABEL is the prediction target.
FREE_FEATURES = ("precipitation_hours", "sunshine_hours", "wind_speed")
FIXED_FEATURES = ("temp_mean", "shortwave_radiation")
FEATURES = (*FREE_FEATURES, *FIXED_FEATURES)
LABEL = "evapotranspiration"
MEASURES = (*FEATURES, LABEL)
PREDICTION = "predicted_et"

# Weather columns required to build samples.
INPUT_COLUMNS = (
    "location_id",
    "date_str",
    "precipitation_hours",
    "sunshine_duration",
    "wind_speed",
    *FIXED_FEATURES,
    LABEL,
)

MAY = 5
SEED = 42
TRAINING_FRACTION = 0.8
TRAINING, VALIDATION = "training", "validation"

_SPLIT_BUCKETS = 1_000_000
_DUPLICATES_PER_CHUNK = 65_536
_LABEL_BUCKETS = 4096


def with_features(weather: DataFrame) -> DataFrame:
    return weather.withColumn("sunshine_hours", sunshine_hours())


def filter_complete_readings(weather: DataFrame) -> DataFrame:
    """Return readings with finite values for all features and the label."""
    return filter_finite_rows(with_features(weather), MEASURES)


def select_month_samples(weather: DataFrame, month: int = MAY) -> DataFrame:
    """Select location, date, features and label from a calendar month's complete readings."""
    return filter_by_month(filter_complete_readings(weather), month).select(
        "location_id", "obs_date", *MEASURES
    )


def select_feed_samples(feed: DataFrame, month: int = MAY) -> DataFrame:
    """Select a calendar month's complete feed samples, deduplicated by ``delivery_id``."""
    complete = filter_by_month(filter_complete_readings(feed), month)
    return complete.select("delivery_id", "obs_date", *MEASURES).dropDuplicates(
        ["delivery_id"]
    )


def build_training_table(
    weather: DataFrame, locations: DataFrame, month: int = MAY
) -> DataFrame:
    """Enrich :func:`select_month_samples` with the year and, where available, the city name."""
    enriched = with_location(
        select_month_samples(weather, month), select_city_names(locations), "left"
    )
    year = F.year("obs_date").alias("year")
    return enriched.select("location_id", "city_name", "obs_date", year, *MEASURES)


def profile_month(weather: DataFrame, month: int = MAY) -> DataFrame:
    """Compute summary statistics and null counts for a month's key measures before cleaning."""
    stats = describe_measures(
        with_features(filter_by_month(weather, month)), [*FREE_FEATURES, LABEL]
    )
    return stats.drop("row_count", "selected_rows")


def is_training() -> Column:
    return col("dataset") == TRAINING


def split_samples(
    samples: DataFrame, share: float = TRAINING_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``dataset``: 'training' for a random fraction ``share`` of samples, else 'validation'.

    Each sample is assigned by hashing the seed, its non-label columns and its index among samples
    with the same values in those columns. Unlike ``randomSplit``, this is independent of row order
    and partitioning. Heavily duplicated samples are split in the same ratio as the rest.

    The result is checkpointed because training reads it repeatedly. Partitions are sorted by the
    hash so that bootstrap sampling is reproducible across runs.
    """
    key_cols = [name for name in samples.columns if name != LABEL]
    split_hash = xxhash64(lit(seed), *key_cols, "_copy")
    dataset = when(
        pmod(split_hash, _SPLIT_BUCKETS) < share * _SPLIT_BUCKETS, TRAINING
    ).otherwise(VALIDATION)
    indexed = _number_duplicates(samples, key_cols).sortWithinPartitions(split_hash)
    return materialize(indexed.select(*samples.columns, dataset.alias("dataset")))


def _number_duplicates(samples: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add a zero-based ``_copy`` index per key without shuffling all of a key's rows to one task.

    Identical rows are counted, assigned an index range and exploded back into rows. Large ranges
    are first split into chunks and repartitioned to avoid skew.
    """
    ranges = _assign_index_ranges(samples.groupBy(*samples.columns).count(), key_cols)
    is_large = col("count") > _DUPLICATES_PER_CHUNK
    chunk_starts = sequence("_first", "_last", lit(_DUPLICATES_PER_CHUNK))
    split_ranges = ranges.filter(is_large).withColumn("_first", explode(chunk_starts))
    chunks = ranges.filter(~is_large).union(
        split_ranges.repartition(*samples.columns, "_first")
    )
    chunk_end = least("_last", col("_first") + _DUPLICATES_PER_CHUNK - 1)
    return chunks.select(
        *samples.columns, explode(sequence("_first", chunk_end)).alias("_copy")
    )


def _assign_index_ranges(counts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Assign consecutive index ranges, ``_first`` to ``_last``, to the labels of each key.

    Label cardinality per key is unbounded, so labels are hashed into buckets and the running
    count is computed in two stages: within each bucket, then across buckets.
    """
    keys = {
        "_identity": xxhash64(*key_cols),
        "_shelf": pmod(F.hash(LABEL), _LABEL_BUCKETS),
    }
    running_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(LABEL, *key_cols)
    )
    bucketed = counts.withColumns(keys).withColumn("_end", running_count)
    cumulative_size = F.sum("_size").over(
        Window.partitionBy("_identity").orderBy("_shelf")
    )
    bucket_offsets = (
        bucketed.groupBy(*keys)
        .agg(F.max("_end").alias("_size"))
        .select(*keys, (cumulative_size - col("_size")).alias("_start"))
        .filter(col("_start") > 0)
    )
    end = zeroifnull("_start") + col("_end")
    with_offsets = bucketed.join(bucket_offsets, list(keys), "left")
    return with_offsets.withColumns({"_first": end - col("count"), "_last": end - 1})
