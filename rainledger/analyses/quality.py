"""Data quality checks for the completeness and plausibility of daily readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    getbit,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    make_date,
    month,
    sequence,
    shiftleft,
    shiftright,
    struct,
    unix_date,
    unix_seconds,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from rainledger.analyses.readings import (
    DAILY_AGGREGATIONS,
    DAY_KEY,
    MONTH_KEY,
    select_city_names,
    filter_valid_dates,
    has_valid_key,
    filter_valid_keys,
    with_date_columns,
)
from rainledger.operators.columns import stack, nullify_non_finite
from rainledger.operators.joins import lookup_join

# SQL predicates that flag impossible readings. Null inputs yield null, leaving the row unchecked.
PLAUSIBILITY_RULES = {
    "min_above_max": "temp_min > temp_max",
    "mean_above_max": "temp_mean > temp_max",
    "negative_precipitation": "precipitation_sum < 0",
    "rain_above_precipitation": "rain_sum > precipitation_sum",
    "hours_out_of_range": "precipitation_hours < 0 OR precipitation_hours > 24",
    "sunshine_above_daylight": "sunshine_duration > daylight_duration",
    "wind_above_gusts": "wind_speed > wind_gusts",
}

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
SKETCH_BITS = 14
SECONDS_PER_DAY = 86_400


def compute_exact_coverage(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Count rows, locations, districts and location-days per year and overall (null year).

    Reported days are encoded as monthly bitmasks, so monthly rather than daily rows are shuffled.
    """
    return (
        filter_valid_dates(weather)
        .groupBy(*MONTH_KEY)
        .agg(
            count("*").alias("rows"), bit_count(_reported_days_bitmask()).alias("days")
        )
        .groupBy("location_id", "year")
        .agg(F.sum("rows").alias("rows"), F.sum("days").alias("days"))
        .withColumn(
            "days", when(col("location_id").isNotNull(), col("days")).otherwise(0)
        )
        .join(select_city_names(locations), "location_id", "left")
        .rollup("year")
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("location_id").alias("location_count"),
            count_distinct("city_name").alias("district_count"),
            F.sum("days").alias("location_days"),
        )
    )


def estimate_coverage(weather: DataFrame) -> DataFrame:
    """Estimate distinct locations and location-days per month, per year and overall.

    HyperLogLog sketches are built per month, then merged for the yearly and overall counts.
    """

    def estimate_cardinality(sketch_column: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_column))

    return (
        filter_valid_keys(weather)
        .groupBy("year", "month")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("location_id", SKETCH_BITS).alias("places"),
            hll_sketch_agg(xxhash64(*DAY_KEY), SKETCH_BITS).alias("days"),
        )
        .rollup("year", "month")
        .agg(
            F.sum("rows").alias("row_count"),
            estimate_cardinality("places").alias("approx_locations"),
            estimate_cardinality("days").alias("approx_location_days"),
        )
    )


def find_gaps(weather: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between each location's reported days.

    Reported days are shuffled as monthly bitmasks, and only the first and last days of each
    consecutive run are sorted.
    """
    bitmask, day = col("reported"), col("day")
    has_previous_day = getbit(shiftleft(bitmask, 1), day) == 1
    has_next_day = getbit(shiftright(bitmask, 1), day) == 1
    previous_date = lag("obs_date").over(
        Window.partitionBy("location_id").orderBy("obs_date")
    )
    run_boundaries = (
        filter_valid_keys(weather)
        .groupBy(*MONTH_KEY)
        .agg(_reported_days_bitmask().alias("reported"))
        .withColumn("day", explode(sequence(lit(1), lit(31))))
        .filter((getbit(bitmask, day) == 1) & ~(has_previous_day & has_next_day))
        .withColumn("obs_date", date_add(make_date("year", "month", lit(1)), day - 1))
    )
    return (
        run_boundaries.withColumn("previous", previous_date)
        .filter(~has_previous_day)
        .select(
            "location_id",
            date_add("previous", 1).alias("gap_start"),
            date_sub("obs_date", 1).alias("gap_end"),
            (datediff("obs_date", "previous") - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def _reported_days_bitmask() -> Column:
    """Aggregate one month's readings into a bitmask where bit n is set if day n has a reading."""
    return bit_or(F.expr("shiftleft(1L, dayofmonth(obs_date))"))


def find_stuck_runs(gauge_readings: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of consecutive days on which all ten main measures of a gauge were unchanged.

    Nulls compare as equal, but rows with no valid measures are dropped. Other readings on the same
    days do not end a run. Rows are deduplicated first, so each window has one row per day.
    """
    measures = list(DAILY_AGGREGATIONS)
    gauge_key = ["location_id", "gauge_id"]
    row_number = F.row_number().over(
        Window.partitionBy(*gauge_key, *measures).orderBy("obs_date")
    )
    aggregations = {
        "start_date": F.min("obs_date"),
        "end_date": F.max("obs_date"),
        "day_count": count("*").cast("int"),
        "row_count": F.sum("count"),
    }
    return (
        filter_valid_keys(
            nullify_non_finite(gauge_readings).dropna(how="all", subset=measures)
        )
        .groupBy(*gauge_key, *measures, "obs_date")
        .count()
        .withColumn("run", unix_date("obs_date") - row_number)
        .groupBy(*gauge_key, *measures, "run")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter(col("day_count") >= min_days)
        .select(*gauge_key, *aggregations, *measures)
    )


def audit_readings(weather: DataFrame) -> DataFrame:
    """Count checked rows and violations per location for each violated plausibility rule."""
    rule_counts = {
        rule: struct(
            count(F.expr(predicate)).alias("checked"),
            count_if(F.expr(predicate)).alias("bad"),
        )
        for rule, predicate in PLAUSIBILITY_RULES.items()
    }
    metrics_by_rule = {
        rule: {"checked_rows": col(rule)["checked"], "violations": col(rule)["bad"]}
        for rule in PLAUSIBILITY_RULES
    }
    return (
        nullify_non_finite(weather)
        .groupBy("location_id")
        .agg(*(counts.alias(rule) for rule, counts in rule_counts.items()))
        .select("location_id", stack("rule_name", metrics_by_rule))
        .filter(col("violations") > 0)
    )


def audit_locations(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Reconcile location ids across both tables, showing why district metrics drop or merge them."""
    city_names = select_city_names(locations)
    name_counts = (
        city_names.dropna().groupBy("city_name").agg(count("*").alias("ids_with_name"))
    )
    known_locations = lookup_join(
        city_names, name_counts, ["city_name"], "left"
    ).withColumn("listed", lit(True))
    reading_counts = weather.groupBy("location_id").agg(count("*").alias("rows"))
    status = (
        when(col("location_id").isNull(), "no_id")
        .when(col("listed").isNull(), "unlisted")
        .when(col("rows").isNull(), "silent")
        .when(col("city_name").isNull(), "unnamed")
        .otherwise("ok")
    )
    return reading_counts.join(known_locations, "location_id", "full").select(
        "location_id",
        "city_name",
        status.alias("status"),
        zeroifnull("rows").alias("row_count"),
        "ids_with_name",
    )


def audit_feed(feed: DataFrame) -> DataFrame:
    """Summarize duplicate deliveries, corrections and arrival delays per observation month.

    The results indicate how long a month's metrics should be treated as provisional. Deliveries
    with an invalid key are counted under a null year and month. Delay is measured in days from the
    observation date to the UTC date of receipt.
    """
    delivery_counts = feed.groupBy(
        "delivery_id", "received_at", "location_id", "date_str"
    ).count()
    day = when(has_valid_key(), col("obs_date"))
    delay_days = floor(unix_seconds("received_at") / SECONDS_PER_DAY) - unix_date(day)
    return (
        with_date_columns(delivery_counts)
        .groupBy("location_id", day.alias("day"))
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("versions"),
            F.min(delay_days).alias("first_delay"),
            F.max(delay_days).alias("last_delay"),
        )
        .groupBy(year("day").alias("year"), month("day").alias("month"))
        .agg(
            F.sum("versions").alias("deliveries"),
            (F.sum("rows") - F.sum("versions")).alias("resent_rows"),
            count("day").alias("location_days"),
            count(when(col("versions") > 1, col("day"))).alias("corrected_days"),
            avg("first_delay").alias("mean_first_delay_days"),
            F.max("last_delay").alias("max_delay_days"),
        )
    )
