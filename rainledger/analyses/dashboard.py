"""Dashboard metrics, computed from the district-month summary.

Pages can be filtered by district, year or month, each defaulting to 'all'. Every filter combination
is precomputed in one aggregation, with null meaning 'all'; :func:`get_page_metrics` selects one.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from rainledger.errors import UsageError
from rainledger.functions.dates import month_name
from rainledger.functions.numbers import exact_sum, percentage
from rainledger.operators.columns import nullify_non_finite
from rainledger.operators.joins import reindex_to_grid
from rainledger.operators.profiling import distinct_count, distinct_values
from rainledger.operators.ranking import (
    arg_max,
    arg_min,
    top_k,
    top_per_group,
    with_global_row_number,
)
from rainledger.thresholds import HOT_CELSIUS

OVERVIEW_MEASURES = (
    "min_temperature_c",
    "max_temperature_c",
    "mean_temperature_c",
    "avg_wind_speed_kmh",
    "avg_shortwave_radiation_mj_m2",
    "avg_evapotranspiration_mm",
)
MONTH_OPTIONS = [None, *range(1, 13)]


def clean_monthly_summary(summary: DataFrame) -> DataFrame:
    """Keep rows with a district, a year and a valid month, replacing non-finite values with null."""
    has_key = col("district").isNotNull() & col("year").isNotNull()
    return nullify_non_finite(summary.filter(has_key & col("month").between(1, 12)))


def filter_options(summary: DataFrame) -> DataFrame:
    """Return the district and year filter options, each with its 1-based sort position."""
    monthly = clean_monthly_summary(summary)
    districts = with_global_row_number(
        distinct_values(monthly, "district"), ["district"]
    )
    years = _collect_years(monthly).select(posexplode("years").alias("index", "year"))
    return districts.select(
        lit("district").alias("dimension"), col("district").alias("value"), "position"
    ).union(years.select(lit("year"), col("year").cast("string"), col("index") + 1))


def overview_means(summary: DataFrame) -> DataFrame:
    """Average the monthly measures per non-empty filter combination, without weighting by days."""
    means = (avg(measure).alias(measure) for measure in OVERVIEW_MEASURES)
    grouped = clean_monthly_summary(summary).cube("district", "year", "month")
    return grouped.agg(count("*").alias("row_count"), *means)


def hot_month_share(summary: DataFrame, threshold: float = HOT_CELSIUS) -> DataFrame:
    """Return the percentage of hot months per district filter and year, or 0 if there are none."""
    monthly = clean_monthly_summary(summary)
    share = percentage(count_if(col("mean_temperature_c") > threshold), count("*"))
    shares = _group_by_year_and_filters(monthly, "district").agg(
        share.alias("percentage")
    )
    return _fill_missing_years(_district_options(monthly), monthly, shares)


def hot_month_insights(summary: DataFrame, threshold: float = HOT_CELSIUS) -> DataFrame:
    """Return the max, min and mean of :func:`hot_month_share`, breaking ties by earliest year."""
    shares = hot_month_share(summary, threshold)
    return shares.groupBy("district").agg(
        F.max("percentage").alias("highest_pct"),
        arg_max("year", "percentage").alias("highest_year"),
        F.min("percentage").alias("lowest_pct"),
        arg_min("year", "percentage").alias("lowest_year"),
        avg("percentage").alias("average_pct"),
    )


def wettest_districts(summary: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` districts by total precipitation across all years, ranked from 1."""
    totals = (
        clean_monthly_summary(summary)
        .groupBy("district")
        .agg(_total_precipitation().alias("total"))
    )
    wettest = top_k(totals, [desc("total"), "district"], k)
    sorted_entries = sort_array(
        collect_list(struct((-col("total")).alias("lack"), "district"))
    )
    return (
        wettest.agg(sorted_entries.alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .select(
            (col("index") + 1).alias("position"),
            "entry.district",
            (-col("entry.lack")).cast("double").alias("total_precipitation_mm"),
        )
    )


def wettest_month_by_district(summary: DataFrame) -> DataFrame:
    """Return each district's wettest calendar month across years, breaking ties by latest month."""
    totals = (
        clean_monthly_summary(summary)
        .groupBy("district", "month")
        .agg(_total_precipitation().alias("total"))
    )
    return top_per_group(totals, ["district"], [desc("total"), desc("month")]).select(
        "district",
        "month",
        month_name("month").alias("month_name"),
        col("total").cast("double").alias("total_precipitation_mm"),
    )


def precipitation_trend(summary: DataFrame) -> DataFrame:
    """Return mean monthly precipitation by year per district and month filter, or 0 if missing."""
    monthly = clean_monthly_summary(summary)
    return _fill_missing_years(
        _district_month_options(monthly), monthly, _yearly_precipitation(monthly)
    )


def precipitation_insights(summary: DataFrame) -> DataFrame:
    """Average :func:`precipitation_trend` across all years, including zero-filled years."""
    monthly = clean_monthly_summary(summary)
    sums = (
        _yearly_precipitation(monthly)
        .groupBy("district", "month")
        .agg(
            F.sum("precipitation_hours").alias("hours"),
            F.sum("precipitation_sum_mm").alias("mm"),
        )
    )
    counts = {
        f"{name}_count": distinct_count(monthly, name) for name in ("district", "year")
    }
    return (
        reindex_to_grid(_district_month_options(monthly), sums, zeros=["hours", "mm"])
        .withColumns(counts)
        .select(
            "district",
            "month",
            try_divide("hours", "year_count").alias("avg_hours"),
            try_divide("mm", "year_count").alias("avg_mm"),
            *counts,
        )
    )


def extreme_days_by_year(summary: DataFrame) -> DataFrame:
    """Sum extreme district-days by year per district and month filter, omitting empty years."""
    total = F.sum(zeroifnull("extreme_weather_days")).alias("extreme_days")
    return _group_by_year_and_filters(
        clean_monthly_summary(summary), "district", "month"
    ).agg(total)


def extreme_days_insights(summary: DataFrame) -> DataFrame:
    """Return the total, mean, max and min of :func:`extreme_days_by_year`.

    Ties are broken by earliest year.
    """
    insights = (
        extreme_days_by_year(summary)
        .groupBy("district", "month")
        .agg(
            F.sum("extreme_days").alias("total_days"),
            avg("extreme_days").alias("avg_days_per_year"),
            arg_max("year", "extreme_days").alias("most_year"),
            F.max("extreme_days").alias("most_days"),
            arg_min("year", "extreme_days").alias("least_year"),
            F.min("extreme_days").alias("least_days"),
            count("*").alias("year_count"),
        )
    )
    options = _district_month_options(clean_monthly_summary(summary))
    return reindex_to_grid(
        options, insights, zeros=["total_days", "avg_days_per_year", "year_count"]
    )


def compute_kpis(summary: DataFrame, threshold: float = HOT_CELSIUS) -> DataFrame:
    """Return one row of KPIs per district, plus a grand total row with a null district."""
    by_month = (
        clean_monthly_summary(summary)
        .groupingSets([["district", "month"], ["month"]], "district", "month")
        .agg(
            count("*").alias("rows"),
            F.sum("mean_temperature_c").alias("heat"),
            count("mean_temperature_c").alias("heat_n"),
            count_if(col("mean_temperature_c") > threshold).alias("hot"),
            _total_precipitation().alias("rain"),
            F.sum(zeroifnull("extreme_weather_days")).alias("extremes"),
        )
    )
    return by_month.groupBy("district").agg(
        F.sum("rows").alias("months"),
        try_divide(F.sum("heat"), F.sum("heat_n")).alias("mean_temperature_c"),
        F.sum("hot").alias("hot_months"),
        F.sum("rain").cast("double").alias("total_precipitation_mm"),
        arg_max("month", "rain", latest=True).alias("wettest_month"),
        F.sum("extremes").alias("extreme_days"),
    )


# Maps each page to the function that computes its metrics and the filters it supports.
PAGES = {
    "filters": (filter_options, ()),
    "overview/means": (overview_means, ("district", "year", "month")),
    "temperature/hot_month_share": (hot_month_share, ("district",)),
    "temperature/insights": (hot_month_insights, ("district",)),
    "precipitation/trend": (precipitation_trend, ("district", "month")),
    "precipitation/insights": (precipitation_insights, ("district", "month")),
    "precipitation/wettest_districts": (wettest_districts, ()),
    "precipitation/wettest_months": (wettest_month_by_district, ()),
    "extreme_weather/days_by_year": (extreme_days_by_year, ("district", "month")),
    "extreme_weather/insights": (extreme_days_insights, ("district", "month")),
}


def get_page_metrics(
    summary: DataFrame, page: str, **filters: str | int | None
) -> DataFrame:
    """Return the filtered metrics for a page in :data:`PAGES`. Omitted filters default to 'all'."""
    if page not in PAGES:
        raise UsageError(f"no page {page!r}; there are {', '.join(PAGES)}")
    compute_metrics, supported_filters = PAGES[page]
    for name, value in filters.items():
        if value is not None and name not in supported_filters:
            raise UsageError(f"{page} cannot be filtered by {name}")
    metrics = compute_metrics(summary)
    for name in supported_filters:
        metrics = metrics.filter(col(name).eqNullSafe(filters.get(name))).drop(name)
    return metrics


def _total_precipitation() -> Column:
    return zeroifnull(exact_sum("precipitation_sum_mm"))


def _group_by_year_and_filters(monthly: DataFrame, *filters: str) -> GroupedData:
    """Group by year and by every combination of ``filters``."""
    grouping_sets = [
        [*subset, "year"]
        for n in range(len(filters) + 1)
        for subset in combinations(filters, n)
    ]
    return monthly.groupingSets(grouping_sets, *filters, "year")


def _yearly_precipitation(monthly: DataFrame) -> DataFrame:
    filled = monthly.fillna(0, ["precipitation_hours_h", "precipitation_sum_mm"])
    return _group_by_year_and_filters(filled, "district", "month").agg(
        avg("precipitation_hours_h").alias("precipitation_hours"),
        avg("precipitation_sum_mm").alias("precipitation_sum_mm"),
    )


def _collect_years(monthly: DataFrame) -> DataFrame:
    """Aggregate distinct years into one sorted array, whose size is independent of district count."""
    return monthly.agg(sort_array(collect_set("year")).alias("years"))


def _district_options(monthly: DataFrame) -> DataFrame:
    all_districts_option = monthly.sparkSession.range(1).select(
        lit(None).cast("string")
    )
    return distinct_values(monthly, "district").union(all_districts_option)


def _district_month_options(monthly: DataFrame) -> DataFrame:
    return _district_options(monthly).withColumn("month", explode(lit(MONTH_OPTIONS)))


def _fill_missing_years(
    options: DataFrame, monthly: DataFrame, series: DataFrame
) -> DataFrame:
    """Reindex ``series`` to every filter combination and summary year, filling gaps with zeros."""
    with_years = options.withColumn("years", _collect_years(monthly).scalar())
    grid = with_years.select(*options.columns, explode("years").alias("year"))
    return reindex_to_grid(
        grid, series, zeros=[c for c in series.columns if c not in grid.columns]
    )
