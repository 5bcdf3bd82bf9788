"""Impute missing values in each location's daily series from neighbouring locations."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from rainledger.analyses.readings import DAY_KEY, filter_valid_keys
from rainledger.functions.numbers import finite_or_null
from rainledger.operators.columns import filter_finite_rows, stack
from rainledger.operators.interpolation import SITE, interpolate
from rainledger.workspace import materialize

IMPUTED_MEASURES = ("temp_mean", "precipitation_sum", "precipitation_hours")
NEIGHBOUR_RADIUS_KM = 50.0


def impute_from_neighbours(
    weather: DataFrame,
    locations: DataFrame,
    distance_km: float = NEIGHBOUR_RADIUS_KM,
    measures: Sequence[str] = IMPUTED_MEASURES,
) -> DataFrame:
    """Return one ``value`` per location, measure and day in the location's date range.

    ``origin`` is 'observed' for the mean of the day's readings, 'estimated' for a value imputed
    from observations at ``donor_count`` locations within ``distance_km``, and 'missing' otherwise.
    Imputed values are never used as inputs to other estimates. Locations without coordinates are
    neither imputed nor used as donors.
    """
    means = (avg(finite_or_null(name)).alias(name) for name in measures)
    observed = materialize(filter_valid_keys(weather).groupBy(*DAY_KEY).agg(*means))
    date_spine = (
        observed.groupBy("location_id")
        .agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
        .withColumn("offset", explode(sequence(lit(0), datediff("last", "first"))))
        .select("location_id", date_add("first", "offset").alias("obs_date"))
    )
    sites = filter_finite_rows(locations, SITE).select("location_id", *SITE)
    daily = materialize(
        date_spine.join(sites, "location_id", "left").join(observed, DAY_KEY, "left")
    )

    has_missing = reduce(or_, (col(name).isNull() for name in measures))
    geolocated = daily.dropna(subset=SITE)
    estimates = interpolate(
        geolocated.filter(has_missing), geolocated, "obs_date", measures, distance_km
    )
    estimates = estimates.withColumnsRenamed(
        {name: f"{name}_nearby" for name in measures}
    )
    with_estimates = daily.filter(has_missing).join(
        estimates, [*SITE, "obs_date"], "left"
    )

    def impute_measure(name: str) -> dict[str, Column]:
        observed_value = col(name)
        interpolated = col(f"{name}_nearby")
        donor_count = zeroifnull(interpolated["donors"])
        origin = when(observed_value.isNotNull(), "observed").when(
            donor_count > 0, "estimated"
        )
        return {
            "value": coalesce(observed_value, interpolated["estimate"]),
            "origin": origin.otherwise("missing"),
            "donor_count": when(observed_value.isNull(), donor_count),
        }

    series = with_estimates.unionByName(
        daily.filter(~has_missing), allowMissingColumns=True
    )
    return series.select(
        *DAY_KEY, stack("measure", {name: impute_measure(name) for name in measures})
    )
