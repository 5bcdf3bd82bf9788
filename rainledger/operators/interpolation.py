"""Inverse distance weighted (IDW) interpolation on the sphere.

Points are bucketed into a 3D grid, so each target joins only to same-day sources in the eight
surrounding cubes. Pairs are weighted and partially aggregated in the join task, never shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    explode,
    floor,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
)

from rainledger.errors import UsageError
from rainledger.operators.proximity import EARTH_RADIUS_KM, unit_vector

SITE = ("latitude", "longitude")
# Distances are clamped to this minimum to cap the weight of very close sources.
NEAREST_KM = 1.0


def interpolate(
    targets: DataFrame,
    sources: DataFrame,
    date_col: str,
    measures: Sequence[str],
    distance_km: float,
) -> DataFrame:
    """Return a struct per measure for each target site and date with a source in range.

    ``donors`` counts the sources within ``distance_km`` that have a value, and ``estimate`` is
    their mean weighted by 1/d². Both inputs are reduced to one row per site and date before the join.
    """
    if not 0 < distance_km <= math.pi * EARTH_RADIUS_KM:
        raise UsageError("distance_km must be positive and at most half the equator")
    half_side = 1.001 * 2 * math.sin(distance_km / (2 * EARTH_RADIUS_KM))
    axes = unit_vector()
    cube_cols = [f"cube_{axis}" for axis in axes]

    def to_cube_index(coordinate: Column) -> Column:
        return floor(coordinate / (2 * half_side))

    target_sites = targets.select(*SITE, date_col).distinct().withColumns(axes)
    for axis, name in zip(axes, cube_cols):
        lower_index = to_cube_index(col(axis) - half_side)
        target_sites = target_sites.withColumn(
            name, explode(array(lower_index, lower_index + 1))
        )

    agg_exprs = (
        struct(F.sum(m).alias("total"), F.count(m).alias("n")).alias(m)
        for m in measures
    )
    source_sites = sources.groupBy(*SITE, date_col).agg(*agg_exprs)
    source_sites = source_sites.select(
        date_col,
        *measures,
        *(value.alias(f"source_{axis}") for axis, value in axes.items()),
        *(
            to_cube_index(value).alias(name)
            for name, value in zip(cube_cols, axes.values())
        ),
    )

    offsets = (col(axis) - col(f"source_{axis}") for axis in axes)
    great_circle_km = (
        2 * EARTH_RADIUS_KM * asin(sqrt(sum(offset * offset for offset in offsets)) / 2)
    )
    weight = 1 / greatest("km", lit(NEAREST_KM)) ** 2

    def estimate(measure: str) -> Column:
        total = col(measure)["total"]
        count = col(measure)["n"]
        weighted_mean = try_divide(F.sum(weight * total), F.sum(weight * count))
        return struct(
            F.sum(count).alias("donors"), weighted_mean.alias("estimate")
        ).alias(measure)

    pairs = target_sites.join(source_sites, [date_col, *cube_cols]).withColumn(
        "km", great_circle_km
    )
    return (
        pairs.filter(col("km") <= distance_km)
        .groupBy(*SITE, date_col)
        .agg(*map(estimate, measures))
    )
