"""Single-linkage spatiotemporal clustering without pairwise comparison of events.

Events are bucketed into a 3D grid of cubes small enough that any two points in a cube are within
the distance threshold. All events in the same cube and day form one node, and each node has a
bounded number of neighbours. A 3D grid needs no special handling at the poles or the date line.

Edges between nodes are determined from the bounding boxes of the events in their sub-cubes.
Only sub-cubes with inconclusive bounds are subdivided further, so the result is exact.
"""

import math
from functools import reduce
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    cos,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    radians,
    sequence,
    sin,
    size,
    struct,
    transform,
    unix_date,
    when,
)

from rainledger.errors import UsageError
from rainledger.operators.components import connected_components
from rainledger.operators.joins import lookup_join
from rainledger.workspace import materialize

EARTH_RADIUS_KM = 6371.0
# Below this distance, the cube index and day overflow the 64-bit node id.
MIN_DISTANCE_KM = 2.0

_AXES = ("x", "y", "z")
# Sub-cubes per cube along each axis. This caps the size of each bounding box array.
_DIVISIONS = 8
# Sub-cubes at this depth are under a micrometre wide and are treated as points.
_MAX_DEPTH = 11
# Block size for the neighbour join, in cubes per axis.
_BLOCK = 4


def with_cluster(
    events: DataFrame, date_col: str, distance_km: float, gap_days: int
) -> DataFrame:
    """Add a ``cluster`` id shared by all directly or transitively linked events.

    Two events are linked if their ``latitude`` and ``longitude`` are at most ``distance_km`` apart
    on the sphere and their dates in ``date_col`` differ by at most ``gap_days``.
    """
    if not MIN_DISTANCE_KM <= distance_km <= math.pi * EARTH_RADIUS_KM:
        raise UsageError(
            f"distance_km must lie between {MIN_DISTANCE_KM} and half the equator"
        )
    if gap_days < 0:
        raise UsageError("gap_days must not be negative")
    max_chord = 2 * math.sin(distance_km / (2 * EARTH_RADIUS_KM))
    cube_size = 0.999 * max_chord / math.sqrt(3)

    points = events.withColumns({**unit_vector(), "_day": unix_date(date_col)})
    points = materialize(points.withColumn("node", _node_id(cube_size)))
    labels = materialize(
        connected_components(_find_links(points, cube_size, max_chord, gap_days))
    )
    labelled_df = lookup_join(points, labels, ["node"], "left")
    return labelled_df.select(
        *events.columns, coalesce("component", "node").alias("cluster")
    )


def unit_vector() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to ``x``, ``y`` and ``z`` on the unit sphere."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }


def _cube_index(cube_size: float, depth: int) -> Column:
    return struct(
        *(floor(col(a) / cube_size * _DIVISIONS**depth).alias(a) for a in _AXES)
    )


def _node_id(cube_size: float) -> Column:
    """Pack the day and the cube's three indexes into a single 64-bit id."""
    base = 2 * math.ceil(1 / cube_size) + 1
    indexes = (floor(col(axis) / cube_size) for axis in _AXES)
    return reduce(
        lambda acc, index: acc * base + index, indexes, col("_day").cast("long")
    )


def _bounding_boxes(points: DataFrame, cube_size: float, depth: int) -> DataFrame:
    """Collect the bounding ``boxes`` of each sub-cube's points, per node and cube at ``depth``."""
    bounds = {f"{a}_min": F.min(a) for a in _AXES} | {
        f"{a}_max": F.max(a) for a in _AXES
    }
    cube_cols = (
        _cube_index(cube_size, depth).alias("cube"),
        _cube_index(cube_size, depth + 1).alias("sub_cube"),
    )
    return (
        points.groupBy("node", "_day", *cube_cols)
        .agg(*(bound.alias(name) for name, bound in bounds.items()))
        .groupBy("node", "_day", "cube")
        .agg(collect_list(struct("sub_cube", *bounds)).alias("boxes"))
    )


def _find_neighbour_pairs(nodes: DataFrame, gap_days: int) -> DataFrame:
    """Return the unique node pairs that are at most two cubes and ``gap_days`` apart."""

    def to_block_index(cube_index: Column) -> Column:
        return floor(cube_index / _BLOCK)

    left_df = nodes.toDF("a", "_day", "a_cube", "a_boxes")
    left_df = left_df.withColumn(
        "_day", explode(sequence("_day", col("_day") + gap_days))
    )
    right_df = nodes.toDF("b", "_day", "b_cube", "b_boxes")
    is_candidate = col("a") < col("b")
    for axis in _AXES:
        a_index = col("a_cube")[axis]
        b_index = col("b_cube")[axis]
        left_df = left_df.withColumn(
            axis,
            explode(sequence(to_block_index(a_index - 2), to_block_index(a_index + 2))),
        )
        right_df = right_df.withColumn(axis, to_block_index(b_index))
        is_candidate &= F.abs(a_index - b_index) <= 2
    return left_df.join(right_df, ["_day", *_AXES]).filter(is_candidate)


def _min_squared_distance(p: Column, q: Column) -> Column:
    gaps = (
        greatest(p[f"{a}_min"] - q[f"{a}_max"], q[f"{a}_min"] - p[f"{a}_max"], lit(0.0))
        for a in _AXES
    )
    return reduce(add, (gap**2 for gap in gaps))


def _max_squared_distance(p: Column, q: Column) -> Column:
    spans = (
        greatest(p[f"{a}_max"] - q[f"{a}_min"], q[f"{a}_max"] - p[f"{a}_min"])
        for a in _AXES
    )
    return reduce(add, (span**2 for span in spans))


def _classify_pairs(pairs: DataFrame, max_chord: float, as_points: bool) -> DataFrame:
    """Flag pairs as ``linked`` or list their unresolved sub-cubes in ``open``; drop the rest."""
    distance_fn = _min_squared_distance if as_points else _max_squared_distance
    is_linked = exists(
        "a_boxes",
        lambda p: exists("b_boxes", lambda q: distance_fn(p, q) <= max_chord**2),
    )

    def find_candidates(p: Column) -> Column:
        return transform(
            F.filter("b_boxes", lambda q: _min_squared_distance(p, q) <= max_chord**2),
            lambda q: struct(
                p["sub_cube"].alias("a_cube"), q["sub_cube"].alias("b_cube")
            ),
        )

    unresolved = when(~col("linked"), flatten(transform("a_boxes", find_candidates)))
    classified_df = pairs.withColumn("linked", is_linked).select(
        "a", "b", "linked", unresolved.alias("open")
    )
    return classified_df.filter(col("linked") | (size("open") > 0))


def _find_links(
    points: DataFrame, cube_size: float, max_chord: float, gap_days: int
) -> DataFrame:
    """Return node pairs ``a``, ``b`` with an event pair within ``max_chord`` and ``gap_days``."""
    pairs = _find_neighbour_pairs(_bounding_boxes(points, cube_size, 0), gap_days)
    edge_dfs = []
    for depth in count(1):
        classified_df = materialize(
            _classify_pairs(pairs, max_chord, as_points=depth > _MAX_DEPTH)
        )
        edge_dfs.append(classified_df.filter("linked").select("a", "b"))
        unresolved_df = classified_df.select("a", "b", inline("open"))
        if unresolved_df.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        refined_boxes = _bounding_boxes(points, cube_size, depth).drop("_day")
        pairs = (
            unresolved_df.join(edge_dfs[-1], ["a", "b"], "left_anti")
            .join(refined_boxes.toDF("a", "a_cube", "a_boxes"), ["a", "a_cube"])
            .join(refined_boxes.toDF("b", "b_cube", "b_boxes"), ["b", "b_cube"])
        )
