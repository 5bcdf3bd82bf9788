"""Connected components using the alternating large-star/small-star algorithm.

Follows Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce
and beyond" (SoCC 2014). Both steps preserve connectivity and never increase the edge count.
Together they reduce each component to a star centred on its minimum node.

Each step is one shuffle by node. To avoid skew, the edges of a *hub* (a high-degree node) are
salted first, so no single task receives all of them.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    pmod,
    struct,
    when,
    xxhash64,
)

from rainledger.llm.grouping import hot_key_threshold
from rainledger.session import create_small_df
from rainledger.workspace import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its component's minimum node, ``root``. Roots have no row.

    ``pairs`` holds undirected edges in the bigint columns ``a`` and ``b``.
    """
    oriented = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(oriented.filter(col("node") != col("root")).distinct())
    hub_threshold = hot_key_threshold(2 * edges.count())
    while (stats := _inspect_graph(edges, hub_threshold)).is_tangled:
        hubs = create_small_df(
            edges.sparkSession, stats.hubs, "centre long, parts long, nearest long"
        )
        edges = materialize(_small_star(_large_star(edges, hubs), hubs))
    return edges


def _inspect_graph(edges: DataFrame, hub_threshold: int) -> Row:
    """Check convergence and collect the hubs with their salt bucket counts and minimum neighbours.

    ``is_tangled`` is true if any node with a smaller neighbour has more than one edge.
    """
    degree = count("*").alias("degree")
    min_neighbour = F.min("neighbour").alias("nearest")
    nodes = _symmetrize_edges(edges).groupBy("centre").agg(degree, min_neighbour)
    not_converged = (col("nearest") < col("centre")) & (col("degree") > 1)
    hub = struct("centre", ceil(col("degree") / hub_threshold), "nearest")
    hubs = collect_list(when(col("degree") > hub_threshold, hub))
    return nodes.agg(
        bool_or(not_converged).alias("is_tangled"), hubs.alias("hubs")
    ).first()


def _large_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = _with_min_neighbour(_symmetrize_edges(edges), hubs).filter(
        col("neighbour") > col("centre")
    )
    return larger.select("neighbour", least("centre", "least", "nearest")).toDF(
        "node", "root"
    )


def _small_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them.

    A hub retains one edge per salt bucket; the next iteration merges those.
    """
    neighbours = _with_min_neighbour(edges.toDF("centre", "neighbour"), hubs)
    source_node = expr("if(neighbour = least, centre, neighbour)")
    return neighbours.select(source_node, "least").toDF("node", "root").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = "array((node AS centre, root AS neighbour), (root AS centre, node AS neighbour))"
    return edges.selectExpr(f"inline({directions})")


def _with_min_neighbour(neighbours: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add ``least``, the minimum neighbour per centre, or per salt bucket for hubs."""
    salted_window = Window.partitionBy("centre", pmod(xxhash64("neighbour"), "parts"))
    with_hubs = neighbours.join(broadcast(hubs), "centre", "left")
    return with_hubs.withColumn("least", F.min("neighbour").over(salted_window))
