"""Connected components by randomised contraction.

Implements the algorithm of Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each iteration merges every node into one of its neighbours, which shrinks even a long
chain by a constant factor, so the number of iterations is logarithmic in the graph size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from rainledger.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``.

    ``input_edges`` has bigint columns ``a`` and ``b``. A component's label is one of its node ids.
    """
    input_edges = input_edges.filter(col("a") != col("b"))
    edges = input_edges.select("a", "b").union(input_edges.select("b", "a"))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        edges = materialize(_contract_edges(edges, leaders))
        leader_mappings.append(leaders)

    # Resolve in reverse order to avoid skew: a giant component's label is never a join key.
    labels = edges.toDF("node", "component")
    for leaders in reversed(leader_mappings):
        resolved = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = resolved.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    candidates = edges.select(
        col("a").alias("node"), explode(array("a", "b")).alias("other")
    )
    candidate_hash = xxhash64(lit(seed), "other")
    return candidates.groupBy("node").agg(
        min_by("other", candidate_hash).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    return (
        edges.join(leaders.toDF("a", "a_leader"), "a")
        .join(leaders.toDF("b", "b_leader"), "b")
        .filter(col("a_leader") != col("b_leader"))
        .select(col("a_leader").alias("a"), col("b_leader").alias("b"))
        .distinct()
    )
