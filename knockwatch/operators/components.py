"""Connected components by randomised contraction, similar to Boruvka's algorithm.

In each iteration every node selects the neighbour with the smallest hash, follows that neighbour's own
selection if its hash is smaller still, and merges with all nodes that reach the same leader. A star
collapses in one iteration and a chain shrinks to about a third, so the number of iterations is
logarithmic and their cost falls geometrically. Adjacency lists are never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knockwatch.operators.joins import skew_join
from knockwatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph whose edges link the 64-bit ids ``a`` and ``b``.

    The result has ``node`` and ``component``, which is the id of one of the component's nodes.
    Nodes that have only self-loops are omitted.
    """
    levels = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(levels)))
        levels.append(leaders)
        for endpoint in ("a", "b"):
            joined = skew_join(
                edges.withColumnRenamed(endpoint, "node"), leaders, ["node"]
            )
            edges = joined.drop("node").withColumnRenamed("leader", endpoint)
        edges = materialize(_normalize_edges(edges))

    labels = edges.toDF("node", "component").limit(0)
    for leaders in reversed(levels):
        propagated = skew_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = propagated.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def with_component(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of the id in ``node_col``. A node without a label is its own component."""
    labelled = skew_join(
        df, labels.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "pick")
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min_by("pick", hash_node("pick")).alias("pick")
    )
    two_hop_paths = skew_join(
        min_neighbours, min_neighbours.toDF("pick", "onward"), ["pick"]
    )
    leader = F.when(hash_node("onward") < hash_node("pick"), F.col("onward")).otherwise(
        F.col("pick")
    )
    return two_hop_paths.select("node", leader.alias("leader"))
