"""Connected components of a large undirected graph, as Spark joins and aggregations.

The method alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Each step is one
aggregation and one join over the edge list, and the edge list only shrinks
towards one star per component whose centre is the component's smallest
node id. A high-degree node (a shared gateway address) is an aggregation key
with partial aggregation before the shuffle, and a skewed join key that
adaptive execution splits; no step gathers a component in one task.

Edges are checkpointed after every round, so the plan of round k does not
hold the lineage of all earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.session import scratch_root

# Rounds allowed before giving up; the method needs O(log^2 n) rounds.
MAX_ROUNDS = 64


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are re-linked to the node's smallest neighbour (or itself)."""
    d = _both_ways(edges)
    low = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    bigger = d.where(F.col("v") > F.col("u"))
    return bigger.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    d = _both_ways(edges)
    smaller = d.where(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("m"))
    to_low = smaller.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return to_low.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star: no centre is also a leaf, and each leaf has one centre."""
    centres = edges.select(F.col("b").alias("a")).distinct()
    leaf_and_centre = edges.select("a").distinct().join(centres, "a").limit(1).count()
    if leaf_and_centre:
        return False
    return edges.groupBy("a").count().where(F.col("count") > 1).limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(node, component)`` for every node of an edge; ``component`` is the smallest node id.

    ``edges`` has long columns ``src`` and ``dst``; direction and repeats do
    not matter, and self-loops are ignored. Raises when the rounds run out.
    """
    scratch_root(edges.sparkSession)
    current = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
        .checkpoint(eager=True)
    )
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    for _ in range(max_rounds):
        if _is_star_forest(current):
            leaves = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            found = nodes.join(leaves, "node", "left")
            return found.select("node", F.coalesce("component", "node").alias("component"))
        current = small_star(large_star(current)).checkpoint(eager=True)
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
