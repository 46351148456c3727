"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.tables import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the smallest node among node and its others."""
    least = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node it can reach.

    ``edges`` has two columns of one orderable type, in any order, with
    repeats allowed. Stars are contracted in alternating steps: first the
    larger neighbours of a node move to its smallest neighbour, then the
    smaller ones do. The number of steps grows with the logarithm of the
    graph, and no step gathers a node's neighbours in one place. Returns
    (node, component) for nodes with an edge to another node.
    """
    a, b = edges.columns
    current = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node != other").distinct()
    current, before = stored(current, "components"), None
    while True:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _nearest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _nearest(large)
        moved = small.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(small.select("node", F.col("least").alias("other")))
        current = stored(moved.where("node != other").distinct(), "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select("node", F.col("other").alias("component"))
        before = state
