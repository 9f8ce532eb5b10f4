"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditscope.llm.tables import checkpointed


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _toward_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among it and them."""
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = near.join(least, "a")
    moved = linked.filter("b > a" if both_ways else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``); a component is named by its least node.

    Alternates two steps until nothing changes: link larger neighbours to the
    least one, then smaller ones.  Both shuffle edges only and need a number of
    repetitions that grows with the logarithm of the graph's size.  No edge
    list is ever gathered in one place.  Loops and repeated edges are allowed.
    """
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links, before, now = edges.filter("a != b"), None, _state(edges)
    while now != before:
        links = checkpointed(_toward_least(_toward_least(links, True), False))
        before, now = now, _state(links)
    return (nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
