"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.tables import joined_apart, saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges (a, b)`` hangs together with.

    Returns ``(node, component)`` for nodes with at least one edge to another. In every
    round each node's larger, then its smaller neighbours are linked to the smallest one,
    until every component is a star; a component of any length takes few rounds, and no
    step gathers a node's neighbours.
    """
    edges = saved(_downward(edges), "component-edges")
    state = None
    while True:
        edges = saved(edges.union(edges.select("b", "a")), "component-edges")
        edges = saved(_downward(_linked_to_least(edges, "b > a")), "component-edges")
        edges = saved(_downward(_linked_to_least(edges, "true").union(_least(edges).drop("degree"))), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = now


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller."""
    return edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("degree"))


def _linked_to_least(edges: DataFrame, which: str) -> DataFrame:
    """Link the neighbours ``b`` of each node ``a`` that pass ``which`` to the node's smallest."""
    return joined_apart(edges, _least(edges), ["a"], "degree").filter(which).select(F.col("b").alias("a"), F.col("least").alias("b"))
