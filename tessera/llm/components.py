"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _toward_smallest(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """For every node, its neighbours linked to the smallest among them and itself."""
    smallest = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
    return edges.join(smallest, "a")


def _is_done(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("in")))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in")).where("out > 1 or out = 1 and in = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); component is the smallest node reached.

    Two steps alternate until all edges point at the smallest node of their component:
    every node links itself and its smaller neighbours to the smallest of them, then its
    larger neighbours to its smallest one.  Each keeps components whole and never adds
    edges, and their number is logarithmic in practice.  No task gathers a component:
    the steps are minima and joins.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while True:
        small = _toward_smallest(edges, edges)
        edges = cut_lineage(small.select("a", F.col("to").alias("b")).unionByName(
            small.select(F.col("b").alias("a"), F.col("to").alias("b"))).where("a != b").distinct())
        if _is_done(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = cut_lineage(_toward_smallest(both, both).where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct())
