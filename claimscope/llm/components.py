"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.stores import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction step. Every node links its larger (or its smaller)
    neighbours to the smallest node it knows; components stay the same."""
    reverse = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    seen = edges.union(reverse) if larger else edges
    least = seen.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    least = least.select("node", F.least("node", "m").alias("m"))
    moved = seen.join(least, seen.a == least.node)
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select(F.col("node"), "m")).where("a <> b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for each node of ``edges`` (a, b) that is not the
    smallest of its component; ``component`` is that smallest node.

    Alternates the two star steps until no edge moves; the rounds grow with
    the logarithm of the graph's size. Minima are combined before the shuffle,
    so a node linked to a third of all others stays cheap. Every round is
    stored in the shared work folder."""
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = state
        edges = stored(_star(_star(edges, larger=True), larger=False), "components")
