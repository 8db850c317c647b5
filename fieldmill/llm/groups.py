"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmill.session import cut_lineage


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the smaller vertex ``a`` to the larger ``b``, without loops and nulls."""
    return edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _lowest(edges: DataFrame) -> DataFrame:
    """Let every vertex point to its smallest neighbour if that is smaller than itself, and
    follow these pointers to their ends: (id, component)."""
    ends = edges.select(F.col("b").alias("id"), F.col("a").alias("component")).union(edges.select("a", "a"))
    points = cut_lineage(ends.groupBy("id").agg(F.min("component").alias("component")), "pointers")
    while True:
        onward = points.select(F.col("id").alias("component"), F.col("component").alias("next"))
        after = cut_lineage(points.join(onward, "component"), "pointers")
        points = after.select("id", F.col("next").alias("component"))
        if after.filter("next <> component").isEmpty():
            return points


def components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (columns ``a`` and ``b``) with the smallest vertex that
    can be reached from it. Returns (id, component); vertices without edges do not appear.

    Each round merges vertices with the smallest vertex below them and goes on with the edges
    that are left between merged vertices, so groups around one centre take a single round.
    Rounds are stored in the shared folder; only whether any edge is left reaches the driver.
    """
    left = cut_lineage(_ordered(edges), "edges")
    labels = left.select(F.col("a").alias("id"), F.col("b").alias("component")).limit(0)
    first = True
    while not left.isEmpty():
        merged = _lowest(left)
        if first:
            labels, first = merged, False
        else:
            lower = merged.select(F.col("id").alias("component"), F.col("component").alias("lower"))
            labels = cut_lineage(labels.join(lower, "component", "left").select("id", F.coalesce("lower", "component").alias("component")), "labels")
        a, b = (merged.withColumnsRenamed({"id": end, "component": f"to_{end}"}) for end in "ab")
        left = cut_lineage(_ordered(left.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))), "edges")
    return labels
