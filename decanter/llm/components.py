"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.session import stored


def _towards_minimum(edges: DataFrame, later_only: bool) -> DataFrame:
    """Point each node's neighbours (only those larger than it, or all and itself) to the
    smallest node among them. The minimum is aggregated before the join, so a node with
    very many neighbours is never gathered in one task."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    joined = edges.join(least, "a")
    if later_only:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return (joined.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(least.select("a", F.col("root").alias("b"))).filter("a != b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of the ``(a, b)`` edges with the smallest node it is connected to.

    Returns ``(node, root)``, roots included. Neighbourhoods are turned into stars around
    their smallest node until nothing changes, which takes a number of steps logarithmic
    in the length of the longest chain. Each step is stored in the shared folder.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "edges")
    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        starred = _towards_minimum(both, later_only=True).distinct()
        edges = stored(_towards_minimum(starred, later_only=False).distinct(), "edges")
        after = state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(edges.select("b", "b").distinct()))
