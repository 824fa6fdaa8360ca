"""Connected components of a link table that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.sources.storage import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of links (``a``, ``b``).

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    rounds grows with the logarithm of a component's width. Links of a node to
    itself, repeated links and an empty table are allowed.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, last = written(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
                .join(edges.where("a != b").select(F.col("a").alias("node")), "node", "left_anti")).groupBy("node").agg(
                F.min("component").alias("component"))
        last = state
        both = edges.union(edges.select("b", "a"))
        larger = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        oriented = larger.union(edges.where("a = b")).distinct()
        smaller = _with_smallest(oriented)
        edges = written(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .union(smaller.select("a", "m")).distinct(), "links")


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Add ``m``, the smallest of ``a`` and its neighbours ``b``."""
    smallest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return edges.join(smallest, "a")
