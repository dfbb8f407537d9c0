"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node of ``links`` (``a``, ``b``).

    Alternates the large-star and small-star steps: every node hands its
    smallest neighbour to its larger, then to its smaller neighbours, until
    each component is a star around its smallest node.  The number of rounds
    grows with the logarithm of the longest path.  Each round is
    checkpointed.  Nodes whose only link is to themselves are left out.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = materialize(edges), None
    while (now := _signature(edges)) != before:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low).distinct())
        edges, before = materialize(edges), now
    smallest = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(smallest)


def _signature(edges: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    half = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(half), F.sum(F.shiftright(half, 24))).first())
