"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two long columns.  Returns node and root, for all nodes that
    have a link to another one and aren't their own root.  Each round writes
    its links to the checkpoint folder; the rounds grow with the logarithm of
    the longest chain.  No node's links are gathered in one row.
    """
    one, other = (F.col(name) for name in links.columns)
    edges = (links.where(one != other)
             .select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
             .distinct().checkpoint())
    before = None
    while (now := _signature(edges)) != before:
        before = now
        # Large star: each node hands its larger neighbours to its least neighbour.
        both = edges.union(edges.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        edges = (both.where("next > node").join(least, "node")
                 .select(F.col("next").alias("high"), F.least("least", "node").alias("low")).distinct())
        # Small star: each node hands itself and its smaller neighbours to the least of them.
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        edges = (edges.join(least, "high")
                 .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                           F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
                 .select("e.*").where("high != low").distinct().checkpoint())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
