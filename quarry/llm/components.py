"""Connected components of a large graph, by alternating star contractions.

Every round replaces a node's links by links to the smallest node around it,
first towards larger neighbours, then among smaller ones.  Groups shrink to
stars in a logarithmic number of rounds, no group is ever collected in one
place, and hot nodes are reduced by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)`` that isn't the smallest of its component.

    Node ids are 64-bit integers; self-links, repeated links and nulls are ignored.
    """
    checkpoint_root(edges.sparkSession)
    low, high = F.least("a", "b"), F.greatest("a", "b")
    now = edges.where("a <> b").select(high.alias("a"), low.alias("b")).distinct().checkpoint()
    before = None
    while True:
        # Links of a node to larger neighbours move to its smallest neighbour.
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        large = large.distinct()
        # Links of a node to smaller neighbours move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a")
        small = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        now = small.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
