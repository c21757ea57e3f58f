"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import saved


def _stars(links: DataFrame) -> DataFrame:
    """Links ``(a, b)``, a < b, with every node tied to the smallest node it or its neighbours know.

    First each node's larger neighbours are tied to the smallest node of its neighbourhood, then its
    smaller ones; both keep the components.  Minima are aggregated before the shuffle and joined
    back, so a node with very many links is split like any other skewed join key.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = (both.where("b > a").join(least, "a")
             .select(F.col("m").alias("a"), "b").where("a <> b").distinct())
    below = large.groupBy("b").agg(F.min("a").alias("m"))
    small = large.join(below, "b")
    return (small.select(F.col("m").alias("a"), "b")
            .unionByName(small.where("a <> m").select(F.col("m").alias("a"), F.col("a").alias("b")))
            .distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked node: the smallest node reachable from it.

    ``links`` has two bigint columns ``a`` and ``b``; links of a node with itself and nulls are
    ignored, repeated links count once.  Each round is kept in the checkpoint folder, and rounds go
    on until none changes a link; their number grows with the logarithm of the longest chain.
    """
    now = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                .distinct())
    check = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before = now.agg(*check).first()
    while True:
        now = saved(_stars(now))
        after = now.agg(*check).first()
        if after == before:
            break
        before = after
    heads = now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return now.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(heads)
