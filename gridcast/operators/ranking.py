"""Global rank and running totals without a single-partition window.

A window with an ordering but no partition (or with a few huge partitions) moves
every row of a group to one task.  Here rows are range-partitioned on
(group, ordering), ranked and summed inside each partition, and shifted by the
counts and totals of the earlier partitions of the same group.  Only one row
per (partition, group) ever meets in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.sources.store import cut_lineage


def running_sums(df: DataFrame, order: list[Column], values: list[str], groups: list[str] | None = None,
                 partitions: int | None = None, rank_col: str | None = None) -> DataFrame:
    """Add ``cum_<v>`` (running sum of ``v`` within each group, in ``order``) and optionally a rank.

    ``order`` must be a total order within a group (break ties with a key) for ranks to be unique;
    running sums over tied keys follow the same order.
    """
    groups = groups or []
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in groups] + list(order)
    # Range bounds come from a sample, so the assignment is stored: the sums and their offsets must see the same one.
    ranged = cut_lineage(df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id()), spark, "ranges")
    local = Window.partitionBy("_pid", *groups).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        ranged = ranged.withColumn(f"_l_{v}", F.sum(v).over(upto))
    if rank_col:
        ranged = ranged.withColumn("_lr", F.row_number().over(local))
    # One row per (partition, group): its totals, then the totals of the group's earlier partitions.
    aggs = [F.sum(v).alias(f"_t_{v}") for v in values] + [F.count(F.lit(1)).alias("_tn")]
    parts = ranged.groupBy("_pid", *groups).agg(*aggs)
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_pid", *groups,
                           *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values],
                           F.coalesce(F.sum("_tn").over(before), F.lit(0)).alias("_on"))
    # The offset table has one row per (partition, group); partitions are bounded by ``n``.
    out = ranged.join(F.broadcast(offsets), ["_pid", *groups])
    for v in values:
        out = out.withColumn(f"cum_{v}", F.col(f"_o_{v}") + F.col(f"_l_{v}"))
    if rank_col:
        out = out.withColumn(rank_col, (F.col("_on") + F.col("_lr")).cast("int"))
    drop = ["_pid", "_on", "_lr"] + [f"_l_{v}" for v in values] + [f"_o_{v}" for v in values]
    return out.drop(*drop)


def rank_and_running_sum(df: DataFrame, order: list[Column], value: str, partitions: int | None = None,
                         rank_col: str = "rank", cum_col: str = "running_sum") -> DataFrame:
    """Add a 1-based global ``rank_col`` and the running sum of ``value`` in ``order``."""
    out = running_sums(df, order, [value], partitions=partitions, rank_col=rank_col)
    return out.withColumnRenamed(f"cum_{value}", cum_col)
