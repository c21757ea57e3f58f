r"""Output store: where jobs write their tables.

The store root is the Spark setting ``spark.gridcast.store.dir`` or, when that is
unset, a ``gridcast`` folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``).  Jobs never fall back to a machine-local folder.

Tables whose periods are loaded or scored again, such as the audit log, are :class:`DatedTable`\ s: a rerun overwrites the
months that it changes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import ts_literal

Stored = TypeVar("Stored")
STORE_CONF = "spark.gridcast.store.dir"
#: Partition of the rows without a time.
UNDATED = "0001-01-01"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint directory named by the session, if any."""
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    return d or None


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root
    ck = checkpoint_dir(spark)
    if not ck:
        raise RuntimeError(
            f"No output location: set {STORE_CONF} or the cluster's spark.checkpoint.dir")
    return os.path.join(ck, "gridcast")


def read_if_exists(read: Callable[[], Stored]) -> Stored | None:
    """What ``read`` returns, or None where nothing has been written yet; any other error is raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` (created by the first write)."""
    return os.path.join(store_root(spark), job, f"run-{uuid.uuid4().hex[:12]}")


def write_partitioned(df: DataFrame, path: str, partition_col: str, mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``partition_col``; overwrite replaces only the partitions written.

    Rows are clustered by the partition column, and a heavy partition is split over several tasks.
    """
    (df.hint("rebalance", partition_col)
       .write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))


def cut_lineage(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the store and read it back (reliable, survives executor loss)."""
    path = new_run_dir(spark, f"stage-{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


class DatedTable:
    """A table with a folder for each month and, in it, one for each day.

    Times are replaced by overwriting whole months, so days that lost their rows vanish with them.  Rows without a time lie in a month of
    their own.
    """

    def __init__(self, spark: SparkSession, path: str, time_col: str):
        self.spark = spark
        self.path = path
        self.time_col = time_col

    def read(self, start=None, end=None) -> DataFrame:
        """The table, or its days from ``start`` up to ``end``, which stay readable while other months are replaced."""
        rows = self.spark.read.parquet(self.path)
        if start is not None and end is not None:
            rows = rows.where((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date")))
        return rows.drop("month", "date")

    def replace(self, new_rows: DataFrame, start=None, end=None) -> None:
        """Make ``new_rows`` the only rows with times in ``[start, end)``, where they must lie; other rows stay.

        Without ``start`` or ``end`` that side is open, and without both the whole table is replaced.  A rerun gives the same table.
        """
        time = F.col(self.time_col)
        day = F.coalesce(F.to_date(time), F.lit(UNDATED).cast("date"))
        rows = cut_lineage(new_rows.withColumns({"month": F.trunc(day, "month"), "date": day}), self.spark, "replacement")
        months = {month for month, in rows.select("month").distinct().collect()}
        stored = read_if_exists(lambda: self.spark.read.parquet(self.path))
        if stored is not None:
            inside = F.lit(start is None and end is None) | (F.col("date") > F.lit(UNDATED).cast("date"))
            if start is not None:
                inside &= (F.col("date") >= F.to_date(ts_literal(start))) & (time >= ts_literal(start))
            if end is not None:
                inside &= (F.col("date") <= F.to_date(ts_literal(end))) & (time < ts_literal(end))
            inside = F.coalesce(inside, F.lit(False))
            months |= {month for month, in stored.where(inside).select("month").distinct().collect()}
            # A folder can't be overwritten while it is read.
            kept = cut_lineage(stored.where(F.col("month").isin(months) & ~inside).select(rows.columns), self.spark, "kept")
            rows = rows.unionByName(kept)
        for month in sorted(months):
            (rows.where(F.col("month") == F.lit(month)).drop("month").hint("rebalance", "date")
                 .write.mode("overwrite").partitionBy("date").parquet(os.path.join(self.path, f"month={month}")))
