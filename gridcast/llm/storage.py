"""Cutting lineage in storage that every executor can reach."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows of numbers that are sent to every task.
BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the session's checkpoint folder.

    The folder is the one that ``spark.checkpoint.dir`` names.  A session without one gets a
    temporary folder if it runs on this machine only; on a cluster that is an error.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local["):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def small_side(keys: DataFrame) -> DataFrame:
    """``keys``, a stored table of a few numbers a row, to be joined by broadcast if it has at most ``BROADCAST_ROWS`` rows.

    The other side then stays where it is; beyond that size both sides are shuffled.
    """
    return F.broadcast(keys) if keys.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else keys
