"""Landing one month of raw trip records as a clean, date-partitioned table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import ts_literal
from gridcast.plans import calendar as cal
from gridcast.sources.store import DatedTable, cut_lineage, new_run_dir, read_if_exists
from gridcast.sources.tables import read_trips


def ingest_month(trips: DataFrame, start, end, out_dir: str) -> DataFrame:
    """Split usable rows from unusable ones, keep one row per trip id and write both tables.

    Clean rows (time in ``[start, end)``) go to ``<out_dir>/trips`` partitioned by request date;
    a rerun replaces all days of the month, also those that have no row any more, and no other day.  Unusable rows (NULL time or zone) go to
    ``<out_dir>/quarantine``, once per trip id over all months, with a reason.  Copies share every value, so
    ``dropDuplicates`` on the id keeps the same row whichever copy survives.
    """
    spark = trips.sparkSession
    t = F.col("request_datetime")
    z = F.col("PULocationID")
    usable = t.isNotNull() & z.isNotNull()
    clean = (trips.where(usable & (t >= ts_literal(start)) & (t < ts_literal(end)))
             .select("trip_id", "request_datetime", "PULocationID")
             .dropDuplicates(["trip_id"])
             .withColumn("request_date", F.to_date("request_datetime")))
    bad = (trips.where(~usable)
           .select("trip_id", "request_datetime", "PULocationID",
                   F.when(t.isNull(), F.lit("null_time")).otherwise(F.lit("null_zone")).alias("reason"))
           .dropDuplicates(["trip_id"]))
    first, last = str(start)[:10], str(end)[:10]
    table = DatedTable(spark, os.path.join(out_dir, "trips"), "request_datetime")
    table.replace(clean, first, last)
    # Quarantine is partitioned by the month loaded, so a rerun replaces that month's rows only.
    quarantine = os.path.join(out_dir, "quarantine")
    earlier = read_if_exists(lambda: spark.read.parquet(quarantine))
    if earlier is not None:
        bad = bad.join(earlier.where(F.col("load_month") != F.lit(first).cast("date")), "trip_id", "left_anti")
    (cut_lineage(bad, spark, "quarantine").withColumn("load_month", F.lit(first)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("load_month").parquet(quarantine))
    return table.read(first, last)


def ingest_trip_month(spark: SparkSession, data_dir: str, month=cal.JANUARY) -> DataFrame:
    return ingest_month(read_trips(spark, data_dir), month[0], month[1], new_run_dir(spark, "ingest"))


# -- expected results in SQL (DuckDB) ---------------------------------------------------------
INGEST_TRIP_MONTH_SQL = """
SELECT DISTINCT trip_id, request_datetime, PULocationID, CAST(request_datetime AS DATE) AS request_date
FROM trip_records
WHERE request_datetime IS NOT NULL AND PULocationID IS NOT NULL
  AND request_datetime >= TIMESTAMP '2025-01-01' AND request_datetime < TIMESTAMP '2025-02-01'"""
