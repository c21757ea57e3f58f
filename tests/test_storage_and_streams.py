"""Stored tables (rewrites, ingestion) and the feed streams, on small tables built here."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridcast.plans import ingest
from gridcast.sources.store import DatedTable
from gridcast.sources.tables import FEED_SCHEMA
from gridcast.streaming import feed

T0 = dt.datetime(2025, 1, 31, 23, 0)


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_rewrite_is_idempotent_and_drops_stale_days(spark):
    schema = "prediction_timestamp timestamp_ntz, zone bigint, v double"
    old = spark.createDataFrame([(dt.datetime(2025, 1, 30, 1), 1, 1.0), (dt.datetime(2025, 1, 30, 1), 1, 1.0),
                                 (dt.datetime(2025, 2, 1, 1), 1, 2.0), (dt.datetime(2025, 2, 5, 1), 1, 3.0)], schema)
    new = spark.createDataFrame([(dt.datetime(2025, 2, 1, 2), 1, 9.0)], schema)
    t = DatedTable(spark, os.path.join(scratch(), "log"), "prediction_timestamp")
    t.replace(old)
    t.replace(new, "2025-02-01")
    first = sorted(t.read().collect())
    t.replace(new, "2025-02-01")
    second = sorted(t.read().collect())
    assert first == second
    assert [r.v for r in first] == [1.0, 1.0, 9.0]


def test_rewrite_mid_day_keeps_earlier_rows_of_that_day(spark):
    schema = "prediction_timestamp timestamp_ntz, zone bigint, v double"
    old = spark.createDataFrame([(dt.datetime(2025, 2, 1, 1), 1, 1.0), (dt.datetime(2025, 2, 1, 13), 1, 2.0)], schema)
    new = spark.createDataFrame([(dt.datetime(2025, 2, 1, 14), 1, 3.0)], schema)
    t = DatedTable(spark, os.path.join(scratch(), "log"), "prediction_timestamp")
    t.replace(old)
    t.replace(new, "2025-02-01 12:00:00")
    assert sorted(r.v for r in t.read().collect()) == [1.0, 3.0]


def test_ingest_month_quarantines_and_dedups(spark):
    schema = "trip_id bigint, request_datetime timestamp_ntz, PULocationID int"
    trips = spark.createDataFrame([
        (1, dt.datetime(2025, 1, 2, 8), 5), (1, dt.datetime(2025, 1, 2, 8), 5), (2, None, 5), (3, dt.datetime(2025, 1, 3), None),
        (4, dt.datetime(2025, 2, 3), 5), (5, dt.datetime(2025, 1, 31, 23, 59), 265)], schema)
    out = scratch()
    a = sorted(ingest.ingest_month(trips, "2025-01-01", "2025-02-01", out).collect())
    b = sorted(ingest.ingest_month(trips, "2025-01-01", "2025-02-01", out).collect())
    assert a == b and [r.trip_id for r in a] == [1, 5]
    q = {r.trip_id: r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert q == {2: "null_time", 3: "null_zone"}
    # Another month adds its own days and no second copy of a quarantined row; a rerun clears days that lost their rows.
    february = ingest.ingest_month(trips, "2025-02-01", "2025-03-01", out)
    assert [r.trip_id for r in february.collect()] == [4]
    assert sorted(r.trip_id for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()) == [2, 3]
    assert [r.trip_id for r in ingest.ingest_month(trips.where("trip_id <> 5"), "2025-01-01", "2025-02-01", out).collect()] == [1]
    assert [r.trip_id for r in february.collect()] == [4]


def _feed_rows():
    # Made-up feed: on-time events, a redelivery, a late delivery, a null zone, and a silent bucket.
    def m(x):
        return dt.timedelta(minutes=x)

    rows = []
    off = 0

    def add(req, arr, eid, zone):
        nonlocal off
        rows.append((off, arr, eid, req, zone, "HX0101"))
        off += 1

    add(T0 + m(1), T0 + m(2), "e1", 7)
    add(T0 + m(5), T0 + m(6), "e2", 7)
    add(T0 + m(1), T0 + m(8), "e1", 7)         # redelivery, on time
    add(T0 + m(20), T0 + m(21), "e3", 8)
    add(T0 + m(3), T0 + m(40), "e4", 7)        # late
    add(T0 + m(50), T0 + m(51), "e5", None)    # no zone
    add(T0 + m(75), T0 + m(76), "e6", 7)       # 00:15 bucket; 23:30 to 00:00 stay silent for zone 7
    add(T0 + m(100), T0 + m(101), "e7", 8)
    add(T0 + m(140), T0 + m(141), "e8", 7)
    return rows


def _land(spark, rows, chunks):
    """Write the feed as several files in arrival order, one per chunk."""
    src = os.path.join(scratch(), "feed")
    size = max(1, len(rows) // chunks)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    return src


def test_stream_counts_equal_closing_rule_across_batches(spark):
    rows = _feed_rows()
    src = _land(spark, rows, 4)
    out = scratch()
    feed.run_to_table(feed.closed_bucket_counts(feed.read_feed(spark, src, 1)), os.path.join(out, "c"),
                      os.path.join(out, "ck"))
    got = sorted((r.PULocationID, r.window_start, r.demand) for r in spark.read.parquet(os.path.join(out, "c")).collect())
    # Frontier 01:20 minus 10 minutes closes buckets ending by 01:10 (up to 00:45); e8's bucket stays open.
    assert got == [(7, dt.datetime(2025, 1, 31, 23, 0), 2), (7, dt.datetime(2025, 2, 1, 0, 15), 1),
                   (8, dt.datetime(2025, 1, 31, 23, 15), 1), (8, dt.datetime(2025, 2, 1, 0, 30), 1)]


def _tables(service):
    tables = {"events": service.events(), "history": service.history(), "audit": feed.audit_of(service.history()), "monitor": service.monitor(),
              "alerts": service.alerts()}
    return {name: sorted(map(str, table.collect())) for name, table in tables.items()}


def test_service_restart_matches_single_run(spark):
    rows = _feed_rows()
    one = feed.run_service(spark, _land(spark, rows, 1), os.path.join(scratch(), "svc"))
    # Same feed in several files; stop after part of it, then restart on the same state.
    src, root = os.path.join(scratch(), "feed"), os.path.join(scratch(), "svc")
    spark.createDataFrame(rows[:4], FEED_SCHEMA).coalesce(1).write.parquet(src)
    feed.run_service(spark, src, root, 1)
    spark.createDataFrame(rows[4:], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    two = feed.run_service(spark, src, root, 1)
    assert _tables(one) == _tables(two)
    assert sorted(r.event_id for r in two.events().collect()) == ["e1", "e2", "e3", "e6", "e7", "e8"]
    history = {(r.PULocationID, r.bucket): r for r in two.history().collect()}
    assert history[7, dt.datetime(2025, 1, 31, 23, 30)].demand == 0    # silent bucket zero-filled
    assert (8, dt.datetime(2025, 1, 31, 23, 0)) not in history           # zone 8 not yet known then
    assert history[7, dt.datetime(2025, 2, 1, 0, 0)].expected == 2 / 4  # buckets 23:00 to 23:45 hold 2, 0, 0, 0
    assert history[7, dt.datetime(2025, 1, 31, 23, 0)].expected is None
    assert [r.feed_offset for r in two._read("late", two.LATE).collect()] == [4]


def test_late_rows_cover_the_rest_of_the_feed(spark):
    rows = _feed_rows()
    src = _land(spark, rows, 3)
    out = scratch()
    feed.run_to_table(feed.late_deliveries(feed.read_feed(spark, src, 1)), os.path.join(out, "l"), os.path.join(out, "ck"))
    late = spark.read.parquet(os.path.join(out, "l")).collect()
    assert [(r.event_id, r.delay_seconds) for r in late] == [("e4", 37 * 60)]


def test_stream_counts_restart_adds_no_duplicate(spark):
    rows = _feed_rows()
    single = os.path.join(scratch(), "one")
    feed.run_to_table(feed.closed_bucket_counts(feed.read_feed(spark, _land(spark, rows, 1), 1)),
                      os.path.join(single, "c"), os.path.join(single, "ck"))
    src = os.path.join(scratch(), "feed")
    out = scratch()
    spark.createDataFrame(rows[:5], FEED_SCHEMA).coalesce(1).write.parquet(src)
    feed.run_to_table(feed.closed_bucket_counts(feed.read_feed(spark, src, 1)), os.path.join(out, "c"),
                      os.path.join(out, "ck"))
    spark.createDataFrame(rows[5:], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    feed.run_to_table(feed.closed_bucket_counts(feed.read_feed(spark, src, 1)), os.path.join(out, "c"),
                      os.path.join(out, "ck"))

    def rows_of(path):
        return sorted(tuple(r) for r in spark.read.parquet(path).select("PULocationID", "window_start", "demand").collect())

    assert rows_of(os.path.join(out, "c")) == rows_of(os.path.join(single, "c"))


def test_replayed_batches_add_nothing(spark):
    """A batch that failed after its writes is processed again under its number."""
    rows = _feed_rows()
    service = feed.run_service(spark, _land(spark, rows, 1), os.path.join(scratch(), "svc"))
    expected = _tables(service)
    service.land_events(feed.on_time(spark.createDataFrame(rows, FEED_SCHEMA)), 0)
    service.watch_errors(service.history(), 0)
    assert _tables(service) == expected


def test_damaged_tables_are_reported(spark):
    from gridcast.sources.store import read_if_exists

    folder = scratch()
    assert read_if_exists(lambda: spark.read.parquet(os.path.join(folder, "none"))) is None
    with open(os.path.join(folder, "part-0.parquet"), "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        read_if_exists(lambda: spark.read.parquet(folder))


def test_heavy_day_is_written_by_several_tasks(spark):
    from gridcast.sources.store import write_partitioned

    path = os.path.join(scratch(), "days")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        write_partitioned(spark.range(200_000).selectExpr("id", "uuid() AS text", "'2025-01-01' AS day"), path, "day")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([f for f in os.listdir(os.path.join(path, "day=2025-01-01")) if f.endswith(".parquet")]) > 3


def test_queries_see_new_trips_and_leave_nothing_cached(spark, sf0001):
    from gridcast.plans import demand

    folder = scratch()
    trips = spark.read.parquet(os.path.join(sf0001, "trip_records.parquet"))
    trips.write.parquet(os.path.join(folder, "trip_records.parquet"))
    demand.model_comparison(spark, folder).collect()
    before = demand.top_zones(spark, folder).first().total_demand
    trips.selectExpr("* EXCEPT (trip_id)", "trip_id + 1000000000 AS trip_id").select(*trips.columns).write.mode("append").parquet(
        os.path.join(folder, "trip_records.parquet"))
    assert demand.top_zones(spark, folder).first().total_demand == 2 * before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
