"""The request feed as a stream: closed-bucket counts, late side output, dedup landing,
and a forecasting service that audits and monitors itself.

Time rule shared by every query: a delivery is *late* when it arrives more than
``max_delay`` after its request time; late deliveries are never counted.  The
frontier ``M`` is the largest request time among on-time deliveries, and a bucket
``[b, b + width)`` is closed once ``b + width <= M - max_delay``.  Spark's event-time
watermark with delay ``max_delay`` closes windows by exactly this rule, so the
counts query is a plain watermark + window aggregation in append mode.

Forecasts continue from those counts.  The state store keeps each zone's last buckets; whenever
the watermark closes more of them, the zone's silent buckets are filled with zeros, and every closed bucket
leaves with the forecast that was made for it and the next one.  Checkpoints and file sinks make each row
appear once, after a restart as well.  The monitor is a second stream over the rows that the first one stored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from gridcast.functions.columns import floor_to_bucket, instant_to_ntz, ntz_to_instant, round_half_up, ts_literal
from gridcast.operators import monitor as mon
from gridcast.sources.store import cut_lineage, new_run_dir, read_if_exists
from gridcast.sources.tables import FEED_SCHEMA, table_path

MAX_DELAY_MINUTES = 10
BUCKET_MINUTES = 15
MA_WINDOW = 4
ROLL_WINDOW = 96
ROLL_MIN = 4
ALERT_RUN = 4
LIMIT_PCT = 0.15
BASELINE = ("2025-01-26", "2025-02-01")
ALERT_FROM = "2025-02-01"
SERVICE_VERSION = "moving_average_4"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# -- sources --------------------------------------------------------------------
def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream under its declared schema (``source``: a folder or a file glob)."""
    r = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def table_source(data_dir: str, name: str = "request_feed") -> str:
    """A glob naming one Parquet table file, so the file source can stream it."""
    p = table_path(data_dir, name)
    return p[:-1] + f"[{p[-1]}]"


def delay(max_delay: int = MAX_DELAY_MINUTES):
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(max_delay))


def is_late(max_delay: int = MAX_DELAY_MINUTES):
    return (F.col("arrival_ts") - F.col("request_datetime")) > delay(max_delay)


def on_time(df: DataFrame, max_delay: int = MAX_DELAY_MINUTES) -> DataFrame:
    return df.where(~is_late(max_delay) & F.col("PULocationID").isNotNull())


def _run(query, timeout: int | None = None) -> None:
    query.awaitTermination(timeout)


# -- closed-bucket counts and late rows -------------------------------------------
def closed_bucket_counts(feed: DataFrame, max_delay: int = MAX_DELAY_MINUTES,
                         width: int = BUCKET_MINUTES) -> DataFrame:
    """Streaming counts of distinct on-time event ids per (zone, closed bucket), append mode."""
    ev = on_time(feed, max_delay).withColumn("_et", ntz_to_instant("request_datetime"))
    ev = ev.withWatermark("_et", f"{max_delay} minutes").dropDuplicates(["event_id", "_et"])
    counts = ev.groupBy(F.window("_et", f"{width} minutes"), "PULocationID").agg(
        F.count(F.lit(1)).cast("long").alias("demand"))
    return counts.select("PULocationID", instant_to_ntz(F.col("window.start")).alias("window_start"), "demand")


def late_deliveries(feed: DataFrame, max_delay: int = MAX_DELAY_MINUTES, *more: str) -> DataFrame:
    """Late deliveries with their delay, and the columns named in ``more``."""
    micros = F.unix_micros(ntz_to_instant("arrival_ts")) - F.unix_micros(ntz_to_instant("request_datetime"))
    return feed.where(is_late(max_delay)).select(
        "feed_offset", "event_id", "request_datetime", "arrival_ts",
        F.floor(micros / F.lit(1_000_000)).cast("long").alias("delay_seconds"), *more)


def run_to_table(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 timeout: int | None = None, partition: str | None = None) -> None:
    """Append a stream to Parquet with a checkpoint (exactly-once file sink), until input is drained."""
    w = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.partitionBy(partition) if partition else w
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    _run(w.start(out_dir), timeout)


def stream_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of closed buckets; the late deliveries that they leave out are stored beside them."""
    run = new_run_dir(spark, "stream_counts")
    run_to_table(late_deliveries(read_feed(spark, table_source(data_dir))), os.path.join(run, "late"),
                 os.path.join(run, "_late_checkpoint"))
    run_to_table(closed_bucket_counts(read_feed(spark, table_source(data_dir))), os.path.join(run, "counts"),
                 os.path.join(run, "_checkpoint"))
    return spark.read.parquet(os.path.join(run, "counts"))


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_late")
    run_to_table(late_deliveries(read_feed(spark, table_source(data_dir))), os.path.join(run, "late"),
                 os.path.join(run, "_checkpoint"))
    return spark.read.parquet(os.path.join(run, "late"))


# -- forecasts and their audit ---------------------------------------------------------
HISTORY = "PULocationID int, bucket timestamp_ntz, demand bigint, expected double, forecast double, day date"


class ZoneForecaster(StatefulProcessor):
    """Closes a zone's next buckets: fills gaps with zeros and forecasts each following bucket by the mean of the last four.

    The state holds the next bucket to close and the demand of the four before it; times are milliseconds.
    """

    def __init__(self, width: int):
        self.step = width * 60_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.recent = handle.getValueState("recent", "start bigint, " + ", ".join(f"d{i} bigint" for i in range(MA_WINDOW)))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        return self._close(key, pd.concat(rows), timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._close(key, pd.DataFrame({"start": [], "demand": []}, dtype="int64"), timerValues.getCurrentWatermarkInMs())

    def _close(self, key, counts: pd.DataFrame, watermark: int) -> Iterator[pd.DataFrame]:
        known = self.recent.exists()
        start, *recent = self.recent.get() if known else (int(counts["start"].min()), *[0] * MA_WINDOW)
        edge = watermark // self.step * self.step
        if edge > start:
            demand = np.zeros((edge - start) // self.step, np.int64)
            demand[((counts["start"] - start) // self.step).to_numpy(np.int64)] = counts["demand"]
            series = np.concatenate([recent, demand])
            forecast = np.convolve(series, np.ones(MA_WINDOW), "valid") / MA_WINDOW
            expected = pd.Series(forecast[:-1])
            if not known:
                expected[0] = None  # nobody could expect a zone's first bucket
            yield pd.DataFrame({"PULocationID": key[0], "start": start + self.step * np.arange(len(demand)), "demand": demand, "expected": expected,
                                "forecast": forecast[1:]})
            self.recent.update((edge, *series[-MA_WINDOW:].tolist()))
            start = edge
        # The bucket closes when the watermark reaches its end, with or without a request in it.
        self.handle.registerTimer(max(start + self.step - 1, watermark + 1))


def closed_history(feed: DataFrame, max_delay: int = MAX_DELAY_MINUTES, width: int = BUCKET_MINUTES) -> DataFrame:
    """Streaming rows of every closed bucket of each zone, from the zone's first request on, silent buckets included.

    ``expected`` is the forecast made for the bucket before it began (null for a zone's first one), ``forecast`` the one for the bucket after it.
    """
    counts = closed_bucket_counts(feed, max_delay, width).select(
        "PULocationID", F.unix_millis(ntz_to_instant("window_start")).alias("start"), "demand")
    rows = counts.groupBy("PULocationID").transformWithStateInPandas(
        ZoneForecaster(width), "PULocationID int, start bigint, demand bigint, expected double, forecast double", "append", "eventTime")
    bucket = instant_to_ntz(F.timestamp_millis("start"))
    return rows.select("PULocationID", bucket.alias("bucket"), "demand", F.when(~F.isnan("expected"), F.col("expected")).alias("expected"), "forecast",
                       F.to_date(bucket).alias("day"))


def forecasts_of(history: DataFrame, width: int = BUCKET_MINUTES) -> DataFrame:
    return history.select("PULocationID", (F.col("bucket") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(width))).alias("target"),
                          F.col("bucket").alias("made_after"), "forecast")


def audit_of(history: DataFrame) -> DataFrame:
    """Each forecast beside the demand of its bucket."""
    error = F.col("expected") - F.col("demand")
    return history.where(F.col("expected").isNotNull()).select(
        F.col("bucket").alias(mon.TS), F.col("PULocationID").cast("long").alias("zone"), round_half_up(F.col("expected"), 2).alias("predicted_demand"),
        F.col("demand").alias("actual_demand"), round_half_up(error, 2).alias("error"), round_half_up(F.abs(error), 2).alias("absolute_error"),
        F.lit(SERVICE_VERSION).alias("model_version"))


# -- the service ---------------------------------------------------------------------
class FeedService:
    """The feed's tables under ``root``, each filled by a stream of its own."""

    EVENTS = "event_id string, feed_offset bigint, request_datetime timestamp_ntz, PULocationID int, hvfhs_license_num string"
    LATE = "feed_offset bigint, event_id string, request_datetime timestamp_ntz, arrival_ts timestamp_ntz, delay_seconds bigint, PULocationID int"
    ERRORS = "prediction_timestamp timestamp_ntz, mae double"
    ALERTS = "prediction_timestamp timestamp_ntz, rolling_mae double, run_position int"

    def __init__(self, spark: SparkSession, root: str, source: str, max_files_per_trigger: int | None = None):
        self.spark, self.root = spark, root
        self.source, self.max_files = source, max_files_per_trigger

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _read(self, name: str, schema: str) -> DataFrame:
        empty = self.spark.createDataFrame([], schema)
        table = read_if_exists(lambda: self.spark.read.schema(schema).parquet(self._path(name)))
        return empty if table is None else table.select(empty.columns)

    def _store(self, rows: DataFrame, name: str, batch_id: int) -> None:
        """Write a batch's rows to a folder of their own, so that a replay replaces what a failed attempt left."""
        rows.write.mode("overwrite").parquet(os.path.join(self._path(name), f"batch_id={batch_id}"))

    def _drain(self, stream: DataFrame, name: str, process) -> None:
        _run(stream.writeStream.option("checkpointLocation", self._path(f"_{name}")).foreachBatch(process).trigger(availableNow=True).start())

    def _feed(self) -> DataFrame:
        return read_feed(self.spark, self.source, self.max_files)

    # Streams; each continues where its checkpoint ends.
    def follow_history(self) -> DataFrame:
        """Count, forecast and audit every bucket that has closed by now."""
        provider = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, ROCKS_DB)  # stateful processors need it; a query keeps the store it began with
        try:
            run_to_table(closed_history(self._feed()), self._path("history"), self._path("_history"), partition="day")
        finally:
            self.spark.conf.set(STATE_STORE, provider)
        return self.history()

    def follow_late(self) -> DataFrame:
        run_to_table(late_deliveries(self._feed(), MAX_DELAY_MINUTES, "PULocationID"), self._path("late"), self._path("_late"))
        return self._read("late", self.LATE)

    def follow_events(self) -> DataFrame:
        """Land unique on-time events, each as its first delivery had it."""
        self._drain(on_time(self._feed()), "events", self.land_events)
        return self.events()

    def follow_errors(self) -> DataFrame:
        """Watch the errors of the stored history and raise alerts."""
        if read_if_exists(lambda: self.spark.read.schema(HISTORY).parquet(self._path("history"))) is not None:
            self._drain(self.spark.readStream.schema(HISTORY).parquet(self._path("history")), "errors", self.watch_errors)
        return self.monitor()

    def land_events(self, batch: DataFrame, batch_id: int) -> None:
        rest = ("feed_offset", "request_datetime", "PULocationID", "hvfhs_license_num")
        firsts = batch.groupBy("event_id").agg(F.min_by(F.struct(*rest), "feed_offset").alias("_first")).select("event_id", "_first.*")
        landed = self._read("events", self.EVENTS + ", batch_id bigint").where(F.col("batch_id") != batch_id)
        # Deliveries of an event repeat its request time, which keeps the search to the batch's own times.
        span = batch.agg(F.min("request_datetime").alias("first"), F.max("request_datetime").alias("last")).first()
        landed = landed.where(F.col("request_datetime").between(F.lit(span["first"]), F.lit(span["last"])))
        self._store(firsts.join(landed.select("event_id"), "event_id", "left_anti"), "events", batch_id)

    def watch_errors(self, batch: DataFrame, batch_id: int) -> None:
        """Store the mean error of each new timestamp, and the alerts that the rule for logged forecasts gives them."""
        errors = audit_of(batch).groupBy(mon.TS).agg(F.avg(F.abs(F.col("predicted_demand") - F.col("actual_demand"))).alias("mae"))
        self._store(errors, "errors", batch_id)
        # One row per bucket since the baseline, whatever the number of requests.
        stored = self._read("errors", self.ERRORS + ", batch_id bigint").where(F.col(mon.TS) >= ts_literal(BASELINE[0]))
        series = stored.select(F.lit(SERVICE_VERSION).alias(mon.VERSION), mon.TS, F.col("mae").alias("mean_abs_error"))
        live = series.where(F.col(mon.TS) >= ts_literal(ALERT_FROM))
        rolling = live.select(mon.VERSION, mon.TS, mon.trailing_errors(ROLL_WINDOW, ROLL_MIN)["mae"].alias("rolling_mae"))
        alerts = mon.sustained_degradation(rolling, mon.control_limit(series, *BASELINE))
        new = stored.where(F.col("batch_id") == batch_id).select(mon.TS)
        self._store(alerts.join(new, mon.TS, "left_semi").select(mon.TS, "rolling_mae", "run_position"), "alerts", batch_id)

    # Tables
    def history(self) -> DataFrame:
        return self._read("history", HISTORY)

    def events(self) -> DataFrame:
        return self._read("events", self.EVENTS)

    def alerts(self) -> DataFrame:
        """Alerts as they were raised, with the time of the first one."""
        rows = self._read("alerts", self.ALERTS)
        return rows.withColumn("first_alert", F.lit(rows.agg(F.min(mon.TS)).first()[0]).cast("timestamp_ntz"))

    def monitor(self) -> DataFrame:
        """Each timestamp's error, its mean over a day, and whether it has been high four times in a row since alerts began."""
        errors = self._read("errors", self.ERRORS)
        in_baseline = (F.col(mon.TS) >= ts_literal(BASELINE[0])) & (F.col(mon.TS) < ts_literal(BASELINE[1]))
        limit = errors.where(in_baseline).agg((F.median("mae") * (1 + LIMIT_PCT)).alias("limit"))
        order = Window.orderBy(mon.TS)
        day = order.rowsBetween(1 - ROLL_WINDOW, 0)
        rolling = errors.select("*", F.when(F.count(F.lit(1)).over(day) >= ROLL_MIN, F.avg("mae").over(day)).alias("rolling_mae"))
        high = rolling.where(F.col(mon.TS) >= ts_literal(ALERT_FROM)).join(F.broadcast(limit)).withColumn(
            "high", F.coalesce(F.col("rolling_mae") > F.col("limit"), F.lit(False)).cast("int"))
        run = order.rowsBetween(1 - ALERT_RUN, 0)
        return high.select(mon.TS, "mae", "rolling_mae", (F.sum("high").over(run) == ALERT_RUN).alias("alert"))

    def restated_audit(self) -> DataFrame:
        """The audit rows judged against all requests known by now, late ones included.

        The history keeps the figures of the time when each bucket closed.
        """
        columns = ("event_id", "request_datetime", "PULocationID")
        known = self.events().select(*columns).unionByName(self._read("late", self.LATE).select(*columns))
        actual = known.groupBy(F.col("PULocationID").cast("long").alias("zone"), floor_to_bucket("request_datetime", BUCKET_MINUTES).alias(mon.TS)).agg(
            F.countDistinct("event_id").alias("_actual"))
        restated = F.coalesce(F.col("_actual"), F.lit(0)).cast("long")
        error = F.col("predicted_demand") - restated.cast("double")
        return audit_of(self.history()).join(actual, ["zone", mon.TS], "left").select(
            mon.TS, "zone", "predicted_demand", F.col("actual_demand").alias("actual_at_close"), restated.alias("actual_restated"),
            round_half_up(error, 2).alias("error"), round_half_up(F.abs(error), 2).alias("absolute_error"))


def run_service(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> FeedService:
    """Bring every table of the service whose state lives under ``root`` up to date with the feed at ``source``."""
    service = FeedService(spark, root, source, max_files_per_trigger)
    for follow in (service.follow_late, service.follow_events, service.follow_history, service.follow_errors):
        follow()
    return service


def _service(spark: SparkSession, data_dir: str) -> FeedService:
    return FeedService(spark, new_run_dir(spark, "feed_service"), table_source(data_dir))


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _service(spark, data_dir).follow_events()


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts_of(_service(spark, data_dir).follow_history())


def stream_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_of(_service(spark, data_dir).follow_history())


def restate_late_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed audit log with errors against complete demand, stored once the late requests are in."""
    service = _service(spark, data_dir)
    for follow in (service.follow_late, service.follow_events, service.follow_history):
        follow()
    return cut_lineage(service.restated_audit(), spark, "restated_audit")


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    service = _service(spark, data_dir)
    service.follow_history()
    return service.follow_errors()


def stream_forecast_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole service and report what each of its tables holds."""
    service = run_service(spark, table_source(data_dir), new_run_dir(spark, "feed_service"))
    tables = {"events": service.events(), "late": service._read("late", service.LATE), "history": service.history(),
              "forecasts": forecasts_of(service.history()), "audit": audit_of(service.history()), "monitor": service.monitor(), "alerts": service.alerts()}
    counts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, counts)


# -- expected results in SQL (DuckDB): final results of the feed queries ----------------------------
_FLOOR = "date_trunc('hour', {t}) + to_minutes(CAST(minute({t}) // 15 * 15 AS BIGINT))"
_FEED_CTE = f"""WITH ontime AS (
  SELECT * FROM request_feed WHERE PULocationID IS NOT NULL AND arrival_ts - request_datetime <= INTERVAL 10 MINUTE),
edge AS (SELECT {_FLOOR.format(t="max(request_datetime) - INTERVAL 10 MINUTE")} AS closed_end FROM ontime),
counts AS (
  SELECT PULocationID, {_FLOOR.format(t="request_datetime")} AS window_start, CAST(count(DISTINCT event_id) AS BIGINT) AS demand
  FROM ontime GROUP BY 1, 2
  HAVING {_FLOOR.format(t="request_datetime")} < (SELECT closed_end FROM edge)),
known AS (SELECT PULocationID, min(window_start) AS kf FROM counts GROUP BY 1),
buckets AS (
  SELECT unnest(generate_series((SELECT min(window_start) FROM counts),
                                (SELECT closed_end FROM edge) - INTERVAL 15 MINUTE, INTERVAL 15 MINUTE)) AS b),
spine AS (SELECT k.PULocationID, b.b FROM known k JOIN buckets b ON b.b >= k.kf),
fc AS (
  SELECT s.PULocationID, s.b + INTERVAL 15 MINUTE AS target, s.b AS made_after,
         CAST(coalesce(sum(c.demand), 0) AS DOUBLE) / 4 AS forecast
  FROM spine s LEFT JOIN counts c ON c.PULocationID = s.PULocationID
       AND c.window_start BETWEEN s.b - INTERVAL 45 MINUTE AND s.b
  GROUP BY 1, 2, 3),
audit AS (
  SELECT f.target AS prediction_timestamp, CAST(f.PULocationID AS BIGINT) AS zone,
         floor(greatest(f.forecast, 0) * 100 + 0.5) / 100 AS predicted_demand,
         CAST(coalesce(c.demand, 0) AS BIGINT) AS actual_demand,
         floor((greatest(f.forecast, 0) - coalesce(c.demand, 0)) * 100 + 0.5) / 100 AS error,
         floor(abs(greatest(f.forecast, 0) - coalesce(c.demand, 0)) * 100 + 0.5) / 100 AS absolute_error,
         'moving_average_4' AS model_version
  FROM fc f LEFT JOIN counts c ON c.PULocationID = f.PULocationID AND c.window_start = f.target
  WHERE f.target < (SELECT closed_end FROM edge))"""

STREAM_BUCKET_COUNTS_SQL = _FEED_CTE + """
SELECT PULocationID, window_start, demand FROM counts"""

STREAM_LATE_ROWS_SQL = """
SELECT feed_offset, event_id, request_datetime, arrival_ts,
       CAST(floor((epoch_us(arrival_ts) - epoch_us(request_datetime)) / 1000000) AS BIGINT) AS delay_seconds
FROM request_feed WHERE arrival_ts - request_datetime > INTERVAL 10 MINUTE"""

STREAM_DEDUP_FEED_SQL = _FEED_CTE + """
SELECT event_id, min(feed_offset) AS feed_offset, arg_min(request_datetime, feed_offset) AS request_datetime,
       arg_min(PULocationID, feed_offset) AS PULocationID, arg_min(hvfhs_license_num, feed_offset) AS hvfhs_license_num
FROM ontime GROUP BY event_id"""

STREAM_FORECAST_SQL = _FEED_CTE + """
SELECT PULocationID, target, made_after, forecast FROM fc"""

STREAM_AUDIT_SQL = _FEED_CTE + """
SELECT * FROM audit"""

STREAM_MONITOR_SQL = _FEED_CTE + """,
per AS (SELECT prediction_timestamp, avg(abs(predicted_demand - actual_demand)) AS mae FROM audit GROUP BY 1),
lim AS (SELECT median(mae) * 1.15 AS lim FROM per
        WHERE prediction_timestamp >= TIMESTAMP '2025-01-26' AND prediction_timestamp < TIMESTAMP '2025-02-01'),
roll AS (SELECT prediction_timestamp, mae,
                CASE WHEN count(*) OVER w >= 4 THEN avg(mae) OVER w END AS rolling_mae
         FROM per WINDOW w AS (ORDER BY prediction_timestamp ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)),
x AS (SELECT *, prediction_timestamp >= TIMESTAMP '2025-02-01' AND coalesce(rolling_mae > (SELECT lim FROM lim), false) AS ex,
             row_number() OVER (ORDER BY prediction_timestamp) AS i FROM roll),
r AS (SELECT *, i - coalesce(max(CASE WHEN NOT ex THEN i END) OVER (ORDER BY prediction_timestamp
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run FROM x)
SELECT prediction_timestamp, mae, rolling_mae, ex AND run >= 4 AS alert FROM r
WHERE prediction_timestamp >= TIMESTAMP '2025-02-01'"""

RESTATE_LATE_ACTUALS_SQL = _FEED_CTE + f""",
complete AS (SELECT PULocationID AS zone, {_FLOOR.format(t="request_datetime")} AS prediction_timestamp,
                 count(DISTINCT event_id) AS n FROM request_feed GROUP BY 1, 2)
SELECT prediction_timestamp, zone, predicted_demand, actual_demand AS actual_at_close, coalesce(n, 0) AS actual_restated,
       floor((predicted_demand - coalesce(n, 0)) * 100 + 0.5) / 100 AS error,
       floor(abs(predicted_demand - coalesce(n, 0)) * 100 + 0.5) / 100 AS absolute_error
FROM audit LEFT JOIN complete USING (zone, prediction_timestamp)"""
