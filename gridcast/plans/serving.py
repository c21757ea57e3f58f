"""Batch answers to point-forecast requests."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import floor_to_bucket, round_half_up
from gridcast.operators import requests as rq
from gridcast.plans import demand
from gridcast.sources.store import cut_lineage
from gridcast.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.validate_requests(_requests(spark, data_dir))


def repeated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.repeated_requests(_requests(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = rq.validate_requests(_requests(spark, data_dir))
    return rq.request_inputs(validated, demand.study_grid(spark, data_dir))


def answer_requests(spark: SparkSession, data_dir: str, forecaster: Callable[[DataFrame], DataFrame],
                    version: str | None) -> DataFrame:
    """Every request row with status, floored time and a floored, rounded forecast for accepted ones.

    ``forecaster`` maps the input rows to the same rows plus a ``_f`` forecast column.
    Features are computed once per distinct (zone, bucket); request rows join back to them.
    """
    validated = cut_lineage(rq.validate_requests(_requests(spark, data_dir)), spark, "requests")
    grid = demand.study_grid(spark, data_dir)
    acc = rq.accepted_points(validated)
    feats = rq.point_in_time_features(acc, grid)
    floored = F.when(F.col("_f").isNotNull(), F.greatest(F.col("_f"), F.lit(0.0)))
    answers = forecaster(feats).select("zone", "ts", round_half_up(floored, 2).alias("predicted_demand"))
    with_ts = validated.withColumn("ts", F.when(F.col("reject_reason").isNull(), floor_to_bucket("parsed_ts", 15)))
    out = with_ts.join(answers, ["zone", "ts"], "left")
    ok = F.col("reject_reason").isNull()
    return out.select("request_id", "zone", F.coalesce(F.col("reject_reason"), F.lit("ok")).alias("status"),
                      F.when(ok, F.col("ts")).alias("ts"), F.when(ok, F.col("predicted_demand")).alias("predicted_demand"),
                      F.when(ok, F.lit(version).cast("string")).alias("model_version"))


def score_requests_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests answered with the mean of the four previous buckets."""
    return answer_requests(spark, data_dir, lambda f: f.withColumn("_f", F.col("rolling_mean_4")), "moving_average_4")


# -- expected results in SQL (DuckDB) ---------------------------------------------------------
_TRIMMED = "regexp_replace(timestamp, '^[ \\t]+|[ \\t]+$', '', 'g')"
_PARSED = f"""CASE
      WHEN regexp_full_match({_TRIMMED}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({_TRIMMED}, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match({_TRIMMED}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({_TRIMMED}, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match({_TRIMMED}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
        THEN try_strptime({_TRIMMED}, '%Y-%m-%d %H:%M') END"""

VALIDATE_REQUESTS_SQL = f"""
WITH p AS (SELECT request_id, zone, {_PARSED} AS parsed_ts FROM forecast_requests)
SELECT request_id, zone, parsed_ts,
       CASE WHEN zone IS NULL OR zone < 1 OR zone > 263 THEN 'bad_zone'
            WHEN parsed_ts IS NULL THEN 'bad_timestamp' END AS reject_reason
FROM p"""

REPEATED_REQUESTS_SQL = f"""
SELECT zone, {_TRIMMED} AS request_time, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT request_id) AS BIGINT) AS n_ids, min(received_at) AS first_received
FROM forecast_requests WHERE zone IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""

_POINT_INPUTS = ("WITH g AS (" + demand.STUDY_GRID_CTE + """ SELECT * FROM grid),
prof AS (SELECT PULocationID, isodow(timestamp) - 1 AS d, hour(timestamp) * 4 + minute(timestamp) // 15 AS s,
                avg(demand) AS m FROM g GROUP BY 1, 2, 3),
v AS (""" + VALIDATE_REQUESTS_SQL + """),
acc AS (SELECT request_id, zone,
               date_trunc('hour', parsed_ts) + to_minutes(CAST(minute(parsed_ts) // 15 * 15 AS BIGINT)) AS ts
        FROM v WHERE reject_reason IS NULL),
pts AS (SELECT DISTINCT zone, ts FROM acc),
ex AS (SELECT zone, ts, k, ts - to_minutes(CAST(15 * k AS BIGINT)) AS at
       FROM pts, (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 96, 672]) AS k)),
val AS (SELECT ex.zone, ex.ts, ex.k, coalesce(CAST(g.demand AS DOUBLE), p.m, 0) AS x
        FROM ex LEFT JOIN g ON g.PULocationID = ex.zone AND g.timestamp = ex.at
        LEFT JOIN prof p ON p.PULocationID = ex.zone AND p.d = isodow(ex.at) - 1
             AND p.s = hour(ex.at) * 4 + minute(ex.at) // 15),
f AS (SELECT zone, ts,
             max(x) FILTER (WHERE k = 1) AS lag_1, max(x) FILTER (WHERE k = 2) AS lag_2,
             max(x) FILTER (WHERE k = 4) AS lag_4, max(x) FILTER (WHERE k = 8) AS lag_8,
             max(x) FILTER (WHERE k = 96) AS lag_96, max(x) FILTER (WHERE k = 672) AS lag_672,
             avg(x) FILTER (WHERE k <= 4) AS rolling_mean_4, coalesce(stddev_samp(x) FILTER (WHERE k <= 4), 0) AS rolling_std_4,
             avg(x) FILTER (WHERE k <= 8) AS rolling_mean_8, coalesce(stddev_samp(x) FILTER (WHERE k <= 8), 0) AS rolling_std_8
      FROM val GROUP BY 1, 2)""")

POINT_IN_TIME_FEATURES_SQL = _POINT_INPUTS + """
SELECT a.request_id, a.zone, a.ts, CAST(hour(a.ts) AS INTEGER) AS hour, CAST(minute(a.ts) AS INTEGER) AS minute,
       CAST(isodow(a.ts) - 1 AS INTEGER) AS dayofweek, CAST(CASE WHEN isodow(a.ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(hour(a.ts) * 4 + minute(a.ts) // 15 AS INTEGER) AS time_slot_of_day,
       lag_1, lag_2, lag_4, lag_8, lag_96, lag_672, lag_1 - lag_2 AS demand_trend_15m,
       rolling_mean_4, rolling_std_4, rolling_mean_8, rolling_std_8
FROM acc a JOIN f ON f.zone = a.zone AND f.ts = a.ts"""

SCORE_REQUESTS_BASELINE_SQL = _POINT_INPUTS + """
SELECT v.request_id, v.zone, coalesce(v.reject_reason, 'ok') AS status,
       CASE WHEN v.reject_reason IS NULL THEN date_trunc('hour', v.parsed_ts)
            + to_minutes(CAST(minute(v.parsed_ts) // 15 * 15 AS BIGINT)) END AS ts,
       CASE WHEN v.reject_reason IS NULL THEN floor(greatest(f.rolling_mean_4, 0) * 100 + 0.5) / 100 END AS predicted_demand,
       CASE WHEN v.reject_reason IS NULL THEN 'moving_average_4' END AS model_version
FROM v LEFT JOIN f ON v.reject_reason IS NULL AND f.zone = v.zone
     AND f.ts = date_trunc('hour', v.parsed_ts) + to_minutes(CAST(minute(v.parsed_ts) // 15 * 15 AS BIGINT))"""
