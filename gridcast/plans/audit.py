"""Jobs over the forecast audit log: accuracy, monitoring, exploration and rewrites."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import is_number, round_half_up, ts_literal
from gridcast.operators import evaluate as ev
from gridcast.operators import governance as gov
from gridcast.operators import monitor as mon
from gridcast.operators import profile as pr
from gridcast.plans import calendar as cal
from gridcast.plans import demand
from gridcast.sources.store import DatedTable, cut_lineage, new_run_dir
from gridcast.sources.tables import AUDIT_COLUMNS, read_audit, read_table
from gridcast.spec import HIGH_DEMAND_K

TS = "prediction_timestamp"


def _audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_audit(spark, data_dir)


def _serving(audit: DataFrame) -> DataFrame:
    """Audit rows of serving versions (those logging before production)."""
    return audit.join(ev.serving_versions(audit, cal.PRODUCTION_START), "model_version", "left_semi")


def _range(df: DataFrame, start, end, col: str = TS) -> DataFrame:
    return df.where((F.col(col) >= ts_literal(start)) & (F.col(col) < ts_literal(end)))


# -- accuracy -------------------------------------------------------------------
def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.forecast_metrics(_audit(spark, data_dir)).select("model_version", "n", "MAE", "RMSE", "Bias", "WAPE")


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _range(_serving(_audit(spark, data_dir)), *cal.PRODUCTION)
    high = demand.top_zones(spark, data_dir).select("PULocationID")
    return ev.subgroup_metrics(rows, high).select("model_version", "group", "n", "MAE", "RMSE", "Bias", "WAPE")


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _serving(_audit(spark, data_dir))
    return ev.period_comparison(rows, [("test", *cal.TEST), ("production", *cal.PRODUCTION)])


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_distribution(_range(_audit(spark, data_dir), *cal.HOLDOUT))


def zone_error_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _range(_serving(_audit(spark, data_dir)), *cal.PRODUCTION)
    return ev.entity_error_ranking(rows, read_table(spark, data_dir, "taxi_zones"))


# -- monitoring -------------------------------------------------------------------
def interval_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.interval_errors(_audit(spark, data_dir))


def _production_rolling(audit: DataFrame) -> DataFrame:
    return mon.rolling_metrics(_range(mon.interval_errors(audit), *cal.PRODUCTION))


def rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _production_rolling(_audit(spark, data_dir))


def control_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.control_limit(mon.interval_errors(_audit(spark, data_dir)), *cal.MONITOR_BASELINE)


def sustained_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = _audit(spark, data_dir)
    limits = mon.control_limit(mon.interval_errors(audit), *cal.MONITOR_BASELINE)
    return mon.sustained_degradation(_production_rolling(audit), limits)


def peak_rolling_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.peak_rolling_error(_production_rolling(_audit(spark, data_dir)))


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.monitoring_summary(_audit(spark, data_dir), cal.PRODUCTION_START, *cal.MONITOR_BASELINE)


def monitor_audit(audit: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Per-version monitoring summary; the rolling series and alerts are stored under ``out_dir``."""
    spark = audit.sparkSession
    intervals = cut_lineage(mon.interval_errors(audit), spark, "intervals")
    limits = mon.control_limit(intervals, *cal.MONITOR_BASELINE)
    prod = intervals.where(F.col(TS) >= ts_literal(cal.PRODUCTION_START))
    rolling = mon.rolling_metrics(prod)
    alerts = mon.sustained_degradation(rolling, limits)
    if out_dir is not None:
        rolling.write.parquet(os.path.join(out_dir, "rolling"))
        alerts.write.parquet(os.path.join(out_dir, "alerts"))
        rolling = spark.read.parquet(os.path.join(out_dir, "rolling"))
        alerts = spark.read.parquet(os.path.join(out_dir, "alerts"))
    prod_rows = audit.where(is_number("predicted_demand") & (F.col(TS) >= ts_literal(cal.PRODUCTION_START)))
    e = F.col("predicted_demand") - F.col("actual_demand").cast("double")
    overall = prod_rows.groupBy("model_version").agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                                                     round_half_up(F.avg(F.abs(e)), 4).alias("mae"))
    peak = mon.peak_rolling_error(rolling)
    al = alerts.groupBy("model_version").agg(F.count(F.lit(1)).cast("long").alias("alert_count"),
                                             F.min(TS).alias("first_alert"))
    out = (limits.join(overall, "model_version", "left").join(peak, "model_version", "left")
           .join(al, "model_version", "left"))
    return out.select("model_version", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "mae",
                      "peak_rolling_mae", "peak_timestamp", "limit",
                      F.coalesce("alert_count", F.lit(0)).cast("long").alias("alert_count"), "first_alert")


def monitor_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring run over the audit log, with rolling series and alerts stored."""
    return monitor_audit(_audit(spark, data_dir), new_run_dir(spark, "monitoring"))


# -- exploration ------------------------------------------------------------------
def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _serving(_audit(spark, data_dir))
    top = pr.top_by_total(rows, "model_version", "zone", "actual_demand", 15)
    names = read_table(spark, data_dir, "taxi_zones").select(F.col("LocationID").cast("long").alias("_id"),
                                                             F.col("Zone").alias("zone_name"))
    return (top.join(names, F.col("zone") == F.col("_id"), "left")
            .select("model_version", "rank", "zone", "zone_name", "total_actual", "mean_actual", "max_actual"))


def zone_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _serving(_audit(spark, data_dir))
    busiest = pr.top_by_total(rows, "model_version", "zone", "actual_demand", 1).select("model_version", "zone")
    return rows.join(busiest, ["model_version", "zone"], "left_semi").select(
        "model_version", TS, "zone", "actual_demand", "predicted_demand")


def as_of_context(spark: SparkSession, data_dir: str, moment=cal.AS_OF_MOMENT, keep: int = 96) -> DataFrame:
    """For every (serving version, zone): the audit rows of its latest ``keep`` timestamps up to ``moment``."""
    rows = _serving(_audit(spark, data_dir)).where(F.col(TS) <= ts_literal(moment))
    stamps = rows.select("model_version", "zone", TS).distinct()
    w = Window.partitionBy("model_version", "zone").orderBy(F.col(TS).desc())
    kept = stamps.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep).drop("_r")
    return rows.join(kept, ["model_version", "zone", TS], "left_semi").select(
        "model_version", "zone", TS, "predicted_demand", "actual_demand",
        (F.col(TS) == ts_literal(moment)).alias("is_current"))


# -- rewrites ---------------------------------------------------------------------
def audit_rows(scored: DataFrame, entity: str, time_col: str, actual: str, forecast: str, version: str,
               horizon: str | None = None) -> DataFrame:
    """Audit-log rows from scored grid rows: floored forecast, error from the unrounded value, 2 decimals."""
    p = F.greatest(F.col(forecast), F.lit(0.0))
    err = p - F.col(actual).cast("double")
    return scored.select(
        F.col(time_col).alias(TS), F.col(entity).cast("long").alias("zone"),
        F.lit(horizon).cast("string").alias("prediction_horizon"),
        round_half_up(p, 2).alias("predicted_demand"), F.col(actual).cast("long").alias("actual_demand"),
        round_half_up(err, 2).alias("error"), round_half_up(F.abs(err), 2).alias("absolute_error"),
        F.lit(version).alias("model_version"))


def rewrite_audit(spark: SparkSession, audit_path: str, seed: DataFrame | None, new_rows: DataFrame,
                  cutoff) -> DataFrame:
    """Fill the log with ``seed``, if given, then replace it from ``cutoff`` with ``new_rows``."""
    table = DatedTable(spark, audit_path, TS)
    if seed is not None:
        table.replace(seed.select(*AUDIT_COLUMNS))
    table.replace(new_rows.select(*AUDIT_COLUMNS), cutoff)
    return table.read().select(*AUDIT_COLUMNS)


def naive_production_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """February naive forecasts on the aligned grid, January's last bucket as history."""
    jan = demand.january_grid(spark, data_dir)
    feb = demand.february_aligned(spark, data_dir)
    from gridcast.operators.forecast import naive_forecast
    tail = jan.where(F.col("timestamp") >= ts_literal("2025-01-31 23:45:00")).join(
        feb.select("PULocationID").distinct(), "PULocationID", "left_semi")
    scored = naive_forecast(tail.unionByName(feb), *cal.FEBRUARY)
    return audit_rows(scored, "PULocationID", "timestamp", "demand", "forecast", "naive_t1")


def audit_replace_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the audit log from February 1 with naive forecasts; rerunning gives the same log."""
    path = os.path.join(new_run_dir(spark, "audit"), "prediction_audit")
    new_rows = naive_production_rows(spark, data_dir)
    return rewrite_audit(spark, path, _audit(spark, data_dir), new_rows, cal.PRODUCTION_START)


# -- shadow gate -------------------------------------------------------------------
def shadow_promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each serving version against the shadow version of its model line on shared holdout rows."""
    audit = _audit(spark, data_dir)
    reg = read_table(spark, data_dir, "registry_events")
    names = (reg.where(F.col("event_type") == "register").select("model_name", "version").distinct())
    span = audit.groupBy("model_version").agg(F.min(TS).alias("_lo"), F.max(TS).alias("_hi"))
    tagged = span.join(names, F.col("model_version") == F.col("version"))
    champs = tagged.where(F.col("_lo") < ts_literal(cal.PRODUCTION_START)).select(
        "model_name", F.col("version").alias("champion_version"))
    shadows = tagged.where((F.col("_lo") >= ts_literal(cal.HOLDOUT[0])) & (F.col("_hi") < ts_literal(cal.HOLDOUT[1])))
    shadows = shadows.select("model_name", F.col("version").alias("challenger_version"))
    pairs = champs.join(shadows, "model_name").where(F.col("champion_version") != F.col("challenger_version"))
    hold = _range(audit.where(is_number("predicted_demand")), *cal.HOLDOUT)
    c = hold.select(F.col("model_version").alias("champion_version"), TS, "zone",
                    F.col("predicted_demand").alias("_pc"), F.col("actual_demand").alias("_ac"))
    x = hold.select(F.col("model_version").alias("challenger_version"), TS, "zone",
                    F.col("predicted_demand").alias("_px"), F.col("actual_demand").alias("_ax"))
    # Shared (timestamp, zone) keys: both sides' rows at that key count, repeats included.
    ck = c.join(pairs, "champion_version")
    joined = ck.join(x, ["challenger_version", TS, "zone"])
    ck_keys = joined.select("model_name", "champion_version", "challenger_version", TS, "zone").distinct()
    champ_rows = ck.join(ck_keys, ["model_name", "champion_version", "challenger_version", TS, "zone"], "left_semi")
    chall_rows = (x.join(pairs, "challenger_version")
                  .join(ck_keys, ["model_name", "champion_version", "challenger_version", TS, "zone"], "left_semi"))
    key = ["model_name", "champion_version", "challenger_version"]
    train = _range(audit, *cal.CHALLENGER_TRAIN)
    high_tot = (train.join(champs.withColumnRenamed("champion_version", "model_version"), "model_version")
                .groupBy("model_name", "model_version", "zone").agg(F.sum("actual_demand").alias("_t")))
    w = Window.partitionBy("model_name", "model_version").orderBy(F.col("_t").desc(), F.col("zone").asc())
    high = (high_tot.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= HIGH_DEMAND_K)
            .select("model_name", F.col("model_version").alias("champion_version"), F.col("zone").alias("_hz"),
                    F.lit(True).alias("_is_high")))

    def side(rows, p, a, prefix):
        r = rows.join(high, (rows["model_name"] == high["model_name"])
                      & (rows["champion_version"] == high["champion_version"]) & (rows["zone"] == high["_hz"]),
                      "left").drop(high["model_name"]).drop(high["champion_version"])
        e = F.abs(F.greatest(F.col(p), F.lit(0.0)) - F.col(a).cast("double"))
        return r.groupBy(*key).agg(round_half_up(F.avg(e), 4).alias(prefix),
                                   round_half_up(F.avg(F.when(F.col("_is_high"), e)), 4).alias(prefix + "_high"))

    m = side(champ_rows, "_pc", "_ac", "_c").join(side(chall_rows, "_px", "_ax", "_x"), key)
    return m.select(*key, *gov.gate_from_maes(F.col("_c"), F.col("_x"), F.col("_c_high"), F.col("_x_high")))


# -- expected results in SQL (DuckDB) ---------------------------------------------------------
_R4 = "floor(({x}) * 10000 + 0.5) / 10000"
_SCORED = "predicted_demand IS NOT NULL AND NOT isnan(predicted_demand)"
_E = "(greatest(predicted_demand, 0) - actual_demand)"
_METRICS = (f"CAST(count(*) AS BIGINT) AS n, {_R4.format(x=f'avg(abs({_E}))')} AS MAE, "
            f"{_R4.format(x=f'sqrt(avg({_E} * {_E}))')} AS RMSE, {_R4.format(x=f'avg({_E})')} AS Bias, "
            f"{_R4.format(x=f'CASE WHEN sum(actual_demand) > 0 THEN sum(abs({_E})) / sum(actual_demand) ELSE 0 END')} AS WAPE")
_SERVING = ("WITH serving AS (SELECT * FROM prediction_audit WHERE model_version IN "
            "(SELECT DISTINCT model_version FROM prediction_audit WHERE prediction_timestamp < TIMESTAMP '2025-02-01'))")
_PROD = "prediction_timestamp >= TIMESTAMP '2025-02-01' AND prediction_timestamp < TIMESTAMP '2025-03-01'"

FORECAST_METRICS_SQL = f"""
SELECT model_version, {_METRICS} FROM prediction_audit WHERE {_SCORED} GROUP BY model_version"""

ERROR_DISTRIBUTION_SQL = f"""
WITH x AS (SELECT model_version, abs(predicted_demand - actual_demand) AS x FROM prediction_audit
           WHERE {_SCORED} AND prediction_timestamp >= TIMESTAMP '2025-02-16' AND prediction_timestamp < TIMESTAMP '2025-02-21'),
q AS (SELECT model_version, CAST(count(*) AS BIGINT) AS n, avg(x) AS mean, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM x GROUP BY 1)
SELECT q.model_version, n, mean, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM q JOIN x USING (model_version) GROUP BY q.model_version, n, mean, q1, median, q3"""

ZONE_ERROR_RANKING_SQL = _SERVING + f""",
m AS (SELECT model_version, zone, {_METRICS} FROM serving WHERE {_SCORED} AND {_PROD} GROUP BY 1, 2)
SELECT model_version, CAST(row_number() OVER (PARTITION BY model_version ORDER BY MAE DESC, m.zone) AS INTEGER) AS rank,
       m.zone, z.Zone AS zone_name, n, MAE, WAPE
FROM m LEFT JOIN taxi_zones z ON z.LocationID = m.zone"""

PERIOD_COMPARISON_SQL = _SERVING + f""",
p AS (SELECT *, CASE WHEN NOT ({_SCORED}) THEN NULL
                     WHEN prediction_timestamp >= TIMESTAMP '2025-01-26' AND prediction_timestamp < TIMESTAMP '2025-02-01' THEN 'test'
                     WHEN {_PROD} THEN 'production' END AS period FROM serving),
m AS (SELECT model_version, period, {_METRICS} FROM p GROUP BY 1, 2),
l AS (SELECT model_version, period, 'MAE' AS metric, MAE AS v FROM m UNION ALL
      SELECT model_version, period, 'RMSE', RMSE FROM m UNION ALL
      SELECT model_version, period, 'Bias', Bias FROM m UNION ALL
      SELECT model_version, period, 'WAPE', WAPE FROM m),
w AS (SELECT model_version, metric, max(v) FILTER (WHERE period = 'test') AS test_value,
             max(v) FILTER (WHERE period = 'production') AS production_value FROM l GROUP BY 1, 2)
SELECT model_version, metric, test_value, production_value,
       {_R4.format(x='production_value - test_value')} AS difference FROM w"""

INTERVAL_ERRORS_SQL = f"""
SELECT model_version, prediction_timestamp, CAST(count(*) AS BIGINT) AS n_rows,
       avg(abs(predicted_demand - actual_demand)) AS mean_abs_error,
       avg((predicted_demand - actual_demand) ^ 2) AS mean_sq_error, avg(predicted_demand - actual_demand) AS mean_bias,
       CAST(sum(actual_demand) AS BIGINT) AS total_actual
FROM prediction_audit WHERE {_SCORED} GROUP BY 1, 2"""

_ROLLING_CTE = f"""WITH ie AS ({INTERVAL_ERRORS_SQL}),
prod AS (SELECT * FROM ie WHERE {_PROD}),
roll AS (
  SELECT model_version, prediction_timestamp,
         CASE WHEN count(*) OVER w >= 4 THEN avg(mean_abs_error) OVER w END AS rolling_mae,
         CASE WHEN count(*) OVER w >= 4 THEN sqrt(avg(mean_sq_error) OVER w) END AS rolling_rmse,
         CASE WHEN count(*) OVER w >= 4 THEN avg(mean_bias) OVER w END AS rolling_bias
  FROM prod WINDOW w AS (PARTITION BY model_version ORDER BY prediction_timestamp ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)),
lim AS (
  SELECT model_version, median(mean_abs_error) AS baseline_mae, median(mean_abs_error) * 1.15 AS "limit" FROM ie
  WHERE prediction_timestamp >= TIMESTAMP '2025-01-26' AND prediction_timestamp < TIMESTAMP '2025-02-01' GROUP BY 1),
warm AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY prediction_timestamp) AS pos FROM roll)
  WHERE pos > 96)"""

ROLLING_METRICS_SQL = _ROLLING_CTE + """
SELECT * FROM roll"""

CONTROL_LIMIT_SQL = _ROLLING_CTE + """
SELECT * FROM lim"""

PEAK_ROLLING_ERROR_SQL = _ROLLING_CTE + """
SELECT model_version, max(rolling_mae) AS peak_rolling_mae, arg_min(prediction_timestamp, (-rolling_mae, prediction_timestamp))
       AS peak_timestamp
FROM warm WHERE rolling_mae IS NOT NULL GROUP BY 1"""

SUSTAINED_DEGRADATION_SQL = _ROLLING_CTE + """,
x AS (SELECT w.*, coalesce(w.rolling_mae > l."limit", false) AS ex,
             row_number() OVER (PARTITION BY w.model_version ORDER BY prediction_timestamp) AS i
      FROM warm w JOIN lim l USING (model_version)),
r AS (SELECT *, i - coalesce(max(CASE WHEN NOT ex THEN i END) OVER (PARTITION BY model_version ORDER BY prediction_timestamp
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run_position FROM x),
a AS (SELECT * FROM r WHERE ex AND run_position >= 4)
SELECT model_version, prediction_timestamp, rolling_mae, CAST(run_position AS INTEGER) AS run_position,
       min(prediction_timestamp) OVER (PARTITION BY model_version) AS first_alert FROM a"""

ZONE_SUMMARY_SQL = _SERVING + """,
t AS (SELECT model_version, zone, CAST(sum(actual_demand) AS BIGINT) AS total_actual, avg(actual_demand) AS mean_actual,
             CAST(max(actual_demand) AS BIGINT) AS max_actual FROM serving GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY model_version ORDER BY total_actual DESC, zone) AS INTEGER) AS rank FROM t)
SELECT model_version, rank, r.zone, z.Zone AS zone_name, total_actual, mean_actual, max_actual
FROM r LEFT JOIN taxi_zones z ON z.LocationID = r.zone WHERE rank <= 15"""

ZONE_TIMELINE_SQL = _SERVING + """,
t AS (SELECT model_version, zone, sum(actual_demand) AS s FROM serving GROUP BY 1, 2),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY s DESC, zone) AS r FROM t) WHERE r = 1)
SELECT s.model_version, s.prediction_timestamp, s.zone, s.actual_demand, s.predicted_demand
FROM serving s JOIN b ON s.model_version = b.model_version AND s.zone = b.zone"""

AS_OF_CONTEXT_SQL = _SERVING + """,
u AS (SELECT * FROM serving WHERE prediction_timestamp <= TIMESTAMP '2025-02-14 18:00:00'),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version, zone ORDER BY prediction_timestamp DESC) AS r
                     FROM (SELECT DISTINCT model_version, zone, prediction_timestamp FROM u)) WHERE r <= 96)
SELECT u.model_version, u.zone, u.prediction_timestamp, u.predicted_demand, u.actual_demand,
       u.prediction_timestamp = TIMESTAMP '2025-02-14 18:00:00' AS is_current
FROM u JOIN k ON u.model_version = k.model_version AND u.zone = k.zone AND u.prediction_timestamp = k.prediction_timestamp"""

SUBGROUP_METRICS_SQL = _SERVING + f""",
high AS ({demand.TOP_ZONES_SQL}),
rows AS (SELECT * FROM serving WHERE {_SCORED} AND {_PROD}),
g AS (
  SELECT model_version, 'Overall' AS "group", predicted_demand, actual_demand FROM rows
  UNION ALL SELECT model_version, CASE WHEN zone IN (SELECT PULocationID FROM high) THEN 'High-Demand Zones'
                                       ELSE 'Low-Demand Zones' END, predicted_demand, actual_demand FROM rows
  UNION ALL SELECT model_version, CASE WHEN hour(prediction_timestamp) IN (7, 8, 9, 17, 18, 19, 20) THEN 'Peak Hours'
                                       ELSE 'Off-Peak Hours' END, predicted_demand, actual_demand FROM rows)
SELECT model_version, "group", {_METRICS} FROM g GROUP BY 1, 2"""

_E_RAW = "(predicted_demand - actual_demand)"
MONITOR_AUDIT_LOG_SQL = f"""WITH ie AS ({INTERVAL_ERRORS_SQL}),
lim AS (SELECT model_version, median(mean_abs_error) * 1.15 AS "limit" FROM ie
        WHERE prediction_timestamp >= TIMESTAMP '2025-01-26' AND prediction_timestamp < TIMESTAMP '2025-02-01' GROUP BY 1),
prod AS (SELECT * FROM ie WHERE prediction_timestamp >= TIMESTAMP '2025-02-01'),
roll AS (SELECT model_version, prediction_timestamp,
                CASE WHEN count(*) OVER w >= 4 THEN avg(mean_abs_error) OVER w END AS rolling_mae,
                row_number() OVER (PARTITION BY model_version ORDER BY prediction_timestamp) AS pos
         FROM prod WINDOW w AS (PARTITION BY model_version ORDER BY prediction_timestamp
                                ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)),
warm AS (SELECT * FROM roll WHERE pos > 96),
x AS (SELECT w.*, coalesce(w.rolling_mae > l."limit", false) AS ex,
             row_number() OVER (PARTITION BY w.model_version ORDER BY prediction_timestamp) AS i
      FROM warm w JOIN lim l USING (model_version)),
r AS (SELECT *, i - coalesce(max(CASE WHEN NOT ex THEN i END) OVER (PARTITION BY model_version ORDER BY prediction_timestamp
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run_position FROM x),
alerts AS (SELECT model_version, CAST(count(*) AS BIGINT) AS alert_count, min(prediction_timestamp) AS first_alert
           FROM r WHERE ex AND run_position >= 4 GROUP BY 1),
peak AS (SELECT model_version, max(rolling_mae) AS peak_rolling_mae,
                arg_min(prediction_timestamp, (-rolling_mae, prediction_timestamp)) AS peak_timestamp
         FROM warm WHERE rolling_mae IS NOT NULL GROUP BY 1),
overall AS (SELECT model_version, CAST(count(*) AS BIGINT) AS n_rows, {_R4.format(x=f'avg(abs({_E_RAW}))')} AS mae
            FROM prediction_audit WHERE {_SCORED} AND prediction_timestamp >= TIMESTAMP '2025-02-01' GROUP BY 1)
SELECT l.model_version, CAST(coalesce(o.n_rows, 0) AS BIGINT) AS n_rows, o.mae, p.peak_rolling_mae, p.peak_timestamp,
       l."limit", CAST(coalesce(a.alert_count, 0) AS BIGINT) AS alert_count, a.first_alert
FROM lim l LEFT JOIN overall o USING (model_version) LEFT JOIN peak p USING (model_version)
     LEFT JOIN alerts a USING (model_version)"""

_R2 = "floor(({x}) * 100 + 0.5) / 100"
AUDIT_REPLACE_PERIOD_SQL = ("WITH jan AS (" + demand.DEMAND_GRID_SQL + "), feb AS (" + demand.ALIGNED_GRID_SQL + f"""),
h AS (SELECT * FROM jan WHERE timestamp = TIMESTAMP '2025-01-31 23:45:00' AND PULocationID IN (SELECT PULocationID FROM feb)
      UNION ALL SELECT * FROM feb),
f AS (SELECT PULocationID, timestamp, demand, lag(demand) OVER (PARTITION BY PULocationID ORDER BY timestamp) AS fc FROM h),
new AS (SELECT timestamp AS prediction_timestamp, CAST(PULocationID AS BIGINT) AS zone, CAST(NULL AS VARCHAR) AS prediction_horizon,
               {_R2.format(x='greatest(fc, 0)')} AS predicted_demand, CAST(demand AS BIGINT) AS actual_demand,
               {_R2.format(x='greatest(fc, 0) - demand')} AS error, {_R2.format(x='abs(greatest(fc, 0) - demand)')} AS absolute_error,
               'naive_t1' AS model_version
        FROM f WHERE timestamp >= TIMESTAMP '2025-02-01')
SELECT * FROM prediction_audit WHERE prediction_timestamp < TIMESTAMP '2025-02-01'
UNION ALL SELECT * FROM new""")

MONITORING_SUMMARY_SQL = f"""WITH ie AS ({INTERVAL_ERRORS_SQL}),
lim AS (SELECT model_version, median(mean_abs_error) * 1.15 AS lim FROM ie
        WHERE prediction_timestamp >= TIMESTAMP '2025-01-26' AND prediction_timestamp < TIMESTAMP '2025-02-01' GROUP BY 1),
has_prod AS (SELECT DISTINCT model_version FROM prediction_audit WHERE prediction_timestamp >= TIMESTAMP '2025-02-01'),
cur AS (SELECT a.* FROM prediction_audit a
        WHERE a.prediction_timestamp >= TIMESTAMP '2025-02-01' OR a.model_version NOT IN (SELECT model_version FROM has_prod)),
overall AS (SELECT model_version, {_METRICS} FROM cur WHERE {_SCORED} GROUP BY 1),
cie AS (SELECT model_version, prediction_timestamp, avg(abs(predicted_demand - actual_demand)) AS e
        FROM cur WHERE {_SCORED} GROUP BY 1, 2),
roll AS (SELECT model_version, prediction_timestamp,
                CASE WHEN count(*) OVER w >= 4 THEN avg(e) OVER w END AS r,
                row_number() OVER (PARTITION BY model_version ORDER BY prediction_timestamp) AS pos,
                count(*) OVER (PARTITION BY model_version) AS len
         FROM cie WINDOW w AS (PARTITION BY model_version ORDER BY prediction_timestamp ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)),
kept AS (SELECT * FROM roll WHERE len <= 96 OR pos > 96),
rs AS (SELECT model_version, arg_max(r, prediction_timestamp) FILTER (WHERE r IS NOT NULL) AS latest, max(r) AS peak
       FROM kept GROUP BY 1),
counts AS (SELECT model_version, max(prediction_timestamp) AS latest_timestamp, CAST(count(DISTINCT zone) AS BIGINT) AS n_zones
           FROM cur GROUP BY 1),
tot AS (SELECT model_version, CAST(count(*) AS BIGINT) AS total_logged FROM prediction_audit GROUP BY 1),
j AS (SELECT l.model_version, o.MAE, o.RMSE, o.Bias, o.WAPE,
             {_R4.format(x='coalesce(rs.latest, o.MAE)')} AS latest_rolling_mae, {_R4.format(x='rs.peak')} AS peak_rolling_mae,
             {_R4.format(x='l.lim')} AS "limit", c.latest_timestamp, t.total_logged, c.n_zones
      FROM lim l LEFT JOIN overall o USING (model_version) LEFT JOIN rs USING (model_version)
           LEFT JOIN counts c USING (model_version) LEFT JOIN tot t USING (model_version))
SELECT model_version, MAE, RMSE, Bias, WAPE, latest_rolling_mae, peak_rolling_mae, "limit",
       coalesce(peak_rolling_mae > "limit", false) AS is_degraded,
       CASE WHEN coalesce(peak_rolling_mae > "limit", false) THEN 'DEGRADED' ELSE 'HEALTHY' END AS status,
       latest_timestamp, total_logged, n_zones
FROM j"""

SHADOW_PROMOTION_GATE_SQL = f"""WITH names AS (SELECT DISTINCT model_name, version FROM registry_events WHERE event_type = 'register'),
span AS (SELECT model_version, min(prediction_timestamp) AS lo, max(prediction_timestamp) AS hi FROM prediction_audit GROUP BY 1),
tagged AS (SELECT n.model_name, s.* FROM span s JOIN names n ON n.version = s.model_version),
pairs AS (SELECT c.model_name, c.model_version AS champion_version, x.model_version AS challenger_version
          FROM tagged c JOIN tagged x ON c.model_name = x.model_name AND c.model_version <> x.model_version
          WHERE c.lo < TIMESTAMP '2025-02-01' AND x.lo >= TIMESTAMP '2025-02-16' AND x.hi < TIMESTAMP '2025-02-21'),
hold AS (SELECT * FROM prediction_audit WHERE {_SCORED}
         AND prediction_timestamp >= TIMESTAMP '2025-02-16' AND prediction_timestamp < TIMESTAMP '2025-02-21'),
keys AS (SELECT DISTINCT p.*, c.prediction_timestamp, c.zone FROM pairs p
         JOIN hold c ON c.model_version = p.champion_version
         JOIN hold x ON x.model_version = p.challenger_version AND x.prediction_timestamp = c.prediction_timestamp AND x.zone = c.zone),
tot AS (SELECT p.model_name, p.champion_version, a.zone, sum(a.actual_demand) AS t FROM pairs p
        JOIN prediction_audit a ON a.model_version = p.champion_version
        WHERE a.prediction_timestamp >= TIMESTAMP '2025-02-01' AND a.prediction_timestamp < TIMESTAMP '2025-02-16' GROUP BY 1, 2, 3),
high AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name, champion_version ORDER BY t DESC, zone) AS r FROM tot)
         WHERE r <= 52),
side AS (
  SELECT k.model_name, k.champion_version, k.challenger_version, 'c' AS s, h.zone IS NOT NULL AS is_high,
         abs(greatest(a.predicted_demand, 0) - a.actual_demand) AS e
  FROM keys k JOIN hold a ON a.model_version = k.champion_version AND a.prediction_timestamp = k.prediction_timestamp AND a.zone = k.zone
  LEFT JOIN high h ON h.model_name = k.model_name AND h.champion_version = k.champion_version AND h.zone = k.zone
  UNION ALL
  SELECT k.model_name, k.champion_version, k.challenger_version, 'x', h.zone IS NOT NULL,
         abs(greatest(a.predicted_demand, 0) - a.actual_demand)
  FROM keys k JOIN hold a ON a.model_version = k.challenger_version AND a.prediction_timestamp = k.prediction_timestamp AND a.zone = k.zone
  LEFT JOIN high h ON h.model_name = k.model_name AND h.champion_version = k.champion_version AND h.zone = k.zone),
m AS (SELECT model_name, champion_version, challenger_version,
             {_R4.format(x="avg(e) FILTER (WHERE s = 'c')")} AS c, {_R4.format(x="avg(e) FILTER (WHERE s = 'x')")} AS x,
             {_R4.format(x="avg(e) FILTER (WHERE s = 'c' AND is_high)")} AS ch,
             {_R4.format(x="avg(e) FILTER (WHERE s = 'x' AND is_high)")} AS xh
      FROM side GROUP BY 1, 2, 3),
r AS (SELECT *, CASE WHEN c <> 0 THEN (c - x) / c END AS r1, CASE WHEN ch <> 0 THEN (xh - ch) / ch END AS r2 FROM m)
SELECT model_name, champion_version, challenger_version,
       coalesce(r1 >= 0.03, false) AND coalesce(r2 <= 0.02, false) AS promoted, c AS champion_mae, x AS challenger_mae,
       floor(100 * r1 * 100 + 0.5) / 100 AS pct_overall_improvement, ch AS champion_high_zone_mae, xh AS challenger_high_zone_mae,
       floor(100 * r2 * 100 + 0.5) / 100 AS pct_high_zone_regression,
       coalesce(r1 >= 0.03, false) AS passed_overall_threshold, coalesce(r2 <= 0.02, false) AS passed_high_zone_safety
FROM r"""
