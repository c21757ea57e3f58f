"""Grid, feature and baseline jobs of the demand study."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators import evaluate as ev
from gridcast.operators import features as fe
from gridcast.operators import forecast as fc
from gridcast.operators import grid as gr
from gridcast.functions.columns import as_datetime, ts_literal
from gridcast.plans import calendar as cal
from gridcast.sources.store import cut_lineage, new_run_dir, write_partitioned
from gridcast.sources.tables import read_table, read_trips
from gridcast.spec import DEFAULT_SPEC, HIGH_DEMAND_K

SPEC = DEFAULT_SPEC


# -- grids --------------------------------------------------------------------
def study_grid(spark: SparkSession, data_dir: str, start=cal.STUDY_START, end=cal.STUDY_END) -> DataFrame:
    """Dense zone x 15-minute grid of distinct trip requests over ``[start, end)``."""
    return gr.demand_grid(read_trips(spark, data_dir), start, end, SPEC)


def january_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return study_grid(spark, data_dir, *cal.JANUARY)


def february_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """February grid on January's zones."""
    trips = read_trips(spark, data_dir)
    jan_zones = (gr.valid_events(trips, *cal.JANUARY).select(SPEC.entity).distinct())
    return gr.aligned_grid(trips, jan_zones, *cal.FEBRUARY, spec=SPEC)


def scan_events(spark: SparkSession, data_dir: str, columns=("trip_id", "request_datetime", "PULocationID"),
                start=cal.STUDY_START, end=cal.STUDY_END) -> DataFrame:
    """Chosen columns of the raw trips with request time in ``[start, end)`` (bound pushed to the scan)."""
    t = F.col("request_datetime")
    return (read_trips(spark, data_dir).where((t >= ts_literal(start)) & (t < ts_literal(end)))
            .select(*columns))


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per zone and bucket over the study period, where any occurred."""
    trips = read_trips(spark, data_dir).select("trip_id", "request_datetime", SPEC.entity)
    valid = gr.valid_events(trips, cal.STUDY_START, cal.STUDY_END)
    return gr.bucket_counts(valid, SPEC)


def store_grid(spark: SparkSession, grid: DataFrame, job: str) -> DataFrame:
    """Write a grid partitioned by date and read it back."""
    path = new_run_dir(spark, job)
    write_partitioned(grid.withColumn("date", F.to_date(SPEC.time)), path, "date")
    return spark.read.parquet(path).select(SPEC.entity, SPEC.time, SPEC.value)


def build_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """January grid (every zone seen x every bucket, zero-filled), stored and read back."""
    return store_grid(spark, january_grid(spark, data_dir), "demand_grid")


def build_aligned_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """February grid on January's zones, stored, with its completeness report stored beside it."""
    path = new_run_dir(spark, "aligned_grid")
    grid = february_aligned(spark, data_dir)
    write_partitioned(grid.withColumn("date", F.to_date(SPEC.time)), os.path.join(path, "grid"), "date")
    stored = spark.read.parquet(os.path.join(path, "grid")).select(SPEC.entity, SPEC.time, SPEC.value)
    gr.grid_completeness(stored, SPEC).write.mode("overwrite").parquet(os.path.join(path, "report"))
    return stored


def grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.grid_completeness(february_aligned(spark, data_dir), SPEC)


def union_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.union_periods(january_grid(spark, data_dir), february_aligned(spark, data_dir))


def restrict_zones(spark: SparkSession, data_dir: str, service_zone: str = "Core Zone") -> DataFrame:
    """Trips picked up in zones whose service_zone is exactly ``service_zone``."""
    zones = read_table(spark, data_dir, "taxi_zones")
    chosen = zones.where(F.col("service_zone") == F.lit(service_zone)).select(
        F.col("LocationID").alias(SPEC.entity))
    trips = read_trips(spark, data_dir).select("trip_id", "request_datetime", SPEC.entity)
    return gr.restrict_entities(trips, chosen, SPEC.entity).select("trip_id", "request_datetime", SPEC.entity)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.chronological_split(study_grid(spark, data_dir), cal.SPLIT_BOUNDS, SPEC)


def retrain_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.retrain_windows(study_grid(spark, data_dir), cal.RETRAIN_CUTOFF, cal.RETRAIN_TRAIN_DAYS,
                              cal.RETRAIN_HOLDOUT_DAYS, spec=SPEC)


# -- features -----------------------------------------------------------------
def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.calendar_features(study_grid(spark, data_dir), SPEC)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.lag_features(study_grid(spark, data_dir), SPEC)


def trend_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.trend_feature(study_grid(spark, data_dir), SPEC)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.rolling_mean(study_grid(spark, data_dir), SPEC)


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.rolling_std(study_grid(spark, data_dir), SPEC)


def drop_burn_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.drop_burn_in(study_grid(spark, data_dir), SPEC)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.feature_table(study_grid(spark, data_dir), SPEC)


def february_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """February features with the last week of January as history."""
    return fe.incremental_features(january_grid(spark, data_dir), february_aligned(spark, data_dir),
                                   cal.FEBRUARY[0], SPEC, history_days=7)


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return february_features(spark, data_dir)


# -- baselines ----------------------------------------------------------------
def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.naive_forecast(study_grid(spark, data_dir), *cal.TEST, spec=SPEC)


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.moving_average_forecast(study_grid(spark, data_dir), *cal.TEST, window=4, spec=SPEC)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.seasonal_profile(study_grid(spark, data_dir), *cal.TRAIN, spec=SPEC)


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = study_grid(spark, data_dir)
    profile = fc.seasonal_profile(grid, *cal.TRAIN, spec=SPEC)
    return fc.seasonal_forecast(grid, profile, *cal.TEST, spec=SPEC)


def baseline_forecasts(grid: DataFrame, start, end) -> DataFrame:
    """Long form (model, entity, time, demand, forecast) of the three baselines on ``[start, end)``."""
    profile = fc.seasonal_profile(grid, *cal.TRAIN, spec=SPEC)
    parts = [
        fc.naive_forecast(grid, start, end, SPEC).withColumn("model", F.lit("naive")),
        fc.seasonal_forecast(grid, profile, start, end, SPEC).withColumn("model", F.lit("seasonal")),
        fc.moving_average_forecast(grid, start, end, 4, SPEC).withColumn("model", F.lit("moving_average")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive, seasonal and moving-average forecasts on the test days, gain over naive."""
    grid = cut_lineage(study_grid(spark, data_dir), spark, "grid")
    return ev.model_comparison(baseline_forecasts(grid, *cal.TEST), baseline="naive")


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 52 busiest zones of the training period (the high-demand group)."""
    return top_zones_of(study_grid(spark, data_dir))


def top_zones_of(grid: DataFrame) -> DataFrame:
    return ev.top_entities(grid, HIGH_DEMAND_K, SPEC.entity, SPEC.value, *cal.TRAIN, time_col=SPEC.time)


# -- expected results in SQL (DuckDB) ---------------------------------------------------
# Each constant states in plain SQL what the job of the same name returns, over
# tables registered under their own names.  Tests compare the jobs with them.

def _grid_sql(start: str, end: str, zones_from: str | None = None) -> str:
    zones = zones_from or f"""
      SELECT DISTINCT PULocationID FROM trip_records
      WHERE request_datetime IS NOT NULL AND PULocationID IS NOT NULL
        AND request_datetime >= TIMESTAMP '{start}' AND request_datetime < TIMESTAMP '{end}'"""
    return f"""
    valid AS (
      SELECT trip_id, request_datetime, PULocationID FROM trip_records
      WHERE request_datetime IS NOT NULL AND PULocationID IS NOT NULL
        AND request_datetime >= TIMESTAMP '{start}' AND request_datetime < TIMESTAMP '{end}'),
    counts AS (
      SELECT PULocationID,
             date_trunc('hour', request_datetime) + to_minutes(CAST(minute(request_datetime) // 15 * 15 AS BIGINT)) AS timestamp,
             count(DISTINCT trip_id) AS demand
      FROM valid GROUP BY 1, 2),
    zones AS ({zones}),
    buckets AS (
      SELECT unnest(generate_series(TIMESTAMP '{start}', TIMESTAMP '{end}' - INTERVAL 15 MINUTE, INTERVAL 15 MINUTE)) AS timestamp),
    grid AS (
      SELECT z.PULocationID, b.timestamp, CAST(coalesce(c.demand, 0) AS BIGINT) AS demand
      FROM zones z CROSS JOIN buckets b LEFT JOIN counts c ON c.PULocationID = z.PULocationID AND c.timestamp = b.timestamp)"""


STUDY_GRID_CTE = "WITH" + _grid_sql("2025-01-01", "2025-03-01")
JANUARY_GRID_CTE = "WITH" + _grid_sql("2025-01-01", "2025-02-01")

BUCKET_COUNTS_SQL = STUDY_GRID_CTE + """
SELECT PULocationID, timestamp, CAST(demand AS BIGINT) AS demand FROM counts"""

DEMAND_GRID_SQL = JANUARY_GRID_CTE + """
SELECT PULocationID, timestamp, demand FROM grid"""

ALIGNED_GRID_SQL = "WITH" + _grid_sql("2025-02-01", "2025-03-01", """
      SELECT DISTINCT PULocationID FROM trip_records
      WHERE request_datetime IS NOT NULL AND PULocationID IS NOT NULL
        AND request_datetime >= TIMESTAMP '2025-01-01' AND request_datetime < TIMESTAMP '2025-02-01'""") + """
SELECT PULocationID, timestamp, demand FROM grid"""

GRID_COMPLETENESS_SQL = ALIGNED_GRID_SQL.replace("""
SELECT PULocationID, timestamp, demand FROM grid""", """,
    per_key AS (SELECT PULocationID, timestamp, count(*) AS n FROM grid GROUP BY 1, 2)
SELECT CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(DISTINCT PULocationID) AS BIGINT) AS n_zones,
       CAST(count(DISTINCT timestamp) AS BIGINT) AS n_buckets,
       CAST(count(DISTINCT PULocationID) * count(DISTINCT timestamp) AS BIGINT) AS expected_rows,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       sum(n) = count(DISTINCT PULocationID) * count(DISTINCT timestamp) AND max(n) <= 1 AS complete
FROM per_key""")

UNION_PERIODS_SQL = ("WITH jan AS (" + DEMAND_GRID_SQL + "), feb AS (" + ALIGNED_GRID_SQL + """)
SELECT * FROM jan UNION ALL SELECT * FROM feb""")

SCAN_EVENTS_SQL = """
SELECT trip_id, request_datetime, PULocationID FROM trip_records
WHERE request_datetime >= TIMESTAMP '2025-01-01' AND request_datetime < TIMESTAMP '2025-03-01'"""

RESTRICT_ZONES_SQL = """
SELECT t.trip_id, t.request_datetime, t.PULocationID FROM trip_records t
WHERE t.PULocationID IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Core Zone')"""

CHRONOLOGICAL_SPLIT_SQL = STUDY_GRID_CTE + """
SELECT PULocationID, timestamp, demand,
       CASE WHEN timestamp < TIMESTAMP '2025-01-21' THEN 'train'
            WHEN timestamp < TIMESTAMP '2025-01-26' THEN 'validation' ELSE 'test' END AS split
FROM grid WHERE timestamp >= TIMESTAMP '2025-01-01' AND timestamp < TIMESTAMP '2025-02-01'"""

RETRAIN_WINDOWS_SQL = STUDY_GRID_CTE + """
SELECT PULocationID, timestamp, demand,
       CASE WHEN timestamp < TIMESTAMP '2025-02-16' THEN 'train' ELSE 'holdout' END AS role
FROM grid WHERE timestamp >= TIMESTAMP '2025-02-01' AND timestamp < TIMESTAMP '2025-02-21'"""

_CAL = """CAST(hour(timestamp) AS INTEGER) AS hour, CAST(minute(timestamp) AS INTEGER) AS minute,
       CAST(isodow(timestamp) - 1 AS INTEGER) AS dayofweek,
       CAST(CASE WHEN isodow(timestamp) - 1 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(hour(timestamp) * 4 + minute(timestamp) // 15 AS INTEGER) AS time_slot_of_day"""
_W = "OVER (PARTITION BY PULocationID ORDER BY timestamp"
_FEATURES = f"""timestamp, PULocationID, demand, {_CAL},
       CAST(lag(demand, 1) {_W}) AS DOUBLE) AS lag_1, CAST(lag(demand, 2) {_W}) AS DOUBLE) AS lag_2,
       CAST(lag(demand, 4) {_W}) AS DOUBLE) AS lag_4, CAST(lag(demand, 8) {_W}) AS DOUBLE) AS lag_8,
       CAST(lag(demand, 96) {_W}) AS DOUBLE) AS lag_96, CAST(lag(demand, 672) {_W}) AS DOUBLE) AS lag_672,
       CAST(lag(demand, 1) {_W}) - lag(demand, 2) {_W}) AS DOUBLE) AS demand_trend_15m,
       avg(demand) {_W} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_mean_4,
       coalesce(stddev_samp(demand) {_W} ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), 0) AS rolling_std_4,
       avg(demand) {_W} ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rolling_mean_8,
       coalesce(stddev_samp(demand) {_W} ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING), 0) AS rolling_std_8"""

FEATURE_ROWS_CTE = STUDY_GRID_CTE + f""",
    feats AS (SELECT {_FEATURES} FROM grid)"""

CALENDAR_FEATURES_SQL = STUDY_GRID_CTE + f"""
SELECT PULocationID, timestamp, {_CAL} FROM grid"""

LAG_FEATURES_SQL = FEATURE_ROWS_CTE + """
SELECT PULocationID, timestamp, demand, lag_1, lag_2, lag_4, lag_8, lag_96, lag_672 FROM feats"""

TREND_FEATURE_SQL = FEATURE_ROWS_CTE + """
SELECT PULocationID, timestamp, demand_trend_15m FROM feats"""

ROLLING_MEAN_SQL = FEATURE_ROWS_CTE + """
SELECT PULocationID, timestamp, rolling_mean_4, rolling_mean_8 FROM feats"""

ROLLING_STD_SQL = FEATURE_ROWS_CTE + """
SELECT PULocationID, timestamp, rolling_std_4, rolling_std_8 FROM feats"""

DROP_BURN_IN_SQL = FEATURE_ROWS_CTE + """
SELECT PULocationID, timestamp, demand, lag_672 FROM feats WHERE lag_672 IS NOT NULL"""

FEATURE_TABLE_SQL = FEATURE_ROWS_CTE + """
SELECT * FROM feats WHERE lag_672 IS NOT NULL"""

INCREMENTAL_FEATURES_SQL = ("WITH jan AS (" + DEMAND_GRID_SQL + "), feb AS (" + ALIGNED_GRID_SQL + f"""),
    grid AS (
      SELECT * FROM jan WHERE timestamp >= TIMESTAMP '2025-01-25' AND PULocationID IN (SELECT PULocationID FROM feb)
      UNION ALL SELECT * FROM feb),
    feats AS (SELECT {_FEATURES} FROM grid)
SELECT * FROM feats WHERE timestamp >= TIMESTAMP '2025-02-01'""")

NAIVE_FORECAST_SQL = FEATURE_ROWS_CTE + """
SELECT PULocationID, timestamp, demand, lag_1 AS forecast FROM feats
WHERE timestamp >= TIMESTAMP '2025-01-26' AND timestamp < TIMESTAMP '2025-02-01'"""

MOVING_AVERAGE_FORECAST_SQL = FEATURE_ROWS_CTE + """
SELECT PULocationID, timestamp, demand, rolling_mean_4 AS forecast FROM feats
WHERE timestamp >= TIMESTAMP '2025-01-26' AND timestamp < TIMESTAMP '2025-02-01'"""

_PROFILE = """
    train AS (
      SELECT PULocationID, CAST(isodow(timestamp) - 1 AS INTEGER) AS dayofweek,
             CAST(hour(timestamp) * 4 + minute(timestamp) // 15 AS INTEGER) AS time_slot_of_day, demand
      FROM grid WHERE timestamp >= TIMESTAMP '{s}' AND timestamp < TIMESTAMP '{e}'),
    prof AS (
      SELECT 'slot' AS level, PULocationID, dayofweek, time_slot_of_day, avg(demand) AS mean_demand
        FROM train GROUP BY 2, 3, 4
      UNION ALL SELECT 'zone', PULocationID, NULL, NULL, avg(demand) FROM train GROUP BY 2
      UNION ALL SELECT 'overall', NULL, NULL, NULL, avg(demand) FROM train)"""

SEASONAL_PROFILE_SQL = STUDY_GRID_CTE + "," + _PROFILE.format(s="2025-01-08", e="2025-01-21") + """
SELECT * FROM prof"""

_SEASONAL_LOOKUP = """
    SELECT g.PULocationID, g.timestamp, g.demand,
           greatest(coalesce(s.mean_demand, z.mean_demand, (SELECT mean_demand FROM prof WHERE level = 'overall')), 0)
             AS forecast
    FROM grid g
    LEFT JOIN prof s ON s.level = 'slot' AND s.PULocationID = g.PULocationID
         AND s.dayofweek = isodow(g.timestamp) - 1 AND s.time_slot_of_day = hour(g.timestamp) * 4 + minute(g.timestamp) // 15
    LEFT JOIN prof z ON z.level = 'zone' AND z.PULocationID = g.PULocationID
    WHERE g.timestamp >= TIMESTAMP '{s}' AND g.timestamp < TIMESTAMP '{e}'"""

SEASONAL_FORECAST_SQL = (STUDY_GRID_CTE + "," + _PROFILE.format(s="2025-01-08", e="2025-01-21")
                         + _SEASONAL_LOOKUP.format(s="2025-01-26", e="2025-02-01"))

_R4 = "floor({x} * 10000 + 0.5) / 10000"
MODEL_COMPARISON_SQL = (FEATURE_ROWS_CTE + "," + _PROFILE.format(s="2025-01-08", e="2025-01-21") + """,
    seasonal AS (""" + _SEASONAL_LOOKUP.format(s="2025-01-26", e="2025-02-01") + """),
    test AS (SELECT * FROM feats WHERE timestamp >= TIMESTAMP '2025-01-26' AND timestamp < TIMESTAMP '2025-02-01'),
    f AS (
      SELECT 'naive' AS model, demand, lag_1 AS forecast FROM test
      UNION ALL SELECT 'seasonal', demand, forecast FROM seasonal
      UNION ALL SELECT 'moving_average', demand, rolling_mean_4 FROM test),
    m AS (
      SELECT model, """ + _R4.format(x="avg(abs(greatest(forecast, 0) - demand))") + """ AS MAE,
             """ + _R4.format(x="sqrt(avg((greatest(forecast, 0) - demand) ^ 2))") + """ AS RMSE,
             """ + _R4.format(x="avg(greatest(forecast, 0) - demand)") + """ AS Bias,
             """ + _R4.format(x="CASE WHEN sum(demand) > 0 THEN sum(abs(greatest(forecast, 0) - demand)) / sum(demand) ELSE 0 END") + """ AS WAPE
      FROM f WHERE forecast IS NOT NULL GROUP BY model)
SELECT model, MAE, RMSE, Bias, WAPE,
       CASE WHEN (SELECT MAE FROM m WHERE model = 'naive') = 0 THEN NULL
            ELSE floor(100 * ((SELECT MAE FROM m WHERE model = 'naive') - MAE) / (SELECT MAE FROM m WHERE model = 'naive') * 100 + 0.5) / 100
       END AS improvement_pct
FROM m""")

TOP_ZONES_SQL = STUDY_GRID_CTE + """,
    tot AS (SELECT PULocationID, CAST(sum(demand) AS BIGINT) AS total_demand FROM grid
            WHERE timestamp >= TIMESTAMP '2025-01-08' AND timestamp < TIMESTAMP '2025-01-21' GROUP BY 1),
    r AS (SELECT CAST(row_number() OVER (ORDER BY total_demand DESC, PULocationID) AS INTEGER) AS rank,
                 PULocationID, total_demand FROM tot)
SELECT * FROM r WHERE rank <= 52"""


# -- weekly backtest ------------------------------------------------------------
BACKTEST_START = "2025-01-08"


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin backtest: each week from January 8 to the study's end, the last one cut short, tests three forecasts.

    naive (previous bucket), moving_average (mean of the previous four) and seasonal_naive
    (same bucket one week earlier) need only earlier buckets, so one feature pass serves every
    cutoff; metrics and the gain over naive are computed per (week, model) in one aggregation.
    """
    start = as_datetime(BACKTEST_START)
    end = as_datetime(cal.STUDY_END)
    feats = fe.feature_table(study_grid(spark, data_dir), SPEC)
    t = F.col(SPEC.time)
    rows = feats.where((t >= ts_literal(start)) & (t < ts_literal(end)))
    week = F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(
        F.floor(F.datediff(F.to_date(t), F.lit(start.date())) / 7).cast("int") * 7)
    long = rows.select(week.alias("week_start"), F.col(SPEC.value).alias("demand"), F.explode(F.array(
        F.struct(F.lit("naive").alias("model"), F.col("lag_1").alias("forecast")),
        F.struct(F.lit("moving_average").alias("model"), F.col("rolling_mean_4").alias("forecast")),
        F.struct(F.lit("seasonal_naive").alias("model"), F.col("lag_672").alias("forecast")),
    )).alias("_m")).select("week_start", "demand", "_m.model", "_m.forecast")
    m = (ev.scored_rows(long, "forecast").groupBy("week_start", "model")
         .agg(*ev.metric_aggs("forecast", "demand")))
    base = F.max(F.when(F.col("model") == "naive", F.col("MAE"))).over(Window.partitionBy("week_start"))
    gain = F.when(base == 0, F.lit(None).cast("double")).otherwise(
        F.floor(F.lit(100.0) * (base - F.col("MAE")) / base * 100 + 0.5) / 100)
    return m.select("week_start", "model", "n", "MAE", "RMSE", "Bias", "WAPE", gain.alias("improvement_pct"))


WEEKLY_BACKTEST_SQL = FEATURE_ROWS_CTE + """,
rows AS (SELECT * FROM feats WHERE timestamp >= TIMESTAMP '2025-01-08' AND timestamp < TIMESTAMP '2025-03-01'),
l AS (SELECT TIMESTAMP '2025-01-08' + to_days(CAST(floor(datediff('day', DATE '2025-01-08', CAST(timestamp AS DATE)) / 7) * 7 AS INTEGER))
             AS week_start, demand, m.model, m.forecast
      FROM rows, LATERAL (SELECT 'naive' AS model, lag_1 AS forecast UNION ALL SELECT 'moving_average', rolling_mean_4
                          UNION ALL SELECT 'seasonal_naive', lag_672) m),
m AS (SELECT week_start, model, CAST(count(*) AS BIGINT) AS n,
             floor(avg(abs(greatest(forecast, 0) - demand)) * 10000 + 0.5) / 10000 AS MAE,
             floor(sqrt(avg((greatest(forecast, 0) - demand) ^ 2)) * 10000 + 0.5) / 10000 AS RMSE,
             floor(avg(greatest(forecast, 0) - demand) * 10000 + 0.5) / 10000 AS Bias,
             floor((CASE WHEN sum(demand) > 0 THEN sum(abs(greatest(forecast, 0) - demand)) / sum(demand) ELSE 0 END)
                   * 10000 + 0.5) / 10000 AS WAPE
      FROM l WHERE forecast IS NOT NULL AND NOT isnan(forecast) GROUP BY 1, 2)
SELECT week_start, model, n, MAE, RMSE, Bias, WAPE,
       CASE WHEN max(MAE) FILTER (WHERE model = 'naive') OVER (PARTITION BY week_start) = 0 THEN NULL
            ELSE floor(100.0 * (max(MAE) FILTER (WHERE model = 'naive') OVER (PARTITION BY week_start) - MAE)
                       / max(MAE) FILTER (WHERE model = 'naive') OVER (PARTITION BY week_start) * 100 + 0.5) / 100 END
         AS improvement_pct
FROM m"""
