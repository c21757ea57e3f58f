"""Profiling, exploration and drift jobs of the demand study."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import ts_literal
from gridcast.operators import drift as dr
from gridcast.operators import features as fe
from gridcast.operators import grid as gr
from gridcast.operators import profile as pr
from gridcast.plans import calendar as cal
from gridcast.plans import demand
from gridcast.plans.demand import STUDY_GRID_CTE
from gridcast.sources.store import cut_lineage, new_run_dir
from gridcast.sources.tables import read_table, read_trips

# Display names of the provider codes in the trip table.
PROVIDER_NAMES = {"HX0101": "Northline", "HX0102": "Swiftcar", "HX0103": "Metro Hail", "HX0104": "Ridepool"}


# -- raw trips ------------------------------------------------------------------
def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.table_profile(read_table(spark, data_dir, "trip_records"))


def boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.boundary_audit(read_trips(spark, data_dir), cal.STUDY_START, cal.STUDY_END)


def provider_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.category_share(read_trips(spark, data_dir), "hvfhs_license_num", PROVIDER_NAMES)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.trip_quality_report(read_trips(spark, data_dir), cal.STUDY_START, cal.STUDY_END)


def approx_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = gr.valid_events(read_trips(spark, data_dir), cal.STUDY_START, cal.STUDY_END)
    return pr.approx_distinct_per_day(valid)


# -- the grid -------------------------------------------------------------------
def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.daily_totals(demand.study_grid(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.hourly_profile(demand.study_grid(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.weekday_profile(demand.study_grid(spark, data_dir))


def weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.weekend_profile(demand.study_grid(spark, data_dir))


def day_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.day_comparison(demand.study_grid(spark, data_dir), cal.SPECIAL_DAY, cal.ORDINARY_DAY)


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.pareto_curve(demand.study_grid(spark, data_dir))


def demand_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.demand_distribution(demand.study_grid(spark, data_dir))


def demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.demand_histogram(demand.study_grid(spark, data_dir), bins=100)


def zone_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.entity_dispersion(demand.study_grid(spark, data_dir))


def approx_zone_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.approx_percentiles(demand.study_grid(spark, data_dir))


# -- drift ----------------------------------------------------------------------
def drift_samples(spark: SparkSession, data_dir: str, grid: DataFrame | None = None,
                  also: tuple[str, ...] = ()) -> DataFrame:
    """Training-period feature rows (January 8-20) and February feature rows, told apart by ``is_current``.

    February's incremental features equal the full two-month feature table restricted to
    January's zones (same counts, same history), so both samples come from one feature pass.
    ``grid`` is the study grid if it is at hand, ``also`` names further columns to keep.
    """
    grid = cut_lineage(demand.study_grid(spark, data_dir), spark, "grid") if grid is None else grid
    t = F.col("timestamp")
    in_january = grid.where((t < ts_literal(cal.JANUARY[1])) & (F.col("demand") > 0)).select("PULocationID").distinct()
    feats = fe.feature_table(grid).join(in_january.withColumn("_known", F.lit(True)), "PULocationID", "left")
    current = (t >= ts_literal(cal.FEBRUARY[0])) & (t < ts_literal(cal.FEBRUARY[1]))
    reference = (t >= ts_literal(cal.TRAIN[0])) & (t < ts_literal(cal.TRAIN[1]))
    return feats.where(reference | current & F.col("_known")).select(*also, *dr.DRIFT_FEATURES, current.alias(dr.CURRENT))


def psi(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.psi_of_counts(dr.value_counts(drift_samples(spark, data_dir)))


def approx_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = drift_samples(spark, data_dir)
    ref, cur = (samples.where(side).drop(dr.CURRENT) for side in (~F.col(dr.CURRENT), F.col(dr.CURRENT)))
    return dr.psi(ref, cur, approx_accuracy=100000)


def ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.ks_of_counts(cut_lineage(dr.value_counts(drift_samples(spark, data_dir)), spark, "drift"))


def drift_report_of(samples: DataFrame) -> DataFrame:
    """PSI and KS of :func:`drift_samples`, which are read once."""
    counts = cut_lineage(dr.value_counts(samples), samples.sparkSession, "drift")
    return dr.drift_report(dr.psi_of_counts(counts), dr.ks_of_counts(counts))


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift report, stored with the comparison periods."""
    report = drift_report_of(drift_samples(spark, data_dir))
    path = new_run_dir(spark, "drift_report")
    (report.withColumn("reference_period", F.lit(f"{cal.TRAIN[0]}/{cal.TRAIN[1]}"))
     .withColumn("current_period", F.lit(f"{cal.FEBRUARY[0]}/{cal.FEBRUARY[1]}"))
     .write.parquet(path))
    return spark.read.parquet(path).select("feature", "psi", "psi_status", "ks_statistic", "ks_p_value",
                                           "drift_detected", "overall_status")


def feature_drift_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the model inputs within each high-demand zone, beside the zone's mean demand before and after.

    It tells drift that all zones share from drift of the few zones whose demand has changed.
    """
    zone = "PULocationID"
    grid = cut_lineage(demand.study_grid(spark, data_dir), spark, "grid")
    high = demand.top_zones_of(grid).select(zone)
    # A top-k list, so it can be sent to every task.
    samples = cut_lineage(drift_samples(spark, data_dir, grid, also=(zone, "demand")).join(F.broadcast(high), zone, "left_semi"), spark, "drift")
    current = F.col(dr.CURRENT)
    means = samples.groupBy(zone).agg(F.avg(F.when(~current, F.col("demand"))).alias("reference_demand"),
                                      F.avg(F.when(current, F.col("demand"))).alias("current_demand"))
    # A busy zone without trips in January has no current sample and isn't compared.
    means = means.where("reference_demand IS NOT NULL AND current_demand IS NOT NULL")
    counts = cut_lineage(dr.value_counts(samples, groups=(zone,)), spark, "drift")
    return (dr.psi_of_counts(counts, groups=(zone,)).join(dr.ks_of_counts(counts, groups=(zone,)), [zone, "feature"]).join(means, zone)
            .select(zone, "feature", "psi", dr.psi_band().alias("psi_status"), "ks_statistic", "ks_p_value", "drift_detected",
                    "reference_demand", "current_demand"))


# -- expected results in SQL (DuckDB) ---------------------------------------------------------

_R4 = "floor(({x}) * 10000 + 0.5) / 10000"

BOUNDARY_AUDIT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE request_datetime IS NULL) AS BIGINT) AS null_time_rows,
       min(request_datetime) AS min_request, max(request_datetime) AS max_request,
       CAST(count(*) FILTER (WHERE request_datetime < TIMESTAMP '2025-01-01' OR request_datetime >= TIMESTAMP '2025-03-01') AS BIGINT)
         AS outside_rows,
       CASE WHEN count(request_datetime) > 0 THEN {_R4.format(x="100.0 * count(*) FILTER (WHERE request_datetime < TIMESTAMP '2025-01-01' OR request_datetime >= TIMESTAMP '2025-03-01') / count(request_datetime)")} END AS outside_pct,
       CAST(count(DISTINCT PULocationID) AS BIGINT) AS distinct_zones
FROM trip_records"""

PROVIDER_SHARE_SQL = f"""
SELECT hvfhs_license_num,
       CASE hvfhs_license_num WHEN 'HX0101' THEN 'Northline' WHEN 'HX0102' THEN 'Swiftcar'
            WHEN 'HX0103' THEN 'Metro Hail' WHEN 'HX0104' THEN 'Ridepool' END AS provider_name,
       CAST(count(*) AS BIGINT) AS trip_count,
       {_R4.format(x="100.0 * count(*) / (SELECT count(*) FROM trip_records)")} AS market_share_pct
FROM trip_records GROUP BY 1"""

TRIP_QUALITY_REPORT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT trip_id) AS BIGINT) AS distinct_trips,
       CAST(count(*) - count(DISTINCT trip_id) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE request_datetime IS NULL) AS BIGINT) AS null_time,
       CAST(count(*) FILTER (WHERE PULocationID IS NULL) AS BIGINT) AS null_zone,
       CAST(count(*) FILTER (WHERE PULocationID IN (264, 265)) AS BIGINT) AS unknown_zone,
       CAST(count(*) FILTER (WHERE base_passenger_fare < 0) AS BIGINT) AS negative_fare,
       CAST(count(*) FILTER (WHERE pickup_datetime < request_datetime) AS BIGINT) AS pickup_before_request,
       CAST(count(*) FILTER (WHERE request_datetime < TIMESTAMP '2025-01-01' OR request_datetime >= TIMESTAMP '2025-03-01') AS BIGINT)
         AS out_of_period
FROM trip_records"""

DAILY_TOTALS_SQL = STUDY_GRID_CTE + """
SELECT CAST(timestamp AS DATE) AS date, CAST(sum(demand) AS BIGINT) AS total_demand FROM grid GROUP BY 1"""

HOURLY_PROFILE_SQL = STUDY_GRID_CTE + """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, avg(demand) AS mean_demand FROM grid GROUP BY 1"""

WEEKDAY_PROFILE_SQL = STUDY_GRID_CTE + """
SELECT CAST(isodow(timestamp) - 1 AS INTEGER) AS dayofweek, dayname(timestamp) AS day_name, avg(demand) AS mean_demand
FROM grid GROUP BY 1, 2"""

WEEKEND_PROFILE_SQL = STUDY_GRID_CTE + """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, avg(demand) FILTER (WHERE isodow(timestamp) <= 5) AS weekday_mean,
       avg(demand) FILTER (WHERE isodow(timestamp) >= 6) AS weekend_mean FROM grid GROUP BY 1"""

DAY_COMPARISON_SQL = STUDY_GRID_CTE + """
SELECT CAST(hour(timestamp) AS INTEGER) AS hour,
       avg(demand) FILTER (WHERE CAST(timestamp AS DATE) = DATE '2025-01-19') AS special_mean,
       avg(demand) FILTER (WHERE CAST(timestamp AS DATE) = DATE '2025-01-12') AS ordinary_mean
FROM grid WHERE CAST(timestamp AS DATE) IN (DATE '2025-01-19', DATE '2025-01-12') GROUP BY 1"""

PARETO_CURVE_SQL = STUDY_GRID_CTE + """,
t AS (SELECT PULocationID, CAST(sum(demand) AS BIGINT) AS total_demand FROM grid GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY total_demand DESC, PULocationID) AS rank,
             sum(total_demand) OVER (ORDER BY total_demand DESC, PULocationID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(total_demand) OVER () AS total, count(*) OVER () AS n FROM t)
SELECT CAST(rank AS INTEGER) AS rank, PULocationID, total_demand,
       CASE WHEN total > 0 THEN 100.0 * cum / total END AS cum_share_pct,
       rank <= greatest(1, floor(0.2 * n)) AS in_top_fifth FROM r"""

DEMAND_DISTRIBUTION_SQL = STUDY_GRID_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n_cells, CAST(count(*) FILTER (WHERE demand = 0) AS BIGINT) AS zero_cells,
       100.0 * count(*) FILTER (WHERE demand = 0) / count(*) AS zero_pct,
       quantile_cont(demand, 0.5) AS p50, quantile_cont(demand, 0.9) AS p90, quantile_cont(demand, 0.99) AS p99
FROM grid"""

DEMAND_HISTOGRAM_SQL = STUDY_GRID_CTE + """,
x AS (SELECT CAST(demand AS DOUBLE) AS x FROM grid WHERE demand > 0),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 100 AS w FROM x),
b AS (SELECT CASE WHEN r.w > 0 THEN least(CAST(floor((x - r.lo) / r.w) AS INTEGER), 99) ELSE 0 END AS bin FROM x, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY 1),
s AS (SELECT CAST(unnest(range(100)) AS INTEGER) AS bin FROM r WHERE r.lo IS NOT NULL)
SELECT s.bin, r.lo + s.bin * r.w AS lower, r.lo + s.bin * r.w + r.w AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM s CROSS JOIN r LEFT JOIN c ON c.bin = s.bin"""

ZONE_DISPERSION_SQL = STUDY_GRID_CTE + """
SELECT PULocationID, avg(demand) AS mean_demand, stddev_samp(demand) AS std_demand,
       CASE WHEN avg(demand) <> 0 THEN var_samp(demand) / avg(demand) END AS variance_to_mean,
       CASE WHEN avg(demand) <> 0 THEN stddev_samp(demand) / avg(demand) END AS cv
FROM grid GROUP BY 1"""

# Column profile of the raw trip table, in stored column order.
TABLE_PROFILE_SQL = """
WITH cols AS (SELECT column_name, column_index, data_type FROM (DESCRIBE trip_records) t(column_name, data_type, n, k, d, e)
              POSITIONAL JOIN (SELECT unnest(range(1, 27)) AS column_index)),
u AS (UNPIVOT (SELECT """ + ", ".join(f"count(\"{c}\") AS \"{c}\"" for c in (
    "trip_id", "hvfhs_license_num", "dispatching_base_num", "originating_base_num", "request_datetime",
    "on_scene_datetime", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_miles",
    "trip_time", "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips",
    "driver_pay", "shared_request_flag", "shared_match_flag", "access_a_ride_flag", "wav_request_flag",
    "wav_match_flag", "cbd_congestion_fee")) + """ FROM trip_records) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
n AS (SELECT count(*) AS rows FROM trip_records)
SELECT CAST(c.column_index AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE lower(c.data_type) END AS data_type,
       CAST(n.rows AS BIGINT) AS row_count, CAST(n.rows - u.non_null AS BIGINT) AS null_count,
       CASE WHEN n.rows > 0 THEN floor(100.0 * (n.rows - u.non_null) / n.rows * 10000 + 0.5) / 10000 END AS null_pct
FROM cols c JOIN u USING (column_name), n"""

_DRIFT_CTE = ("WITH ref_rows AS (" + demand.FEATURE_TABLE_SQL + """),
cur_rows AS (""" + demand.INCREMENTAL_FEATURES_SQL + """),
ref AS (SELECT feature, round(value, 9) AS value FROM (
          UNPIVOT (SELECT CAST(lag_1 AS DOUBLE) AS lag_1, CAST(lag_96 AS DOUBLE) AS lag_96,
                          CAST(rolling_mean_4 AS DOUBLE) AS rolling_mean_4, CAST(hour AS DOUBLE) AS hour,
                          CAST(dayofweek AS DOUBLE) AS dayofweek FROM ref_rows
                   WHERE timestamp >= TIMESTAMP '2025-01-08' AND timestamp < TIMESTAMP '2025-01-21')
          ON COLUMNS(*) INTO NAME feature VALUE value) WHERE value IS NOT NULL AND NOT isnan(value)),
cur AS (SELECT feature, round(value, 9) AS value FROM (
          UNPIVOT (SELECT CAST(lag_1 AS DOUBLE) AS lag_1, CAST(lag_96 AS DOUBLE) AS lag_96,
                          CAST(rolling_mean_4 AS DOUBLE) AS rolling_mean_4, CAST(hour AS DOUBLE) AS hour,
                          CAST(dayofweek AS DOUBLE) AS dayofweek FROM cur_rows)
          ON COLUMNS(*) INTO NAME feature VALUE value) WHERE value IS NOT NULL AND NOT isnan(value)),
features AS (SELECT unnest(['lag_1', 'lag_96', 'rolling_mean_4', 'hour', 'dayofweek']) AS feature)""")

_PSI_CORE = """,
e AS (SELECT feature, list_sort(list_distinct(list_transform(
          quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]), lambda x: round(x, 9)))) AS edges
      FROM ref GROUP BY 1),
cuts AS (SELECT feature, len(edges) AS ne, edges[2:len(edges) - 1] AS cuts FROM e WHERE len(edges) >= 2),
binned AS (SELECT s.feature, s.side, len(list_filter(c.cuts, lambda x: x <= s.value)) AS bin
           FROM (SELECT *, 'e' AS side FROM ref UNION ALL SELECT *, 'a' FROM cur) s JOIN cuts c USING (feature)),
cnt AS (SELECT feature, side, bin, count(*) AS n FROM binned GROUP BY 1, 2, 3),
spine AS (SELECT c.feature, sd.side, b.bin FROM cuts c, (SELECT unnest(['e', 'a']) AS side) sd,
          LATERAL (SELECT unnest(range(0, c.ne - 1)) AS bin) b),
filled AS (SELECT sp.*, coalesce(cnt.n, 0) AS n FROM spine sp LEFT JOIN cnt USING (feature, side, bin)),
sh AS (SELECT *, sum(n) OVER (PARTITION BY feature, side) AS tot FROM filled),
cl AS (SELECT *, least(greatest(CASE WHEN tot > 0 THEN n / tot END, 0.0001), 1) AS s FROM sh),
nm AS (SELECT *, s / sum(s) OVER (PARTITION BY feature, side) AS p FROM cl),
w AS (SELECT feature, bin, max(p) FILTER (WHERE side = 'a') AS a, max(p) FILTER (WHERE side = 'e') AS e,
             max(tot) FILTER (WHERE side = 'a') AS na, max(tot) FILTER (WHERE side = 'e') AS nr FROM nm GROUP BY 1, 2),
ps AS (SELECT feature, sum((a - e) * ln(a / e)) AS psi, min(na) AS na, min(nr) AS nr FROM w GROUP BY 1),
psi AS (SELECT f.feature, CASE WHEN ps.na > 0 AND ps.nr > 0 THEN floor(ps.psi * 10000 + 0.5) / 10000 ELSE 0.0 END AS psi
        FROM features f LEFT JOIN ps USING (feature))"""

PSI_SQL = _DRIFT_CTE + _PSI_CORE + """
SELECT * FROM psi"""

_KS_CORE = """,
c AS (SELECT feature, value, count(*) FILTER (WHERE side = 'r') AS cr, count(*) FILTER (WHERE side = 'c') AS cc
      FROM (SELECT *, 'r' AS side FROM ref UNION ALL SELECT *, 'c' FROM cur) GROUP BY 1, 2),
cdf AS (SELECT feature,
               sum(cr) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 / sum(cr) OVER (PARTITION BY feature) AS fr,
               sum(cc) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 / sum(cc) OVER (PARTITION BY feature) AS fc,
               sum(cr) OVER (PARTITION BY feature) AS n, sum(cc) OVER (PARTITION BY feature) AS m FROM c),
d AS (SELECT feature, max(abs(fr - fc)) AS d, max(n) AS n, max(m) AS m FROM cdf GROUP BY 1),
z AS (SELECT feature, d, d * sqrt(n * m / (n + m)) AS z FROM d),
p AS (SELECT z.feature, z.d, CASE WHEN z.z < 0.2 THEN 1.0 ELSE least(greatest(2 * sum(
          (CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END) * exp(-2 * k * k * z.z * z.z)), 0), 1) END AS p
      FROM z, (SELECT unnest(range(1, 101)) AS k) GROUP BY z.feature, z.d, z.z),
ks AS (SELECT f.feature, floor(p.d * 10000 + 0.5) / 10000 AS ks_statistic, floor(p.p * 1000000 + 0.5) / 1000000 AS ks_p_value,
              coalesce(p.p < 0.05 AND p.d > 0.1, false) AS drift_detected
       FROM features f LEFT JOIN p USING (feature))"""

KS_TEST_SQL = _DRIFT_CTE + _KS_CORE + """
SELECT * FROM ks"""

DRIFT_REPORT_SQL = ("WITH psi AS (" + PSI_SQL + "), ksr AS (" + KS_TEST_SQL + """)
SELECT psi.feature, psi.psi,
       CASE WHEN psi.psi >= 0.25 THEN 'Significant Drift' WHEN psi.psi >= 0.10 THEN 'Moderate Shift' ELSE 'Stable' END AS psi_status,
       ksr.ks_statistic, ksr.ks_p_value, ksr.drift_detected,
       CASE WHEN max(CASE WHEN psi.psi >= 0.25 OR ksr.drift_detected THEN 1 ELSE 0 END) OVER () = 1 THEN 'WARNING'
            ELSE 'STABLE' END AS overall_status
FROM psi LEFT JOIN ksr USING (feature)""")

_ZONE_VALUES = """
  SELECT PULocationID || ' ' || feature AS feature, round(value, 9) AS value FROM (
    UNPIVOT (SELECT PULocationID, CAST(lag_1 AS DOUBLE) AS lag_1, CAST(lag_96 AS DOUBLE) AS lag_96,
                    CAST(rolling_mean_4 AS DOUBLE) AS rolling_mean_4, CAST(hour AS DOUBLE) AS hour,
                    CAST(dayofweek AS DOUBLE) AS dayofweek FROM {rows})
    ON COLUMNS(* EXCLUDE PULocationID) INTO NAME feature VALUE value) WHERE value IS NOT NULL AND NOT isnan(value)"""

# The same statements as for all zones together, with a zone's feature as the feature.
FEATURE_DRIFT_BY_ZONE_SQL = ("WITH top AS (" + demand.TOP_ZONES_SQL + "), all_ref AS (" + demand.FEATURE_TABLE_SQL + """),
all_cur AS (""" + demand.INCREMENTAL_FEATURES_SQL + """),
zones AS (SELECT PULocationID FROM top WHERE PULocationID IN (SELECT PULocationID FROM all_cur)),
ref_rows AS (SELECT * FROM all_ref WHERE timestamp >= TIMESTAMP '2025-01-08' AND timestamp < TIMESTAMP '2025-01-21'
             AND PULocationID IN (SELECT PULocationID FROM zones)),
cur_rows AS (SELECT * FROM all_cur WHERE PULocationID IN (SELECT PULocationID FROM zones)),
ref AS (""" + _ZONE_VALUES.format(rows="ref_rows") + "), cur AS (" + _ZONE_VALUES.format(rows="cur_rows") + """),
pairs AS (SELECT PULocationID, unnest(['lag_1', 'lag_96', 'rolling_mean_4', 'hour', 'dayofweek']) AS name FROM zones),
features AS (SELECT PULocationID || ' ' || name AS feature FROM pairs)""" + _PSI_CORE + _KS_CORE + """
SELECT pairs.PULocationID, pairs.name AS feature, psi.psi,
       CASE WHEN psi.psi >= 0.25 THEN 'Significant Drift' WHEN psi.psi >= 0.10 THEN 'Moderate Shift' ELSE 'Stable' END AS psi_status,
       ks.ks_statistic, ks.ks_p_value, ks.drift_detected,
       (SELECT avg(demand) FROM ref_rows r WHERE r.PULocationID = pairs.PULocationID) AS reference_demand,
       (SELECT avg(demand) FROM cur_rows r WHERE r.PULocationID = pairs.PULocationID) AS current_demand
FROM pairs JOIN psi ON psi.feature = pairs.PULocationID || ' ' || pairs.name JOIN ks ON ks.feature = psi.feature""")
