"""Production monitoring over a forecast audit log.

The log is first reduced to one row per (model version, timestamp); rolling error,
control limits, degradation runs and peaks are windows over that small series,
partitioned by model version, so no window ever sees log-sized input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import is_number, round_half_up, ts_literal
from gridcast.operators.evaluate import floored_error
from gridcast.spec import DEGRADATION_PCT, DEGRADATION_RUN, MONITOR_MIN_OBS, MONITOR_WINDOW

TS = "prediction_timestamp"
VERSION = "model_version"


def _range(df: DataFrame, start, end, col: str = TS) -> DataFrame:
    if start is not None:
        df = df.where(F.col(col) >= ts_literal(start))
    if end is not None:
        df = df.where(F.col(col) < ts_literal(end))
    return df


def interval_errors(audit: DataFrame, group_col: str = VERSION, forecast: str = "predicted_demand",
                    actual: str = "actual_demand") -> DataFrame:
    """Per (version, timestamp): row count, mean absolute, squared and signed error, total actual.

    The error is recomputed from the stored forecast, without flooring again.
    """
    e = F.col(forecast) - F.col(actual).cast("double")
    return (audit.where(is_number(forecast))
            .groupBy(group_col, TS)
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                 F.avg(F.abs(e)).alias("mean_abs_error"),
                 F.avg(e * e).alias("mean_sq_error"),
                 F.avg(e).alias("mean_bias"),
                 F.sum(F.col(actual)).cast("long").alias("total_actual")))


def trailing_errors(window: int = MONITOR_WINDOW, min_obs: int = MONITOR_MIN_OBS,
                    group_col: str | list[str] = VERSION) -> dict[str, Column]:
    """MAE, RMSE and bias over each row of :func:`interval_errors` and the ``window - 1`` before it.

    They are NULL while fewer than ``min_obs`` rows are there.
    """
    w = Window.partitionBy(group_col).orderBy(TS).rowsBetween(-(window - 1), 0)
    enough = F.count(F.lit(1)).over(w) >= min_obs
    return {"mae": F.when(enough, F.avg("mean_abs_error").over(w)),
            "rmse": F.when(enough, F.sqrt(F.avg("mean_sq_error").over(w))),
            "bias": F.when(enough, F.avg("mean_bias").over(w))}


def rolling_metrics(intervals: DataFrame, window: int = MONITOR_WINDOW, min_obs: int = MONITOR_MIN_OBS,
                    group_col: str = VERSION) -> DataFrame:
    """Trailing MAE, RMSE and bias over ``window`` timestamps (rows), NULL below ``min_obs`` rows."""
    return intervals.select(group_col, TS, *[column.alias(f"rolling_{name}") for name, column in
                                             trailing_errors(window, min_obs, group_col).items()])


def control_limit(intervals: DataFrame, start, end, pct: float = DEGRADATION_PCT,
                  group_col: str = VERSION) -> DataFrame:
    """Per version: median per-timestamp MAE over ``[start, end)`` and the limit ``median x (1 + pct)``."""
    return (_range(intervals, start, end).groupBy(group_col)
            .agg(F.median("mean_abs_error").alias("baseline_mae"))
            .select(group_col, "baseline_mae", (F.col("baseline_mae") * F.lit(1.0 + pct)).alias("limit")))


def after_warm_up(rolling: DataFrame, warm_up: int = MONITOR_WINDOW, group_col: str = VERSION,
                  only_if_longer: bool = False) -> DataFrame:
    """Drop each version's first ``warm_up`` rows (only when it has more, if ``only_if_longer``)."""
    w = Window.partitionBy(group_col).orderBy(TS)
    r = rolling.withColumn("_pos", F.row_number().over(w))
    if only_if_longer:
        r = r.withColumn("_len", F.count(F.lit(1)).over(Window.partitionBy(group_col)))
        return r.where((F.col("_len") <= warm_up) | (F.col("_pos") > warm_up)).drop("_pos", "_len")
    return r.where(F.col("_pos") > warm_up).drop("_pos")


def sustained_degradation(rolling: DataFrame, limits: DataFrame, run: int = DEGRADATION_RUN,
                          warm_up: int = MONITOR_WINDOW, group_col: str = VERSION) -> DataFrame:
    """Timestamps at position ``run`` or later of a run of rolling MAE strictly above the limit.

    A NULL rolling value is not an exceedance and breaks the run.  The run position is the
    distance to the latest non-exceeding row, found with a running max over row numbers.
    """
    r = after_warm_up(rolling, warm_up, group_col).join(limits.select(group_col, "limit"), group_col)
    w = Window.partitionBy(group_col).orderBy(TS)
    exceeded = F.coalesce(F.col("rolling_mae") > F.col("limit"), F.lit(False))
    r = r.withColumn("_i", F.row_number().over(w)).withColumn("_x", exceeded)
    last_break = F.max(F.when(~F.col("_x"), F.col("_i"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    r = r.withColumn("run_position", F.when(F.col("_x"), F.col("_i") - F.coalesce(last_break, F.lit(0))).cast("int"))
    alerts = r.where(F.col("run_position") >= run)
    first = F.min(TS).over(Window.partitionBy(group_col))
    return alerts.select(group_col, TS, "rolling_mae", "run_position", first.alias("first_alert"))


def peak_rolling_error(rolling: DataFrame, warm_up: int = MONITOR_WINDOW, group_col: str = VERSION,
                       only_if_longer: bool = False) -> DataFrame:
    """Largest rolling MAE after warm-up per version and its earliest time."""
    r = after_warm_up(rolling, warm_up, group_col, only_if_longer).where(F.col("rolling_mae").isNotNull())
    best = F.min(F.struct((-F.col("rolling_mae")).alias("neg"), F.col(TS).alias("ts")))
    return (r.groupBy(group_col).agg(best.alias("_b"))
            .select(group_col, (-F.col("_b.neg")).alias("peak_rolling_mae"), F.col("_b.ts").alias("peak_timestamp")))


def monitoring_summary(audit: DataFrame, production_start, baseline_start, baseline_end,
                       window: int = MONITOR_WINDOW, pct: float = DEGRADATION_PCT,
                       group_col: str = VERSION) -> DataFrame:
    """Service health per version with a limit: overall metrics, latest and peak rolling MAE, status, counts.

    Current rows are the version's rows from ``production_start`` (all of them when it has none there).
    The status compares the peak with the rounded limit; it is a health flag, not the run rule.
    """
    usable = is_number("predicted_demand")
    actual = F.col("actual_demand").cast("double")
    plain, floored = F.col("predicted_demand") - actual, floored_error("predicted_demand", "actual_demand")
    when_usable = {"_abs": F.abs(floored), "_sq": floored * floored, "_sum": floored, "_actual": actual}
    # The log is read once, into a row for each timestamp and one for each zone.
    sums = (audit.withColumn("_time", F.col(TS)).groupingSets([[group_col, TS], [group_col, "zone"]], group_col, TS, "zone")
            .agg((F.grouping("zone") == 1).alias("_timed"), F.count(F.lit(1)).alias("_rows"), F.count_if(usable).alias("_n"),
                 F.max("_time").alias("_latest_time"), F.avg(F.when(usable, F.abs(plain))).alias("mean_abs_error"),
                 *[F.sum(F.when(usable, column)).alias(name) for name, column in when_usable.items()]))
    start = ts_literal(production_start)
    in_production = F.max("_latest_time").over(Window.partitionBy(group_col)) >= start
    sums = sums.withColumn("_current", ~in_production | (F.col("_latest_time") >= start))
    sums = sums.withColumn("_series", F.col("_timed") & F.col("_current") & (F.col("_n") > 0))

    keys = [group_col, "_series"]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(TS))
    length = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    kept = F.col("_series") & ((length <= window) | (place > window))
    rolled = sums.withColumn("_rolling", F.when(kept, trailing_errors(window, group_col=keys)["mae"]))

    current = F.col("_timed") & F.col("_current")
    n, abs_sum, sq_sum, error_sum, actual_sum = (F.sum(F.when(current, F.col(name))) for name in ("_n", *when_usable))
    wape = F.when(actual_sum > 0, abs_sum / actual_sum).when(n > 0, F.lit(0.0))
    baseline = (F.col("_timed") & (F.col(TS) >= ts_literal(baseline_start)) & (F.col(TS) < ts_literal(baseline_end)))
    out = (rolled.groupBy(group_col)
           .agg(round_half_up(F.try_divide(abs_sum, n), 4).alias("MAE"), round_half_up(F.sqrt(F.try_divide(sq_sum, n)), 4).alias("RMSE"),
                round_half_up(F.try_divide(error_sum, n), 4).alias("Bias"), round_half_up(wape, 4).alias("WAPE"),
                F.max_by("_rolling", F.when(F.col("_rolling").isNotNull(), F.col(TS))).alias("_latest"), F.max("_rolling").alias("_peak"),
                (F.median(F.when(baseline, F.col("mean_abs_error"))) * F.lit(1.0 + pct)).alias("limit"),
                F.max(F.when(current, F.col(TS))).alias("latest_timestamp"),
                F.sum(F.when(F.col("_timed"), F.col("_rows"))).cast("long").alias("total_logged"),
                F.count_if(~F.col("_timed") & F.col("_current") & F.col("zone").isNotNull()).cast("long").alias("n_zones"))
           .where("limit IS NOT NULL"))
    latest = round_half_up(F.coalesce(F.col("_latest"), F.col("MAE")), 4)
    peak = round_half_up(F.col("_peak"), 4)
    lim = round_half_up(F.col("limit"), 4)
    degraded = F.coalesce(peak > lim, F.lit(False))
    return out.select(group_col, "MAE", "RMSE", "Bias", "WAPE", latest.alias("latest_rolling_mae"),
                      peak.alias("peak_rolling_mae"), lim.alias("limit"), degraded.alias("is_degraded"),
                      F.when(degraded, "DEGRADED").otherwise("HEALTHY").alias("status"),
                      "latest_timestamp", "total_logged", "n_zones")
