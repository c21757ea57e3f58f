"""Forecast accuracy: metrics, rankings, subgroups and model comparisons.

Metrics follow one rule: with ``p = max(0, forecast)`` and ``e = p - actual``,
MAE = mean |e|, RMSE = sqrt(mean e^2), Bias = mean e and WAPE = sum |e| / sum actual
(0 when that sum is not positive), each rounded half up to 4 decimals.  Rows whose
forecast is NULL or NaN are skipped.  Everything is one grouped aggregation; groups
that overlap are produced by exploding group labels, not by repeated passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import is_number, round_half_up, ts_literal
from gridcast.spec import HIGH_DEMAND_K, PEAK_HOURS


def floored_error(forecast: str, actual: str) -> Column:
    return F.greatest(F.col(forecast), F.lit(0.0)) - F.col(actual).cast("double")


def metric_aggs(forecast: str = "predicted_demand", actual: str = "actual_demand", digits: int = 4,
                with_n: bool = True, names=("MAE", "RMSE", "Bias", "WAPE")) -> list[Column]:
    """Aggregate expressions for n, MAE, RMSE, Bias and WAPE on floored forecasts."""
    e = floored_error(forecast, actual)
    abs_sum = F.sum(F.abs(e))
    act_sum = F.sum(F.col(actual).cast("double"))
    wape = F.when(act_sum > 0, abs_sum / act_sum).otherwise(F.lit(0.0))
    out = []
    if with_n:
        out.append(F.count(F.lit(1)).cast("long").alias("n"))
    out += [
        round_half_up(F.avg(F.abs(e)), digits).alias(names[0]),
        round_half_up(F.sqrt(F.avg(e * e)), digits).alias(names[1]),
        round_half_up(F.avg(e), digits).alias(names[2]),
        round_half_up(wape, digits).alias(names[3]),
    ]
    return out


def scored_rows(df: DataFrame, forecast: str = "predicted_demand") -> DataFrame:
    """Rows with a usable forecast (neither NULL nor NaN)."""
    return df.where(is_number(forecast))


def forecast_metrics(audit: DataFrame, group_cols=("model_version",), forecast: str = "predicted_demand",
                     actual: str = "actual_demand") -> DataFrame:
    return scored_rows(audit, forecast).groupBy(*group_cols).agg(*metric_aggs(forecast, actual))


def serving_versions(audit: DataFrame, before) -> DataFrame:
    """Model versions that logged anything before ``before`` (the serving line, not shadows)."""
    return (audit.where(F.col("prediction_timestamp") < ts_literal(before))
            .select("model_version").distinct())


def top_entities(grid: DataFrame, k: int = HIGH_DEMAND_K, entity: str = "PULocationID", value: str = "demand",
                 start=None, end=None, time_col: str = "timestamp") -> DataFrame:
    """The k entities with most total value in ``[start, end)``, ranked (ties by smaller id).

    ``orderBy(...).limit(k)`` plans as a distributed top-k; only k rows are ranked in one task.
    """
    g = grid
    if start is not None:
        g = g.where(F.col(time_col) >= ts_literal(start))
    if end is not None:
        g = g.where(F.col(time_col) < ts_literal(end))
    totals = g.groupBy(entity).agg(F.sum(value).cast("long").alias("total_demand"))
    top = totals.orderBy(F.col("total_demand").desc(), F.col(entity).asc()).limit(k)
    w = Window.orderBy(F.col("total_demand").desc(), F.col(entity).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), entity, "total_demand")


def subgroup_metrics(rows: DataFrame, high_entities: DataFrame, entity_col: str = "zone",
                     time_col: str = "prediction_timestamp", group_cols=("model_version",),
                     forecast: str = "predicted_demand", actual: str = "actual_demand",
                     peak_hours=PEAK_HOURS) -> DataFrame:
    """Metrics for Overall, High/Low-Demand Zones and Peak/Off-Peak Hours in one aggregation.

    ``high_entities`` has at most k rows (a top-k result), so it is broadcast.
    """
    high = F.broadcast(high_entities.select(F.col(high_entities.columns[0]).cast("long").alias("_h")).distinct())
    r = scored_rows(rows, forecast).join(high, F.col(entity_col).cast("long") == F.col("_h"), "left")
    is_high = F.col("_h").isNotNull()
    is_peak = F.hour(time_col).isin(list(peak_hours))
    labels = F.array(
        F.lit("Overall"),
        F.when(is_high, "High-Demand Zones").otherwise("Low-Demand Zones"),
        F.when(is_peak, "Peak Hours").otherwise("Off-Peak Hours"),
    )
    return (r.withColumn("group", F.explode(labels))
            .groupBy(*group_cols, "group").agg(*metric_aggs(forecast, actual)))


def model_comparison(forecasts: DataFrame, baseline: str = "naive", model_col: str = "model",
                     forecast: str = "forecast", actual: str = "demand") -> DataFrame:
    """Metrics per model (long form ``model, forecast, actual``) and percent MAE gain over ``baseline``.

    The gain uses the rounded MAEs, has 2 decimals and is NULL when the baseline MAE is 0
    (0 for every model when the baseline is absent).
    """
    m = scored_rows(forecasts, forecast).groupBy(model_col).agg(*metric_aggs(forecast, actual, with_n=False))
    base = F.max(F.when(F.col(model_col) == baseline, F.col("MAE"))).over(Window.partitionBy())
    present = F.max(F.when(F.col(model_col) == baseline, F.lit(1))).over(Window.partitionBy())
    gain = F.when(present.isNull(), F.lit(0.0)).when(base == 0, F.lit(None).cast("double")).otherwise(
        round_half_up(F.lit(100.0) * (base - F.col("MAE")) / base, 2))
    return m.select(model_col, "MAE", "RMSE", "Bias", "WAPE", gain.alias("improvement_pct"))


def period_comparison(rows: DataFrame, periods: list[tuple[str, object, object]], before: str = "test",
                      after: str = "production", group_col: str = "model_version",
                      time_col: str = "prediction_timestamp", forecast: str = "predicted_demand",
                      actual: str = "actual_demand") -> DataFrame:
    """Per group and metric: value in the first period, in the second, and the change.

    A value is NULL where the group has no usable forecast in that period; every group of ``rows`` is returned.
    """
    label = None
    for name, s, e in periods:
        cond = (F.col(time_col) >= ts_literal(s)) & (F.col(time_col) < ts_literal(e))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    m = (rows.withColumn("_period", F.when(is_number(forecast), label))
         .groupBy(group_col, "_period").agg(*metric_aggs(forecast, actual, with_n=False)))
    long = m.select(group_col, "_period", F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in ("MAE", "RMSE", "Bias", "WAPE")
    ])).alias("_m")).select(group_col, "_period", "_m.metric", "_m.value")
    wide = long.groupBy(group_col, "metric").agg(
        F.max(F.when(F.col("_period") == before, F.col("value"))).alias("test_value"),
        F.max(F.when(F.col("_period") == after, F.col("value"))).alias("production_value"),
    )
    return wide.select(group_col, "metric", "test_value", "production_value",
                       round_half_up(F.col("production_value") - F.col("test_value"), 4).alias("difference"))


def error_distribution(rows: DataFrame, group_col: str = "model_version", forecast: str = "predicted_demand",
                       actual: str = "actual_demand") -> DataFrame:
    """Box-plot statistics of unclipped absolute error per group.

    Exact percentiles are computed per group from (value -> count) maps, then the 1.5 IQR
    fences are joined back to find whiskers and outliers in a second aggregation.
    """
    x = scored_rows(rows, forecast).select(group_col, F.abs(F.col(forecast) - F.col(actual)).alias("x"))
    q = x.groupBy(group_col).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("x").alias("mean"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(group_col, "n", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    j = x.join(q.select(group_col, lo.alias("_lo"), hi.alias("_hi")), group_col)
    fences = j.groupBy(group_col).agg(
        F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("upper_whisker"),
        F.count(F.when((F.col("x") < F.col("_lo")) | (F.col("x") > F.col("_hi")), 1)).cast("long").alias("outliers"),
    )
    return q.join(fences, group_col).select(group_col, "n", "mean", "q1", "median", "q3", "lower_whisker",
                                            "upper_whisker", "outliers")


def entity_error_ranking(rows: DataFrame, names: DataFrame, group_col: str = "model_version",
                         entity_col: str = "zone", forecast: str = "predicted_demand",
                         actual: str = "actual_demand") -> DataFrame:
    """Per (group, entity): n, MAE and WAPE, a display name, ranked worst first within the group."""
    m = (scored_rows(rows, forecast).groupBy(group_col, entity_col).agg(*metric_aggs(forecast, actual))
         .select(group_col, entity_col, "n", "MAE", "WAPE"))
    nm = names.select(F.col("LocationID").cast("long").alias("_id"), F.col("Zone").alias("zone_name"))
    w = Window.partitionBy(group_col).orderBy(F.col("MAE").desc(), F.col(entity_col).asc())
    return (m.join(nm, F.col(entity_col) == F.col("_id"), "left")
            .select(group_col, F.row_number().over(w).cast("int").alias("rank"), entity_col, "zone_name", "n",
                    "MAE", "WAPE"))
