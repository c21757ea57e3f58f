"""Leak-free features over a dense grid.

All lag and rolling columns come from one window ``partitionBy(entity).orderBy(time)``,
so Spark plans a single Exchange, Sort and Window for the whole set.  Rolling frames
end one row before the current one, so no feature sees its own bucket or a later one.
Every entity of a dense grid has the same number of rows, so a hot entity does not
make a hot window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import as_datetime, calendar_columns, ts_literal
from gridcast.spec import DEFAULT_SPEC, GridSpec


def _w(spec: GridSpec):
    return Window.partitionBy(spec.entity).orderBy(spec.time)


def lag_columns(spec: GridSpec = DEFAULT_SPEC, lags=None) -> list[Column]:
    w = _w(spec)
    return [F.lag(F.col(spec.value), k).over(w).cast("double").alias(f"lag_{k}") for k in (lags or spec.lags)]


def trend_column(spec: GridSpec = DEFAULT_SPEC) -> Column:
    w = _w(spec)
    return (F.lag(F.col(spec.value), 1).over(w) - F.lag(F.col(spec.value), 2).over(w)).cast("double").alias(
        "demand_trend_15m")


def rolling_mean_column(n: int, spec: GridSpec = DEFAULT_SPEC) -> Column:
    frame = _w(spec).rowsBetween(-n, -1)
    return F.avg(F.col(spec.value).cast("double")).over(frame).alias(f"rolling_mean_{n}")


def rolling_std_column(n: int, spec: GridSpec = DEFAULT_SPEC) -> Column:
    frame = _w(spec).rowsBetween(-n, -1)
    return F.coalesce(F.stddev_samp(F.col(spec.value).cast("double")).over(frame), F.lit(0.0)).alias(
        f"rolling_std_{n}")


def calendar_features(grid: DataFrame, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    return grid.select(spec.entity, spec.time, *calendar_columns(spec.time, spec.bucket_minutes))


def lag_features(grid: DataFrame, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    return grid.select(spec.entity, spec.time, spec.value, *lag_columns(spec))


def trend_feature(grid: DataFrame, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    return grid.select(spec.entity, spec.time, trend_column(spec))


def rolling_mean(grid: DataFrame, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    return grid.select(spec.entity, spec.time, *[rolling_mean_column(n, spec) for n in spec.rolling])


def rolling_std(grid: DataFrame, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    return grid.select(spec.entity, spec.time, *[rolling_std_column(n, spec) for n in spec.rolling])


def feature_table(grid: DataFrame, spec: GridSpec = DEFAULT_SPEC, drop_burn_in: bool = True) -> DataFrame:
    """Grid plus the model inputs in fixed order; optionally drop rows without the longest lag."""
    cal = calendar_columns(spec.time, spec.bucket_minutes)
    w = _w(spec)
    lags = [F.lag(F.col(spec.value), k).over(w).cast("double").alias(f"_lag_{k}") for k in sorted({1, 2, *spec.lags})]
    roll = [f(n, spec) for n in spec.rolling for f in (rolling_mean_column, rolling_std_column)]
    base = grid.select(spec.time, spec.entity, spec.value, *cal, *lags, *roll)
    roll = [name for n in spec.rolling for name in (f"rolling_mean_{n}", f"rolling_std_{n}")]
    ordered = [spec.time, spec.entity, spec.value, "hour", "minute", "dayofweek", "is_weekend",
               "time_slot_of_day"] + [F.col(f"_lag_{k}").alias(f"lag_{k}") for k in spec.lags]
    extra = []
    if 1 in spec.lags and 2 in spec.lags:
        extra = [(F.col("_lag_1") - F.col("_lag_2")).alias("demand_trend_15m")]
    out = base.select(*ordered, *extra, *roll)
    if drop_burn_in:
        out = out.where(F.col(spec.longest_lag).isNotNull())
    return out


def drop_burn_in(grid: DataFrame, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows whose longest lag exists, with that lag."""
    k = max(spec.lags)
    w = _w(spec)
    return (grid.select(spec.entity, spec.time, spec.value,
                        F.lag(F.col(spec.value), k).over(w).cast("double").alias(f"lag_{k}"))
            .where(F.col(f"lag_{k}").isNotNull()))


def incremental_features(history: DataFrame, new_grid: DataFrame, new_start, spec: GridSpec = DEFAULT_SPEC,
                         history_days: int = 7) -> DataFrame:
    """Features for a new period from its grid plus only the tail of the previous period.

    The tail (``history_days`` before ``new_start``, entities of the new grid only) is
    filtered before the window, because Catalyst cannot push a time filter through it.
    """
    start = as_datetime(new_start)
    tail_start = start - dt.timedelta(days=history_days)
    tail = (history.where((F.col(spec.time) >= ts_literal(tail_start)) & (F.col(spec.time) < ts_literal(start)))
            .join(new_grid.select(spec.entity).distinct(), spec.entity, "left_semi")
            .select(spec.entity, spec.time, spec.value))
    both = tail.unionByName(new_grid.select(spec.entity, spec.time, spec.value))
    return feature_table(both, spec, drop_burn_in=False).where(F.col(spec.time) >= ts_literal(start))
