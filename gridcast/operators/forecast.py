"""Baseline forecasters over a dense grid.

* naive: the entity's previous bucket;
* moving average: mean of the previous ``n`` buckets;
* seasonal: training mean of the entity at the same weekday and slot, else the
  entity's mean, else the overall mean, floored at 0.

Each returns ``(entity, time, value, forecast)`` for buckets in ``[start, end)``.
History is cut to what the window needs before the window runs, since a time
filter cannot be pushed below a window partitioned by entity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import as_datetime, slot_of_day, ts_literal
from gridcast.spec import DEFAULT_SPEC, GridSpec


def _range(df: DataFrame, col: str, start, end) -> DataFrame:
    return df.where((F.col(col) >= ts_literal(start)) & (F.col(col) < ts_literal(end)))


def _with_history(grid: DataFrame, start, end, buckets: int, spec: GridSpec) -> DataFrame:
    lo = as_datetime(start) - dt.timedelta(minutes=buckets * spec.bucket_minutes)
    return _range(grid, spec.time, lo, end)


def naive_forecast(grid: DataFrame, start, end, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    """Forecast = the entity's value one row earlier."""
    w = Window.partitionBy(spec.entity).orderBy(spec.time)
    g = _with_history(grid, start, end, 1, spec)
    out = g.select(spec.entity, spec.time, spec.value,
                   F.lag(F.col(spec.value), 1).over(w).cast("double").alias("forecast"))
    return _range(out, spec.time, start, end)


def moving_average_forecast(grid: DataFrame, start, end, window: int = 4,
                            spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    """Forecast = mean of the entity's ``window`` previous rows (current one excluded)."""
    w = Window.partitionBy(spec.entity).orderBy(spec.time).rowsBetween(-window, -1)
    g = _with_history(grid, start, end, window, spec)
    out = g.select(spec.entity, spec.time, spec.value,
                   F.avg(F.col(spec.value).cast("double")).over(w).alias("forecast"))
    return _range(out, spec.time, start, end)


def seasonal_profile(grid: DataFrame, train_start, train_end, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    """Training means at three levels: (entity, weekday, slot), entity, overall.

    One grouping-sets aggregation produces all three, tagged by ``level``.
    """
    train = _range(grid, spec.time, train_start, train_end).select(
        spec.entity,
        F.weekday(spec.time).cast("int").alias("dayofweek"),
        slot_of_day(spec.time, spec.bucket_minutes).alias("time_slot_of_day"),
        F.col(spec.value).cast("double").alias("_v"),
    )
    agg = train.groupingSets(
        [[spec.entity, "dayofweek", "time_slot_of_day"], [spec.entity], []],
        spec.entity, "dayofweek", "time_slot_of_day",
    ).agg(F.avg("_v").alias("mean_demand"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "slot").when(F.col("_gid") == 3, "zone").otherwise("overall"))
    return agg.select(level.alias("level"), F.col(spec.entity).cast("int").alias(spec.entity),
                      "dayofweek", "time_slot_of_day", "mean_demand")


def seasonal_lookup(rows: DataFrame, profile: DataFrame, time_col: str, entity_col: str,
                    spec: GridSpec = DEFAULT_SPEC, floor: bool = True) -> DataFrame:
    """Add ``forecast``: slot mean, else entity mean, else overall mean (floored at 0).

    The overall mean is a single number of the fitted profile and enters as a scalar subquery;
    the two keyed levels are joined (profile sizes depend on entities, not events,
    so adaptive execution may broadcast them).
    """
    slot = profile.where(F.col("level") == "slot").select(
        F.col(spec.entity).alias("_pe"), F.col("dayofweek").alias("_pd"),
        F.col("time_slot_of_day").alias("_ps"), F.col("mean_demand").alias("_slot_mean"))
    zone = profile.where(F.col("level") == "zone").select(
        F.col(spec.entity).alias("_ze"), F.col("mean_demand").alias("_zone_mean"))
    overall = profile.where(F.col("level") == "overall").select(F.max("mean_demand")).scalar()
    r = rows.withColumn("_d", F.weekday(time_col).cast("int")).withColumn(
        "_s", slot_of_day(time_col, spec.bucket_minutes))
    r = r.join(slot, (F.col(entity_col) == F.col("_pe")) & (F.col("_d") == F.col("_pd"))
               & (F.col("_s") == F.col("_ps")), "left")
    r = r.join(zone, F.col(entity_col) == F.col("_ze"), "left")
    f = F.coalesce(F.col("_slot_mean"), F.col("_zone_mean"), overall)
    if floor:
        f = F.when(f.isNull(), f).otherwise(F.greatest(f, F.lit(0.0)))
    return r.withColumn("forecast", f).drop("_d", "_s", "_pe", "_pd", "_ps", "_slot_mean", "_ze", "_zone_mean")


def seasonal_forecast(grid: DataFrame, profile: DataFrame, start, end, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    rows = _range(grid, spec.time, start, end).select(spec.entity, spec.time, spec.value)
    return seasonal_lookup(rows, profile, spec.time, spec.entity, spec).select(
        spec.entity, spec.time, spec.value, "forecast")
