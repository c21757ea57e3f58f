"""From events to a dense demand grid.

``bucket_counts`` counts distinct event ids per (entity, bucket) where anything
happened; ``dense_grid`` fills every bucket of every entity with 0 where
nothing did.  Lags count rows, so features need the dense form.

Scale notes: events are read with only the three columns needed, the time bound
is pushed into the Parquet scan, and the distinct count is planned by Spark as a
partial aggregation on (entity, bucket, id) followed by a count per
(entity, bucket), so a hot entity spreads over all of its buckets.  Gaps are filled
between one count and the next, so events are read once and no list of buckets is joined.  The
grid's size is entities x buckets, independent of event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import as_datetime, floor_to_bucket, ts_literal
from gridcast.spec import DEFAULT_SPEC, GridSpec


def valid_events(events: DataFrame, start, end, time_col: str = "request_datetime",
                 entity_col: str = "PULocationID") -> DataFrame:
    """Events with a time and an entity, and time in ``[start, end)``."""
    cond = F.col(time_col).isNotNull() & F.col(entity_col).isNotNull()
    if start is not None:
        cond &= F.col(time_col) >= ts_literal(start)
    if end is not None:
        cond &= F.col(time_col) < ts_literal(end)
    return events.where(cond)


def bucket_counts(events: DataFrame, spec: GridSpec = DEFAULT_SPEC, time_col: str = "request_datetime",
                  id_col: str = "trip_id") -> DataFrame:
    """Distinct ``id_col`` per (entity, bucket start); only buckets with events appear."""
    return (events
            .select(F.col(spec.entity), floor_to_bucket(time_col, spec.bucket_minutes).alias(spec.time),
                    F.col(id_col))
            .groupBy(spec.entity, spec.time)
            .agg(F.countDistinct(id_col).cast("long").alias(spec.value)))


def dense_grid(counts: DataFrame, start, end, entities: DataFrame | None = None,
               spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    """Zero-filled grid over ``[start, end)`` from counts with one row per (entity, bucket).

    ``entities`` gives the series to keep (one column named like the entity);
    by default every entity present in ``counts``.  Counts of other entities or
    outside the range vanish.
    """
    s, e = as_datetime(start), as_datetime(end)
    n = int((e - s).total_seconds() // (spec.bucket_minutes * 60))
    if n <= 0:
        raise ValueError("empty grid range")
    inside = (F.col(spec.time) >= ts_literal(s)) & (F.col(spec.time) < ts_literal(e))
    if entities is not None:
        counts = entities.select(spec.entity).distinct().join(counts.where(inside), spec.entity, "left")
    minute = F.datediff(spec.time, F.lit(s.date())) * 1440 + F.hour(spec.time) * 60 + F.minute(spec.time) - (s.hour * 60 + s.minute)
    at = F.coalesce(F.when(inside, F.floor(minute / spec.bucket_minutes)).cast("int"), F.lit(-1))
    # Counts are few beside the grid they become, so adaptive execution would pack them into one task.  A fixed number of
    # partitions spreads the grid, and windows over its entities need no further shuffle.
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = counts.select(spec.entity, at.alias("_at"), spec.value).repartition(parts, spec.entity)
    # Each count stands for its own bucket and the empty ones up to the next count, the first one also for those before it.
    series = Window.partitionBy(spec.entity).orderBy("_at")
    first = F.when(F.lag("_at").over(series).isNull(), F.lit(0)).otherwise(F.greatest("_at", F.lit(0)))
    last = F.coalesce(F.lead("_at").over(series), F.lit(n)) - 1
    rows = rows.select("*", first.alias("_first"), last.alias("_last")).where("_last >= _first")
    return (rows.select(spec.entity, "_at", spec.value, F.explode(F.sequence("_first", "_last")).alias("_i"))
            .select(spec.entity,
                    (ts_literal(s) + F.make_dt_interval(F.lit(0), F.lit(0), F.col("_i") * spec.bucket_minutes)).alias(spec.time),
                    F.when(F.col("_i") == F.col("_at"), F.coalesce(F.col(spec.value), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(spec.value)))


def demand_grid(events: DataFrame, start, end, spec: GridSpec = DEFAULT_SPEC,
                time_col: str = "request_datetime", id_col: str = "trip_id",
                entities: DataFrame | None = None) -> DataFrame:
    """Events -> valid events in range -> counts -> dense grid (entities default to those seen)."""
    valid = valid_events(events.select(id_col, time_col, spec.entity), start, end, time_col, spec.entity)
    counts = bucket_counts(valid, spec, time_col, id_col)
    return dense_grid(counts, start, end, entities, spec)


def aligned_grid(events: DataFrame, reference_grid_or_entities: DataFrame, start, end,
                 spec: GridSpec = DEFAULT_SPEC, time_col: str = "request_datetime",
                 id_col: str = "trip_id") -> DataFrame:
    """A new period's grid on a previous period's entities: newcomers dropped, silent ones zero."""
    entities = reference_grid_or_entities.select(spec.entity).distinct()
    valid = valid_events(events.select(id_col, time_col, spec.entity), start, end, time_col, spec.entity)
    counts = bucket_counts(valid.join(entities, spec.entity, "left_semi"), spec, time_col, id_col)
    return dense_grid(counts, start, end, entities, spec)


def restrict_entities(events: DataFrame, entities: DataFrame, entity_col: str = "PULocationID",
                      key_col: str | None = None) -> DataFrame:
    """Events whose entity is in ``entities`` (semi join; repeats and order of events kept)."""
    key = key_col or entity_col
    keys = entities.select(F.col(key).alias(entity_col)).where(F.col(entity_col).isNotNull()).distinct()
    return events.join(keys, entity_col, "left_semi")


def grid_completeness(grid: DataFrame, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    """One row: rows, entities, buckets, expected rows, time range and a completeness flag.

    Rows are first counted per (entity, bucket), which also reveals repeated keys,
    then summarised in a single aggregation.
    """
    per_key = grid.groupBy(spec.entity, spec.time).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"),
        F.countDistinct(spec.entity).alias("n_zones"),
        F.countDistinct(spec.time).alias("n_buckets"),
        F.min(spec.time).alias("first_ts"),
        F.max(spec.time).alias("last_ts"),
        F.coalesce(F.max("_n"), F.lit(0)).alias("max_per_key"),
    )
    return stats.select(
        F.col("n_rows").cast("long"),
        F.col("n_zones").cast("long"),
        F.col("n_buckets").cast("long"),
        (F.col("n_zones") * F.col("n_buckets")).cast("long").alias("expected_rows"),
        "first_ts", "last_ts",
        ((F.col("n_rows") == F.col("n_zones") * F.col("n_buckets")) & (F.col("max_per_key") <= 1)).alias("complete"),
    )


def chronological_split(grid: DataFrame, bounds: list[tuple[str, object, object]],
                        spec: GridSpec = DEFAULT_SPEC, label_col: str = "split") -> DataFrame:
    """Label rows by half-open time ranges ``[(label, start, end), ...]``; other rows are dropped."""
    t = F.col(spec.time)
    label = None
    for name, s, e in bounds:
        cond = (t >= ts_literal(s)) & (t < ts_literal(e))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return grid.withColumn(label_col, label).where(F.col(label_col).isNotNull())


def retrain_windows(grid: DataFrame, cutoff, train_days: int | None, holdout_days: int,
                    train_start=None, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    """Challenger training window and the strictly later holdout, from a cutoff.

    ``train_days`` gives a recent-only window ``[c - days, c)``; with ``train_start``
    instead, an expanding window ``[train_start, c)``.  The holdout is ``[c, c + holdout_days)``.
    """
    import datetime as dt

    c = as_datetime(cutoff)
    start = as_datetime(train_start) if train_start is not None else c - dt.timedelta(days=train_days)
    return chronological_split(grid, [("train", start, c), ("holdout", c, c + dt.timedelta(days=holdout_days))],
                               spec, label_col="role")


def union_periods(*grids: DataFrame) -> DataFrame:
    """Stack grids of several periods, keeping every row."""
    out = grids[0]
    for g in grids[1:]:
        out = out.unionByName(g)
    return out
