"""Point-forecast requests: validation, point-in-time inputs and answers.

A request names an entity and a time.  Inputs are built for every distinct
(entity, bucket) asked for, then joined back to the request rows, so repeated
requests share the work and keep their multiplicity.  Each input lag is one of
a fixed set of offsets: the requests are exploded over the offsets, joined to
the grid and to a seasonal profile, and folded back with conditional
aggregation.  No lookup service holds data in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import calendar_columns, floor_to_bucket, parse_request_time, slot_of_day, trim_blanks
from gridcast.spec import DEFAULT_SPEC, GridSpec


def validate_requests(requests: DataFrame, zone_col: str = "zone", time_col: str = "timestamp",
                      min_zone: int = 1, max_zone: int = 263) -> DataFrame:
    """Every request row with its parsed time and a reject reason (NULL when valid)."""
    parsed = parse_request_time(time_col)
    zone_ok = F.col(zone_col).isNotNull() & F.col(zone_col).between(min_zone, max_zone)
    reason = F.when(~zone_ok, F.lit("bad_zone")).when(parsed.isNull(), F.lit("bad_timestamp"))
    return requests.select("request_id", zone_col, parsed.alias("parsed_ts"), reason.alias("reject_reason"))


def repeated_requests(requests: DataFrame, zone_col: str = "zone", time_col: str = "timestamp") -> DataFrame:
    """Request contents (entity, trimmed time text) that occur in more than one row."""
    t = trim_blanks(time_col)
    r = requests.where(F.col(zone_col).isNotNull() & F.col(time_col).isNotNull())
    return (r.groupBy(F.col(zone_col).alias("zone"), t.alias("request_time"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                 F.countDistinct("request_id").cast("long").alias("n_ids"),
                 F.min("received_at").alias("first_received"))
            .where(F.col("n_rows") > 1))


def slot_profile(grid: DataFrame, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    """Mean value per (entity, weekday, slot) over the whole grid: the fallback for missing history."""
    return grid.groupBy(
        F.col(spec.entity).cast("long").alias("_pe"), F.weekday(spec.time).cast("int").alias("_pd"),
        slot_of_day(spec.time, spec.bucket_minutes).alias("_ps"),
    ).agg(F.avg(F.col(spec.value).cast("double")).alias("_fallback"))


def point_in_time_features(points: DataFrame, grid: DataFrame, spec: GridSpec = DEFAULT_SPEC,
                           profile: DataFrame | None = None, population_std: bool = False,
                           zone_col: str = "zone", ts_col: str = "ts") -> DataFrame:
    """Model inputs at each distinct (zone, ts) of ``points``.

    value(t) is the grid value of the zone at t, else the profile mean at t's weekday and
    slot, else 0.  Lags are value(ts - k buckets); rolling mean and deviation use
    value(ts - k buckets) for k = 1..n.  The deviation is the sample one unless
    ``population_std``.
    """
    prof = profile if profile is not None else slot_profile(grid, spec)
    width = spec.bucket_minutes
    offsets = sorted(set(spec.lags) | set(range(1, max(spec.rolling) + 1)))
    keys = points.select(F.col(zone_col).cast("long").alias("_z"), F.col(ts_col).alias("_t")).distinct()
    exploded = keys.select("_z", "_t", F.explode(F.array(*[F.lit(k) for k in offsets])).alias("_k"))
    exploded = exploded.withColumn("_at", F.col("_t") - F.make_dt_interval(F.lit(0), F.lit(0), F.col("_k") * width))
    g = grid.select(F.col(spec.entity).cast("long").alias("_ge"), F.col(spec.time).alias("_gt"),
                    F.col(spec.value).cast("double").alias("_obs"))
    j = exploded.join(g, (F.col("_z") == F.col("_ge")) & (F.col("_at") == F.col("_gt")), "left")
    j = j.withColumn("_d", F.weekday("_at").cast("int")).withColumn("_s", slot_of_day("_at", width))
    j = j.join(prof, (F.col("_z") == F.col("_pe")) & (F.col("_d") == F.col("_pd")) & (F.col("_s") == F.col("_ps")),
               "left")
    j = j.withColumn("_v", F.coalesce(F.col("_obs"), F.col("_fallback"), F.lit(0.0)))
    aggs = [F.max(F.when(F.col("_k") == k, F.col("_v"))).alias(f"lag_{k}") for k in spec.lags]
    std = F.stddev_pop if population_std else F.stddev_samp
    for n in spec.rolling:
        inside = F.col("_k") <= n
        aggs += [F.avg(F.when(inside, F.col("_v"))).alias(f"rolling_mean_{n}"),
                 F.coalesce(std(F.when(inside, F.col("_v"))), F.lit(0.0)).alias(f"rolling_std_{n}")]
    folded = j.groupBy("_z", "_t").agg(*aggs)
    cal = calendar_columns("_t", width)
    cols = [F.col("_z").alias(zone_col), F.col("_t").alias(ts_col), *cal] + [f"lag_{k}" for k in spec.lags]
    if 1 in spec.lags and 2 in spec.lags:
        cols.append((F.col("lag_1") - F.col("lag_2")).alias("demand_trend_15m"))
    for n in spec.rolling:
        cols += [f"rolling_mean_{n}", f"rolling_std_{n}"]
    return folded.select(*cols)


def accepted_points(validated: DataFrame, spec: GridSpec = DEFAULT_SPEC) -> DataFrame:
    """Accepted request rows with their time floored to the bucket (``ts``)."""
    return (validated.where(F.col("reject_reason").isNull())
            .withColumn("ts", floor_to_bucket("parsed_ts", spec.bucket_minutes)))


def request_inputs(validated: DataFrame, grid: DataFrame, spec: GridSpec = DEFAULT_SPEC,
                   population_std: bool = False) -> DataFrame:
    """One row per accepted request row: request_id, zone, ts and the model inputs."""
    acc = accepted_points(validated, spec)
    feats = point_in_time_features(acc, grid, spec, population_std=population_std)
    return acc.select("request_id", "zone", "ts").join(feats, ["zone", "ts"], "inner").select(
        "request_id", "zone", "ts", *[c for c in feats.columns if c not in ("zone", "ts")])
