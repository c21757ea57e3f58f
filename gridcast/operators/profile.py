"""Profiling and exploration of raw trips, the demand grid and the audit log.

Each report is one or two aggregations.  Per-column null counts come from a
single pass of ``count(col)`` expressions; percentiles are exact by default,
with approximate variants (``percentile_approx``, HyperLogLog) for inputs too
large for exact order statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import round_half_up, ts_literal
from gridcast.operators.ranking import rank_and_running_sum


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, type, table row count, nulls and null share (4 decimals)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    stacked = one.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(fields)])).alias("_s"))
    null_count = F.col("_rows") - F.col("_s.non_null")
    return stacked.select(
        F.col("_s.position").cast("int").alias("position"), F.col("_s.column_name").alias("column_name"),
        F.col("_s.data_type").alias("data_type"), F.col("_rows").cast("long").alias("row_count"),
        null_count.cast("long").alias("null_count"),
        F.when(F.col("_rows") > 0, round_half_up(F.lit(100.0) * null_count / F.col("_rows"), 4)).alias("null_pct"))


def boundary_audit(events: DataFrame, start, end, time_col: str = "request_datetime",
                   entity_col: str = "PULocationID") -> DataFrame:
    """Earliest and latest event, rows outside ``[start, end)`` and their share, distinct entities."""
    t = F.col(time_col)
    outside = t.isNotNull() & ((t < ts_literal(start)) | (t >= ts_literal(end)))
    a = events.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_if(t.isNull()).cast("long").alias("null_time_rows"),
        F.min(t).alias("min_request"), F.max(t).alias("max_request"),
        F.count_if(outside).cast("long").alias("outside_rows"),
        F.countDistinct(entity_col).cast("long").alias("distinct_zones"))
    denom = F.col("total_rows") - F.col("null_time_rows")
    return a.select("total_rows", "null_time_rows", "min_request", "max_request", "outside_rows",
                    F.when(denom > 0, round_half_up(F.lit(100.0) * F.col("outside_rows") / denom, 4))
                    .alias("outside_pct"), "distinct_zones")


def category_share(events: DataFrame, col: str, names: dict[str, str], name_col: str = "provider_name") -> DataFrame:
    """Count and percent of all rows per category value (NULL is its own group), with a display name."""
    lookup = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    counts = events.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("trip_count"))
    total = F.sum("trip_count").over(Window.partitionBy())
    return counts.select(col, F.when(F.col(col).isNotNull(), F.try_element_at(lookup, F.col(col))).alias(name_col),
                         "trip_count", round_half_up(F.lit(100.0) * F.col("trip_count") / total, 4)
                         .alias("market_share_pct"))


def daily_totals(grid: DataFrame, time_col: str = "timestamp", value: str = "demand") -> DataFrame:
    return grid.groupBy(F.to_date(time_col).alias("date")).agg(F.sum(value).cast("long").alias("total_demand"))


def hourly_profile(grid: DataFrame, time_col: str = "timestamp", value: str = "demand") -> DataFrame:
    return grid.groupBy(F.hour(time_col).cast("int").alias("hour")).agg(
        F.avg(F.col(value).cast("double")).alias("mean_demand"))


def weekday_profile(grid: DataFrame, time_col: str = "timestamp", value: str = "demand") -> DataFrame:
    return grid.groupBy(F.weekday(time_col).cast("int").alias("dayofweek"),
                        F.date_format(time_col, "EEEE").alias("day_name")).agg(
        F.avg(F.col(value).cast("double")).alias("mean_demand"))


def weekend_profile(grid: DataFrame, time_col: str = "timestamp", value: str = "demand") -> DataFrame:
    wk = F.weekday(time_col) >= 5
    v = F.col(value).cast("double")
    return grid.groupBy(F.hour(time_col).cast("int").alias("hour")).agg(
        F.avg(F.when(~wk, v)).alias("weekday_mean"), F.avg(F.when(wk, v)).alias("weekend_mean"))


def day_comparison(grid: DataFrame, special_day: str, ordinary_day: str, time_col: str = "timestamp",
                   value: str = "demand") -> DataFrame:
    d = F.to_date(time_col)
    v = F.col(value).cast("double")
    sd = F.lit(special_day).cast("date")
    od = F.lit(ordinary_day).cast("date")
    return (grid.where(d.isin(sd, od)).groupBy(F.hour(time_col).cast("int").alias("hour"))
            .agg(F.avg(F.when(d == sd, v)).alias("special_mean"), F.avg(F.when(d == od, v)).alias("ordinary_mean")))


def pareto_curve(grid: DataFrame, entity: str = "PULocationID", value: str = "demand",
                 top_share: float = 0.2) -> DataFrame:
    """Entities by total volume with cumulative share and a top-fifth flag.

    Ranks and running totals come from a range-partitioned prefix sum, so no single task
    holds every entity; the grand total and entity count are one aggregate row.
    """
    totals = grid.groupBy(entity).agg(F.sum(value).cast("long").alias("total_demand"))
    overall = totals.agg(F.sum("total_demand").alias("all"), F.count(F.lit(1)).alias("n")).first()
    everything = overall["all"] or 0
    k = max(1, int(top_share * (overall["n"] or 0)))
    ranked = rank_and_running_sum(totals, [F.col("total_demand").desc(), F.col(entity).asc()], "total_demand",
                                  cum_col="_cum")
    share = (F.lit(100.0) * F.col("_cum") / F.lit(float(everything))) if everything > 0 else F.lit(None).cast("double")
    return ranked.select("rank", entity, "total_demand", share.alias("cum_share_pct"),
                         (F.col("rank") <= k).alias("in_top_fifth"))


def demand_distribution(grid: DataFrame, value: str = "demand") -> DataFrame:
    v = F.col(value)
    return grid.agg(
        F.count(F.lit(1)).cast("long").alias("n_cells"),
        F.count_if(v == 0).cast("long").alias("zero_cells"),
        F.percentile(v, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))).alias("_p"),
    ).select("n_cells", "zero_cells",
             F.when(F.col("n_cells") > 0, F.lit(100.0) * F.col("zero_cells") / F.col("n_cells")).alias("zero_pct"),
             F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def demand_histogram(grid: DataFrame, bins: int = 100, value: str = "demand") -> DataFrame:
    """Equal-width histogram of non-zero values, empty bins included.

    The range is one pair of numbers (min, max) read back from a single aggregate.
    """
    x = grid.where(F.col(value) > 0).select(F.col(value).cast("double").alias("x"))
    rng = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = grid.sparkSession
    if rng is None or rng["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(rng["lo"]), float(rng["hi"])
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    else:
        b = F.lit(0)
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("count"))
    spine = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (spine.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width) + F.lit(width)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def grouped_histogram(rows: DataFrame, group: str, value: str, bins: int, count_col: str = "count") -> DataFrame:
    """Equal-width histogram of ``value`` between each group's own smallest and largest, empty bins included.

    A group whose values are all equal has them in bin 0.
    """
    spans = rows.groupBy(group).agg(F.min(value).alias("_lo"), ((F.max(value) - F.min(value)) / bins).alias("_width"))
    place = F.coalesce(F.least(F.floor(F.try_divide(F.col(value) - F.col("_lo"), F.col("_width"))), F.lit(bins - 1)), F.lit(0))
    counts = (rows.where(F.col(value).isNotNull()).join(spans, group).groupBy(group, place.cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias(count_col)))
    spine = spans.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    lower = F.col("_lo") + F.col("bin") * F.col("_width")
    return spine.join(counts, [group, "bin"], "left").select(
        group, "bin", lower.alias("lower"), (lower + F.col("_width")).alias("upper"),
        F.coalesce(F.col(count_col), F.lit(0)).alias(count_col))


def entity_dispersion(grid: DataFrame, entity: str = "PULocationID", value: str = "demand") -> DataFrame:
    v = F.col(value).cast("double")
    a = grid.groupBy(entity).agg(F.avg(v).alias("mean_demand"), F.stddev_samp(v).alias("std_demand"))
    m = F.col("mean_demand")
    s = F.col("std_demand")
    return a.select(entity, "mean_demand", "std_demand",
                    F.when(m != 0, s * s / m).alias("variance_to_mean"), F.when(m != 0, s / m).alias("cv"))


def approx_percentiles(grid: DataFrame, entity: str = "PULocationID", value: str = "demand",
                       qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per entity approximate percentiles (Greenwald-Khanna sketch, rank error about n / accuracy)."""
    p = F.percentile_approx(F.col(value).cast("double"), list(qs), accuracy)
    names = [f"p{int(round(q * 100))}" for q in qs]
    return grid.groupBy(entity).agg(p.alias("_p")).select(
        entity, *[F.col("_p")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_distinct_per_day(events: DataFrame, entity: str = "PULocationID", time_col: str = "request_datetime",
                            id_col: str = "trip_id") -> DataFrame:
    """Distinct ids per (entity, day) from a HyperLogLog sketch of 2**14 registers, whatever the group's size.

    Its relative standard error is about 0.8%; small groups are all but exact.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg(id_col, F.lit(14)))
    return (events.groupBy(entity, F.to_date(time_col).alias("date"))
            .agg(F.greatest(sketch, F.lit(1)).cast("double").alias("approx_trips")))


def top_by_total(rows: DataFrame, group_col: str, entity_col: str, value_col: str, k: int) -> DataFrame:
    """Per group, the k entities with the largest total (ties by smaller entity), with rank and stats."""
    a = rows.groupBy(group_col, entity_col).agg(
        F.sum(value_col).cast("long").alias("total_actual"), F.avg(F.col(value_col).cast("double")).alias("mean_actual"),
        F.max(value_col).cast("long").alias("max_actual"))
    w = Window.partitionBy(group_col).orderBy(F.col("total_actual").desc(), F.col(entity_col).asc())
    return a.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def trip_quality_report(trips: DataFrame, start, end) -> DataFrame:
    t = F.col("request_datetime")
    z = F.col("PULocationID")
    return trips.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.countDistinct("trip_id").cast("long").alias("distinct_trips"),
        F.count_if(t.isNull()).cast("long").alias("null_time"),
        F.count_if(z.isNull()).cast("long").alias("null_zone"),
        F.count_if(z.isin(264, 265)).cast("long").alias("unknown_zone"),
        F.count_if(F.col("base_passenger_fare") < 0).cast("long").alias("negative_fare"),
        F.count_if(F.col("pickup_datetime") < t).cast("long").alias("pickup_before_request"),
        F.count_if((t < ts_literal(start)) | (t >= ts_literal(end))).cast("long").alias("out_of_period"),
    ).select("total_rows", "distinct_trips", (F.col("total_rows") - F.col("distinct_trips")).alias("repeated_rows"),
             "null_time", "null_zone", "unknown_zone", "negative_fare", "pickup_before_request", "out_of_period")
