"""Feature drift between a reference sample and a current sample.

Both samples are first reduced to one table of how often each value of a feature occurs on either side
(:func:`value_counts`), so every feature is handled by the same grouped job and later steps cover distinct values, not rows.

* PSI: reference percentiles 0, 10, ..., 100 give the cut points; the outer
  ones become infinite.  Values are binned with a broadcast edge table (one row
  per feature), shares are clipped and renormalised, and the index is summed.
* KS: running sums of both counts over the values give the two distribution functions.

With ``groups``, samples are compared within each group alone, such as a zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import round_half_up
from gridcast.operators.ranking import running_sums
from gridcast.spec import (KS_P_VALUE, KS_STATISTIC, PSI_BINS, PSI_EPSILON, PSI_MODERATE,
                           PSI_SIGNIFICANT)

DRIFT_FEATURES = ["lag_1", "lag_96", "rolling_mean_4", "hour", "dayofweek"]


#: Tells the rows of the current sample from those of the reference in a table that holds both.
CURRENT = "is_current"


def long_values(df: DataFrame, features: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, feature, value)`` rows, NULL and NaN values dropped, values rounded to 9 decimals."""
    stacked = df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])).alias("_s")).select(*keep, "_s.feature", "_s.value")
    v = F.col("value")
    return (stacked.where(v.isNotNull() & ~F.isnan(v))
            .withColumn("value", F.round(v, 9)))


def both_samples(reference: DataFrame, current: DataFrame) -> DataFrame:
    """The rows of both samples, told apart by ``is_current``."""
    return reference.withColumn(CURRENT, F.lit(False)).unionByName(current.withColumn(CURRENT, F.lit(True)))


def value_counts(samples: DataFrame, features: list[str] = DRIFT_FEATURES, groups: tuple[str, ...] = ()) -> DataFrame:
    """How often each value of a feature occurs: ``(*groups, feature, value, n_ref, n_cur)``.

    ``samples`` holds both samples, told apart by ``is_current``.
    """
    return (long_values(samples, features, (*groups, CURRENT)).groupBy(*groups, "feature", "value")
            .agg(F.count_if(~F.col(CURRENT)).alias("n_ref"), F.count_if(CURRENT).alias("n_cur")))


def _names(counts: DataFrame, features: list[str], groups: tuple[str, ...]) -> DataFrame:
    """Every feature, for every group of the reference."""
    each = counts.where("n_ref > 0").select(*groups).distinct() if groups else counts.sparkSession.range(1)
    return each.select(*groups, F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))


def psi_of_counts(counts: DataFrame, features: list[str] = DRIFT_FEATURES, bins: int = PSI_BINS, epsilon: float = PSI_EPSILON,
                  groups: tuple[str, ...] = (), percentiles: DataFrame | None = None) -> DataFrame:
    """Population stability index per feature (of each group), rounded to 4 decimals, from :func:`value_counts`.

    PSI is 0 when either side is empty or the reference yields fewer than two distinct edges.
    ``percentiles`` gives the edges as ``(*groups, feature, at)`` where they are not to be the exact ones.
    """
    keys = [*groups, "feature"]
    quantiles = [i / bins for i in range(bins + 1)]
    edges = counts.groupBy(*keys).agg(F.percentile("value", F.array(*[F.lit(q) for q in quantiles]), F.col("n_ref")).alias("at"),
                                      F.sum("n_ref").alias("all_ref"), F.sum("n_cur").alias("all_cur"))
    if percentiles is not None:
        edges = edges.drop("at").join(percentiles, keys)
    edges = edges.where("all_ref > 0 AND all_cur > 0").withColumn("at", F.array_sort(F.array_distinct(F.transform("at", lambda x: F.round(x, 9)))))
    # Interior cut points only: the first and last edges are replaced by -inf and +inf.
    edges = edges.where(F.size("at") >= 2).select(*keys, "all_ref", "all_cur", F.slice("at", 2, F.size("at") - 2).alias("cuts"))
    # Without groups the edge table has one row per feature, so its size is bounded by the feature list.
    placed = counts.join(edges.select(*keys, "cuts") if groups else F.broadcast(edges.select(*keys, "cuts")), keys)
    binned = (placed.groupBy(*keys, F.size(F.filter("cuts", lambda cut: cut <= F.col("value"))).alias("bin"))
              .agg(F.sum("n_ref").alias("in_ref"), F.sum("n_cur").alias("in_cur")))
    every = edges.select(*keys, "all_ref", "all_cur", F.explode(F.sequence(F.lit(0), F.size("cuts"))).alias("bin"))

    def share(side: str) -> Column:
        clipped = F.least(F.greatest(F.coalesce(f"in_{side}", F.lit(0)) / F.col(f"all_{side}"), F.lit(epsilon)), F.lit(1.0))
        return clipped / F.sum(clipped).over(Window.partitionBy(*keys))

    shares = every.join(binned, [*keys, "bin"], "left").select(*keys, share("ref").alias("e"), share("cur").alias("a"))
    terms = shares.groupBy(*keys).agg(round_half_up(F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))), 4).alias("psi"))
    return _names(counts, features, groups).join(terms, keys, "left").select(*keys, F.coalesce("psi", F.lit(0.0)).alias("psi"))


def psi(reference: DataFrame, current: DataFrame, features: list[str] = DRIFT_FEATURES, bins: int = PSI_BINS,
        epsilon: float = PSI_EPSILON, approx_accuracy: int | None = None, groups: tuple[str, ...] = ()) -> DataFrame:
    """:func:`psi_of_counts` of two samples.

    ``approx_accuracy`` takes the edges from ``percentile_approx``, for references with very many distinct values.
    """
    percentiles = None
    if approx_accuracy is not None:
        percentiles = long_values(reference, features, groups).groupBy(*groups, "feature").agg(
            F.percentile_approx("value", [i / bins for i in range(bins + 1)], approx_accuracy).alias("at"))
    return psi_of_counts(value_counts(both_samples(reference, current), features, groups), features, bins, epsilon, groups, percentiles)


def ks_p_value(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Kolmogorov limiting distribution: p = 2 sum (-1)^(k-1) exp(-2 k^2 z^2), z = D sqrt(nm/(n+m))."""
    z = d * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * z * z))
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(z < 0.2, F.lit(1.0)).otherwise(p)


def ks_of_counts(counts: DataFrame, features: list[str] = DRIFT_FEATURES, groups: tuple[str, ...] = ()) -> DataFrame:
    """Two-sample KS statistic, p-value and drift flag per feature (of each group), from :func:`value_counts`."""
    keys = [*groups, "feature"]
    # Running counts per feature come from a range-partitioned prefix sum over distinct values,
    # so a feature with many distinct values is spread over tasks.
    cum = running_sums(counts, [F.col("value")], ["n_ref", "n_cur"], groups=keys)
    # Sample sizes: without groups one row per feature, a bound set by the feature list.
    sizes = counts.groupBy(*keys).agg(F.sum("n_ref").alias("n"), F.sum("n_cur").alias("m"))
    cdf = cum.join(sizes if groups else F.broadcast(sizes), keys).select(
        *keys, "n", "m",
        F.try_divide(F.col("cum_n_ref"), F.col("n")).alias("fr"),
        F.try_divide(F.col("cum_n_cur"), F.col("m")).alias("fc"))
    d = (cdf.groupBy(*keys)
         .agg(F.max(F.abs(F.col("fr") - F.col("fc"))).alias("d"), F.first("n").alias("n"), F.first("m").alias("m")))
    p = ks_p_value(F.col("d"), F.col("n").cast("double"), F.col("m").cast("double"))
    res = d.select(*keys, "d", p.alias("p"))
    out = _names(counts, features, groups).join(res, keys, "left")
    return out.select(*keys, round_half_up(F.col("d"), 4).alias("ks_statistic"),
                      round_half_up(F.col("p"), 6).alias("ks_p_value"),
                      F.coalesce((F.col("p") < KS_P_VALUE) & (F.col("d") > KS_STATISTIC), F.lit(False))
                      .alias("drift_detected"))


def ks_test(reference: DataFrame, current: DataFrame, features: list[str] = DRIFT_FEATURES,
            groups: tuple[str, ...] = ()) -> DataFrame:
    """:func:`ks_of_counts` of two samples."""
    return ks_of_counts(value_counts(both_samples(reference, current), features, groups), features, groups)


def psi_band() -> Column:
    """How far a feature has moved, by its ``psi``."""
    return (F.when(F.col("psi") >= PSI_SIGNIFICANT, "Significant Drift")
            .when(F.col("psi") >= PSI_MODERATE, "Moderate Shift").otherwise("Stable"))


def drift_report(psi_df: DataFrame, ks_df: DataFrame) -> DataFrame:
    """PSI band and KS result per feature, with one overall status for the whole report."""
    j = psi_df.join(ks_df, "feature", "left")
    warn = F.max(((F.col("psi") >= PSI_SIGNIFICANT) | F.coalesce(F.col("drift_detected"), F.lit(False)))
                 .cast("int")).over(Window.partitionBy())
    return j.select("feature", "psi", psi_band().alias("psi_status"), "ks_statistic", "ks_p_value", "drift_detected",
                    F.when(warn == 1, "WARNING").otherwise("STABLE").alias("overall_status"))
