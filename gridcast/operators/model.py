"""Boosted trees that learn absolute errors.

One model serves all entities.  Each round grows a small forest on the signs of the errors left so far, which is where an absolute
error can still fall, and then gives every leaf the median of its errors.  Splits come from MLlib's forests and medians from
one aggregation, so a round reads the training rows in parallel and the driver sees trees and medians only.  Rounds end
when the validation error stops falling.

A model is a few thousand numbers.  It is stored as a small table with a row for each tree.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.spec import GbtParams

#: After so many rounds forecasts are computed anew from the whole model, which bounds what lost rows cost to restore.
ROUNDS_KEPT = 20


@dataclass(frozen=True)
class BoostedTrees:
    """A constant plus the sum of trees, all of one depth.

    A tree has ``2**depth - 1`` splits, those below the k-th at ``2k + 1`` and ``2k + 2``, and ``2**depth`` leaf values.  Rows go left where the input
    is at most the threshold, and right otherwise or where it is missing.
    """

    features: list[str]
    base: float
    feature: list[np.ndarray]
    threshold: list[np.ndarray]
    value: list[np.ndarray]
    importance: np.ndarray
    rounds: int = 0

    def forecast(self) -> Column:
        """The forecast for a row that has the model's inputs."""
        def run(*inputs: pa.Array) -> pa.Array:
            rows = np.stack([i.to_numpy(zero_copy_only=False) for i in inputs])
            number, total = np.arange(rows.shape[1]), np.full(rows.shape[1], self.base)
            for feature, threshold, value in zip(self.feature, self.threshold, self.value):
                place = np.zeros(len(number), np.int64)
                while len(place) and place[0] < len(feature):
                    place = 2 * place + 2 - (rows[feature[place], number] <= threshold[place])
                total += value[place - len(feature)]
            return pa.array(total)

        return F.arrow_udf(run, "double")(*[F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))) for f in self.features])


def _splits(description: str, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split inputs, thresholds, and the leaf number at each of the ``2**depth`` ends, from a tree's text form."""
    feature, threshold, leaf = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1), np.zeros(2**depth, int)
    lines: Iterator[str] = (line.strip() for line in description.splitlines()[1:])
    leaves = iter(range(2**depth))

    def read(level: int, place: int) -> None:
        split = re.match(r"If \(feature (\d+) <= (\S+)\)", next(lines))
        if split is None:
            width = 2 ** (depth - level)
            leaf[place * width:(place + 1) * width] = next(leaves)
            return
        at = 2**level - 1 + place
        feature[at], threshold[at] = int(split[1]), float(split[2])
        read(level + 1, 2 * place)
        next(lines)  # the line that opens the other branch
        read(level + 1, 2 * place + 1)

    read(0, 0)
    return feature, threshold, leaf


def _with_round(model: BoostedTrees, rows: DataFrame, params: GbtParams) -> tuple[BoostedTrees, Callable[[DataFrame], DataFrame]]:
    """The model and one more forest, whose leaves hold a share of the median error of their rows.

    ``rows`` hold the model's forecasts.  Also returned is a function that adds the new forest to the forecasts of such rows.
    """
    rows = rows.select("_inputs", (F.col("_label") - F.col("_forecast")).alias("_error")).withColumn("_sign", F.signum("_error"))
    forest = RandomForestRegressor(
        featuresCol="_inputs", labelCol="_sign", predictionCol="_mean", leafCol="_leaves", numTrees=params.trees_per_round,
        maxDepth=params.max_depth, maxBins=params.max_bins, subsamplingRate=params.subsampling_rate,
        featureSubsetStrategy=params.feature_subset, seed=params.seed + model.rounds).fit(rows)
    leaves = forest.transform(rows).select("_error", F.posexplode(vector_to_array("_leaves")).alias("tree", "leaf"))
    medians = {(tree, int(leaf)): median for tree, leaf, median in
               leaves.groupBy("tree", "leaf").agg(F.percentile_approx("_error", 0.5, 10_000)).collect()}
    trees = [_splits(tree.toDebugString, params.max_depth) for tree in forest.trees]
    share = params.step_size / len(trees)
    shares = [[share * medians.get((number, leaf), 0.0) for leaf in range(leaves.max() + 1)] for number, (_, _, leaves) in enumerate(trees)]
    total = F.col("_forecast")
    for number, values in enumerate(shares):
        total += F.get(F.lit(values), vector_to_array("_leaves")[number].cast("int"))

    def add(scored: DataFrame) -> DataFrame:
        return forest.transform(scored).select("_inputs", "_label", total.alias("_forecast"))

    return replace(model, feature=model.feature + [t[0] for t in trees], threshold=model.threshold + [t[1] for t in trees],
                   value=model.value + [np.array(values)[leaves] for values, (_, _, leaves) in zip(shares, trees)],
                   importance=model.importance + forest.featureImportances.toArray(), rounds=model.rounds + 1), add


def fit_gbt(train: DataFrame, features: list[str], label: str, params: GbtParams = GbtParams(),
            validation: DataFrame | None = None) -> BoostedTrees:
    """Fit on ``train``, for ``fixed_rounds`` rounds or as many as fit ``validation`` best.

    With ``validation`` rows, the rounds up to their smallest mean absolute error are kept, and training ends once
    ``patience`` rounds haven't lowered it by ``least_gain``.

    Rows keep their forecast from round to round, so that a late round takes no longer than an early one.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="_inputs", handleInvalid="keep")
    kept: list[DataFrame] = []

    def keep(rows: DataFrame) -> DataFrame:
        kept.append(rows.persist())
        return rows

    def prepared(rows: DataFrame) -> DataFrame:
        rows = rows.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_label"))
        return keep(assembler.transform(rows))

    def error(scored: DataFrame) -> float:
        return scored.agg(F.avg(F.abs(F.col("_label") - F.greatest(F.lit(0.0), "_forecast")))).first()[0] or 0.0

    try:
        tables = [prepared(rows) for rows in (train, validation) if rows is not None]
        base = tables[0].agg(F.percentile_approx("_label", 0.5, 10_000)).first()[0] or 0.0
        model = BoostedTrees(list(features), base, [], [], [], np.zeros(len(features)))
        scored = [keep(rows.select("_inputs", "_label", F.lit(float(base)).alias("_forecast"))) for rows in tables]
        best, least = model, None if validation is None else error(scored[1])
        while model.rounds < (params.fixed_rounds if validation is None else min(params.max_iter, best.rounds + params.patience)):
            model, add = _with_round(model, scored[0], params)
            # The rows that this round read were complete, so those of the round before are no longer needed.
            while len(kept) > 2 * len(tables):
                kept.pop(len(tables)).unpersist()
            if model.rounds % ROUNDS_KEPT:
                scored = [keep(add(rows)) for rows in scored]
            else:
                scored = [keep(rows.select("_inputs", "_label", model.forecast().alias("_forecast"))) for rows in tables]
            if validation is None:
                best = model
            elif (now := error(scored[1])) < (1 - params.least_gain) * least:
                best, least = model, now
        return best
    finally:
        for rows in kept:
            rows.unpersist()


def predict(model: BoostedTrees, rows: DataFrame, out_col: str = "forecast") -> DataFrame:
    """Rows with the model's forecast as ``out_col``."""
    return rows.withColumn(out_col, model.forecast())


def feature_importance(model: BoostedTrees, features: list[str], top: int = 10) -> list[tuple[int, str, float]]:
    """Top inputs by the model's normalised importance, ties by input order; all 0 without splits."""
    total = model.importance.sum()
    shares = (model.importance / total if total > 0 else model.importance).tolist()
    order = sorted(range(len(features)), key=lambda i: (-shares[i], i))[:top]
    return [(rank + 1, features[i], float(shares[i])) for rank, i in enumerate(order)]


_STORED = ("tree int, feature array<int>, threshold array<double>, value array<double>, "
           "features array<string>, base double, importance array<double>, rounds int")


def save(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Store the model as a table with a row for each tree, after one that holds what they share."""
    common = (model.features, float(model.base), model.importance.tolist(), model.rounds)
    trees = zip(model.feature, model.threshold, model.value)
    rows = [(-1, [], [], [], *common)] + [(number, *[part.tolist() for part in tree], *common) for number, tree in enumerate(trees)]
    spark.createDataFrame(rows, _STORED).coalesce(1).write.parquet(path)


def load(spark: SparkSession, path: str) -> BoostedTrees:
    first, *trees = spark.read.schema(_STORED).parquet(path).orderBy("tree").collect()
    feature, threshold, value = ([np.array(tree[part]) for tree in trees] for part in ("feature", "threshold", "value"))
    return BoostedTrees(first["features"], first["base"], feature, threshold, value, np.array(first["importance"]), first["rounds"])


def load_if_sound(spark: SparkSession, path: str) -> BoostedTrees | None:
    """The model stored at ``path``, or None where there is none or it can't be read."""
    try:
        return load(spark, path)
    except (PySparkException, Py4JJavaError, ValueError):
        return None
