"""The boosted-tree forecaster on a seeded seasonal series built here."""

import datetime as dt
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from gridcast.operators import evaluate, features, model
from gridcast.spec import GbtParams, GridSpec

SPEC = GridSpec(lags=(1, 2, 4, 96), rolling=(4,))


def _grid(spark):
    rnd = random.Random(42)
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for zone, level in ((10, 20), (20, 50)):
        for i in range(96 * 8):
            season = level + 0.6 * level * math.sin(2 * math.pi * i / 96)
            rows.append((zone, t0 + dt.timedelta(minutes=15 * i), max(0, int(season + rnd.gauss(0, 2)))))
    return spark.createDataFrame(rows, "PULocationID int, timestamp timestamp_ntz, demand bigint")


def test_gbt_beats_naive_and_reloads(spark):
    feats = features.feature_table(_grid(spark), SPEC)
    cut = dt.datetime(2025, 1, 7)
    train = feats.where(F.col("timestamp") < cut)
    test = feats.where(F.col("timestamp") >= cut)
    cols = SPEC.feature_columns()
    m = model.fit_gbt(train, cols, "demand", GbtParams(fixed_rounds=6, max_depth=5, max_bins=64))
    scored = model.predict(m, test)
    gbt_mae = scored.agg(*evaluate.metric_aggs("forecast", "demand", with_n=False)).first().MAE
    naive_mae = test.agg(*evaluate.metric_aggs("lag_1", "demand", with_n=False)).first().MAE
    assert gbt_mae < naive_mae
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "m")
    model.save(spark, m, path)
    again = model.predict(model.load(spark, path), test)
    a = sorted((r.PULocationID, r.timestamp, r.forecast) for r in scored.collect())
    b = sorted((r.PULocationID, r.timestamp, r.forecast) for r in again.collect())
    assert a == b
    top = model.feature_importance(m, cols, top=10)
    vals = [v for _, _, v in top]
    assert len(top) == 10 and all(v >= 0 for v in vals) and vals == sorted(vals, reverse=True)
    assert {name for _, name, _ in top} <= set(cols)


def _stumps(rows, rounds, step):
    """Forecasts for ``(x, y)`` by boosting of single splits, with the split of the signs and the median of each side's errors."""
    middle = lambda values: sorted(values)[(len(values) - 1) // 2]
    forecast = [middle([y for _, y in rows])] * len(rows)
    for _ in range(rounds):
        errors = [y - f for (_, y), f in zip(rows, forecast)]
        signs = [(e > 0) - (e < 0) for e in errors]

        def spread(place):
            return sum(sum(s * s for s in side) - sum(side) ** 2 / len(side) for side in (signs[:place], signs[place:]))

        cut = min(range(1, len(rows)), key=spread)
        forecast = [f + step * middle(errors[:cut] if i < cut else errors[cut:]) for i, f in enumerate(forecast)]
    return forecast


def test_rounds_follow_signs_and_medians(spark):
    """One feature, one split a tree and no sampling: every round can be done by hand."""
    rnd = random.Random(4)
    rows = [(float(x), float(10 * (x >= 37) + 40 * (x >= 61) + rnd.randrange(5) ** 3)) for x in range(101)]
    data = spark.createDataFrame(rows, "x double, y double")
    params = GbtParams(fixed_rounds=2, trees_per_round=1, max_depth=1, step_size=0.5, subsampling_rate=1.0, feature_subset="all")
    got = model.predict(model.fit_gbt(data, ["x"], "y", params), data).orderBy("x").collect()
    assert [r.forecast for r in got] == pytest.approx(_stumps(rows, 2, 0.5))


def test_late_rounds_reuse_the_forecasts_so_far(spark, monkeypatch):
    """Rows keep their forecast, so a round adds its own trees only; forecasts computed anew from the whole model are the same."""
    rnd = random.Random(6)
    rows = spark.createDataFrame([(float(x), rnd.random(), float(x % 7 * 3 + rnd.randrange(9))) for x in range(300)], "x double, z double, y double")
    computed = []
    whole = model.BoostedTrees.forecast
    monkeypatch.setattr(model.BoostedTrees, "forecast", lambda m: computed.append(m.rounds) or whole(m))

    def fit():
        return model.fit_gbt(rows, ["x", "z"], "y", GbtParams(fixed_rounds=7, max_depth=3))

    kept = fit()
    assert computed == []
    monkeypatch.setattr(model, "ROUNDS_KEPT", 3)
    anew = fit()
    assert computed == [3, 6]
    assert [v.tolist() for v in kept.value] == [v.tolist() for v in anew.value]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_training_ends_where_validation_stops_improving(spark):
    rnd = random.Random(5)
    rows = spark.createDataFrame([(float(x % 10), float(x % 10 > 4) * 8 + rnd.choice([0, 0, 0, 50])) for x in range(600)], "x double, y double")
    m = model.fit_gbt(rows.where("y < 50"), ["x"], "y", GbtParams(max_iter=60, max_depth=2), rows)
    assert 0 < m.rounds < 60
    error = model.predict(m, rows).agg(F.avg(F.abs(F.col("forecast") - F.col("y")))).first()[0]
    constant = rows.agg(F.avg(F.abs(F.col("y") - 8))).first()[0]
    assert error < constant
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_missing_and_damaged_models(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert model.load_if_sound(spark, os.path.join(folder, "none")) is None
    with open(os.path.join(folder, "part-0.parquet"), "w") as f:
        f.write("made up: not a model")
    assert model.load_if_sound(spark, folder) is None
