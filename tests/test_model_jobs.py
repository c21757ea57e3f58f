"""The jobs around the boosted-tree champion: training, logs, gates, the production run and serving."""

import os
import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import duck
from gridcast.plans import demand, models
from gridcast.sources.registry import Registry
from gridcast.sources.tables import read_audit

TS = "prediction_timestamp"


@pytest.fixture
def small(sf0001):
    return sf0001


def _rows(df):
    return sorted(map(str, df.collect()))


def test_champion_beats_naive_and_baselines_are_exact(spark, small):
    got = {r.model: r for r in models.baseline_experiment(spark, small).collect()}
    january = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    duckdb.sql(f"""COPY (SELECT * FROM '{small}/trip_records.parquet' WHERE request_datetime < TIMESTAMP '2025-02-01')
                   TO '{january}/trip_records.parquet'""")
    simple = duck(january, demand.MODEL_COMPARISON_SQL).set_index("model")
    for name, row in simple.iterrows():
        assert got[name].MAE == pytest.approx(row.MAE) and got[name].RMSE == pytest.approx(row.RMSE)
    assert got["gbt"].MAE <= got["naive"].MAE
    champion = models.train_champion_model(spark, small).collect()
    assert [(r.version, r.status, len(r.features)) for r in champion] == [("model_v1", "champion", 17)]
    importance = [r.importance for r in models.feature_importance(spark, small).orderBy("rank").collect()]
    assert len(importance) == 10 and importance == sorted(importance, reverse=True)


def test_scoring_keeps_older_rows_and_reruns_equal(spark, small):
    log = models.score_period_audit(spark, small)
    old = read_audit(spark, small).where(F.col(TS) < "2025-02-01")
    assert _rows(log.where(F.col(TS) < "2025-02-01")) == _rows(old)
    february = log.where(F.col(TS) >= "2025-02-01")
    assert february.count() == demand.february_aligned(spark, small).count()
    assert log.exceptAll(models.score_period_audit(spark, small)).isEmpty()


def test_replay_of_the_test_days(spark, small):
    log = models.audit_log(spark, small, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = models.replay_test_days(spark, small, log)
    first = rows.collect()
    assert len(first) == len({(r.zone, r[TS]) for r in first}) == 6 * 96 * demand.january_grid(spark, small).select("PULocationID").distinct().count()
    naive = demand.naive_forecast(spark, small).join(
        demand.january_grid(spark, small).select("PULocationID").distinct(), "PULocationID", "left_semi")
    assert sum(r.absolute_error for r in first) / len(first) <= naive.agg(F.avg(F.abs(F.col("forecast") - F.col("demand")))).first()[0]
    models.replay_test_days(spark, small, log)
    assert sorted(map(str, first)) == _rows(models.replay_test_days(spark, small, log))
    outside = ~F.col(TS).between("2025-01-26", "2025-01-31 23:59:59")
    assert _rows(log.read().where(outside)) == _rows(read_audit(spark, small).where(outside))


def test_gates_follow_their_errors(spark, small):
    v = models.challenger_gate(spark, small).first()
    assert v.promoted == (v.passed_overall_threshold and v.passed_high_zone_safety)
    one, two = models.expanding_retrain_cycle(spark, small).orderBy("version").collect()
    passed = (one.holdout_mae > 0 and (one.holdout_mae - two.holdout_mae) / one.holdout_mae >= 0.03
              and one.high_zone_mae > 0 and (two.high_zone_mae - one.high_zone_mae) / one.high_zone_mae <= 0.02)
    assert (one.status, two.status) == (("archived", "champion") if passed else ("champion", "rejected"))
    assert (two.training_start, two.training_end) == ("2025-01-08", "2025-01-25")


def _with_busier_february(spark, source):
    """The given tables with made-up trips that multiply February's demand."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(source):
        if name.split(".")[0] in ("prediction_audit", "registry_events", "forecast_requests", "taxi_zones"):
            shutil.copy(os.path.join(source, name), folder)
    trips = spark.read.parquet(os.path.join(source, "trip_records.parquet"))
    more = trips.where(F.col("request_datetime") >= "2025-02-01").withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(5))))
    more = more.withColumn("trip_id", F.col("trip_id") + F.col("_n") * 10**12).drop("_n")
    trips.unionByName(more).write.parquet(os.path.join(folder, "trip_records.parquet"))
    return folder


def test_production_run_alerts_on_raised_errors(spark, small, monkeypatch):
    opened = []
    monkeypatch.setattr(models, "Registry", lambda *a: opened.append(Registry(*a)) or opened[-1])
    run = models.production_period_run(spark, _with_busier_february(spark, small)).first()
    assert run.triggered and run.alert_count > 0 and run.peak_rolling_mae > run.champion_mae / 10
    given = spark.read.parquet(os.path.join(small, "registry_events.parquet"))
    added = opened[-1].events().join(given, "event_seq", "left_anti").where("event_type = 'register'").select("version").collect()
    assert len(added) == 1 and given.where((F.col("version") == added[0].version) & (F.col("model_name") == models.MODEL_NAME)).isEmpty()


def test_a_promotion_changes_what_is_served(spark, small):
    answers = models.serve_request_batch(spark, small)
    assert answers.where("(status = 'ok') <> (predicted_demand IS NOT NULL)").isEmpty()
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("forecast_requests", "trip_records"):
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    events = spark.read.parquet(os.path.join(small, "registry_events.parquet")).where(F.col("model_name") == models.MODEL_NAME)
    path = os.path.join(folder, "registry_events.parquet")
    events.where("version = 'model_v2'").write.parquet(path)

    def served():
        return models.serve_current_champion(spark, folder).where("status = 'ok'").select(
            "model_version", F.col("predicted_demand").isNotNull().alias("answered")).distinct().collect()

    assert [tuple(r) for r in served()] == [(None, False)]
    promotion = events.limit(1).withColumns({
        "event_seq": F.lit(99).cast("long"), "event_type": F.lit("promote"), "version": F.lit("model_v2"),
        "reason": F.lit("made up for the test")})
    promotion.write.mode("append").parquet(path)
    assert [tuple(r) for r in served()] == [("model_v2", True)]
