"""Boosted-tree jobs: train the champion, compare, score periods, gate challengers, and serve the current champion.

Jobs that record a decision take a registry, so that several can share one; without it they open a fresh one that
holds the January champion.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import as_datetime, ts_literal
from gridcast.operators import evaluate as ev
from gridcast.operators import features as fe
from gridcast.operators import governance as gov
from gridcast.operators import model as ml
from gridcast.operators import monitor as mon
from gridcast.plans import audit as au
from gridcast.plans import calendar as cal
from gridcast.plans import demand, explore, serving
from gridcast.sources.registry import Registry
from gridcast.sources.store import DatedTable, cut_lineage, new_run_dir, read_if_exists, store_root
from gridcast.sources.tables import AUDIT_COLUMNS, read_audit, read_table, table_path
from gridcast.spec import DEFAULT_SPEC, HIGH_DEMAND_K, GbtParams

SPEC = DEFAULT_SPEC
FEATURES = SPEC.feature_columns()
MODEL_NAME = "zone_demand_15m"
CHAMPION_VERSION = "model_v1"
MODEL_TYPE = "boosted trees, absolute error"
CHAMPION_PERIOD = ["2025-01-08 00:00:00", "2025-01-20 23:45:00"]
PARAMS = GbtParams()


def _range(df: DataFrame, start, end, col: str = "timestamp") -> DataFrame:
    return df.where((F.col(col) >= ts_literal(start)) & (F.col(col) < ts_literal(end)))


def _input_fingerprint(spark: SparkSession, path: str, settings) -> str:
    """Identity of a training input: its path, size and modification time, and the training settings."""
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        key = f"{fs.makeQualified(p).toString()}|{summary.getLength()}|{status.getModificationTime()}|{settings!r}"
    except Exception:
        # Without JVM access (a remote session) the file list and row count identify the input.
        df = spark.read.parquet(path)
        key = f"{sorted(df.inputFiles())}|{df.count()}|{settings!r}"
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def january_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.feature_table(demand.january_grid(spark, data_dir), SPEC)


def stored_model(spark: SparkSession, data_dir: str, name: str, feats: Callable[[], DataFrame], train, validation=None,
                 params: GbtParams = PARAMS) -> tuple[ml.BoostedTrees, str] | None:
    """A model trained once per input, periods and settings and kept in the store's model folder, with its path.

    None where ``feats()`` has no row in the training period.
    """
    key = _input_fingerprint(spark, table_path(data_dir, "trip_records"), (train, validation, params))
    path = os.path.join(store_root(spark), "models", f"{name}-{key}")
    model = read_if_exists(lambda: ml.load(spark, path))
    if model is None:
        rows = cut_lineage(feats(), spark, "features")
        if _range(rows, *train).isEmpty():
            return None
        ml.save(spark, ml.fit_gbt(_range(rows, *train), FEATURES, SPEC.value, params,
                           None if validation is None else _range(rows, *validation)), path)
        model = ml.load(spark, path)
    return model, path


def champion_model(spark: SparkSession, data_dir: str, feats: DataFrame | None = None) -> tuple[ml.BoostedTrees, str]:
    """The January champion; ``feats`` may pass already computed January features to train from."""
    found = stored_model(spark, data_dir, "champion", lambda: january_features(spark, data_dir) if feats is None else feats,
                         cal.TRAIN, cal.VALIDATION)
    if found is None:
        raise ValueError(f"no trips from {cal.TRAIN[0]} to {cal.TRAIN[1]} to train the champion on")
    return found


def register_champion(spark: SparkSession, registry: Registry, path: str, metrics: dict[str, float]) -> None:
    registry.append(gov.register_event(spark, registry.next_seq(), MODEL_NAME, CHAMPION_VERSION, MODEL_TYPE, CHAMPION_PERIOD,
                                       FEATURES, metrics, "champion", "initial January model", "2025-02-01 00:00:00", path))


def train_champion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reuse) the champion, validate it, and register it in a registry table."""
    feats = cut_lineage(january_features(spark, data_dir), spark, "features")
    model, path = champion_model(spark, data_dir, feats)
    m = ml.predict(model, _range(feats, *cal.VALIDATION)).agg(*ev.metric_aggs("forecast", SPEC.value, with_n=False)).first()
    metrics = {k: float(m[k]) for k in ("MAE", "RMSE", "Bias", "WAPE")}
    register_champion(spark, Registry(spark, new_run_dir(spark, "registry")), path, metrics)
    schema = ("version string, model_type string, training_start string, training_end string, "
              "features array<string>, MAE double, RMSE double, Bias double, WAPE double, status string")
    return spark.createDataFrame([(CHAMPION_VERSION, MODEL_TYPE, *CHAMPION_PERIOD, FEATURES, *metrics.values(), "champion")],
                                 schema)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = champion_model(spark, data_dir)
    rows = ml.feature_importance(model, FEATURES, top=10)
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def baseline_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """January experiment: three baselines and the boosted-tree model on the test days."""
    grid = cut_lineage(demand.january_grid(spark, data_dir), spark, "grid")
    base = demand.baseline_forecasts(grid, *cal.TEST)
    model, _ = champion_model(spark, data_dir)
    test_feats = _range(fe.feature_table(grid, SPEC), *cal.TEST)
    gbt = ml.predict(model, test_feats).select(SPEC.entity, SPEC.time, SPEC.value, "forecast").withColumn(
        "model", F.lit("gbt"))
    return ev.model_comparison(base.unionByName(gbt), baseline="naive")


# -- the audit log ------------------------------------------------------------------
def champion_rows(spark: SparkSession, data_dir: str, feats: DataFrame, horizon: str | None = None) -> DataFrame:
    """Audit-log rows of the champion's forecasts for feature rows."""
    model, _ = champion_model(spark, data_dir)
    return au.audit_rows(ml.predict(model, feats), SPEC.entity, SPEC.time, SPEC.value, "forecast", CHAMPION_VERSION, horizon)


def audit_log(spark: SparkSession, data_dir: str, run: str) -> DatedTable:
    """A log table under ``run`` that holds the given forecasts."""
    log = DatedTable(spark, os.path.join(run, "prediction_audit"), au.TS)
    log.replace(read_audit(spark, data_dir))
    return log


def replay_test_days(spark: SparkSession, data_dir: str, log: DatedTable) -> DataFrame:
    """Replace the January test days of ``log`` by the champion's forecasts and return those."""
    rows = champion_rows(spark, data_dir, _range(january_features(spark, data_dir), *cal.TEST), "15min")
    log.replace(rows.select(*AUDIT_COLUMNS), *cal.TEST)
    return _range(log.read(), *cal.TEST, col=au.TS).select(*AUDIT_COLUMNS)


def champion_test_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The champion's forecasts of the January test days, logged, with the alert limit they give stored beside them."""
    run = new_run_dir(spark, "audit")
    rows = replay_test_days(spark, data_dir, audit_log(spark, data_dir, run))
    mon.control_limit(mon.interval_errors(rows), *cal.MONITOR_BASELINE).write.parquet(os.path.join(run, "control_limit"))
    return rows


def score_february(spark: SparkSession, data_dir: str, log: DatedTable) -> DataFrame:
    """Replace ``log`` from February 1 by the champion's forecasts for every zone and bucket, and return the log."""
    log.replace(champion_rows(spark, data_dir, demand.february_features(spark, data_dir)).select(*AUDIT_COLUMNS),
                     cal.PRODUCTION_START)
    return log.read().select(*AUDIT_COLUMNS)


def score_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every zone and February bucket with the champion and rewrite the audit log from February 1."""
    return score_february(spark, data_dir, audit_log(spark, data_dir, new_run_dir(spark, "audit")))


# -- challengers --------------------------------------------------------------------
def champion_registry(spark: SparkSession, data_dir: str) -> Registry:
    """A new registry that holds the January champion alone."""
    registry = Registry(spark, new_run_dir(spark, "registry"))
    register_champion(spark, registry, champion_model(spark, data_dir)[1], {})
    return registry


def gate_challenger(spark: SparkSession, data_dir: str, feats: DataFrame, train, holdout, stamp: str,
                    registry: Registry) -> DataFrame:
    """Train a challenger on ``train``, compare it with the champion on ``holdout`` and record the decision.

    The challenger is trained for as many rounds as the champion.  It gets the first version number that its model line has not used; ``version`` of the verdict names it.
    """
    champion, _ = champion_model(spark, data_dir)
    version = gov.next_version(registry.events(), MODEL_NAME)
    challenger = ml.fit_gbt(_range(feats, *train), FEATURES, SPEC.value, replace(PARAMS, fixed_rounds=max(1, champion.rounds)))
    path = os.path.join(new_run_dir(spark, "models"), version)
    ml.save(spark, challenger, path)
    both = ml.predict(challenger, ml.predict(champion, _range(feats, *holdout), "_champion"), "_challenger")
    high = ev.top_entities(feats, HIGH_DEMAND_K, SPEC.entity, SPEC.value, *train).select(SPEC.entity)
    verdict = cut_lineage(gov.promotion_gate(both, high, SPEC.entity, "_champion", "_challenger", SPEC.value), spark, "verdict")
    v = verdict.first()
    last_day = (as_datetime(train[1]) - dt.timedelta(days=1)).date().isoformat()
    registry.append(gov.register_event(
        spark, registry.next_seq(), MODEL_NAME, version, MODEL_TYPE, [train[0], last_day], FEATURES,
        {"MAE": v["challenger_mae"]}, "candidate" if v["promoted"] else "rejected",
        f"challenger trained from {train[0]} to {last_day}", stamp, path))
    if v["promoted"]:
        registry.append(gov.promote_event(spark, registry.next_seq(), MODEL_NAME, version, "challenger passed the gate", stamp))
    return verdict.withColumn("version", F.lit(version))


def challenger_gate(spark: SparkSession, data_dir: str, registry: Registry | None = None) -> DataFrame:
    """Challenger trained on February 1-15 against the champion on February 16-20."""
    feats = cut_lineage(fe.feature_table(demand.study_grid(spark, data_dir), SPEC), spark, "features")
    return gate_challenger(spark, data_dir, feats, cal.CHALLENGER_TRAIN, cal.HOLDOUT, "2025-02-21 00:00:00",
                           registry or champion_registry(spark, data_dir)).drop("version")


def expanding_retrain_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Challenger trained on all of January before the test days, against the champion on the three days after.

    Both versions are returned with the status that the decision gave them and their errors.
    """
    feats = cut_lineage(january_features(spark, data_dir), spark, "features")
    registry = champion_registry(spark, data_dir)
    verdict = gate_challenger(spark, data_dir, feats, cal.EXPANDING_TRAIN, cal.EXPANDING_HOLDOUT, "2025-01-29 00:00:00", registry)
    errors = verdict.select(F.inline(F.array(
        F.struct(F.lit(CHAMPION_VERSION).alias("version"), F.col("champion_mae").alias("holdout_mae"),
                 F.col("champion_high_zone_mae").alias("high_zone_mae")),
        F.struct("version", F.col("challenger_mae").alias("holdout_mae"),
                 F.col("challenger_high_zone_mae").alias("high_zone_mae")))))
    return gov.registry_state(registry.events()).join(errors, "version").select(
        "version", "status", F.col("training_period")[0].alias("training_start"),
        F.col("training_period")[1].alias("training_end"), "holdout_mae", "high_zone_mae")


def production_period_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """February end to end: score, rewrite the log, monitor, drift, trigger, retrain, gate, record.

    The alert limit comes from the champion's own forecasts of the January test days over the same zones.
    """
    run = new_run_dir(spark, "production")
    log = audit_log(spark, data_dir, run)
    replay_test_days(spark, data_dir, log)
    scored = score_february(spark, data_dir, log).where(
        (F.col("model_version") == CHAMPION_VERSION) & (F.col(au.TS) >= ts_literal(cal.TEST[0])))
    health = au.monitor_audit(scored, os.path.join(run, "monitoring")).first()
    explore.drift_report_of(explore.drift_samples(spark, data_dir)).write.parquet(os.path.join(run, "drift_report"))
    drift = spark.read.parquet(os.path.join(run, "drift_report")).first()
    registry = Registry(spark, os.path.join(run, "registry"))
    registry.append(read_table(spark, data_dir, "registry_events"))
    verdict = challenger_gate(spark, data_dir, registry).first()
    schema = ("model_version string, scored_rows bigint, production_mae double, peak_rolling_mae double, "
              "alert_count bigint, triggered boolean, drift_status string, decision string, "
              "champion_mae double, challenger_mae double")
    return spark.createDataFrame([(
        CHAMPION_VERSION, health["n_rows"], health["mae"], health["peak_rolling_mae"], health["alert_count"],
        health["alert_count"] > 0, drift["overall_status"], "promoted" if verdict["promoted"] else "rejected",
        verdict["champion_mae"], verdict["challenger_mae"])], schema)


# -- serving ------------------------------------------------------------------------
def _answers(spark: SparkSession, data_dir: str, model: ml.BoostedTrees, version: str) -> DataFrame:
    return serving.answer_requests(spark, data_dir, lambda inputs: ml.predict(
        model, inputs.withColumn(SPEC.entity, F.col("zone").cast("int")), "_f"), version)


def serve_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer forecast requests with the January champion from point-in-time inputs."""
    return _answers(spark, data_dir, champion_model(spark, data_dir)[0], CHAMPION_VERSION).select(
        "request_id", "zone", "ts", "status", "predicted_demand", "model_version")


def serve_current_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer forecast requests with the version that the registry names champion now.

    A champion whose artifact is gone or damaged is trained again on its registered period.  Without a champion, or without
    trips in that period, requests are still validated but get no forecast.
    """
    state = gov.registry_state(read_table(spark, data_dir, "registry_events"))
    champion = state.where((F.col("model_name") == MODEL_NAME) & (F.col("status") == "champion")).first()
    model = None
    if champion is not None and champion["artifact_path"]:
        model = ml.load_if_sound(spark, champion["artifact_path"])
    if champion is not None and model is None and len(champion["training_period"] or []) == 2 and all(champion["training_period"]):
        first, last = (dt.date.fromisoformat(day[:10]) for day in champion["training_period"])
        found = stored_model(spark, data_dir, champion["version"],
                             lambda: fe.feature_table(demand.study_grid(spark, data_dir), SPEC),
                             (first.isoformat(), (last + dt.timedelta(days=1)).isoformat()))
        model = found and found[0]
    if model is None:
        return serving.answer_requests(spark, data_dir, lambda inputs: inputs.withColumn("_f", F.lit(None).cast("double")), None)
    return _answers(spark, data_dir, model, champion["version"])
