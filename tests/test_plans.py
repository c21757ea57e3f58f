"""Physical plans: pushed filters, pruned columns, no Python in the data path, no single-task windows."""

import pytest

from gridcast.plans import audit, demand, explore, serving


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def explain(df, mode: str) -> str:
    jvm = df._sc._jvm
    return df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode))


def formatted(df) -> str:
    return explain(df, "formatted")


def test_trip_scan_prunes_columns_and_pushes_the_time_bound(spark, sf001):
    text = formatted(demand.bucket_counts(spark, sf001))
    assert "ReadSchema: struct<trip_id:bigint,request_datetime:timestamp_ntz,PULocationID:int>" in text
    assert "GreaterThanOrEqual(request_datetime,2025-01-01T00:00)" in text
    assert "LessThan(request_datetime,2025-03-01T00:00)" in text


@pytest.mark.parametrize("job", [demand.feature_table, demand.model_comparison, audit.monitoring_summary,
                                 explore.ks_test, explore.pareto_curve, serving.score_requests_baseline])
def test_no_python_in_the_data_path(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, node


# The Pareto ranking keeps one global window, but only over one offset row per range
# partition; it is checked for correctness elsewhere and left out here.
@pytest.mark.parametrize("job", [demand.feature_table, demand.lag_features, demand.incremental_features,
                                 explore.ks_test])
def test_grid_sized_windows_are_partitioned(spark, sf001, job):
    df = job(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    assert "SinglePartition" not in explain(df, "simple")
