"""Approximate jobs against their exact counterparts, within the stated error."""

from compare import duck
from gridcast.plans import demand, explore


def test_approx_zone_percentiles_within_rank_error(spark, sf001):
    got = {r.PULocationID: r for r in explore.approx_zone_percentiles(spark, sf001).collect()}
    grid = duck(sf001, demand.STUDY_GRID_CTE + " SELECT PULocationID, list(demand ORDER BY demand) AS v FROM grid GROUP BY 1")
    assert len(got) == len(grid)
    for zone, values in zip(grid["PULocationID"], grid["v"]):
        vals = list(values)
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = getattr(got[zone], col)
            positions = [i + 1 for i, v in enumerate(vals) if v == x]
            assert positions and min(abs(i - q * n) for i in positions) <= 0.01 * n + 1, (zone, col, x)


def test_approx_daily_trips_within_five_percent(spark, sf001):
    got = {(r.PULocationID, r.date): r.approx_trips for r in explore.approx_daily_trips(spark, sf001).collect()}
    exact = duck(sf001, """
        SELECT PULocationID, CAST(request_datetime AS DATE) AS date, count(DISTINCT trip_id) AS n FROM trip_records
        WHERE request_datetime IS NOT NULL AND PULocationID IS NOT NULL
          AND request_datetime >= TIMESTAMP '2025-01-01' AND request_datetime < TIMESTAMP '2025-03-01' GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for zone, date, n in zip(exact["PULocationID"], exact["date"], exact["n"]):
        a = got[(zone, date.date() if hasattr(date, "date") else date)]
        assert a >= 1 and abs(a - n) <= 0.05 * n


def test_approx_psi_close_to_exact(spark, sf001):
    exact = {r.feature: r.psi for r in explore.psi(spark, sf001).collect()}
    approx = {r.feature: r.psi for r in explore.approx_psi(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for f, e in exact.items():
        assert abs(approx[f] - e) <= 0.01 + 0.05 * e, f


def test_distinct_counts_of_large_groups(spark):
    from gridcast.operators.profile import approx_distinct_per_day

    rows = spark.range(600_000).selectExpr("id div 2 AS trip_id", "1 AS PULocationID", "TIMESTAMP_NTZ'2025-01-05 10:00:00' AS request_datetime")
    assert abs(approx_distinct_per_day(rows).first().approx_trips - 300_000) <= 0.03 * 300_000
