import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm.nearest_vectors import HashTables, embedding_neighbours, nearest_vectors


def _nearest(rows, count=10):
    """Every hundredth vector's nearest others by comparing it with each of them."""
    out = {}
    for i, v in rows:
        if i % 100 == 0:
            far = sorted((float(np.linalg.norm(np.subtract(v, w, dtype=np.float64))), j) for j, w in rows if j != i)
            out[i] = far[:count]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.score, r.vec_id))
    return out


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def _recall(found, want):
    hits = sum(len({i for _, i in found[q]} & {i for _, i in best}) for q, best in want.items())
    return hits / sum(map(len, want.values()))


def test_recall_and_distances(spark):
    """A third of the vectors are equal, a third lie close together, and the rest is spread out."""
    random = np.random.default_rng(3)
    same, centre = random.normal(size=(2, 16))
    vectors = np.concatenate([np.tile(same, (700, 1)), centre + 0.01 * random.normal(size=(700, 16)), random.normal(size=(700, 16))])
    rows = [(int(i), v.astype(np.float32).tolist()) for i, v in zip(random.permutation(2100), vectors)]
    found, want = _found(nearest_vectors(_table(spark, rows), F.col("vec_id") % 100 == 0)), _nearest(rows)
    assert found.keys() == want.keys() and all(len(f) == 10 for f in found.values())
    assert _recall(found, want) >= 0.9
    vector = {i: np.array(v, np.float64) for i, v in rows}
    assert all(abs(score - np.linalg.norm(vector[q] - vector[i])) < 1e-12 for q, best in found.items() for score, i in best)
    equal = [i for i, v in rows if v == np.float32(same).tolist()]
    assert all(found[q] == [(0.0, i) for i in sorted(set(equal) - {q})[:10]] for q in equal if q % 100 == 0)


def test_odd_vectors_and_lonely_queries(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 8)] + [(100, [1e9, -1e9]), (200, [2.0, 1.0])]
    odd = [(300, None), (301, [0.0, 0.0]), (400, [float("nan"), 1.0]), (401, [None, 1.0]), (402, [float("inf"), 1.0]), (500, [1.0]), (501, []), (None, [1.0, 1.0])]
    table = _table(spark, rows + odd + rows[:3]).selectExpr("*", "1 AS id", "2 AS bucket", "3 AS score")
    found, want = _found(nearest_vectors(table, F.col("vec_id") % 100 == 0)), _nearest(rows)
    assert found.keys() == want.keys()
    for q, best in want.items():
        assert [i for _, i in found[q]] == [i for _, i in best] and [d for d, _ in found[q]] == pytest.approx([d for d, _ in best])
    assert found[200][:3] == [(0.0, 2), (1.0, 1), (1.0, 3)] and len(found[100]) == 8
    assert nearest_vectors(_table(spark, []), F.lit(True)).collect() == []
    assert nearest_vectors(_table(spark, [(100, [1.0])]), F.lit(True)).collect() == []


def test_probes_start_at_the_own_bucket():
    vectors = np.random.default_rng(1).normal(size=(50, 8))
    tables = HashTables.fitted(vectors, 3, 4, 1.5, 1)
    probes = tables.probes(vectors, 40)
    assert (probes[..., 0] == tables.buckets(vectors)).all()
    assert all(len(set(p)) == 40 for p in probes.reshape(-1, 40).tolist())


def test_neighbours_over_a_table(spark, sf0001, sf001):
    for folder in (sf0001, sf001):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        assert _recall(_found(embedding_neighbours(spark, folder)), _nearest(rows)) >= 0.9
