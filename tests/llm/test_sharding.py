import random

import numpy as np
from pyspark.sql import functions as F

from gridcast.llm.sharding import VIRTUAL_SLOTS, balanced_shards, document_shards, first_map, rebalanced, slot_map, slot_sizes


def _loads(shard_of, size, shards):
    return np.bincount(shard_of, size, minlength=shards)


def test_rebalancing_evens_out_and_moves_little():
    rng = np.random.default_rng(1)
    for size in (rng.integers(1, 100_000, VIRTUAL_SLOTS), (rng.random(VIRTUAL_SLOTS) < 0.05) * rng.integers(1, 9000, VIRTUAL_SLOTS)):
        start = first_map(8)
        even = rebalanced(start, size, 8)
        load = _loads(even, size, 8)
        assert load.max() - load.min() <= 0.01 * load.mean()
        assert (even != start)[size > 0].mean() < 0.3
        grown = rebalanced(even, size, 9)
        load = _loads(grown, size, 9)
        assert load.max() - load.min() <= 0.01 * load.mean() and (grown != even)[size > 0].mean() < 0.2
        fewer = rebalanced(even, size, 7)
        assert fewer.max() == 6 and (fewer == even)[even < 7].mean() > 0.6


def test_one_large_slot_and_no_rows():
    size = np.zeros(VIRTUAL_SLOTS, int)
    assert (rebalanced(first_map(8), size, 8) == first_map(8)).all()
    size[5], size[13], size[21] = 1000, 10, 10
    even = rebalanced(first_map(8), size, 8)
    assert len({even[5], even[13], even[21]}) == 3


def test_map_versions(spark, documents):
    rng = random.Random(1)
    docs = documents([(i, "x" * rng.randrange(5000)) for i in range(2000)])
    sizes = slot_sizes(docs, F.length("text"), "doc_id")
    first = slot_map(sizes, 8)
    second = slot_map(sizes, 9, first)
    a, b = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, second))
    assert {r.version for r in second.collect()} == {2} and len(a) == len(b) == VIRTUAL_SLOTS
    assert set(b.values()) == set(range(9)) and sum(a[s] != b[s] for s in a) < VIRTUAL_SLOTS / 4


def test_shards_of_odd_rows(documents):
    docs = documents([(1, None), (2, ""), (None, "a"), (None, None), (3, "b" * 100_000), (4, "c"), (4, "c")]).selectExpr("*", "9 AS shard", "1 AS virtual_slot")
    got = balanced_shards(docs)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "virtual_slot", "shard"]
    rows = got.collect()
    assert len(rows) == 7 and {r.shard for r in rows} <= set(range(8)) and len({r.shard for r in rows if r.doc_id == 4}) == 1
    assert balanced_shards(documents([])).collect() == []


def test_places_have_no_gaps(spark, sf0001):
    rows = document_shards(spark, sf0001).collect()
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert all(places == list(range(len(places))) for places in shards.values())
    load = [sum(r.size for r in rows if r.shard == s) for s in shards]
    assert max(load) - min(load) < 0.02 * max(load)
