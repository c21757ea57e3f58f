import random
from collections import Counter

from corpus_pipeline import STAGES, keep_clean, keep_one_of_each, run, shard


def test_stages_over_odd_rows(spark, documents, sf0001):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    first, passage = text(200), spark.read.parquet(f"{sf0001}/benchmark.parquet").first().text
    docs = documents([(1, first), (2, first + " end"), (3, text(100)), (4, f"{text(20)} {passage}"), (None, "no id"), (5, None), (6, ""), (7, text(30)), (7, text(30))]).selectExpr("*", "1 AS _id")
    assert {r.doc_id for r in keep_one_of_each(spark, docs, sf0001).collect()} == {1, 3, 4, None, 5, 6, 7}
    assert {r.doc_id for r in keep_clean(spark, docs, sf0001).collect()} == {1, 2, 3, None, 5, 6, 7}
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, sf0001).columns == docs.columns
        assert stage(spark, documents([]), sf0001).count() == 0
    assert shard(spark, docs, sf0001).count() == 9 and shard(spark, documents([]), sf0001).count() == 0


def test_whole_run(spark, sf0001):
    out = run(spark, sf0001)
    rows = out.collect()
    assert {r["shard"] for r in rows} == set(range(8)) and max(Counter(r.doc_id for r in rows).values()) == 2
    assert out.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
