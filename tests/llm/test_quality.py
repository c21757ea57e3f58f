import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridcast.llm import text_arrays as ta
from gridcast.llm.quality import document_quality, fit_quality, score_quality, statistics


def test_held_out_accuracy(spark, sf001):
    from gridcast.sources.tables import read_table

    scored = document_quality(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id")
    rows = scored.where("held_out").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert len(rows) > 50 and sum(good) >= 0.98 * len(good) and sum(bad) <= 0.2 * len(bad)
    assert scored.where("score NOT BETWEEN 0 AND 1 OR score IS NULL").isEmpty()


def test_statistics_do_not_depend_on_neighbours():
    texts = ["", "The The cat!!", "é | x", None, "a\nb " * 500]
    rows = lambda part: np.vstack([statistics(data, offsets) for _, _, data, offsets in ta.chunks(pa.array(part, pa.string()))])
    assert np.allclose(rows(texts), np.vstack([rows([t]) for t in texts]))


def test_odd_rows_and_no_labels(spark, documents):
    rng = random.Random(1)
    # Made-up good and bad texts.
    rows = [(i, " ".join(rng.choice(["sun", "moon", "tree", "river"]) + ("$$$" if i % 2 else "") for _ in range(rng.randrange(5, 50)))) for i in range(400)]
    odd = [(1000, None), (1001, ""), (1002, " \n"), (None, "a b"), (1004, "long " * 50_000), (1, rows[1][1])]
    docs = documents(rows + odd).withColumn("score", F.lit("x")).withColumn("label", F.lit(3))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(None, 1), (5000, 0), (7, None), (8, 4)], "doc_id long, quality int")
    got = score_quality(docs, fit_quality(docs, labels))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "label", "score"]
    got = got.collect()
    assert len(got) == 406 and all(0 <= r.score <= 1 for r in got)
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in got if r.doc_id is not None and r.doc_id < 400)
    none = fit_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, none).collect()} == {1.0}
    assert score_quality(documents([]), none).collect() == []
