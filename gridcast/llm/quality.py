"""Quality scores of documents from labelled examples.

A text is described by a few statistics of its bytes and words.  Random Fourier features of the statistics
approximate a Gaussian kernel, so that ridge regression on them is a kernel method whose cost doesn't grow with the
number of examples: every partition sums its share of the normal equations, and only the sums meet.  Isotonic regression on
examples set aside turns the regression's values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import text_arrays as ta
from gridcast.llm.storage import saved
from gridcast.sources.tables import read_table

#: Bytes counted together, each as a share of the text.
CLASSES = {
    "upper": ta.byte_table((0x41, 0x5A)), "digit": ta.byte_table((0x30, 0x39)), "blank": ta.BLANK, "line": ta.byte_table((0x0A, 0x0A)),
    "stop": ta.byte_table((0x2C, 0x2E), (0x3A, 0x3B)), "call": ta.byte_table((0x21, 0x21), (0x3F, 0x3F)),
    "mark": ta.byte_table((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x40, 0x40), (0x5B, 0x60), (0x7E, 0x7E)),
    "bar": ta.byte_table((0x7B, 0x7D)), "beyond_ascii": ta.byte_table((0x80, 0xFF)),
}
FEATURES = 320
PARTITIONS = 16


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of statistics for each text; an empty text has zeros."""
    size = np.diff(offsets)
    share = lambda count, of: count / np.maximum(of, 1)
    out = [np.log1p(size)]
    for table in CLASSES.values():
        places = np.flatnonzero(table[data])
        out.append(np.sqrt(share(np.diff(np.searchsorted(places, offsets)), size)))
    prints, first = ta.words(data, offsets, ta.BLANK)
    count = np.diff(first)
    row = np.repeat(np.arange(len(size)), count)
    distinct = np.unique((row.astype(np.uint64) << np.uint64(52)) | (prints >> np.uint64(12))) >> np.uint64(52)
    twice = np.flatnonzero((prints[1:] == prints[:-1]) & (row[1:] == row[:-1]))
    out.append(share(np.bincount(distinct.astype(np.int64), minlength=len(size)), count))
    out.append(share(np.bincount(row[twice], minlength=len(size)), count))
    out.append(share(size, count) ** 0.5 * (count > 0))
    return np.column_stack(out).astype(np.float64)


@dataclass
class QualityModel:
    """A fitted scorer; without examples of both kinds it gives every text the same score."""

    mean: np.ndarray
    scale: np.ndarray
    frequency: np.ndarray
    phase: np.ndarray
    weight: np.ndarray
    boundary: np.ndarray
    probability: np.ndarray

    def kernel(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.frequency + self.phase) * np.sqrt(2 / len(self.phase))
        return np.column_stack([waves, np.ones(len(stats))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.kernel(stats) @ self.weight

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.boundary, self.probability), 0, 1)


def _statistics_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in ta.chunks(batch.column("text")):
            part = batch.slice(start, end - start)
            yield pa.RecordBatch.from_arrays([part.column("label"), part.column("aside"), pa.array(list(statistics(data, offsets)))], ["label", "aside", "stats"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _equations(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            waves = model.kernel(_matrix(batch.column("stats")))
            total += waves.T @ np.column_stack([waves, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])
    return run


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                most: int = 20_000, ridge: float = 1e-3, seed: int = 1) -> QualityModel:
    """Learn from the documents that ``labels`` marks 1 (good) or 0.

    About ``most`` labelled documents are used, chosen by a hash of their ids; a quarter of them calibrates.  Other labels,
    nulls and ids without a document are ignored.
    """
    spark = docs.sparkSession
    marked = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("label")).where("label IN (0, 1) AND _id IS NOT NULL")
    share = min(1.0, most / max(1, marked.count()))
    draw = lambda salt: F.pmod(F.xxhash64("_id", F.lit(salt)), F.lit(1_000_000)) / 1_000_000
    chosen = marked.where(draw(seed) < share).withColumn("aside", draw(seed + 1) < 0.25)
    # At most about ``most`` short rows, so they can be sent to every task.
    examples = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "_id")
    rows = saved(examples.select("text", "label", "aside").mapInArrow(_statistics_of, "label double, aside boolean, stats array<double>"))

    width = len(CLASSES) + 4
    moments = rows.agg(F.avg("label"), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    rng = np.random.default_rng(seed)
    if moments[0] in (None, 0.0, 1.0) or rows.where("aside").agg(F.countDistinct("label")).first()[0] < 2:
        flat = 1.0 if moments[0] is None else moments[0]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(2), np.array([0.0]), np.array([flat]))
    mean, scale = np.array(moments[1:width + 1]), np.array(moments[width + 1:])
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1), rng.normal(0, 1 / np.sqrt(width), (width, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))
    sums = rows.where("NOT aside").repartition(PARTITIONS).mapInArrow(_equations(model), "sums array<double>").collect()
    total = np.sum([r["sums"] for r in sums], axis=0).reshape(FEATURES + 1, FEATURES + 2)
    n = total[-1, -2]
    model.weight = np.linalg.solve(total[:, :-1] + ridge * n / FEATURES * np.eye(FEATURES + 1), total[:, -1])

    aside = rows.where("aside").select("label", "stats").toPandas()
    raw = model.raw(np.stack(aside["stats"]))
    points = spark.createDataFrame([(float(y), [float(x)]) for x, y in zip(raw, aside["label"])], "label double, x array<double>")
    fitted = IsotonicRegression().fit(points.select("label", array_to_vector("x").alias("features")))
    model.boundary, model.probability = np.array(fitted.boundaries), np.array(fitted.predictions)
    return model


def _scores(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in ta.chunks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(start, end - start), pa.array(model.score(statistics(data, offsets)))], ["doc", "score"])
    return run


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1, the probability that a text is good; only the text decides it.

    Null and empty texts are scored like any other, as texts without bytes.  Repeated rows score alike.  A column named
    ``score_col`` is replaced.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != score_col]).alias("doc"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("doc", F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(_scores(model), schema).select("doc.*", F.col("score").alias(score_col))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def learned_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """A model of the ``labels`` table, without the ids held out."""
    return fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``; ``predicted`` is 1 from a score of 0.3 on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, learned_model(spark, docs, data_dir))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
