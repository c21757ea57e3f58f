"""Sources mixed to target weights in fixed-length blocks.

The words of each source, in an order of its own, are packed into blocks of equal length.  An output shard holds a fixed
number of blocks, and how many come from each source is drawn for every shard; what has been drawn is taken off the source's
target, so that the shards together meet it.  The n-th block drawn from a source is found through a pseudorandom permutation of
its block numbers, so no list of blocks is ever shuffled: drawn numbers and packed blocks are joined by number.  Once a source is
used up, its permutation starts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from re import compile as pattern

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import saved
from gridcast.sources.tables import read_table

BLOCK_WORDS = 128
#: Draws listed by one row of the plan.
DRAW_RANGE = 65_536
#: Parts in which the word positions of one source are added up.
ORDER_PARTS = 1024
_WORD = pattern(r"[^\x20\x09-\x0D]+")


def targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """``total`` shared out by weight with no share above ``most`` times its size; the excess is shared again by weight."""
    out = [0.0] * len(sizes)
    open_, left = [i for i, size in enumerate(sizes) if size], float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        if not full:
            for i in open_:
                out[i] = unit * weights[i]
            break
        for i in full:
            out[i] = most * sizes[i]
            left -= out[i]
        open_ = [i for i in open_ if i not in set(full)]
    return out


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """``index`` under a pseudorandom permutation of 0 to ``size`` - 1 that ``key`` chooses.

    A Feistel network permutes the next even power of two; values beyond ``size`` go through it again.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    value, open_ = index.astype(np.uint64), np.ones(len(index), bool)
    key = key.astype(np.int64).view(np.uint64)
    while open_.any():
        left, right = value[open_] >> half[open_], value[open_] & low[open_]
        for turn in range(4):
            x = (right + key[open_] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((x >> np.uint64(32)) & low[open_])
        value[open_] = (left << half[open_]) | right
        open_ = value >= size.astype(np.uint64)
    return value.astype(np.int64)


def _draws(quotas: list[int], shards: int, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """``(shard, source number, first draw, draws)``: each shard's draws are multinomial among the blocks still owed."""
    rng, left, done = np.random.default_rng(seed), np.array(quotas, np.int64), np.zeros(len(quotas), np.int64)
    for shard in range(shards):
        size = ceil(int(left.sum()) / (shards - shard))
        drawn = np.zeros(len(quotas), np.int64)
        while (missing := size - int(drawn.sum())) > 0:
            rest = left - drawn
            drawn += np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
        for source in np.flatnonzero(drawn):
            yield shard, int(source), int(done[source]), int(drawn[source])
        left -= drawn
        done += drawn


def _numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for draw in batches:
        number = permuted((draw["draw"] % draw["blocks"]).to_numpy(), draw["blocks"].to_numpy(), draw["key"].to_numpy() + draw["draw"].to_numpy() // draw["blocks"].to_numpy())
        yield pd.DataFrame({"source_no": draw["source_no"], "block": number, "shard": draw["shard"], "pass": draw["draw"] // draw["blocks"]})


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> list[tuple]:
    """``(source, size, words to place, target)`` of every source by code point, null last; one row per source meets on the driver."""
    distinct = sized.groupBy("source", "id", "print").agg(F.max("size").alias("once"), F.sum("size").alias("size"))
    rows = distinct.groupBy("source").agg(F.sum("size").alias("size"), F.sum("once").alias("once")).collect()
    rows.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in rows]
    aims = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], share * sum(sizes), most)
    return [(r["source"], r["size"], r["once"], t) for r, t in zip(rows, aims)]


def _print(text_col: str, source_col: str) -> Column:
    """Tells rows that repeat an id apart by text and source."""
    return F.xxhash64(F.col(text_col), F.lit(0), F.col(source_col))


def word_count(text: str) -> Column:
    """Words of a text column: runs of characters other than blanks; null has none."""
    blanks = " \t\n\x0b\f\r"
    marks = F.regexp_replace(F.ltrim(F.col(text).cast("string"), F.lit(blanks)), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def mixture(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7,
            shards: int = 64, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Which words of which documents make up a mix of ``share`` times all words.

    Sources, ordered by code point with null last, get ``weights`` in turn; no target exceeds ``most`` times its
    source's words.  Returns two tables:

    * documents: ``id``, ``source``, ``size`` (words: runs of non-blank characters), ``source_size``, ``target``, ``print``;
    * pieces: ``id``, ``shard``, ``pass`` (how often the source had been used up), ``block``, ``first_word``, ``words``, ``print``.

    Null and empty texts have no words and no pieces.  ``id``, which may be null, and ``print`` lead from one table to the other.  Rows that
    repeat an id are documents of their own; if they repeat text and source too, they share pieces, and each of them takes
    those words.  The same table and seed give the same mix, however it is partitioned.
    """
    sized = saved(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), _print(text_col, source_col).alias("print"),
        word_count(text_col).alias("size")))
    plan = source_targets(sized, weights, share, most)
    spark = docs.sparkSession
    kind = "source string, source_size long, target double, source_no int, blocks long, quota long"
    blocks = [ceil(once / BLOCK_WORDS) for _, _, once, _ in plan]
    quotas = [min(round(target * b / size), int(most * b)) if size else 0 for (_, size, _, target), b in zip(plan, blocks)]
    sources = spark.createDataFrame([(s, n, t, i, b, q) for i, ((s, n, _, t), b, q) in enumerate(zip(plan, blocks, quotas))], kind)
    # The table of sources has just been on the driver: a row for each.
    known = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])

    # Word positions within a source: totals of many small parts, then positions inside each part.
    part = F.pmod(F.xxhash64("id", "print"), F.lit(ORDER_PARTS))
    filled = known.where("size > 0").groupBy("source_no", "id", "print").agg(F.max("size").alias("size")).withColumn("part", part)
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (filled.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
             .withColumn("offset", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words"))
    inside = Window.partitionBy("source_no", "part").orderBy("id", "print").rowsBetween(Window.unboundedPreceding, 0)
    placed = (filled.withColumn("until", F.sum("size").over(inside)).join(parts, ["source_no", "part"])
              .select("source_no", "id", "print", "size", (F.col("offset") + F.col("until") - F.col("size")).alias("at")))
    packed = (placed.withColumn("block", F.explode(F.expr(f"sequence(at div {BLOCK_WORDS}, (at + size - 1) div {BLOCK_WORDS})")))
              .withColumn("from", F.greatest("at", F.col("block") * BLOCK_WORDS))
              .select("source_no", "block", "id", "print", (F.col("from") - F.col("at")).alias("first_word"),
                      (F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS) - F.col("from")).alias("words")))

    # Few rows list very many draws, so their number decides the partitions; by size the planner would make it one.
    drawn = spark.createDataFrame(
        pd.DataFrame(_draws(quotas, shards, seed), columns=["shard", "source_no", "first", "n"]).astype("int64"), "shard long, source_no int, first long, n long")
    draws = (drawn.join(F.broadcast(sources.select("source_no", "blocks")), "source_no")
             .withColumn("from", F.explode(F.expr(f"sequence(first, first + n - 1, {DRAW_RANGE})")))
             .repartition(sum(quotas) // (4 * DRAW_RANGE) + 1, "source_no", "from")
             .select("source_no", "shard", "blocks", F.xxhash64(F.lit(seed), "source_no").alias("key"),
                     F.explode(F.expr(f"sequence(from, least(first + n, from + {DRAW_RANGE}) - 1)")).alias("draw")))
    taken = draws.mapInPandas(_numbers, "source_no int, block long, shard long, pass long")
    # Both sides grow with the input, which the planner can't tell from the plan's few rows.
    pieces = packed.join(taken.hint("merge"), ["source_no", "block"]).select("id", "shard", "pass", "block", "first_word", "words", "print")
    return known.select("id", sized["source"], "size", "source_size", "target", "print"), pieces


def _taken_text(text: str, pieces: list[dict]) -> str:
    """The words that one pass takes from a text; a text taken whole stays as it is."""
    spans: list[list[int]] = []
    for first, words in sorted((p["first_word"], p["words"]) for p in pieces):
        if spans and first == spans[-1][1]:
            spans[-1][1] += words
        else:
            spans.append([first, first + words])
    places = [m.span() for m in _WORD.finditer(text)]
    if spans == [[0, len(places)]]:
        return text
    return "\n".join(text[places[a][0]:places[min(b, len(places)) - 1][1]] for a, b in spans if a < len(places))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [_taken_text(text.as_py(), pieces.as_py()) for text, pieces in zip(batch.column(1), batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc", "taken"])


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chars_col: str = "n_chars",
                    source_col: str = "source", **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``: a row for each pass that takes words of a document.

    ``text_col`` holds the words taken, and ``chars_col``, if there is one, their characters.  Documents without words
    are left out.  Rows that repeat an id, its text and its source all get the same words.
    """
    _, pieces = mixture(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    runs = (pieces.groupBy(F.col("id").alias("_id"), F.col("print").alias("_print"), "pass")
            .agg(F.collect_list(F.struct("first_word", "words")).alias("pieces")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("string").alias("text"), _print(text_col, source_col).alias("print")).where("text IS NOT NULL")
    cut = rows.join(runs, F.expr("id <=> _id AND print = _print")).select("doc", "text", "pieces")
    cut = cut.mapInArrow(_cut, cut.select("doc", F.col("text").alias("taken")).schema)
    new = {text_col: F.col("taken"), chars_col: F.length("taken").cast("long")}
    return cut.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` a mix of one and a half times all words takes."""
    sized, pieces = mixture(read_table(spark, data_dir, "documents"))
    taken = pieces.groupBy(F.col("id").alias("_id"), F.col("print").alias("_print")).agg(F.sum("words").alias("taken"))
    return (sized.join(taken, F.expr("id <=> _id AND print = _print"), "left")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))
