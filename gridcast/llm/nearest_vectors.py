"""Nearest neighbours of many vectors at once, by multi-probe p-stable hashing.

A hash function projects a vector on a random direction whose components are normally distributed, and cuts the line into cells of
equal width; near vectors mostly fall into the same or the next cell.  A table joins a few such functions to buckets.  A query
looks into its own bucket of each table and then into buckets with some cells changed, in the order in which they are likely to
hold a neighbour: by the squared distances from the query to the cells' edges.  Candidates of all tables are merged and ranked by
their exact distance.

Queries travel to the buckets they probe, and a bucket answers with each query's best rows only, so no list of candidates is
ever stored.  Large buckets are split into tiles of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import saved
from gridcast.llm.text_arrays import mixed
from gridcast.sources.tables import read_table

#: Most rows and queries that are compared in one group.
TILE_ROWS = 20_000
TILE_QUERIES = 10_000
#: Distances held at once, and exact ones.
TILE_CELLS = 4_000_000
EXACT_PAIRS = 100_000
#: How many cells a probe may lie from the query's own one, for each function.
REACH = 4


@dataclass(frozen=True)
class HashTables:
    """Random projections of several tables: ``direction`` by component, table and function, ``shift`` in cells."""

    direction: np.ndarray
    shift: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, tables: int, functions: int, width: float, seed: int) -> HashTables:
        """Tables whose cells are ``width`` times as wide as the sample's projections deviate."""
        random = np.random.default_rng(seed)
        deviation = np.sqrt(np.square(sample - sample.mean(axis=0)).sum(axis=1).mean()) or 1.0
        direction = random.normal(size=(sample.shape[1], tables, functions)) / (width * deviation)
        return cls(direction, random.uniform(size=(tables, functions)))

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("nd,dtf->ntf", vectors, self.direction, optimize=True) + self.shift

    def _numbers(self, cells: np.ndarray) -> np.ndarray:
        """A 64-bit number of each bucket, from its table and cells."""
        number = np.arange(cells.shape[1], dtype=np.uint64).reshape(1, -1, *[1] * (cells.ndim - 3)) + np.zeros(cells.shape[:-1], np.uint64)
        for function in range(cells.shape[-1]):
            number = mixed(number * np.uint64(31) + cells[..., function].astype(np.int64).view(np.uint64) + np.uint64(1))
        return number.view(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        return self._numbers(np.floor(self._places(vectors)))

    def probes(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most promising buckets of each table for each vector, the most promising first."""
        places = self._places(vectors)
        own = np.floor(places)
        steps = np.arange(-REACH, REACH + 1)
        inside = (places - own)[..., None]
        gaps = np.square(np.where(steps > 0, steps - inside, np.where(steps < 0, inside - steps - 1, 0)))
        # The best choices for some functions extend the best ones for fewer functions.
        score, cells = np.zeros((*own.shape[:2], 1)), np.zeros((*own.shape[:2], 1, 0))
        for function in range(own.shape[2]):
            score = (score[..., None] + gaps[:, :, function, None, :]).reshape(*own.shape[:2], -1)
            best = np.argsort(score, axis=2, kind="stable")[..., :count]
            score = np.take_along_axis(score, best, axis=2)
            before = np.take_along_axis(cells, (best // len(steps))[..., None], axis=2)
            cells = np.concatenate([before, (own[:, :, function, None] + steps[best % len(steps)])[..., None]], axis=3)
        return self._numbers(cells)


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest_rows(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """``(query id, row id, distance)`` of each query's nearest rows with other ids; ties go to smaller ids, and each id counts once."""
    found: list[tuple[np.ndarray, ...]] = []
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    new = np.flatnonzero(np.r_[True, np.diff(ids) != 0])
    norm = np.square(rows).sum(axis=1)
    step = max(1, TILE_CELLS // len(rows))
    for start in range(0, len(queries), step):
        part, own = queries[start:start + step], query_ids[start:start + step]
        size = np.square(part).sum(axis=1)
        square = size[:, None] + norm - 2 * part @ rows.T
        square[own[:, None] == ids] = np.inf
        # Products round differently from the distance itself, so a little more than the best rows is compared exactly.
        least = square if len(new) == len(ids) else np.minimum.reduceat(square, new, axis=1)
        last = np.partition(least, count - 1, axis=1)[:, count - 1] if len(new) > count else np.full(len(part), np.inf)
        query, row = np.nonzero((square <= (last + 1e-12 * (size + norm.max()))[:, None]) & (square < np.inf))
        exact = np.concatenate([np.zeros(0)] + [np.sqrt(np.square(part[query[a:a + EXACT_PAIRS]] - rows[row[a:a + EXACT_PAIRS]]).sum(axis=1))
                                                for a in range(0, len(query), EXACT_PAIRS)])
        order = np.lexsort((exact, ids[row], query))
        order = order[np.r_[True, (np.diff(query[order]) != 0) | (np.diff(ids[row[order]]) != 0)][:len(order)]]
        order = order[np.lexsort((ids[row[order]], exact[order], query[order]))]
        query, row, exact = query[order], row[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < count
        found.append((own[query[best]], ids[row[best]], exact[best]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _hashed(tables: HashTables, probes: int | None):
    """Each vector once for every bucket that holds it, or that it probes."""
    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                vectors = _matrix(part.column("vector"), len(tables.direction))
                bucket = (tables.buckets(vectors) if probes is None else tables.probes(vectors, probes)).reshape(len(part), -1)
                again = part.take(pa.array(np.repeat(np.arange(len(part)), bucket.shape[1])))
                yield pa.RecordBatch.from_arrays([pa.array(bucket.ravel()), *again.columns], ["bucket", "id", "vector"])
    return run


def _best_of_buckets(rows: DataFrame, queries: DataFrame, dimension: int, count: int) -> DataFrame:
    """``(query_id, vec_id, score)``: the nearest rows to each query in every bucket that it shares with rows.

    Both sides have ``bucket``, ``id`` and ``vector``.  A bucket with many rows or queries is cut into tiles.
    """
    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(left) and len(right):
            found = nearest_rows(right["id"].to_numpy(), _matrix(right["vector"], dimension), left["id"].to_numpy(), _matrix(left["vector"], dimension), count)
        return pa.table([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    sizes = (rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("row_parts"))
             .join(queries.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / TILE_QUERIES).alias("query_parts")), "bucket"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(sizes, "bucket").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
                .select(*[F.col(c).alias(c) for c in ("bucket", "row_part", "query_part", "id", "vector")])  # new columns: both sides may be one table
                .groupBy("bucket", "row_part", "query_part"))

    return (dealt(rows, "row_part", "query_part").cogroup(dealt(queries, "query_part", "row_part"))
            .applyInArrow(tile, "query_id long, vec_id long, score double"))


def _ranked(found: DataFrame, count: int) -> DataFrame:
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 10,
                    tables: int = 2, functions: int = 4, width: float = 1.5, probes: int = 70, sample: int = 5_000, seed: int = 7) -> DataFrame:
    """The ``count`` nearest other vectors, by Euclidean distance, to each vector for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance); equal distances are ranked by ``vec_id``.

    The search is approximate: more ``tables`` and ``probes`` find more of the true neighbours, and more ``functions`` make
    buckets smaller, which large or clustered tables need.  A query that finds fewer than ``count`` rows is compared with
    all of them.  Cell widths follow from a fixed choice of at most ``sample`` vectors; every vector is indexed.

    Vectors that are null, zero or hold null or non-finite components take no part, nor do those without an id or of another
    length than most of the sample.  Of rows that repeat an id, the nearest one counts, and none is a neighbour of that id.
    """
    vector, id_ = F.col(f"`{vector_col}`").cast("array<double>"), F.col(f"`{id_col}`").cast("long")
    usable = vectors.where(id_.isNotNull() & is_query.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                           & F.exists(vector, lambda x: x != 0)).select(id_.alias("id"), F.col(f"`{vector_col}`").alias("vector"), is_query.alias("is_query"))
    chosen = [r["vector"] for r in usable.orderBy(F.xxhash64("id"), "id").limit(sample).collect()]
    dimension = int(np.bincount([len(v) for v in chosen]).argmax()) if chosen else 1
    chosen = np.array([v for v in chosen if len(v) == dimension], np.float64).reshape(-1, dimension)
    hashes = HashTables.fitted(chosen if len(chosen) else np.zeros((1, 1)), tables, functions, width, seed)

    usable = usable.where(F.size("vector") == dimension)
    rows, queries = usable.select("id", "vector"), usable.where("is_query").select("id", "vector")
    schema = usable.select(F.lit(0).cast("long").alias("bucket"), "id", "vector").schema
    found = saved(_ranked(_best_of_buckets(rows.mapInArrow(_hashed(hashes, None), schema), queries.mapInArrow(_hashed(hashes, probes), schema),
                                           dimension, count), count))
    enough = found.where(F.col("rank") == count).select(F.col("query_id").alias("id"))
    short = saved(queries.join(enough, "id", "left_anti"))
    if short.isEmpty():
        return found
    everywhere = F.lit(0).cast("long").alias("bucket")
    rest = _ranked(_best_of_buckets(rows.select(everywhere, "id", "vector"), short.select(everywhere, "id", "vector"), dimension, count), count)
    return found.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(rest)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest ``embeddings`` to every hundredth of them, among all others."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
