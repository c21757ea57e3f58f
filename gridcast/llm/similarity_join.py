"""Exact similarity join of documents as sets of word shingles.

Two sets that are similar enough differ in at most k elements, where k follows from their sizes.
So the element domain is cut into groups of partitions: with enough groups, similar sets differ by at most
one element within some group, and hence agree on all but one of that group's partitions.  Every
set therefore gets a signature for each group and each way to leave out one partition, and similar sets
share a signature.  Sets are banded by size so that k stays close to what a pair needs; a set near
the next band also gets that band's signatures.

Sets that share a signature meet under the smallest document id among them, where their true
overlap is counted, in blocks of bounded size.  No pair is listed unless it links two documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm import text_arrays as ta
from gridcast.llm.components import components
from gridcast.llm.storage import saved, small_side
from gridcast.sources.tables import read_table

_U = np.uint64
#: Partitions in a group; signatures leave out one of them.
PARTS = 3
#: Bits of a stored signature.  Unrelated documents that share one by chance are told apart when their texts are compared.
SIGNATURE_BITS = 44
#: Text and documents in one comparison block.
BLOCK_BYTES = 3_000_000
BLOCK_ROWS = 1_000


def size_bands(largest: int) -> list[int]:
    """The smallest set size of each band, up to beyond ``largest``; bands widen by about a third."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, edges[-1] * 4 // 3))
    return edges


def signatures(element: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(signature, row)`` of every set; two sets whose Jaccard similarity is at least ``percent`` share one.

    Some signatures cover no element of the set at all, and unrelated sets would meet under them.
    There are a few groups more than needed, so that similar sets agree in several groups; a
    set with no more such blank groups than that can leave their signatures out and still meets its partners.
    """
    n = np.diff(first)
    edges = np.array(size_bands(int(n.max(initial=1))))
    home = np.searchsorted(edges, n, side="right") - 1
    out, rows = [], []
    value = ta.mixed(element + _U(1))
    place = ta.mixed(element ^ _U(0x5851F42D4C957F2D)) >> _U(32)
    for up in (0, 1):
        band = home + up
        upper = edges[np.minimum(band + 1, len(edges) - 1)]
        upper = np.where(band + 1 < len(edges), upper, np.maximum(edges[-1] + 1, edges[-1] * 4 // 3)) - 1
        # Another set of the next band has at least its smallest size.
        here = (n > 0) & ((up == 0) | (100 * n >= percent * edges[np.minimum(band, len(edges) - 1)]))
        k = 2 * upper * (100 - percent) // (100 + percent)
        spare = k // 12
        groups = np.where(k > 0, (k + 2) // 2 + spare, 1)
        taken = np.flatnonzero(here)
        if not len(taken):
            continue
        base = np.zeros(len(n), np.int64)
        base[taken] = np.r_[0, np.cumsum(PARTS * groups[taken])[:-1]]
        total = int((PARTS * groups[taken]).sum())
        owner = np.repeat(np.arange(len(n)), n)
        mine = here[owner]
        owner = owner[mine]
        slot = base[owner] + ((place[mine] * (PARTS * groups[owner]).astype(np.uint64)) >> _U(32)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        begin = np.flatnonzero(np.r_[True, np.diff(slot[order]) != 0])
        sums, counts = np.zeros(total, np.uint64), np.zeros(total, np.int64)
        sums[slot[order][begin]] = np.add.reduceat(value[mine][order], begin)
        counts[slot[order][begin]] = np.diff(np.r_[begin, len(order)])
        sums, counts = sums.reshape(-1, PARTS), counts.reshape(-1, PARTS)
        row = np.repeat(taken, groups[taken])
        number = np.arange(len(row)) - np.repeat(base[taken] // PARTS, groups[taken])
        blank = (counts.sum(axis=1, keepdims=True) - counts) == 0
        blanks = np.bincount(row, blank.any(axis=1), minlength=len(n))
        keep = ~blank | (blanks > spare)[row][:, None]
        tag = (band[row].astype(np.uint64) << _U(40)) + (number.astype(np.uint64) << _U(4))
        for left_out in range(PARTS):
            a, b = (sums[:, j] for j in range(PARTS) if j != left_out)
            print_ = ta.mixed(ta.mixed(ta.mixed(a + _U(3)) + b) + tag + _U(left_out))
            single = (k[row] == 0) & (left_out > 0)  # equal sets only: one signature over everything
            print_ = np.where(k[row] == 0, ta.mixed(sums.sum(axis=1, dtype=np.uint64) + tag), print_)
            wanted = (keep[:, left_out] | (k[row] == 0)) & ~single
            out.append(print_[wanted])
            rows.append(row[wanted])
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(out), np.concatenate(rows)


def _set_prints(element: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint of each row's whole set."""
    sums = np.r_[_U(0), np.cumsum(ta.mixed(element + _U(11)), dtype=np.uint64)]
    return sums[first[1:]] - sums[first[:-1]]


def _sets_of(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in ta.chunks(batch.column(1)):
                element, first = ta.shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, end - start), pa.array(np.diff(first)),
                    pa.array(_set_prints(element, first).view(np.int64)), pa.array(np.diff(offsets))],
                    ["id", "n_shingles", "set_print", "n_bytes"])
    return run


def _signatures_of(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, end, data, offsets in ta.chunks(batch.column(1)):
                element, first = ta.shingle_sets(data, offsets, words)
                # Of equal sets in a chunk, the smallest id stands for all.
                same = pd.DataFrame({"n": np.diff(first), "p": _set_prints(element, first), "id": ids[start:end]})
                stands = (same.groupby(["n", "p"])["id"].transform("min") == same["id"]).to_numpy()
                signature, row = signatures(element, first, percent)
                kept = stands[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((signature[kept] >> _U(64 - SIGNATURE_BITS)).view(np.int64)), pa.array(ids[start:end][row[kept]])], ["signature", "id"])
    return run


def linked_pairs(element: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Rows tied to an earlier row such that the ties have the same components as all links among the rows."""
    n = np.diff(first).astype(np.int64)
    rows = len(n)
    owner = np.repeat(np.arange(rows), n)
    _, column, times = np.unique(element, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((rows, rows), np.float32)
    width = max(64, 4_000_000 // rows)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for left in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, (left, left + width))
        part = np.zeros((rows, width), np.float32)
        part[owner[a:b], column[a:b] - left] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (n[:, None] + n[None, :] - common)
    linked &= (n > 0)[:, None]
    ties, new = [], np.ones(rows, bool)
    for root in range(rows):
        if not new[root]:
            continue
        new[root] = False
        edge = [root]
        while edge:
            reached = np.flatnonzero(linked[edge].any(axis=0) & new)
            new[reached] = False
            ties += [(root, int(r)) for r in reached]
            edge = reached.tolist()
    return ties


def _links_of(words: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        for _, block in group.groupby(["head", "left", "right"], sort=False):
            ids = block["id"].to_numpy()
            sets = [ta.shingle_sets(data, offsets, words) for _, _, data, offsets in ta.chunks(pa.array(block["text"]))]
            element = np.concatenate([e for e, _ in sets])
            sizes = np.concatenate([np.diff(f) for _, f in sets])
            found += [(ids[a], ids[b]) for a, b in linked_pairs(element, np.r_[0, np.cumsum(sizes)], percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """Components of documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` / 100.

    Words are runs of non-blank characters with A-Z lower-cased.  A text with fewer than ``words`` words has
    its whole word sequence as its only element.  The join is exact: every link counts, whatever the
    number of partners.  Returns one row per document with a non-null id:

    * ``id_col``, ``n_shingles`` (set size),
    * ``component_id``: the smallest id reachable by links, the document's own included.

    Null, empty and blank texts have an empty set and link with nothing.  Rows that repeat an id are
    joined as one document each and share a component.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    sets = saved(texts.mapInArrow(_sets_of(words), "id long, n_shingles long, set_print long, n_bytes long"))
    total = sets.agg(F.sum("n_bytes")).first()[0] or 0

    # Equal sets are tied to their smallest id.
    filled = sets.where("n_shingles > 0")
    heads = filled.groupBy("n_shingles", "set_print").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    equal = filled.join(heads, ["n_shingles", "set_print"]).select("a", F.col("id").alias("b"))

    # Different sets that share a signature meet under the smallest of them.
    met = texts.mapInArrow(_signatures_of(words, percent), "signature long, id long")
    met = (met.withColumn("head", F.min("id").over(Window.partitionBy("signature")))
           .where("id <> head").select("head", "id").distinct())
    stands = filled.groupBy("n_shingles", "set_print").agg(F.min("id").alias("id"), F.max("n_bytes").alias("n_bytes"))
    met = saved(met.join(stands.select("id", "n_bytes"), "id"))
    blocks = F.ceil(F.greatest(F.sum("n_bytes") / BLOCK_BYTES, F.count(F.lit(1)) / BLOCK_ROWS))
    clusters = met.groupBy("head").agg(blocks.alias("blocks"), F.sum("n_bytes").alias("n_bytes"))
    # Small clusters share groups.  A document can be in many of them, so together they may hold more than the input.
    small = clusters.where("blocks = 1").join(sets.select(F.col("id").alias("head"), F.col("n_bytes").alias("own")), "head")
    held = small.agg(F.sum(F.col("n_bytes") + F.col("own"))).first()[0] or 0
    buckets = ceil(max(total, held) / BLOCK_BYTES) + 1
    clusters = clusters.select("head", "blocks")
    members = met.select("head", "id").join(clusters, "head").unionByName(
        clusters.select("head", F.col("head").alias("id"), "blocks"))
    # Large clusters are compared block by block, each pair of blocks in a group of its own.
    members = (members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .where("blocks = 1 OR block <> other")
               .select("id", "head", "blocks", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")))
    # Most texts share no signature and stay where they are.
    met_ids = small_side(saved(members.select("id").distinct()))
    links = (members.join(texts.join(met_ids, "id", "left_semi"), "id")
             .withColumn("bucket", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("head"), F.lit(buckets))))
             .withColumn("large", F.when(F.col("blocks") > 1, F.col("head")))
             .groupBy("bucket", "large", "left", "right").applyInPandas(_links_of(words, percent), "a long, b long"))

    groups = components(equal.unionByName(links))
    return (sets.join(groups, sets["id"] == groups["node"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of ``documents``: shingles of three words, similarity of at least 0.9."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)
