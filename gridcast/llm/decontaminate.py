"""Benchmark passages in documents, found by multi-pattern search over words.

Every window of ten consecutive words of a benchmark item is a pattern.  The search slides over the
words of a document and looks at the last two words under it.  A shift table says how far that pair is
from the end of the nearest pattern holding it: pairs in no pattern let the search jump over a whole pattern
length.  Where the shift is zero, the pair may end a pattern; the patterns in its suffix bucket are then
compared with the document word by word.

Many positions are searched in step, as NumPy arrays, one position for each stretch of a document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import text_arrays as ta
from gridcast.llm.storage import saved
from gridcast.sources.tables import read_table

_U = np.uint64
#: Words are runs of ASCII letters, digits and all other characters beyond ASCII.
NOT_WORD = ta.byte_table((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Benchmark text searched for at once; its tables are sent to every task.
PATTERN_BYTES = 16_000_000
#: Words between the places from which a document is searched.
STRETCH = 256


class WindowSearch:
    """Search tables for patterns of ``size`` words each.

    ``patterns`` has a row of word fingerprints for each distinct pattern.
    """

    def __init__(self, patterns: np.ndarray):
        self.size = patterns.shape[1]
        self.block = min(2, self.size)
        self.mask = _U((1 << max(12, (len(patterns) * self.size * 4).bit_length())) - 1)
        suffix = ta.windows(patterns[:, self.size - self.block:].ravel(), self.block)[::self.block]
        order = np.argsort(suffix, kind="stable")
        self.order, self.patterns, self.suffix = order, patterns[order], suffix[order]
        self.shift = np.full(int(self.mask) + 1, self.size - self.block + 1, np.int64)
        for end in range(self.block, self.size + 1):
            pair = ta.windows(np.ascontiguousarray(patterns[:, end - self.block:end]).ravel(), self.block)[::self.block]
            np.minimum.at(self.shift, (pair & self.mask).astype(np.int64), self.size - end)

    def find(self, prints: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(last word, pattern)`` of every occurrence within the rows that begin at ``first``."""
        blocks = np.r_[np.zeros(self.block - 1, np.uint64), ta.windows(prints, self.block)]
        begin, end = first[:-1] + self.size - 1, first[1:]
        stretches = np.maximum(0, -(-(end - begin) // STRETCH))
        at = np.repeat(begin - STRETCH * (np.cumsum(stretches) - stretches), stretches) + STRETCH * np.arange(stretches.sum())
        stop = np.minimum(at + STRETCH, np.repeat(end, stretches))
        ends = []
        while len(at):
            step = self.shift[(blocks[at] & self.mask).astype(np.int64)]
            ends.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        last = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        low, high = (np.searchsorted(self.suffix, blocks[last], side=s) for s in ("left", "right"))
        places, found = [], []
        while len(last):
            some = low < high
            last, low, high = last[some], low[some], high[some]
            same = np.ones(len(last), bool)
            for k in range(self.size):
                same &= prints[last - k] == self.patterns[low, self.size - 1 - k]
            places.append(last[same])
            found.append(self.order[low[same]])
            low = low + 1
        return (np.concatenate(places), np.concatenate(found)) if places else (last, last)


def _searches(items: list[tuple[str, str]], window: int) -> list[tuple[WindowSearch, np.ndarray, np.ndarray]]:
    """For each pattern length: its search, and for each pattern where its items begin in a list of items."""
    column = pa.array([text for _, text in items], pa.string())
    patterns: dict[int, list[np.ndarray]] = {}
    owners: dict[int, list[np.ndarray]] = {}
    for start, end, data, offsets in ta.chunks(column):
        prints, first = ta.words(data, offsets, NOT_WORD)
        for row in range(end - start):
            own = prints[first[row]:first[row + 1]]
            if len(own):
                size = min(window, len(own))
                rows = np.lib.stride_tricks.sliding_window_view(own, size)
                patterns.setdefault(size, []).append(rows)
                owners.setdefault(size, []).append(np.full(len(rows), start + row))
    out = []
    for size, rows in patterns.items():
        distinct, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        pairs = np.unique(np.c_[which.ravel(), np.concatenate(owners[size])], axis=0)
        out.append((WindowSearch(distinct), np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1]))
    return out


def _merged(lists: pa.Array, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every entry of a list column."""
    return np.repeat(np.arange(rows), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy(zero_copy_only=False)


def _search(tables, names):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, items = tables.value
        for batch in batches:
            for start, end, data, offsets in ta.chunks(batch.column("text")):
                part = batch.slice(start, end - start)
                prints, first = ta.words(data, offsets, NOT_WORD)
                cover = np.zeros(len(prints) + 1, np.int64)
                row, value = _merged(part.column("hit_words"), len(part))
                hits = [(row, value)]
                of_rows, of_items = [], []
                for search, begin, owner in searches:
                    last, pattern = search.find(prints, first)
                    np.add.at(cover, last - search.size + 1, 1)
                    np.add.at(cover, last + 1, -1)
                    count = begin[pattern + 1] - begin[pattern]
                    of_rows.append(np.repeat(np.searchsorted(first, last, side="right") - 1, count))
                    of_items.append(owner[np.repeat(begin[pattern] - np.cumsum(count) + count, count) + np.arange(count.sum())])
                word = np.flatnonzero(np.cumsum(cover)[:-1])
                owner_row = np.searchsorted(first, word, side="right") - 1
                hits.append((owner_row, word - first[owner_row]))
                hit = pd.DataFrame({"r": np.concatenate([r for r, _ in hits]), "v": np.concatenate([v for _, v in hits])}).drop_duplicates().sort_values(["r", "v"])
                row, value = _merged(part.column("items"), len(part))
                new = pd.DataFrame({"r": np.concatenate(of_rows), "v": np.concatenate(of_items)}).drop_duplicates() if of_rows else pd.DataFrame({"r": [], "v": []}, dtype=int)
                named = pd.DataFrame({"r": np.r_[row.astype(int), new["r"].to_numpy(int)], "v": [*value, *(items[v] for v in new["v"])]}).drop_duplicates().sort_values(["r", "v"])
                columns = {name: part.column(name) for name in names}
                columns["n_words"] = pa.array(np.diff(first), pa.int64())
                for name, found, kind in (("hit_words", hit, pa.int32()), ("items", named, pa.string())):
                    edges = np.searchsorted(found["r"].to_numpy(), np.arange(len(part) + 1))
                    columns[name] = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(found["v"].tolist(), kind))
                yield pa.RecordBatch.from_pydict(columns)
    return run


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                        item_text_col: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` and ``items``: which words lie in a passage of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  A passage is ``window`` consecutive
    words of an item, or the whole item if it has fewer.  ``hit_words`` lists the positions of the words inside any
    occurrence, ascending from 0; ``items`` the ids, as strings in ascending order, of the items that occur.

    Null and empty texts have no words, and such items no passages.  Repeated item ids count as one item; items without
    an id are searched for under the id ``''``.  A column of ``docs`` named like a result column is replaced.  Benchmarks
    of any size work: they are read and searched for in parts of about 16 MB, one pass over the documents each.
    """
    own = [c for c in docs.columns if c not in ("n_words", "hit_words", "items")]
    items = benchmark.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"),
                             F.col(item_text_col).cast("string").alias("text")).where("text IS NOT NULL").distinct()
    parts = ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PATTERN_BYTES) or 1
    # The other columns travel as one value, so that none can clash with the search's own.
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"), F.col(text_col).cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_words"),
                        F.array().cast("array<string>").alias("items"))
    schema = found.schema
    for part in range(parts):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()]
        rows.sort()
        tables = docs.sparkSession.sparkContext.broadcast((_searches(rows, window), [item for item, _ in rows]))
        found = found.mapInArrow(_search(tables, ["doc", "text"]), schema)
        if parts > 1:
            found = saved(found)
    return found.select("doc.*", "n_words", "hit_words", "items")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of the ``documents`` is text of a ``benchmark`` item."""
    found = find_benchmark_text(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))
