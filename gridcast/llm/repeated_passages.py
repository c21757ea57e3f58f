"""Byte-exact removal of passages that an earlier document already holds.

The suffixes that matter, every string of ``length`` bytes in every document, are sorted by
refining buckets instead of comparing strings:

1. Initial buckets hold equal 16-byte grams.  One gram stands for all the strings that contain
   it as their smallest gram (by a hash), so a document sends about one in eighteen of its positions, and
   equal strings always meet in the same bucket.  Equal strings also agree in half of their other bytes on
   one side of the gram; places that agree with no other document on either side are finished.
2. The strings of the remaining buckets are refined by the bucket numbers at later offsets: equal
   numbers at offsets 0 and 16 make a bucket of 32 equal bytes, and so on until the buckets stand for whole strings.
3. The smallest document id in a final bucket keeps the string; the others lose it.

A gram of very many documents, as at the end of a common line, would fill a bucket with strings that go on differently.  Its
strings are dealt one by one, by all their bytes, so that only equal ones need to meet.

What many documents share is settled inside a task for all but the smallest id before anything is sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm import text_arrays as ta
from gridcast.llm.storage import saved
from gridcast.sources.tables import read_table

_U = np.uint64
GRAM = 16
#: Bits of a gram's fingerprint that don't choose its bucket; the strings themselves are compared later.
GRAM_SHIFT = 20
#: Parts of a bucket; strings with the same smallest gram are in the same one.
PARTS = 1024
#: Bytes of text whose remaining strings are refined together.
BUCKET_BYTES = 8_000_000
#: Places of a gram from which on its strings are dealt one by one; they would fill a bucket.
COMMON = 80_000
#: Marks such a gram; the gram itself has 44 bits.
COMMON_BIT = 1 << 44
#: Strings whose smallest document id a task remembers.
MEMORY = 300_000


def _grams(data: np.ndarray) -> np.ndarray:
    """A fingerprint of the 16 bytes from each position on."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    first = np.ascontiguousarray(eight).view("<u8").ravel()
    return ta.mixed(ta.mixed(first[:-8]) + first[8:])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def _smallest_grams(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The gram from each position on, the smallest one of each string, each string's row, and whether it lies in one row."""
    grams = _grams(data) | _U(1)
    least = _least(grams, length - GRAM + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return grams, least, row, row[:len(least)] == row[length - 1:]


def sampled_strings(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring ``length``-byte strings with the same smallest gram: gram, row, first start, count."""
    if len(data) < length:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    _, least, row, whole = _smallest_grams(data, offsets, length)
    change = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (row[1:len(least)] != row[:len(least) - 1]) | (whole[1:] != whole[:-1])])
    count = np.diff(np.r_[change, len(least)])
    kept = whole[change]
    start = change[kept]
    return least[start] >> _U(GRAM_SHIFT), row[start], start - offsets[row[start]], count[kept]


def sampled_places(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(key, row)`` of every place whose gram is the smallest of a string.

    A key has 44 bits of the gram and 10 bits each for the bytes before and after it.  Strings that are equal agree in at least
    half of their other bytes on one side.
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams, least, row, whole = _smallest_grams(data, offsets, length)
    # A gram is some string's smallest if it equals the largest of the minima of the strings around it.
    width = length - GRAM + 1
    around = np.zeros(len(grams) + width - 1, np.uint64)
    around[width - 1:width - 1 + len(least)] = np.where(whole, least, _U(0))
    place = np.flatnonzero(~_least(~around, width) == grams)
    side = (length - GRAM + 1) // 2
    # One fingerprint of 16 bytes and the one byte further covers either side; beyond a text's ends anything will do.
    before = ta.mixed(grams[np.maximum(place - side, 0)] + data[np.maximum(place - 1, 0)])
    after = ta.mixed(grams[np.minimum(place + GRAM, len(grams) - 1)] + data[np.minimum(place + GRAM + side - 1, len(data) - 1)])
    return (grams[place] >> _U(GRAM_SHIFT) << _U(20)) | (before >> _U(54) << _U(10)) | (after >> _U(54)), row[place]


def _initial_buckets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, end, data, offsets in ta.chunks(batch.column(1)):
                key, row = sampled_places(data, offsets, length)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[start:end][row])], ["key", "id"])
    return run


def _unless_known(strings: list[bytes], ids: list[int], least: dict[bytes, int]) -> list[bytes | None]:
    """The strings, with None for those that a smaller id is known to have."""
    for string, i in zip(strings, ids):
        if least.setdefault(string, i) > i:
            least[string] = i
    return [None if least[string] < i else string for string, i in zip(strings, ids)]


def _strings(length: int, buckets: int):
    """The strings of shared grams: ``id, start, count, bucket, bytes``; without bytes if already known to be repeated.

    Strings dealt one by one have negative buckets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[bytes, int] = {}
        for batch in batches:
            ids, shared = batch.column(0).to_numpy(), batch.column(2)
            for begin, end, data, offsets in ta.chunks(batch.column(1)):
                gram, row, start, count = sampled_strings(data, offsets, length)
                own = shared.slice(begin, end - begin)
                owner = np.repeat(np.arange(end - begin), np.diff(own.offsets.to_numpy()))
                wanted = own.flatten().to_numpy().view(np.uint64) | (owner.astype(np.uint64) << _U(48))
                place = gram | (row.astype(np.uint64) << _U(48))
                chosen = np.isin(place, wanted & ~_U(COMMON_BIT))
                common = np.isin(place[chosen] | _U(COMMON_BIT), wanted)
                gram, row, start, count = gram[chosen], row[chosen], start[chosen], count[chosen]
                first = offsets[row] + start
                last = first + count + length - 1
                text, id_ = data.tobytes(), ids[begin:end][row]
                strings = [text[a:b] for a, b in zip(first.tolist(), last.tolist())]
                if len(least) > MEMORY:
                    least.clear()
                strings = _unless_known(strings, id_.tolist(), least)
                lost = np.array([string is None for string in strings], bool)
                bucket = np.where(lost, id_ % buckets * PARTS, (gram % _U(buckets * PARTS)).astype(np.int64))
                names = ["id", "start", "count", "bucket", "bytes"]
                whole = lost | ~common
                yield pa.RecordBatch.from_arrays([pa.array(id_[whole]), pa.array(start[whole]), pa.array(count[whole]), pa.array(bucket[whole]),
                                                  pa.array([s for s, w in zip(strings, whole.tolist()) if w], pa.binary())], names)
                if whole.all():
                    continue
                split = np.flatnonzero(~whole)
                run_of = np.repeat(split, count[split])
                within = np.arange(len(run_of)) - np.repeat(np.cumsum(count[split]) - count[split], count[split])
                strings = [text[a:a + length] for a in (first[run_of] + within).tolist()]
                strings = _unless_known(strings, id_[run_of].tolist(), least)
                lost = np.array([string is None for string in strings], bool)
                # Neighbours that are known to be repeated stay one run.
                cut = np.flatnonzero(np.r_[True, ~(lost[1:] & lost[:-1] & (run_of[1:] == run_of[:-1]))])
                strings = [strings[c] for c in cut.tolist()]
                id_, start = id_[run_of[cut]], start[run_of[cut]] + within[cut]
                bucket = [-PARTS * (1 + (i if s is None else crc32(s)) % buckets) for s, i in zip(strings, id_.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(id_), pa.array(start), pa.array(np.diff(np.r_[cut, len(lost)])),
                                                  pa.array(bucket, pa.int64()), pa.array(strings, pa.binary())], names)
    return run


def _numbered(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.uint64)


def refined(data: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Bucket numbers of the strings of ``length`` bytes at ``start``: equal exactly where the strings are.

    ``data`` has at least ``length`` bytes from each start on.  Bucket numbers of short grams are computed once for all
    positions; each refinement sorts by the numbers at an offset and that offset later.
    """
    known = 8
    bucket = _numbered(np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8").ravel())
    while 2 * known < length:
        bucket = _numbered((bucket[:-known] << _U(32)) | bucket[known:])
        known *= 2
    return _numbered((bucket[start] << _U(32)) | bucket[start + length - known]).astype(np.int64)


def _repeats(length: int):
    """Removed strings of a bucket as ``id, start, count`` runs."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        names = ["id", "start", "count"]
        string, _ = pd.factorize(group["bytes"])
        ids = group["id"].to_numpy()
        # Equal runs differ only in their documents, and only runs of the smallest one need their strings told apart.
        least = np.full(string.max(initial=-1) + 2, np.iinfo(np.int64).max)
        np.minimum.at(least, string, ids)
        first = (string >= 0) & (ids == least[string])
        out = [group.loc[~first, names]]
        open_ = group[first].assign(string=string[first])
        open_ = open_[open_["bucket"] >= 0]  # strings dealt one by one are told apart already
        contexts = open_[["bucket", "string"]].drop_duplicates()["bucket"].value_counts()
        open_ = open_[open_["bucket"].map(contexts) > 1].sort_values("bucket")
        edges = np.r_[0, np.cumsum(open_["count"].to_numpy() + length - 1)]
        part_of = open_["bucket"].to_numpy()
        at = 0
        while at < len(open_):
            # Whole parts of the bucket, about as much text as a chunk.
            end = int(np.searchsorted(edges, edges[at] + ta.CHUNK_BYTES, side="right")) - 1
            end = int(np.searchsorted(part_of, part_of[min(max(end, at), len(part_of) - 1)], side="right"))
            part = open_.iloc[at:end]
            data = np.frombuffer(b"".join(part["bytes"]), np.uint8)
            count = part["count"].to_numpy()
            run_of = np.repeat(np.arange(len(part)), count)
            within = np.arange(len(run_of)) - np.repeat(np.cumsum(count) - count, count)
            bucket = refined(data, edges[at:end][run_of] - edges[at] + within, length)
            ids = part["id"].to_numpy()[run_of]
            first = np.full(int(bucket.max()) + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, bucket, ids)
            lost = np.flatnonzero(ids > first[bucket])
            if len(lost):
                cut = np.flatnonzero(np.r_[True, (np.diff(lost) > 1) | (np.diff(run_of[lost]) > 0)])
                out.append(pd.DataFrame({"id": ids[lost[cut]], "start": part["start"].to_numpy()[run_of[lost[cut]]] + within[lost[cut]],
                                         "count": np.diff(np.r_[cut, len(lost)])}))
            at = end
        return pd.concat(out).astype("int64")
    return run


def _without(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2)):
                raw = memoryview((text.as_py() or "").encode())
                kept, spans, at, end = [], [], 0, -1
                for start, count in sorted((r["start"], r["count"]) for r in runs.as_py() or ()):
                    if start > end:
                        if end >= 0:
                            spans[-1]["end"] = at = end
                        kept.append(raw[at:start])
                        spans.append({"start": start, "end": start})
                    end = max(end, start + count + length - 1)
                if end >= 0:
                    spans[-1]["end"] = at = end
                kept.append(raw[at:])
                rows.append((len(raw), spans, b"".join(kept)))
            size, spans, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(size, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Texts without the bytes that lie in a string of ``length`` bytes also found in a document with a smaller id.

    Texts are UTF-8 bytes, null counting as empty.  Strings never cross documents, may overlap, and are judged on
    the given texts, not on what is left of them; a repetition inside one document stays.  Returns one row per
    document with a non-null id: ``id_col``, ``n_bytes``, ``removed`` (ascending, maximal ``start``, ``end`` byte spans)
    and ``kept`` (binary: a cut may fall inside a character).  Rows that repeat an id must repeat
    its text too, and count as one document.
    Texts under ``length`` bytes are kept whole.  Other columns of ``docs`` are not read.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = ceil(total / BUCKET_BYTES) + 1

    # A text that an earlier document has as a whole needs no search.
    prints = saved(texts.select("id", F.octet_length("text").alias("size"), F.sha2(F.col("text").cast("binary"), 256).alias("print")).where(f"size >= {length}"))
    first = prints.groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = prints.join(first, "print").where("id > first").select("id", F.lit(0).cast("long").alias("start"), (F.col("size") - length + 1).cast("long").alias("count"))

    # Both sides of a gram are compared where its places have met.
    gram = F.shiftrightunsigned("key", 20)
    places = texts.mapInArrow(_initial_buckets(length), "key long, id long").repartition(gram).withColumn("gram", gram)
    for name, side in (("before", F.shiftrightunsigned("key", 10)), ("after", F.struct("gram", F.col("key").bitwiseAND(1023)))):
        within = Window.partitionBy("gram", side)
        places = places.withColumn(name, F.min("id").over(within) != F.max("id").over(within))
    common = F.count(F.lit(1)).over(Window.partitionBy("gram")) > COMMON
    shared = (places.where("before OR after").withColumn("common", common)
              .groupBy("id").agg(F.collect_set(F.when(F.col("common"), F.col("gram").bitwiseOR(F.lit(COMMON_BIT))).otherwise(F.col("gram"))).alias("grams"))
              .join(copies.select("id"), "id", "left_anti"))
    runs = (texts.join(shared, "id").select("id", "text", "grams")
            .mapInArrow(_strings(length, buckets), "id long, start long, count long, bucket long, bytes binary")
            .groupBy(F.floor(F.col("bucket") / PARTS)).applyInPandas(_repeats(length), "id long, start long, count long")
            .unionByName(copies)
            .groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("runs")))
    return (texts.join(runs, "id", "left").select("id", "text", "runs")
            .mapInArrow(_without(length), "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
            .withColumnRenamed("id", id_col))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ``documents`` lose with each passage of 50 bytes or more kept only where it stands first."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
