"""Shards of near-equal size through a versioned map of virtual slots.

Records hash into a fixed number of virtual slots, far more than there are shards.  Only the slots are dealt to
shards: a map of a few thousand rows says which shard holds which slot.  Rebalancing appends a new version of the map
in which as few slots as possible have moved, so everything else stays where it is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.sources.tables import read_table

VIRTUAL_SLOTS = 4096


def virtual_slot(*keys: str) -> Column:
    """The slot of a record, decided by its key columns alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(VIRTUAL_SLOTS)).cast("int")


def first_map(shards: int) -> np.ndarray:
    """Version 1 of a map, made before any size is known: slots dealt in turn."""
    return np.arange(VIRTUAL_SLOTS) % shards


def rebalanced(shard_of: np.ndarray, size: np.ndarray, shards: int) -> np.ndarray:
    """The next version of a map: slots moved from the fullest to the emptiest shard until no move evens them out.

    Shards from ``shard_of.max() + 1`` up to ``shards`` are new and start empty; slots of shards that no longer exist are
    dealt first, each to the emptiest shard.
    """
    shard_of, size = shard_of.copy(), np.asarray(size, np.int64)
    load = np.bincount(shard_of, size, minlength=max(shards, shard_of.max() + 1)).astype(np.int64)[:shards]
    for slot in sorted(np.flatnonzero(shard_of >= shards), key=lambda s: -size[s]):
        shard_of[slot] = load.argmin()
        load[shard_of[slot]] += size[slot]
    open_ = list(range(shards))
    while len(open_) > 1:
        full, empty = max(open_, key=load.__getitem__), min(open_, key=load.__getitem__)
        gap = load[full] - load[empty]
        own, other = (np.flatnonzero((shard_of == s) & (size > 0)) for s in (full, empty))
        if not len(own):
            break  # every shard is empty
        # The best move, or else swap, brings what changes shards close to half the gap.
        moved = own[np.abs(2 * size[own] - gap).argmin()]
        rest, change = abs(gap - 2 * size[moved]), [(moved, empty)]
        if len(other) and 2 * size[moved] > gap:
            other = other[np.argsort(size[other])]
            near = np.clip(np.searchsorted(size[other], size[own] - gap // 2), 0, len(other) - 1)
            swap = np.abs(2 * (size[own] - size[other[near]]) - gap)
            if swap.min() < rest:
                best = swap.argmin()
                rest, change = swap[best], [(own[best], empty), (other[near[best]], full)]
        if rest >= gap:
            open_.remove(full)  # as even as its large slots allow
            continue
        for slot, to in change:
            load[shard_of[slot]] -= size[slot]
            load[to] += size[slot]
            shard_of[slot] = to
    return shard_of


def slot_sizes(records: DataFrame, size: Column, *keys: str) -> DataFrame:
    """``virtual_slot``, ``slot_bytes``, ``slot_rows``: at most 4096 rows whatever the input."""
    return (records.select(virtual_slot(*keys).alias("virtual_slot"), size.alias("size"))
            .groupBy("virtual_slot").agg(F.sum("size").alias("slot_bytes"), F.count(F.lit(1)).alias("slot_rows")))


def slot_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: ``version``, ``virtual_slot``, ``shard``, ``first_row``.

    ``sizes`` comes from :func:`slot_sizes`; ``previous`` is the map in use, every version of it or the last.
    ``first_row`` is the place in its shard of a slot's first record, so that places have no gaps.
    """
    spark = sizes.sparkSession
    filled = {r["virtual_slot"]: r for r in sizes.collect()}
    bytes_, rows = ([int(filled[s][c]) if s in filled else 0 for s in range(VIRTUAL_SLOTS)] for c in ("slot_bytes", "slot_rows"))
    version, shard_of = 0, first_map(shards)
    if previous is not None:
        last = previous.where(F.col("version") == previous.agg(F.max("version")).first()[0]).orderBy("virtual_slot").collect()
        version, shard_of = last[0]["version"], np.array([r["shard"] for r in last])
    shard_of = rebalanced(shard_of, bytes_, shards)
    first, filled_to = [], [0] * shards
    for shard, count in zip(shard_of.tolist(), rows):
        first.append(filled_to[shard])
        filled_to[shard] += count
    return (spark.range(0, VIRTUAL_SLOTS, 1, 1).select(
        F.lit(version + 1).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
        F.element_at(F.lit(shard_of.tolist()), F.col("id").cast("int") + 1).cast("int").alias("shard"),
        F.element_at(F.lit(first), F.col("id").cast("int") + 1).cast("long").alias("first_row")))


def sharded(records: DataFrame, slots: DataFrame, *keys: str) -> DataFrame:
    """``records`` with their ``virtual_slot`` and the ``shard`` that ``slots``, one version of a map, gives it.

    Columns of ``records`` with these names are replaced.  The map has 4096 rows and is sent to every task; no record is moved.
    """
    own = records.drop("virtual_slot", "shard").withColumn("virtual_slot", virtual_slot(*keys))
    return own.join(F.broadcast(slots.select("virtual_slot", "shard")), "virtual_slot").select(
        *[own[f"`{c}`"] for c in own.columns], "shard")


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a ``shard`` from 0 on: shards hold near-equal bytes of text.

    A text counts its UTF-8 bytes plus 1, so null and empty texts weigh 1.  Documents are told apart by id and text;
    repeated rows share a slot and with it a shard.  An empty table stays empty.
    """
    size = F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("long") + 1
    return sharded(docs, slot_map(slot_sizes(docs, size, id_col, text_col), shards), id_col, text_col)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in eight shards of near-equal bytes, with a gapless place for each row in its shard."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    slots = slot_map(slot_sizes(docs, F.col("size"), "doc_id", "text_crc32"), 8)
    own = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (docs.withColumn("virtual_slot", virtual_slot("doc_id", "text_crc32"))
            .withColumn("place", F.row_number().over(own) - 1)
            .join(F.broadcast(slots), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("first_row") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                    "virtual_slot", F.col("version").alias("map_version")))
