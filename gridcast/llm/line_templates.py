"""Boilerplate lines found as recurring line templates.

Lines that differ only in a few fields, such as a date or a name, are one template.  Templates are found with a tree of
fixed depth: a line descends by its number of words and by its leading words, with numbers as wildcards, to a leaf.  Within
a leaf, a word that enough documents have at the same place is part of the template, and any other word is a
variable field.  Templates that recur across documents are dropped from all of them.

Leaves that too few documents reach can't hold such a template, so only the other leaves' lines are looked at word by word.
Copies of a page repeat its own text, which must stay.  So documents count only as far as they differ: each has a few
sketch values, the smallest of its word groups' fingerprints, which two documents share as often as they share text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import text_arrays as ta
from gridcast.llm.mixing import word_count
from gridcast.llm.storage import saved, small_side
from gridcast.sources.tables import read_table

WILDCARD = "<*>"
#: Sketch values of a document.
SKETCH = 6


def _words(line: Column | str) -> Column:
    """Words of a line; a word with a digit is a wildcard from the start."""
    words = F.regexp_extract_all(line, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return F.transform(words, lambda w: F.when(w.rlike("[0-9]"), F.lit(WILDCARD)).otherwise(w))


def _leaf(line: str, leading: int) -> Column:
    """The leaf of a line, by its number of words and its leading ones."""
    first = F.regexp_extract(line, rf"^[\x20\x09-\x0D]*((?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){{1,{leading}}})", 1)
    return F.xxhash64(word_count(line), F.array_join(F.slice(_words(first), 1, leading), " "))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the smallest fingerprint of its three-word groups in each of ``SKETCH`` orders; a shorter text's words stand for groups."""
    orders = ta.mixed(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for start, end, data, offsets in ta.chunks(batch.column(1)):
            prints, first = ta.words(data, offsets, ta.BLANK)
            count = np.diff(first)
            text = np.repeat(np.arange(end - start), count)
            groups, short = ta.windows(prints, 3), (count < 3)[text]
            whole = np.flatnonzero(text[:len(groups)] == text[2:len(groups) + 2])
            groups = np.concatenate([groups[whole], prints[short]])
            order = np.argsort(np.concatenate([text[whole], text[short]]), kind="stable")
            filled, begin = np.unique(np.concatenate([text[whole], text[short]])[order], return_index=True)
            least = np.zeros((end - start, SKETCH), np.int32)
            for number in range(SKETCH if len(filled) else 0):
                smallest = np.minimum.reduceat(groups[order] * orders[number], begin)
                least[filled, number] = (ta.mixed(smallest) >> np.uint64(33)).astype(np.int32)
            values = pa.FixedSizeListArray.from_arrays(pa.array(least.ravel()), SKETCH).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), values], ["id", "sketch"])


def _lines(texts: DataFrame, leading: int, min_words: int) -> DataFrame:
    """Each distinct line with a letter or digit of each document; lines with fewer than ``min_words`` words have no leaf."""
    lines = texts.select("id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")).where(F.col("line").rlike(r"[\p{L}\p{N}]"))
    lines = lines.select("id", "line", F.xxhash64("line").alias("line_print"), word_count("line").alias("n_words"))
    return lines.withColumn("leaf", F.when(F.col("n_words") >= min_words, _leaf("line", leading)))


def _different(groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """The ``key`` of the groups ``(key, id, needed)`` with enough documents that differ.

    The mean number of different sketch values says how many documents are left if shared text counts once.  It must come near
    ``needed``, and be above what near copies, which share four fifths of their text, can reach.
    """
    known = groups.join(groups.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs")).where("n_docs > 1"), "key").where("n_docs >= needed")
    values = known.join(sketches, "id").select("key", "needed", "n_docs", F.posexplode("sketch").alias("class", "value")).distinct()
    return (values.groupBy("key").agg((F.count(F.lit(1)) / SKETCH).alias("different"), F.min("needed").alias("needed"), F.min("n_docs").alias("n_docs"))
            .where("4 * (different - 1) >= 3 * (needed - 1) AND 3 * (different - 1) >= n_docs - 1").select("key", "n_docs"))


def line_templates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, leading: int = 3,
                   min_words: int = 3, fixed_percent: int = 70, repeated: bool = False) -> tuple[DataFrame, DataFrame]:
    """Recurring templates and the lines to drop.

    Returns ``(template_id, template, n_docs)`` and ``(id, line_print)``, with a row for each distinct such line of a document.
    A template has at least ``min_words`` words, of which ``fixed_percent`` % are fixed, and occurs in at
    least ``min_docs`` different documents.  With ``repeated``, lines that recur unchanged go from one word on: one of up to three words must be in
    ``min_docs`` different documents, and each further word takes one less, down to two.

    Copies of a document count as one, and near copies by how much they differ.  Null ids, and null and empty texts, have no lines.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id IS NOT NULL")
    lines = _lines(texts, leading, min_words)
    known = saved(lines.drop("line"))
    sketches = saved(texts.mapInArrow(_sketches, "id long, sketch array<int>").dropDuplicates(["id"]))
    busy = known.where("leaf IS NOT NULL").groupBy("leaf").agg(F.count_distinct("id").alias("n")).where(F.col("n") >= min_docs).select("leaf")
    busy = small_side(saved(busy))

    # Word statistics need each distinct line once, with its number of documents.
    distinct = lines.join(busy, "leaf").groupBy("leaf", "line_print").agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("line"))
    placed = saved(distinct.select("leaf", "line_print", "n", F.posexplode(_words("line")).alias("place", "word")))
    fixed = (placed.where(F.col("word") != WILDCARD).groupBy("leaf", "place", "word").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= min_docs).select("leaf", "place", "word", F.lit(True).alias("fixed")))
    word = F.when(F.col("fixed"), F.col("word")).otherwise(F.lit(WILDCARD))
    shapes = (placed.join(fixed, ["leaf", "place", "word"], "left").groupBy("leaf", "line_print")
              .agg(F.array_sort(F.collect_list(F.struct("place", word.alias("word")))).alias("words"), F.count("fixed").alias("n_fixed"))
              .where(F.col("n_fixed") * 100 >= F.size("words") * fixed_percent)
              .select("line_print", F.array_join("words.word", " ").alias("template"))
              .withColumn("key", F.xxhash64("template")))
    shapes = saved(shapes)
    found = known.select("id", "line_print").join(shapes.select("line_print", "key"), "line_print")
    groups = found.select("key", "id", F.lit(min_docs).alias("needed")).distinct()
    if repeated:
        needed = F.greatest(F.lit(2), F.least(F.lit(min_docs), F.lit(min_docs + 3) - F.col("n_words"))).cast("int")
        letters = known.select(F.col("line_print").alias("key"), "id", needed.alias("needed")).distinct()
        groups = groups.unionByName(letters)
        found = found.unionByName(known.select("id", "line_print", F.col("line_print").alias("key")))
    recurring = saved(_different(groups, sketches))
    templates = shapes.groupBy("key").agg(F.min("template").alias("template")).join(recurring, "key").select(
        F.col("key").alias("template_id"), "template", "n_docs")
    return templates, found.join(recurring, "key").select("id", "line_print").distinct()


def drop_template_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the lines of recurring templates, and with ``n_lines`` and ``n_dropped``.

    Lines are separated by line feeds, and the others keep their order and characters.  Every occurrence of such a line goes, also the
    first.  A null text stays null and has no lines; an empty one has a single empty line.  Documents without an id are
    kept as they are.  Of rows that repeat an id, each loses the lines found in any of them.  Columns named like a result column
    are replaced; ``options`` are those of :func:`line_templates`.
    """
    _, found = line_templates(docs, id_col, text_col, **options)
    dropped = found.groupBy("id").agg(F.collect_set("line_print").alias("prints")).select(F.struct("id", "prints").alias("_found"))
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rest = F.struct(F.lit(True), *[F.col(f"`{c}`") for c in own if c != text_col])
    rows = (docs.select(rest.alias("_doc"), F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"))
            .join(dropped, F.col("_id") == F.col("_found.id"), "left"))
    kept = F.array_join(F.filter(F.split("_text", "\n"), lambda line: ~F.array_contains("_found.prints", F.xxhash64(line))), "\n")
    kept_lines = F.array_size(F.filter(F.split("_text", "\n"), lambda line: ~F.array_contains("_found.prints", F.xxhash64(line))))
    lines = F.coalesce(F.length("_text") - F.length(F.replace("_text", F.lit("\n"))) + 1, F.lit(0)).cast("long")
    hit = F.col("_found").isNotNull()
    return rows.select(*[F.when(hit, kept).otherwise(F.col("_text")).alias(c) if c == text_col else F.col(f"_doc.`{c}`").alias(c) for c in own],
                       lines.alias("n_lines"), F.when(hit, lines - kept_lines).otherwise(F.lit(0)).cast("long").alias("n_dropped"))


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the lines whose template occurs in ten or more of them, and without other repeated lines."""
    return drop_template_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"), repeated=True)
