"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places between its units: words with the blanks before them, and blanks at the end.  The three parts are
written as prefix, suffix, middle or as suffix, prefix, middle, each behind a marker.

Cut places are drawn as numbers of units, so each must be found in the text.  A Fenwick tree over fixed blocks of the text
stores how many units end in a block and how many code points begin there.  A descent by halves finds the block of a cut
and the code points before it, and only that block is then looked at byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text_arrays import BLANK
from gridcast.sources.tables import read_table

#: Bytes in a block of the tree, and blocks counted at once while it is built.
BLOCK = 1024
STRETCH = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def _unit_ends(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Whether a unit ends with each byte of a stretch: the last one of a word, or of the text."""
    blank = BLANK[data[start:stop + 1]]
    ends = ~blank[:stop - start]
    ends[:len(blank) - 1] &= blank[1:]
    if stop == len(data):
        ends[-1] = True
    return ends


def _points(data: np.ndarray) -> np.ndarray:
    """Whether a code point begins with each byte."""
    return (data & 0xC0) != 0x80


class UnitIndex:
    """Places of the units of a UTF-8 text, by their number."""

    def __init__(self, data: np.ndarray):
        self.data = data
        sums = [np.zeros((1, 2), np.int64)]
        for start in range(0, len(data), BLOCK * STRETCH):
            stop = min(start + BLOCK * STRETCH, len(data))
            blocks = np.arange(0, stop - start, BLOCK)
            counts = [np.add.reduceat(seen, blocks, dtype=np.int64) for seen in (_unit_ends(data, start, stop), _points(data[start:stop]))]
            sums.append(sums[-1][-1] + np.cumsum(np.stack(counts, axis=1), axis=0))
        total = np.concatenate(sums)
        number = np.arange(len(total))
        #: Entry i covers as many blocks up to the i-th as the lowest bit of i says.
        self.tree = total - total[number - (number & -number)]
        self.n_units, self.n_points = total[-1].tolist()

    def points_before(self, units: int) -> int:
        """Code points of the first ``units`` units."""
        if units == 0:
            return 0
        block = points = 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step, 0] < units:
                block += step
                units -= int(self.tree[block, 0])
                points += int(self.tree[block, 1])
            step >>= 1
        start = block * BLOCK
        end = np.flatnonzero(_unit_ends(self.data, start, min(start + BLOCK, len(self.data))))[units - 1]
        return points + int(_points(self.data[start:start + end + 1]).sum())


def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Units of each text, and the code points before two places that the random numbers choose among all places."""
    found = []
    for value, *drawn in zip(text, one.to_pylist(), other.to_pylist()):
        index = UnitIndex(np.frombuffer(value.as_buffer(), np.uint8))
        found.append((index.n_units, *[index.points_before(u) for u in sorted(d % (index.n_units + 1) for d in drawn)]))
    columns = np.array(found, np.int64).reshape(-1, 3).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_units", "first_cut", "second_cut"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50,
                   suffix_first_percent: int = 80) -> DataFrame:
    """``docs`` with their texts rearranged for filling in the middle.

    ``percent`` % of the texts are rearranged, and of these ``suffix_first_percent`` % have the suffix first.  All choices follow
    from ``seed`` and the document's id, so reruns agree.  Adds

    * ``n_units``: units of the text;
    * ``form``: ``psm`` (prefix first), ``spm`` (suffix first) or ``plain`` (left as it is);
    * ``prefix_chars``, ``middle_chars``: code points of these parts, null for plain texts;
    * ``output``: the text to train on.

    Empty texts and texts that hold a marker stay plain, and a null text counts as empty.  Documents without an id draw as one with an
    empty id; rows that repeat an id and its text get the same output.  Columns with these names are replaced.
    """
    new = ("n_units", "form", "prefix_chars", "middle_chars", "output")
    own = F.struct(F.lit(True), *[F.col(f"`{c}`") for c in docs.columns if c not in new])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    rows = docs.select(own.alias("doc"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"), digest.alias("digest"))
    one, other, chosen, order = (F.conv(F.substring("digest", place, 8), 16, 10).cast("long") for place in (1, 9, 17, 25))
    plain = (F.col("text") == "") | (chosen % 100 >= percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains("text", F.lit(marker))
    cuts = F.arrow_udf(_cuts, "n_units long, first_cut long, second_cut long")
    rows = rows.select("doc", "text", cuts(F.col("text").cast("binary"), one, other).alias("cut"),
                       F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    first, second = F.col("cut.first_cut").cast("int"), F.col("cut.second_cut").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substr("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substr("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substr("text", second + 1))
    output = (F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    cut = F.col("form") != "plain"
    return rows.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in new], F.col("cut.n_units").alias("n_units"), "form",
                       F.when(cut, F.col("cut.first_cut")).alias("prefix_chars"),
                       F.when(cut, F.col("cut.second_cut") - F.col("cut.first_cut")).alias("middle_chars"), output.alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    def part(marker: str, following: str) -> Column:
        return F.substring_index(F.substring_index(output, marker, -1), following, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX))).otherwise(output))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` rearranged for filling in the middle: sizes of the parts, and digests of the output and of the text rebuilt from it."""
    docs = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
