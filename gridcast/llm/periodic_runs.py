"""Stretches of a text in which a few words repeat over and over.

A run is a longest stretch of words with a smallest period q, at least two periods long: words q apart are identical.
Runs are found in an enhanced suffix array: the sorted suffixes, where each stands in that order, and how many words
neighbours have in common.  Suffixes that share their first d words are neighbours, an interval of the array.  Where a suffix
and the one d words after it lie in the same interval but part ways after d words, a square ends: d words, twice.  One of
the two lies outside the largest part of the interval, so only the suffixes of smaller parts are looked at.  Turning the square
back word by word, as long as its words repeat, gives the whole run, and squares of several periods merge into one run.

A long run repeats its first words within the text.  So only words in repeated groups of a few words enter the array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import text_arrays as ta

_U = np.uint64
#: Suffixes looked at together while squares are searched.
STRETCH = 4_000_000
RUNS = "array<struct<start:long,length:long,period:long>>"


def _ragged(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers ``first .. first + count - 1`` of each entry, and the entry of each."""
    entry = np.repeat(np.arange(len(first)), count)
    begin = np.cumsum(count) - count
    return np.arange(len(entry)) - begin[entry] + first[entry], entry


def sorted_suffixes(word: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of a word sequence cut into parts, and the ranks it was refined by.

    ``part`` numbers the parts in order; suffixes end with their part and are sorted by part first.  Two places have the same k-th
    rank if and only if the 2**k words from there on are the same and lie in the same part.  The last ranks are all different.
    """
    n = len(word)
    key = part.astype(np.int64) << 32 | np.unique(word, return_inverse=True)[1].reshape(-1)
    order = np.argsort(key, kind="stable")
    head = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0][:n])
    rank = np.empty(n, np.int32)
    rank[order] = np.repeat(head, np.diff(np.r_[head, n]))
    ranks, step = [rank], 1
    while True:
        size = np.bincount(rank, minlength=n)
        open_ = np.flatnonzero(size[rank] > 1)
        if not len(open_):
            order = np.empty(n, np.int64)
            order[rank] = np.arange(n)
            return order, ranks
        later = open_ + step
        inside = later < n
        inside[inside] = part[later[inside]] == part[open_[inside]]
        following = np.where(inside, rank[np.minimum(later, n - 1)], -1)
        order = np.lexsort((following, rank[open_]))
        group, following = rank[open_][order], following[order]
        new_group = np.r_[True, np.diff(group) != 0]
        new = new_group | np.r_[True, np.diff(following) != 0]
        at = np.arange(len(order))
        place = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
        rank = rank.copy()
        rank[open_[order]] = group + place
        ranks.append(rank)
        step *= 2


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two suffixes have in common."""
    n, length = len(ranks[0]), np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) + length < n
        same = inside & (ranks[k][np.minimum(a + length, n - 1)] == ranks[k][np.minimum(b + length, n - 1)])
        length += same.astype(np.int64) << k
    return length


def _interval_bounds(common: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place the last one before it with a smaller value, and the next one after it whose value isn't larger."""
    n = len(common)
    before, after, open_ = np.zeros(n, np.int64), np.full(n, n, np.int64), []
    for place, value in enumerate(common):
        while open_ and common[open_[-1]] >= value:
            after[open_.pop()] = place
        before[place] = open_[-1] if open_ else 0
        open_.append(place)
    return before, after


def squares(order: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(start, period)`` of every square whose next word doesn't continue it."""
    n, place = len(order), ranks[-1]
    common = np.r_[0, _common(ranks, order[:-1], order[1:])]
    before, after = _interval_bounds(common.tolist())
    # Entry i parts the suffixes before[i] .. i - 1 from those of i .. after[i] - 1; they share common[i] words.
    split = np.flatnonzero(common > 0)
    left, right, depth = before[split], after[split], common[split]
    small_left = split - left <= right - split
    first = np.where(small_left, left, split)
    count = np.where(small_left, split - left, right - split)
    far_first, far_end = np.where(small_left, split, left), np.where(small_left, right, split)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    parts = np.searchsorted(np.cumsum(count), np.arange(STRETCH, count.sum() + STRETCH, STRETCH))
    for a, b in zip(np.r_[0, parts[:-1] + 1], np.minimum(parts + 1, len(split))):
        suffix, entry = _ragged(first[a:b], count[a:b])
        entry += a
        here, period = order[suffix], depth[entry]
        for other, start in ((here + period, here), (here - period, here - period)):
            inside = (other >= 0) & (other < n)
            there = place[np.clip(other, 0, n - 1)]
            found = inside & (there >= far_first[entry]) & (there < far_end[entry])
            starts.append(start[found])
            periods.append(period[found])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(prints: np.ndarray, first: np.ndarray, min_words: int = 12) -> np.ndarray:
    """Runs of at least ``min_words`` words: rows of start, length and period, by start and period.

    ``prints`` are the word fingerprints of many texts, and ``first`` the first word of each text with the total at the end.
    Starts are counted over all words; no run crosses the end of a text.
    """
    none = np.zeros((0, 3), np.int64)
    size = (min_words + 1) // 2
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(prints) < min_words:
        return none
    # The part of a run before its last period repeats one period later, and is at least half the run.
    groups = ta.mixed(ta.windows(prints, size) ^ ta.mixed(text[:len(text) - size + 1].astype(np.uint64) + _U(1)))
    whole = np.flatnonzero(text[:len(groups)] == text[size - 1:])
    _, number, times = np.unique(groups[whole], return_inverse=True, return_counts=True)
    repeated = whole[times[number.reshape(-1)] > 1]
    if not len(repeated):
        return none
    cover = np.zeros(len(prints) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + size, -1)
    kept = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
    part = np.cumsum(np.r_[0, (np.diff(kept) > 1) | (np.diff(text[kept]) > 0)])

    order, ranks = sorted_suffixes(prints[kept], part)
    start, period = squares(order, ranks)
    end = start + 2 * period
    # Turned back by as many words as repeat, found by halves; ranks compare 2**k words at once.
    for k in range(len(ranks) - 1, -1, -1):
        back = start - (1 << k)
        inside = back >= 0
        back = np.maximum(back, 0)
        start = np.where(inside & (ranks[k][back] == ranks[k][back + period]), back, start)
    long_ = end - start >= min_words
    start, end, period = start[long_], end[long_], period[long_]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.r_[True, (np.diff(start) != 0) | (np.diff(end) != 0)][:len(start)]
    found = np.stack([kept[start[new]], (end - start)[new], period[new]], axis=1)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _without(data: np.ndarray, places: tuple[np.ndarray, np.ndarray], first: np.ndarray, dropped: np.ndarray) -> pa.Array:
    """The words of each text that aren't dropped, joined by single spaces."""
    starts, ends = places
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(first, kept, side="right") - 1
    last = np.r_[np.diff(text) > 0, True][:len(kept)]
    size = ends[kept] - starts[kept]
    total = np.r_[0, np.cumsum(size + ~last)]
    out = np.full(total[-1], 0x20, np.uint8)
    for a in range(0, len(kept), STRETCH // 8):
        part = slice(a, a + STRETCH // 8)
        source, word = _ragged(starts[kept[part]], size[part])
        out[source - starts[kept[part]][word] + total[:-1][part][word]] = data[source]
    offsets = total[np.searchsorted(text, np.arange(len(first)))]
    return pa.Array.from_buffers(pa.large_string(), len(first) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])


def _runs_of(min_words: int):
    def run(texts: pa.Array) -> pa.Array:
        counts, runs, collapsed = [np.zeros(1, np.int64)], [np.zeros((0, 3), np.int64)], []
        for _, _, data, offsets in ta.chunks(texts):
            places = ta.word_places(data, offsets, ta.BLANK)
            first = np.searchsorted(places[0], offsets)
            found = find_runs(ta.word_prints(data, *places, fold=False), first, min_words)
            change = np.zeros(first[-1] + 1, np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            collapsed.append(_without(data, places, first, np.cumsum(change[:-1]) > 0))
            text = np.searchsorted(first, found[:, 0], side="right") - 1
            counts.append(np.bincount(text, minlength=len(offsets) - 1))
            found[:, 0] -= first[text]
            runs.append(found)
        items = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(runs).T], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), items)
        texts = pa.chunked_array(collapsed, pa.large_string()).combine_chunks().cast(pa.string())
        return pa.StructArray.from_arrays([lists, texts], ["runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, text_col: str = "text", min_words: int = 12) -> DataFrame:
    """``docs`` with the runs of their texts and with the texts collapsed to one period of each run.

    Words are separated by blanks and compared as they are written.  Adds

    * ``n_words``: words of the text;
    * ``runs``: start (word number from 0), length and smallest period, in words, of every run of at least ``min_words`` words and two
      periods, by start and period;
    * ``collapsed``: the words that no run has after its first period, joined by single spaces.

    A null text counts as empty, which has no runs and collapses to an empty text.  Texts are read whole, whatever their
    length, and every row counts for itself.  Columns with these names are replaced.
    """
    new = ("n_words", "runs", "collapsed")
    own = F.struct(F.lit(True), *[F.col(f"`{c}`") for c in docs.columns if c not in new])
    rows = docs.select(own.alias("doc"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    search = F.arrow_udf(_runs_of(min_words), f"runs {RUNS}, collapsed string")
    found = rows.select("doc", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"), search("text").alias("found"))
    return found.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in new], "n_words", "found.runs", "found.collapsed")


def run_digest(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then that of the smallest period.  A document without runs has no longest one.
    """
    found = periodic_runs(docs.select(id_col, text_col), text_col)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(id_col, F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        id_col, "n_runs", (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
