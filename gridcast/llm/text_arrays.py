"""Words and shingles of a batch of texts as NumPy arrays.

Tasks that need millions of word fingerprints work on the UTF-8 bytes of many documents at once.
A fingerprint is a polynomial over the bytes modulo 2**64, finished with a mixing step, so it takes
a few array operations per batch whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; temporaries take some 60 times as much memory.
CHUNK_BYTES = 2_000_000
#: Documents handled at once: their number takes 12 bits of a set element.
CHUNK_ROWS = 4_000

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A truth value for each byte: whether it lies in one of the closed ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
BLANK = byte_table((0x20, 0x20), (0x09, 0x0D))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
    return values[_LOWER] if fold else values


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, row offsets)`` of slices of a string column; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), row + CHUNK_ROWS, len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_places(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separator[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    return np.flatnonzero(inside & (edge | ~before)), np.flatnonzero(before & (edge | ~inside))


def word_prints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Fingerprints of the words at these places, with A-Z lower-cased if ``fold``.

    Memory beyond the result is bounded: long texts are read in stretches, and so are long words.
    """
    values, powers = _byte_values(fold), _powers(_BASE, 1 << 21)
    inverse = _powers(pow(_BASE, -1, 1 << 64), 1 << 21)
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(ends, begin + CHUNK_BYTES, side="right"))
        if last > first:
            sums = np.zeros(ends[last - 1] - begin + 1, np.uint64)
            np.cumsum(values[data[begin:ends[last - 1]]] * powers[:len(sums) - 1], out=sums[1:])
            place = starts[first:last] - begin
            out[first:last] = (sums[ends[first:last] - begin] - sums[place]) * inverse[place]
        else:
            last, total = first + 1, 0
            for at in range(begin, ends[first], CHUNK_BYTES):
                part = values[data[at:min(at + CHUNK_BYTES, ends[first])]]
                total += int((part * powers[:len(part)]).sum(dtype=np.uint64)) * pow(_BASE, int(at - begin), 1 << 64)
            out[first] = total % (1 << 64)
        first = last
    return mixed(out)


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words (A-Z lower-cased), and each row's first word with the total at the end."""
    starts, ends = word_places(data, offsets, separator)
    return word_prints(data, starts, ends), np.searchsorted(starts, offsets)


def windows(prints: np.ndarray, n: int) -> np.ndarray:
    """A fingerprint of the ``n`` words that start at each word; the last ``n - 1`` words have none."""
    size = max(0, len(prints) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * _U(_BASE) + prints[k:k + size]
    return mixed(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's set of ``n``-word shingles: 52-bit elements in row order, and where each row's begin.

    A row with fewer words has one element, the whole sequence; a row without words has none.
    """
    prints, first = words(data, offsets, BLANK)
    rows = len(offsets) - 1
    count = np.diff(first)
    owner = np.repeat(np.arange(rows), count)
    grams = windows(prints, n)
    whole = owner[:len(grams)] == owner[n - 1:] if len(grams) else np.zeros(0, bool)
    keys = [(owner[:len(grams)][whole].astype(np.uint64) << _U(52)) | (grams[whole] >> _U(12))]
    for row in np.flatnonzero((count > 0) & (count < n)):
        sequence = prints[first[row]:first[row + 1]]
        keys.append((np.array([row], np.uint64) << _U(52)) | (windows(sequence, len(sequence)) >> _U(12)))
    keys = np.unique(np.concatenate(keys))
    element = keys & _U((1 << 52) - 1)
    return element, np.searchsorted(keys >> _U(52), np.arange(rows + 1, dtype=np.uint64))
