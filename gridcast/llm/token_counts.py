"""Exact token counts of every prefix of a text.

A byte-level BPE tokenizer first splits a text into pieces (a word with its leading space, a number, a run of marks or
blanks) and encodes each on its own.  So the count of a prefix follows from a shorter one:

    tokens(pieces 1..i) = tokens(pieces 1..i-1) + tokens(piece i)

and within a piece, whose encoding never changes when it is cut between two of its tokens, from the token that ends there.
The table of these prefixes is built in one pass.  It answers how many tokens a cut text has and how much text fits a
budget without encoding anything again.  Pieces recur, so each distinct piece is encoded once per worker and has a number, by which
the tables of many texts are put together from arrays at once.
"""

from __future__ import annotations

import os
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.text_arrays import CHUNK_BYTES, chunks
from gridcast.sources.tables import read_table

#: The split that byte-level BPE tokenizers of this kind share.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CONTRACTIONS = frozenset(("'s", "'t", "'re", "'ve", "'m", "'ll", "'d"))
#: Bytes of remembered pieces after which a worker starts afresh, and those that each takes besides its text and token ends.
MEMORY = 200_000_000
OVERHEAD = 200


class PrefixCounter:
    """Prefix token counts under a byte-level BPE tokenizer file (``.json``)."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        splits = repr(self.tokenizer.pre_tokenizer)
        if self.tokenizer.normalizer or "ByteLevel(add_prefix_space=False" not in splits or "use_regex=True" not in splits:
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        #: Bytes of each token, whose name has one character for each.
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = [len(name) for name in vocabulary]
        self._forget()

    def _forget(self) -> None:
        #: Pieces and their numbers, which are given at first sight.
        self.known: dict[str, int] = defaultdict(count().__next__)
        #: The stored prefixes of all pieces, by characters and tokens; those of piece ``i`` end before ``stop[i]``, the last one is the piece.
        self.chars, self.tokens, self.stop = (np.zeros(0, np.int64) for _ in range(3))
        #: Pieces with characters so new that libraries split them differently.
        self.strange = np.zeros(0, bool)
        self.remembered = 0

    def _learn(self, new: list[str]) -> None:
        """Store the prefixes of new pieces that end with a token.

        A token that ends inside a character ends no prefix.  Left out are cuts after which
        the prefix would be split into other pieces: inside a contraction and after a word's leading space.
        """
        ids = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        n_tokens, n_chars = np.array([len(i) for i in ids]), np.array([len(piece) for piece in new])
        size = self.n_bytes[np.fromiter(chain.from_iterable(ids), np.int64, n_tokens.sum())]
        piece = np.repeat(np.arange(len(new)), n_tokens)
        number = np.arange(1, len(size) + 1) - np.repeat(np.cumsum(n_tokens) - n_tokens, n_tokens)
        # Pieces follow each other without a gap, so their tokens' ends are places in the joined text.
        opens = (np.frombuffer("".join(new).encode(), np.uint8) & 0xC0) != 0x80
        end = np.cumsum(size)
        inner = np.flatnonzero(number < n_tokens[piece])
        inner = inner[opens[end[inner]]]
        chars = np.cumsum(opens)[end[inner] - 1] - (np.cumsum(n_chars) - n_chars)[piece[inner]]
        whole = np.array([p in CONTRACTIONS for p in new])[piece[inner]]
        for at in np.flatnonzero(chars == 1):
            text = new[piece[inner[at]]]
            whole[at] |= text[0] == " " and not text.isspace()
        inner, chars = inner[~whole], chars[~whole]
        order = np.argsort(np.concatenate([piece[inner], np.arange(len(new))]), kind="stable")
        self.chars = np.concatenate([self.chars, np.concatenate([chars, n_chars])[order]])
        self.tokens = np.concatenate([self.tokens, np.concatenate([number[inner], n_tokens])[order]])
        stored = np.bincount(piece[inner], minlength=len(new)) + 1
        self.stop = np.concatenate([self.stop, np.cumsum(stored) + (self.stop[-1] if len(self.stop) else 0)])
        unassigned = {c for c in set().union(*new) if unicodedata.category(c) == "Cn"}
        self.strange = np.concatenate([self.strange, [bool(unassigned) and not unassigned.isdisjoint(p) for p in new]])
        self.remembered += OVERHEAD * len(new) + int(n_chars.sum()) + 16 * len(size)

    def tables(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, where its tokens end (in characters) and the tokens of the text up to there."""
        if self.remembered > MEMORY:
            self._forget()
        before, numbers = len(self.known), []
        for text in texts:
            # Special strings are tokens of their own.
            pieces = [] if self.special and self.special.search(text) else PIECES.findall(text)
            numbers.append(np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces)))
        if len(self.known) > before:
            self._learn(list(islice(reversed(self.known), len(self.known) - before))[::-1])
        out = []
        for text, pieces in zip(texts, numbers):
            if text and (not len(pieces) or self.strange[pieces].any()):
                out.append(self._by_token(text))
            else:
                out.append(self._table(pieces))
        return out

    def counts(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """``tables`` as lists."""
        return [(ends.tolist(), tokens.tolist()) for ends, tokens in self.tables(texts)]

    def _table(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        stop = self.stop[pieces]
        stored = stop - np.where(pieces > 0, self.stop[pieces - 1], 0)
        upto = np.cumsum(stored)
        place = np.arange(upto[-1] if len(upto) else 0) + np.repeat(stop - upto, stored)
        chars, tokens = self.chars[stop - 1], self.tokens[stop - 1]
        return (self.chars[place] + np.repeat(np.cumsum(chars) - chars, stored),
                self.tokens[place] + np.repeat(np.cumsum(tokens) - tokens, stored))

    def _by_token(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The same table from the encoding of the whole text, with a prefix for each character that ends a token."""
        ends: dict[int, int] = {}
        for n, (_, end) in enumerate(self.tokenizer.encode(text, add_special_tokens=False).offsets, 1):
            ends[end] = n
        return np.array(list(ends), np.int64), np.array(list(ends.values()), np.int64)


def tokens_within(ends: Sequence[int], tokens: Sequence[int], budget: int) -> int:
    """Characters of the longest stored prefix with at most ``budget`` tokens."""
    place = bisect_right(tokens, budget)
    return ends[place - 1] if place else 0


@lru_cache(maxsize=4)
def _counter(path: str) -> PrefixCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PrefixCounter(path)


def _tables(name: str, budget: int, keep: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(SparkFiles.get(name))
        for batch in batches:
            for start, end, _, _ in chunks(batch.column(1), CHUNK_BYTES // 4):
                part = batch.slice(start, end - start)
                found = counter.tables([t or "" for t in part.column(1).to_pylist()])
                offsets = np.cumsum([0, *[len(e) if keep else 0 for e, _ in found]])
                prefixes = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(
                    np.concatenate(column) if keep else [], pa.int32())) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([t[-1] if len(t) else 0 for _, t in found], pa.int64()),
                    pa.array([tokens_within(e, t, budget) for e, t in found], pa.int64()), *prefixes],
                    ["doc", "n_tokens", "fitting_chars", "prefix_ends", "prefix_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text", budget: int = 512, keep_prefixes: bool = True) -> DataFrame:
    """``docs`` with the token counts of their texts and of the texts' prefixes.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on the driver; it is sent to the workers.  Adds

    * ``n_tokens``: tokens of the whole text, without added begin or end tokens;
    * ``fitting_chars``: the most characters, up to the end of a token, that have at most ``budget`` tokens;
    * ``prefix_ends`` and ``prefix_tokens``: the stored prefixes, by characters and tokens (empty without ``keep_prefixes``).

    Null and empty texts have no tokens.  Texts are counted whole, whatever their length.  Columns of ``docs`` with
    these names are replaced.
    """
    new = ("n_tokens", "fitting_chars", "prefix_ends", "prefix_tokens")
    docs.sparkSession.sparkContext.addFile(tokenizer)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in new]).alias("doc"), F.col(text_col).cast("string").alias("text"))
    schema = rows.select("doc", *[F.lit(0).cast("long").alias(c) for c in new[:2]], *[F.array().cast("array<int>").alias(c) for c in new[2:]]).schema
    return rows.mapInArrow(_tables(os.path.basename(tokenizer), budget, keep_prefixes), schema).select("doc.*", *new)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of ``documents`` and of their prefixes, and whether they exceed 512 tokens.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "fitting_chars",
                          "prefix_ends", "prefix_tokens")
