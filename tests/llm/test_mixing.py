import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gridcast.llm.mixing import BLOCK_WORDS, mixed_documents, mixture, permuted, targets


def test_targets_share_the_excess_again():
    assert targets([100, 100, 100], [3, 1, 2], 450) == pytest.approx([200, 250 / 3, 500 / 3])
    assert targets([10, 100, 0], [3, 1, 2], 150) == pytest.approx([20, 130, 0])
    assert targets([], [], 0) == []


def test_permutations_hit_every_number_once():
    for size in (1, 2, 3, 17, 256, 1000):
        index = np.arange(size)
        out = permuted(index, np.full(size, size), np.full(size, size * 7))
        assert sorted(out) == index.tolist()
    assert permuted(np.arange(1000), np.full(1000, 1000), np.full(1000, 1)).tolist() != permuted(np.arange(1000), np.full(1000, 1000), np.full(1000, 2)).tolist()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        source = rng.choice(["a", "a", "a", "b", "C", "é", None])
        rows.append((i, " ".join(f"d{i}w{k}" for k in range(rng.choice([0, 1, 30, 200, 700]))), source))
    rows += [(900, None, "a"), (901, "", "only empty"), (902, " \n", "b"), (903, "\tw \x0b\x1c\r\n", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_meets_targets_and_repeats_exactly(docs, lower_words):
    sized, pieces = mixture(docs)
    sized = {r.id: r for r in sized.collect()}
    assert {i: r.size for i, r in sized.items()} == {r.doc_id: len(lower_words(r.text)) for r in docs.collect()}
    taken, of_source, passes = Counter(), Counter(), defaultdict(Counter)
    rows = sorted(map(tuple, pieces.collect()))
    for i, _, turn, _, first, words, _ in rows:
        taken[i] += words
        of_source[sized[i].source] += words
        passes[i].update((turn, w) for w in range(first, first + words))
    assert all(taken[i] <= 2 * r.size for i, r in sized.items())
    assert all(n == 1 for c in passes.values() for n in c.values())
    for r in sized.values():
        assert abs(of_source[r.source] - r.target) <= 1.5 * BLOCK_WORDS
    assert sum({r.source: r.target for r in sized.values()}.values()) == pytest.approx(1.5 * sum(r.size for r in sized.values()))
    assert rows == sorted(map(tuple, mixture(docs.repartition(5))[1].collect()))


def test_mixed_documents_hold_the_words_taken(docs):
    _, pieces = mixture(docs)
    expected = Counter()
    text = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    for r in pieces.collect():
        expected.update(text[r.id][r.first_word:r.first_word + r.words])
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(w for r in mixed.collect() for w in r.text.split()) == expected


def test_empty_table_and_clashing_columns(docs, documents):
    assert mixed_documents(documents([])).collect() == []
    odd = documents([(1, "a b"), (None, "c"), (2, None)]).selectExpr("*", "1 AS id", "2 AS size", "3 AS block", "'x' AS taken")
    assert mixed_documents(odd).columns == odd.columns
    assert {r.doc_id for r in mixed_documents(odd).collect()} == {1, None}


def test_repeated_rows_take_no_more_than_twice_their_words(documents):
    text = lambda name: " ".join(f"{name}w{k}" for k in range(300))
    rows = [(1, text("same"))] * 5 + [(2, text("one")), (2, text("other")), (None, text("without"))] + [(i, text(f"d{i}")) for i in range(3, 40)]
    times = Counter(w for r in mixed_documents(documents(rows)).collect() for w in r.text.split())
    assert set(times) == {w for _, t in rows for w in t.split()}
    assert all(n in ((5, 10) if word.startswith("same") else (1, 2)) for word, n in times.items())
