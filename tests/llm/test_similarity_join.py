import random

import numpy as np

from gridcast.llm import text_arrays as ta
from gridcast.llm.components import components
from gridcast.llm.similarity_join import signatures, similar_documents


def _shingles(words, n):
    if not words:
        return set()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))}


def _expected(rows, lower_words, n, percent):
    sets = {i: _shingles(lower_words(t), n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            both, union = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if both and 100 * both >= percent * union:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def _corpus(seed):
    """Made-up texts: originals, copies with a few changed words, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    rows, texts = [], []
    for _ in range(60):
        if texts and rng.random() < 0.7:
            words = list(rng.choice(texts))
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        else:
            words = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 8, 12, 40, 150, 900]))]
        texts.append(words)
        rows.append((len(rows) * 3 + 1, rng.choice([" ", "\n", " \t "]).join(words)))
    odd = [None, "", " \n ", "one", "ONE", "one two", "one  two", "É é", "é é", "same " * 50, "Same " * 70]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


def test_components_equal_all_pairs_comparison(documents, lower_words):
    for words, percent in ((3, 90), (5, 80)):
        rows = _corpus(words)
        got = {r.doc_id: (r.n_shingles, r.component_id)
               for r in similar_documents(documents(rows), words=words, percent=percent).collect()}
        assert got == _expected(rows, lower_words, words, percent)


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        for size in (1, 5, 9, 10, 18, 19, 60, 400, 3000):
            for _ in range(40):
                base = rng.integers(0, 1 << 52, size, dtype=np.uint64)
                most = size * (100 - percent) // (100 + percent)
                changed = base.copy()
                changed[:most] = rng.integers(0, 1 << 52, most, dtype=np.uint64)
                fewer = np.unique(base)[: -(-percent * size // 100)]
                for other in (np.unique(changed), fewer):
                    sets = [np.unique(base), other]
                    found, row = signatures(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), percent)
                    assert set(found[row == 0]) & set(found[row == 1]), (percent, size)


def test_large_clusters_are_compared_in_blocks(documents, lower_words, monkeypatch):
    from gridcast.llm import similarity_join

    monkeypatch.setattr(similarity_join, "BLOCK_ROWS", 7)
    rows = _corpus(9)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents(rows), words=3, percent=90).collect()}
    assert got == _expected(rows, lower_words, 3, 90)


def test_a_group_holds_two_blocks_of_a_large_cluster(documents, monkeypatch):
    """However large a cluster is, no task gets more of it at once than one pair of blocks."""
    from gridcast.llm import similarity_join

    links_of = similarity_join._links_of

    def limited(words, percent):
        links = links_of(words, percent)

        def run(group):
            assert len(group) <= 100, len(group)
            return links(group)
        return run

    monkeypatch.setattr(similarity_join, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(similarity_join, "_links_of", limited)
    words = [f"w{k}" for k in range(200)]
    rows = [(i, " ".join(words[:i] + ["other"] + words[i + 1:])) for i in range(120)]
    got = similar_documents(documents(rows), words=3, percent=90).collect()
    assert len(got) == 120 and {r.component_id for r in got} == {0}


def test_empty_table_and_clashing_columns(spark, documents):
    assert similar_documents(documents([])).collect() == []
    docs = documents([(2, "a b c d e f"), (1, "a b c d e f"), (None, "a")]).selectExpr(
        "*", "1 AS component_id", "2 AS n_shingles", "3 AS id", "4 AS head")
    assert sorted(map(tuple, similar_documents(docs).collect())) == [(1, 2, 1), (2, 2, 1)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 500), (700, 600), (700, 600)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 1 for i in range(1, 201)} | {600: 600, 700: 600}


def test_words_do_not_cross_rows():
    import pyarrow as pa

    (_, _, data, offsets), = ta.chunks(pa.array(["ab", "c d", None, " e", "AB"]))
    prints, first = ta.words(data, offsets, ta.BLANK)
    assert first.tolist() == [0, 1, 3, 3, 4, 5]
    assert prints[0] == prints[4] and len(set(prints.tolist())) == 4
