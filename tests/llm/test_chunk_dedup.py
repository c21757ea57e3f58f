import re
from hashlib import sha256

from gridcast.llm import chunk_dedup
from gridcast.llm.chunk_dedup import equal_texts


def _expected(rows):
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    groups = {}
    for i, t in rows:
        groups.setdefault(bare[i], []).append((-len(t or ""), i))
    return {i: (min(groups[b])[1], len(groups[b]), min(groups[b])[1] == i, sha256(b.encode()).hexdigest()) for i, b in bare.items()}


def _found(docs):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in equal_texts(docs).collect()}


def test_groups_equal_comparing_texts(documents):
    long = "".join(f"word{i} abc " for i in range(9000))
    rows = [(5, "a b"), (3, "ab"), (4, "a\tb\n"), (9, "a b "), (2, "a\u00a0b"), (7, None), (8, ""), (6, " \n"), (20, long), (21, long.replace(" ", "\n")),
            (22, long + "x"), (23, "x" + long), (24, long.replace("word77 ", "word78 ")), (25, "z" * 30_000), (26, "z" * 30_001), (27, "z " * 30_000), (-1, "É"), (0, "é")]
    assert _found(documents(rows)) == _expected(rows)


def test_shared_identifiers_are_noticed(documents, monkeypatch):
    """With identifiers that clash under the first seed, the next one is taken."""
    true = chunk_dedup.identifiers
    monkeypatch.setattr(chunk_dedup, "identifiers", lambda chunks, seed: true(chunks, seed) if seed else chunk_dedup.F.transform(chunks, lambda c: chunk_dedup.F.length(c)))
    rows = [(1, "ab"), (2, "cd"), (3, "a b")]
    assert _found(documents(rows)) == _expected(rows)


def test_many_copies_odd_ids_and_empty_table(documents):
    rows = [(i, "same text") for i in range(3000)] + [(9000, "other")]
    assert _found(documents(rows)) == _expected(rows)
    assert equal_texts(documents([])).collect() == []
    docs = documents([(None, "a"), (4, "a"), (4, "a"), (None, "b")]).selectExpr("*", "1 AS id", "2 AS recipe", "3 AS kept")
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in equal_texts(docs).collect()) == [(0, 0, 1, True), (0, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True)]
