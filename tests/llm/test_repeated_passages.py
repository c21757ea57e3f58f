import random

import numpy as np

from gridcast.llm import repeated_passages
from gridcast.llm.repeated_passages import refined, remove_repeated_passages


def _expected(rows, length):
    first = {}
    for i, text in rows:
        raw = (text or "").encode()
        for p in range(len(raw) - length + 1):
            s = raw[p:p + length]
            first[s] = min(i, first.get(s, i))
    out = {}
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - length + 1):
            if first[raw[p:p + length]] < i:
                gone[p:p + length] = b"\1" * length
        spans = [(p, next((q for q in range(p, len(raw)) if not gone[q]), len(raw)))
                 for p in range(len(raw)) if gone[p] and (p == 0 or not gone[p - 1])]
        out[i] = (len(raw), spans, bytes(b for b, g in zip(raw, gone) if not g))
    return out


def _found(docs, length):
    return {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept))
            for r in remove_repeated_passages(docs, length=length).collect()}


def test_removal_equals_comparing_all_strings(documents):
    rng = random.Random(3)
    letters = "ab é\n"
    pieces = ["".join(rng.choice(letters) for _ in range(n)) for n in (30, 49, 50, 51, 60, 120, 200, 400)]
    rows = [(i * 2, "".join(rng.choice(pieces) if rng.random() < 0.6 else "".join(rng.choices(letters, k=rng.randrange(80)))
                            for _ in range(rng.randrange(9)))) for i in range(80)]
    rng.shuffle(rows)
    rows += [(1001, None), (1003, ""), (1005, "a" * 49), (1007, "a" * 50), (1009, "a" * 300), (-4, "a" * 51), (1011, pieces[-1]), (1013, pieces[-1])]
    for length in (32, 50):
        assert _found(documents(rows), length) == _expected(rows, length)


def test_common_passage_in_many_documents(documents):
    """A passage that most documents hold is kept in the first one only."""
    rng = random.Random(4)
    common = " ".join(f"w{rng.randrange(99)}" for _ in range(60))
    rows = [(i, f"{rng.random()} {common} {rng.random()}") for i in range(400)]
    assert _found(documents(rows).repartition(7), 50) == _expected(rows, 50)


def test_strings_of_common_grams_equal_comparing_all_strings(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMMON", 3)
    rng = random.Random(5)
    pieces = ["".join(rng.choices("abcd é", k=n)) for n in (40, 60, 90)] + ["-" * 70, "ab" * 40]
    rows = [(i, "".join(rng.choice(pieces) + "".join(rng.choices("xyz", k=rng.randrange(40))) for _ in range(rng.randrange(5)))) for i in range(120)]
    rng.shuffle(rows)
    assert _found(documents(rows), 50) == _expected(rows, 50)


def test_line_with_different_text_after_it_fills_no_group(documents, monkeypatch):
    """Strings across the end of a common line differ, and need not all meet in one group."""
    repeats_of = repeated_passages._repeats

    def limited(length):
        repeats = repeats_of(length)

        def run(group):
            assert len(group) <= 800, len(group)
            return repeats(group)
        return run

    monkeypatch.setattr(repeated_passages, "COMMON", 100, raising=False)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 2_000)
    monkeypatch.setattr(repeated_passages, "_repeats", limited)
    rng = random.Random(6)
    line = "".join(rng.choices("abcdefgh ", k=80))
    rows = [(i, line + "".join(rng.choices("abcdefgh ", k=60))) for i in range(1500)]
    assert _found(documents(rows), 50) == _expected(rows, 50)


def test_empty_table_and_other_columns(documents):
    assert remove_repeated_passages(documents([])).collect() == []
    docs = documents([(1, "x" * 60), (2, "x" * 60), (None, "y")]).selectExpr("*", "1 AS id", "2 AS removed", "3 AS grams")
    assert _found(docs, 50) == {1: (60, [], b"x" * 60), 2: (60, [(0, 60)], b"")}


def test_refined_buckets_tell_strings_apart():
    data = np.frombuffer(bytes(np.random.default_rng(1).integers(0, 2, 3000)), np.uint8)
    start = np.arange(2950)
    bucket = refined(data, start, 50)
    text = data.tobytes()
    number = {}
    assert all(number.setdefault(text[p:p + 50], b) == b for p, b in zip(start, bucket)) and len(number) == len(set(bucket))
