import random
import re

from gridcast.llm import decontaminate
from gridcast.llm.decontaminate import find_benchmark_text


def _words(text):
    upper = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(upper))


def _expected(rows, items, window):
    patterns = {}
    for item, text in items:
        words = _words(text)
        size = min(window, len(words))
        for p in range(len(words) - size + 1 if words else 0):
            patterns.setdefault(tuple(words[p:p + size]), set()).add("" if item is None else str(item))
    out = {}
    for i, text in rows:
        words, hit, found = _words(text), set(), set()
        for size in {len(p) for p in patterns}:
            for p in range(len(words) - size + 1):
                if owners := patterns.get(tuple(words[p:p + size])):
                    hit |= set(range(p, p + size))
                    found |= owners
        out[i] = (len(words), sorted(hit), sorted(found))
    return out


def _found(docs, benchmark, window):
    return {r.doc_id: (r.n_words, list(r.hit_words), list(r["items"])) for r in find_benchmark_text(docs, benchmark, window=window).collect()}


def _tables(seed, shortest):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "é1", "the", "7", "x-y", "Of"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(k, text(rng.randrange(shortest, 30))) for k in range(12)] + [(3, text(20)), (None, text(15)), (90, None), (91, ""), (92, " ,;")]
    rows = []
    for i in range(70):
        parts = [text(rng.randrange(40)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            words = (rng.choice(items)[1] or "").split(" ")
            cut = rng.randrange(len(words))
            parts.insert(rng.randrange(3), " ".join(words[cut // 2:]).upper())
        rows.append((i, " ".join(parts)))
    return rows + [(200, None), (201, ""), (202, "?!"), (203, text(1500))], items


def test_hits_equal_comparing_every_window(spark, documents):
    for seed, shortest, window in ((1, 12, 10), (2, 1, 10), (3, 1, 3)):
        rows, items = _tables(seed, shortest)
        benchmark = spark.createDataFrame(items, "item_id long, text string")
        assert _found(documents(rows), benchmark, window) == _expected(rows, items, window)


def test_large_benchmarks_are_searched_in_parts(spark, documents, monkeypatch):
    monkeypatch.setattr(decontaminate, "PATTERN_BYTES", 400)
    rows, items = _tables(4, 5)
    assert _found(documents(rows), spark.createDataFrame(items, "item_id long, text string"), 10) == _expected(rows, items, 10)


def test_empty_tables_and_clashing_columns(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(documents([]), none).collect() == []
    docs = documents([(1, "a b"), (None, "a")]).selectExpr("*", "5 AS n_words", "6 AS items", "7 AS doc", "8 AS item")
    found = find_benchmark_text(docs, spark.createDataFrame([(1, "a")], "item_id long, text string"))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "doc", "item", "n_words", "hit_words", "items"]
    assert sorted((r.doc_id or 0, r.doc, r.n_words, r.hit_words, r["items"]) for r in found.collect()) == [(0, 7, 1, [0], ["1"]), (1, 7, 2, [0], ["1"])]
