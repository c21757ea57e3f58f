import hashlib
import random
import re

from gridcast.llm.periodic_runs import periodic_runs, run_digest


def _runs(words, least=12):
    """Start, length and period of every run, by comparing each word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            if place + period - start >= max(least, 2 * period):
                found.setdefault((start, place + period - start), period)
            place += place == start
    return sorted((start, length, period) for (start, length), period in found.items())


def _collapsed(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def _texts():
    """Made-up word sequences with runs in runs, without any square of three, and with few different words."""
    rng = random.Random(9)
    thue = "a"
    for _ in range(9):
        thue += thue.translate(str.maketrans("ab", "ba"))
    inner = " ".join((["x", "y"] * 8 + ["z"]) * 5)
    rows = [" ".join(thue), " ".join(thue[:40] * 3), inner, "the " * 500, "A a " * 10, " ".join("ab" * 5), " ".join("ab" * 6), "漢 字\n" * 20 + "end"]
    for _ in range(250):
        words = rng.choices("abc"[:rng.randrange(1, 4)] + "d" * rng.randrange(2), k=rng.randrange(120))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choices("abcdefgh", k=rng.randrange(1, 9)) * rng.randrange(2, 9)
        rows.append(rng.choice((" ", "\n", " \t")).join(words))
    return list(enumerate(rows))


def test_runs_equal_plain_comparison(documents, lower_words):
    rows = _texts()
    got = {r.doc_id: r for r in periodic_runs(documents(rows)).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = _runs(words)
        assert [tuple(r) for r in got[i].runs] == runs and got[i].n_words == len(words)
        assert got[i].collapsed == _collapsed(words, runs)
    assert sum(len(r.runs) for r in got.values()) > 300


def test_shorter_runs(documents):
    rows = _texts()[:60]
    for least in (2, 5):
        got = {r.doc_id: [tuple(run) for run in r.runs] for r in periodic_runs(documents(rows), min_words=least).collect()}
        assert got == {i: _runs(text.split(), least) for i, text in rows}


def test_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "one"), (None, "b " * 12), (5, "b " * 12), (5, "b " * 12), (6, "long " * 200_000), (7, "y" * 300_000 + " z" * 30)]
    docs = documents(rows).selectExpr("*", "1 AS runs", "2 AS doc", "3 AS found")
    got = periodic_runs(docs)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "doc", "found", "n_words", "runs", "collapsed"]
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in got.collect()))
    assert found == [(0, 12, [(0, 12, 1)], "b"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 1, [], "one"), (5, 12, [(0, 12, 1)], "b"),
                     (5, 12, [(0, 12, 1)], "b"), (6, 200_000, [(0, 200_000, 1)], "long"), (7, 31, [(1, 30, 1)], "y" * 300_000 + " z")]
    assert periodic_runs(documents([])).collect() == []


def test_digest(documents):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in run_digest(documents([(1, "a b " * 10 + "c " + "d e " * 10), (2, "p q r"), (3, None)])).collect()}
    assert got == {1: (2, 0, 20, 2, 10_000, sha("0,20,2\n21,20,2\n"), sha("a b c d e")), 2: (0, None, None, None, None, sha(""), sha("p q r")),
                   3: (0, None, None, None, None, sha(""), sha(""))}
