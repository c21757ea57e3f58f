import random
from collections import Counter, defaultdict

from gridcast.llm.line_templates import drop_template_lines, line_templates


def _expected(rows, min_docs=10, leading=3, min_words=3, percent=70):
    shape = lambda line: ["<*>" if any(c in "0123456789" for c in w) else w for w in line.split()]
    lines = {(i, line) for i, text in rows for line in (text or "").split("\n") if len(line.split()) >= min_words}
    leaf = lambda w: (len(w), *w[:leading])
    counts = Counter((leaf(shape(line)), p, w) for _, line in lines for p, w in enumerate(shape(line)))
    docs, of = defaultdict(set), {}
    for i, line in lines:
        words = shape(line)
        fixed = [w if w != "<*>" and counts[leaf(words), p, w] >= min_docs else "<*>" for p, w in enumerate(words)]
        if 100 * sum(w != "<*>" for w in fixed) >= percent * len(fixed):
            of[line] = " ".join(fixed)
            docs[of[line]].add(i)
    gone = {line for line, t in of.items() if len(docs[t]) >= min_docs}
    return {t: len(d) for t, d in docs.items() if len(d) >= min_docs}, {
        i: None if text is None else "\n".join(line for line in text.split("\n") if line not in gone) for i, text in rows}


def _corpus():
    """Made-up pages: prose, a footer with a varying year and name, and a table that only one page has."""
    rng = random.Random(6)
    vocabulary = [f"word{c}" for c in "abcdefghijklmnopqrst"] + ["the"] * 5
    rows = []
    for i in range(150):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 12))) for _ in range(rng.randrange(4, 9))]
        if i % 3 == 0:
            lines.insert(rng.randrange(len(lines) + 1), f"Copyright by the owner {rng.choice(['Ann', 'Bob', 'Cy' + 'x' * i])} in {1990 + i} all rights reserved")
        if i % 9 == 0:
            lines += ["Share this page now"] * 2
        if i == 7:
            lines += [f"only in this table {k} here" for k in range(40)]
        rows.append((i, "\n".join(lines)))
    return rows


def test_templates_equal_plain_counting(documents):
    rows = _corpus()
    templates, texts = _expected(rows)
    found, _ = line_templates(documents(rows))
    assert {r.template: r.n_docs for r in found.collect()} == templates
    assert any("<*>" in t for t in templates) and "Share this page now" in templates
    got = drop_template_lines(documents(rows)).collect()
    assert {r.doc_id: r.text for r in got} == texts
    for r in got:
        text = dict(rows)[r.doc_id]
        assert r.n_lines == text.count("\n") + 1 and (r.n_dropped > 0) == (r.text != text)


def test_short_and_rare_lines_that_recur_unchanged(documents):
    """Made-up pages: two share a long passage, two are copies of each other, and many have a line of two words."""
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    own, passage, page = [prose(80) for _ in range(14)], prose(55), prose(60) + "\n" + prose(70)
    rows = [(i, f"{own[i]}\nRead on.\n---" + ("\n" + passage if i < 2 else "") + ("\nNot often." if i < 9 else "")) for i in range(14)]
    rows += [(20, page), (21, page), (22, page + " end")]
    got = {r.doc_id: r.text for r in drop_template_lines(documents(rows), repeated=True).collect()}
    assert got == {i: f"{own[i]}\n---" + ("\nNot often." if i < 9 else "") for i in range(14)} | {20: page, 21: page, 22: page + " end"}


def test_odd_rows(documents):
    own = [" ".join(f"{c}{'n' * i}" for c in "abcdefgh") for i in range(12)]
    rows = [(i, f"a b c d\n{text}") for i, text in enumerate(own)] + [(50, None), (51, ""), (52, "a b c d"), (53, "a  b c d\n\n"), (54, "long " * 60_000)]
    docs = documents(rows + [(None, "a b c d")]).selectExpr("*", "1 AS n_lines", "2 AS id", "3 AS line")
    got = drop_template_lines(docs)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "id", "line", "n_lines", "n_dropped"]
    texts = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()}
    assert texts[0] == (own[0], 2, 1) and texts[50] == (None, 0, 0) and texts[51] == ("", 1, 0) and texts[52] == ("", 1, 1)
    assert texts[53] == ("\n", 3, 1) and texts[54][2] == 0 and texts[None] == ("a b c d", 1, 0)
    assert drop_template_lines(documents([])).collect() == []


def test_copies_of_a_page_keep_its_text(documents):
    """Made-up pages: exact and near copies of one page, and pages that share only a footer of three lines."""
    rng = random.Random(11)
    prose = lambda n: "\n".join(" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12)) for _ in range(n))
    page, other = prose(8), prose(8)
    near = [other.replace(other.split()[k], "changed") for k in range(0, 90, 2)]
    footer = "Read more about us here\nContact the authors of this page\nAll rights are reserved by them"
    rows = [(i, page) for i in range(12)] + [(100 + i, text) for i, text in enumerate(near)]
    own = {200 + i: prose(6) for i in range(14)}
    got = {r.doc_id: r.text for r in drop_template_lines(documents(rows + [(i, f"{t}\n{footer}") for i, t in own.items()]), repeated=True).collect()}
    assert got == dict(rows) | own
