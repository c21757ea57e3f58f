import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from gridcast.llm.fill_in_middle import BLOCK, UnitIndex, fill_in_middle, original_text, rearranged_documents

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(i, text):
    """Units, form, sizes of prefix and middle, and output, found by splitting the text."""
    text = text or ""
    units = UNITS.findall(text)
    one, other, chosen, order = (int(sha(f"42:{'' if i is None else i}")[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return len(units), "plain", None, None, text
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    rng = random.Random(5)
    parts = ["word", "schön", "漢字", "🙂", " ", "\n", "\t ", " ", "<", "P>", "S"]
    rows = [(i, "".join(rng.choices(parts, k=rng.choice((0, 1, 5, 60, 900))))) for i in range(300)]
    return rows + [(300, None), (301, " \n"), (302, "a <P> b"), (303, "long text " * 300_000), (304, "x" * 200_000), (305, "漢" * 5_000), (None, "no id here"),
                   (7, "an id that comes twice"), (7, "an id that comes twice")]


def test_cuts_equal_plain_splitting(documents):
    rows = _texts()
    docs = documents(rows).selectExpr("*", "1 AS form", "2 AS doc", "3 AS cut")
    got = fill_in_middle(docs).withColumn("back", original_text(F.col("output"), F.col("form")))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "doc", "cut", "n_units", "form", "prefix_chars", "middle_chars", "output", "back"]
    found = sorted((r.doc_id or -1, r.text or "", r.n_units, r.form, r.prefix_chars or 0, r.middle_chars or 0, r.output, r.back) for r in got.collect())
    want = [(i, text, *_expected(i, text)) for i, text in rows]
    assert found == sorted((i or -1, text or "", n, form, a or 0, b or 0, out, text or "") for i, text, n, form, a, b, out in want)
    assert {r[3] for r in want} == {"plain", "psm", "spm"}
    assert fill_in_middle(documents([])).collect() == []


def test_index_finds_every_unit():
    text = "ab  ç漢\n" * (3 * BLOCK) + "x" * (5 * BLOCK) + " \n"
    index = UnitIndex(np.frombuffer(text.encode(), np.uint8))
    ends = np.cumsum([0] + [len(u) for u in UNITS.findall(text)])
    assert (index.n_units, index.n_points) == (len(ends) - 1, len(text))
    assert all(index.points_before(u) == ends[u] for u in [*range(0, len(ends), 97), *range(len(ends) - 5, len(ends))])


def test_report_over_a_table(spark, sf0001):
    rows = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = rearranged_documents(spark, sf0001).collect()
    assert {r.doc_id for r in got} == set(rows) and len(got) == len(rows)
    for r in got:
        *sizes, output = _expected(r.doc_id, rows[r.doc_id])
        assert tuple(r)[1:] == (*sizes, sha(output), sha(rows[r.doc_id] or ""))
