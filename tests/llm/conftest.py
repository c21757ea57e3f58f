import re

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents from ``(doc_id, text)`` pairs, with the columns of a corpus table."""
    def make(rows, source="web"):
        rows = [(i, text, None, source, None if text is None else len(text)) for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return make


@pytest.fixture(scope="session")
def lower_words():
    """Words as the operators see them: A-Z lower-cased, split at blanks."""
    upper = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    return lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(upper))
