import os
import random
import sys

import pytest

from gridcast.llm import token_counts
from gridcast.llm.token_counts import PrefixCounter, count_tokens, tokens_within

TEXTS = ["", " ", "Hello world", "it's  they'll 'round\n\n  x  ", "héllo ñandú 中文字 ١٢٣ ½", "a<|endoftext|>b <|endoftext|>", "  x \x1c\x85y",
         "!!'s ''ll", "\U0001f600 ok̀", "new letters ՘࢏ and ꟎ here", "word " * 3000, "x" * 5000, "\t\r\n \x00"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_counts_equal_the_library(path, library, monkeypatch):
    rng = random.Random(1)
    letters = "ab cE's\n\t .!?1234é中<|endoftext|> "
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(2000)]
    monkeypatch.setattr(token_counts, "MEMORY", 500)
    counter = PrefixCounter(path)
    for start in range(0, len(texts), 100):
        part = texts[start:start + 100]
        assert [t[-1] if t else 0 for _, t in counter.counts(part)] == [library(t) for t in part]


def test_every_stored_prefix_is_exact(path, library):
    text = "It's a test,  they'll see: 12345 naïve words!\n\n  Done"
    (ends, tokens), = PrefixCounter(path).counts([text])
    for end, n in zip(ends, tokens):
        assert library(text[:end]) == n or text[:end].isspace() or text[end - 1].isspace()
    for budget in range(0, tokens[-1] + 2):
        cut = tokens_within(ends, tokens, budget)
        assert library(text[:cut]) <= budget


def test_long_pieces_are_cut_inside(path, library):
    """Text without blanks is a single piece; what fits the budget is still found."""
    rng = random.Random(2)
    texts = ["x" * 5000, "".join(rng.choices("的一是不了人我在有他这中大来上国", k=1200)), "".join(rng.choices("กขคงจฉชซญดตถทนบปผ", k=1400)),
             " " + "".join(rng.choices("qzxjké", k=2000)), "=-" * 3000, "7" * 4000]
    for text, (ends, tokens) in zip(texts, PrefixCounter(path).counts(texts)):
        assert ends == sorted(set(ends)) and ends[-1] == len(text) and tokens[-1] == library(text)
        assert all(library(text[:end]) == n for end, n in list(zip(ends, tokens))[::37])
        cut = tokens_within(ends, tokens, 100)
        assert cut > 0 and 97 <= library(text[:cut]) <= 100


def test_known_pieces_take_no_calls_of_their_own(path):
    """Tables are put together from arrays, so a text of ten times the pieces takes as many calls."""
    counter = PrefixCounter(path)
    calls = []
    for text in ("word " * 500, "word " * 5000):
        counter.counts([text])
        seen = []
        sys.setprofile(lambda frame, event, arg: seen.append(event))
        try:
            counter.counts([text])
        finally:
            sys.setprofile(None)
        calls.append(len(seen))
    assert calls[0] == calls[1]


def test_table_of_documents(documents, path, library):
    rows = [*enumerate(TEXTS), (90, None), (None, "a")]
    docs = documents(rows).selectExpr("*", "'x' AS n_tokens", "1 AS doc")
    got = count_tokens(docs, path, budget=3)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "doc", "n_tokens", "fitting_chars", "prefix_ends", "prefix_tokens"]
    for r in got.collect():
        assert r.n_tokens == library(r.text or "") and (not r.text or r.prefix_ends[-1] == len(r.text))
    assert count_tokens(documents([]), path).collect() == []


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
