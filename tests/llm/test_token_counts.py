"""Token counts against the tokenizers library, for whole texts and all prefixes."""

from __future__ import annotations

import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from tarifstar.llm.jobs import token_counts
from tarifstar.llm.token_counts import _AGREED, PrefixCounts, count_tokens, prefix_within, tokens_of_prefix
from tarifstar.sources.storage import read_table

TEXTS = [
    "", " ", "  ", "Hello world", "it's we're they'll I've 'r 'v 'l x''re", "a  b   c\n\n\nd \n e\t\tf  ",
    "fünf Äpfel, naïve café  x", "汉字かな 한국어 🙂🙂 é", "1234567 12.5%  ==========", "x<|endoftext|>y",
    "the  <|endoftext|>", "<|endoftext|><|endoftext|> '<|endoftext|>'re", "\x1c\x85 a", "the" * 50 + " " * 40 + "end", "՘\U00010940 ꟎1",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    parts = ["the", " ", "  ", "\n", "'", "'re", "ing", "Ä", "é", "1", "99", ".", "!!", "<|endoftext|>", "<|", "🙂", "\t", "tion", "x", " ", "'l", "l"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(n)]


def test_every_prefix(path, library):
    known = PrefixCounts(path)
    for text in TEXTS + random_texts(400):
        assert known.of_prefixes(text).tolist() == [library(text[:i]) for i in range(len(text) + 1)], repr(text)


def test_characters_split_as_the_library_does(path):
    known = PrefixCounts(path)
    for code in range(sys.maxunicode + 1):
        if _AGREED.fullmatch(chr(code)):
            text = f"a{chr(code)}1{chr(code)}.{chr(code)}{chr(code)} {chr(code)}"
            assert known._split(text) == [text[a:b] for _, (a, b) in known._library_split(text)], hex(code)


def test_table_of_texts(spark, path, library):
    texts = TEXTS + random_texts(300) + ["word " * 3000, "x" * 3000, "\n \n" * 900 + "end", None]
    rows = [(None if i == 1 else i % 300, t, "other") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    for budget in (0, 7, 1024):
        result = count_tokens(docs, path, budget, prefixes=True)
        found = result.select("doc_id", "n_tokens", "fitting_chars", prefix_within(budget), tokens_of_prefix(3)).collect()
        want = []
        for doc_id, text, _ in rows:
            text = text or ""
            counts = [library(text[:i]) for i in range(len(text) + 1)] if len(text) < 200 else PrefixCounts(path).of_prefixes(text).tolist()
            assert counts[-1] == library(text)
            fitting = max(i for i, n in enumerate(counts) if n <= budget)
            want.append((doc_id, counts[-1], fitting, fitting, counts[3] if len(text) >= 3 else None))
        assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert count_tokens(docs.limit(0), path, 5).count() == 0


def test_documents(spark, mid_dir, library):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, mid_dir, "documents").collect()}
    found = token_counts(spark, mid_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), library(text), r.n_tokens > 1024)
        assert library(text[: r.fitting_chars]) <= 1024 and (r.over_limit or r.fitting_chars == len(text))


def test_texts_in_parts(path, library, monkeypatch):
    monkeypatch.setattr("tarifstar.llm.token_counts._PART_CHARS", 5)
    known = PrefixCounts(path)
    for text in TEXTS + random_texts(200):
        assert sum(len(p) for part in known.parts(text) for p in part) == len(text)
        assert known.of_prefixes(text)[-1] == library(text)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounts(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
