"""Encoding in pieces against the tokenizer's own result for whole texts."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarifstar.llm.bpe import encode, join_pieces, load_tokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = load_tokenizer(FILE)
PARTS = ["the", "ing", "'s", "'", "''''", "'re", "1234", "é", "é", "́", "İ", "ß", "漢字", "🙂", "!!", ".", "<|endoftext|>", "<|endof", "text|>", "\xa0", " ", "\n", "aaaa"]


def _whole(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.randoms(use_true_random=False), st.booleans())
def test_joined_pieces_equal_the_whole(rnd, unsplit):
    parts = [p for p in PARTS if not (unsplit and p.isspace())]
    text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 400)))
    cuts = sorted({0, len(text), *(rnd.randrange(len(text) + 1) for _ in range(4))})
    pieces = [text[a:b] for a, b in zip(cuts, cuts[1:])]
    tokens = []
    for p in pieces:
        e = TOKENIZER.encode(p, add_special_tokens=False)
        tokens.append((e.ids, [a for a, _ in e.offsets], [b for _, b in e.offsets]))
    assert join_pieces(pieces, tokens, TOKENIZER)[0] == _whole(text)


def test_whole_texts(spark):
    rnd = random.Random(8)
    texts = ["".join(rnd.choice(PARTS) for _ in range(n)) for n in (5, 50, 700, 3000, 5000)]
    texts += [None, "", "  ", "x" * 5000, texts[2], "ab'" * 1500, "." * 2049]
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)] + [(None, "no id", "a", "b"), (3, texts[3], "a", "b")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, row string").repartition(3)
    got = sorted(((r.doc_id if r.doc_id is not None else -1), r.ids, r.decoded) for r in encode(df, FILE, decode=True, piece_chars=1000).collect())
    want = sorted((-1 if i is None else i, _whole(t), TOKENIZER.decode(_whole(t), skip_special_tokens=False)) for i, t, _, _ in rows)
    assert got == want
    assert encode(df.limit(0), FILE).collect() == []


def test_a_tokenizer_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
