"""Removal of repeated passages against a direct search for earlier copies."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import zstandard

from tarifstar.llm.repeated_text import _compared, _open_strings, longest_previous_factors, remove_repeated_text

SCHEMA = "doc_id bigint, text string, anchor string, start string"


def _expected(docs, size):
    """(n_bytes, n_removed, n_spans, kept) by a dictionary of every string seen so far."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - size + 1):
            s = data[i : i + size]
            if s in seen:
                gone[i : i + size] = [True] * size
            seen.add(s)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def _made_up_docs(rnd):
    words = ["alfa", "beta", "gämma", "delta", "öl", "x", "zeta ", "\n", "\0"]

    def prose(n):
        return " ".join(rnd.choice(words) for _ in range(n))

    shared = [prose(60) for _ in range(4)]
    docs = [(i, prose(rnd.randrange(50)) + rnd.choice(shared)[rnd.randrange(80) :] + prose(rnd.randrange(40)) + rnd.choice(shared)) for i in range(60)]
    docs += [(60 + i, t) for i, t in enumerate(["a" * 700, "a" * 350, "ab" * 300, None, "", "short", docs[0][1], docs[3][1] * 3])]
    return docs


@pytest.mark.parametrize("per_group", [4096, 3])
def test_matches_direct_search(spark, per_group):
    docs = _made_up_docs(random.Random(5))
    df = spark.createDataFrame([(i, t, "a", "s") for i, t in docs], SCHEMA).repartition(7)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_text(df, segments_per_group=per_group).collect()}
    assert got == _expected(docs, 100)
    assert sum(r[1] for r in got.values()) > 3000


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = " ".join(f"word{i}" for i in range(40))
    df = spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (None, text, "", ""), (2, None, None, None)], SCHEMA)
    got = sorted((r.doc_id or 9, r.n_removed, len(r.kept)) for r in remove_repeated_text(df).collect())
    assert got == [(1, 0, len(text)), (1, 0, len(text)), (2, 0, 0), (9, len(text), 0)]
    assert remove_repeated_text(df.limit(0)).collect() == []


def test_a_passage_of_many_documents_is_not_held_at_once():
    texts = [b"s" * 100 + b"%04d" % i for i in range(1000)]
    wanted = [[{"anchor": 1, "start": 0, "n": 5, "many": True}]] * len(texts)
    packed = [zstandard.ZstdCompressor().compress(t) for t in texts]
    docs = pa.record_batch({"doc": pa.array(range(1000)), "text_key": pa.array([0] * 1000), "packed": packed, "wanted": wanted})
    strings = pa.Table.from_batches(_open_strings(100)([docs]))
    assert strings["bytes"].null_count == len(strings) == 5000
    # 1112 different strings; each meets itself at most once for each of the four short batches.
    assert strings["stop"].null_count < 1500
    in_order = strings.sort_by([(c, "ascending") for c in ("anchor", "part", "doc", "text_key", "start")])
    found = pa.Table.from_batches(_compared(100)(in_order.to_batches(max_chunksize=300))).to_pylist()
    first: dict[bytes, tuple[int, int]] = {}
    repeats = [(i, k, k + 100) for i, t in enumerate(texts) for k in range(5) if first.setdefault(t[k : k + 100], (i, k)) != (i, k)]
    assert sorted((f["doc"], f["start"], f["stop"]) for f in found) == repeats


def test_longest_previous_factors():
    text = "abaababaabaab"
    order = sorted(range(len(text)), key=lambda i: text[i:])

    def common(a, b):
        return next((k for k, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), min(len(text) - a, len(text) - b))

    lcp = [0] + [common(a, b) for a, b in zip(order, order[1:])]
    got = dict(zip(order, longest_previous_factors(order, lcp)))
    assert got == {i: max((common(i, j) for j in range(i)), default=0) for i in range(len(text))}
