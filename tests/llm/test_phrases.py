"""Phrases against counts of all of them in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tarifstar.llm import phrases
from tarifstar.llm.phrases import build_index, collocations, grow

SCHEMA = "doc_id bigint, text string, lang string, n string, words string"


def recount(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    found: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        counts = found.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            counts.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        n = sum(c for p, c in counts.items() if len(p) == 1)
        frequent = {p: c for p, c in counts.items() if len(p) > 1 and c >= min_count}
        within = {(p[i:j], c) for p, c in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in frequent.items():
            if any((p, c) in within for c in [a]):
                continue
            score, _, left, right = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        scored.sort()
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(scored[:top])]
    return sorted(out)


def made_up_rows(n: int) -> list[tuple]:
    rng = random.Random(2)
    words = ["The", "cat", "SAT", "on", "é", "É", "mat", "a\x0bb", "x\x1fy"] + [f"w{i}" for i in range(30)]
    breaks = [" ", " ", " ", "  ", "\t", ". ", "\n", ","]
    rows = []
    for i in range(n):
        text = "".join(rng.choice(words[: rng.choice([5, 39])]) + rng.choice(breaks) for _ in range(rng.randint(0, 60)))
        text += rng.choice(["", "new york city", "of the united states of", "of the united nations"])
        rows.append((i, rng.choice([text, text, text, None, ""]), rng.choice(["en", "en", "de", None]), "x", "y"))
    return rows


@pytest.mark.parametrize("shard_bytes", [16_000_000, 500])
def test_equals_plain_counts(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(phrases, "_BYTES_AT_A_TIME", 300)
    rows = made_up_rows(500)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for min_count, top in ((10, 50), (2, 3000)):
        found = sorted(map(tuple, collocations(docs, min_count, top).collect()))
        assert found == recount(rows, min_count, top)


def test_intervals_of_both_orders():
    rng = np.random.default_rng(1)
    symbols = np.concatenate([[0], rng.integers(0, 4, 400), [0]]).astype(np.int32)
    before, after = build_index(symbols)
    sizes = np.bincount(symbols, minlength=4)
    starts = (np.cumsum(sizes) - sizes)[1:]
    text = symbols.tolist()
    phrases_, following, preceding, sizes = [[w] for w in (1, 2, 3)], starts, starts, sizes[1:]
    for to_the_right in (True, False, True, False):
        if to_the_right:
            phrase, word, sizes, preceding, following = grow(after, preceding, following, sizes)
            phrases_ = [[*phrases_[p], w] for p, w in zip(phrase, word)]
        else:
            phrase, word, sizes, following, preceding = grow(before, following, preceding, sizes)
            phrases_ = [[w, *phrases_[p]] for p, w in zip(phrase, word)]
        length = len(phrases_[0])
        want = Counter(tuple(text[i : i + length]) for i in range(len(text) - length + 1) if 0 not in text[i : i + length])
        assert {tuple(map(int, p)): n for p, n in zip(phrases_, sizes)} == want


def test_counts_of_shards_stay_small_and_add_up():
    rng = np.random.default_rng(3)
    batches, want = [], Counter()
    for shard in range(3):
        words = np.minimum(rng.zipf(1.3, (40_000, 2)), 20_000) + (5 << 33)  # numbers as Spark gives them out
        pairs, counts = np.unique(words, axis=0, return_counts=True)
        batches.append(phrases._in_parts(shard, pairs, counts, 4))
        assert batches[-1].num_rows == 4
        assert sum(len(x) for c in ("ids", "counts") for x in batches[-1].column(c).to_pylist()) < 5 * len(pairs)
        want.update({tuple(p): n for p, n in zip(pairs.tolist(), counts.tolist())})
    found = {}
    for part in range(4):
        packed = pa.Table.from_batches(batches).filter(pa.compute.field("part") == part)
        sums = phrases._frequent_phrases(packed, 5).to_pylist()
        found |= {tuple(row["ids"]): row["n"] for row in sums}
        of_shards = phrases._frequent_pairs(packed, 5).to_pylist()
        assert sorted((s["first"], s["second"], s["n"]) for row in of_shards for s in row["sums"]) == sorted((*row["ids"], row["n"]) for row in sums)
    assert found == {p: n for p, n in want.items() if n >= 5}


def test_empty_table_and_large_products(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(1, "a b", "en", "", "")], SCHEMA)
    assert collocations(docs, 1).first().score == 2000
