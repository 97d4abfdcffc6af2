"""Near-duplicate groups against all pairs compared directly."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from tarifstar.llm.near_duplicates import near_duplicates, parity_mask, shingle_set, signature

SCHEMA = "doc_id bigint, text string, id string, band string, label string"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs):
    sets = {}
    for doc_id, text in docs:
        words = _words(text)
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    label = {d: d for d in sets}
    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {d: low if v == high else v for d, v in label.items()}
    return {d: (len(sets[d]), label[d], label[d] == d) for d in sets}


def _edited(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"new{rnd.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("direct_members", [1000, 2])
def test_matches_all_pairs(spark, direct_members):
    rnd = random.Random(11)
    base = [[f"w{rnd.randrange(500)}" for _ in range(n)] for n in (300, 120, 120, 30)]
    docs = [_edited(rnd, rnd.choice(base), rnd.randrange(9)) for _ in range(150)]
    docs += [docs[0].upper(), docs[1].replace(" ", "\n\t"), "", None, " \t ", "two words", "Two Words", "two  words x", "ÄB c", "äb c", "a b"]
    docs = list(enumerate(docs, 1))
    rnd.shuffle(docs)
    df = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in docs], SCHEMA).repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, direct_members=direct_members).collect()}
    assert got == _expected(docs)


@pytest.mark.parametrize("direct_members", [1000, 2])
def test_links_that_the_least_document_misses(spark, direct_members):
    # A chain of copies, each a little further from the first: only neighbours are linked.
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(200)]
    docs = []
    for i in range(40):
        docs.append((i, " ".join(words)))
        words[(5 * i) % 200] = f"x{i}"
        words[(5 * i + 90) % 200] = f"y{i}"
    order = [i for i, _ in docs]
    rnd.shuffle(order)
    docs = [(order[i], t) for i, t in docs]
    df = spark.createDataFrame([(i, t, "", "", "") for i, t in docs], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, direct_members=direct_members).collect()}
    assert got == _expected(docs)
    assert len({c for _, c, _ in got.values()}) == 1


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "one two three four five six seven"
    df = spark.createDataFrame([(2, text, "", "", ""), (2, text, "", "", ""), (None, text, "", "", ""), (3, text, "", "", "")], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df).collect())
    assert got == [(0, 3, None, True), (2, 3, 2, True), (2, 3, 2, True), (3, 3, 2, False)]
    assert near_duplicates(df.limit(0)).collect() == []


def test_many_repeats_and_many_pages_of_one_template(spark):
    # Compared pair by pair, either group would take millions of comparisons of full sets.
    template = [f"t{i}" for i in range(70)]
    docs = [(i, " ".join(template + [f"p{i}x{j}" for j in range(30)])) for i in range(3000)]
    near = [f"w{i}" for i in range(100)]
    docs += [(5000, " ".join(near))] * 3000 + [(5001, " ".join([*near[:-1], "other"]))] * 3000
    df = spark.createDataFrame([(i, t, "", "", "") for i, t in docs], SCHEMA).repartition(8)
    got = {(r.doc_id, r.component_id) for r in near_duplicates(df).collect()}
    assert got == {(i, i) for i in range(3000)} | {(5000, 5000), (5001, 5000)}


def test_signature_estimates_similarity_and_mask_bounds_difference():
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    a, b = shingle_set(" ".join(words)), shingle_set(_edited(rnd, words, 12))
    shared = len(set(a.tolist()) & set(b.tolist()))
    similarity = shared / (len(a) + len(b) - shared)
    assert abs((signature(a, 2000) == signature(b, 2000)).mean() - similarity) < 0.05
    differing = sum(int(x).bit_count() for x in (parity_mask(a) ^ parity_mask(b)).view("uint64"))
    assert differing <= len(a) + len(b) - 2 * shared
