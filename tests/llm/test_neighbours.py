"""Nearest neighbours against all distances."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tarifstar.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, dims int, vector string, row string"


def _expected(rows, k):
    rows = [(i, v) for i, v in rows if any(v)]  # zero vectors take no part
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(np.float64)
    out = {}
    for i, q in zip(ids, x):
        if i % 7 == 0:
            d = np.sqrt([sum(c * c for c in row) for row in (x - q).tolist()])
            order = [j for j in np.lexsort((ids, d)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), float(d[j])) for j in order]
    return out


def _found(df, **options):
    got = {}
    for r in sorted(nearest_neighbours(df, F.col("vec_id") % 7 == 0, **options).collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return got


def _same(got, want):
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([d for _, d in got[q]], [d for _, d in want[q]], rtol=1e-13, atol=0)


def test_matches_all_distances(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=6) * rng.choice([0.01, 1, 50])).round(2).tolist()) for i in range(700)]
    rows += [(1000 + i, [1.0, 2.0, 3.0, 0.0, 0.0, 0.5]) for i in range(300)]  # one very common vector
    df = spark.createDataFrame([(i, v, 0, "", "") for i, v in rows], SCHEMA).repartition(4)
    _same(_found(df, k=5, queries_per_block=40, candidates_per_block=150), _expected(rows, 5))
    _same(_found(df), _expected(rows, 10))


def test_unusable_vectors_few_rows_and_repeats(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(7, [1.0, 0.0]), (7, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 3.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]), (8, [nan, 1.0]), (9, [inf, 1.0]), (None, [1.0, 1.0]), (10, [1.0, 1.0, 1.0]), (14, [0.0, 0.0])]
    df = spark.createDataFrame([(i, v, 0, "", "") for i, v in rows], SCHEMA)
    assert _found(df) == {7: [(1, 1.0), (2, 3.0)]}
    assert _found(df.limit(0)) == {}
