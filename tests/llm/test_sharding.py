"""Shards of equal bytes against the best contiguous partition found by brute force."""

from __future__ import annotations

import itertools
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tarifstar.llm.sharding import running_totals, shard_by_bytes, shard_ends

SCHEMA = "doc_id bigint, text string, size string, shard string, high string"


@pytest.mark.parametrize("sizes", [[5, 1, 9, 2, 2, 8, 3, 7, 1, 4, 6, 2], [100, 1, 1, 1], [1] * 9, [3]])
def test_least_possible_largest_shard(spark, scratch, sizes):
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "k bigint, bytes bigint")
    totals = running_totals(rows, ["k"], scratch)
    assert [r.total for r in totals.orderBy("k").collect()] == list(itertools.accumulate(sizes))
    ends = shard_ends(totals, sum(sizes), max(sizes), 3)
    got = max(b - a for a, b in zip([0, *ends], ends))
    cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), 2)
    assert ends[-1] == sum(sizes) and got == min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a, b in cuts)


def test_rows_slots_and_groups(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(200), rnd.choice(["é" * rnd.randrange(300), "same text"]), "", "", "") for _ in range(600)]
    rows += [(None, None, None, None, None), (1, None, "", "", ""), (2, "", "", "", "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = shard_by_bytes(df, 4).collect()
    want = sorted((i if i is not None else -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.size, r.text_crc32) for r in got) == want
    for shard in range(4):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert len({(r.text_crc32, r.size) for r in got}) == len({(r.text_crc32, r.size, r.shard) for r in got})
    sums = [sum(r.size for r in got if r.shard == s) for s in range(4)]
    group = 10 * sum(t == "same text" for _, t, *_ in rows)
    assert max(sums) <= sum(sums) / 4 + max(group, 601)
    assert shard_by_bytes(df.where(F.lit(False)), 4).collect() == []
