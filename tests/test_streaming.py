"""Streams give the batch result for any arrival order and batching, across a restart."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from tarifstar.streaming import landing


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _write_parts(table: pa.Table, folder: str, parts: int, seed: int, first: int = 0) -> list[str]:
    """Write the rows in a shuffled order as ``parts`` parquet files; returns their paths."""
    os.makedirs(folder, exist_ok=True)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    paths = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        path = os.path.join(folder, f"part-{first + i:04d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_fact_stream_keeps_running_and_pairs_late_tariffs(spark, tmp_path, small_dir):
    """Tariffs that arrive after their complaints, while the stream runs, give the whole fact."""
    from tarifstar.plans.stream_jobs import stream_fact_complaints
    from tarifstar.streaming.fact import MEMBER_FACT_SCHEMA, complaint_fact_stream

    complaints, replies, out = (str(tmp_path / n) for n in ["complaints", "replies", "out"])
    spark.read.parquet(f"{small_dir}/tariff_envelopes.parquet").limit(0).write.parquet(replies)
    spark.read.parquet(f"{small_dir}/complaint_ranking_raw.parquet").repartition(2).write.parquet(complaints)
    q = complaint_fact_stream(spark, complaints, replies, out, f"{out}/checkpoint", keep_running=True, max_files=1)
    try:
        q.processAllAvailable()
        assert landing.read_batches(spark, f"{out}/fact", MEMBER_FACT_SCHEMA).isEmpty()
        spark.read.parquet(f"{small_dir}/tariff_envelopes.parquet").repartition(2).write.mode("append").parquet(replies)
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    got, want = landing.read_batches(spark, f"{out}/fact", MEMBER_FACT_SCHEMA), stream_fact_complaints(spark, small_dir)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_replayed_batch_replaces_its_first_attempt_even_without_rows(spark, tmp_path):
    rows, out = spark.createDataFrame([(1,), (2,)], "n int"), str(tmp_path / "out")
    landing.write_batch(rows, out, 0)
    landing.write_batch(rows, out, 1)
    landing.write_batch(rows.where("n > 2"), out, 1)
    kept = spark.read.parquet(out)
    assert [tuple(r) for r in kept.orderBy("n").collect()] == [(1, 0), (2, 0)]
