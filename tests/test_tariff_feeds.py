"""Silences found in any order of arrival, even slices of a text key, and fetches of due keys only."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from tarifstar.plans import stream_jobs, tariff_jobs
from tarifstar.schema import ENVELOPE_SCHEMA
from tarifstar.streaming import silence

from .conftest import data_dir
from .oracle import assert_same, duck

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silences_equal_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(stream_jobs.silent_tariff_keys(spark, folder), duck(folder), stream_jobs.SILENT_TARIFF_KEYS_SQL)


def test_late_replies_correct_silences_after_restarts(spark, scratch):
    rng = random.Random(1)
    days = [0, 29, 30, 59, 60, 90, 91, 120.5, 150, 200]
    rows = [("", str(k), [] if rng.random() < 0.7 else None, START + timedelta(days=rng.choice(days))) for k in range(12) for _ in range(5)]
    rows.append(("", "12", [], START + timedelta(days=200)))
    table = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    table.write.parquet(f"{scratch}/whole/tariff_envelopes.parquet")
    rng.shuffle(rows)
    for i in range(0, len(rows), 10):  # each part arrives after the stream has stopped
        spark.createDataFrame(rows[i : i + 10], ENVELOPE_SCHEMA).coalesce(2).write.mode("append").parquet(f"{scratch}/arriving")
        silence.silence_stream(spark, f"{scratch}/arriving", f"{scratch}/state", f"{scratch}/checkpoint", max_files=1).awaitTermination()
    found = silence.read_silences(spark, f"{scratch}/state")
    assert_same(found, duck(f"{scratch}/whole"), stream_jobs.SILENT_TARIFF_KEYS_SQL.replace("FROM tariff_envelopes", f"FROM '{scratch}/whole/tariff_envelopes.parquet/*.parquet'"))


class MadeUpService:
    """Answers with one tariff; some keys never get a good reply, and all requests are noted in a file."""

    def __init__(self, log: str, broken: set[str]):
        self.log, self.broken = log, broken

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        key = url.split("@CNPJ='")[1].split("'")[0]
        with open(self.log, "a") as out:
            out.write(key + "\n")
        return (404, "{}") if key in self.broken else (200, json.dumps({"value": [{"CodigoServico": "1"}]}))


def test_only_due_keys_are_fetched_also_after_a_stop(spark, tmp_path, monkeypatch):
    raw = spark.createDataFrame([(str(k),) for k in range(40)] * 2, "CNPJ_IF string")
    at = START + timedelta(days=400)
    # Replies are 365 days old (not due), older, or errors.
    rows = [("", str(k), [] if k % 4 else None, at - timedelta(days=365, seconds=k % 2)) for k in range(20)]
    envelopes, log = spark.createDataFrame(rows, ENVELOPE_SCHEMA), tmp_path / "log"
    due = {str(k) for k in range(40) if k >= 20 or k % 4 == 0 or k % 2}
    service = MadeUpService(str(log), {"25", "31"})

    def fetch():
        return tariff_jobs.refetch_due(raw, envelopes, str(tmp_path / "raw"), at, transport=service, backoff=0.0)

    commits = []

    def commit_some(rows, path):
        if len(commits) == 3:
            raise InterruptedError
        commits.append(commit(rows, path))

    commit = tariff_jobs.commit
    with monkeypatch.context() as stopped:
        stopped.setattr(tariff_jobs, "commit", commit_some)
        with pytest.raises(InterruptedError):
            fetch()
    stored = {r.cnpj for r in tariff_jobs.read_refetched(spark, str(tmp_path / "raw")).collect()}
    assert stored and stored < due
    log.write_text("")
    found = {r.CNPJ_IF: r.value for r in fetch().collect()}
    assert set(Counter(log.read_text().split())) == set(found) == due - stored
    assert {k for k, v in found.items() if v is None} == {"25", "31"} - stored
    assert {r.cnpj for r in spark.read.parquet(str(tmp_path / "raw" / "failed")).collect()} == {"25", "31"}


class Neighbours:
    """Answers with the address that was asked for before, in the same task."""

    last = None

    def __call__(self, url, timeout):
        last, self.last = self.last, url
        return 200, json.dumps({"value": [], "last": last})
