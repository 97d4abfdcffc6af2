"""Tables stored by institution: effects of arrivals against a full recount, and what is read."""

from __future__ import annotations

from collections import Counter

import pytest

from tarifstar.operators import cleaning
from tarifstar.plans import keyed_warehouse
from tarifstar.sources.storage import read_table


def plain_counts(complaints, tariffs) -> tuple[Counter, Counter, Counter]:
    rows = tariffs.select("CNPJ", "TIPOVALOR").where("CNPJ is not null").collect()
    fees = Counter(r.CNPJ for r in rows if (r.TIPOVALOR or "").upper().strip(" ") == "REAL")
    return Counter(r.CNPJ_IF for r in complaints.select("CNPJ_IF").collect()), Counter(r.CNPJ for r in rows), fees


def test_only_touched_buckets_are_read(spark, scratch, small_dir):
    raw, envelopes = (read_table(spark, small_dir, t) for t in ("complaint_ranking_raw", "tariff_envelopes"))
    keyed_warehouse.start(cleaning.trusted_complaints(raw), cleaning.trusted_tariffs(envelopes), scratch)
    stored = keyed_warehouse.read_stored(spark, scratch, "trusted_complaints", buckets=[3, 7])
    assert {f.rsplit("_bucket=")[1].split("/")[0] for f in stored.select("_metadata.file_path").distinct().toPandas()["file_path"]} <= {"3", "7"}
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
