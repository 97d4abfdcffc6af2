"""The fact over tables laid out by institution: its rows, its plan, and what an added batch reads."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import functions as F

from tarifstar.operators import cleaning, modeling
from tarifstar.plans.bucketed_fact import BucketedFact
from tarifstar.sources.storage import materialize, read_table

from .conftest import data_dir


@pytest.fixture()
def no_broadcast(spark):
    """Small tables would be broadcast, which hides how large ones are joined."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def sides(spark, folder, scratch):
    complaints = materialize(cleaning.trusted_complaints(read_table(spark, folder, "complaint_ranking_raw")), f"{scratch}/c")
    tariffs = materialize(cleaning.trusted_tariffs(read_table(spark, folder, "tariff_envelopes")), f"{scratch}/t")
    dims = modeling.build_dimensions(complaints, f"{scratch}/dims")
    fact = modeling.fact_complaint_index(complaints, tariffs, dims)
    return modeling.with_dimension_ids(complaints, dims), modeling.currency_tariffs(tariffs), fact


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize(("scale", "pairs_per_task"), [("sf0.001", 200), ("odd", 10**9)])
def test_parts_add_up_to_the_fact(spark, scratch, scale, pairs_per_task):
    complaints, fees, want = sides(spark, data_dir(scale), scratch)
    want = materialize(want, f"{scratch}/want")
    late_c = F.coalesce(F.col("ANO") % 2 == 0, F.lit(False))
    late_f = F.coalesce(F.dayofmonth("DATAVIGENCIA") > 15, F.lit(False))
    stored = BucketedFact(spark, f"parts_{uuid.uuid4().hex}", f"{scratch}/stored", 8, pairs_per_task=pairs_per_task)
    stored.start(complaints.where(~late_c), fees.where(~late_f))
    before = materialize(stored.fact(), f"{scratch}/before")
    added = stored.add("late", complaints.where(late_c), fees.where(late_f))
    assert same_rows(before.unionByName(added), want)
    # The same batch once more replaces itself.
    stored.add("late", complaints.where(late_c), fees.where(late_f))
    assert same_rows(stored.fact(), want)
    assert spark.read.parquet(f"{scratch}/stored/hot_keys").isEmpty() == (pairs_per_task == 10**9)


def test_stored_rows_are_not_exchanged_and_only_touched_buckets_are_read(spark, scratch, small_dir, no_broadcast):
    complaints, fees, _ = sides(spark, small_dir, scratch)
    stored = BucketedFact(spark, f"plan_{uuid.uuid4().hex}", f"{scratch}/stored", 16)
    stored.start(complaints, fees)
    bucketed = [stored._side(side)[0] for side in ("complaints", "fees")]
    joined = plan(stored._pairs((bucketed[0], bucketed[0].limit(0)), (bucketed[1], bucketed[1].limit(0))))
    assert "SortMergeJoin" in joined or "ShuffledHashJoin" in joined
    assert "Bucketed: true" in joined and "Exchange" not in joined

    key = complaints.join(fees, F.col("CNPJ_IF") == F.col("CNPJ")).first().CNPJ_IF
    added = stored.add("one", complaints.where(F.col("CNPJ_IF") == key), fees.limit(0))
    assert set(re.findall(r"SelectedBucketsCount: (\d+) out of 16", plan(added))) == {"1"}
