"""Summaries of quarters, the corrected ranking and the members of replies against plain recounts."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tarifstar.operators import cleaning, recovery
from tarifstar.operators.ranking import with_quarter
from tarifstar.plans import institution_jobs, period_summaries
from tarifstar.sources.reply_members import DECLARED_MEMBERS, member_inventory
from tarifstar.sources.storage import read_table

from .conftest import data_dir
from .oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_valid_names_equal_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(institution_jobs.complaints_with_valid_names(spark, folder), duck(folder), institution_jobs.COMPLAINTS_WITH_VALID_NAMES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_of_active_institutions(spark, scale, scratch):
    complaints = cleaning.trusted_complaints(read_table(spark, data_dir(scale), "complaint_ranking_raw"))
    keys = defaultdict(set)
    for r in with_quarter(complaints).select("ANO", "quarter", "CNPJ_IF").distinct().collect():
        keys[r.ANO * 4 + r.quarter].add(r.CNPJ_IF)
    period_summaries.add_summaries(complaints.where("ANO < 2020"), scratch)
    period_summaries.add_summaries(complaints.where("ANO >= 2020"), scratch)
    found = period_summaries.active_institutions_by_quarter(spark, scratch).collect()
    assert {r.ANO * 4 + r.quarter for r in found} == set(keys)
    for r in found:
        p = r.ANO * 4 + r.quarter
        for estimate, chosen in ((r.last_four_quarters, range(p - 3, p + 1)), (r.since_start, [q for q in keys if q <= p])):
            exact = len(set().union(*(keys.get(q, set()) for q in chosen)))
            assert abs(estimate - exact) <= 0.05 * exact
    period_summaries.add_summaries(complaints, scratch)
    assert sorted(period_summaries.active_institutions_by_quarter(spark, scratch).collect()) == sorted(found)
    odd_quarters = set().union(*(k for q, k in keys.items() if (q - 1) % 4 + 1 in (1, 3)))
    assert abs(period_summaries.active_institutions(spark, scratch, F.col("quarter").isin(1, 3)) - len(odd_quarters)) <= 0.05 * len(odd_quarters)


def test_consolidated_ranking_moves_each_raw_row_once(spark, small_dir):
    """The steps that follow the removal of repeated rows read what it stored, not the raw tables again."""
    ranking = institution_jobs.consolidated_ranking(spark, small_dir)
    assert not [f for f in ranking.inputFiles() if small_dir in f]


def test_roots_of_rows_with_odd_keys_and_names(spark):
    rows = [("1", "A"), ("1", "A"), (None, " a "), ("x", "A"), (None, None), ("x", ""), ("", "B"), ("2", None), ("3", "C"), ("4", "C"), (None, "C")]
    raw = spark.createDataFrame(rows, "CNPJ_IF string, INSTITUIO_FINANCEIRA string")
    one, two = "00000001", "00000002"
    want = [("1", "A", one), ("1", "A", one), (None, " a ", one), ("x", "A", one), ("2", None, two), ("3", "C", "00000003"), ("4", "C", "00000004")]
    assert Counter(map(tuple, recovery.with_roots(raw).collect())) == Counter(want)
    assert recovery.with_roots(raw.limit(0)).isEmpty()


def test_members_of_replies(spark):
    bodies = [
        '{"value": [{"ValorMaximo": 50.0, "x\\u00e9": null}, {"ValorMaximo": 50}, [1e2]], "cnpj": "1", "cnpj": 2}',
        ' {"value": [], "a/b": {"c": [true, {"d": {}}]}, "@odata.context": "c"}\n',
        "[1]", '{"a": 1} x', '{"a": NaN}', "{'a': 1}", '{"a": 1', "", None, '{"n": ' + "9" * 5000 + ', "\\ud800": 1}', "[" * 100_000, "{}",
    ]
    found = {(r.member, r.type): (r.n_values, r.n_docs, r.declared) for r in member_inventory(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()}
    assert found == {
        ("value", "array"): (2, 2, True), ("value/[]", "object"): (2, 1, True), ("value/[]", "array"): (1, 1, True),
        ("value/[]/ValorMaximo", "decimal"): (1, 1, True), ("value/[]/ValorMaximo", "integer"): (1, 1, True),
        ("value/[]/xé", "null"): (1, 1, False), ("value/[]/[]", "decimal"): (1, 1, False), ("cnpj", "integer"): (1, 1, True),
        ("@odata.context", "string"): (1, 1, True), ("a/b", "object"): (1, 1, False), ("a/b/c", "array"): (1, 1, False),
        ("a/b/c/[]", "boolean"): (1, 1, False), ("a/b/c/[]", "object"): (1, 1, False), ("a/b/c/[]/d", "object"): (1, 1, False),
        ("n", "integer"): (1, 1, False), ("?", "integer"): (1, 1, False),
    }


def test_declared_members_are_those_landed(spark, small_dir):
    docs = read_table(spark, small_dir, "tariff_json_docs")
    found = member_inventory(docs).collect()
    assert {r.member for r in found if r.declared} == set(DECLARED_MEMBERS)
    parsed = 0
    for r in docs.collect():
        try:
            parsed += "cnpj" in json.loads(r.body)
        except ValueError:
            pass
    assert sum(r.n_docs for r in found if r.member == "cnpj") == parsed
