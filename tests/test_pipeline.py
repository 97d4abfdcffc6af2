"""Merges, staging, the relational copy, fetching, approximations and plan shape."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tarifstar.operators import cleaning, history, latest, modeling, ranking, tariffs
from tarifstar.plans.tariff_jobs import fetch_and_land
from tarifstar.schema import ENVELOPE_SCHEMA, RAW_COMPLAINT_COLUMNS
from tarifstar.sources import  staging
from tarifstar.sources.storage import read_table

from .conftest import data_dir


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# --- merges ------------------------------------------------------------------------------


def _ranking_rows(spark, rows, source):
    """Made-up raw ranking rows of (key, year, quarter, total), from one file."""
    named = [dict(zip(["CNPJ_IF", "ANO", "TRIMESTRE", "QUANTIDADE_TOTAL_DE_RECLAMAES"], r)) | {"_source": source} for r in rows]
    schema = ", ".join(f"`{c}` string" for c in [*RAW_COMPLAINT_COLUMNS, "_source"])
    return spark.createDataFrame([tuple(r.get(c) for c in [*RAW_COMPLAINT_COLUMNS, "_source"]) for r in named], schema)


# --- staging -----------------------------------------------------------------------------


def test_json_staging_round_trips_every_value(spark, tmp_path):
    # Made-up replies with nulls, an empty list, accents and awkward fees.
    items = [("0101", "Tarifa ção", None, "2021-02-30", 99999.99, " real ", None), (None, None, None, None, None, None, None)]
    rows = [
        ("ctx", "00000011", items, dt.datetime(2022, 8, 4, 16, 20, 8, 123456)),
        (None, " 11", None, dt.datetime(2022, 8, 4, 16, 20, 9)),
        ("ctx", "22", [], dt.datetime(2022, 8, 4, 16, 20, 10, 1)),
        ("ctx", "33", [("0102", "x", "u", "2020-01-01", 0.1 + 0.2, "Real", "p")], dt.datetime(2022, 8, 4, 16, 20, 11)),
    ]
    env = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    path = str(tmp_path / "stage")
    back = staging.stage_json(env, path)
    assert _multiset(back) == _multiset(env)
    staging.stage_json(env, path)
    assert _multiset(staging.read_staged_json(spark, path)) == _multiset(env)


def test_append_by_ingest_date_replaces_only_its_date(spark, tmp_path):
    env = read_table(spark, data_dir("sf0.001"), "tariff_envelopes")
    target = str(tmp_path / "history")
    at1, at2 = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 2, 12, tzinfo=dt.timezone.utc)
    staging.append_by_ingest_date(env, target, at1)
    staging.append_by_ingest_date(env, target, at2)
    staging.append_by_ingest_date(env, target, at1)
    hist = staging.read_history(spark, target)
    n = env.count()
    assert hist.count() == 2 * n
    assert {r[0]: r[1] for r in hist.groupBy("DATE").count().collect()} == {dt.date(2025, 1, 1): n, dt.date(2025, 1, 2): n}
    assert sorted(d for d in os.listdir(target) if d.startswith("DATE=")) == ["DATE=2025-01-01", "DATE=2025-01-02"]


# --- relational copy -----------------------------------------------------------------------


# --- fetching --------------------------------------------------------------------------------


def test_fetch_retries_then_lands_one_reply_per_key(spark, tmp_path):
    raw = read_table(spark, data_dir("sf0.001"), "complaint_ranking_raw")

    class Flaky:
        """Made-up service: answers each key after one server error."""

        def __init__(self):
            self.seen = set()

        def __call__(self, url, timeout):
            if url not in self.seen:
                self.seen.add(url)
                return 503, "busy"
            key = url.split("@CNPJ='", 1)[1].split("'&", 1)[0]
            return 200, '{"@odata.context": "ctx", "value": [{"CodigoServico": "0101", "ValorMaximo": 5, "TipoValor": "Real", "Servico": "' + key + '"}]}'

    landed = fetch_and_land(raw, str(tmp_path / "stage"), transport=Flaky(), partitions=4)
    keys = latest.fetch_keys(raw)
    assert landed.count() == keys.count()
    assert landed.where(F.size("value") != 1).count() == 0
    assert {r.cnpj for r in landed.collect()} == {r.CNPJ_IF for r in keys.collect()}
    assert landed.select(F.col("value")[0]["valor_maximo"]).distinct().collect()[0][0] == 5.0


def test_fetch_takes_all_pages_and_reports_refusals(spark, tmp_path):
    # Made-up service: 250 tariffs for key 11, one refusal before key 22 is answered, none at all for key 33.
    class Paged:
        def __init__(self):
            self.busy = True

        def __call__(self, url, timeout):
            key = url.split("@CNPJ='", 1)[1].split("'&", 1)[0]
            if key == "33":
                return 404, "unknown"
            if key == "22" and self.busy:
                self.busy = False
                return 429, ""
            skip = int(url.partition("&$skip=")[2] or 0)
            codes = range(skip, min(skip + 100, 250 if key == "11" else 1))
            return 200, '{"value": [' + ", ".join(f'{{"CodigoServico": "{c:04d}"}}' for c in codes) + "]}"

    raw = spark.createDataFrame([("11",), ("22",), ("33",)], "CNPJ_IF string")
    failed = str(tmp_path / "failed")
    landed = fetch_and_land(raw, str(tmp_path / "stage"), transport=Paged(), partitions=1, failed_path=failed, backoff=0)
    found = {r.cnpj: [i.codigo_servico for i in r.value] for r in landed.collect()}
    assert found == {"11": [f"{c:04d}" for c in range(250)], "22": ["0000"]}
    assert [(r.cnpj, r.status) for r in spark.read.parquet(failed).collect()] == [("33", 404)]
    with pytest.raises(Exception, match="404"):
        fetch_and_land(raw, str(tmp_path / "again"), transport=Paged(), partitions=1, backoff=0).count()


# --- approximations -----------------------------------------------------------------------


def test_approx_distinct_keys_within_five_percent(spark):
    complaints = cleaning.trusted_complaints(read_table(spark, data_dir("sf0.01"), "complaint_ranking_raw"))
    approx = {(r.ANO, r.quarter): (r.n_rows, r.approx_keys) for r in ranking.approx_distinct_keys(complaints).collect()}
    exact = ranking.with_quarter(complaints).groupBy("ANO", "quarter").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("CNPJ_IF").alias("k"))
    for r in exact.collect():
        n_rows, est = approx[(r.ANO, r.quarter)]
        assert n_rows == r.n
        assert abs(est - r.k) <= 0.05 * r.k


def test_approx_fee_quantiles_within_allowed_error(spark):
    latest_rows = latest.trusted_tariffs_latest(read_table(spark, data_dir("sf0.01"), "tariff_envelopes"))
    got = {r.CODIGOSERVICO: r for r in tariffs.approx_fee_quantiles(latest_rows).collect()}
    fees = {}
    for r in tariffs.priced_in_currency(latest_rows).select("CODIGOSERVICO", "VALORMAXIMO").collect():
        fees.setdefault(r[0], []).append(r[1])

    def exact(sorted_fees, p):
        p = min(max(p, 0.0), 1.0)
        k = max(1, math.ceil(p * len(sorted_fees)))
        return sorted_fees[k - 1]

    for code, values in fees.items():
        values.sort()
        row = got[code]
        assert row.n_fees == len(values)
        for level, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert est in values
            assert exact(values, level - 0.01) <= est <= exact(values, level + 0.01)


# --- plan shape ----------------------------------------------------------------------------


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_stays_in_the_jvm_without_cartesian_products(spark, tmp_path):
    root = data_dir("sf0.001")
    complaints = cleaning.trusted_complaints(read_table(spark, root, "complaint_ranking_raw"))
    dims = modeling.build_dimensions(complaints, str(tmp_path))
    fact = modeling.fact_complaint_index(complaints, cleaning.trusted_tariffs(read_table(spark, root, "tariff_envelopes")), dims)
    plan = _plan(fact)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_dashboard_scan_reads_only_needed_columns(spark):
    raw = read_table(spark, data_dir("sf0.001"), "complaint_ranking_raw")
    top = ranking.top_institutions_by_index(cleaning.trusted_complaints(raw))
    plan = _plan(top)
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0] if "ReadSchema: " in plan else ""
    assert "C14" not in read_schema and "QUANTIDADE_DE_CLIENTES_CCS" not in read_schema
    assert "WindowGroupLimit" in plan


def test_fee_change_summary_matches_brute_force(spark):
    env = read_table(spark, data_dir("sf0.01"), "tariff_envelopes")
    changes = tariffs.fee_changes(env)
    got = {(r.codigo_servico, r.year, r.quarter): r for r in tariffs.fee_change_summary(changes).collect()}
    groups = {}
    for r in changes.collect():
        if r.old_fee is None or r.new_fee is None or r.old_fee == r.new_fee:
            continue
        at = r.fetched_at.replace(tzinfo=dt.timezone.utc) if r.fetched_at.tzinfo is None else r.fetched_at
        key = (r.codigo_servico, at.year, (at.month - 1) // 3 + 1)
        groups.setdefault(key, []).append((r.cnpj, r.new_fee - r.old_fee))
    assert groups and set(got) == set(groups)
    for key, rows in groups.items():
        deltas = sorted(d for _, d in rows)
        row = got[key]
        assert row.n_keys == len({c for c, _ in rows})
        assert row.n_raised == sum(d > 0 for d in deltas) and row.n_lowered == sum(d < 0 for d in deltas)
        lo = deltas[max(0, math.ceil(0.49 * len(deltas)) - 1)]
        hi = deltas[min(len(deltas) - 1, max(0, math.ceil(0.51 * len(deltas)) - 1))]
        assert any(abs(row.median_change - d) < 1e-9 for d in deltas)
        assert lo - 1e-9 <= row.median_change <= hi + 1e-9


def test_price_history_moves_tariffs_once_for_days_and_once_for_periods(spark):
    envelopes = spark.createDataFrame([], ENVELOPE_SCHEMA)
    plan = history.price_history(envelopes)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "PERIODICIDADE" in line]
    assert len(moved) == 2, plan
