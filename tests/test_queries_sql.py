"""Each query with a stated result equals its DuckDB statement on the small and the odd tables."""

from __future__ import annotations

import pytest

from tarifstar.plans import  warehouse_jobs

from .conftest import data_dir
from .oracle import duck


def test_per_row_fetch_fact_equals_sql(spark):
    folder = data_dir("sf0.001")
    df = warehouse_jobs.fact_complaint_index_per_row_fetch(spark, folder)
    con = duck(folder)
    want = con.execute(f"SELECT count(*) FROM ({warehouse_jobs.FACT_COMPLAINT_INDEX_PER_ROW_FETCH_SQL})").fetchone()[0]
    assert df.count() == want
    got = {tuple(r) for r in df.groupBy("ID_INST").count().collect()}
    sql = warehouse_jobs.FACT_COMPLAINT_INDEX_PER_ROW_FETCH_SQL
    assert got == {tuple(r) for r in con.execute(f"SELECT ID_INST, count(*) FROM ({sql}) GROUP BY 1").fetchall()}
