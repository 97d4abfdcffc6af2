"""Reading ranking CSV folders and querying named DataFrames in SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarifstar.functions.text import fill_sentinel
from tarifstar.sources.storage import sql_over_views

# Made-up ranking rows for the test.
ROWS = [
    "2021;1º;Grandes;Banco;00000011;Banco Alfa;12,50;5;3;2;10;400;300;200;",
    '2021;2º;Demais;Banco;11;"Banco; Beta";;1;0;0;1; ;;1.234;',
]


def _write(folder, header, rows, name="part.csv"):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(";".join(header) + "\n" + "\n".join(rows) + "\n", encoding="utf-8")


def test_sql_over_views_and_sentinel(spark):
    a = spark.createDataFrame([("x", 1), (None, 2)], "k string, v int")
    out = sql_over_views(spark, "SELECT k, sum(v) AS s FROM facts GROUP BY k", facts=a)
    assert sorted(out.select(fill_sentinel("k").alias("k"), "s").collect()) == [("-1", 2), ("x", 1)]
    assert a.select(fill_sentinel(F.col("k"), "?")).collect()[1][0] == "?"
