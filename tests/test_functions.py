"""Column functions: lenient numbers, header rule, dates, stamps, addresses, field splitting."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tarifstar.functions.numbers import decimal_comma_value, is_truncating, lenient_integer
from tarifstar.functions.text import HeaderError, canonical_unit_text, header_rule, normalize_header, normalize_headers
from tarifstar.functions.times import file_name_fetch_time, strict_date, utc_compact_stamp, utc_date
from tarifstar.schema import RAW_COMPLAINT_COLUMNS, STANDARD_HEADER

LENIENT_CASES = [
    (" 12 ", 12), ("007", 7), ("+5", 5), ("1.9", 1), ("-1.9", -1), ("1.234", 1), (".5", 0), (".", 0),
    ("2019.0", 2019), ("\t7\n", 7), ("", None), (" ", None), ("abc", None), ("1,5", None), ("1e3", None),
    ("1.234.567", None), ("n/d", None), ("-", None), ("+", None), ("12345678901234567890", None), (None, None),
]


def test_lenient_integer_examples(spark):
    df = spark.createDataFrame([(s,) for s, _ in LENIENT_CASES], "s string")
    got = [r[0] for r in df.select(lenient_integer("s", 64)).collect()]
    assert got == [v for _, v in LENIENT_CASES]


def test_lenient_integer_32_bit_range(spark):
    df = spark.createDataFrame([("2147483647",), ("2147483648",), ("3000000000",), ("-2147483648",)], "s string")
    assert [r[0] for r in df.select(lenient_integer("s", 32)).collect()] == [2147483647, None, None, -2147483648]


def test_blank_texts_cost_no_more_than_numbers(spark):
    n = F.col("id").cast("string")

    def seconds(text) -> float:
        rows = spark.range(0, 1_000_000, 1, 1).select(lenient_integer(text).alias("n"))
        taken = []
        for _ in range(3):
            start = time.perf_counter()
            rows.agg(F.sum("n")).collect()
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(F.translate(n, "0123456789", " " * 10)) < 4 * seconds(F.translate(n, "0123456789", "1234567891"))


def test_truncating_flags_only_valid_dotted_numbers(spark):
    df = spark.createDataFrame([("1.9",), ("12",), ("1.2.3",), ("12.0",)], "s string")
    assert [r[0] for r in df.select(is_truncating("s")).collect()] == [True, False, False, True]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=" 0123456789+-.,e\t", max_size=8), min_size=1, max_size=40))
def test_lenient_integer_matches_legacy_cast(spark, texts):
    """The lenient rule equals Spark's non-ANSI cast to bigint on number-like text."""
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    ours = [r[0] for r in df.select(lenient_integer("s")).collect()]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        legacy = [r[0] for r in df.select(F.col("s").cast("bigint")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    for t, a, b in zip(texts, ours, legacy):
        assert a == b, (t, a, b)


def test_decimal_comma_index(spark):
    df = spark.createDataFrame([(" 12,50 ",), ("12.50",), (" ",), ("7,0",), (None,)], "s string")
    assert [r[0] for r in df.select(decimal_comma_value("s")).collect()] == [12.5, None, None, 7.0, None]


def test_header_rule_on_standard_header():
    assert normalize_headers(STANDARD_HEADER) == RAW_COMPLAINT_COLUMNS
    assert normalize_header("Índice") == "NDICE"
    assert normalize_header("_c14") == "C14"
    assert normalize_header("a   b") == "A__B"
    assert normalize_header("Nome ") == "NOME_"


def test_header_rule_rejects_empty_and_colliding_names():
    with pytest.raises(HeaderError):
        normalize_headers(["Ano", "ÍÍ"])
    with pytest.raises(HeaderError):
        normalize_headers(["Ano", "ano"])


def test_header_rule_column_matches_python(spark):
    names = STANDARD_HEADER[:-1] + ["﻿Ano", "Institui��o", "Nome ", "a   b", "x\r", "a.b-c"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(header_rule(F.col("n"))).collect()]
    assert got == [normalize_header(n) for n in names]


def test_strict_date(spark):
    df = spark.createDataFrame([("2021-02-30",), ("2021-02-03",), ("22/05/2019",), ("2021-2-3",), (None,), ("n/a",)], "s string")
    got = [r[0] for r in df.select(strict_date("s")).collect()]
    assert got == [None, dt.date(2021, 2, 3), None, None, None, None]


def test_stamps_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("00000011__20220804_162008.json",)], "f string")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = df.select(
            utc_compact_stamp(file_name_fetch_time("f")).alias("s"),
            utc_date(file_name_fetch_time("f")).alias("d"),
            F.unix_seconds(file_name_fetch_time("f")).alias("u"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.s == "20220804_162008"
    assert row.d == dt.date(2022, 8, 4)
    assert row.u == int(dt.datetime(2022, 8, 4, 16, 20, 8, tzinfo=dt.timezone.utc).timestamp())


def test_canonical_unit_text():
    assert canonical_unit_text("Por Operação") == "por operacao"
    assert canonical_unit_text("  POR   OPERACAO ") == "por operacao"
    assert canonical_unit_text(None) is None
