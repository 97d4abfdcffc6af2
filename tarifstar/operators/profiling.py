"""Data-quality profiles of the raw ranking and the tariff replies.

Every profile is a single aggregation pass (or two, where a per-item
distinct comes first), so they stay cheap next to the warehouse build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifstar.functions.numbers import is_lenient_integer, is_truncating, lenient_integer
from tarifstar.functions.text import is_currency_fee
from tarifstar.operators.cleaning import complaint_rejects
from tarifstar.schema import COUNT_COLUMNS, RAW_COMPLAINT_COLUMNS


def rejected_key_counts(raw: DataFrame) -> DataFrame:
    """Raw rows the trusted layer drops, counted per exact key text (null is a group)."""
    return complaint_rejects(raw).groupBy("CNPJ_IF").agg(F.count(F.lit(1)).alias("n_rows"))


def cast_failures(raw: DataFrame) -> DataFrame:
    """Per year and count column: null, unparseable and silently truncated values.

    One pass computes 3 sums per column; the 8 result rows are then
    unpivoted from that single row.
    """
    cols = [("ANO", 32)] + [(c, 64) for c in COUNT_COLUMNS]

    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, (c, bits) in enumerate(cols):
        aggs += [
            flag(F.col(c).isNull()).alias(f"null_{i}"),
            flag(F.col(c).isNotNull() & ~is_lenient_integer(c, bits)).alias(f"bad_{i}"),
            flag(is_truncating(c, bits)).alias(f"trunc_{i}"),
        ]
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', null_{i}, bad_{i}, trunc_{i}" for i, (c, _) in enumerate(cols))
    long = wide.select("n_rows", F.expr(f"stack({len(cols)}, {stack}) as (column_name, n_null, n_bad, n_truncated)"))
    return long.select("column_name", "n_rows", "n_null", "n_bad", "n_truncated")


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows occurring at least twice, with their number of copies."""
    return raw.groupBy(*RAW_COMPLAINT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def key_variants(complaints: DataFrame) -> DataFrame:
    """Numeric key values written in several ways, with the texts and their row count."""
    per_text = complaints.groupBy(lenient_integer("CNPJ_IF").alias("key_value"), "CNPJ_IF").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_text.groupBy("key_value").agg(
        F.sort_array(F.collect_list("CNPJ_IF")).alias("variants"), F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("_texts")
    )
    return grouped.where(F.col("_texts") >= 2).select("key_value", "variants", "n_rows")


def unmatched_institutions(complaints: DataFrame, tariffs: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Trusted keys without a currency tariff of the same text, and whether any reply exists."""
    keys = complaints.groupBy("CNPJ_IF").agg(F.count(F.lit(1)).alias("n_rows"))
    priced = tariffs.where(is_currency_fee("TIPOVALOR")).select(F.col("CNPJ").alias("CNPJ_IF")).distinct()
    fetched = envelopes.select(F.col("cnpj").alias("CNPJ_IF")).distinct().withColumn("has_envelope", F.lit(True))
    out = keys.join(priced, "CNPJ_IF", "left_anti").join(fetched, "CNPJ_IF", "left")
    return out.select("CNPJ_IF", "n_rows", F.coalesce("has_envelope", F.lit(False)).alias("has_envelope"))


def orphan_tariff_keys(envelopes: DataFrame, complaints: DataFrame) -> DataFrame:
    """Reply keys matching no trusted complaint key text, with envelope and item counts."""
    per_key = envelopes.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("n_envelopes"), F.sum(F.coalesce(F.size("value"), F.lit(0)).cast("bigint")).alias("n_items")
    )
    known = complaints.select(F.col("CNPJ_IF").alias("cnpj")).distinct()
    return per_key.join(known, "cnpj", "left_anti")
