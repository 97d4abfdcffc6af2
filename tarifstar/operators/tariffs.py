"""Tariff analytics over reply items and each key's latest reply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifstar.functions.text import canonical_unit, fee_type, is_currency_fee
from tarifstar.functions.times import strict_date, utc_date
from tarifstar.operators.cleaning import tariff_items


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def service_code_catalog(envelopes: DataFrame) -> DataFrame:
    """Per service code: description spellings, keys offering it, items and currency items."""
    items = tariff_items(envelopes, "cnpj")
    return items.groupBy("codigo_servico").agg(
        F.sort_array(F.collect_set("servico")).alias("descriptions"),
        F.count_distinct("cnpj").alias("n_keys"),
        F.count(F.lit(1)).alias("n_items"),
        _count_if(is_currency_fee("tipo_valor")).alias("n_real"),
    )


def date_rejects(envelopes: DataFrame) -> DataFrame:
    """Items whose effective date text is present but not a real yyyy-MM-dd date."""
    items = tariff_items(envelopes, "cnpj", "fetched_at")
    bad = F.col("data_vigencia").isNotNull() & strict_date("data_vigencia").isNull()
    return items.where(bad).select("cnpj", "fetched_at", "codigo_servico", "data_vigencia")


def empty_reply_keys(envelopes: DataFrame) -> DataFrame:
    """Keys with an empty reply and no reply holding items."""
    n = F.size("value")
    per_key = envelopes.groupBy("cnpj").agg(
        _count_if(F.col("value").isNotNull() & (n == 0)).alias("n_empty"),
        _count_if(F.col("value").isNull()).alias("n_errors"),
        _count_if(F.col("value").isNotNull() & (n > 0)).alias("_full"),
    )
    return per_key.where((F.col("n_empty") > 0) & (F.col("_full") == 0)).select("cnpj", "n_empty", "n_errors")


def unit_spelling_groups(envelopes: DataFrame) -> DataFrame:
    """Charging-unit spellings grouped by canonical form.

    Items are first counted per spelling (few distinct values), and only
    those spellings go through the vectorised Python normalisation.
    """
    items = tariff_items(envelopes).where(F.col("unidade").isNotNull())
    per_spelling = items.groupBy("unidade").agg(F.count(F.lit(1)).alias("_n"))
    canon = per_spelling.withColumn("canonical", canonical_unit("unidade"))
    return canon.groupBy("canonical").agg(
        F.sort_array(F.collect_list("unidade")).alias("spellings"), F.sum("_n").alias("n_items")
    )


def priced_in_currency(tariffs: DataFrame) -> DataFrame:
    return tariffs.where(is_currency_fee("TIPOVALOR") & F.col("VALORMAXIMO").isNotNull())


def max_fee_by_service(tariffs: DataFrame) -> DataFrame:
    """Per service code over currency fees: keys, least, greatest, mean and zero fees."""
    return priced_in_currency(tariffs).groupBy("CODIGOSERVICO").agg(
        F.count_distinct("CNPJ").alias("n_keys"),
        F.min("VALORMAXIMO").alias("min_fee"),
        F.max("VALORMAXIMO").alias("max_fee"),
        F.avg(F.col("VALORMAXIMO").cast("double")).alias("avg_fee"),
        _count_if(F.col("VALORMAXIMO") == 0).alias("n_zero"),
    )


def institution_fee_profile(tariffs: DataFrame) -> DataFrame:
    """Per key over its currency-typed tariffs: services, free, unpriced, greatest and mean fee."""
    return tariffs.where(is_currency_fee("TIPOVALOR")).groupBy("CNPJ").agg(
        F.count(F.lit(1)).alias("n_services"),
        _count_if(F.col("VALORMAXIMO") == 0).alias("n_free"),
        _count_if(F.col("VALORMAXIMO").isNull()).alias("n_unpriced"),
        F.max("VALORMAXIMO").alias("max_fee"),
        F.avg(F.col("VALORMAXIMO").cast("double")).alias("avg_fee"),
    )


def fee_levels(tariffs: DataFrame) -> DataFrame:
    """Per key: number of priced currency tariffs and their mean fee."""
    return priced_in_currency(tariffs).groupBy("CNPJ").agg(
        F.count(F.lit(1)).alias("n_services"), F.avg(F.col("VALORMAXIMO").cast("double")).alias("avg_fee")
    )


def effective_years(tariffs: DataFrame) -> DataFrame:
    """Tariffs per effective year (null year for missing or unparseable dates)."""
    return tariffs.groupBy(F.year("DATAVIGENCIA").alias("year")).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("CNPJ").alias("n_keys"),
        _count_if(is_currency_fee("TIPOVALOR")).alias("n_real"),
    )


def fee_type_shares(tariffs: DataFrame) -> DataFrame:
    """Share of tariffs per normalised fee type, with the spellings behind each."""
    grouped = tariffs.groupBy(fee_type("TIPOVALOR").alias("fee_type")).agg(
        F.count(F.lit(1)).alias("n_items"), F.sort_array(F.collect_set("TIPOVALOR")).alias("spellings")
    )
    # The grouped table has one row per fee type: a global window over it is cheap.
    total = F.sum("n_items").over(Window.partitionBy())
    return grouped.select("fee_type", "spellings", "n_items", (F.col("n_items") / total).alias("share"))


def approx_fee_quantiles(tariffs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per service code: exact count and approximate p50, p90 and p99 of currency fees.

    ``percentile_approx`` keeps a bounded sketch per group (relative error
    1/accuracy in rank) and merges sketches map-side.
    """
    q = F.percentile_approx("VALORMAXIMO", [0.5, 0.9, 0.99], accuracy)
    return (
        priced_in_currency(tariffs)
        .groupBy("CODIGOSERVICO")
        .agg(F.count(F.lit(1)).alias("n_fees"), q.alias("_q"))
        .select(
            "CODIGOSERVICO",
            "n_fees",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def duplicate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Keys fetched at least twice: errors, distinct contents (item multisets), first and last fetch."""
    content = F.when(F.col("value").isNotNull(), F.array_sort("value"))
    per_key = envelopes.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("n_envelopes"),
        _count_if(F.col("value").isNull()).alias("n_errors"),
        F.count_distinct(content).alias("n_contents"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_key.where(F.col("n_envelopes") >= 2)


def previous_fetch(envelopes: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Each successful reply's preceding successful reply of the same key.

    Returns (cnpj, fetched_at, previous_fetched_at).  To keep a key fetched
    very often out of a single task, replies are first ordered within
    (key, day) buckets; the first reply of a bucket takes the last reply of
    the key's preceding non-empty bucket, found by a second window over one
    row per (key, day).
    """
    ok = envelopes.where(F.col("value").isNotNull()).select("cnpj", "fetched_at").distinct()
    ok = ok.withColumn("_day", F.floor(F.unix_micros("fetched_at") / F.lit(bucket_seconds * 1_000_000)))
    in_day = Window.partitionBy("cnpj", "_day").orderBy("fetched_at")
    ok = ok.withColumn("_prev", F.lag("fetched_at").over(in_day))
    days = ok.groupBy("cnpj", "_day").agg(F.max("fetched_at").alias("_last"))
    by_day = Window.partitionBy("cnpj").orderBy("_day")
    days = days.select("cnpj", "_day", F.lag("_last").over(by_day).alias("_prev_day_last"))
    out = ok.join(days, ["cnpj", "_day"])
    return out.select("cnpj", "fetched_at", F.coalesce("_prev", "_prev_day_last").alias("previous_fetched_at"))


def fee_changes(envelopes: DataFrame) -> DataFrame:
    """Services whose fee or effective date changed between successive fetches of a key.

    Null equals null; codes that appear or disappear are not changes.
    """
    pairs = previous_fetch(envelopes).where(F.col("previous_fetched_at").isNotNull())
    items = tariff_items(envelopes.where(F.col("value").isNotNull()), "cnpj", "fetched_at").select(
        "cnpj", "fetched_at", "codigo_servico", "valor_maximo", "data_vigencia"
    )
    cur = items.join(pairs, ["cnpj", "fetched_at"])
    prev = items.select(
        "cnpj",
        F.col("fetched_at").alias("previous_fetched_at"),
        "codigo_servico",
        F.col("valor_maximo").alias("old_fee"),
        F.col("data_vigencia").alias("old_date"),
    )
    joined = cur.join(prev, ["cnpj", "previous_fetched_at", "codigo_servico"])
    changed = ~F.col("valor_maximo").eqNullSafe(F.col("old_fee")) | ~F.col("data_vigencia").eqNullSafe(F.col("old_date"))
    return joined.where(changed).select(
        "cnpj",
        "codigo_servico",
        "previous_fetched_at",
        "fetched_at",
        "old_fee",
        F.col("valor_maximo").alias("new_fee"),
        "old_date",
        F.col("data_vigencia").alias("new_date"),
    )


def fee_change_summary(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per service code and quarter of the newer fetch (UTC): fee rises, falls and their median.

    Over fee changes whose old and new fees are both present and differ:
    n_keys counts distinct keys, n_raised and n_lowered the changes up and
    down, and median_change approximates the median of new minus old fee
    (``percentile_approx``, merged map-side, so a busy service needs no
    single-task sort).
    """
    moved = changes.where(F.col("old_fee").isNotNull() & F.col("new_fee").isNotNull() & (F.col("old_fee") != F.col("new_fee")))
    day = utc_date("fetched_at")
    delta = F.col("new_fee") - F.col("old_fee")
    return moved.groupBy("codigo_servico", F.year(day).alias("year"), F.quarter(day).alias("quarter")).agg(
        F.count_distinct("cnpj").alias("n_keys"),
        _count_if(delta > 0).alias("n_raised"),
        _count_if(delta < 0).alias("n_lowered"),
        F.percentile_approx(delta, 0.5, accuracy).alias("median_change"),
    )
