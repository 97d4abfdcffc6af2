"""One reply per key: choosing the latest successful tariff fetch.

A key is often fetched several times.  The latest *successful* reply (the
greatest ``fetched_at`` among envelopes with a non-null value list) is the
one-response-per-key view.  Envelopes equal in key and fetch time are the
same envelope.  Choices are made with ``max_by`` aggregations, which
combine map-side, so a key fetched very often does not gather all its
envelopes in one task before reducing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifstar.functions.numbers import is_lenient_integer
from tarifstar.functions.text import is_currency_fee
from tarifstar.functions.times import strict_date
from tarifstar.operators.cleaning import ITEM_COLUMNS, tariff_items, typed_tariff_columns
from tarifstar.schema import LATEST_TARIFF_COLUMNS, TRUSTED_TARIFF_COLUMNS


def latest_envelopes(envelopes: DataFrame) -> DataFrame:
    """Each key's latest envelope with a non-null value: cnpj, fetched_at, value."""
    ok = envelopes.where(F.col("value").isNotNull())
    best = ok.groupBy("cnpj").agg(F.max_by(F.struct("fetched_at", "value"), "fetched_at").alias("_e"))
    return best.select("cnpj", "_e.fetched_at", "_e.value")


def latest_envelope_per_key(envelopes: DataFrame) -> DataFrame:
    """Per key with a successful reply: latest fetch time, its item count, and all envelopes."""
    per_key = envelopes.groupBy("cnpj").agg(
        F.max_by(F.struct("fetched_at", F.size("value").alias("n_items")), F.when(F.col("value").isNotNull(), F.col("fetched_at"))).alias("_e"),
        F.count_distinct("fetched_at").alias("n_envelopes"),
        F.max(F.col("value").isNotNull()).alias("_ok"),
    )
    return per_key.where("_ok").select("cnpj", "_e.fetched_at", F.col("_e.n_items").cast("int").alias("n_items"), "n_envelopes")


def trusted_tariffs_latest(envelopes: DataFrame) -> DataFrame:
    """Trusted tariff rows of each key's latest successful reply only."""
    return tariff_items(latest_envelopes(envelopes), "cnpj").select(*typed_tariff_columns()).select(*TRUSTED_TARIFF_COLUMNS)


def fetch_keys(raw: DataFrame) -> DataFrame:
    """Raw key texts passing the 32-bit probe, with how many raw rows carry each."""
    return raw.where(is_lenient_integer("CNPJ_IF", 32)).groupBy("CNPJ_IF").agg(F.count(F.lit(1)).alias("n_rows"))


def latest_items(envelopes: DataFrame) -> DataFrame:
    """Per (cnpj, codigo_servico): the item of the newest envelope containing that code.

    Columns: cnpj, fetched_at and the item fields.  A newer empty reply
    removes nothing; codes only in older replies keep their newest item.
    """
    items = tariff_items(envelopes, "cnpj", "fetched_at")
    best = items.groupBy("cnpj", "codigo_servico").agg(
        F.max_by(F.struct("fetched_at", *[c for c in ITEM_COLUMNS if c != "codigo_servico"]), "fetched_at").alias("_i")
    )
    return best.select("cnpj", "codigo_servico", "_i.*")


def typed_latest_items(items: DataFrame) -> DataFrame:
    """Latest items as typed tariff rows plus the chosen envelope's fetch time."""
    typed = items.select(*typed_tariff_columns(), F.col("fetched_at"))
    return typed.select(*LATEST_TARIFF_COLUMNS)


def currency_tariff_versions(envelopes: DataFrame) -> DataFrame:
    """Every currency-priced tariff item with a real effective date, with its fetch time."""
    items = tariff_items(envelopes, "cnpj", "fetched_at").where(is_currency_fee("tipo_valor"))
    typed = items.select(
        F.col("cnpj").alias("CNPJ"),
        F.col("codigo_servico").alias("CODIGOSERVICO"),
        strict_date("data_vigencia").alias("DATAVIGENCIA"),
        F.col("valor_maximo").cast("float").alias("VALORMAXIMO"),
        "fetched_at",
    )
    return typed.where(F.col("DATAVIGENCIA").isNotNull() & F.col("CODIGOSERVICO").isNotNull())
