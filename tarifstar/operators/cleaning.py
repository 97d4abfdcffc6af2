"""Trusted layer: typing the raw ranking and flattening tariff replies.

Both transforms are narrow (one scan, one projection, at most a filter or a
generator), so they run in a single stage without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifstar.functions.numbers import is_lenient_integer, lenient_integer
from tarifstar.functions.times import strict_date
from tarifstar.schema import COUNT_COLUMNS, EMPTY_COLUMN, ITEM_FIELDS, TRUSTED_TARIFF_COLUMNS


def trusted_complaint_columns() -> list[Column]:
    """Typed complaint columns: lenient 32-bit year, zero-filled lenient 64-bit counts."""
    return (
        [lenient_integer("ANO", 32).alias("ANO")]
        + [F.col(c) for c in ["TRIMESTRE", "CATEGORIA", "TIPO", "CNPJ_IF", "INSTITUIO_FINANCEIRA", "NDICE"]]
        + [F.coalesce(lenient_integer(c, 64), F.lit(0).cast("bigint")).alias(c) for c in COUNT_COLUMNS]
    )


def has_numeric_key(key: str = "CNPJ_IF") -> Column:
    """The trusted filter: the institution key text is a lenient 64-bit number."""
    return is_lenient_integer(key, 64)


def trusted_complaints(raw: DataFrame) -> DataFrame:
    """Type the raw ranking.

    Drops the empty trailing column, casts the year and the seven counts
    leniently (bad counts become 0), and keeps rows whose institution key is
    a lenient 64-bit number.  Text columns, the key included, stay untouched
    and repeated rows stay.
    """
    return raw.drop(EMPTY_COLUMN).where(has_numeric_key()).select(*trusted_complaint_columns())


def complaint_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows the trusted layer drops: null or non-numeric institution key."""
    return raw.where(~has_numeric_key())


def tariff_items(envelopes: DataFrame, *keep: str) -> DataFrame:
    """One row per item of every envelope, item fields as columns.

    Null or empty value lists give no rows; the ``keep`` envelope columns are
    carried along.
    """
    return envelopes.select(*keep, F.inline("value"))


def typed_tariff_columns(key: str = "cnpj") -> list[Column]:
    """Trusted tariff columns from item fields: strict date, fee narrowed to float."""
    return [
        F.col(key).alias("CNPJ"),
        F.col("codigo_servico").alias("CODIGOSERVICO"),
        strict_date("data_vigencia").alias("DATAVIGENCIA"),
        F.col("periodicidade").alias("PERIODICIDADE"),
        F.col("servico").alias("SERVICO"),
        F.col("tipo_valor").alias("TIPOVALOR"),
        F.col("unidade").alias("UNIDADE"),
        F.col("valor_maximo").cast("float").alias("VALORMAXIMO"),
    ]


def trusted_tariffs(envelopes: DataFrame) -> DataFrame:
    """Flatten and type tariff replies: one row per item, no de-duplication."""
    out = tariff_items(envelopes, "cnpj").select(*typed_tariff_columns())
    assert out.columns == TRUSTED_TARIFF_COLUMNS
    return out


ITEM_COLUMNS = [n for n, _, _ in ITEM_FIELDS]
