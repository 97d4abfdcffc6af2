"""Complaint-ranking analytics over trusted complaints.

Aggregations use Spark's partial (map-side) aggregation, so a quarter or an
institution holding a large share of rows is reduced before the shuffle.
Top-k per quarter filters ``row_number() <= k``, which Spark plans as a
partial window group limit before the exchange: each task sends at most
``k`` rows per quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifstar.functions.numbers import decimal_comma_value
from tarifstar.functions.text import fold_case
from tarifstar.schema import CUSTOMERS, REGULATED_OTHER, TOTAL, UNREGULATED, UPHELD


def quarter_number(trimestre: Column | str = "TRIMESTRE") -> Column:
    """Leading digit 1 to 4 of the quarter text after trimming outer spaces; null otherwise."""
    c = F.trim(F.col(trimestre) if isinstance(trimestre, str) else trimestre)
    return F.when(c.rlike("^[1-4]"), F.substring(c, 1, 1).cast("int"))


def with_quarter(complaints: DataFrame) -> DataFrame:
    """Rows with a year and a quarter number, the quarter as column ``quarter``."""
    return complaints.withColumn("quarter", quarter_number()).where(F.col("ANO").isNotNull() & F.col("quarter").isNotNull())


def quarterly_complaints(complaints: DataFrame, by: str) -> DataFrame:
    """Complaint sums per stored year and quarter text and upper-cased ``by`` column.

    Exact duplicate rows count once; null values form their own groups.
    """
    distinct = complaints.distinct()
    return distinct.groupBy("ANO", "TRIMESTRE", fold_case(by).alias(by)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(UPHELD).alias("upheld"),
        F.sum(REGULATED_OTHER).alias("regulated_other"),
        F.sum(UNREGULATED).alias("unregulated"),
        F.sum(TOTAL).alias("total"),
        F.sum(CUSTOMERS).alias("customers"),
    )


def institution_quarter_totals(complaints: DataFrame) -> DataFrame:
    """Per key, year and quarter: rows, upheld and total sums, greatest customer base."""
    rows = with_quarter(complaints.distinct())
    return rows.groupBy("CNPJ_IF", "ANO", "quarter").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(UPHELD).alias("upheld"),
        F.sum(TOTAL).alias("total"),
        F.max(CUSTOMERS).alias("customers"),
    )


def top_per_quarter(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows per (ANO, quarter) in ``order``, numbered from 1 as ``rank``."""
    w = Window.partitionBy("ANO", "quarter").orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_institutions_by_index(complaints: DataFrame, k: int = 10) -> DataFrame:
    """Per quarter, the ``k`` keys with the highest decimal-comma complaint index."""
    rows = with_quarter(complaints).select("ANO", "quarter", "CNPJ_IF", decimal_comma_value("NDICE").alias("v"))
    best = rows.where(F.col("v").isNotNull()).groupBy("ANO", "quarter", "CNPJ_IF").agg(F.max("v").alias("index_value"))
    ranked = top_per_quarter(best, [F.col("index_value").desc(), F.col("CNPJ_IF").asc()], k)
    return ranked.select("ANO", "quarter", "rank", "CNPJ_IF", "index_value")


def top_institutions_by_complaints(totals: DataFrame, k: int = 10) -> DataFrame:
    """Per quarter, the ``k`` keys with most complaints (ties by key)."""
    ranked = top_per_quarter(totals, [F.col("total").desc(), F.col("CNPJ_IF").asc()], k)
    return ranked.select("ANO", "quarter", "rank", "CNPJ_IF", "total", "upheld")


def complaint_growth(totals: DataFrame) -> DataFrame:
    """Change in total complaints from the immediately preceding calendar quarter.

    The totals hold one row per key and quarter, so the per-key window sees
    at most one row per quarter however many raw rows a key has.
    """
    period = F.col("ANO").cast("bigint") * 4 + F.col("quarter") - 1
    w = Window.partitionBy("CNPJ_IF").orderBy("_p")
    with_prev = totals.withColumn("_p", period).select(
        "CNPJ_IF",
        "ANO",
        "quarter",
        "total",
        F.when(F.lag("_p").over(w) == F.col("_p") - 1, F.lag("total").over(w)).alias("previous_total"),
    )
    return with_prev.withColumn("change", F.col("total") - F.col("previous_total"))


def name_variants(complaints: DataFrame) -> DataFrame:
    """Per key: distinct names, distinct upper-cased names, null-name flag, row count."""
    per_name = complaints.groupBy("CNPJ_IF", "INSTITUIO_FINANCEIRA").agg(F.count(F.lit(1)).alias("_n"))
    return per_name.groupBy("CNPJ_IF").agg(
        F.sort_array(F.collect_list("INSTITUIO_FINANCEIRA")).alias("names"),
        F.count_distinct(F.upper("INSTITUIO_FINANCEIRA")).alias("n_upper"),
        F.max(F.col("INSTITUIO_FINANCEIRA").isNull()).alias("has_null_name"),
        F.sum("_n").alias("n_rows"),
    )


def approx_distinct_keys(complaints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year and quarter: exact row count and a HyperLogLog++ estimate of distinct keys."""
    return with_quarter(complaints).groupBy("ANO", "quarter").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("CNPJ_IF", rsd).cast("double").alias("approx_keys"),
    )


# Published complaint index: upheld regulated complaints per million customers, two decimals.
INDEX_SCALE = 1_000_000.0
INDEX_TOLERANCE = 0.005


def complaint_index_check(complaints: DataFrame) -> DataFrame:
    """Rows whose published index cannot be reproduced from their own counts.

    The index is upheld complaints per million customers, published with
    two decimals.  A row is reported with reason 'mismatch' when the
    published value differs from the recomputed one by more than half a
    cent, and 'no_customers' when it publishes an index but no customers.
    """
    published = decimal_comma_value("NDICE")
    customers = F.col(CUSTOMERS)
    recomputed = F.when(customers > 0, F.col(UPHELD) * F.lit(INDEX_SCALE) / customers)
    rows = complaints.select(
        "CNPJ_IF", "ANO", "TRIMESTRE", "NDICE", published.alias("index_value"), recomputed.alias("recomputed_index"),
        F.col(UPHELD).alias("upheld"), customers.alias("customers"),
    ).where(F.col("index_value").isNotNull())
    reason = F.when(F.col("recomputed_index").isNull(), F.lit("no_customers")).when(
        F.abs(F.col("index_value") - F.col("recomputed_index")) > INDEX_TOLERANCE + 1e-9, F.lit("mismatch")
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull())


def name_history(complaints: DataFrame) -> DataFrame:
    """Per key and exact name spelling: first and last quarter of use, quarters and rows.

    The basis of a slowly changing institution dimension: which spelling a
    key used when.  Rows without a year, a quarter or a name are left out.
    """
    period = F.col("ANO").cast("bigint") * 4 + F.col("quarter") - 1
    rows = with_quarter(complaints).where(F.col("INSTITUIO_FINANCEIRA").isNotNull()).withColumn("_p", period)
    spans = rows.groupBy("CNPJ_IF", F.col("INSTITUIO_FINANCEIRA").alias("name")).agg(
        F.min("_p").alias("_first"), F.max("_p").alias("_last"),
        F.count_distinct("_p").alias("n_quarters"), F.count(F.lit(1)).alias("n_rows"),
    )

    def year(p: str) -> Column:
        return F.floor(F.col(p) / 4).cast("int")

    def quarter(p: str) -> Column:
        return (F.pmod(F.col(p), F.lit(4)) + 1).cast("int")

    return spans.select(
        "CNPJ_IF", "name", year("_first").alias("first_year"), quarter("_first").alias("first_quarter"),
        year("_last").alias("last_year"), quarter("_last").alias("last_quarter"), "n_quarters", "n_rows",
    )
