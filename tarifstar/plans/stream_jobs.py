"""Streaming queries: land and flatten arriving input continuously.

Each function starts a stream over a table of the raw folder (a folder or
file of arriving parquet), runs it until the available input is processed
(``availableNow``), and returns what the sink holds.  Progress lives in a
checkpoint folder of the run, so rerunning the stream with the same
checkpoint neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifstar.plans import merges
from tarifstar.plans import sqlparts as S
from tarifstar.plans.landing_jobs import LAND_TARIFF_JSON_SQL as _LAND_SQL
from tarifstar.plans.tariff_jobs import STREAM_LATEST_TARIFFS_SQL as _LATEST_SQL
from tarifstar.plans.warehouse_jobs import TRUSTED_TARIFFS_SQL as _TRUSTED_SQL
from tarifstar.schema import COUNT_COLUMNS, RAW_COMPLAINT_COLUMNS, RAW_COMPLAINT_SCHEMA
from tarifstar.sources.storage import new_run_dir, table_path
from tarifstar.streaming import fact, landing, silence


def stream_land_ranking_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw complaint rows landed by the ranking-file stream."""
    run = new_run_dir(spark, "stream-ranking")
    q = landing.land_ranking_stream(
        spark, table_path(root, "ranking_csv_lines"), f"{run}/raw", f"{run}/quarantine", f"{run}/checkpoint"
    )
    q.awaitTermination()
    return landing.read_batches(spark, f"{run}/raw", RAW_COMPLAINT_SCHEMA).select(*RAW_COMPLAINT_COLUMNS)


def stream_land_tariff_json(spark: SparkSession, root: str) -> DataFrame:
    """Raw envelopes landed by the reply-document stream."""
    run = new_run_dir(spark, "stream-replies")
    q = landing.land_reply_stream(
        spark, table_path(root, "tariff_json_docs"), f"{run}/raw", f"{run}/quarantine", f"{run}/checkpoint"
    )
    q.awaitTermination()
    return landing.read_batches(spark, f"{run}/raw", landing.LANDED_REPLY_SCHEMA)


STREAM_LAND_TARIFF_JSON_SQL = _LAND_SQL


def stream_trusted_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """Typed tariff rows produced by the envelope stream."""
    run = new_run_dir(spark, "stream-trusted")
    q = landing.trusted_tariff_stream(spark, table_path(root, "tariff_envelopes"), f"{run}/trusted_tariffs", f"{run}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/trusted_tariffs")


STREAM_TRUSTED_TARIFFS_SQL = _TRUSTED_SQL


def stream_latest_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """The latest-tariff table kept up to date by the envelope stream."""
    run = new_run_dir(spark, "stream-latest")
    q = landing.latest_tariff_stream(spark, table_path(root, "tariff_envelopes"), f"{run}/latest_tariffs", f"{run}/checkpoint")
    q.awaitTermination()
    return merges.read_latest_items(spark, f"{run}/latest_tariffs")


STREAM_LATEST_TARIFFS_SQL = _LATEST_SQL


def silent_tariff_keys(spark: SparkSession, root: str) -> DataFrame:
    """Silences of over 30 days of each institution key, found by a stream over all envelopes."""
    run = new_run_dir(spark, "stream-silence")
    silence.silence_stream(spark, table_path(root, "tariff_envelopes"), run, f"{run}/checkpoint").awaitTermination()
    return silence.read_silences(spark, run)


SILENT_TARIFF_KEYS_SQL = """
WITH answered AS (SELECT DISTINCT cnpj, fetched_at FROM tariff_envelopes WHERE value IS NOT NULL),
begun AS (SELECT cnpj, min(fetched_at) AS fetched_at FROM tariff_envelopes GROUP BY 1),
starts AS (SELECT * FROM answered UNION SELECT * FROM begun),
gaps AS (
  SELECT s.cnpj, s.fetched_at AS silent_since, min(a.fetched_at) AS cleared_at
  FROM starts s LEFT JOIN answered a ON a.cnpj = s.cnpj AND a.fetched_at > s.fetched_at GROUP BY 1, 2
)
SELECT * FROM gaps
WHERE coalesce(cleared_at, (SELECT max(fetched_at) FROM tariff_envelopes)) - silent_since > INTERVAL 30 DAY"""


def stream_fact_complaints(spark: SparkSession, root: str) -> DataFrame:
    """The complaint fact with member texts, kept current by a stream over raw complaints and replies."""
    run = new_run_dir(spark, "stream-fact")
    q = fact.complaint_fact_stream(
        spark, table_path(root, "complaint_ranking_raw"), table_path(root, "tariff_envelopes"), run, f"{run}/checkpoint"
    )
    q.awaitTermination()
    return landing.read_batches(spark, f"{run}/fact", fact.MEMBER_FACT_SCHEMA)


STREAM_FACT_COMPLAINTS_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE, S.ITEMS_CTE, S.TRUSTED_TARIFFS_CTE,
    body=f"""
SELECT ANO, TRIMESTRE, upper(CATEGORIA) AS CATEGORIA, upper(TIPO) AS TIPO, upper(INSTITUIO_FINANCEIRA) AS INSTITUIO_FINANCEIRA,
       CNPJ_IF, upper(NDICE) AS INDICE, {", ".join(COUNT_COLUMNS)}, VALORMAXIMO, DATAVIGENCIA
FROM trusted_complaints JOIN trusted_tariffs ON CNPJ_IF = CNPJ WHERE trim(upper(TIPOVALOR)) = 'REAL'""",
)
