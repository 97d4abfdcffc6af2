"""Trusted tables stored by institution, so that arrivals read only the parts they concern.

Rows are placed by a hash of their institution key in one of ``BUCKETS`` folders.  A
batch of arriving files is added as a new version of both tables, and one small record
puts it in force (see ``tarifstar.sources.versions``): a run that stops before that
changes nothing, and files that were added already are passed over.

Layout: ``<path>/<table>/_version=<version>/_bucket=<bucket>``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifstar.functions.text import is_currency_fee
from tarifstar.operators import cleaning
from tarifstar.plans.incremental import FILES_SCHEMA, FILES_TABLE, file_identities
from tarifstar.schema import ENVELOPE_SCHEMA, RAW_COMPLAINT_SCHEMA
from tarifstar.sources import ranking_files, tariff_replies
from tarifstar.sources.storage import materialize
from tarifstar.sources.versions import WHOLE, add_record, versions_in_force

BUCKETS = 64
KEYS = {"trusted_complaints": "CNPJ_IF", "trusted_tariffs": "CNPJ"}


def bucket_of(key: Column | str) -> Column:
    """The folder of an institution key."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _schema(spark: SparkSession, table: str) -> str:
    if table == FILES_TABLE:
        return FILES_SCHEMA
    raw, typed = {
        "trusted_complaints": (RAW_COMPLAINT_SCHEMA, cleaning.trusted_complaints),
        "trusted_tariffs": (ENVELOPE_SCHEMA, cleaning.trusted_tariffs),
    }[table]
    fields = typed(spark.createDataFrame([], raw)).schema
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", _bucket int"


def read_stored(spark: SparkSession, path: str, table: str, buckets: list[int] | None = None, versions: list[str] | None = None) -> DataFrame:
    """Rows of a table, only those of the given buckets and versions (by default those in force); other folders aren't read."""
    if versions is None:
        versions = [version for version, _ in versions_in_force(spark, path)[1]]
    rows = spark.read.schema(_schema(spark, table) + ", _version string").parquet(f"{path}/{table}").where(F.col("_version").isin(versions))
    return (rows if buckets is None else rows.where(F.col("_bucket").isin(buckets))).drop("_version", "_bucket")


def _add(path: str, version: str, **tables: DataFrame) -> None:
    """Write one version of all tables; a bucket with very many rows gets several files."""
    for table, rows in tables.items():
        placed = rows.withColumn("_bucket", bucket_of(KEYS[table])).hint("rebalance", "_bucket")
        placed.write.partitionBy("_bucket").parquet(f"{path}/{table}/_version={version}")


def start(complaints: DataFrame, tariffs: DataFrame, path: str) -> None:
    """Store trusted complaints and tariffs by institution in a new folder."""
    spark, version = complaints.sparkSession, uuid.uuid4().hex
    materialize(spark.createDataFrame([], FILES_SCHEMA), f"{path}/{FILES_TABLE}/_version={version}")
    _add(path, version, trusted_complaints=complaints, trusted_tariffs=tariffs)
    add_record(spark, path, 1, [(version, WHOLE)])


def row_counts(complaints: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per institution key: complaints, tariffs, and tariffs that are priced in currency."""
    fee = F.coalesce(is_currency_fee("TIPOVALOR"), F.lit(False)).cast("int")
    rows = complaints.select(F.col("CNPJ_IF").alias("key"), F.lit(1).alias("c"), F.lit(0).alias("t"), F.lit(0).alias("f"))
    rows = rows.unionByName(tariffs.select(F.col("CNPJ").alias("key"), F.lit(0).alias("c"), F.lit(1).alias("t"), fee.alias("f")))
    sums = [F.sum(c).alias(name) for c, name in (("c", "complaints"), ("t", "tariffs"), ("f", "fees"))]
    return rows.where("key is not null").groupBy("key").agg(*sums)


def apply_arrivals(spark: SparkSession, path: str, lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Add arriving ranking lines and tariff documents, and tell what they change.

    One row per institution key that arrived: its new complaints and tariffs, and the rows
    that the complaint fact has for it before and after.  As the fact pairs every
    complaint of a key with every currency tariff, counts are enough, and only the
    buckets of arriving keys are read.  One writer at a time.
    """
    last, listed = versions_in_force(spark, path)
    version = uuid.uuid4().hex
    arrived = file_identities("ranking", lines, "line_no", "line").unionByName(file_identities("reply", docs, "body"))
    unseen = arrived.join(read_stored(spark, path, FILES_TABLE), arrived.columns, "left_anti")
    files = materialize(unseen, f"{path}/{FILES_TABLE}/_version={version}")
    raw = ranking_files.land_lines(lines.join(files.where("kind = 'ranking'"), "file_name", "left_semi"))
    envelopes = tariff_replies.land_replies(docs.join(files.where("kind = 'reply'"), "file_name", "left_semi"))
    _add(path, version, trusted_complaints=cleaning.trusted_complaints(raw), trusted_tariffs=cleaning.trusted_tariffs(envelopes))

    added = [read_stored(spark, path, table, versions=[version]) for table in KEYS]
    new = materialize(row_counts(*added), f"{path}/effects/{version}/arrived")
    # At most BUCKETS numbers.
    touched = [r[0] for r in new.select(bucket_of("key")).distinct().collect()]
    old = row_counts(*(read_stored(spark, path, table, touched) for table in KEYS)).select("key", F.col("complaints").alias("c"), F.col("fees").alias("f"))
    c, f = (F.coalesce(x, F.lit(0)) for x in ("c", "f"))
    effect = new.join(old, "key", "left").select(
        F.col("key").alias("CNPJ_IF"), F.col("complaints").alias("new_complaints"), F.col("tariffs").alias("new_tariffs"),
        (c * f).alias("fact_rows_before"), ((c + F.col("complaints")) * (f + F.col("fees"))).alias("fact_rows_after"),
    )
    # Stored before the arrivals count as stored rows themselves.
    effect = materialize(effect, f"{path}/effects/{version}/fact")
    add_record(spark, path, last + 1, [*listed, (version, WHOLE)])
    return effect
