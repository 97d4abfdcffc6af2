"""Staging replies as JSON documents, ingest audit columns and dated history.

* :func:`stage_json` replaces a staging folder with the replies as
  one-line JSON documents, many per file (one file per write task), and reads
  them back with the declared envelope schema.
* :func:`append_by_ingest_date` appends a batch to a history table
  partitioned by ingest date; rewriting a date replaces only that date's
  folder (dynamic partition overwrite), so a rerun never duplicates rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifstar.functions.times import as_utc_literal, utc_date
from tarifstar.schema import ENVELOPE_SCHEMA

# Full microsecond precision and an explicit offset, so fetch times round-trip.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def stage_json(envelopes: DataFrame, path: str) -> DataFrame:
    """Replace the staging folder with ``envelopes`` as JSON and read it back."""
    (
        envelopes.select(*ENVELOPE_SCHEMA.fieldNames())
        .write.mode("overwrite")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .json(path)
    )
    return read_staged_json(envelopes.sparkSession, path)


def read_staged_json(spark: SparkSession, path: str) -> DataFrame:
    """Staged envelope documents read with the declared schema (never inferred)."""
    return spark.read.schema(ENVELOPE_SCHEMA).option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("mode", "FAILFAST").json(path)


def with_audit_columns(df: DataFrame, at: datetime | str | None = None) -> DataFrame:
    """Add DATE (the UTC calendar date of ``at``) and TIME_STAMP (``at``); now when not given."""
    ts = as_utc_literal(at)
    return df.select("*", utc_date(ts).alias("DATE"), ts.alias("TIME_STAMP"))


def append_by_ingest_date(df: DataFrame, target: str, at: datetime | str) -> None:
    """Write ``df`` with ingest columns for ``at`` into its date partition of ``target``.

    Other dates stay untouched; writing the same date again replaces it.
    """
    (
        with_audit_columns(df, at)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("DATE")
        .parquet(target)
    )


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """The dated history table with columns in envelope order, then DATE and TIME_STAMP."""
    df = spark.read.option("basePath", target).parquet(target)
    return df.select(*ENVELOPE_SCHEMA.fieldNames(), F.col("DATE").cast("date").alias("DATE"), "TIME_STAMP")
