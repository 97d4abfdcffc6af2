"""Continuous landing and flattening with Structured Streaming.

All streams read files as they arrive (any order, any batching) and keep
their progress in a checkpoint folder, so a restart neither loses nor
repeats input:

* sinks written from ``foreachBatch`` replace the batch's own partition
  (``_batch=<id>``), so a replayed batch overwrites what its first attempt
  wrote;
* the plain file sink commits batches through its metadata log;
* the latest-tariff upsert is idempotent, so replaying a batch is harmless.

A stream stops once it has caught up, or goes on with ``keep_running``.

Ranking lines need a file's header before its rows may land (the header's
field count decides which rows are quarantined).  The headers seen so far
and the data lines still waiting for theirs are kept as tables beside the
checkpoint, versioned per micro-batch, and matched with distributed joins,
so a large file is never gathered into one task or one state entry.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarifstar.functions.delimited import field_value, split_fields, strip_cr
from tarifstar.operators.cleaning import trusted_tariffs
from tarifstar.operators.joins import salted_join
from tarifstar.plans import merges
from tarifstar.schema import ENVELOPE_SCHEMA
from tarifstar.sources import tariff_replies
from tarifstar.sources.ranking_files import raw_column_names

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
DOC_SCHEMA = T.StructType([T.StructField("file_name", T.StringType(), False), T.StructField("body", T.StringType(), False)])

MALFORMED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("expected_fields", T.IntegerType()),
    ]
)
LANDED_REPLY_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())] + ENVELOPE_SCHEMA.fields)
QUARANTINED_DOC_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("reason", T.StringType()), T.StructField("cnpj", T.StringType())]
)

def source_path(path: str) -> str:
    """A stream source: folders and glob patterns as given; a single file as a glob matching only it."""
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, tail[:-1] + "[" + tail[-1] + "]")
    return path


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Rows of parquet files arriving under ``path`` (declared schema)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_path(path))


def trigger(keep_running: bool) -> dict:
    """When to start micro-batches: for all input as it arrives, or only until the stream has caught up."""
    return {"processingTime": "0 seconds"} if keep_running else {"availableNow": True}


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch as its own partition; its folder is named here, as dealing rows to partitions would sort them all."""
    df.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by a foreachBatch sink, in ``schema`` order (empty when nothing was written)."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as err:
        # Nothing was written yet, or only batches without rows.
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    return rows.select(*schema.fieldNames())


# --- ranking files ------------------------------------------------------------------------


def _read_partition(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """One batch partition of a state table (empty when that batch wrote none)."""
    return read_batches(spark, path, T.StructType(schema.fields + [T.StructField("_batch", T.LongType())])).where(
        F.col("_batch") == batch_id
    ).select(*schema.fieldNames())


_HEADER_STATE = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("expected_fields", T.IntegerType())])
_LINE_STATE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("n_fields", T.IntegerType()),
    ]
)


def route_ranking_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> DataFrame:
    """Data lines of one micro-batch whose file header is known, with both field counts.

    State lives in tables under ``state``: every batch's headers
    (``headers/_batch=<id>``) and a snapshot of the data lines still waiting
    for their header (``pending/_batch=<id>``).  Lines are matched to headers
    with a join that splits a file holding a large share of lines, so no
    file is gathered into one task.  A replayed batch rewrites only its own
    partitions from the previous snapshot, which makes it idempotent.
    """
    text = strip_cr("line")
    lines = batch.select("file_name", "line_no", text.alias("text")).where((F.col("line_no") == 1) | (F.col("text") != ""))
    lines = lines.withColumn("n_fields", F.size(split_fields(F.col("text"))))
    write_batch(lines.where(F.col("line_no") == 1).select("file_name", F.col("n_fields").alias("expected_fields")), f"{state}/headers", batch_id)
    headers = read_batches(spark, f"{state}/headers", T.StructType(_HEADER_STATE.fields + [T.StructField("_batch", T.LongType())]))
    headers = headers.where(F.col("_batch") <= batch_id).select(F.col("file_name").alias("_hf"), "expected_fields")
    waiting = _read_partition(spark, f"{state}/pending", batch_id - 1, _LINE_STATE)
    data = lines.where(F.col("line_no") > 1).unionByName(waiting)
    matched = salted_join(data, headers, [F.col("file_name")], [F.col("_hf")], "inner").drop("_hf")
    still_waiting = data.join(headers.select(F.col("_hf").alias("file_name")).distinct(), "file_name", "left_anti")
    write_batch(still_waiting, f"{state}/pending", batch_id)
    return matched


def land_ranking_stream(
    spark: SparkSession, source: str, raw_path: str, quarantine_path: str, checkpoint: str, max_files: int | None = None, keep_running: bool = False
) -> StreamingQuery:
    """Start landing arriving ranking lines into the raw table (append) and quarantine malformed lines.

    A file's rows land only once its header has arrived; header and
    waiting-line state is kept in tables beside the checkpoint.
    """
    names = raw_column_names()
    lines = file_stream(spark, source, LINE_SCHEMA, max_files)
    state = checkpoint.rstrip("/") + "_state"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ready = route_ranking_batch(batch.sparkSession, batch, batch_id, state).persist()
        rows = ready.select(split_fields(F.col("text")).alias("_f")).select(
            *[field_value(F.col("_f"), i).alias(n) for i, n in enumerate(names)]
        )
        write_batch(rows, raw_path, batch_id)
        bad = ready.where(F.col("n_fields") != F.col("expected_fields")).select("file_name", "line_no", "n_fields", "expected_fields")
        write_batch(bad, quarantine_path, batch_id)
        ready.unpersist()
        batch.unpersist()

    return lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger(keep_running)).start()


# --- tariff reply documents --------------------------------------------------------------


def land_reply_stream(
    spark: SparkSession, source: str, raw_path: str, quarantine_path: str, checkpoint: str, max_files: int | None = None, keep_running: bool = False
) -> StreamingQuery:
    """Start landing arriving reply documents as raw envelopes and quarantining invalid ones."""
    docs = file_stream(spark, source, DOC_SCHEMA, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(tariff_replies.land_replies(batch), raw_path, batch_id)
        invalid = tariff_replies.quarantine_replies(batch).where(F.col("reason") == "invalid_json")
        write_batch(invalid, quarantine_path, batch_id)
        batch.unpersist()

    return docs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger(keep_running)).start()


# --- trusted and latest tariffs ---------------------------------------------------------------


def trusted_tariff_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, max_files: int | None = None, keep_running: bool = False
) -> StreamingQuery:
    """Start flattening arriving envelopes into typed tariff rows (file sink, exactly once)."""
    rows = trusted_tariffs(file_stream(spark, source, ENVELOPE_SCHEMA, max_files))
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger(keep_running))
        .start(out_path)
    )


def latest_tariff_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files: int | None = None, keep_running: bool = False
) -> StreamingQuery:
    """Start upserting arriving envelopes into the latest-tariff table; late, older replies never win."""
    envelopes = file_stream(spark, source, ENVELOPE_SCHEMA, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        merges.upsert_latest_items(batch.sparkSession, table_path, batch)

    return envelopes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger(keep_running)).start()
