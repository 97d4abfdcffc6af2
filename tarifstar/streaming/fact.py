"""The complaint fact, kept current while complaints and tariff replies arrive.

One stream reads both tables.  Each micro-batch adds its complaints beside all
tariffs so far, and the earlier complaints beside its tariffs, so the order of
arrival doesn't matter and nothing is ever too late.  Earlier rows are read from
the tables that the stream itself writes, not from a state store, so a key with
very many rows can be split over tasks like in the batch fact.

Every batch writes only its own ``_batch=<id>`` partitions and reads only those
of earlier batches: a batch that is replayed after a stop replaces what its first
attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarifstar.functions.text import fold_case
from tarifstar.operators import cleaning, modeling
from tarifstar.operators.joins import salted_join
from tarifstar.plans.incremental import added_fact_rows
from tarifstar.schema import COUNT_COLUMNS, ENVELOPE_SCHEMA, RAW_COMPLAINT_SCHEMA, TRUSTED_COMPLAINT_COLUMNS
from tarifstar.streaming.landing import file_stream, read_batches, trigger, write_batch

_TEXT = T.StringType()
_COUNTS = [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
_COMPLAINTS = T.StructType(
    [T.StructField("ANO", T.IntegerType())] + [T.StructField(c, _TEXT) for c in TRUSTED_COMPLAINT_COLUMNS[1:7]] + _COUNTS
)
_FEES = T.StructType([T.StructField("CNPJ", _TEXT), T.StructField("VALORMAXIMO", T.FloatType()), T.StructField("DATAVIGENCIA", T.DateType())])

#: The fact with the members themselves in place of their ids.
MEMBER_FACT_SCHEMA = T.StructType(
    [T.StructField("ANO", T.IntegerType())]
    + [T.StructField(c, _TEXT) for c in ["TRIMESTRE", "CATEGORIA", "TIPO", "INSTITUIO_FINANCEIRA", "CNPJ_IF", "INDICE"]]
    + _COUNTS
    + _FEES.fields[1:]
)


def fact_with_members(complaints: DataFrame, fees: DataFrame) -> DataFrame:
    """Each trusted complaint beside each currency tariff of its key, with upper-cased member texts."""
    folded = [fold_case(c).alias(c) for c in ["CATEGORIA", "TIPO", "INSTITUIO_FINANCEIRA"]]
    rows = complaints.select("ANO", "TRIMESTRE", "CNPJ_IF", *folded, fold_case("NDICE").alias("INDICE"), *COUNT_COLUMNS)
    return salted_join(rows, fees, [F.col("CNPJ_IF")], [F.col("CNPJ")]).select(*MEMBER_FACT_SCHEMA.fieldNames())


def _earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    numbered = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])
    return read_batches(spark, path, numbered).where(F.col("_batch") < batch_id).select(*schema.fieldNames())


def complaint_fact_stream(
    spark: SparkSession,
    complaints: str,
    envelopes: str,
    out: str,
    checkpoint: str,
    keep_running: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start keeping the fact at ``out``/fact current from raw rows arriving in both folders.

    The stream stops once it has caught up, or goes on with ``keep_running``.
    """
    c, t = F.struct(*RAW_COMPLAINT_SCHEMA.fieldNames()), F.struct(*ENVELOPE_SCHEMA.fieldNames())
    ranking = file_stream(spark, complaints, RAW_COMPLAINT_SCHEMA, max_files).select(c.alias("c"), F.lit(None).cast(ENVELOPE_SCHEMA).alias("t"))
    replies = file_stream(spark, envelopes, ENVELOPE_SCHEMA, max_files).select(F.lit(None).cast(RAW_COMPLAINT_SCHEMA).alias("c"), t.alias("t"))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new_complaints = cleaning.trusted_complaints(batch.where("c is not null").select("c.*"))
        new_tariffs = cleaning.trusted_tariffs(batch.where("t is not null").select("t.*"))
        write_batch(new_complaints, f"{out}/complaints", batch_id)
        write_batch(modeling.currency_tariffs(new_tariffs), f"{out}/fees", batch_id)
        old_c = _earlier(session, f"{out}/complaints", _COMPLAINTS, batch_id)
        old_t = _earlier(session, f"{out}/fees", _FEES, batch_id)
        new_c = read_batches(session, f"{out}/complaints/_batch={batch_id}", _COMPLAINTS)
        new_t = read_batches(session, f"{out}/fees/_batch={batch_id}", _FEES)
        write_batch(added_fact_rows(old_c, new_c, old_t, new_t, fact_with_members), f"{out}/fact", batch_id)

    stream = ranking.unionByName(replies).writeStream.foreachBatch(write)
    return stream.option("checkpointLocation", checkpoint).trigger(**trigger(keep_running)).start()
