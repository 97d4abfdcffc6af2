"""Institution keys that fall silent: a stream over tariff replies.

What is kept of a key is the first and last reply, and the first and last error, in each
stretch of ``MAX_SILENCE``.  Two replies in one stretch are never a silence apart, so
that is enough to find all silences, and replies may come late, twice or in any order:
the least and greatest times come out the same.  A batch that is replayed after a stop
changes nothing for the same reason.

The clock is the latest envelope of any key, so a run finds what the data tell and not
what the wall clock says.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarifstar.schema import ENVELOPE_SCHEMA
from tarifstar.sources.versions import WHOLE, commit, read_versions, versions_in_force
from tarifstar.streaming.landing import file_stream, trigger

MAX_SILENCE = timedelta(days=30)
#: Batches after which what they added is merged.
MAX_ADDITIONS = 16

_MICROS = MAX_SILENCE // timedelta(microseconds=1)
_SEEN = "cnpj string, stretch bigint, is_reply boolean, first timestamp, last timestamp"
_SILENCES = "cnpj string, silent_since timestamp, cleared_at timestamp"


def _merged(seen: DataFrame) -> DataFrame:
    return seen.groupBy("cnpj", "stretch", "is_reply").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def seen_times(envelopes: DataFrame) -> DataFrame:
    """First and last time per key, stretch and kind of reply; an envelope without a value list is an error."""
    stretch = F.floor(F.unix_micros("fetched_at") / F.lit(_MICROS)).alias("stretch")
    times = [F.col("fetched_at").alias(c) for c in ("first", "last")]
    return _merged(envelopes.where("fetched_at is not null").select("cnpj", stretch, F.col("value").isNotNull().alias("is_reply"), *times))


def silences(seen: DataFrame) -> DataFrame:
    """Silences of more than ``MAX_SILENCE``: their start, and the reply that ended them (null while they last).

    A silence starts at each reply, and at a key's first envelope if that is an error.
    """
    clock = seen.agg(F.max(F.unix_micros("last"))).first()[0]
    in_time = Window.partitionBy("cnpj").orderBy("first", "last")
    first = F.row_number().over(Window.partitionBy("cnpj").orderBy("first", F.col("is_reply").desc())) == 1
    # Of the errors, only one that comes before everything else matters.
    starts = seen.withColumn("is_first", first).where("is_reply or is_first")
    since = F.when(F.col("is_reply"), F.col("last")).otherwise(F.col("first"))
    gaps = starts.select("cnpj", since.alias("silent_since"), F.lead("first").over(in_time).alias("cleared_at"))
    until = F.coalesce(F.unix_micros("cleared_at"), F.lit(clock))
    return gaps.where(until - F.unix_micros("silent_since") > F.lit(_MICROS))


def silence_stream(
    spark: SparkSession, source: str, path: str, checkpoint: str, max_files: int | None = None, keep_running: bool = False
) -> StreamingQuery:
    """Start watching arriving envelopes; ``path`` holds what was seen and the silences found so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        commit(seen_times(batch), f"{path}/seen")
        seen = _merged(read_versions(session, f"{path}/seen", _SEEN))
        if len(versions_in_force(session, f"{path}/seen")[1]) > MAX_ADDITIONS:
            commit(seen, f"{path}/seen", replaced=[WHOLE])
        commit(silences(seen), f"{path}/silences", replaced=[WHOLE])

    envelopes = file_stream(spark, source, ENVELOPE_SCHEMA, max_files)
    return envelopes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger(keep_running)).start()


def read_silences(spark: SparkSession, path: str) -> DataFrame:
    """The silences reported so far, each once."""
    return read_versions(spark, f"{path}/silences", _SILENCES)
