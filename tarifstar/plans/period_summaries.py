"""Small stored summaries of who reported in each quarter.

A summary is a sketch of a quarter's institution keys: 16 KB at most, however many rows
there were.  Sketches can be merged, so the number of different institutions over any
set of quarters is estimated without the rows, and keys that report in several quarters
count once.  New rows add a summary of their own; adding the same rows again changes
no estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarifstar.operators.ranking import with_quarter
from tarifstar.sources.versions import commit, read_versions

#: log2 of a sketch's registers: estimates are within 2 % nearly always.
SKETCH_BITS = 14
_SCHEMA = "ANO int, quarter int, keys binary"


def add_summaries(complaints: DataFrame, path: str) -> None:
    """Add summaries of the quarters that these trusted complaints belong to; only these rows are read."""
    sketches = with_quarter(complaints).groupBy("ANO", "quarter").agg(F.hll_sketch_agg("CNPJ_IF", F.lit(SKETCH_BITS)).alias("keys"))
    commit(sketches, path)


def active_institutions(spark: SparkSession, path: str, chosen: Column | None = None) -> float:
    """Estimated number of different institutions in the quarters that meet a condition on ANO and quarter."""
    summaries = read_versions(spark, path, _SCHEMA)
    merged = (summaries if chosen is None else summaries.where(chosen)).agg(F.hll_union_agg("keys").alias("keys"))
    return float(merged.select(F.coalesce(F.hll_sketch_estimate("keys"), F.lit(0))).first()[0])


def active_institutions_by_quarter(spark: SparkSession, path: str) -> DataFrame:
    """Per quarter with rows: estimates over the four calendar quarters that end with it, and since the start."""
    quarters = read_versions(spark, path, _SCHEMA).groupBy("ANO", "quarter").agg(F.hll_union_agg("keys").alias("keys"))
    # One small row per quarter, so they may be put in order together.
    in_time = Window.partitionBy(F.lit(0)).orderBy(F.col("ANO").cast("bigint") * 4 + F.col("quarter"))

    def estimate(first: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("keys").over(in_time.rangeBetween(first, 0))).cast("double")

    return quarters.select("ANO", "quarter", estimate(-3).alias("last_four_quarters"), estimate(Window.unboundedPreceding).alias("since_start"))
