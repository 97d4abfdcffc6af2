"""Dealing documents into shards of nearly equal bytes without splitting equal texts.

Equal texts form atomic groups, and the groups lie in a fixed order (that of
their hashes).  Among all ways to cut this order into contiguous shards, the one
whose largest shard is smallest is found by a search over capacities: a capacity
is feasible if filling one shard after the other up to it needs no more shards
than there are.  The order is then cut as in the check of the least feasible
capacity.

The groups stay in a table with running totals.  One step of the check asks it
for the last total within reach, for many capacities at once, and reads only the
part around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifstar.operators.keys import dense_ids
from tarifstar.sources.storage import materialize, new_run_dir

#: Capacities tried in one round of the search.
_TRIED_AT_ONCE = 64


def running_totals(groups: DataFrame, order: list[str], path: str) -> DataFrame:
    """``groups`` in ``order`` with ``total``: the sum of ``bytes`` up to and including each, without a one-task window."""
    ranged = materialize(groups.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), f"{path}/ordered")
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sort partition.
    offsets = ranged.groupBy(part.alias("_part")).agg(F.sum("bytes").alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = F.sum("bytes").over(Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0))
    totals = ranged.withColumn("_part", part).withColumn("_within", within).join(F.broadcast(offsets), "_part")
    return materialize(totals.select(*order, "bytes", (F.col("_within") + F.col("_offset")).alias("total")), f"{path}/totals")


def _reached(totals: DataFrame, limits: list[int], largest: int) -> list[int]:
    """For each limit, the last running total that doesn't exceed it."""
    near = totals.where((F.col("total") <= max(limits)) & (F.col("total") >= min(limits) - largest))
    row = near.agg(*(F.max(F.when(F.col("total") <= x, F.col("total"))).alias(f"c{i}") for i, x in enumerate(limits))).first()
    return [x or 0 for x in row]


def shard_ends(totals: DataFrame, whole: int, largest: int, shards: int) -> list[int]:
    """Running totals at which the shards end, for the least feasible capacity."""
    low, high, best = max(largest, -(-whole // shards)), -(-whole // shards) + largest, None
    while best is None or low < high:
        tried = sorted({low + (high - low) * i // _TRIED_AT_ONCE for i in range(_TRIED_AT_ONCE + 1)})
        ends = [[0] for _ in tried]
        for _ in range(shards):
            for path, end in zip(ends, _reached(totals, [path[-1] + c for path, c in zip(ends, tried)], largest)):
                path.append(end)
        # Filling to the highest capacity always works: each shard but the last gets at least an equal share.
        first = next(i for i, path in enumerate(ends) if path[-1] == whole)
        high, best = tried[first], ends[first][1:]
        low = tried[first - 1] + 1 if first else high
    return best


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` numbers the rows of each
    shard from 0 without gaps.  A null text counts as an empty one.  Rows are
    placed by their text alone, so null and repeated doc_ids need no care, and
    equal texts share a shard.  Other columns are ignored.
    """
    work = new_run_dir(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("high"), F.xxhash64(text, F.lit(1)).alias("low"),
    )
    rows = materialize(rows, f"{work}/rows")
    groups = rows.groupBy("high", "low").agg(F.sum("size").alias("bytes"))
    totals = running_totals(groups, ["high", "low"], work)
    whole, largest = totals.agg(F.max("total"), F.max("bytes")).first()
    shard = F.lit(0)
    if whole:
        ends = sorted({e for e in shard_ends(totals, whole, largest, shards) if e < whole})
        for last in totals.where(F.col("total").isin(ends)).select("high", "low").collect() if ends else []:
            after = (F.col("high") > last.high) | ((F.col("high") == last.high) & (F.col("low") > last.low))
            shard = shard + after.cast("int")
    placed = rows.withColumn("shard", shard)
    numbered = dense_ids(placed, ["high", "low", "doc_id", "size", "text_crc32"], "slot", f"{work}/slots", "shard")
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")
