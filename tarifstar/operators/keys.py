"""Dense surrogate ids assigned in natural-key order, computed in parallel.

A global ``row_number()`` window would pull every member into one task.
Instead the members are range-partitioned and sorted on (group, natural
key), each row gets ``monotonically_increasing_id()`` (partition index in
the high bits, position within the partition in the low 33 bits), and that
stored table is the single source of truth: per (group, partition) counts
give cumulative offsets (a table bounded by groups x partitions, safe to
broadcast), and id = offset + position within the group's run of the
partition.

Because the ordering positions are stored before offsets are computed, a
retried task or a second action sees the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifstar.sources.storage import materialize

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def natural_order(cols: list[str]) -> list[Column]:
    """Ascending code-point order with nulls first, column by column."""
    return [F.col(c).asc_nulls_first() for c in cols]


def dense_ids(
    members: DataFrame,
    order_cols: list[str],
    id_col: str,
    path: str,
    group_col: str | None = None,
) -> DataFrame:
    """Number distinct ``members`` 0, 1, 2, ... in ``order_cols`` order.

    ``members`` must already be distinct.  With ``group_col`` the numbering
    restarts for every group, so several dimensions share one sort.  The
    ordered rows are written to ``path``; the result reads them back as
    (group, ``id_col``, natural key).
    """
    groups = [group_col] if group_col else []
    ordered = members.orderBy(*natural_order(groups + order_cols)).withColumn("_pos", F.monotonically_increasing_id())
    stored = materialize(ordered, path)
    part = F.shiftright(F.col("_pos"), _LOW_BITS)
    low = F.col("_pos").bitwiseAND(F.lit(_LOW_MASK))
    sizes = stored.groupBy(*groups, part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.min(low).alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (group, sort partition): bounded, so it is broadcast.
    offsets = sizes.select(*groups, "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = stored.withColumn("_part", part)
    ids = keyed.join(F.broadcast(offsets), groups + ["_part"]).select(
        *groups, (F.col("_offset") + low - F.col("_first")).cast("bigint").alias(id_col), *order_cols
    )
    return ids
