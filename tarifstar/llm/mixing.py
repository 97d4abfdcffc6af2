"""Interleaving sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of rows.  An ideal mix would draw on all sources
at once, each at the rate of its weight.  When a source runs out, the others go
on with their weights scaled up.  A block may come from the slot on in which the
ideal mix begins it, and must have come by the slot in which that ends it.  In
each slot, the released block with the earliest deadline comes next.  So after
any number of slots, each source is less than one block away from its exact
share, and no row is left out or repeated.

Time is counted as progress per weight: block j of a source with weight w is
begun at ``j / w`` and ended at ``(j + 1) / w``, whatever the other sources do.
Every source has a weight of its own, used as it is.

One task draws up the schedule, a short row for each block, and remembers only a
few numbers per source.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifstar.operators.keys import dense_ids
from tarifstar.sources.storage import materialize, new_run_dir

BLOCK_ROWS = 32
#: Default weights are the sources' shares of rows to this power, which lifts the small ones.
EVENNESS = 0.7
#: Part of a slot by which rounding may shift a release.
_ROUNDING = 1e-6
#: Rows of the schedule in a batch.
_BATCH = 10_000


def schedule(sources: Iterable[tuple[str, int, float]]) -> Iterator[tuple[str, int]]:
    """Source and block of each slot, for sources given as (name, number of blocks, weight)."""
    sources = sorted(s for s in sources if s[1])
    ends = sorted((blocks / weight, weight) for _, blocks, weight in sources)
    # Weights of the sources that go on after each end; summed from the last, so that no error builds up.
    rates = [0.0]
    for _, weight in reversed(ends):
        rates.append(rates[-1] + weight)
    waiting: list[tuple[float, int, int]] = []  # release, source, block
    ready = [(1 / weight, i, 0) for i, (_, _, weight) in enumerate(sources)]  # deadline, source, block
    heapq.heapify(ready)
    rate, time, done = rates.pop(), 0.0, 0.0  # the ideal mix had done so many blocks at the last end
    ended = 0
    for slot in range(sum(blocks for _, blocks, _ in sources)):
        # Go to the time at which the ideal mix has filled this slot.
        while ended < len(ends) and done + (ends[ended][0] - time) * rate <= slot + 1:
            done += (ends[ended][0] - time) * rate
            time, rate = ends[ended][0], rates.pop()
            ended += 1
        now = time + (slot + 1 - _ROUNDING - done) / rate if ended < len(ends) else float("inf")
        while waiting and (waiting[0][0] < now or not ready):
            _, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, ((block + 1) / sources[i][2], i, block))
        _, i, block = heapq.heappop(ready)
        name, blocks, weight = sources[i]
        yield name, block
        if block + 1 < blocks:
            heapq.heappush(waiting, ((block + 1) / weight, i, block + 1))


def _scheduled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slot of each block, from all sources in one task."""
    sources = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("_source", "blocks", "weight"))))
    slots, first = schedule(sources), 0
    while part := list(islice(slots, _BATCH)):
        names, blocks = zip(*part)
        yield pa.record_batch(
            [pa.array(names, pa.string()), pa.array(blocks, pa.int64()), pa.array(range(first, first + len(part)), pa.int64())],
            names=["_source", "mix_block", "mix_slot"],
        )
        first += len(part)


def target_weights(sizes: DataFrame, weights: dict[str, float] | None = None, evenness: float = EVENNESS) -> DataFrame:
    """``sizes`` (_source, rows) with the ``weight`` of each source.

    Without ``weights``, that is its number of rows to the power ``evenness``.
    Sources that ``weights`` leaves out share the smallest weight in it, in
    proportion to the same power.
    """
    own = F.pow(F.col("rows").cast("double"), F.lit(evenness))
    if not weights:
        return sizes.withColumn("weight", own)
    given = sizes.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "_source string, _given double")
    known = sizes.withColumn("_own", own).join(given, "_source", "left")
    others = known.where("_given is null").agg(F.sum("_own").alias("_others"))
    shared = F.col("_own") / F.col("_others") * min(weights.values())
    return known.crossJoin(F.broadcast(others)).withColumn("weight", F.coalesce("_given", shared)).drop("_own", "_given", "_others")


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text, source, ...) with their place in the mix.

    Adds ``mix_block`` (block within the source), ``mix_slot`` (the block's place
    among all blocks, from 0 without gaps) and ``mix_place`` (the row's place in
    its block).  Rows of a source come in the order of a hash.  ``weights`` are
    the target shares of sources, all above 0; ``target_weights`` gives the
    others.  A missing source counts as ''.  A row that is repeated as a whole
    counts once, and its repeats share a place.
    """
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be above 0")
    work = new_run_dir(docs.sparkSession, "mix")
    key = F.xxhash64("doc_id", "source", "text")
    narrow = docs.select(F.coalesce("source", F.lit("")).alias("_source"), key.alias("_key")).distinct()
    numbered = dense_ids(narrow, ["_key"], "_n", f"{work}/rows", "_source").withColumn("mix_block", F.floor(F.col("_n") / block_rows))
    sizes = numbered.groupBy("_source").agg((F.max("_n") + 1).alias("rows"), (F.max("mix_block") + 1).alias("blocks"))
    sources = target_weights(sizes, weights).select("_source", "blocks", "weight")
    slots = materialize(sources.repartition(1).mapInArrow(_scheduled, "_source string, mix_block bigint, mix_slot bigint"), f"{work}/slots")
    placed = numbered.join(slots, ["_source", "mix_block"]).select("_key", "mix_block", "mix_slot", F.pmod("_n", F.lit(block_rows)).cast("int").alias("mix_place"))
    return docs.withColumn("_key", key).join(placed, "_key").drop("_key")
