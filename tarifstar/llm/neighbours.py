"""Nearest neighbours of a set of queries among all vectors, as a join of blocks.

Queries and candidates are dealt into blocks, and each pair of blocks is a tile
of its own task group.  Within a tile, vectors are rounded to 8-bit integers.
One matrix product gives all distances between the rounded vectors, and the
rounding errors bound how far these can be from the true ones.  Only pairs that
may still be among the nearest are computed again from the original vectors, in
double precision, and go to a heap for each query.  The tiles' heaps are merged
in the end.  The bounds are strict, so the result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEIGHBOURS = 10
QUERIES_PER_BLOCK, CANDIDATES_PER_BLOCK = 1024, 16_384
#: Candidates of a tile that are multiplied at a time, and components summed exactly in single precision.
_STEP, _EXACT = 1024, 1024


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, scale and length of the rounding error of each vector."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    return codes, scale, np.sqrt(((vectors - codes * scale[:, None]) ** 2).sum(axis=1))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of codes; single-precision sums of 1024 products of codes are whole."""
    parts = (a[:, i : i + _EXACT].astype(np.float32) @ b[:, i : i + _EXACT].astype(np.float32).T for i in range(0, a.shape[1], _EXACT))
    return sum(p.astype(np.float64) for p in parts)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances, summed component by component, so that a distance never depends on the rows beside it."""
    return np.sqrt(np.cumsum((vectors - query) ** 2, axis=1)[:, -1])


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query, its ``k`` nearest (distance, id) of other ids, nearest first, ties to the smaller id."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]  # negated, so the furthest is on top
    q_codes, q_scale, q_error = _rounded(queries)
    q_square = ((q_codes * q_scale[:, None]) ** 2).sum(axis=1)
    worst = np.full(len(query_ids), np.inf)
    for at in range(0, len(ids), _STEP):
        block, block_ids = vectors[at : at + _STEP], ids[at : at + _STEP]
        codes, scale, error = _rounded(block)
        square = ((codes * scale[:, None]) ** 2).sum(axis=1)
        squares = q_square[:, None] + square - 2 * q_scale[:, None] * scale * _products(q_codes, codes)
        # The sum of squares has its own rounding error, far below this.
        slack = 1e-12 * (q_square[:, None] + square)
        error = q_error[:, None] + error
        low = np.sqrt(np.maximum(squares - slack, 0)) * (1 - 1e-12) - error
        own = query_ids[:, None] == block_ids
        if len(block) > k:  # the k-th least upper bound of the block is a limit as well
            high = np.where(own, np.inf, np.sqrt(np.maximum(squares, 0) + slack) * (1 + 1e-12) + error)
            limit = np.minimum(worst, np.partition(high, k - 1, axis=1)[:, k - 1])
        else:
            limit = worst
        survives = (low <= limit[:, None]) & ~own
        for i in np.flatnonzero(survives.any(axis=1)):
            near = np.flatnonzero(survives[i])
            distance = distances(block[near], queries[i])
            for j in np.lexsort((block_ids[near], distance))[:k]:
                entry = (-float(distance[j]), -int(block_ids[near[j]]))
                if len(heaps[i]) < k:
                    heapq.heappush(heaps[i], entry)
                elif entry > heaps[i][0]:
                    heapq.heapreplace(heaps[i], entry)
                else:
                    break
            if len(heaps[i]) == k:
                worst[i] = -heaps[i][0][0]
    return [sorted((-d, -i) for d, i in heap) for heap in heaps]


def _table(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; of rows with the same id, the vector that comes first in order counts."""
    ids = group.column("vec_id").to_numpy()
    flat = pa.concat_arrays([c.flatten() for c in group.column("vector").chunks]).to_numpy()
    vectors = flat.reshape(len(ids), -1)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)]
        ids, vectors = ids[order], vectors[order]
    return ids, vectors


def _tile(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if queries.num_rows and candidates.num_rows:
            query_ids, query_vectors = _table(queries)
            for query, found in zip(query_ids.tolist(), nearest_in_tile(query_ids, query_vectors, *_table(candidates), k)):
                out += [(query, i, d) for d, i in found]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    return run


def _merged(k: int):
    """Merges the tiles' lists of each query; a query's rows come together, in any order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def top(query: int, heap: list[tuple[float, int]]) -> list[tuple]:
            return [(query, rank, -i, -d) for rank, (d, i) in enumerate(sorted(heap, reverse=True), 1)]

        current, heap = None, []
        for batch in batches:
            out: list[tuple] = []
            for query, vec_id, score in zip(*(batch.column(c).to_pylist() for c in ("query_id", "vec_id", "score"))):
                if query != current:
                    out += top(current, heap)
                    current, heap = query, []
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (-score, -vec_id))
            yield _ranked(out)
        yield _ranked(top(current, heap))

    return run


def _ranked(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), (), ()]
    types = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "rank", "vec_id", "score"])


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, queries_per_block: int = QUERIES_PER_BLOCK, candidates_per_block: int = CANDIDATES_PER_BLOCK
) -> DataFrame:
    """Per query among the rows of ``vectors`` (vec_id, embedding): query_id, rank (from 1), vec_id, score.

    The ``k`` other vectors at the smallest Euclidean distance (``score``), all
    if there are fewer; ties go to the smaller vec_id.  Vectors that are null,
    empty or zero, or hold null or non-finite components, take no part, nor do
    rows without vec_id.  Rows that share a vec_id stand for one vector, the
    first in order of components.  Only vectors with equally many components are
    compared.  Other columns are ignored.
    """
    number = F.col("embedding")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(number, lambda x: x != 0))
    usable = usable.select("vec_id", number.cast("array<double>").alias("vector"), F.size(number).alias("dims"), is_query.alias("is_query"))
    n, n_queries = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    rows, columns = -(-n_queries // queries_per_block) or 1, -(-n // candidates_per_block) or 1
    row, column = F.pmod(F.hash("vec_id"), F.lit(rows)), F.pmod(F.xxhash64("vec_id"), F.lit(columns)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = usable.where("is_query").select("vec_id", "vector", "dims", row.alias("row"), every(columns).alias("column"))
    candidates = usable.select("vec_id", "vector", "dims", column.alias("column"), every(rows).alias("row"))
    tile = ["row", "column", "dims"]
    found = queries.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInArrow(_tile(k), "query_id bigint, vec_id bigint, score double")
    together = found.repartition("query_id").sortWithinPartitions("query_id")
    return together.mapInArrow(_merged(k), "query_id bigint, rank int, vec_id bigint, score double")
