"""Join strategies that stay safe when one key holds a large share of rows.

* :func:`lookup` joins a dimension: broadcast when its (known) row count is
  under a limit, otherwise a shuffle join that splits hot keys.
* :func:`salted_join` is a shuffle equi-join that spreads hot keys over a
  grid of tasks; all other keys are joined plainly, with one shuffle of each side.
  The grid of a key grows with its pairs, so that no cell has
  many more than ``pairs_per_task``.  A left row is placed in grid row
  ``a = hash(row) mod A`` and copied to every column ``b``; a right row is
  placed in column ``b = hash(row) mod B`` and copied to every grid row ``a``.
  Each left row meets each matching right row in exactly one cell, so the
  result equals the plain join.  Equal rows would share a cell: they are
  joined as one row with a count, and repeated afterwards.  The hash covers
  the whole row, so retried tasks place rows identically.
* :func:`replicate_rows` repeats each row ``n`` times without building an
  ``n``-element array in one task or leaving the copies in one partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifstar.sources.storage import materialize, new_run_dir

# Rows of one key on one side that a single task should handle before the key is split.
DEFAULT_ROWS_PER_TASK = 2_000_000
# Result rows of one key that a single task should make before the key is split.
DEFAULT_PAIRS_PER_TASK = 20_000_000
# Equal rows that are joined as one; their number on both sides multiplies.
MAX_COPIES = 1_000
# Largest dimension, in estimated bytes, that is broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Copies of one row generated together in replicate_rows.
DEFAULT_COPY_CHUNK = 10_000


def _rows_per_key(df: DataFrame, keys: list[Column], names: list[str], count: str) -> DataFrame:
    return df.groupBy(*[k.alias(n) for k, n in zip(keys, names)]).agg(F.count(F.lit(1)).alias(count))


def key_grid(left_rows: DataFrame, right_rows: DataFrame, names: list[str], rows_per_task: int, pairs_per_task: int) -> DataFrame:
    """Keys to split, with ``_a`` grid rows and ``_b`` grid columns, from the rows per key of both sides.

    With at most sqrt(pairs_per_task) rows on one side, only the other is
    split.  Every key listed has over ``rows_per_task`` rows on a side or over
    ``pairs_per_task`` pairs, which bounds what is broadcast.
    """
    side = pairs_per_task**0.5

    def salts(own: str, other: str) -> Column:
        by_pairs = F.col(own) * F.least(F.col(other).cast("double"), F.lit(side)) / pairs_per_task
        return F.ceil(F.greatest(by_pairs, F.col(own) / rows_per_task, F.lit(1.0))).cast("int")

    both = left_rows.join(right_rows, names)
    return both.select(*names, salts("_lrows", "_rrows").alias("_a"), salts("_rrows", "_lrows").alias("_b")).where("_a > 1 or _b > 1")


def _collapse(df: DataFrame, copies: str, part: str) -> DataFrame:
    """Equal rows as one row with their number; more than MAX_COPIES of them as several such rows."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    parts = counted.withColumn(part, F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / MAX_COPIES))))
    return parts.withColumn(copies, F.least(F.lit(MAX_COPIES).cast("long"), F.col("_n") - F.col(part) * MAX_COPIES)).drop("_n")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[Column],
    right_keys: list[Column],
    how: str = "inner",
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    left_count_source: DataFrame | None = None,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
) -> DataFrame:
    """Equi-join ``left`` and ``right`` on the paired keys, splitting hot keys on both sides.

    Rows are counted per key first, which runs a job.  Null keys never match, as in SQL
    equality.  A left join splits only the left side (right rows of one key must meet a
    left row once), so it suits many-to-one lookups.  The output has the columns of both
    sides, which must be of types that can be grouped; as in any grouping, -0.0 may become
    0.0.  ``left_count_source`` is a cheaper frame with the same rows per key as ``left``
    (for instance ``left`` before unique-key lookups) to count on.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    names = [f"_k{i}" for i in range(len(left_keys))]
    left_rows = _rows_per_key(left if left_count_source is None else left_count_source, left_keys, names, "_lrows")
    grid = key_grid(left_rows, _rows_per_key(right, right_keys, names, "_rrows"), names, rows_per_task, pairs_per_task)
    if how == "left":
        grid = grid.withColumn("_b", F.lit(1))
    grid = materialize(grid, f"{new_run_dir(left.sparkSession, 'hot-keys')}/grid")
    keyed = left.select("*", *[k.alias("_l" + n) for k, n in zip(left_keys, names)])
    other = right.select("*", *[k.alias("_r" + n) for k, n in zip(right_keys, names)])
    columns = [*left.columns, *right.columns]
    parts = []
    if how == "left":  # rows without a key would all go to one task
        no_key = F.greatest(*[F.col("_l" + n).isNull() for n in names], F.lit(False))
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema]
        parts.append(keyed.where(no_key).select(*left.columns, *nothing))
        keyed = keyed.where(~no_key)
    hot = None if grid.isEmpty() else F.broadcast(grid)
    cold = keyed if hot is None else keyed.join(hot, [F.col("_l" + n) == hot[n] for n in names], "left_anti")
    parts.append(cold.join(other, [F.col("_l" + n) == F.col("_r" + n) for n in names], how).select(columns))
    if hot is not None:
        parts.append(_grid_join(keyed, other, hot, names, how).select(columns))
    return reduce(DataFrame.union, parts)


def _grid_join(left: DataFrame, right: DataFrame, grid: DataFrame, names: list[str], how: str) -> DataFrame:
    """Join the rows whose keys are in ``grid``, each key over its grid of tasks."""

    def place(df: DataFrame, own: str, other: str, prefix: str) -> DataFrame:
        hot = df.join(grid.select(*names), [F.col(prefix + n) == grid[n] for n in names], "left_semi")
        rows = _collapse(hot, prefix + "_n", prefix + "_part").join(grid, [F.col(prefix + n) == grid[n] for n in names])
        return rows.select(
            *df.columns,
            prefix + "_n",
            F.pmod(F.xxhash64(*df.columns, prefix + "_part"), F.col(own).cast("long")).cast("int").alias(prefix + own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(prefix + other),
        )

    lk, rk = place(left, "_a", "_b", "_l"), place(right, "_b", "_a", "_r")
    cond = [F.col("_l" + n) == F.col("_r" + n) for n in [*names, "_a", "_b"]]
    copies = F.col("_l_n") * F.coalesce(F.col("_r_n"), F.lit(1))
    return lk.join(rk, cond, how).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))


def lookup(
    df: DataFrame,
    dim: DataFrame,
    dim_bytes: int,
    left_keys: list[Column],
    right_keys: list[Column],
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Left-join a dimension whose keys are unique, keeping every row of ``df``.

    ``dim_bytes`` is the dimension's measured size: at or under
    ``broadcast_bytes`` the dimension is broadcast; above, a salted shuffle
    join is used.
    """
    if dim_bytes <= broadcast_bytes:
        cond = [a == b for a, b in zip(left_keys, right_keys)]
        return df.join(F.broadcast(dim), cond, "left")
    return salted_join(df, dim, left_keys, right_keys, "left", rows_per_task)


def replicate_rows(df: DataFrame, count_col: str, partitions: int, chunk: int = DEFAULT_COPY_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times (none when null or below 1).

    Copies are generated in chunks of at most ``chunk``; chunks are spread
    by a hash over ``partitions`` tasks before they are expanded, so one
    heavily repeated row does not land in a single task.
    """
    n = F.col(count_col)
    chunks = df.where(n >= 1).select("*", F.explode(F.sequence(F.lit(0), F.ceil(n / F.lit(chunk)).cast("long") - 1)).alias("_chunk"))
    spread = chunks.repartition(partitions, F.xxhash64(*[F.col(c) for c in chunks.columns]))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    out = spread.select("*", F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_copy"))
    return out.drop("_chunk", "_copy")
