"""Refined layer: the four dimensions and the complaint fact.

Dimensions fold case only (no trimming or accent folding).  A null member
is kept in the category, type and institution dimensions but, as in SQL
equality, never matches a fact row, whose foreign key is then null.  Ids
are dense, 0-based and follow the natural key in code-point order, nulls
first; they are rebuilt together with the fact.

The fact pairs every trusted complaint row with every currency-priced
tariff carrying exactly the same key text (no date condition), so counts
repeat once per tariff and must not be summed over the fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifstar.functions.text import fold_case, is_currency_fee
from tarifstar.operators.joins import DEFAULT_BROADCAST_BYTES, DEFAULT_ROWS_PER_TASK, lookup, salted_join
from tarifstar.operators.keys import dense_ids
from tarifstar.operators.ranking import quarter_number
from tarifstar.schema import COUNT_COLUMNS, FACT_COLUMNS
from tarifstar.sources.storage import materialize, new_run_dir


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is built from trusted complaints and looked up by the fact."""

    table: str
    id_col: str
    member_cols: tuple[str, ...]
    # (member column, complaint expression) pairs; folded columns are upper-cased.
    sources: tuple[tuple[str, str, bool], ...]
    drop_null_members: bool = False

    def members(self, complaints: DataFrame) -> DataFrame:
        cols = [fold_case(src).alias(name) if folded else F.col(src).alias(name) for name, src, folded in self.sources]
        df = complaints.select(*cols)
        if self.drop_null_members:
            df = df.where(F.col(self.member_cols[0]).isNotNull())
        return df.distinct()

    def fact_keys(self) -> list[Column]:
        return [fold_case(src) if folded else F.col(src) for _, src, folded in self.sources]


DIMENSIONS = [
    DimensionSpec("DM_CATEGORIA", "ID_CAT", ("CATEGORIA",), (("CATEGORIA", "CATEGORIA", True),)),
    DimensionSpec("DM_TIPO", "ID_IP", ("TIPO",), (("TIPO", "TIPO", True),)),
    DimensionSpec("DM_INDICE", "ID_IND", ("INDICE",), (("INDICE", "NDICE", True),), drop_null_members=True),
    DimensionSpec(
        "DM_INSTITUICAO",
        "ID_INST",
        ("INSTITUIO_FINANCEIRA", "CNPJ_IF"),
        (("INSTITUIO_FINANCEIRA", "INSTITUIO_FINANCEIRA", True), ("CNPJ_IF", "CNPJ_IF", False)),
    ),
]
DIMENSION_BY_TABLE = {d.table: d for d in DIMENSIONS}

# Per-row overhead added to member text lengths when estimating a dimension's size.
ROW_OVERHEAD_BYTES = 32


@dataclass
class Dimension:
    """A built dimension, its row count and estimated size in bytes (known, so joins can size it)."""

    spec: DimensionSpec
    df: DataFrame
    rows: int
    bytes: int = 0


def _member_rows(spec: DimensionSpec) -> Column:
    """One (dimension, first member column, second member column) struct per complaint row."""
    exprs = [fold_case(src) if folded else F.col(src) for _, src, folded in spec.sources]
    second = exprs[1] if len(exprs) > 1 else F.lit(None).cast("string")
    return F.struct(F.lit(spec.table).alias("_dim"), exprs[0].alias("_m1"), second.alias("_m2"))


def build_dimensions(
    complaints: DataFrame, work_dir: str, specs: list[DimensionSpec] | None = None
) -> dict[str, Dimension]:
    """Build dimensions from trusted complaints in one pass, keyed by table name.

    All member sets come from a single scan (one struct per dimension and
    row), share one distinct aggregation and one sort, and are numbered per
    dimension; the ordered members are stored under ``work_dir``.
    """
    specs = specs or DIMENSIONS
    rows = complaints.select(F.explode(F.array(*[_member_rows(s) for s in specs])).alias("_r")).select("_r.*")
    droppable = [s.table for s in specs if s.drop_null_members]
    if droppable:
        rows = rows.where(~(F.col("_dim").isin(droppable) & F.col("_m1").isNull()))
    ids = dense_ids(rows.distinct(), ["_m1", "_m2"], "_id", f"{work_dir}/dimension_members", group_col="_dim")
    # Stored once with final ids, so lookups read a plain table.
    path = f"{work_dir}/dimensions"
    ids.write.mode("overwrite").partitionBy("_dim").parquet(path)
    stored = complaints.sparkSession.read.parquet(path)
    member_bytes = F.coalesce(F.length("_m1"), F.lit(0)) + F.coalesce(F.length("_m2"), F.lit(0)) + F.lit(ROW_OVERHEAD_BYTES)
    sizes = {r[0]: (r[1], r[2]) for r in stored.groupBy("_dim").agg(F.count(F.lit(1)), F.sum(member_bytes)).collect()}
    out = {}
    for spec in specs:
        members = [F.col("_m1").alias(spec.member_cols[0])]
        if len(spec.member_cols) > 1:
            members.append(F.col("_m2").alias(spec.member_cols[1]))
        df = stored.where(F.col("_dim") == spec.table).select(F.col("_id").alias(spec.id_col), *members)
        rows, size = sizes.get(spec.table, (0, 0))
        out[spec.table] = Dimension(spec, df, int(rows), int(size or 0))
    return out


def build_dimension(spec: DimensionSpec, complaints: DataFrame, work_dir: str) -> Dimension:
    """One dimension built from trusted complaints."""
    return build_dimensions(complaints, work_dir, [spec])[spec.table]


def with_dimension_ids(
    complaints: DataFrame,
    dims: dict[str, Dimension],
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Complaint rows with the four foreign keys, before any tariff fan-out."""
    df = complaints
    for i, spec in enumerate(DIMENSIONS):
        dim = dims[spec.table]
        renamed = [f"_d{i}_{c}" for c in spec.member_cols]
        right = dim.df.select(F.col(spec.id_col), *[F.col(c).alias(r) for c, r in zip(spec.member_cols, renamed)])
        df = lookup(df, right, dim.bytes, spec.fact_keys(), [F.col(r) for r in renamed], broadcast_bytes, rows_per_task)
        df = df.drop(*renamed)
    return df


def keyed_complaints(
    complaints: DataFrame,
    dims: dict[str, Dimension],
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """What the fact needs of complaints: their key, foreign keys and counts, and the ``carry`` columns.

    Rows are stored if a dimension was too large to broadcast: joins that split
    hot keys read them several times, and would move them to the dimension each time.
    """
    ids = with_dimension_ids(complaints, dims, broadcast_bytes, rows_per_task)
    keyed = ids.select("ANO", "TRIMESTRE", "CNPJ_IF", *carry, "ID_CAT", "ID_IP", "ID_INST", "ID_IND", *COUNT_COLUMNS)
    if all(dims[spec.table].bytes <= broadcast_bytes for spec in DIMENSIONS):
        return keyed
    return materialize(keyed, f"{new_run_dir(keyed.sparkSession, 'keyed')}/complaints")


def currency_tariffs(tariffs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Tariffs priced in currency: fee type 'REAL' after upper-casing and trimming."""
    return tariffs.where(is_currency_fee("TIPOVALOR")).select("CNPJ", "VALORMAXIMO", "DATAVIGENCIA", *carry)


def fact_complaint_index(
    complaints: DataFrame,
    tariffs: DataFrame,
    dims: dict[str, Dimension],
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The complaint fact: each complaint row beside each currency tariff of its key.

    Dimension ids are looked up on the complaint rows first (fewer probes
    than after the fan-out); the fan-out join splits hot institution keys.
    ``carry`` names extra tariff columns kept after the fact columns.
    """
    keyed = keyed_complaints(complaints, dims, broadcast_bytes, rows_per_task)
    fees = currency_tariffs(tariffs, carry)
    # Lookups keep one row per complaint, so per-key counts come from the plain complaint rows.
    joined = salted_join(
        keyed, fees, [F.col("CNPJ_IF")], [F.col("CNPJ")], "inner", rows_per_task, left_count_source=complaints
    )
    return joined.select(*FACT_COLUMNS, *carry)


def quarter_end(year: Column, quarter: Column) -> Column:
    """Last calendar day of a year's quarter; null outside years 1 to 9999 or without a quarter."""
    valid = year.between(1, 9999) & quarter.between(1, 4)
    return F.when(valid, F.last_day(F.make_date(year, quarter * 3, F.lit(1))))


def tariffs_in_force(periods: DataFrame, versions: DataFrame) -> DataFrame:
    """Per (key, quarter end, service) the currency tariff version in force on that day.

    ``periods`` holds distinct (CNPJ_IF, _end); ``versions`` holds
    (CNPJ, CODIGOSERVICO, DATAVIGENCIA, VALORMAXIMO, fetched_at).  This is an
    as-of join: an equi-join on the key with the effective date on or before
    the quarter end, reduced to the latest effective date per service (ties
    to the latest fetch).  Both inputs are bounded per key (quarters, and
    distinct versions), so the inequality never fans out a hot key.
    """
    distinct_versions = versions.groupBy("CNPJ", "CODIGOSERVICO", "DATAVIGENCIA", "VALORMAXIMO").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    candidates = periods.join(
        distinct_versions, (periods["CNPJ_IF"] == distinct_versions["CNPJ"]) & (distinct_versions["DATAVIGENCIA"] <= periods["_end"])
    )
    best = candidates.groupBy("CNPJ_IF", "_end", "CODIGOSERVICO").agg(
        F.max_by(F.struct("VALORMAXIMO", "DATAVIGENCIA"), F.struct("DATAVIGENCIA", "fetched_at")).alias("_v")
    )
    return best.select(F.col("CNPJ_IF").alias("CNPJ"), "_end", "CODIGOSERVICO", "_v.VALORMAXIMO", "_v.DATAVIGENCIA")


def fact_tariffs_in_force(
    complaints: DataFrame,
    versions: DataFrame,
    dims: dict[str, Dimension],
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Complaint rows beside the currency tariffs of their key in force at the quarter's end.

    Rows without a year or quarter number are left out; the service code is
    kept, so a row is identified by the complaint row and the service.
    """
    dated = complaints.withColumn("_end", quarter_end(F.col("ANO"), quarter_number())).where(F.col("_end").isNotNull())
    # Stored once, as the join reads them for its counts and for its rows.
    in_force = materialize(
        tariffs_in_force(dated.select("CNPJ_IF", "_end").distinct(), versions).withColumnRenamed("_end", "_tend"),
        f"{new_run_dir(complaints.sparkSession, 'in-force')}/tariffs",
    )
    left = keyed_complaints(dated, dims, broadcast_bytes, rows_per_task, carry=("_end",))
    joined = salted_join(
        left, in_force, [F.col("CNPJ_IF"), F.col("_end")], [F.col("CNPJ"), F.col("_tend")], "inner", rows_per_task,
        left_count_source=dated,
    )
    cols = FACT_COLUMNS[:13] + ["CODIGOSERVICO", "VALORMAXIMO", "DATAVIGENCIA"]
    return joined.select(*cols)
