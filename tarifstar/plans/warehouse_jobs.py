"""Warehouse queries over a folder of raw tables.

Each function takes a SparkSession and the folder holding the raw tables
(``complaint_ranking_raw``, ``tariff_envelopes``, ...) and returns a
DataFrame.  Those that build a table write it to ``layer_root`` (a fresh folder by default)
and, given a connection, to that database.  Where the result can be stated in SQL, a ``<NAME>_SQL``
constant beside the function states it in DuckDB's dialect over the raw
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifstar.operators import cleaning, latest, modeling
from tarifstar.operators.joins import replicate_rows
from tarifstar.plans import incremental, publishing
from tarifstar.plans import sqlparts as S
from tarifstar.plans.bucketed_fact import BucketedFact
from tarifstar.plans.warehouse import (
    fact_null_foreign_keys,
    quarantine_rejects,
    refresh_warehouse,
    row_counts,
    warehouse_from_root,
    write_warehouse,
)
from tarifstar.schema import (
    COUNT_COLUMNS,
    DIMENSION_TABLES,
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    FACT_COLUMNS,
    FACT_TABLE,
    RAW_COMPLAINT_COLUMNS,
    RAW_COMPLAINT_SCHEMA,
    TRUSTED_COMPLAINT_COLUMNS,
    TRUSTED_TARIFF_COLUMNS,
)
from tarifstar.sources import catalog, relational
from tarifstar.sources.storage import materialize, new_run_dir, read_table, sql_over_views, table_path
from tarifstar.streaming import landing


def raw_complaints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "complaint_ranking_raw")


def raw_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tariff_envelopes")


# --- trusted layer -----------------------------------------------------------


def _written(df: DataFrame, name: str, layer_root: str | None, conn: relational.Connection | None) -> DataFrame:
    return publishing.write_everywhere(df, name, layer_root or new_run_dir(df.sparkSession, "layers"), conn)


def trusted_complaints(
    spark: SparkSession, root: str, layer_root: str | None = None, conn: relational.Connection | None = None
) -> DataFrame:
    """Typed complaint ranking: lenient casts, zero-filled counts, numeric keys only."""
    return _written(cleaning.trusted_complaints(raw_complaints(spark, root)), "trusted_complaints", layer_root, conn)


TRUSTED_COMPLAINTS_SQL = S.with_ctes(S.TRUSTED_COMPLAINTS_CTE, body="SELECT * FROM trusted_complaints")


def trusted_tariffs(
    spark: SparkSession, root: str, layer_root: str | None = None, conn: relational.Connection | None = None
) -> DataFrame:
    """One typed row per tariff item of every landed reply, without de-duplication."""
    return _written(cleaning.trusted_tariffs(raw_envelopes(spark, root)), "trusted_tariffs", layer_root, conn)


TRUSTED_TARIFFS_SQL = S.with_ctes(S.ITEMS_CTE, S.TRUSTED_TARIFFS_CTE, body="SELECT * FROM trusted_tariffs")


# --- dimensions ----------------------------------------------------------------


def _dimension(spark: SparkSession, root: str, table: str, layer_root: str | None, conn: relational.Connection | None) -> DataFrame:
    spec = modeling.DIMENSION_BY_TABLE[table]
    complaints = cleaning.trusted_complaints(raw_complaints(spark, root))
    return _written(modeling.build_dimension(spec, complaints, new_run_dir(spark, "dimension")).df, table, layer_root, conn)


def dim_category(spark: SparkSession, root: str, layer_root: str | None = None, conn: relational.Connection | None = None) -> DataFrame:
    """Category dimension: distinct upper-cased categories with dense ids."""
    return _dimension(spark, root, "DM_CATEGORIA", layer_root, conn)


def dim_type(spark: SparkSession, root: str, layer_root: str | None = None, conn: relational.Connection | None = None) -> DataFrame:
    """Institution-type dimension: distinct upper-cased types with dense ids."""
    return _dimension(spark, root, "DM_TIPO", layer_root, conn)


def dim_index(spark: SparkSession, root: str, layer_root: str | None = None, conn: relational.Connection | None = None) -> DataFrame:
    """Complaint-index dimension: distinct non-null upper-cased index texts."""
    return _dimension(spark, root, "DM_INDICE", layer_root, conn)


def dim_institution(spark: SparkSession, root: str, layer_root: str | None = None, conn: relational.Connection | None = None) -> DataFrame:
    """Institution dimension: distinct (upper-cased name, exact key) pairs."""
    return _dimension(spark, root, "DM_INSTITUICAO", layer_root, conn)


DIM_CATEGORY_SQL = S.with_ctes(S.TRUSTED_COMPLAINTS_CTE, S.DIMENSIONS_CTE, body="SELECT * FROM dm_categoria")
DIM_TYPE_SQL = S.with_ctes(S.TRUSTED_COMPLAINTS_CTE, S.DIMENSIONS_CTE, body="SELECT * FROM dm_tipo")
DIM_INDEX_SQL = S.with_ctes(S.TRUSTED_COMPLAINTS_CTE, S.DIMENSIONS_CTE, body="SELECT * FROM dm_indice")
DIM_INSTITUTION_SQL = S.with_ctes(S.TRUSTED_COMPLAINTS_CTE, S.DIMENSIONS_CTE, body="SELECT * FROM dm_instituicao")


def preview_dimensions(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The members with the ``n`` smallest ids of each dimension, for inspection."""
    complaints = cleaning.trusted_complaints(raw_complaints(spark, root))
    dims = modeling.build_dimensions(complaints, new_run_dir(spark, "preview"))
    parts = []
    for table in DIMENSION_TABLES:
        d = dims[table]
        member = d.spec.member_cols[0]
        cnpj = F.col("CNPJ_IF") if "CNPJ_IF" in d.spec.member_cols else F.lit(None).cast("string")
        parts.append(
            d.df.where(F.col(d.spec.id_col) < n).select(
                F.lit(table).alias("dimension"), F.col(d.spec.id_col).alias("id"), F.col(member).alias("member"), cnpj.alias("cnpj_if")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PREVIEW_DIMENSIONS_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    S.DIMENSIONS_CTE,
    body="""
SELECT 'DM_CATEGORIA' AS dimension, ID_CAT AS id, CATEGORIA AS member, CAST(NULL AS VARCHAR) AS cnpj_if FROM dm_categoria WHERE ID_CAT < 20
UNION ALL SELECT 'DM_TIPO', ID_IP, TIPO, NULL FROM dm_tipo WHERE ID_IP < 20
UNION ALL SELECT 'DM_INDICE', ID_IND, INDICE, NULL FROM dm_indice WHERE ID_IND < 20
UNION ALL SELECT 'DM_INSTITUICAO', ID_INST, INSTITUIO_FINANCEIRA, CNPJ_IF FROM dm_instituicao WHERE ID_INST < 20""",
)


# --- fact ----------------------------------------------------------------------


def fact_complaint_index(
    spark: SparkSession, root: str, layer_root: str | None = None, conn: relational.Connection | None = None
) -> DataFrame:
    """The complaint fact over all landed replies (repeated fetches multiply rows)."""
    return _written(warehouse_from_root(spark, root).fact, FACT_TABLE, layer_root, conn)


FACT_COMPLAINT_INDEX_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE, S.ITEMS_CTE, S.TRUSTED_TARIFFS_CTE, S.DIMENSIONS_CTE, body=S.fact_select("trusted_tariffs")
)


def _fact_with_tariffs(spark: SparkSession, root: str, tariffs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    run = new_run_dir(spark, "fact")
    complaints = materialize(cleaning.trusted_complaints(raw_complaints(spark, root)), table_path(run, "trusted_complaints"))
    dims = modeling.build_dimensions(complaints, run)
    # Stored once, as the join reads them for its counts and for its rows.
    needed = tariffs.select("CNPJ", "TIPOVALOR", "VALORMAXIMO", "DATAVIGENCIA", *carry)
    return modeling.fact_complaint_index(complaints, materialize(needed, table_path(run, "tariffs")), dims, carry=carry)


def fact_complaint_index_latest_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """The complaint fact with only each key's latest successful reply."""
    tariffs = latest.trusted_tariffs_latest(raw_envelopes(spark, root))
    return _fact_with_tariffs(spark, root, tariffs)


FACT_COMPLAINT_INDEX_LATEST_TARIFFS_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE, S.LATEST_ENVELOPES_CTE, S.TRUSTED_TARIFFS_LATEST_CTE, S.DIMENSIONS_CTE,
    body=S.fact_select("trusted_tariffs_latest"),
)


def fact_complaint_index_per_row_fetch(spark: SparkSession, root: str) -> DataFrame:
    """The complaint fact with one reply per fetching raw row (the original multiplicity).

    Each key's latest reply counts once per raw row whose key passes the
    32-bit probe, so a complaint row whose key was fetched ``m`` times and
    has ``r`` currency items gives ``m * r`` rows.  The fact is joined once
    with ``m`` carried along, then each row is repeated ``m`` times in
    chunks spread over tasks, since a hot key makes the output quadratic.
    """
    tariffs = latest.trusted_tariffs_latest(raw_envelopes(spark, root))
    fetches = latest.fetch_keys(raw_complaints(spark, root)).select(F.col("CNPJ_IF").alias("_key"), F.col("n_rows").alias("_m"))
    counted = tariffs.join(fetches, tariffs["CNPJ"] == fetches["_key"]).drop("_key")
    fact = _fact_with_tariffs(spark, root, counted, carry=("_m",))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return replicate_rows(fact, "_m", partitions).drop("_m")


FACT_COMPLAINT_INDEX_PER_ROW_FETCH_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE, S.LATEST_ENVELOPES_CTE, S.TRUSTED_TARIFFS_LATEST_CTE, S.DIMENSIONS_CTE,
    f"""
fetch_keys AS (
  SELECT CNPJ_IF, count(*) AS n_rows FROM complaint_ranking_raw
  WHERE {S.lenient_integer_sql('CNPJ_IF', 32)} IS NOT NULL GROUP BY CNPJ_IF
),
repeated AS (
  SELECT t.* FROM trusted_tariffs_latest t JOIN fetch_keys k ON t.CNPJ = k.CNPJ_IF, range(k.n_rows)
)""",
    body=S.fact_select("repeated"),
)


def fact_null_foreign_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many fact rows have null dimension ids, per dimension."""
    return fact_null_foreign_keys(warehouse_from_root(spark, root).fact)


FACT_NULL_FOREIGN_KEYS_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE, S.ITEMS_CTE, S.TRUSTED_TARIFFS_CTE, S.DIMENSIONS_CTE,
    "fact AS (" + S.fact_select("trusted_tariffs") + ")",
    body="""
SELECT count(*) AS n_rows, count(*) - count(ID_CAT) AS n_null_cat, count(*) - count(ID_IP) AS n_null_type,
       count(*) - count(ID_INST) AS n_null_inst, count(*) - count(ID_IND) AS n_null_index FROM fact""",
)


def dimension_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Dense, unique ids per dimension and unresolved fact foreign keys (expected 0)."""
    run = new_run_dir(spark, "integrity")
    wh = warehouse_from_root(spark, root, run)
    # The fact is joined once; its rows are counted per combination of foreign keys.
    ids = [wh.dimensions[t].spec.id_col for t in DIMENSION_TABLES]
    used = materialize(wh.fact.groupBy(*ids).agg(F.count(F.lit(1)).alias("_rows")), table_path(run, "foreign_keys"))
    parts = []
    for table in DIMENSION_TABLES:
        d = wh.dimensions[table]
        idc = d.spec.id_col
        stats = d.df.agg(
            F.count(F.lit(1)).alias("n_members"),
            F.count_distinct(F.col(idc)).alias("n_ids"),
            F.min(idc).alias("min_id"),
            F.max(idc).alias("max_id"),
        ).withColumn("dimension", F.lit(table))
        fk = used.select(F.col(idc).alias("_id"), "_rows").where(F.col("_id").isNotNull())
        unresolved = (
            fk.join(d.df.select(F.col(idc).alias("_id")), "_id", "left_anti")
            .agg(F.coalesce(F.sum("_rows"), F.lit(0).cast("bigint")).alias("n_unresolved"))
            .withColumn("dimension", F.lit(table))
        )
        parts.append(stats.join(unresolved, "dimension").select("dimension", "n_members", "n_ids", "min_id", "max_id", "n_unresolved"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DIMENSION_INTEGRITY_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE, S.ITEMS_CTE, S.TRUSTED_TARIFFS_CTE, S.DIMENSIONS_CTE,
    "fact AS (" + S.fact_select("trusted_tariffs") + ")",
    body="""
SELECT 'DM_CATEGORIA' AS dimension, count(*) AS n_members, count(DISTINCT ID_CAT) AS n_ids, min(ID_CAT) AS min_id,
       max(ID_CAT) AS max_id, (SELECT count(*) FROM fact WHERE ID_CAT IS NOT NULL AND ID_CAT NOT IN (SELECT ID_CAT FROM dm_categoria)) AS n_unresolved
FROM dm_categoria
UNION ALL SELECT 'DM_TIPO', count(*), count(DISTINCT ID_IP), min(ID_IP), max(ID_IP),
       (SELECT count(*) FROM fact WHERE ID_IP IS NOT NULL AND ID_IP NOT IN (SELECT ID_IP FROM dm_tipo)) FROM dm_tipo
UNION ALL SELECT 'DM_INDICE', count(*), count(DISTINCT ID_IND), min(ID_IND), max(ID_IND),
       (SELECT count(*) FROM fact WHERE ID_IND IS NOT NULL AND ID_IND NOT IN (SELECT ID_IND FROM dm_indice)) FROM dm_indice
UNION ALL SELECT 'DM_INSTITUICAO', count(*), count(DISTINCT ID_INST), min(ID_INST), max(ID_INST),
       (SELECT count(*) FROM fact WHERE ID_INST IS NOT NULL AND ID_INST NOT IN (SELECT ID_INST FROM dm_instituicao)) FROM dm_instituicao""",
)


def refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and write all seven trusted and refined tables; one row count per table."""
    return refresh_warehouse(spark, root, new_run_dir(spark, "layers"))


REFRESH_WAREHOUSE_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE, S.ITEMS_CTE, S.TRUSTED_TARIFFS_CTE, S.DIMENSIONS_CTE,
    "fact AS (" + S.fact_select("trusted_tariffs") + ")",
    body="""
SELECT 'trusted_complaints' AS table_name, count(*) AS row_count FROM trusted_complaints
UNION ALL SELECT 'trusted_tariffs', count(*) FROM trusted_tariffs
UNION ALL SELECT 'DM_CATEGORIA', count(*) FROM dm_categoria
UNION ALL SELECT 'DM_TIPO', count(*) FROM dm_tipo
UNION ALL SELECT 'DM_INDICE', count(*) FROM dm_indice
UNION ALL SELECT 'DM_INSTITUICAO', count(*) FROM dm_instituicao
UNION ALL SELECT 'FT_INDICE_RECLAMACAO', count(*) FROM fact""",
)



# --- publishing, catalog and the end-to-end refresh -------------------------------


def _local_database(spark: SparkSession) -> relational.Connection:
    """The relational copy used by the bundled queries: Derby embedded in the JVM (no server)."""
    return relational.embedded_derby("tarifstar_" + new_run_dir(spark, "db").rsplit("-", 1)[-1])


def publish_warehouse(spark: SparkSession, root: str, conn: relational.Connection | None = None) -> DataFrame:
    """Write all seven tables to the columnar layer and the relational copy; confirm both."""
    return publishing.publish(spark, root, new_run_dir(spark, "publish"), conn or _local_database(spark))


PUBLISH_WAREHOUSE_SQL = (
    "WITH counts AS ("
    + REFRESH_WAREHOUSE_SQL
    + ")\nSELECT table_name, sink, row_count, true AS same_rows FROM counts, (VALUES ('parquet'), ('jdbc')) AS s(sink)"
)


def register_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Write the warehouse, register its tables in databases trusted and refined, list their columns."""
    layer_root = new_run_dir(spark, "catalog")
    raw = raw_complaints(spark, root)
    env = raw_envelopes(spark, root)
    write_warehouse(cleaning.trusted_complaints(raw), cleaning.trusted_tariffs(env), layer_root)
    return catalog.register_layers(spark, layer_root)


def fact_from_relational_dimensions(spark: SparkSession, root: str, conn: relational.Connection | None = None) -> DataFrame:
    """The fact built from columnar trusted tables and dimensions read back from the database."""
    return publishing.fact_from_relational_dimensions(spark, root, new_run_dir(spark, "relational"), conn or _local_database(spark))


FACT_FROM_RELATIONAL_DIMENSIONS_SQL = FACT_COMPLAINT_INDEX_SQL


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land arriving ranking files and reply documents, rebuild the warehouse, report sizes."""
    run = new_run_dir(spark, "refresh")
    return refresh_with_arrivals(spark, root, run)


def refresh_with_arrivals(spark: SparkSession, root: str, run: str) -> DataFrame:
    """Land the arrivals of ``root`` under ``run`` (once, by checkpoint) and rebuild from raw plus arrivals."""
    ranking = landing.land_ranking_stream(
        spark, table_path(root, "ranking_csv_lines"), f"{run}/raw/arrived_complaints",
        f"{run}/quarantine/ranking_lines", f"{run}/checkpoints/ranking_lines",
    )
    ranking.awaitTermination()
    replies = landing.land_reply_stream(
        spark, table_path(root, "tariff_json_docs"), f"{run}/raw/arrived_tariffs",
        f"{run}/quarantine/tariff_docs", f"{run}/checkpoints/tariff_docs",
    )
    replies.awaitTermination()
    arrived_c = landing.read_batches(spark, f"{run}/raw/arrived_complaints", RAW_COMPLAINT_SCHEMA).select(*RAW_COMPLAINT_COLUMNS)
    arrived_t = landing.read_batches(spark, f"{run}/raw/arrived_tariffs", ENVELOPE_SCHEMA).select(*ENVELOPE_COLUMNS)
    all_c = raw_complaints(spark, root).select(*RAW_COMPLAINT_COLUMNS).unionByName(arrived_c)
    all_t = raw_envelopes(spark, root).select(*ENVELOPE_COLUMNS).unionByName(arrived_t)
    quarantine_rejects(all_c, f"{run}/layers")
    stored = write_warehouse(cleaning.trusted_complaints(all_c), cleaning.trusted_tariffs(all_t), f"{run}/layers")
    counts = row_counts(spark, stored)
    raw_counts = spark.createDataFrame(
        [("raw_complaints", all_c.count()), ("raw_tariffs", all_t.count())], "table_name string, row_count bigint"
    )
    return raw_counts.unionByName(counts)


def _catalog_sql() -> str:
    types = {"ANO": "int", "DATAVIGENCIA": "date", "VALORMAXIMO": "float"}
    types.update({c: "bigint" for c in COUNT_COLUMNS + ["ID_CAT", "ID_IP", "ID_IND", "ID_INST"]})
    tables = {
        ("trusted", "trusted_complaints"): TRUSTED_COMPLAINT_COLUMNS,
        ("trusted", "trusted_tariffs"): TRUSTED_TARIFF_COLUMNS,
        ("refined", "dm_categoria"): ["ID_CAT", "CATEGORIA"],
        ("refined", "dm_tipo"): ["ID_IP", "TIPO"],
        ("refined", "dm_indice"): ["ID_IND", "INDICE"],
        ("refined", "dm_instituicao"): ["ID_INST", "INSTITUIO_FINANCEIRA", "CNPJ_IF"],
        ("refined", "ft_indice_reclamacao"): FACT_COLUMNS,
    }
    rows = [
        f"('{layer}', '{table}', {i + 1}, '{c}', '{types.get(c, 'string')}')"
        for (layer, table), cols in tables.items()
        for i, c in enumerate(cols)
    ]
    return (
        "SELECT layer, table_name, CAST(ordinal AS INTEGER) AS ordinal, column_name, data_type FROM (VALUES "
        + ", ".join(rows)
        + ") AS t(layer, table_name, ordinal, column_name, data_type)"
    )


REGISTER_CATALOG_SQL = _catalog_sql()


def fact_tariffs_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Complaint rows beside the currency tariffs of their key in force at the quarter's end, per service."""
    run = new_run_dir(spark, "in-force")
    complaints = materialize(cleaning.trusted_complaints(raw_complaints(spark, root)), table_path(run, "trusted_complaints"))
    dims = modeling.build_dimensions(complaints, run)
    versions = latest.currency_tariff_versions(raw_envelopes(spark, root))
    return modeling.fact_tariffs_in_force(complaints, versions, dims)


FACT_TARIFFS_IN_FORCE_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    S.ITEMS_CTE,
    S.DIMENSIONS_CTE,
    """
versions AS (
  SELECT cnpj AS CNPJ, codigo_servico AS CODIGOSERVICO, """
    + S.STRICT_DATE_SQL.format(x="data_vigencia")
    + """ AS DATAVIGENCIA,
         CAST(valor_maximo AS FLOAT) AS VALORMAXIMO, fetched_at
  FROM items WHERE trim(upper(tipo_valor)) = 'REAL'
),
v AS (SELECT * FROM versions WHERE DATAVIGENCIA IS NOT NULL AND CODIGOSERVICO IS NOT NULL),
q AS (
  SELECT *, CAST(substr(trim(TRIMESTRE), 1, 1) AS INTEGER) AS quarter FROM trusted_complaints
  WHERE ANO IS NOT NULL AND regexp_matches(trim(TRIMESTRE), '^[1-4]')
),
c AS (SELECT *, CASE WHEN ANO BETWEEN 1 AND 9999 THEN last_day(make_date(ANO, quarter * 3, 1)) END AS qend FROM q),
periods AS (SELECT DISTINCT CNPJ_IF, qend FROM c WHERE qend IS NOT NULL),
cand AS (
  SELECT p.CNPJ_IF, p.qend, v.CODIGOSERVICO, v.VALORMAXIMO, v.DATAVIGENCIA,
         row_number() OVER (PARTITION BY p.CNPJ_IF, p.qend, v.CODIGOSERVICO ORDER BY v.DATAVIGENCIA DESC, v.fetched_at DESC) AS rn
  FROM periods p JOIN v ON v.CNPJ = p.CNPJ_IF AND v.DATAVIGENCIA <= p.qend
)""",
    body="""
SELECT c.ANO, c.TRIMESTRE, dc.ID_CAT, dt.ID_IP, di.ID_INST, dx.ID_IND,
       c.QUANTIDADE_DE_RECLAMAES_REGULADAS_PROCEDENTES, c.QUANTIDADE_DE_RECLAMAES_REGULADAS_OUTRAS,
       c.QUANTIDADE_DE_RECLAMAES_NO_REGULADAS, c.QUANTIDADE_TOTAL_DE_RECLAMAES, c.QUANTIDADE_TOTAL_DE_CLIENTES_CCS_E_SCR,
       c.QUANTIDADE_DE_CLIENTES_CCS, c.QUANTIDADE_DE_CLIENTES_SCR, f.CODIGOSERVICO, f.VALORMAXIMO, f.DATAVIGENCIA
FROM c JOIN (SELECT * FROM cand WHERE rn = 1) f ON f.CNPJ_IF = c.CNPJ_IF AND f.qend = c.qend
LEFT JOIN dm_categoria dc ON upper(c.CATEGORIA) = dc.CATEGORIA
LEFT JOIN dm_tipo dt ON upper(c.TIPO) = dt.TIPO
LEFT JOIN dm_indice dx ON upper(c.NDICE) = dx.INDICE
LEFT JOIN dm_instituicao di ON upper(c.INSTITUIO_FINANCEIRA) = di.INSTITUIO_FINANCEIRA AND c.CNPJ_IF = di.CNPJ_IF""",
)


# --- reports and additions over a stored warehouse ---------------------------------


#: The dashboard's overview of fees by year, category and institution type.
FEES_OVERVIEW = """
SELECT f.ANO, c.CATEGORIA, t.TIPO, count(DISTINCT f.ID_INST) AS n_institutions,
       min(f.VALORMAXIMO) AS min_fee, max(f.VALORMAXIMO) AS max_fee, max(f.DATAVIGENCIA) AS newest_tariff
FROM FT_INDICE_RECLAMACAO f
LEFT JOIN DM_CATEGORIA c ON f.ID_CAT = c.ID_CAT
LEFT JOIN DM_TIPO t ON f.ID_IP = t.ID_IP
GROUP BY f.ANO, c.CATEGORIA, t.TIPO"""


def warehouse_sql_report(spark: SparkSession, root: str, statement: str = FEES_OVERVIEW) -> DataFrame:
    """Result of an SQL statement that may name all seven warehouse tables."""
    complaints, tariffs = cleaning.trusted_complaints(raw_complaints(spark, root)), cleaning.trusted_tariffs(raw_envelopes(spark, root))
    return sql_over_views(spark, statement, **write_warehouse(complaints, tariffs, new_run_dir(spark, "report")))


WAREHOUSE_SQL_REPORT_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE, S.ITEMS_CTE, S.TRUSTED_TARIFFS_CTE, S.DIMENSIONS_CTE,
    "FT_INDICE_RECLAMACAO AS (" + S.fact_select("trusted_tariffs") + ")", body=FEES_OVERVIEW,
)


def fact_over_bucketed_tables(spark: SparkSession, root: str) -> DataFrame:
    """The complaint fact over tables laid out by institution, which later joins and additions read without moving rows."""
    run = new_run_dir(spark, "bucketed")
    complaints = materialize(cleaning.trusted_complaints(raw_complaints(spark, root)), table_path(run, "trusted_complaints"))
    tariffs = materialize(cleaning.trusted_tariffs(raw_envelopes(spark, root)), table_path(run, "trusted_tariffs"))
    stored = BucketedFact(spark, "by_institution_" + run.rsplit("-", 1)[1], f"{run}/by_institution")
    stored.start(modeling.keyed_complaints(complaints, modeling.build_dimensions(complaints, run)), modeling.currency_tariffs(tariffs))
    return stored.fact()


FACT_OVER_BUCKETED_TABLES_SQL = FACT_COMPLAINT_INDEX_SQL


def incremental_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The fact after arriving files were added to an existing warehouse, whose ids stay as they are."""
    path = new_run_dir(spark, "incremental")
    complaints, tariffs = cleaning.trusted_complaints(raw_complaints(spark, root)), cleaning.trusted_tariffs(raw_envelopes(spark, root))
    incremental.start_warehouse(complaints, tariffs, path)
    incremental.apply_arrivals(spark, path, read_table(spark, root, "ranking_csv_lines"), read_table(spark, root, "tariff_json_docs"))
    return incremental.read_warehouse_table(spark, path, FACT_TABLE).select(*FACT_COLUMNS)
