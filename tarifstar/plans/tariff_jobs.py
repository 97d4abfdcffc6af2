"""Tariff queries: latest replies, tariff analytics, reply quality and staging.

Each function takes a SparkSession and the folder of raw tables and returns
a DataFrame; ``<NAME>_SQL`` constants state the same result in DuckDB's
dialect over the raw tables, for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifstar.functions.numbers import lenient_integer_sql
from tarifstar.functions.requests import request_url, stage_label
from tarifstar.functions.times import as_utc_literal
from tarifstar.operators import history, latest, tariffs
from tarifstar.plans import merges
from tarifstar.plans import sqlparts as S
from tarifstar.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, TRUSTED_TARIFF_COLUMNS
from tarifstar.sources import reply_members, staging, tariff_replies, tariff_service
from tarifstar.sources.storage import materialize, new_run_dir, read_table, table_path
from tarifstar.sources.versions import commit, read_versions

# Default list address of the tariff service used when no base is given.
DEFAULT_SERVICE_BASE = "https://tarifas.example.invalid/odata/v1/ListaTarifasPorInstituicao"


def _env(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tariff_envelopes")


def _latest_tariffs(spark: SparkSession, root: str) -> DataFrame:
    return latest.trusted_tariffs_latest(_env(spark, root))


# --- one reply per key ----------------------------------------------------------


def latest_envelope_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Each key's latest successful reply: fetch time, item count, all envelopes."""
    return latest.latest_envelope_per_key(_env(spark, root))


LATEST_ENVELOPE_PER_KEY_SQL = """
SELECT cnpj, max(fetched_at) FILTER (WHERE value IS NOT NULL) AS fetched_at,
       CAST(arg_max(len(value), fetched_at) FILTER (WHERE value IS NOT NULL) AS INTEGER) AS n_items,
       count(DISTINCT fetched_at) AS n_envelopes
FROM tariff_envelopes GROUP BY cnpj HAVING count(value) > 0"""


def trusted_tariffs_latest(spark: SparkSession, root: str) -> DataFrame:
    """Typed tariff rows of each key's latest successful reply."""
    return _latest_tariffs(spark, root)


TRUSTED_TARIFFS_LATEST_SQL = S.with_ctes(
    S.LATEST_ENVELOPES_CTE, S.TRUSTED_TARIFFS_LATEST_CTE, body="SELECT * FROM trusted_tariffs_latest"
)

_LATEST = (S.LATEST_ENVELOPES_CTE, S.TRUSTED_TARIFFS_LATEST_CTE)


def max_fee_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Per service: currency fee spread across keys (latest replies)."""
    return tariffs.max_fee_by_service(_latest_tariffs(spark, root))


MAX_FEE_BY_SERVICE_SQL = S.with_ctes(
    *_LATEST,
    body="""
SELECT CODIGOSERVICO, count(DISTINCT CNPJ) AS n_keys, min(VALORMAXIMO) AS min_fee, max(VALORMAXIMO) AS max_fee,
       avg(CAST(VALORMAXIMO AS DOUBLE)) AS avg_fee, count(*) FILTER (WHERE VALORMAXIMO = 0) AS n_zero
FROM trusted_tariffs_latest WHERE trim(upper(TIPOVALOR)) = 'REAL' AND VALORMAXIMO IS NOT NULL
GROUP BY CODIGOSERVICO""",
)


def institution_fee_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per key: its currency-typed services, free and unpriced ones, top and mean fee."""
    return tariffs.institution_fee_profile(_latest_tariffs(spark, root))


INSTITUTION_FEE_PROFILE_SQL = S.with_ctes(
    *_LATEST,
    body="""
SELECT CNPJ, count(*) AS n_services, count(*) FILTER (WHERE VALORMAXIMO = 0) AS n_free,
       count(*) FILTER (WHERE VALORMAXIMO IS NULL) AS n_unpriced, max(VALORMAXIMO) AS max_fee,
       avg(CAST(VALORMAXIMO AS DOUBLE)) AS avg_fee
FROM trusted_tariffs_latest WHERE trim(upper(TIPOVALOR)) = 'REAL' GROUP BY CNPJ""",
)


def tariff_effective_years(spark: SparkSession, root: str) -> DataFrame:
    """Latest-reply tariffs per effective year."""
    return tariffs.effective_years(_latest_tariffs(spark, root))


TARIFF_EFFECTIVE_YEARS_SQL = S.with_ctes(
    *_LATEST,
    body="""
SELECT CAST(year(DATAVIGENCIA) AS INTEGER) AS year, count(*) AS n_items, count(DISTINCT CNPJ) AS n_keys,
       count(*) FILTER (WHERE trim(upper(TIPOVALOR)) = 'REAL') AS n_real
FROM trusted_tariffs_latest GROUP BY 1""",
)


def fee_type_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of latest-reply tariffs per normalised fee type, with its spellings."""
    return tariffs.fee_type_shares(_latest_tariffs(spark, root))


FEE_TYPE_SHARES_SQL = S.with_ctes(
    *_LATEST,
    """
g AS (
  SELECT trim(upper(TIPOVALOR)) AS fee_type,
         coalesce(list_sort(list(DISTINCT TIPOVALOR) FILTER (WHERE TIPOVALOR IS NOT NULL)), []) AS spellings,
         count(*) AS n_items
  FROM trusted_tariffs_latest GROUP BY 1
)""",
    body="SELECT fee_type, spellings, n_items, n_items / sum(n_items) OVER () AS share FROM g",
)


def approx_fee_quantiles_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Per service: exact fee count and approximate median, p90 and p99 (latest replies)."""
    return tariffs.approx_fee_quantiles(_latest_tariffs(spark, root))


# --- all replies ------------------------------------------------------------------


def service_code_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every service code with its descriptions and how widely it is offered."""
    return tariffs.service_code_catalog(_env(spark, root))


SERVICE_CODE_CATALOG_SQL = S.with_ctes(
    S.ITEMS_CTE,
    body="""
SELECT codigo_servico,
       coalesce(list_sort(list(DISTINCT servico) FILTER (WHERE servico IS NOT NULL)), []) AS descriptions,
       count(DISTINCT cnpj) AS n_keys, count(*) AS n_items,
       count(*) FILTER (WHERE trim(upper(tipo_valor)) = 'REAL') AS n_real
FROM items GROUP BY codigo_servico""",
)


def tariff_date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Items whose effective date text does not parse as a real yyyy-MM-dd date."""
    return tariffs.date_rejects(_env(spark, root))


TARIFF_DATE_REJECTS_SQL = S.with_ctes(
    S.ITEMS_CTE,
    body="SELECT cnpj, fetched_at, codigo_servico, data_vigencia FROM items WHERE data_vigencia IS NOT NULL AND "
    + S.STRICT_DATE_SQL.format(x="data_vigencia")
    + " IS NULL",
)


def empty_reply_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose successful replies were all empty."""
    return tariffs.empty_reply_keys(_env(spark, root))


EMPTY_REPLY_KEYS_SQL = """
SELECT cnpj, count(*) FILTER (WHERE value IS NOT NULL AND len(value) = 0) AS n_empty,
       count(*) FILTER (WHERE value IS NULL) AS n_errors
FROM tariff_envelopes GROUP BY cnpj
HAVING count(*) FILTER (WHERE value IS NOT NULL AND len(value) = 0) > 0 AND count(*) FILTER (WHERE len(value) > 0) = 0"""


def unit_spelling_groups(spark: SparkSession, root: str) -> DataFrame:
    """Charging-unit spellings grouped by canonical form."""
    return tariffs.unit_spelling_groups(_env(spark, root))


UNIT_SPELLING_GROUPS_SQL = S.with_ctes(
    S.ITEMS_CTE,
    r"""
u AS (
  SELECT unidade, regexp_replace(regexp_replace(strip_accents(lower(unidade)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS canonical
  FROM items WHERE unidade IS NOT NULL
)""",
    body="SELECT canonical, list_sort(list(DISTINCT unidade)) AS spellings, count(*) AS n_items FROM u GROUP BY canonical",
)


def fee_changes_between_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Services whose fee or date changed between successive fetches of a key."""
    return tariffs.fee_changes(_env(spark, root))


FEE_CHANGES_BETWEEN_FETCHES_SQL = S.with_ctes(
    S.ITEMS_CTE,
    """
p AS (
  SELECT cnpj, fetched_at, lag(fetched_at) OVER (PARTITION BY cnpj ORDER BY fetched_at) AS prev
  FROM (SELECT DISTINCT cnpj, fetched_at FROM tariff_envelopes WHERE value IS NOT NULL)
)""",
    body="""
SELECT c.cnpj, c.codigo_servico, p.prev AS previous_fetched_at, c.fetched_at, o.valor_maximo AS old_fee,
       c.valor_maximo AS new_fee, o.data_vigencia AS old_date, c.data_vigencia AS new_date
FROM items c JOIN p ON c.cnpj = p.cnpj AND c.fetched_at = p.fetched_at
JOIN items o ON o.cnpj = c.cnpj AND o.fetched_at = p.prev AND o.codigo_servico = c.codigo_servico
WHERE c.valor_maximo IS DISTINCT FROM o.valor_maximo OR c.data_vigencia IS DISTINCT FROM o.data_vigencia""",
)


def tariff_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity periods of every tariff: since when and until when the fetches showed it unchanged."""
    return history.price_history(_env(spark, root))


TARIFF_PRICE_HISTORY_SQL = S.with_ctes(
    S.ITEMS_CTE,
    """
fetches AS (
  SELECT cnpj, fetched_at, row_number() OVER w AS seq, lead(fetched_at) OVER w AS following
  FROM (SELECT DISTINCT cnpj, fetched_at FROM tariff_envelopes WHERE value IS NOT NULL) WINDOW w AS (PARTITION BY cnpj ORDER BY fetched_at)
)""",
    f"seen AS (SELECT DISTINCT * FROM ({S.TRUSTED_TARIFF_SELECT}, fetched_at FROM items))",
    f"""
runs AS (
  SELECT s.*, f.following, f.seq - row_number() OVER (PARTITION BY {", ".join(f"s.{c}" for c in TRUSTED_TARIFF_COLUMNS)} ORDER BY f.seq) AS run
  FROM seen s JOIN fetches f ON s.CNPJ = f.cnpj AND s.fetched_at = f.fetched_at
)""",
    body=f"""
SELECT {", ".join(TRUSTED_TARIFF_COLUMNS)}, min(fetched_at) AS valid_from,
       CASE WHEN count(following) = count(*) THEN max(following) END AS valid_to, count(*) AS n_fetches
FROM runs GROUP BY {", ".join(TRUSTED_TARIFF_COLUMNS)}, run""",
)


def duplicate_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Repeated fetches per key and how many distinct contents they returned."""
    return tariffs.duplicate_envelopes(_env(spark, root))


def fee_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per service and quarter: keys whose fee changed between fetches, rises, falls and the median change."""
    return tariffs.fee_change_summary(tariffs.fee_changes(_env(spark, root)))


DUPLICATE_ENVELOPES_SQL = """
SELECT cnpj, count(*) AS n_envelopes, count(*) FILTER (WHERE value IS NULL) AS n_errors,
       count(DISTINCT list_sort(value)) AS n_contents, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM tariff_envelopes GROUP BY cnpj HAVING count(*) >= 2"""


# --- fetch and staging --------------------------------------------------------------


def tariff_fetch_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw key texts the tariff fetch requests, with how many raw rows carry each."""
    return latest.fetch_keys(read_table(spark, root, "complaint_ranking_raw"))


TARIFF_FETCH_KEYS_SQL = (
    "SELECT CNPJ_IF, count(*) AS n_rows FROM complaint_ranking_raw "
    f"WHERE {lenient_integer_sql('CNPJ_IF', 32)} IS NOT NULL GROUP BY CNPJ_IF"
)


def tariff_request_urls(spark: SparkSession, root: str, base: str = DEFAULT_SERVICE_BASE) -> DataFrame:
    """Request address of each fetchable key."""
    keys = latest.fetch_keys(read_table(spark, root, "complaint_ranking_raw"))
    return keys.select("CNPJ_IF", request_url(base, "CNPJ_IF").alias("url"))


TARIFF_REQUEST_URLS_SQL = (
    f"SELECT CNPJ_IF, '{DEFAULT_SERVICE_BASE}(PessoaFisicaOuJuridica=@PessoaFisicaOuJuridica,CNPJ=@CNPJ)"
    "?@PessoaFisicaOuJuridica=''J''&@CNPJ=''' || url_encode(CNPJ_IF) || '''&$top=100&$format=json' AS url "
    "FROM complaint_ranking_raw "
    f"WHERE {lenient_integer_sql('CNPJ_IF', 32)} IS NOT NULL GROUP BY CNPJ_IF"
)


def stage_labels(spark: SparkSession, root: str) -> DataFrame:
    """Staging name of each landed reply: key, '__', fetch second in UTC."""
    env = _env(spark, root)
    return env.select("cnpj", "fetched_at", stage_label("cnpj", "fetched_at").alias("stage_label"))


STAGE_LABELS_SQL = "SELECT cnpj, fetched_at, cnpj || '__' || strftime(fetched_at, '%Y%m%d_%H%M%S') AS stage_label FROM tariff_envelopes"


def stage_envelopes_json(spark: SparkSession, root: str) -> DataFrame:
    """Replace a staging area with the replies as JSON documents and read them back."""
    return staging.stage_json(_env(spark, root), new_run_dir(spark, "stage") + "/api")


STAGE_ENVELOPES_JSON_SQL = "SELECT odata_context, cnpj, value, fetched_at FROM tariff_envelopes"


def ingest_audit_columns(spark: SparkSession, root: str, at: datetime | None = None) -> DataFrame:
    """Replies with the ingest date and time (now unless given)."""
    return staging.with_audit_columns(_env(spark, root), at)


# Ingest times of the two batches the history example appends.
HISTORY_AT1 = datetime(2025, 1, 1, 12, 0, 0, tzinfo=timezone.utc)
HISTORY_AT2 = datetime(2025, 1, 2, 12, 0, 0, tzinfo=timezone.utc)


def append_tariffs_by_ingest_date(
    spark: SparkSession, root: str, at1: datetime = HISTORY_AT1, at2: datetime = HISTORY_AT2
) -> DataFrame:
    """Append the replies to an empty history table twice, on two ingest dates."""
    target = new_run_dir(spark, "history") + "/tariff_history"
    env = _env(spark, root)
    staging.append_by_ingest_date(env, target, at1)
    staging.append_by_ingest_date(env, target, at2)
    return staging.read_history(spark, target)


APPEND_TARIFFS_BY_INGEST_DATE_SQL = """
SELECT odata_context, cnpj, value, fetched_at, DATE '2025-01-01' AS "DATE", TIMESTAMPTZ '2025-01-01 12:00:00+00' AS TIME_STAMP FROM tariff_envelopes
UNION ALL
SELECT odata_context, cnpj, value, fetched_at, DATE '2025-01-02', TIMESTAMPTZ '2025-01-02 12:00:00+00' FROM tariff_envelopes"""



def upsert_latest_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """Merge the newly staged replies into the latest-tariff table built from the landed replies.

    The table of newest items per (key, service) is first built from the
    landed envelopes in a fresh run folder; the staged documents are then
    landed and merged in place, rewriting only the key buckets they touch.
    """
    path = new_run_dir(spark, "latest") + "/latest_tariffs"
    merges.store_latest_items(_env(spark, root), path)
    batch = tariff_replies.envelopes_of(tariff_replies.land_replies(read_table(spark, root, "tariff_json_docs")))
    merges.upsert_latest_items(spark, path, batch)
    return merges.read_latest_items(spark, path)


LATEST_ITEMS_BODY = (
    "SELECT cnpj AS CNPJ, codigo_servico AS CODIGOSERVICO, fetched_at, "
    + S.STRICT_DATE_SQL.format(x="data_vigencia")
    + """ AS DATAVIGENCIA, periodicidade AS PERIODICIDADE, servico AS SERVICO, tipo_valor AS TIPOVALOR,
       unidade AS UNIDADE, CAST(valor_maximo AS FLOAT) AS VALORMAXIMO
FROM (SELECT *, row_number() OVER (PARTITION BY cnpj, codigo_servico ORDER BY fetched_at DESC) AS rn FROM all_items)
WHERE rn = 1"""
)

STREAM_LATEST_TARIFFS_SQL = S.with_ctes(S.ITEMS_CTE, "all_items AS (SELECT * FROM items)", body=LATEST_ITEMS_BODY)


def fetch_and_land(
    raw_complaints: DataFrame,
    stage_path: str,
    base: str = DEFAULT_SERVICE_BASE,
    transport: tariff_service.Transport | None = None,
    partitions: int = 8,
    failed_path: str | None = None,
    backoff: float = 0.5,
    layer_root: str | None = None,
) -> DataFrame:
    """Fetch the tariff list of every key passing the 32-bit probe, stage the replies, land them.

    The staging folder is replaced with this fetch's documents (one row per
    reply, many per file); the returned envelopes are read from the staged
    copy, so retried or repeated actions never repeat requests.  A request that
    fails for good stops the job.  With ``failed_path``, such keys are stored
    there with their status and address instead, and the others are landed.  With
    ``layer_root``, the envelopes are written there as the raw tariffs table.
    """
    keys = latest.fetch_keys(raw_complaints)
    replies = tariff_service.fetch_replies(
        keys, "CNPJ_IF", base, transport, partitions, backoff=backoff, report_failures=failed_path is not None
    )
    if failed_path is not None:
        replies = materialize(replies, f"{failed_path}_replies")
        materialize(replies.where("body is null").select("cnpj", "url", "status", "fetched_at"), failed_path)
        replies = replies.where("body is not null")
    landed = tariff_replies.land_replies(materialize(tariff_service.as_staged_documents(replies), stage_path))
    return materialize(landed, table_path(layer_root, "tariff_envelopes")) if layer_root else landed


def reply_member_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every member that the staged replies contain, with its types, and whether landing reads it."""
    return reply_members.member_inventory(read_table(spark, root, "tariff_json_docs"))


def due_keys(raw_complaints: DataFrame, envelopes: DataFrame, at: datetime, max_age: timedelta) -> DataFrame:
    """Fetchable keys (CNPJ_IF) without a successful reply that is at most ``max_age`` old at ``at``, with the last one's time."""
    answered = envelopes.where(F.col("value").isNotNull()).groupBy(F.col("cnpj").alias("CNPJ_IF")).agg(F.max("fetched_at").alias("last_fetched_at"))
    keys = latest.fetch_keys(raw_complaints).select("CNPJ_IF").join(answered, "CNPJ_IF", "left")
    last = F.unix_micros("last_fetched_at")
    return keys.where(last.isNull() | (last < F.unix_micros(as_utc_literal(at)) - F.lit(max_age // timedelta(microseconds=1))))


def refetch_due(
    raw_complaints: DataFrame,
    envelopes: DataFrame,
    path: str,
    at: datetime,
    max_age: timedelta = timedelta(days=365),
    base: str = DEFAULT_SERVICE_BASE,
    transport: tariff_service.Transport | None = None,
    rounds: int = 4,
    retries: int = 8,
    backoff: float = 0.5,
) -> DataFrame:
    """Fetch the tariffs of due keys only, and add the replies to the raw tariffs at ``path``.

    Keys are asked for in ``rounds``, each stored before the next.  So a run that is
    repeated after a stop asks only for keys that are still due; ``envelopes`` are those
    from before, and what is stored at ``path`` counts as well.  Returns each key that was
    due with its tariffs, null where the service gave no good reply; the table
    ``<path>/failed`` lists these keys with status and address.
    """
    spark = raw_complaints.sparkSession
    known = envelopes.select(*ENVELOPE_COLUMNS).unionByName(read_refetched(spark, path))
    run = new_run_dir(spark, "refetch")
    due = materialize(due_keys(raw_complaints, known, at, max_age), f"{run}/due")
    for i in range(rounds):
        part = due.where(F.pmod(F.xxhash64("CNPJ_IF"), F.lit(rounds)) == i)
        replies = tariff_service.fetch_replies(part, "CNPJ_IF", base, transport, retries=retries, backoff=backoff, report_failures=True)
        # Stored first, so that nothing is asked for twice.
        replies = materialize(replies, f"{run}/replies/round={i}")
        landed = tariff_replies.land_replies(tariff_service.as_staged_documents(replies.where("body is not null")))
        commit(landed.where("value is not null").select(*ENVELOPE_COLUMNS), path)
    asked = spark.read.parquet(f"{run}/replies")
    materialize(asked.where("body is null").select("cnpj", "url", "status", "fetched_at"), f"{path}/failed")
    answered = latest.latest_envelopes(read_refetched(spark, path)).select(F.col("cnpj").alias("CNPJ_IF"), "value")
    return due.join(answered, "CNPJ_IF", "left")


def read_refetched(spark: SparkSession, path: str) -> DataFrame:
    """Raw tariff envelopes that :func:`refetch_due` has stored."""
    return read_versions(spark, path, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ENVELOPE_SCHEMA))
