"""Complaint-ranking queries: dashboards, rankings, growth and data-quality profiles.

Each function takes a SparkSession and the folder of raw tables and returns
a DataFrame; ``<NAME>_SQL`` constants state the same result in DuckDB's
dialect over the raw tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifstar.functions.numbers import LENIENT_NUMBER_PATTERN, lenient_integer_sql
from tarifstar.operators import cleaning, latest, profiling, ranking, recovery, tariffs
from tarifstar.operators.components import identity_clusters
from tarifstar.plans import sqlparts as S
from tarifstar.plans.warehouse import quarantine_rejects
from tarifstar.schema import COUNT_COLUMNS
from tarifstar.sources.storage import new_run_dir, read_table


def _trusted(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.trusted_complaints(read_table(spark, root, "complaint_ranking_raw"))


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "complaint_ranking_raw")


_SUMS = """count(*) AS n_rows,
  CAST(sum(QUANTIDADE_DE_RECLAMAES_REGULADAS_PROCEDENTES) AS BIGINT) AS upheld,
  CAST(sum(QUANTIDADE_DE_RECLAMAES_REGULADAS_OUTRAS) AS BIGINT) AS regulated_other,
  CAST(sum(QUANTIDADE_DE_RECLAMAES_NO_REGULADAS) AS BIGINT) AS unregulated,
  CAST(sum(QUANTIDADE_TOTAL_DE_RECLAMAES) AS BIGINT) AS total,
  CAST(sum(QUANTIDADE_TOTAL_DE_CLIENTES_CCS_E_SCR) AS BIGINT) AS customers"""


def quarterly_complaints_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Complaint totals per quarter and size category, duplicates once."""
    return ranking.quarterly_complaints(_trusted(spark, root), "CATEGORIA")


QUARTERLY_COMPLAINTS_BY_CATEGORY_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    body=f"SELECT ANO, TRIMESTRE, upper(CATEGORIA) AS CATEGORIA, {_SUMS} FROM (SELECT DISTINCT * FROM trusted_complaints) GROUP BY 1, 2, 3",
)


def quarterly_complaints_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Complaint totals per quarter and institution type, duplicates once."""
    return ranking.quarterly_complaints(_trusted(spark, root), "TIPO")


QUARTERLY_COMPLAINTS_BY_TYPE_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    body=f"SELECT ANO, TRIMESTRE, upper(TIPO) AS TIPO, {_SUMS} FROM (SELECT DISTINCT * FROM trusted_complaints) GROUP BY 1, 2, 3",
)


def institution_quarter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per key, year and quarter: rows, upheld, total and customer base."""
    return ranking.institution_quarter_totals(_trusted(spark, root))


QUARTER_TOTALS_CTE = """
quarter_totals AS (
  SELECT CNPJ_IF, ANO, quarter, count(*) AS n_rows,
         CAST(sum(QUANTIDADE_DE_RECLAMAES_REGULADAS_PROCEDENTES) AS BIGINT) AS upheld,
         CAST(sum(QUANTIDADE_TOTAL_DE_RECLAMAES) AS BIGINT) AS total,
         max(QUANTIDADE_TOTAL_DE_CLIENTES_CCS_E_SCR) AS customers
  FROM quarter_rows GROUP BY 1, 2, 3
)"""

INSTITUTION_QUARTER_TOTALS_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE, S.QUARTER_ROWS_CTE, QUARTER_TOTALS_CTE, body="SELECT * FROM quarter_totals"
)


def top_institutions_by_index(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter, the ten keys with the highest complaint index."""
    return ranking.top_institutions_by_index(_trusted(spark, root), 10)


TOP_INSTITUTIONS_BY_INDEX_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    r"""
q AS (
  SELECT *, CAST(substr(trim(TRIMESTRE), 1, 1) AS INTEGER) AS quarter FROM trusted_complaints
  WHERE ANO IS NOT NULL AND regexp_matches(trim(TRIMESTRE), '^[1-4]')
),
v AS (
  SELECT ANO, quarter, CNPJ_IF, max(CAST(replace(trim(NDICE), ',', '.') AS DOUBLE)) AS index_value
  FROM q WHERE regexp_matches(trim(NDICE), '^\d+,\d+$') GROUP BY 1, 2, 3
),
r AS (SELECT *, row_number() OVER (PARTITION BY ANO, quarter ORDER BY index_value DESC, CNPJ_IF ASC) AS rank FROM v)""",
    body="SELECT ANO, quarter, CAST(rank AS INTEGER) AS rank, CNPJ_IF, index_value FROM r WHERE rank <= 10",
)


def top_institutions_by_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter, the ten keys with the most complaints."""
    return ranking.top_institutions_by_complaints(ranking.institution_quarter_totals(_trusted(spark, root)), 10)


TOP_INSTITUTIONS_BY_COMPLAINTS_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    S.QUARTER_ROWS_CTE,
    QUARTER_TOTALS_CTE,
    "r AS (SELECT *, row_number() OVER (PARTITION BY ANO, quarter ORDER BY total DESC, CNPJ_IF ASC) AS rank FROM quarter_totals)",
    body="SELECT ANO, quarter, CAST(rank AS INTEGER) AS rank, CNPJ_IF, total, upheld FROM r WHERE rank <= 10",
)


def complaint_growth_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Change in total complaints from each key's preceding calendar quarter."""
    return ranking.complaint_growth(ranking.institution_quarter_totals(_trusted(spark, root)))


COMPLAINT_GROWTH_BY_QUARTER_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    S.QUARTER_ROWS_CTE,
    QUARTER_TOTALS_CTE,
    body="""
SELECT a.CNPJ_IF, a.ANO, a.quarter, a.total, b.total AS previous_total, a.total - b.total AS change
FROM quarter_totals a LEFT JOIN quarter_totals b
  ON a.CNPJ_IF = b.CNPJ_IF AND b.ANO * 4 + b.quarter = a.ANO * 4 + a.quarter - 1""",
)


def institution_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Per key: its name spellings and how many members case folding leaves."""
    return ranking.name_variants(_trusted(spark, root))


INSTITUTION_NAME_VARIANTS_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    body="""
SELECT CNPJ_IF,
       coalesce(list_sort(list(DISTINCT INSTITUIO_FINANCEIRA) FILTER (WHERE INSTITUIO_FINANCEIRA IS NOT NULL)), []) AS names,
       count(DISTINCT upper(INSTITUIO_FINANCEIRA)) AS n_upper,
       bool_or(INSTITUIO_FINANCEIRA IS NULL) AS has_null_name, count(*) AS n_rows
FROM trusted_complaints GROUP BY CNPJ_IF""",
)


def approx_distinct_institutions_per_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Per year and quarter: exact rows and an estimate of distinct keys (within 5%)."""
    return ranking.approx_distinct_keys(_trusted(spark, root))


def complaint_rejects(spark: SparkSession, root: str, layer_root: str | None = None) -> DataFrame:
    """Raw rows dropped for a non-numeric key, counted per key text; keeps them as the table ``quarantine/complaint_rejects``."""
    layer_root = layer_root or new_run_dir(spark, "layers")
    quarantine_rejects(_raw(spark, root), layer_root)
    return profiling.rejected_key_counts(read_table(spark, f"{layer_root}/quarantine", "complaint_rejects"))


COMPLAINT_REJECTS_SQL = (
    f"SELECT CNPJ_IF, count(*) AS n_rows FROM complaint_ranking_raw WHERE {lenient_integer_sql('CNPJ_IF')} IS NULL GROUP BY CNPJ_IF"
)


def count_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Null, unparseable and truncated year and count texts, per column."""
    return profiling.cast_failures(_raw(spark, root))


def _cast_failure_sql() -> str:
    parts = []
    for c, bits in [("ANO", 32)] + [(c, 64) for c in COUNT_COLUMNS]:
        v = lenient_integer_sql(c, bits)
        frac = f"length(regexp_extract({c}, '{LENIENT_NUMBER_PATTERN}', 3)) > 0"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {v} IS NULL) AS n_bad, "
            f"count(*) FILTER (WHERE {v} IS NOT NULL AND {frac}) AS n_truncated FROM complaint_ranking_raw"
        )
    return "\nUNION ALL ".join(parts)


COUNT_CAST_FAILURES_SQL = _cast_failure_sql()


def duplicate_ranking_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows landed more than once, identical in every column."""
    return profiling.duplicate_rows(_raw(spark, root))


DUPLICATE_RANKING_ROWS_SQL = "SELECT *, count(*) AS copies FROM complaint_ranking_raw GROUP BY ALL HAVING count(*) >= 2"


def key_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    """Numeric keys written several ways that the warehouse keeps apart."""
    return profiling.key_variants(_trusted(spark, root))


KEY_VARIANT_GROUPS_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    f"k AS (SELECT {lenient_integer_sql('CNPJ_IF')} AS key_value, CNPJ_IF FROM trusted_complaints)",
    body="""
SELECT key_value, list_sort(list(DISTINCT CNPJ_IF)) AS variants, count(*) AS n_rows
FROM k GROUP BY key_value HAVING count(DISTINCT CNPJ_IF) >= 2""",
)


def unmatched_institutions(spark: SparkSession, root: str) -> DataFrame:
    """Trusted keys that never reach the fact for lack of a currency tariff."""
    env = read_table(spark, root, "tariff_envelopes")
    return profiling.unmatched_institutions(_trusted(spark, root), cleaning.trusted_tariffs(env), env)


UNMATCHED_INSTITUTIONS_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    S.ITEMS_CTE,
    S.TRUSTED_TARIFFS_CTE,
    body="""
SELECT CNPJ_IF, count(*) AS n_rows,
       EXISTS (SELECT 1 FROM tariff_envelopes e WHERE e.cnpj = c.CNPJ_IF) AS has_envelope
FROM trusted_complaints c
WHERE NOT EXISTS (SELECT 1 FROM trusted_tariffs t WHERE t.CNPJ = c.CNPJ_IF AND trim(upper(t.TIPOVALOR)) = 'REAL')
GROUP BY CNPJ_IF""",
)


def orphan_tariff_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reply keys that match no trusted complaint key text."""
    return profiling.orphan_tariff_keys(read_table(spark, root, "tariff_envelopes"), _trusted(spark, root))


ORPHAN_TARIFF_KEYS_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    body="""
SELECT cnpj, count(*) AS n_envelopes, CAST(coalesce(sum(len(value)), 0) AS BIGINT) AS n_items
FROM tariff_envelopes e WHERE NOT EXISTS (SELECT 1 FROM trusted_complaints c WHERE c.CNPJ_IF = e.cnpj)
GROUP BY cnpj""",
)


def fee_vs_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly complaint totals beside each key's current currency fee level."""
    totals = ranking.institution_quarter_totals(_trusted(spark, root))
    fees = tariffs.fee_levels(latest.trusted_tariffs_latest(read_table(spark, root, "tariff_envelopes")))
    joined = totals.join(fees, totals["CNPJ_IF"] == fees["CNPJ"])
    return joined.select("CNPJ_IF", "ANO", "quarter", "total", "upheld", "customers", "n_services", "avg_fee")


FEE_VS_COMPLAINTS_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    S.QUARTER_ROWS_CTE,
    QUARTER_TOTALS_CTE,
    S.LATEST_ENVELOPES_CTE,
    S.TRUSTED_TARIFFS_LATEST_CTE,
    """
f AS (
  SELECT CNPJ, count(*) AS n_services, avg(CAST(VALORMAXIMO AS DOUBLE)) AS avg_fee FROM trusted_tariffs_latest
  WHERE trim(upper(TIPOVALOR)) = 'REAL' AND VALORMAXIMO IS NOT NULL GROUP BY CNPJ
)""",
    body="""
SELECT t.CNPJ_IF, t.ANO, t.quarter, t.total, t.upheld, t.customers, f.n_services, f.avg_fee
FROM quarter_totals t JOIN f ON t.CNPJ_IF = f.CNPJ""",
)


def institution_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Key and name variants linked transitively into institution clusters."""
    return identity_clusters(_trusted(spark, root))



def complaint_index_check(spark: SparkSession, root: str) -> DataFrame:
    """Trusted rows whose published complaint index disagrees with upheld complaints per million customers."""
    return ranking.complaint_index_check(_trusted(spark, root))


COMPLAINT_INDEX_CHECK_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    r"""
r AS (
  SELECT CNPJ_IF, ANO, TRIMESTRE, NDICE, CAST(replace(trim(NDICE), ',', '.') AS DOUBLE) AS index_value,
         CASE WHEN QUANTIDADE_TOTAL_DE_CLIENTES_CCS_E_SCR > 0
              THEN QUANTIDADE_DE_RECLAMAES_REGULADAS_PROCEDENTES * 1000000.0 / QUANTIDADE_TOTAL_DE_CLIENTES_CCS_E_SCR END
           AS recomputed_index,
         QUANTIDADE_DE_RECLAMAES_REGULADAS_PROCEDENTES AS upheld, QUANTIDADE_TOTAL_DE_CLIENTES_CCS_E_SCR AS customers
  FROM trusted_complaints WHERE regexp_matches(trim(NDICE), '^\d+,\d+$')
),
c AS (
  SELECT *, CASE WHEN recomputed_index IS NULL THEN 'no_customers'
                 WHEN abs(index_value - recomputed_index) > 0.005 + 1e-9 THEN 'mismatch' END AS reason
  FROM r
)""",
    body="SELECT * FROM c WHERE reason IS NOT NULL",
)


def institution_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Per institution key and name spelling, the quarters in which that spelling was used."""
    return ranking.name_history(_trusted(spark, root))


INSTITUTION_NAME_HISTORY_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    """
p AS (
  SELECT CNPJ_IF, INSTITUIO_FINANCEIRA AS name,
         CAST(ANO AS BIGINT) * 4 + CAST(substr(trim(TRIMESTRE), 1, 1) AS INTEGER) - 1 AS period
  FROM trusted_complaints
  WHERE ANO IS NOT NULL AND regexp_matches(trim(TRIMESTRE), '^[1-4]') AND INSTITUIO_FINANCEIRA IS NOT NULL
),
s AS (
  SELECT CNPJ_IF, name, min(period) AS f, max(period) AS l, count(DISTINCT period) AS n_quarters, count(*) AS n_rows
  FROM p GROUP BY 1, 2
)""",
    body="""
SELECT CNPJ_IF, name, CAST(floor(f / 4) AS INTEGER) AS first_year, CAST(f % 4 + 1 AS INTEGER) AS first_quarter,
       CAST(floor(l / 4) AS INTEGER) AS last_year, CAST(l % 4 + 1 AS INTEGER) AS last_quarter, n_quarters, n_rows
FROM s""",
)


def recover_institution_keys(spark: SparkSession, root: str) -> DataFrame:
    """Registry root of each distinct (key, name) of the raw ranking, from the key or else from the name."""
    return recovery.recover_keys(_raw(spark, root))


_WHITE = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '"

RECOVER_INSTITUTION_KEYS_SQL = f"""
WITH k AS (
  SELECT CNPJ_IF, INSTITUIO_FINANCEIRA, translate(CNPJ_IF, {_WHITE} || './-', '') AS t,
         nullif(trim(upper(INSTITUIO_FINANCEIRA), {_WHITE}), '') AS name
  FROM complaint_ranking_raw
),
r AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{{1,8}}') THEN lpad(t, 8, '0')
                 WHEN regexp_full_match(t, '[0-9]{{14}}') THEN substr(t, 1, 8) END AS own FROM k
),
n AS (SELECT name, min(own) AS by_name FROM r WHERE own IS NOT NULL AND name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT own) = 1)
SELECT CNPJ_IF, INSTITUIO_FINANCEIRA, coalesce(own, by_name) AS root,
       CASE WHEN own IS NOT NULL THEN 'key' WHEN by_name IS NOT NULL THEN 'name' END AS method, count(*) AS n_rows
FROM r LEFT JOIN n ON r.name = n.name GROUP BY ALL"""


def restore_misread_names(spark: SparkSession, root: str) -> DataFrame:
    """Institution names that lost characters to a wrong encoding, with the intact name that fits."""
    return recovery.restore_names(_raw(spark, root))


RESTORE_MISREAD_NAMES_SQL = """
WITH names AS (
  SELECT upper(INSTITUIO_FINANCEIRA) AS name, count(*) AS n_rows FROM complaint_ranking_raw
  WHERE INSTITUIO_FINANCEIRA IS NOT NULL GROUP BY 1
),
d AS (SELECT * FROM names WHERE contains(name, chr(65533))),
places AS (SELECT d.name AS damaged, u.name AS fit, unnest(range(1, length(d.name) + 1)) AS i
           FROM d JOIN names u ON length(u.name) = length(d.name) AND NOT contains(u.name, chr(65533))),
fits AS (
  SELECT damaged, fit FROM places GROUP BY 1, 2
  HAVING bool_and(CASE WHEN substr(damaged, i, 1) = chr(65533) THEN unicode(substr(fit, i, 1)) > 127 ELSE substr(damaged, i, 1) = substr(fit, i, 1) END)
)
SELECT d.name AS damaged, CASE WHEN count(fit) = 1 THEN min(fit) END AS restored, count(fit) AS n_candidates, any_value(d.n_rows) AS n_rows
FROM d LEFT JOIN fits ON fits.damaged = d.name GROUP BY 1"""
