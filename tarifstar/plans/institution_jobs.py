"""Jobs about institutions: their names over time, misspellings, activity and the corrected ranking.

Each function takes a SparkSession and the folder of raw tables and returns a
DataFrame.  Where SQL can state the result, a ``<NAME>_SQL`` constant does so in
DuckDB's dialect, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifstar.operators import cleaning, names, recovery
from tarifstar.plans import period_summaries
from tarifstar.plans import sqlparts as S
from tarifstar.sources import ranking_files
from tarifstar.sources.storage import materialize, new_run_dir, read_table, table_path

#: The institution dimension with the validity periods of names.
NAME_VERSIONS_TABLE = "DM_INSTITUICAO_HISTORICO"


def _trusted(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.trusted_complaints(read_table(spark, root, "complaint_ranking_raw"))


def complaints_with_valid_names(spark: SparkSession, root: str) -> DataFrame:
    """Each complaint row with the name its institution had in that quarter; writes the dimension of names."""
    complaints = _trusted(spark, root)
    versions = materialize(names.name_versions(complaints), table_path(new_run_dir(spark, "names"), NAME_VERSIONS_TABLE))
    return names.with_valid_names(complaints, versions)


COMPLAINTS_WITH_VALID_NAMES_SQL = S.with_ctes(
    S.TRUSTED_COMPLAINTS_CTE,
    """
placed AS (
  SELECT *, CASE WHEN regexp_matches(trim(TRIMESTRE), '^[1-4]') THEN CAST(substr(trim(TRIMESTRE), 1, 1) AS INTEGER) END AS quarter,
         CAST(ANO AS BIGINT) * 10 + quarter AS code
  FROM trusted_complaints
),
named AS (
  SELECT CNPJ_IF, code, upper(INSTITUIO_FINANCEIRA) AS name, count(*) AS n FROM placed
  WHERE INSTITUIO_FINANCEIRA IS NOT NULL AND code IS NOT NULL GROUP BY 1, 2, 3
),
chosen AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY CNPJ_IF, code ORDER BY n DESC, name) = 1),
starts AS (SELECT * FROM chosen QUALIFY lag(name) OVER (PARTITION BY CNPJ_IF ORDER BY code) IS DISTINCT FROM name),
versions AS (SELECT CNPJ_IF, name, code AS valid_from, lead(code) OVER (PARTITION BY CNPJ_IF ORDER BY code) AS valid_until FROM starts)""",
    body="""
SELECT p.CNPJ_IF, p.ANO, p.quarter, p.INSTITUIO_FINANCEIRA AS reported_name, p.QUANTIDADE_TOTAL_DE_RECLAMAES AS total,
       v.name AS valid_name, v.valid_from, v.valid_until
FROM placed p LEFT JOIN versions v
  ON p.CNPJ_IF = v.CNPJ_IF AND p.code >= v.valid_from AND (v.valid_until IS NULL OR p.code < v.valid_until)""",
)


def misspelt_institution_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of institution names that are one or two edits apart."""
    return names.misspelt_names(_trusted(spark, root))


def active_institutions_over_periods(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter: how many institutions reported within a year, and since the start, from stored summaries."""
    path = new_run_dir(spark, "summaries")
    period_summaries.add_summaries(_trusted(spark, root), path)
    return period_summaries.active_institutions_by_quarter(spark, path)


def consolidated_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ranking with one line per institution and quarter, after corrections, repeats and key spellings are settled."""
    landed = read_table(spark, root, "complaint_ranking_raw")
    return recovery.consolidate(landed, ranking_files.land_lines(read_table(spark, root, "ranking_csv_lines")))
