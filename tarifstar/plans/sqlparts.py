"""Shared pieces of the DuckDB SQL that states what the warehouse queries return.

These statements are the executable specification used by the tests: each
query of the library has, where its result can be stated in SQL, a
constant ``<NAME>_SQL`` beside its code, written over the input tables
registered as views under their own names.
"""

from __future__ import annotations

from tarifstar.functions.numbers import lenient_integer_sql
from tarifstar.schema import COUNT_COLUMNS

_counts = ",\n  ".join(f"COALESCE({lenient_integer_sql(c)}, 0) AS {c}" for c in COUNT_COLUMNS)

# Trusted complaints in DuckDB: lenient casts, zero-filled counts, numeric keys.
TRUSTED_COMPLAINTS_CTE = f"""
trusted_complaints AS (
  SELECT {lenient_integer_sql('ANO', 32)} AS ANO, TRIMESTRE, CATEGORIA, TIPO, CNPJ_IF,
  INSTITUIO_FINANCEIRA, NDICE,
  {_counts}
  FROM complaint_ranking_raw
  WHERE {lenient_integer_sql('CNPJ_IF')} IS NOT NULL
)"""

STRICT_DATE_SQL = (
    "CASE WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
    "THEN CAST(TRY_STRPTIME({x}, '%Y-%m-%d') AS DATE) END"
)

# Every tariff item with its envelope's key and fetch time.
ITEMS_CTE = """
items AS (
  SELECT cnpj, fetched_at, odata_context, i.codigo_servico, i.servico, i.unidade, i.data_vigencia,
         i.valor_maximo, i.tipo_valor, i.periodicidade
  FROM (SELECT cnpj, fetched_at, odata_context, unnest(value) AS i FROM tariff_envelopes)
)"""

TRUSTED_TARIFF_SELECT = (
    "SELECT cnpj AS CNPJ, codigo_servico AS CODIGOSERVICO, "
    + STRICT_DATE_SQL.format(x="data_vigencia")
    + " AS DATAVIGENCIA, periodicidade AS PERIODICIDADE, servico AS SERVICO, tipo_valor AS TIPOVALOR, "
    "unidade AS UNIDADE, CAST(valor_maximo AS FLOAT) AS VALORMAXIMO"
)

TRUSTED_TARIFFS_CTE = f"""
trusted_tariffs AS (
  {TRUSTED_TARIFF_SELECT} FROM items
)"""

# Each key's latest envelope with a non-null value.
LATEST_ENVELOPES_CTE = """
latest_envelopes AS (
  SELECT cnpj, fetched_at, value FROM (
    SELECT cnpj, fetched_at, value,
           row_number() OVER (PARTITION BY cnpj ORDER BY fetched_at DESC) AS rn
    FROM tariff_envelopes WHERE value IS NOT NULL)
  WHERE rn = 1
)"""

TRUSTED_TARIFFS_LATEST_CTE = f"""
latest_items AS (
  SELECT cnpj, fetched_at, i.codigo_servico, i.servico, i.unidade, i.data_vigencia,
         i.valor_maximo, i.tipo_valor, i.periodicidade
  FROM (SELECT cnpj, fetched_at, unnest(value) AS i FROM latest_envelopes)
),
trusted_tariffs_latest AS (
  {TRUSTED_TARIFF_SELECT} FROM latest_items
)"""

DIMENSIONS_CTE = """
dm_categoria AS (
  SELECT CAST(row_number() OVER (ORDER BY CATEGORIA ASC NULLS FIRST) - 1 AS BIGINT) AS ID_CAT, CATEGORIA
  FROM (SELECT DISTINCT upper(CATEGORIA) AS CATEGORIA FROM trusted_complaints)
),
dm_tipo AS (
  SELECT CAST(row_number() OVER (ORDER BY TIPO ASC NULLS FIRST) - 1 AS BIGINT) AS ID_IP, TIPO
  FROM (SELECT DISTINCT upper(TIPO) AS TIPO FROM trusted_complaints)
),
dm_indice AS (
  SELECT CAST(row_number() OVER (ORDER BY INDICE ASC) - 1 AS BIGINT) AS ID_IND, INDICE
  FROM (SELECT DISTINCT upper(NDICE) AS INDICE FROM trusted_complaints WHERE NDICE IS NOT NULL)
),
dm_instituicao AS (
  SELECT CAST(row_number() OVER (ORDER BY INSTITUIO_FINANCEIRA ASC NULLS FIRST, CNPJ_IF ASC NULLS FIRST) - 1 AS BIGINT)
         AS ID_INST, INSTITUIO_FINANCEIRA, CNPJ_IF
  FROM (SELECT DISTINCT upper(INSTITUIO_FINANCEIRA) AS INSTITUIO_FINANCEIRA, CNPJ_IF FROM trusted_complaints)
)"""


def fact_select(tariffs: str) -> str:
    """The fact over trusted complaints, the dimensions and a tariff relation."""
    counts = ", ".join(f"c.{x}" for x in COUNT_COLUMNS)
    return f"""
SELECT c.ANO, c.TRIMESTRE, dc.ID_CAT, dt.ID_IP, di.ID_INST, dx.ID_IND, {counts},
       t.VALORMAXIMO, t.DATAVIGENCIA
FROM trusted_complaints c
JOIN {tariffs} t ON c.CNPJ_IF = t.CNPJ
LEFT JOIN dm_categoria dc ON upper(c.CATEGORIA) = dc.CATEGORIA
LEFT JOIN dm_tipo dt ON upper(c.TIPO) = dt.TIPO
LEFT JOIN dm_indice dx ON upper(c.NDICE) = dx.INDICE
LEFT JOIN dm_instituicao di ON upper(c.INSTITUIO_FINANCEIRA) = di.INSTITUIO_FINANCEIRA AND c.CNPJ_IF = di.CNPJ_IF
WHERE trim(upper(t.TIPOVALOR)) = 'REAL'"""


# Trusted complaints with exact duplicate rows once, year and quarter number.
QUARTER_ROWS_CTE = """
distinct_complaints AS (SELECT DISTINCT * FROM trusted_complaints),
quarter_rows AS (
  SELECT *, CAST(substr(trim(TRIMESTRE), 1, 1) AS INTEGER) AS quarter
  FROM distinct_complaints
  WHERE ANO IS NOT NULL AND regexp_matches(trim(TRIMESTRE), '^[1-4]')
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body
