"""Names and declared schemas of the warehouse tables.

The warehouse has three layers: raw (landed text), trusted (typed) and
refined (a star schema).  Column names of the complaint ranking are the
source header names after the header rule in
:func:`tarifstar.functions.text.normalize_header`.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header of a ranking file as published, in source order.  The trailing ';'
# of every line yields a fifteenth, empty field.
STANDARD_HEADER = [
    "Ano",
    "Trimestre",
    "Categoria",
    "Tipo",
    "CNPJ IF",
    "Instituição financeira",
    "Índice",
    "Quantidade de reclamações reguladas procedentes",
    "Quantidade de reclamações reguladas - outras",
    "Quantidade de reclamações não reguladas",
    "Quantidade total de reclamações",
    "Quantidade total de clientes - CCS e SCR",
    "Quantidade de clientes - CCS",
    "Quantidade de clientes - SCR",
    "",
]

# Raw complaint columns: the header rule applied to STANDARD_HEADER.
RAW_COMPLAINT_COLUMNS = [
    "ANO",
    "TRIMESTRE",
    "CATEGORIA",
    "TIPO",
    "CNPJ_IF",
    "INSTITUIO_FINANCEIRA",
    "NDICE",
    "QUANTIDADE_DE_RECLAMAES_REGULADAS_PROCEDENTES",
    "QUANTIDADE_DE_RECLAMAES_REGULADAS_OUTRAS",
    "QUANTIDADE_DE_RECLAMAES_NO_REGULADAS",
    "QUANTIDADE_TOTAL_DE_RECLAMAES",
    "QUANTIDADE_TOTAL_DE_CLIENTES_CCS_E_SCR",
    "QUANTIDADE_DE_CLIENTES_CCS",
    "QUANTIDADE_DE_CLIENTES_SCR",
    "C14",
]

# The seven complaint and customer counts, in source order.
COUNT_COLUMNS = RAW_COMPLAINT_COLUMNS[7:14]
UPHELD, REGULATED_OTHER, UNREGULATED, TOTAL, CUSTOMERS = COUNT_COLUMNS[:5]
EMPTY_COLUMN = "C14"

RAW_COMPLAINT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_COMPLAINT_COLUMNS]
)

TRUSTED_COMPLAINT_COLUMNS = RAW_COMPLAINT_COLUMNS[:14]

# Tariff item as landed (snake case), and the JSON member each field comes from.
ITEM_FIELDS = [
    ("codigo_servico", "CodigoServico", T.StringType()),
    ("servico", "Servico", T.StringType()),
    ("unidade", "Unidade", T.StringType()),
    ("data_vigencia", "DataVigencia", T.StringType()),
    ("valor_maximo", "ValorMaximo", T.DoubleType()),
    ("tipo_valor", "TipoValor", T.StringType()),
    ("periodicidade", "Periodicidade", T.StringType()),
]

ITEM_SCHEMA = T.StructType([T.StructField(n, t, True) for n, _, t in ITEM_FIELDS])

# Landed tariff envelope: one fetched reply of the tariff service.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("odata_context", T.StringType(), True),
        T.StructField("cnpj", T.StringType(), True),
        T.StructField("value", T.ArrayType(ITEM_SCHEMA, True), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# The reply document as the service writes it (member names as sent).
REPLY_ITEM_SCHEMA = T.StructType([T.StructField(m, t, True) for _, m, t in ITEM_FIELDS])
REPLY_SCHEMA = T.StructType(
    [
        T.StructField("@odata.context", T.StringType(), True),
        T.StructField("cnpj", T.StringType(), True),
        T.StructField("value", T.ArrayType(REPLY_ITEM_SCHEMA, True), True),
    ]
)

TRUSTED_TARIFF_COLUMNS = [
    "CNPJ",
    "CODIGOSERVICO",
    "DATAVIGENCIA",
    "PERIODICIDADE",
    "SERVICO",
    "TIPOVALOR",
    "UNIDADE",
    "VALORMAXIMO",
]

LATEST_TARIFF_COLUMNS = ["CNPJ", "CODIGOSERVICO", "fetched_at"] + TRUSTED_TARIFF_COLUMNS[2:]

FACT_COLUMNS = (
    ["ANO", "TRIMESTRE", "ID_CAT", "ID_IP", "ID_INST", "ID_IND"]
    + COUNT_COLUMNS
    + ["VALORMAXIMO", "DATAVIGENCIA"]
)

# Table names of the trusted and refined layers, in build order.
TRUSTED_TABLES = ["trusted_complaints", "trusted_tariffs"]
DIMENSION_TABLES = ["DM_CATEGORIA", "DM_TIPO", "DM_INDICE", "DM_INSTITUICAO"]
FACT_TABLE = "FT_INDICE_RECLAMACAO"
WAREHOUSE_TABLES = TRUSTED_TABLES + DIMENSION_TABLES + [FACT_TABLE]

# Fee type of a currency-priced tariff, after upper-casing and trimming.
CURRENCY_FEE_TYPE = "REAL"
