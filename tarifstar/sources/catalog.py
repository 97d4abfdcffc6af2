"""Registering stored layer tables in the Spark catalog, one database per layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarifstar.schema import DIMENSION_TABLES, FACT_TABLE, TRUSTED_TABLES
from tarifstar.sources.storage import table_path

LAYERS = {"trusted": TRUSTED_TABLES, "refined": DIMENSION_TABLES + [FACT_TABLE]}


def register_layers(spark: SparkSession, layer_root: str, layers: dict[str, list[str]] | None = None) -> DataFrame:
    """Create the layer databases if absent, point one table at each stored folder, list columns.

    Tables are external: they name the stored folders, so dropping and
    re-creating an entry (re-registering) never touches the data.  Returns
    one row per column: layer, lower-case table name, 1-based ordinal,
    column name and simple type name.
    """
    layers = layers or LAYERS
    rows = []
    for layer, tables in layers.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{layer_root}/_catalog/{layer}.db'")
        for table in tables:
            name = f"{layer}.{table.lower()}"
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.catalog.createTable(name, path=table_path(layer_root, table), source="parquet")
            for i, col in enumerate(spark.catalog.listColumns(table.lower(), layer)):
                rows.append((layer, table.lower(), i + 1, col.name, col.dataType))
    return spark.createDataFrame(rows, "layer string, table_name string, ordinal int, column_name string, data_type string")
