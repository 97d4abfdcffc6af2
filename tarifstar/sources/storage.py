"""Layer storage: reading input tables, writing layer tables, run folders.

Intermediate and published tables live in a shared folder.  On a cluster
that is the folder named by ``spark.checkpoint.dir``; only where it is unset
(local runs, tests) a private temporary folder is created and registered as
the checkpoint folder, so that executors never write machine-local paths.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: the session's checkpoint folder, set here only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="tarifstar-")
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return current


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark).rstrip('/')}/tarifstar/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of a stored table: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of a layer folder."""
    return spark.read.parquet(table_path(root, name))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a shared folder and return the stored copy.

    Cuts the lineage, so later actions and retried tasks read the stored
    rows instead of recomputing (and re-numbering) them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each DataFrame registered as a temporary view under its keyword name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
