"""Complaints and tariffs laid out by institution key, so that the fact is joined where its rows lie.

Both sides are stored as catalog tables bucketed by key.  Rows are moved once, when they
are laid out; every later join reads matching buckets side by side, without an exchange.
Keys that one task couldn't hold stay out of the buckets, in plain tables whose join is
spread over a grid of tasks.

Additions are stored batch by batch.  What a batch adds to the fact is found from the
buckets of its keys alone.  A batch that is stored again replaces itself, so a run that
stopped can be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifstar.operators.joins import DEFAULT_PAIRS_PER_TASK, DEFAULT_ROWS_PER_TASK, key_grid, salted_join
from tarifstar.schema import COUNT_COLUMNS, FACT_COLUMNS
from tarifstar.sources.storage import materialize

#: Each side's key and columns.
SIDES = {
    "complaints": ("CNPJ_IF", ["CNPJ_IF", "ANO", "TRIMESTRE", "ID_CAT", "ID_IP", "ID_INST", "ID_IND", *COUNT_COLUMNS]),
    "fees": ("CNPJ", ["CNPJ", "VALORMAXIMO", "DATAVIGENCIA"]),
}
FIRST_BATCH = "start"
#: A batch with more keys than this reads all buckets, as it concerns most of them anyway.
MAX_LISTED_KEYS = 10_000


@dataclass(frozen=True)
class BucketedFact:
    """The two sides of the fact, stored under ``path`` and named ``<name>_complaints`` and ``<name>_fees`` in the catalog.

    Choose ``buckets`` so that one bucket of either side fits a task; it can't change later.
    """

    spark: SparkSession
    name: str
    path: str
    buckets: int = 64
    rows_per_task: int = DEFAULT_ROWS_PER_TASK
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK

    def start(self, complaints: DataFrame, fees: DataFrame) -> None:
        """Lay out complaints (with dimension ids) and currency tariffs; rows without a key match nothing and are left out."""
        counts = [
            df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias(rows))
            for df, key, rows in ((complaints, "CNPJ_IF", "_lrows"), (fees, "CNPJ", "_rrows"))
        ]
        hot = key_grid(*counts, ["key"], self.rows_per_task, self.pairs_per_task)
        materialize(hot.select("key"), f"{self.path}/hot_keys")
        for side, df in (("complaints", complaints), ("fees", fees)):
            key, columns = SIDES[side]
            fields = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)
            self.spark.sql(
                f"CREATE TABLE {self.name}_{side} ({fields}, _batch string) USING parquet PARTITIONED BY (_batch) "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION '{self.path}/{side}'"
            )
        self._store(FIRST_BATCH, complaints, fees)

    def add(self, batch: str, complaints: DataFrame, fees: DataFrame) -> DataFrame:
        """Store a batch of both sides and return the fact rows that it adds to those of all other batches."""
        self._store(batch, complaints, fees)
        new = F.col("_batch") == batch
        fresh = self._side("complaints", new), self._side("fees", new)
        keys = fresh[0][0].select(F.col("CNPJ_IF").alias("key")).unionByName(fresh[1][0].select(F.col("CNPJ").alias("key")))
        listed = [r.key for r in keys.distinct().limit(MAX_LISTED_KEYS + 1).collect()]
        if len(listed) > MAX_LISTED_KEYS:
            listed = None
        added = self._pairs(fresh[0], self._side("fees", keys=listed))
        return added.unionByName(self._pairs(self._side("complaints", ~new, listed), fresh[1]))

    def fact(self) -> DataFrame:
        """The fact over all batches."""
        return self._pairs(self._side("complaints"), self._side("fees"))

    def _store(self, batch: str, complaints: DataFrame, fees: DataFrame) -> None:
        hot = F.broadcast(self.spark.read.parquet(f"{self.path}/hot_keys"))
        for side, df in (("complaints", complaints), ("fees", fees)):
            key, columns = SIDES[side]
            rows = df.where(F.col(key).isNotNull()).select(columns)
            materialize(rows.join(hot, F.col(key) == hot["key"], "left_semi"), f"{self.path}/hot_{side}/_batch={batch}")
            # One file for each bucket of a batch.
            placed = rows.join(hot, F.col(key) == hot["key"], "left_anti").repartition(self.buckets, key)
            self.spark.sql(f"INSERT OVERWRITE {self.name}_{side} PARTITION (_batch = '{batch}') SELECT * FROM {{rows}}", rows=placed)

    def _side(self, side: str, which: Column | None = None, keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
        """Rows of one side in buckets and those of hot keys, of the given batches and bucketed keys."""
        key, columns = SIDES[side]
        which = F.lit(True) if which is None else which
        schema = self.spark.table(f"{self.name}_{side}").schema
        bucketed = self.spark.table(f"{self.name}_{side}").where(which)
        hot = self.spark.read.schema(schema).parquet(f"{self.path}/hot_{side}").where(which)
        if keys is not None:
            bucketed = bucketed.where(F.col(key).isin(keys))
        return bucketed.select(columns), hot.select(columns)

    def _pairs(self, complaints: tuple[DataFrame, DataFrame], fees: tuple[DataFrame, DataFrame]) -> DataFrame:
        """Bucketed rows meet in their buckets, those of hot keys over a grid; keys that grew hot since the start are split as well."""
        parts = [
            salted_join(c, f, [F.col("CNPJ_IF")], [F.col("CNPJ")], "inner", self.rows_per_task, pairs_per_task=self.pairs_per_task)
            for c, f in zip(complaints, fees)
        ]
        return parts[0].select(FACT_COLUMNS).unionByName(parts[1].select(FACT_COLUMNS))
