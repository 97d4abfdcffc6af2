"""Validity periods of tariffs, from repeated fetches.

Each fetch of a key shows which tariffs held at that moment.  A tariff that
stays the same over consecutive fetches forms one period; any changed field,
or a fetch without it, ends the period.

A key may be fetched very often, so nothing is ordered over all fetches of a
key at once: fetches and periods are first settled within a day, and days are
then linked through one row per key and day, or per period and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifstar.operators.cleaning import tariff_items, typed_tariff_columns
from tarifstar.schema import TRUSTED_TARIFF_COLUMNS

_MICROS_PER_DAY = 86_400_000_000


def numbered_fetches(envelopes: DataFrame) -> DataFrame:
    """Distinct (cnpj, fetched_at) with their day, their place ``_seq`` among the key's fetches and the next fetch."""
    day = F.floor(F.unix_micros("fetched_at") / F.lit(_MICROS_PER_DAY)).alias("_day")
    fetches = envelopes.select("cnpj", "fetched_at", day).distinct()
    by_day = Window.partitionBy("cnpj").orderBy("_day")
    days = fetches.groupBy("cnpj", "_day").agg(F.count(F.lit(1)).alias("_n"), F.min("fetched_at").alias("_first"))
    days = days.select(
        "cnpj",
        "_day",
        F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(by_day).alias("_next_day"),
    )
    within = Window.partitionBy("cnpj", "_day").orderBy("fetched_at")
    return fetches.join(days, ["cnpj", "_day"]).select(
        "cnpj",
        "fetched_at",
        "_day",
        (F.col("_before") + F.row_number().over(within)).alias("_seq"),
        F.coalesce(F.lead("fetched_at").over(within), "_next_day").alias("_next"),
    )


def price_history(envelopes: DataFrame) -> DataFrame:
    """One row per longest run of consecutive replies of a key that hold an equal tariff.

    ``valid_from`` is the run's first fetch, ``valid_to`` the key's next fetch
    after the run (null while the tariff is still valid) and ``n_fetches`` the
    run's length.  Tariffs are equal when all their typed fields are, null
    equal to null.  Replies without a value list say nothing and are passed
    over, empty lists end every period; a tariff listed twice in one reply and
    copies of a reply count once.  Replies without a key are left out.
    """
    answered = envelopes.where(F.col("value").isNotNull())
    # Both columns are in the join key, so a key fetched very often is spread over tasks.
    placed = answered.select("cnpj", "fetched_at", "value").join(numbered_fetches(answered), ["cnpj", "fetched_at"])
    place = ["fetched_at", "_day", "_seq", "_next"]
    seen = tariff_items(placed, "cnpj", *place).select(*typed_tariff_columns(), *place)
    # As text, equal fees stay together from one step to the next, without being moved for each.
    fee = F.when(F.col("VALORMAXIMO") == 0, F.lit("0.0")).otherwise(F.col("VALORMAXIMO").cast("string"))
    seen = seen.withColumn("VALORMAXIMO", fee)
    tariff = TRUSTED_TARIFF_COLUMNS
    # Copies have the same place and rank.
    run = F.col("_seq") - F.dense_rank().over(Window.partitionBy(*tariff, "_day").orderBy("_seq"))
    in_day = seen.withColumn("_run", run).groupBy(*tariff, "_day", "_run").agg(
        F.min("_seq").alias("_from"),
        F.max("_seq").alias("_to"),
        F.min("fetched_at").alias("valid_from"),
        F.max_by("_next", "_seq").alias("valid_to"),
    )
    order = Window.partitionBy(*tariff).orderBy("_from")
    starts = F.coalesce(F.lag("_to").over(order) + 1 != F.col("_from"), F.lit(True)).cast("int")
    periods = in_day.withColumn("_start", starts).withColumn("_period", F.sum("_start").over(order))
    history = periods.groupBy(*tariff, "_period").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "_to").alias("valid_to"),
        F.sum(F.col("_to") - F.col("_from") + 1).cast("bigint").alias("n_fetches"),
    )
    return history.withColumn("VALORMAXIMO", F.col("VALORMAXIMO").cast("float")).drop("_period")
