"""Recovering institution keys and names that were written or read wrongly, and the ranking put right with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifstar.functions.text import fold_case
from tarifstar.operators.cleaning import trusted_complaint_columns
from tarifstar.operators.joins import salted_join
from tarifstar.operators.ranking import INDEX_SCALE, quarter_number
from tarifstar.schema import CUSTOMERS, TOTAL, UPHELD
from tarifstar.sources.storage import materialize, new_run_dir

ASCII_WHITE = "\t\n\x0b\x0c\r "
#: Stands for a character that was lost when a file was read with the wrong encoding.
LOST = "�"


def registry_root(key: Column) -> Column:
    """The 8-digit registry root of a key text, null if it holds neither a root nor a full number.

    White space, dots, slashes and hyphens are ignored.  One to eight digits
    are a root without its leading zeros; fourteen are a full number, which
    begins with the root.
    """
    digits = F.translate(key, ASCII_WHITE + "./-", "")
    short = F.when(digits.rlike(r"\A[0-9]{1,8}\z"), F.lpad(digits, 8, "0"))
    return F.coalesce(short, F.when(digits.rlike(r"\A[0-9]{14}\z"), F.substring(digits, 1, 8)))


def recover_keys(raw: DataFrame) -> DataFrame:
    """Each distinct (key, name) of the raw ranking with its registry root and how it was found.

    A key that can't be read takes the root of its name (upper-cased, without
    outer white space), if the rows with readable keys give that name exactly
    one root.  Raw rows are reduced to distinct pairs first, which are stored because
    they are read several times; the look-up by name splits names that have very many keys.
    """
    pairs = raw.groupBy("CNPJ_IF", "INSTITUIO_FINANCEIRA").agg(F.count(F.lit(1)).alias("n_rows"))
    pairs = materialize(pairs, f"{new_run_dir(raw.sparkSession, 'recovery')}/pairs")
    name = F.btrim(fold_case("INSTITUIO_FINANCEIRA"), F.lit(ASCII_WHITE))
    pairs = pairs.withColumn("_root", registry_root(F.col("CNPJ_IF"))).withColumn("_name", F.when(name != "", name))
    roots = pairs.where(F.col("_root").isNotNull() & F.col("_name").isNotNull()).groupBy(F.col("_name").alias("_known"))
    single = roots.agg(F.min("_root").alias("_by_name"), F.max("_root").alias("_last")).where("_by_name = _last").drop("_last")
    wanted = F.when(F.col("_root").isNull(), F.col("_name"))
    found = salted_join(pairs, single, [wanted], [F.col("_known")], "left")
    method = F.when(F.col("_root").isNotNull(), "key").when(F.col("_by_name").isNotNull(), "name")
    return found.select("CNPJ_IF", "INSTITUIO_FINANCEIRA", F.coalesce("_root", "_by_name").alias("root"), method.alias("method"), "n_rows")


def restore_names(raw: DataFrame) -> DataFrame:
    """Names that lost characters, each with the intact name it must have been, if only one fits.

    An intact name fits when it has a non-ASCII character at every lost place
    and the same character everywhere else.  Names are not compared in pairs:
    intact names are blanked at the places where names of the same outline lost
    characters, and are then found by equality.
    """
    names = raw.where(F.col("INSTITUIO_FINANCEIRA").isNotNull()).groupBy(fold_case("INSTITUIO_FINANCEIRA").alias("_name"))
    names = names.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("_outline", F.regexp_replace("_name", r"[^\x00-\x7F]", LOST))
    is_damaged = F.col("_name").contains(LOST)
    damaged = names.where(is_damaged)
    lost_places = damaged.select("_outline", F.regexp_replace("_name", f"(?s)[^{LOST}]", ".").alias("_places")).distinct()
    blanked = F.array_join(
        F.zip_with(F.split("_name", ""), F.split("_places", ""), lambda c, place: F.when(place == LOST, LOST).otherwise(c)), ""
    )
    intact = names.where(~is_damaged).select("_name", "_outline")
    fitting = intact.join(lost_places, "_outline").groupBy(blanked.alias("damaged"))
    fitting = fitting.agg(F.count(F.lit(1)).alias("_n"), F.min("_name").alias("_fit"))
    return damaged.select(F.col("_name").alias("damaged"), "n_rows").join(fitting, "damaged", "left").select(
        "damaged",
        F.when(F.col("_n") == 1, F.col("_fit")).alias("restored"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_candidates"),
        "n_rows",
    )


def with_roots(raw: DataFrame) -> DataFrame:
    """Raw rows with a registry root, by the rule of :func:`recover_keys`, as column ``root``.

    Rows with a readable key stay where they are; only the others are joined with what was recovered.
    """
    recovered = recover_keys(raw).where("method = 'name'").select(F.struct("CNPJ_IF", "INSTITUIO_FINANCEIRA").alias("_pair"), "root")
    own = registry_root(F.col("CNPJ_IF"))
    unread = raw.where(own.isNull()).withColumn("_pair", F.struct("CNPJ_IF", "INSTITUIO_FINANCEIRA"))
    found = unread.join(recovered, unread["_pair"].eqNullSafe(recovered["_pair"])).drop("_pair")
    return raw.where(own.isNotNull()).withColumn("root", own).unionByName(found)


def consolidate(landed: DataFrame, arriving: DataFrame) -> DataFrame:
    """The ranking with one row per registry root, year and quarter.

    Arriving rows replace the landed rows of their root and quarter, and equal rows
    count once.  Positions compare the complaint index exactly: its fraction is
    written out far enough to tell any two apart.  Sums are formed per name first, so
    an institution with very many rows is reduced before it is put together.  What several
    steps read is stored: the distinct rows, cut down to the columns used, and the remaining sums.
    """
    run = new_run_dir(landed.sparkSession, "ranking")
    key = ["root", "ANO", "quarter"]
    raw = landed.withColumn("_new", F.lit(0)).unionByName(arriving.withColumn("_new", F.lit(1)))
    once = raw.groupBy(*landed.columns).agg(F.max("_new").alias("_new"))
    typed = once.select("_new", *trusted_complaint_columns()).withColumn("quarter", quarter_number())
    used = typed.select("CNPJ_IF", "INSTITUIO_FINANCEIRA", "ANO", "quarter", "_new", UPHELD, TOTAL, CUSTOMERS)
    rooted = with_roots(materialize(used, f"{run}/rows")).dropna(subset=["ANO", "quarter"])
    name = F.btrim(fold_case("INSTITUIO_FINANCEIRA"), F.lit(ASCII_WHITE))
    sums = rooted.groupBy(*key, name.alias("name"), "_new").agg(
        F.count(F.lit(1)).alias("n"), F.sum(UPHELD).alias("upheld"), F.sum(TOTAL).alias("total"), F.max(CUSTOMERS).alias("customers")
    )
    remaining = sums.withColumn("_newest", F.max("_new").over(Window.partitionBy(*key))).where("_new = _newest")
    remaining = materialize(remaining.drop("_new", "_newest"), f"{run}/remaining")
    intact = remaining.where((F.col("name") != "") & ~F.col("name").contains(LOST))
    names = intact.groupBy("root", "name").agg((-F.sum("n")).alias("n")).groupBy("root").agg(F.min(F.struct("n", "name"))["name"].alias("name"))
    rows = remaining.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("upheld", "total")], F.max("customers").alias("customers"))
    rows = rows.withColumn("index_value", F.when(F.col("customers") > 0, F.col("upheld") * F.lit(INDEX_SCALE) / F.col("customers")))
    # The quotient and its next digits, 17 at a time.
    digits, rest = [F.expr("upheld div customers")], F.expr("upheld % customers")
    for _ in range(3):
        scaled = rest.cast("decimal(20,0)") * F.lit(10**17).cast("decimal(18,0)")
        rows = rows.withColumn(f"_scaled{len(digits)}", F.when(F.col("customers") > 0, scaled))
        digits.append(F.expr(f"_scaled{len(digits)} div customers"))
        rest = F.expr(f"_scaled{len(digits) - 1} % customers")
    ranked = F.col("index_value").isNotNull()
    order = Window.partitionBy("ANO", "quarter", ranked).orderBy(*[F.when(ranked, d).desc() for d in digits], "root")
    return rows.withColumn("position", F.when(ranked, F.row_number().over(order))).join(names, "root", "left").select(
        *key, "name", "upheld", "total", "customers", "index_value", "position"
    )
