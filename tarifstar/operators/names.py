"""Institution names over time, and names that differ by a slip of the pen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifstar.functions.numbers import lenient_integer
from tarifstar.functions.text import fold_case
from tarifstar.operators.ranking import quarter_number
from tarifstar.operators.recovery import ASCII_WHITE
from tarifstar.schema import TOTAL
from tarifstar.sources.storage import materialize, new_run_dir

# --- names with validity periods --------------------------------------------------------------


def quarter_code() -> Column:
    """Year and quarter as one number, such as 20193; null without either."""
    return F.col("ANO").cast("bigint") * 10 + quarter_number()


def name_versions(complaints: DataFrame) -> DataFrame:
    """The institution dimension with every renaming: CNPJ_IF, valid_name, valid_from, valid_until.

    An institution's name in a quarter is the one most of its rows there have
    (upper-cased; ties go to the least).  A version lasts from its first quarter to that of
    the next version, null for the last.  Rows are reduced to one per key and quarter
    before they are put in order, so a key with very many rows is no burden.
    """
    named = complaints.select("CNPJ_IF", quarter_code().alias("quarter"), fold_case("INSTITUIO_FINANCEIRA").alias("name")).dropna()
    counts = named.groupBy("CNPJ_IF", "quarter", "name").agg((-F.count(F.lit(1))).alias("n"))
    names = counts.groupBy("CNPJ_IF", "quarter").agg(F.min(F.struct("n", "name"))["name"].alias("valid_name"))
    by_quarter = Window.partitionBy("CNPJ_IF").orderBy("quarter")
    renamed = F.coalesce(F.lag("valid_name").over(by_quarter) != F.col("valid_name"), F.lit(True))
    starts = names.withColumn("renamed", renamed).where("renamed")
    by_start = Window.partitionBy("CNPJ_IF").orderBy("valid_from")
    return starts.select("CNPJ_IF", "valid_name", F.col("quarter").alias("valid_from")).withColumn("valid_until", F.lead("valid_from").over(by_start))


def versions_at(places: DataFrame, versions: DataFrame) -> DataFrame:
    """The version in force for each distinct (CNPJ_IF, quarter) of ``places``, if there is one.

    Quarters and versions are merged in order of time, and each quarter takes the last
    version before it.  So no key is compared with all its versions.
    """
    columns = ["valid_name", "valid_from", "valid_until"]
    asked = places.select("CNPJ_IF", F.col("quarter").cast("bigint").alias("quarter"), F.lit(None).alias("version")).dropna(subset=["CNPJ_IF", "quarter"]).distinct()
    known = versions.select("CNPJ_IF", F.col("valid_from").alias("quarter"), F.struct(*columns).alias("version"))
    in_time = Window.partitionBy("CNPJ_IF").orderBy("quarter", F.col("version").isNull())
    merged = known.unionByName(asked.withColumn("version", F.col("version").cast(known.schema["version"].dataType)))
    found = merged.withColumn("latest", F.last("version", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where(F.col("version").isNull() & F.col("latest").isNotNull()).select("CNPJ_IF", "quarter", *[f"latest.{c}" for c in columns])


def with_valid_names(complaints: DataFrame, versions: DataFrame) -> DataFrame:
    """Each complaint row with the version of its institution's name that was valid in its quarter."""
    rows = complaints.select(
        "CNPJ_IF", "ANO", quarter_number().alias("quarter"), F.col("INSTITUIO_FINANCEIRA").alias("reported_name"),
        F.col(TOTAL).alias("total"), quarter_code().alias("_code"),
    )
    valid = versions_at(rows.select("CNPJ_IF", F.col("_code").alias("quarter")), versions).withColumnRenamed("quarter", "_code")
    # One key's rows are spread by quarter; adaptive execution splits what is still too large.
    joined = rows.join(valid, ["CNPJ_IF", "_code"], "left")
    return joined.select("CNPJ_IF", "ANO", "quarter", "reported_name", "total", "valid_name", "valid_from", "valid_until")


# --- names that are nearly equal ----------------------------------------------------------------

def _without(text: Column, at: Column, n: int | Column = 1) -> Column:
    """The text without the ``n`` characters after its first ``at``."""
    return F.concat(F.substring(text, F.lit(1), at), F.substring(text, at + 1 + n, F.length(text)))


def _deletions(name: Column, most: int) -> Column:
    """The text with up to ``most`` characters left out, in every way."""
    texts = F.array(name)
    for _ in range(most):
        shorter = F.transform(texts, lambda t: F.transform(F.sequence(F.lit(0), F.greatest(F.length(t), F.lit(1)) - 1), lambda i: _without(t, i)))
        texts = F.array_distinct(F.concat(texts, F.flatten(shorter)))
    return texts


def _spread(rows: DataFrame, key: str) -> DataFrame:
    """Short rows dealt to all tasks by ``key``, as far more is made of each than its size tells."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def _branchings(texts: DataFrame) -> DataFrame:
    """Where each text (id, text) parts from others: the lengths of beginnings (``ahead``) and endings (``back``)
    that it shares with a text that goes on differently there."""
    ways = F.explode(F.array(F.struct(F.lit(False).alias("back"), "text"), F.struct(F.lit(True).alias("back"), F.reverse("text").alias("text"))))
    read = texts.select("id", ways.alias("w")).select("id", "w.*", F.length("w.text").alias("size"))
    steps = read.select("*", F.explode(F.sequence(F.lit(0), "size")).alias("at"))
    steps = steps.select(
        "id", "back", "at", (F.col("at") == F.col("size")).alias("ends"),
        F.xxhash64("back", F.substring("text", F.lit(1), F.col("at"))).alias("shared"), F.substring("text", F.col("at") + 1, F.lit(1)).alias("next"),
    )
    same = Window.partitionBy("shared")
    parted = steps.withColumn("parts", ~F.col("ends") & (F.min("next").over(same) != F.max("next").over(same))).where("parts or ends")
    return _spread(parted, "id").groupBy("id").agg(
        F.collect_list(F.when(F.col("parts") & ~F.col("back"), F.col("at"))).alias("ahead"),
        F.collect_list(F.when(F.col("parts") & F.col("back"), F.col("at"))).alias("back"),
    )


def _remainders(texts: DataFrame, most: int) -> DataFrame:
    """Hashes (id, rest) of what is left of each text after leaving out up to ``most`` characters.

    Two texts with at most that many edits between them have such a rest in common.  Their
    first edit is where they part read forwards, and their last where they part read
    backwards, so only characters at such places are left out, and any in between beyond two.
    """
    size = F.length("text")
    firsts = F.flatten(F.transform("ahead", lambda at: F.transform(F.sequence(F.lit(1), F.least(F.lit(most), size - at)), lambda n: F.struct(at.alias("at"), n.alias("n")))))
    none = F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("n")))
    rest = texts.join(_branchings(texts), "id").select("id", "text", "back", F.explode(F.concat(none, firsts)).alias("first"))
    rest = rest.select("id", _without(F.col("text"), F.col("first.at"), F.col("first.n")).alias("text"), "first", "back")
    if most > 1:
        later = F.filter("back", lambda at: (F.col("first.n") < 2) & (at < size - F.col("first.at")))
        rest = rest.select("id", "text", F.explode(F.concat(F.array(F.lit(-1)), later)).alias("last"))
        rest = rest.select("id", F.when(F.col("last") < 0, F.col("text")).otherwise(_without(F.col("text"), size - 1 - F.col("last"))).alias("text"))
    if most > 2:
        rest = rest.select("id", F.explode(_deletions(F.col("text"), most - 2)).alias("text"))
    return rest.select("id", F.xxhash64("text").alias("rest"))


def _to_compare(texts: DataFrame, most: int) -> DataFrame:
    """Pairs of ids (x < y) of the texts that have a rest in common."""
    rests = _spread(_remainders(texts, most), "rest")
    x, y = (rests.select(F.col("id").alias(name), "rest") for name in "xy")
    return x.join(y, "rest").where("x < y").select("x", "y").distinct()


def similar_texts(texts: DataFrame, most: int = 2) -> DataFrame:
    """All pairs (a, b, distance) of the distinct non-null ``text`` values with 1 to ``most`` edits between them, a < b.

    An edit inserts, deletes or replaces a character.  Only texts that become equal when
    up to ``most`` characters of each are left out are compared, and no pair is missed.
    So the work grows with the texts and the similar pairs, whatever words many texts share.
    """
    numbered = _spread(texts, "text").select(F.monotonically_increasing_id().alias("id"), "text")
    numbered = materialize(numbered, f"{new_run_dir(texts.sparkSession, 'similar')}/texts")
    pairs = _to_compare(numbered, most)
    for name in "xy":
        pairs = pairs.join(numbered.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}")), name)
    pairs = pairs.select(F.least("text_x", "text_y").alias("a"), F.greatest("text_x", "text_y").alias("b"))
    return pairs.withColumn("distance", F.levenshtein("a", "b", most)).where(F.col("distance") > 0)


def misspelt_names(complaints: DataFrame) -> DataFrame:
    """Pairs of institution names one or two edits apart, with their rows and whether a key has both."""
    name = F.btrim(fold_case("INSTITUIO_FINANCEIRA"), F.lit(ASCII_WHITE))
    rows = complaints.select(name.alias("name"), lenient_integer("CNPJ_IF").alias("key")).where("name != ''")
    keys = rows.groupBy("name", "key").agg(F.count(F.lit(1)).alias("n"))
    keys = materialize(keys, f"{new_run_dir(complaints.sparkSession, 'names')}/keys")
    counts = keys.groupBy("name").agg(F.sum("n").alias("n"))
    pairs = similar_texts(counts.select(F.col("name").alias("text")))
    for x in "ab":
        pairs = pairs.join(counts.select(F.col("name").alias(x), F.col("n").alias(f"n_rows_{x}")), x)
    key_of_a = pairs.select("a", "b").join(keys.select(F.col("name").alias("a"), "key"), "a")
    shared = key_of_a.join(keys.select(F.col("name").alias("b"), "key"), ["b", "key"], "left_semi").select("a", "b").distinct()
    marked = pairs.join(shared.withColumn("shared", F.lit(True)), ["a", "b"], "left")
    return marked.select(
        F.col("a").alias("name_a"), F.col("b").alias("name_b"), "distance", "n_rows_a", "n_rows_b", F.coalesce("shared", F.lit(False)).alias("same_key")
    )
