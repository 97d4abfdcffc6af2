"""Quality rules for texts as a short-circuit cascade of native expressions.

The measures (words, symbols, repeated lines and three-word windows) are
computed for every text, inside Spark's own operators.  On top of them, further
rules each reject some texts.  A text needs only one rule to fail, so a cascade
evaluates them one after another and stops at the first that rejects.

The order matters for the cost, never for the verdict.  It is chosen on a
sample: each rule is run over it alone, which gives its cost, and the share of
texts that it rejects, and rules with most rejections per second come first.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarifstar.sources.storage import materialize, new_run_dir

MIN_WORDS = 50
#: Texts on which costs and rejections are estimated, on average.
SAMPLE_TEXTS = 2_000

#: ASCII white space, which separates words.
_BLANKS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named condition on the text and its measures that rejects a text."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Rules for running text; all of them hold for texts of any length and language with letters."""
    n_words = F.col("n_words")
    marks = F.length("text") - F.length(F.translate("text", "!?", ""))
    digits = F.length("text") - F.length(F.translate("text", "0123456789", ""))
    wordlike = F.size(F.filter("_words", lambda w: w.rlike(r"\p{L}")))
    return [
        Rule("symbols", 10 * F.col("n_symbols") > n_words),
        Rule("repeated_lines", 2 * F.col("n_dup_lines") > F.col("_n_lines")),
        Rule("word_length", (F.col("word_chars") < 2 * n_words) | (F.col("word_chars") > 15 * n_words)),
        Rule("exclamations", 2 * marks > n_words),
        Rule("digits", 3 * digits > F.col("word_chars")),
        Rule("words_without_letters", 10 * wordlike < 7 * n_words),
    ]


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Columns whose names begin with '_' hold intermediate results.
    """
    text = F.coalesce("text", F.lit(""))
    start = docs.select("doc_id", text.alias("text"))
    split = start.withColumns(
        {
            "_words": F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""),
            "_lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    counted = split.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.translate("text", _BLANKS, "")).cast("bigint"),
            "n_symbols": (F.length("text") - F.length(F.translate("text", _SYMBOLS, ""))).cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "_n_lines": F.size("_lines"),
            # 64-bit hash of each three-word window.
            "_windows": F.expr("transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> xxhash64(w, _words[i + 1], _words[i + 2]))"),
        }
    )
    # In order of hash, equal windows are neighbours. Texts without any are done already.
    ordered = counted.withColumn(
        "_ordered",
        F.expr(
            "CASE WHEN size(array_distinct(_windows)) < size(_windows)"
            " THEN sort_array(transform(_windows, (h, i) -> struct(h AS h, i AS i))) ELSE array() END"
        ),
    )
    repeated = ordered.withColumn(
        "_repeated",
        F.expr(
            "sort_array(transform(filter(_ordered, (x, k) -> (k > 0 AND x.h = _ordered[greatest(k - 1, 0)].h)"
            " OR (k < size(_ordered) - 1 AND x.h = _ordered[least(k + 1, size(_ordered) - 1)].h)), x -> x.i))"
        ),
    )
    # A window covers three words, or as many as there are up to the next repeated one.
    covered = F.expr(
        "aggregate(_repeated, struct(-3 AS last, 0L AS n), (a, i) -> struct(i AS last, a.n + least(3, i - a.last) AS n), a -> a.n)"
    )
    return repeated.withColumn("n_repeat_words", covered)


def order_rules(texts: DataFrame, rules: list[Rule], sample_texts: int = SAMPLE_TEXTS) -> list[Rule]:
    """``rules`` by falling rejections per second, estimated on a sample of the measured ``texts``."""
    share = min(1.0, sample_texts / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("cost")), F.lit(1_000_000)) < int(1_000_000 * share))
    sample = materialize(measured(chosen), f"{new_run_dir(texts.sparkSession, 'quality-sample')}/texts")
    sample.agg(F.count(F.lit(1))).first()
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        gain[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -gain[r.name])


def apply_rules(docs: DataFrame, rules: list[Rule] | None = None, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, the measures, base_failed and kept.

    ``n_words`` counts runs without ASCII white space, ``word_chars`` their
    characters, ``n_dup_lines`` lines with a word that equal an earlier line and
    ``n_repeat_words`` words in three-word windows that occur twice or more.
    ``base_failed`` marks texts with under 50 words or with over half of their
    words in such windows; ``kept`` marks the others that pass every rule.  A
    null text counts as empty.  Rows are independent of each other; other
    columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    verdict = F.lit(True)
    # Built from the last rule to the first: each is evaluated only if those before it let the text pass.
    for rule in reversed(order_rules(texts, rules or default_rules(), sample_texts)):
        verdict = F.when(rule.rejects, F.lit(False)).otherwise(verdict)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured(texts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), F.when(base_failed, F.lit(False)).otherwise(verdict).alias("kept"),
    )
