"""Similar names against all pairs, and names by quarter against a plain recount."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tarifstar.operators import names as name_operators
from tarifstar.operators.names import name_versions, similar_texts, with_valid_names
from tarifstar.schema import TOTAL


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_texts_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = {"", "A", "AB", "BA", "ÁÉ", "😀", "😀B"}
    for _ in range(60):
        text = "".join(rng.choices("AB É", k=rng.choice([2, 5, 7, 8, 9, 10, 12, 40])))
        texts.add(text)
        for _ in range(4):
            i = rng.randrange(len(text) + 1)
            text = text[:i] + rng.choice(["", "C", "A"]) + text[i + rng.choice([0, 1]) :]
            texts.add(text)
    rows = sorted(texts)
    for most in (1, 2, 3):
        want = {(a, b, edits(a, b)) for i, a in enumerate(rows) for b in rows[i + 1 :] if edits(a, b) <= most}
        found = similar_texts(spark.createDataFrame([(t,) for t in rows], "text string"), most).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == {(*sorted((a, b), key=str.encode), d) for a, b, d in want}


def test_names_with_the_same_common_words_are_not_all_compared(spark):
    rng = random.Random(5)
    # Made-up institutions that differ in one word only.
    rows = sorted({f"COOPERATIVA DE CRÉDITO {''.join(rng.choices('ABCDEFGHIJKLMNOPQRSTUVWXYZ', k=9))} LTDA" for _ in range(2_000)})
    rows.append(rows[0].replace("CRÉDITO", "CREDITO"))
    texts = spark.createDataFrame([(t,) for t in rows], "text string")
    assert [tuple(r) for r in similar_texts(texts).collect()] == [(*sorted([rows[0], rows[-1]], key=str.encode), 1)]
    numbered = texts.select(F.monotonically_increasing_id().alias("id"), "text")
    assert name_operators._to_compare(numbered, 2).count() < 10


def test_names_valid_in_each_quarter(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(600):
        name = rng.choice(["Old bank", "New bank", "OLD BANK", "Bank", None, None])
        rows.append((rng.choice(["1", "2", "3"]), rng.choice([2019, 2020, 2021, None]), rng.choice(["1º", "3", "4", "x"]), name, 5))
    rows += [("4", 2020, "1", None, 1), ("4", 2021, "1", "B", 1), ("4", 2022, "1", None, 1)]
    complaints = spark.createDataFrame(rows, f"CNPJ_IF string, ANO int, TRIMESTRE string, INSTITUIO_FINANCEIRA string, {TOTAL} bigint")
    counts: dict = defaultdict(Counter)
    for key, year, quarter, name, _ in rows:
        if name and year and quarter[0] in "1234":
            counts[key, year * 10 + int(quarter[0])][name.upper()] += 1
    names = {place: min(c, key=lambda n: (-c[n], n)) for place, c in counts.items()}
    versions: dict = defaultdict(list)
    for (key, quarter), name in sorted(names.items()):
        if not versions[key] or versions[key][-1][0] != name:
            versions[key].append((name, quarter))
    want = []
    for key, year, quarter, name, total in rows:
        digit = int(quarter[0]) if quarter[0] in "1234" else None
        held = [(*v, *(n[1] for n in versions[key][i + 1 : i + 2])) for i, v in enumerate(versions[key]) if year and digit and v[1] <= year * 10 + digit]
        valid = (*held[-1], None)[:3] if held else (None,) * 3
        want.append((key, year, digit, name, total, *valid))
    found = with_valid_names(complaints, name_versions(complaints)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_one_name_with_very_many_rows(spark):
    complaints = spark.range(200_000).select(
        F.lit("1").alias("CNPJ_IF"), F.lit(2020).alias("ANO"), F.lit("2").alias("TRIMESTRE"), F.lit("Bank").alias("INSTITUIO_FINANCEIRA"), F.lit(1).alias(TOTAL)
    )
    assert [tuple(r) for r in name_versions(complaints).collect()] == [("1", "BANK", 20202, None)]
    assert with_valid_names(complaints, name_versions(complaints)).where("valid_name = 'BANK'").count() == 200_000
