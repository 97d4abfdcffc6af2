"""Text measures against plain Python, and verdicts that don't depend on the order of rules."""

from __future__ import annotations

import random
import re
from collections import Counter

from tarifstar.llm.quality_rules import apply_rules, default_rules

SCHEMA = "doc_id bigint, text string, n_words string, _words string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def _texts(rnd):
    parts = ["a", "bb", "ccc", "gämma", "öl.", "🙂", "\n", "\n", "\t", " ", "\x0b", "\xa0", " ", "#", "a|b", "<x>", "\x1c", "the end\n", "the end\n"]
    texts = [" ".join(rnd.choice(parts[: rnd.randrange(2, 20)]) for _ in range(rnd.randrange(200))) for _ in range(150)]
    return texts + [None, "", " \n ", "one two", "x " * 5000, " ".join(f"w{i}" for i in range(3000))]


def test_measures(spark):
    texts = _texts(random.Random(6))
    df = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)] + [(None, "a b", "", "", "")] * 2, SCHEMA)
    rows = apply_rules(df).collect()
    got = {r.doc_id: tuple(r)[1:7] for r in rows if r.doc_id is not None}
    assert got == {i: _expected(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in rows) and len(rows) == len(texts) + 2
    assert apply_rules(df.limit(0)).collect() == []


def test_rules_keep_prose_and_reject_junk_in_any_order(spark):
    rnd = random.Random(7)
    prose = " ".join(f"{rnd.choice('bdfgklm')}{rnd.choice('aeiou')}{rnd.randrange(3) * 'n'}{rnd.choice('rst')}" for _ in range(300))
    junk = [prose.replace(" ", "## "), prose.replace(" ", "!! "), re.sub(r" (\w+) ", " | ", prose), re.sub(r"\w", "7", prose[:400]) + prose[:200]]
    df = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate([prose, prose + " 2024.", *junk])], SCHEMA)
    for rules in (default_rules(), default_rules()[::-1]):
        assert {r.doc_id for r in apply_rules(df, rules).collect() if r.kept} == {0, 1}


def test_no_python_in_the_plan(spark):
    df = spark.createDataFrame([(1, "a b c", "", "", "")], SCHEMA)
    plan = apply_rules(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
