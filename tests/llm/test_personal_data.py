"""Personal data by plain regular expressions and by context. All identifiers are made up for the tests."""

from __future__ import annotations

import random
import re

from tarifstar.llm.personal_data import KINDS, find_personal_data, formatted, learn_patterns, redact_personal_data

SCHEMA = "doc_id bigint, text string, spans string, pattern string, kind string"


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _plain(text):
    def spans(pattern, passes=lambda s: True):
        return [m.span() for m in re.finditer(pattern, text) if passes(m[0])]

    def digits(s):
        return re.sub("[^0-9]", "", s)

    return {
        "email": spans(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        "ip": spans(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
        "card": spans(r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        "phone": spans(r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }


def test_formats_match_plain_expressions():
    rnd = random.Random(4)
    parts = ["a", "b.c", "@", "@", ".", "-", "+", "1", "22", "255", "256", "007", " ", " ", "(", ")", "x@y.z", "4111 1111 1111 1111", "+49 (30) 123-4567", "é", "\n", "10.0.0.1"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(60))) for _ in range(4000)]
    for text in texts:
        assert formatted(text) == _plain(text), text
    assert sum(len(v) for t in texts for v in _plain(t).values()) > 3000


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "@a" * 500_000, "+1(" * 300_000):
        formatted(text)


def _kinds(patterns):
    return {r.pattern: r.kind for r in patterns.collect()}


def test_contexts_find_other_formats(spark):
    rnd = random.Random(5)
    rows = [(i, f"hello {i} please call me +49 30 {rnd.randrange(10**6, 10**7)} today", "", "", "") for i in range(40)]
    rows += [(100, "so please call me 0049-30-7654321 today", "", "", ""), (101, "order number 12345678 is late", "", "", ""), (None, None, None, None, None), (103, "", "", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    patterns = learn_patterns(docs)
    assert _kinds(patterns) == {"call me": "phone"}
    found = {r.doc_id: [(s.kind, s.start, s.end, s.by_format) for s in r.spans] for r in find_personal_data(docs, patterns).collect()}
    assert found[100] == [("phone", 18, 33, False)]
    assert found[101] == found[None] == found[103] == []
    assert all(found[i][0][0] == "phone" and found[i][0][3] for i in range(40))
    clean = {r.doc_id: r for r in redact_personal_data(docs, patterns).collect()}
    assert clean[100].text == "so please call me [PHONE] today" and clean[100].kind == ""
    assert clean[101].text == rows[41][1] and clean[None].text is None


def test_rare_contexts_count_among_many_seeds(spark):
    rows = [(i, "a@b.example " * 150, "", "", "") for i in range(1000)]
    rows += [(2000 + i, f"please call me +49 30 765432{i} today", "", "", "") for i in range(6)]
    rows += [(3000, "please call me 0049-30-7654321 today", "", "", "")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    patterns = learn_patterns(docs)
    assert _kinds(patterns) == {"call me": "phone"}
    clean = redact_personal_data(docs, patterns)
    assert clean.count() == len(rows)
    assert [r.text for r in clean.where("doc_id = 3000").collect()] == ["please call me [PHONE] today"] * 2


def test_no_seeds_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "nothing here", "", "", "")], SCHEMA)
    assert _kinds(learn_patterns(docs)) == {} == _kinds(learn_patterns(docs.limit(0)))
    assert find_personal_data(docs.limit(0), learn_patterns(docs)).collect() == []
    assert KINDS == ["email", "ip", "card", "phone"]
