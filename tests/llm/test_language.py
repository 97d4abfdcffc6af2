"""Language identification: held-out accuracy, mixed texts and the exactness of the path."""

from __future__ import annotations

import itertools
import random

import numpy as np

from tarifstar.llm.language import best_path, identify, learn, reject_undetermined, words_of

SCHEMA = "doc_id bigint, text string, lang string, score string, spans string"
VOCABULARY = {
    "en": "the of and to in is that with for was only they should never would think thing",
    "de": "der die das und nicht mit für eine auch sich werden schon über zwischen möchte",
    "ru": "и в не на что он как это по но они мы весь который человек",
}


def _text(rnd, lang, n=60):
    return " ".join(rnd.choice(VOCABULARY[lang].split()) for _ in range(n))


def _model(spark, rnd):
    rows = [(i, _text(rnd, lang), lang, "", "") for i, lang in enumerate(list(VOCABULARY) * 30)]
    return learn(spark.createDataFrame(rows + [(None, None, "en", "", ""), (5, "x y", None, "", "")], SCHEMA))


def test_held_out_texts_and_spans(spark):
    rnd = random.Random(1)
    model = _model(spark, rnd)
    assert model.languages == ["de", "en", "ru"]
    rows = [(i, _text(rnd, lang, 20), lang, "", "") for i, lang in enumerate(list(VOCABULARY) * 20)]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang, _, _ in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in got.values())

    mixed = _text(rnd, "en", 30) + ". " + _text(rnd, "de", 80) + "! " + _text(rnd, "ru", 10)
    odd = [(1, mixed, "", "", ""), (None, None, None, None, None), (2, "", "", "", ""), (2, "123 !?", "", "", ""), (3, "漢字", "", "", "")]
    df = spark.createDataFrame(odd, SCHEMA)
    by_text = [(r.lang_pred, r.score > 0, [(s.lang, s.first, s.n) for s in r.spans]) for r in identify(df, model).collect()]
    assert by_text[0] == ("de", True, [("en", 0, 30), ("de", 30, 80), ("ru", 110, 10)])
    assert [x[:2] for x in by_text[1:4]] == [("und", False)] * 3
    assert reject_undetermined(df, model, 0.1).select("doc_id", "text").collect()[0].doc_id == 1
    assert reject_undetermined(df, model, 0.0).count() == 2


def test_no_labels_and_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = learn(empty)
    rows = spark.createDataFrame([(1, "the and", None, None, None)], SCHEMA)
    assert [(r.lang_pred, r.score, r.spans) for r in identify(rows, model).collect()] == [("und", 0.0, [])]
    assert identify(empty, model).collect() == []


def test_best_path_beats_every_other():
    rnd = np.random.default_rng(3)
    for _ in range(60):
        scores = rnd.normal(0, rnd.choice([0.4, 3]), (6, 3)).astype(np.float32)

        def value(path):
            return sum(scores[i, p] for i, p in enumerate(path)) - 4 * sum(a != b for a, b in zip(path, path[1:]))

        assert abs(value(best_path(scores, 4.0)) - max(map(value, itertools.product(range(3), repeat=6)))) < 1e-4


def test_words_beside_long_runs_of_marks():
    marks = "\u0301" * 1_000_000
    assert words_of(f"{marks} {marks}É a{marks[:2]} 1") == [marks + "é", "a" + marks[:2]]
    assert words_of(marks) == []
