"""Language of texts, with spans for mixed-language texts.

Each word gets a score per language: the log-likelihood of its character
trigrams.  The script of the word narrows the candidates first: a language
that (almost) never uses the script can't claim the word.  A Viterbi pass over
the words then chooses the best sequence of languages, where each switch costs
a fixed penalty, so a foreign word doesn't break a span but a foreign sentence
does.

The model is learned from labelled texts: a bounded sample of them, counted by
Spark into a table of fixed size per language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifstar.llm.batches import in_slices

UNDETERMINED = "und"
#: Labelled texts that a model is learned from, on average.
SAMPLE_TEXTS = 20_000
#: Hashed trigrams per language.
_BUCKETS = 1 << 14
#: Log-likelihood that a switch of language must gain.
SWITCH_PENALTY = 12.0
#: A language is a candidate for a script that has at least this share of its letters.
_SCRIPT_SHARE = 0.01
_NO_CANDIDATE = -1000.0

#: First and last code points of scripts. Letters outside of them share one more class.
SCRIPTS = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
_RANGES = sorted((a, b, i) for i, name in enumerate(SCRIPTS) for a, b in SCRIPTS[name])
_FIRSTS, _LASTS, _CLASSES = (np.array(x) for x in zip(*_RANGES))
# Begun only where no letter or mark precedes, so a long run of marks is looked at once.
_LETTERS = regex.compile(r"(?<![\p{L}\p{M}])\p{M}*+\p{L}[\p{L}\p{M}]*")


@dataclass(frozen=True)
class LanguageModel:
    """Languages by name, trigram log-likelihoods (bucket x language) and candidates (script x language)."""

    languages: list[str]
    likelihood: np.ndarray
    candidates: np.ndarray


def words_of(text: str | None) -> list[str]:
    """Runs of letters with their marks, lower-cased."""
    return _LETTERS.findall((text or "").lower())


def _scripts(words: list[str]) -> np.ndarray:
    """Script class of each word's first letter."""
    first = np.fromiter((ord(w[0]) for w in words), np.int64, len(words))
    at = np.maximum(np.searchsorted(_FIRSTS, first, "right") - 1, 0)
    inside = (first >= _FIRSTS[at]) & (first <= _LASTS[at])
    return np.where(inside, _CLASSES[at], len(SCRIPTS))


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the words, each between blanks, and where each word's trigrams begin."""
    points = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    h = (points[:-2] * np.uint64(0x9E3779B1) + points[1:-1]) * np.uint64(0x85EBCA77) + points[2:]
    h ^= h >> np.uint64(17)
    h = (h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)
    # A word of n letters has n trigrams; the one around the blank after it belongs to none.
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes + 1) - sizes - 1
    return h.astype(np.int64), starts


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language of hashed trigrams, and of letters per script (buckets from ``_BUCKETS`` on)."""
    counts: dict[str, np.ndarray] = {}
    for batch in in_slices(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            words = words_of(text)
            if not words:
                continue
            seen = counts.setdefault(lang, np.zeros(_BUCKETS + len(SCRIPTS) + 1, np.int64))
            grams, starts = _trigrams(words)
            inside = np.ones(len(grams), bool)
            inside[starts[1:] - 1] = False
            seen[:_BUCKETS] += np.bincount(grams[inside], minlength=_BUCKETS)
            seen[_BUCKETS:] += np.bincount(_scripts(words), weights=[len(w) for w in words], minlength=len(SCRIPTS) + 1).astype(np.int64)
    for lang, seen in counts.items():
        at = np.flatnonzero(seen)
        yield pa.record_batch([pa.array([lang] * len(at)), pa.array(at), pa.array(seen[at])], names=["lang", "bucket", "n"])


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Model of the languages in ``labelled`` (doc_id, text, lang).

    About ``sample_texts`` texts, chosen by a hash, are counted whole; all of
    them if there are no more.  Rows without text or label are left out.  The
    table that reaches the driver has a fixed number of rows per language.
    """
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    per_million = int(1_000_000 * min(1.0, sample_texts / max(1, usable.count())))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < per_million)
    counts = chosen.select("lang", "text").mapInArrow(_counted, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((_BUCKETS + len(SCRIPTS) + 1, len(languages)))
    table[found["bucket"], [languages.index(x) for x in found["lang"]]] = found["n"]
    grams, letters = table[:_BUCKETS] + 0.5, table[_BUCKETS:]
    candidates = letters >= _SCRIPT_SHARE * letters.sum(axis=0)
    candidates[~candidates.any(axis=1)] = True  # a script that no language uses excludes none
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), candidates)


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """Score of each word for each language (words x languages)."""
    grams, starts = _trigrams(words)
    likelihood = model.likelihood[grams]
    likelihood[starts[1:] - 1] = 0
    return np.add.reduceat(likelihood, starts, axis=0) + np.where(model.candidates[_scripts(words)], 0, np.float32(_NO_CANDIDATE))


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Language index of each word on the path with the best sum of scores less ``penalty`` per switch."""
    top = int(scores.sum(axis=0, dtype=np.float64).argmax())
    # If no stretch gains half a penalty by leaving the best single language, no path beats staying.
    gain = np.cumsum(scores - scores[:, top : top + 1], axis=0, dtype=np.float64)
    low = np.minimum.accumulate(np.vstack([np.zeros(gain.shape[1]), gain[:-1]]), axis=0)
    if (gain - low).max() <= penalty / 2:
        return np.full(len(scores), top)
    n = scores.shape[1]
    best, came_from = [0.0] * n, []
    for i, row in enumerate(scores.tolist()):
        if i:
            leader = max(range(n), key=best.__getitem__)
            switched = best[leader] - penalty
            came_from.append([k if best[k] >= switched else leader for k in range(n)])
            best = [max(b, switched) + s for b, s in zip(best, row)]
        else:
            best = row
    path = [max(range(n), key=best.__getitem__)]
    for back in reversed(came_from):
        path.append(back[path[-1]])
    return np.array(path[::-1])


def _labelled(model: LanguageModel, penalty: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            split = [words_of(t) for t in batch.column("text").to_pylist()]
            distinct = list(dict.fromkeys(chain.from_iterable(split))) if model.languages else []
            if distinct:
                scores = word_scores(distinct, model)
                number = {w: i for i, w in enumerate(distinct)}
                shares = np.exp(scores - scores.max(axis=1, keepdims=True))
                shares /= shares.sum(axis=1, keepdims=True)
                sizes = np.fromiter(map(len, distinct), np.int64, len(distinct))
            languages, certainty, spans = [], [], []
            for words in split:
                if not words or not distinct:
                    languages.append(UNDETERMINED), certainty.append(0.0), spans.append([])
                    continue
                at = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
                path = best_path(scores[at], penalty)
                letters = sizes[at]
                top = int(np.bincount(path, weights=letters, minlength=len(model.languages)).argmax())
                mine = path == top
                languages.append(model.languages[top])
                certainty.append(float((letters * shares[at, top])[mine].sum() / letters.sum()))
                starts = np.flatnonzero(np.concatenate(([True], path[1:] != path[:-1])))
                stops = np.append(starts[1:], len(path))
                spans.append([{"first": a, "n": b - a, "lang": model.languages[path[a]]} for a, b in zip(starts.tolist(), stops.tolist())])
            span = pa.list_(pa.struct([("first", pa.int64()), ("n", pa.int64()), ("lang", pa.string())]))
            columns = {c: batch.column(c) for c in batch.schema.names if c != "text"}
            yield pa.record_batch({**columns, "lang_pred": pa.array(languages, pa.string()), "score": pa.array(certainty, pa.float64()), "spans": pa.array(spans, span)})

    return run


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred, score, spans.

    ``lang_pred`` is the language of most letters; ties go to the first name.
    ``score`` (0 to 1) is the share of all letters that it holds, each weighed
    by how clearly its word is of that language.  ``spans`` lists runs of words
    (``first`` from 0, ``n`` words) of one language.  A text that is null or has
    no letter is ``und`` with score 0, and so is every text if the model knows
    no language.  Rows are independent of each other; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _labelled(model, penalty), "doc_id bigint, lang_pred string, score double, spans array<struct<first:bigint,n:bigint,lang:string>>"
    )


def reject_undetermined(docs: DataFrame, model: LanguageModel, min_score: float, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The rows of ``docs`` whose language can be told with at least ``min_score``, all columns unchanged."""
    judge = _labelled(model, penalty)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = next(judge([batch.select(["text"]).add_column(0, "row", pa.array(range(batch.num_rows)))]))
            kept = [lang != UNDETERMINED and score >= min_score for lang, score in zip(found["lang_pred"].to_pylist(), found["score"].to_pylist())]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
