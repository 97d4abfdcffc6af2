"""Personal data in texts: fixed formats, and identifiers found by bootstrapped contexts.

E-mail and IP addresses, card and phone numbers are found by their format.
They are also the seeds of a contextual search for identifiers in other
formats.  The two words before a seed form a lexical pattern.  Patterns and the
identifiers that follow them make a bipartite graph, which Spark scores in
turns: a pattern is as good as the identifiers after it, and an identifier that
is no seed as good as the patterns before it.  What follows a pattern of high
confidence then counts as personal data of the pattern's kind.

Patterns stay in a table, which is joined with those of the texts, so their
number may grow with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifstar.llm.batches import in_slices
from tarifstar.sources.storage import materialize, new_run_dir

KINDS = ["email", "ip", "card", "phone"]
#: A pattern needs this many different seeds.
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.8
ROUNDS = 3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_CANDIDATE = re.compile(r"[0-9@][0-9A-Za-z@._%+/:-]*")
#: Characters before an identifier in which its pattern lies.
_CONTEXT_CHARS = 60
_KEY = ["_high", "_low"]

Span = tuple[int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    # Found from the '@', so that a long run of letters without one costs nothing.
    end = 0
    for domain in _DOMAIN.finditer(text):
        before = text[end : domain.start()]
        start = end + len(before.rstrip(_LOCAL))
        if start < domain.start():
            yield start, domain.end()
            end = domain.end()
        else:
            end = domain.start() + 1


def formatted(text: str) -> dict[str, list[Span]]:
    """Spans (start, end) of each kind in code points, leftmost first, without overlaps within a kind."""
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    if "@" in text:
        found["email"] = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part := g.lstrip("0")) <= 3 and int(part or 0) <= 255 for g in m.groups()):
            found["ip"].append(m.span())
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGITS.sub("", m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found["card"].append(m.span())
    if "+" in text:
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def other_identifiers(text: str, known: Iterable[Span]) -> Iterator[Span]:
    """Runs of letters, digits and joining marks with an '@' or five digits, apart from the known spans."""
    taken, end, i = sorted(known), 0, 0
    for m in _CANDIDATE.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        end = m.end()
        token = text[start:end].rstrip("._%+/:-@")
        stop = start + len(token)
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if (i == len(taken) or taken[i][0] >= stop) and (0 < token.find("@") or sum(map(token.count, "0123456789")) >= 5):
            yield start, stop


def pattern_before(text: str, start: int) -> str | None:
    """The two words before ``start``, in lower case with digits as 0; None if there are fewer."""
    words = text[max(0, start - _CONTEXT_CHARS) : start].lower().split()[-2:]
    return re.sub(r"[0-9]", "0", " ".join(words)) if len(words) == 2 else None


def _occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pattern, instance and, for seeds, kind of each identifier in the texts."""
    for batch in in_slices(batches):
        out = []
        for text in batch.column("text").to_pylist():
            if not text:
                continue
            seeds = [(span, kind) for kind, spans in formatted(text).items() for span in spans]
            others = [(span, None) for span in other_identifiers(text, (s for s, _ in seeds))]
            for (start, end), kind in seeds + others:
                if pattern := pattern_before(text, start):
                    out.append((pattern, xxhash.xxh3_64_intdigest(text[start:end].lower()) - (1 << 63), kind))
        columns = list(zip(*out)) or [(), (), ()]
        types = (pa.string(), pa.int64(), pa.string())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["pattern", "instance", "kind"])


def learn_patterns(docs: DataFrame, min_seeds: int = MIN_SEEDS, min_confidence: float = MIN_CONFIDENCE, rounds: int = ROUNDS) -> DataFrame:
    """Each ``pattern`` of high confidence in ``docs`` (text), with the ``kind`` of most of its seeds."""
    work = new_run_dir(docs.sparkSession, "identifier-patterns")
    seen = docs.select("text").mapInArrow(_occurrences, "pattern string, instance bigint, kind string")
    edges = materialize(seen.groupBy("pattern", "instance", "kind").agg(F.count(F.lit(1)).alias("n")), f"{work}/occurrences")
    usable = edges.where("kind is not null").groupBy("pattern").agg(F.count(F.lit(1)).alias("_seeds")).where(F.col("_seeds") >= min_seeds)
    graph = materialize(edges.join(usable.select("pattern"), "pattern").select("pattern", "instance", "kind", "n"), f"{work}/graph")
    if graph.isEmpty():
        return graph.select("pattern", "kind")
    scores = graph.groupBy("instance").agg(F.max(F.col("kind").isNotNull()).cast("double").alias("score"))
    for i in range(rounds):
        # The one added to the count keeps patterns with few identifiers from full confidence.
        patterns = graph.join(scores, "instance").groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("confidence"))
        patterns = materialize(patterns, f"{work}/patterns_{i}")
        missed = F.exp(F.sum(F.log(1 - F.least("confidence", F.lit(0.999)))))
        seed = F.max(F.col("kind").isNotNull())
        scores = graph.join(patterns, "pattern").groupBy("instance").agg(F.when(seed, 1.0).otherwise(1 - missed).alias("score"))
    kinds = graph.where("kind is not null").groupBy("pattern", "kind").agg(F.sum("n").alias("n")).groupBy("pattern").agg(F.max(F.struct("n", "kind")).alias("top"))
    best = patterns.where(F.col("confidence") >= min_confidence).join(kinds, "pattern")
    return materialize(best.select("pattern", "top.kind"), f"{work}/reliable")


def _searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, the spans found by format, with their kind's place in ``KINDS``, and other identifiers with their patterns."""
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("by_format", pa.bool_())]))
    other = pa.list_(pa.struct([("pattern", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in in_slices(batches):
        spans, others = [], []
        for text in batch.column("text").to_pylist():
            found = formatted(text or "")
            known = [s for kind in KINDS for s in found[kind]]
            spans.append([{"kind": i, "start": a, "end": b, "by_format": True} for i, kind in enumerate(KINDS) for a, b in found[kind]])
            before = ((pattern_before(text, a), a, b) for a, b in other_identifiers(text or "", known))
            others.append([{"pattern": p, "start": a, "end": b} for p, a, b in before if p])
        columns = [*(batch.column(c) for c in ("doc_id", *_KEY)), pa.array(spans, span), pa.array(others, other)]
        yield pa.record_batch(columns, names=["doc_id", *_KEY, "spans", "others"])


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of 128 bits that rows share only if their texts are equal."""
    return docs.withColumns({"_high": F.xxhash64("doc_id", "text"), "_low": F.xxhash64("text", "doc_id", F.lit(1))})


def _all_spans(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, its key and all spans."""
    searched = _with_key(docs.select("doc_id", "text")).mapInArrow(
        _searched,
        "doc_id bigint, _high bigint, _low bigint, spans array<struct<kind:int,start:bigint,end:bigint,by_format:boolean>>,"
        " others array<struct<pattern:string,start:bigint,end:bigint>>",
    )
    searched = materialize(searched, f"{new_run_dir(docs.sparkSession, 'personal-data')}/searched")
    kinds = F.array(*map(F.lit, KINDS))
    numbered = patterns.select("pattern", (F.array_position(kinds, F.col("kind")) - 1).cast("int").alias("kind"))
    span = F.struct("kind", "start", "end", F.lit(False).alias("by_format"))
    # A set, as rows that are repeated as a whole share a key.
    by_context = searched.select(*_KEY, F.inline("others")).join(numbered, "pattern").groupBy(*_KEY).agg(F.collect_set(span).alias("more"))
    joined = searched.drop("others").join(by_context, _KEY, "left")
    ordered = F.array_sort(F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")))
    named = F.transform(ordered, lambda s: F.struct(kinds[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["by_format"].alias("by_format")))
    return joined.select("doc_id", *_KEY, named.alias("spans"))


def find_personal_data(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and spans (kind, start, end, by_format).

    ``patterns`` are those of ``learn_patterns``.  Positions are in code points,
    ends exclusive; spans are ordered by kind (as in ``KINDS``) and start.  A
    null or empty text has none.  Rows are independent of each other; other
    columns are ignored.
    """
    return _all_spans(docs, patterns).select("doc_id", "spans")


def redacted(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """The text with each stretch of personal data (start, end, kind) replaced by its kind in brackets."""
    parts, end = [], 0
    for start, stop, kind in sorted(spans):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def redact_personal_data(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with personal data in ``text`` replaced; null texts stay null."""
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            at = batch.schema.get_field_index("text")
            rows = zip(batch.column(at).to_pylist(), batch.column("_spans").to_pylist())
            texts = [redacted(t, ((s["start"], s["end"], s["kind"]) for s in spans)) if spans else t for t, spans in rows]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(names)

    found = _all_spans(docs, patterns).where(F.size("spans") > 0).select(*_KEY, F.col("spans").alias("_spans")).dropDuplicates(_KEY)
    return _with_key(docs).join(found, _KEY, "left").mapInArrow(run, docs.schema)
