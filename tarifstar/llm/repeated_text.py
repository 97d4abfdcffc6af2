"""Removing passages that repeat across or within documents, by longest previous factors.

A byte goes when it lies in a string of ``min_bytes`` bytes that also starts
earlier: in a document with a smaller doc_id, or further up in the same one.
The first copy stays.  In terms of the suffix array over all documents, these
are the starts whose longest previous factor (LPF, the longest match with an
earlier start) reaches ``min_bytes``.

Sorting every suffix of the corpus would move each byte a hundred times, so
only starts that can have a match are sorted:

1. *Anchors.*  Each string of ``min_bytes`` is filed under its least 24-byte
   gram by hash, as equal strings have equal least grams.  Neighbouring strings
   share theirs, which leaves one segment (a run of starts) for about forty
   bytes.
2. *Equal segments.*  Sorted by anchor, segment content and position, every
   segment but the first of equal ones repeats as a whole.  An anchor that
   occurs once has no match at all.
3. *Open segments.*  What is left are anchors with several surroundings, as at
   the ends of a shared passage.  Their strings are put in suffix order, and the
   previous and next smaller positions there give the LPF of each start.

Segments that repeat within a batch of documents are settled there and then,
and the others, sorted, stream through their tasks.  The strings of an anchor
with many surroundings are not put in suffix order but settled the same way, by
their hashes: only the first of equal ones is remembered.
Texts travel compressed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifstar.llm.batches import in_slices
from tarifstar.sources.storage import materialize, new_run_dir

MIN_BYTES = 100
_GRAM = 24
_ODD = 0x9E3779B97F4A7C15
#: Open segments of one anchor that are compared in one group; strings of more are settled by their hashes.
SEGMENTS_PER_GROUP = 4096
#: Strings put in suffix order at a time, give or take one group.
_SORTED_AT_ONCE = 200_000
_LAST = (1 << 63) - 1
_SPREAD = np.int64(0x1E3779B97F4A7C15)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hash of the 24-byte gram at each position, built from halves: 1, 2, 4, 8, then 8 + 16."""
    h, width, factor = data.astype(np.uint64) + np.uint64(1), 1, _ODD
    while width < 16:
        if width == 8:
            eight, eight_factor = h, factor
        h = h[:-width] * np.uint64(factor) + h[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    n = len(data) - _GRAM + 1
    h = h[:n] * np.uint64(eight_factor) + eight[16 : 16 + n]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def segments(data: bytes, min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first start and number of starts of each segment of ``data``."""
    if len(data) < min_bytes:
        return (np.empty(0, np.int64),) * 4
    hashes = _gram_hashes(np.frombuffer(data, np.uint8))
    # High half: the gram's hash; low half: its position, so that ties go to the leftmost.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    grams, width = min_bytes - _GRAM + 1, 1
    while 2 * width <= grams:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < grams:
        least = np.minimum(least[: len(least) - (grams - width)], least[grams - width :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    count = np.diff(np.append(first, len(anchor)))
    digest, view = xxhash.xxh3_64_intdigest, memoryview(data)
    stops = first + count + (min_bytes - 1)
    content = np.fromiter((digest(view[a:b]) for a, b in zip(first.tolist(), stops.tolist())), np.uint64, len(first))
    return hashes[anchor[first]].view(np.int64), content.view(np.int64), first, count


def longest_previous_factors(positions: list[int], lcp: list[int]) -> list[int]:
    """Longest match of each entry with an entry of a smaller position.

    ``positions`` are in suffix order and ``lcp[i]`` is the common prefix of
    entries i - 1 and i.  The longest match is with the nearest smaller
    position before or after an entry; one pass with a stack finds both.
    """
    longest = [0] * len(positions)
    stack: list[tuple[int, int]] = []  # entry, and its common prefix with the entry below it
    for i, position in enumerate(positions):
        shared = lcp[i] if i else 0
        while stack and positions[stack[-1][0]] > position:
            top, below = stack.pop()
            longest[top] = max(below, shared)
            shared = min(below, shared)
        if stack and positions[stack[-1][0]] == position:
            continue  # the same string of a repeated row
        stack.append((i, shared))
    for top, below in stack:
        longest[top] = below
    return longest


def _repeats_here(anchor: np.ndarray, content: np.ndarray, *position: np.ndarray) -> np.ndarray:
    """Which segments have an equal one at an earlier position among those given."""
    order = np.lexsort((*position[::-1], anchor, content))
    new = np.ones(len(order), bool)
    new[1:] = (content[order[1:]] != content[order[:-1]]) | (anchor[order[1:]] != anchor[order[:-1]])
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    repeat = np.zeros(len(order), bool)
    repeat[order] = np.any([p[order] != p[first] for p in position], axis=0)
    return repeat


def _cut(min_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [segments((t or "").encode("utf-8", "surrogatepass"), min_bytes) for t in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            anchor, content, start, count = (np.concatenate([f[i] for f in found]) for i in range(4))
            doc, key = (batch.column(c).to_numpy()[rows] for c in ("doc", "text_key"))
            repeat = _repeats_here(anchor, content, doc, key, start)
            # Repeats need no comparison; any anchor will do, and many of one are spread over all tasks.
            anchor = np.where(repeat, content * (2 * start + 1) ^ doc * _SPREAD, anchor)
            columns = (anchor, content, doc, key, start, count, repeat)
            yield pa.record_batch([pa.array(c) for c in columns], names=["anchor", "content", "doc", "text_key", "start", "n", "repeat"])

    return run


def _sort_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From segments in order of anchor, content and position: the repeats, and firsts of anchors seen again.

    Only the row before, the first position of its run of equal segments and
    one row that waits for its successor are remembered.
    """
    names = ["anchor", "content", "doc", "text_key", "start", "n", "repeat"]
    held = before = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        now = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in names])
        now = now if held is None else np.concatenate([held, now], axis=1)
        yield from _judge(now[:, :-1], before, now[0, -1], first)
        first = _run_starts(now, before, first)[:, -2] if now.shape[1] > 1 else first
        before, held = (now[:, -2] if now.shape[1] > 1 else before), now[:, -1:]
    if held is not None:
        yield from _judge(held, before, None, first)


def _run_starts(now: np.ndarray, before: np.ndarray | None, first: np.ndarray | None) -> np.ndarray:
    """For each row, the position (doc, text_key, start) of the first of its run of equal segments."""
    new = np.ones(now.shape[1], bool)
    new[1:] = (now[:2, 1:] != now[:2, :-1]).any(axis=0)
    goes_on = before is not None and bool((now[:2, 0] == before[:2]).all())
    at = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    starts = now[2:5, at]
    if goes_on:
        starts[:, at == 0] = first[:, None]
    return starts


def _judge(rows: np.ndarray, before: np.ndarray | None, next_anchor: int | None, first: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    if not rows.shape[1]:
        return
    anchor = rows[0]
    repeat = (_run_starts(rows, before, first) != rows[2:5]).any(axis=0) | (rows[6] == 1)
    again = np.zeros(len(anchor), bool)
    again[1:] |= anchor[1:] == anchor[:-1]
    again[:-1] |= anchor[1:] == anchor[:-1]
    again[0] |= before is not None and before[0] == anchor[0]
    again[-1] |= next_anchor is not None and next_anchor == anchor[-1]
    keep = again | repeat
    columns = [pa.array(c) for c in rows[:6, keep]]
    yield pa.record_batch([columns[0], *columns[2:], pa.array(repeat[keep])], names=["anchor", "doc", "text_key", "start", "n", "repeat"])


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed UTF-8."""
    packer = zstandard.ZstdCompressor(level=3)
    for batch in in_slices(batches):
        packed = [packer.compress((t or "").encode("utf-8", "surrogatepass")) for t in batch.column("text").to_pylist()]
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "doc", "text_key")), pa.array(packed, pa.binary())], names=["doc_id", "doc", "text_key", "packed"])


def _open_strings(min_bytes: int):
    """What is compared: the bytes of open segments and, for anchors with many, the hash of each string.

    A string that repeats an earlier one of its batch needs no comparison. Its row has a ``stop``.
    """
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32()))
    names = ["anchor", "part", "doc", "text_key", "start", "stop", "bytes", "starts"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, digest = zstandard.ZstdDecompressor().decompress, xxhash.xxh3_128_digest
        for batch in in_slices(batches):
            out: list[tuple] = []
            hashes, positions = [], []
            for doc, key, packed, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc", "text_key", "packed", "wanted"))):
                data = unpack(packed)
                for w in wanted:
                    start, n = w["start"], w["n"]
                    if w["many"]:
                        hashes += [digest(data[i : i + min_bytes]) for i in range(start, start + n)]
                        positions += [(doc, key, i) for i in range(start, start + n)]
                    else:
                        out.append((w["anchor"], 0, doc, key, start, None, data[start : start + n + min_bytes - 1], list(range(n))))
            columns = list(zip(*out)) or [()] * len(types)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)
            if hashes:
                high, low = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
                doc, key, start = np.array(positions, np.int64).T
                repeat = _repeats_here(high, low, doc, key, start)
                high = np.where(repeat, high * (2 * start + 1) ^ doc * _SPREAD, high)  # spread over all tasks
                stop = pa.array(start + min_bytes, mask=~repeat)
                nothing = [pa.nulls(len(start), t) for t in types[6:]]
                yield pa.record_batch([*map(pa.array, (high, low, doc, key, start)), stop, *nothing], names=names)

    return run


def _repeats_in_order(now: np.ndarray, first: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Which strings (two hashes and a position of three numbers), in this order, repeat the first of their run, and the last run's first.

    ``first`` is that of the strings before.
    """
    rows = now if first is None else np.column_stack([first, now])
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    at = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (rows[2:] != rows[2:, at]).any(axis=0)[-now.shape[1] :], rows[:, at[-1]]


def _ranges(rows: list[dict], min_bytes: int) -> pa.RecordBatch:
    """Repeated stretches of the given segments, from the LPF of their strings in suffix order."""
    sizes = [len(r["bytes"]) for r in rows]
    data = np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8)
    row = np.repeat(np.arange(len(rows)), [len(r["starts"]) for r in rows])
    offset = np.concatenate([np.array(r["starts"], np.int64) for r in rows])
    at = (np.cumsum(sizes) - sizes)[row] + offset
    start = np.array([r["start"] for r in rows])[row] + offset
    doc, key = (np.array([r[c] for r in rows])[row] for c in ("doc", "text_key"))
    # One number for each position, equal only for the strings of a repeated row.
    by_position = np.lexsort((start, key, doc))
    ordered = np.stack([doc, key, start])[:, by_position]
    position = np.empty(len(at), np.int64)
    position[by_position] = np.cumsum(np.concatenate(([False], (ordered[:, 1:] != ordered[:, :-1]).any(axis=0))))

    strings = data[at[:, None] + np.arange(min_bytes)]
    order = np.lexsort((position, strings.view(f"S{min_bytes}").ravel()))
    differs = strings[order[1:]] != strings[order[:-1]]
    lcp = np.concatenate(([0], np.where(differs.any(axis=1), differs.argmax(axis=1), min_bytes))).astype(np.int64)
    lpf = np.empty(len(at), np.int64)
    lpf[order] = longest_previous_factors(position[order].tolist(), lcp.tolist())

    hit = np.flatnonzero(lpf >= min_bytes)
    new = np.ones(len(hit), bool)
    new[1:] = (np.diff(row[hit]) != 0) | (np.diff(start[hit]) != 1)
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(hit))[: len(firsts)] - 1
    a, b = hit[firsts], hit[lasts]
    return pa.record_batch([pa.array(x) for x in (doc[a], key[a], start[a], start[b] + min_bytes)], names=["doc", "text_key", "start", "stop"])


def _compared(min_bytes: int):
    """Runs over open segments in order of their groups, which are never cut, and over hashed strings in order of hash and position."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, strings, group, first = [], 0, None, None
        for batch in in_slices(batches):
            hashed = batch.filter(pc.is_null(batch.column("bytes")))
            yield hashed.filter(pc.is_valid(hashed.column("stop"))).select(["doc", "text_key", "start", "stop"])
            hashed = hashed.filter(pc.is_null(hashed.column("stop")))
            if hashed.num_rows:
                now = np.stack([hashed.column(c).to_numpy() for c in ("anchor", "part", "doc", "text_key", "start")])
                repeat, first = _repeats_in_order(now, first)
                doc, key, start = now[2:, repeat]
                yield pa.record_batch([*map(pa.array, (doc, key, start, start + min_bytes))], names=["doc", "text_key", "start", "stop"])
            for r in batch.filter(pc.is_valid(batch.column("bytes"))).to_pylist():
                if strings >= _SORTED_AT_ONCE and r["anchor"] != group:
                    yield _ranges(rows, min_bytes)
                    rows, strings = [], 0
                group = r["anchor"]
                rows.append(r)
                strings += len(r["starts"])
        if rows:
            yield _ranges(rows, min_bytes)

    return run


def _cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated stretches."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in in_slices(batches):
        out = []
        for doc_id, packed, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "packed", "found"))):
            data, kept, removed, spans, end = unpack(packed), [], 0, 0, 0
            last = -1
            for start, stop in sorted((f["start"], f["stop"]) for f in found or ()):
                if start > last:
                    kept.append(data[end:start])
                    spans += 1
                    last = end = start
                if stop > end:
                    removed += stop - end
                    last = end = stop
            kept.append(data[end:])
            out.append((doc_id, len(data), removed, spans, b"".join(kept)))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_text(docs: DataFrame, min_bytes: int = MIN_BYTES, segments_per_group: int = SEGMENTS_PER_GROUP) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept.

    ``kept`` holds the UTF-8 bytes that remain, ``n_spans`` counts the maximal
    removed runs.  A null text is empty.  Rows that share a doc_id are ordered
    by a hash of their texts; a row that is repeated as a whole counts once, and
    its repeats get the same result.  Rows without a doc_id come last.  Other
    columns are ignored.  ``min_bytes`` must exceed 24.
    """
    work = new_run_dir(docs.sparkSession, "repeated-text")
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"), "text")
    cut = texts.mapInArrow(_cut(min_bytes), "anchor bigint, content bigint, doc bigint, text_key bigint, start bigint, n bigint, repeat boolean")
    in_order = cut.repartition("anchor").sortWithinPartitions("anchor", "content", "doc", "text_key", "start")
    sorted_out = in_order.mapInArrow(_sort_out, "anchor bigint, doc bigint, text_key bigint, start bigint, n bigint, repeat boolean")
    sorted_out = materialize(sorted_out, f"{work}/segments")

    open_ = sorted_out.where("not repeat")
    counts = open_.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    many = (F.col("_n") > segments_per_group).alias("many")
    wanted = open_.join(counts, "anchor").groupBy("doc", "text_key").agg(F.collect_list(F.struct("anchor", "start", "n", many)).alias("wanted"))
    packed = texts.mapInArrow(_packed, "doc_id bigint, doc bigint, text_key bigint, packed binary")
    strings = packed.join(wanted, ["doc", "text_key"]).select("doc", "text_key", "packed", "wanted").mapInArrow(
        _open_strings(min_bytes), "anchor bigint, part bigint, doc bigint, text_key bigint, start bigint, stop bigint, bytes binary, starts array<int>"
    )
    grouped = strings.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "doc", "text_key", "start")
    partial = materialize(grouped.mapInArrow(_compared(min_bytes), "doc bigint, text_key bigint, start bigint, stop bigint"), f"{work}/ranges")

    whole = sorted_out.where("repeat").select("doc", "text_key", "start", (F.col("start") + F.col("n") + (min_bytes - 1)).alias("stop"))
    found = whole.unionByName(partial).groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    return packed.join(found, ["doc", "text_key"], "left").select("doc_id", "packed", "found").mapInArrow(
        _cleaned, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
