"""Repairing the turns of conversations at the least cost.

A well-formed conversation has an optional system turn and then pairs of a user
and an assistant turn.  Each turn may be kept, given another role or deleted, and
empty turns may be inserted.  Blank turns and repeats must be deleted, and a turn
whose text is cut off costs extra unless it is.  Of the cheapest repairs, the one
whose edits (their initials in order) sort first is chosen.

The repair is found by a depth-first branch-and-bound search.  A prefix of edits
is given up when even the least cost of the turns that follow can't beat the best
repair so far, or when a cheaper prefix led to the same place.

Turns are sorted over all tasks and stored, then cut into blocks of successive
turns.  A conversation that crosses blocks is solved in parts, one for every role
that may come before and after the part, and the parts are then linked.  So texts
of a long conversation never gather in one task, only a few bytes for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tarifstar.sources.storage import materialize, new_run_dir

WHITE = "\t\n\x0b\x0c\r "
SENTENCE_ENDS = [".", "!", "?"]
#: Costs of the edits, and of a cut-off text that stays.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: log2 of the turns in a block.
BLOCK_BITS = 9

# What has come last: nothing, the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
_AFTER_KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that an inserted or changed turn gets.
_AFTER_NEW = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
_LEGAL_PAIRS = {"su", "ua", "au"}

#: A turn to repair: initial of its role, whether its text is cut off, and, for turns
#: that must go, how many of them there are in a row (0 for others).
Turn = tuple[str, bool, int]


def least_costs(turns: list[Turn]) -> list[int]:
    """For each place, a cost that repairing the turns from there on can't be below.

    Counted are deletions that must be, texts that are cut off, and one edit for each
    of several separate pairs of neighbours that can't follow each other.
    """
    least, following = [0] * (len(turns) + 1), None  # the next turn that may stay
    for i in range(len(turns) - 1, -1, -1):
        initial, cut_off, gone = turns[i]
        least[i] = least[i + 1] + (DELETE * gone if gone else CUT_OFF * cut_off)
        if gone:
            continue
        if following is not None and initial + turns[following][0] not in _LEGAL_PAIRS:
            other_cut_off = turns[following][1]
            between = least[i + 1] - least[following]
            # Deleting a turn that is cut off costs little more than leaving it.
            edit = DELETE - CUT_OFF if cut_off or other_cut_off else min(REROLE, DELETE, INSERT)
            pair = CUT_OFF * (cut_off + other_cut_off) + edit + between + least[following + 1]
            least[i] = max(least[i], pair)
        following = i
    return least


def _first_repair(turns: list[Turn], last: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """A repair to begin with: keep what may stay, change the role of the rest."""
    cost, edits = 0, []
    for initial, cut_off, gone in turns:
        if gone:
            cost, edits = cost + DELETE * gone, [*edits, "D" * gone]
            continue
        kept = _AFTER_KEPT.get((last, initial))
        cost += CUT_OFF * cut_off + (0 if kept else REROLE)
        edits.append("K" if kept else "R")
        last = kept or _AFTER_NEW[last]
    while last not in ends and max(ends) >= USER:
        cost, last = cost + INSERT, _AFTER_NEW[last]
        edits.append("I")
    return (cost, "".join(edits)) if last in ends else None


def cheapest_repair(turns: list[Turn], last: int = NOTHING, ends: tuple[int, ...] = COMPLETE) -> tuple[int, str] | None:
    """Cost and edits of the best repair that begins after ``last`` and ends in one of ``ends``; None if there is none."""
    least = least_costs(turns)
    best = _first_repair(turns, last, ends)
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, last, 0, "")]
    while stack:
        i, last, cost, edits = stack.pop()
        if best and (cost + least[i], edits) > (best[0], best[1][: len(edits)]):
            continue
        no_way_back = last > max(ends) and max(ends) < USER
        if no_way_back or (i, last) in reached and reached[i, last] <= (cost, edits):
            continue
        reached[i, last] = (cost, edits)
        if i == len(turns) and last in ends and (best is None or (cost, edits) < best):
            best = (cost, edits)
        # The edit whose initial sorts first is tried first, so it is pushed last.
        after = _AFTER_NEW[last]
        if i == len(turns):
            stack.append((i, after, cost + INSERT, edits + "I"))
            continue
        initial, cut_off, gone = turns[i]
        if gone:  # an insertion before a deletion never sorts first
            stack.append((i + 1, last, cost + DELETE * gone, edits + "D" * gone))
            continue
        stays = cost + CUT_OFF * cut_off
        stack.append((i + 1, after, stays + REROLE, edits + "R"))
        if kept := _AFTER_KEPT.get((last, initial)):
            stack.append((i + 1, kept, stays, edits + "K"))
        stack.append((i, after, cost + INSERT, edits + "I"))
        stack.append((i + 1, last, cost + DELETE, edits + "D"))
    return best


# --- blocks of turns ----------------------------------------------------------------------------

_WAYS = "array<struct<last:int,next:int,cost:bigint,edits:string>>"
_PART = (
    "conv_id {id}, block bigint, whole boolean, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "initials string, first_turn bigint, last_turn bigint, turns bigint, ways " + _WAYS
)
_REPAIR = "conv_id {id}, block bigint, last int, cost bigint, edits string, blank bigint, duplicate bigint, truncated bigint, illegal bigint, first_turn bigint, last_turn bigint, turns bigint"


def _turns_of(rows: list[dict]) -> list[Turn]:
    """Stored rows (a row with its copies) as turns; the copies after a first text must go."""
    turns: list[Turn] = []
    for r in rows:
        stays = r["first"] and not r["blank"]
        if stays:
            turns.append((r["initial"], r["cut_off"], 0))
        if r["n"] > stays:
            turns.append((r["initial"], False, r["n"] - stays))
    return turns


def _part(conv_id, block: int, rows: list[dict], whole: bool) -> dict:
    turns, numbers = _turns_of(rows), [r["turn"] for r in rows if r["turn"] is not None]
    if whole:
        ways = [(NOTHING, ASSISTANT, cheapest_repair(turns))]
    else:
        ways = [(a, b, cheapest_repair(turns, a, (b,))) for a in range(4) for b in range(4)]
    initials = [r["initial"] for r in rows]
    return {
        "conv_id": conv_id, "block": block, "whole": whole,
        "blank": sum(r["n"] for r in rows if r["blank"]),
        "duplicate": sum(r["n"] - r["first"] for r in rows if not r["blank"]),
        "truncated": sum(r["first"] and not r["blank"] and r["cut_off"] for r in rows),
        "illegal": sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:])) + sum(r["n"] - 1 for r in rows),
        "initials": f"{initials[0] or ' '}{initials[-1] or ' '}",
        "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None), "turns": len(set(numbers)),
        "ways": [{"last": a, "next": b, "cost": found[0], "edits": found[1]} for a, b, found in ways if found],
    }


def _solve_block(schema: pa.Schema):
    def run(block: pa.Table) -> pa.Table:
        rows = block.sort_by("at").to_pylist()
        found = [(key, list(part)) for key, part in groupby(rows, key=lambda r: r["conv_id"])]
        # The first and the last conversation may have turns in other blocks.
        parts = [_part(key, rows[0]["block"], part, 0 < i < len(found) - 1) for i, (key, part) in enumerate(found)]
        return pa.Table.from_pylist(parts, schema=schema)

    return run


def _link_parts(schema: pa.Schema):
    def run(group: pa.Table) -> pa.Table:
        """Choose a way through each part of one conversation; parts that touch share a turn number or a pair of roles."""
        parts = group.sort_by("block").to_pylist()
        reached = {NOTHING: (0, "", [])}
        for part in parts:
            onward: dict[int, tuple] = {}
            for way in part["ways"]:
                if way["last"] in reached:
                    cost, edits, path = reached[way["last"]]
                    new = (cost + way["cost"], edits + way["edits"], [*path, way])
                    if way["next"] not in onward or new[:2] < onward[way["next"]][:2]:
                        onward[way["next"]] = new
            reached = onward
        _, _, path = min((reached[end] for end in COMPLETE if end in reached), key=lambda r: r[:2])
        before = None
        for part, way in zip(parts, path):
            part.update(last=way["last"], cost=way["cost"], edits=way["edits"])
            if before:
                part["illegal"] += before["initials"][1] + part["initials"][0] not in _LEGAL_PAIRS
                part["turns"] -= part["first_turn"] is not None and part["first_turn"] == before["last_turn"]
            before = part
        return pa.Table.from_pylist([{k: p[k] for k in schema.names} for p in parts], schema=schema)

    return run


def _apply_edits(schema: pa.Schema):
    def run(rows: pa.Table, repairs: pa.Table) -> pa.Table:
        """The repaired turns of one block."""
        stored = {key: list(part) for key, part in groupby(rows.sort_by("at").to_pylist(), key=lambda r: r["conv_id"])}
        out = []
        for repair in repairs.to_pylist():
            # Copies of a row are deleted, so each needs a place only.
            turns = (r for r in stored[repair["conv_id"]] for _ in range(r["n"]))
            last, at = repair["last"], stored[repair["conv_id"]][0]["at"]
            for seq, edit in enumerate(repair["edits"]):
                turn = {"role": None, "text": ""} if edit == "I" else next(turns)
                at = turn.get("at", at)
                if edit == "D":
                    continue
                last = _AFTER_KEPT[last, turn["role"][:1]] if edit == "K" else _AFTER_NEW[last]
                role = turn["role"] if edit == "K" else _ROLE_NAMES[last]
                out.append({"conv_id": repair["conv_id"], "at": at, "seq": seq, "role": role, "text": turn["text"]})
        return pa.Table.from_pylist(out, schema=schema)

    return run


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(ddl))


def stored_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns in order, each with its place ``at``, its number of copies ``n`` and what is wrong with it."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    counted = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("n"))
    work = new_run_dir(turns.sparkSession, "conversations")
    ordered = counted.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text").withColumn("at", F.monotonically_increasing_id())
    stored = materialize(ordered, f"{work}/turns")
    same_text = stored.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
    first = same_text.select("at", F.lit(True).alias("first"))
    words_end = F.rtrim("text", F.lit(WHITE))
    return stored.join(first, "at", "left").select(
        "conv_id", F.shiftright("at", BLOCK_BITS).alias("block"), "at", "turn", "role", "text", "n",
        F.coalesce("first", F.lit(False)).alias("first"),
        (words_end == "").alias("blank"),
        (~F.right(words_end, F.lit(1)).isin(SENTENCE_ENDS)).alias("cut_off"),
        F.substring("role", 1, 1).alias("initial"),
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text); other columns are ignored.

    Returns one row per conversation with its faults, the ``cost`` of its repair and
    the edits (``audit``), and the repaired turns (conv_id, at, seq, role, text), which
    are in order of (at, seq).  Turns are taken in order of their number, null first;
    those with equal numbers by role and text.  A null role or text counts as one
    space, so the turn changes its role or is deleted.  Turns with a null conv_id form
    one conversation.  ``gaps`` counts numbers missing between the least and greatest.
    """
    stored = stored_turns(turns)
    key = turns.schema["conv_id"].dataType.simpleString()
    part, repair = _PART.format(id=key), _REPAIR.format(id=key)
    light = stored.drop("role", "text")
    parts = materialize(
        light.groupBy("block").applyInArrow(_solve_block(_arrow_schema(part)), part),
        f"{new_run_dir(turns.sparkSession, 'conversations')}/parts",
    )
    columns = [c.split()[0] for c in repair.split(", ")]
    alone = parts.where("whole").select("*", F.inline("ways")).select(columns)
    linked = parts.where("not whole").groupBy("conv_id").applyInArrow(_link_parts(_arrow_schema(repair)), repair)
    repairs = materialize(alone.unionByName(linked), f"{new_run_dir(turns.sparkSession, 'conversations')}/repairs")
    counts = [F.sum(c).cast("bigint").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    gaps = F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).cast("bigint")
    edits = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "edits"))), lambda p: p["edits"]), "")
    summary = repairs.groupBy("conv_id").agg(gaps.alias("gaps"), *counts, edits.alias("audit"))
    repaired = f"conv_id {key}, at bigint, seq int, role string, text string"
    out = stored.groupBy("block").cogroup(repairs.groupBy("block")).applyInArrow(_apply_edits(_arrow_schema(repaired)), repaired)
    return summary.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), out


def _hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, begun = None, None, False
    for batch in batches:
        ended = []
        for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
            if begun and conv_id == current:
                digest.update(b"\n" + line.encode())
                continue
            if begun:
                ended.append((current, digest.hexdigest()))
            current, digest, begun = conv_id, hashlib.sha256(line.encode()), True
        yield _digests(ended, batch.schema.field("conv_id").type)
    if begun:
        yield _digests([(current, digest.hexdigest())], batch.schema.field("conv_id").type)


def _digests(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], key), pa.array([r[1] for r in rows], pa.string())], names=["conv_id", "repaired_sha256"])


def digest_of_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, joined by newlines, hashed as they stream by in order."""
    line: Column = F.concat("role", F.lit(":"), "text")
    key = repaired.schema["conv_id"].dataType.simpleString()
    ordered = repaired.select("conv_id", "at", "seq", line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "at", "seq")
    return ordered.select("conv_id", "line").mapInArrow(_hash_runs, f"conv_id {key}, repaired_sha256 string")
