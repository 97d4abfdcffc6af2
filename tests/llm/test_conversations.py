"""Repairs of conversations against all possible ones; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tarifstar.llm import conversations
from tarifstar.llm.conversations import DELETE, INSERT, REROLE, cheapest_repair, digest_of_turns, repair_conversations

ENDS = ".!?"
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def all_repairs(rows: list[tuple[str, str, str]], limit: int):
    """(cost, edits, lines) of every repair of (role, text, fault) rows up to a cost, legal or not."""
    stack = [(0, 0, "", ())]
    while stack:
        i, cost, edits, lines = stack.pop()
        if cost > limit:
            continue
        if i == len(rows):
            yield cost, edits, lines
        for role in ("user", "assistant"):
            stack.append((i, cost + INSERT, edits + "I", (*lines, f"{role}:")))
        if i < len(rows):
            role, text, fault = rows[i]
            stack.append((i + 1, cost + DELETE, edits + "D", lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                stack.append((i + 1, cost + more, edits + "K", (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    stack.append((i + 1, cost + more + REROLE, edits + "R", (*lines, f"{new}:{text}")))


def expected(rows: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """All result columns of one conversation, by trying every repair."""
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    judged, seen = [], set()
    for _, role, text in rows:
        words = text.strip("\t\n\x0b\x0c\r ")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ENDS else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    legal = re.compile("(s?(ua)+)?")
    best = min(r for r in all_repairs(judged, 4 * len(rows)) if legal.fullmatch("".join(line[:1] for line in r[2])))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(f == name for _, _, f in judged) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    return (gaps, *faults, illegal, best[0], best[1], hashlib.sha256("\n".join(best[2]).encode()).hexdigest())


def random_rows(rng: random.Random, n: int) -> list[tuple]:
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    texts = ["One.", "Two!", "Three", "", None, " \n", "Four? \t", "Five\x0b"]
    return [(rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]


@pytest.mark.parametrize("block_bits", [9, 1])
def test_equals_all_repairs(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    rng = random.Random(5)
    found = {i: random_rows(rng, rng.choice([1, 2, 3, 4])) for i in range(60)} | {None: [(1, "user", "Hi.")]}
    rows = [(i, *row) for i, turns in found.items() for row in turns]
    summary, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    digests = {r[0]: r[1] for r in digest_of_turns(repaired).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, empty)) for r in summary.collect()}
    assert got == {i: expected(turns) for i, turns in found.items()}


def test_long_conversation_in_parts(spark, monkeypatch):
    rng = random.Random(6)
    roles = [rng.choice(["user", "assistant", "assistant"]) for _ in range(300)]
    rows = [(1, i, role, f"Turn {i}" + rng.choice([".", ""])) for i, role in enumerate(roles)]
    whole = cheapest_repair([(r[2][0], r[3][-1] != ".", 0) for r in rows])
    monkeypatch.setattr(conversations, "BLOCK_BITS", 4)
    summary, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    row = summary.first()
    assert (row.cost, row.audit) == whole
    lines = [r.role[0] for r in repaired.orderBy("at", "seq").collect()]
    assert re.fullmatch("(ua)+", "".join(lines)) and len(lines) == len(whole[1]) - whole[1].count("D")


def test_many_copies_of_one_turn(spark):
    rows = [(1, 0, "user", "Hi."), (1, 2, "assistant", "Hello.")]
    turns = spark.createDataFrame(rows, SCHEMA).unionByName(spark.range(5000).selectExpr("1L conv_id", "1L turn", "'user' role", "'Hi.' text"))
    row = repair_conversations(turns)[0].first()
    assert (row.duplicate, row.cost, row.audit) == (5000, 20000, "K" + "D" * 5000 + "K")


def test_empty_table_and_other_columns(spark):
    empty = spark.createDataFrame([], SCHEMA + ", at string, block string")
    summary, repaired = repair_conversations(empty)
    assert summary.count() == repaired.count() == digest_of_turns(repaired).count() == 0
    rows = [(1, 0, "user", "Hi.", "x", "y"), (1, 1, "assistant", "Hello.", None, "z")]
    assert repair_conversations(spark.createDataFrame(rows, empty.schema))[0].first().audit == "KK"
