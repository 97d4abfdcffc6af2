"""Schedules stay within one block of the target shares, and mixes keep every row."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tarifstar.llm.mixing import mix, schedule, target_weights

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, blocks string"


def _furthest_off(sources):
    """Largest gap, after any slot, between a source's blocks and its exact share while none has run out."""
    total, seen, worst = sum(w for _, _, w in sources), Counter(), 0.0
    sizes = {s: n for s, n, _ in sources}
    for slot, (source, block) in enumerate(schedule(sources), 1):
        assert block == seen[source]
        seen[source] += 1
        if any(slot * w / total > sizes[s] for s, _, w in sources):
            break
        worst = max(worst, *(abs(seen[s] - slot * w / total) for s, _, w in sources))
    return worst


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(0.01, 10), min_size=1, max_size=12))
def test_each_share_is_less_than_a_block_off(values):
    total = sum(values)
    assert _furthest_off([(str(i), 2 + int(3000 * v / total), v) for i, v in enumerate(values)]) < 1 + 1e-5


def test_a_large_share_among_many_small_ones_is_exact():
    small = [(f"s{i:03}", 60, 0.5 / 199) for i in range(199)]
    assert _furthest_off([("large", 11_000, 0.5), *small]) < 1 + 1e-5


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 900), st.floats(0.1, 5)), min_size=1, max_size=6))
def test_every_block_has_a_slot_of_its_own(sources):
    blocks = {str(i): n for i, (n, _) in enumerate(sources)}
    slots = list(schedule((str(i), n, w) for i, (n, w) in enumerate(sources)))
    assert len(set(slots)) == len(slots)
    assert Counter(s for s, _ in slots) == Counter({s: n for s, n in blocks.items() if n})


def test_others_go_on_in_proportion_when_a_source_runs_out():
    order = [s for s, _ in schedule([("a", 10, 2.0), ("b", 300, 2.0), ("c", 100, 1.0)])]
    # The first source ends at slot 25; from then on, two thirds are of the second one.
    for slot in range(25, 300):
        assert abs(order[:slot].count("b") - (10 + (slot - 25) * 2 / 3)) < 1 + 1e-5


def test_mix_keeps_rows_and_follows_weights(spark):
    rows = [(i, f"text {i}", "en", "big" if i % 10 else "small", 1, "") for i in range(2000)] + [(None, None, None, None, None, None)] * 2
    df = spark.createDataFrame(rows, SCHEMA)
    got = mix(df, {"big": 3, "small": 1}, block_rows=10).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter(rows)
    first = Counter(r.source for r in got if r.mix_slot < 60)
    assert abs(first["small"] - 150) <= 20 and abs(first["big"] - 450) <= 20
    assert mix(df.limit(0)).collect() == []


def test_every_source_has_a_weight(spark):
    sizes = spark.createDataFrame([("big", 1000), ("small", 100), ("", 1), ("x", 1)], "_source string, rows bigint")
    assert {r["_source"]: r.weight for r in target_weights(sizes, evenness=1).collect()} == {"big": 1000, "small": 100, "": 1, "x": 1}
    assert {r["_source"]: r.weight for r in target_weights(sizes, {"big": 3, "small": 1}).collect()} == {"big": 3, "small": 1, "": 0.5, "x": 0.5}


def test_many_equal_sources_are_all_mixed(spark):
    rows = [(i, f"text {i}", "en", f"site{i % 600}", 1, "") for i in range(3000)]
    got = mix(spark.createDataFrame(rows, SCHEMA), block_rows=1).collect()
    assert len({r.source for r in got if r.mix_slot < 600}) == 600
