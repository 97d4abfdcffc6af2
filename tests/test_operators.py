"""Skew-safe joins, dense ids, row replication and identity clusters against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tarifstar.operators import modeling
from tarifstar.operators.components import component_labels, identity_clusters
from tarifstar.operators.joins import lookup, replicate_rows, salted_join
from tarifstar.operators.keys import dense_ids
from tarifstar.schema import COUNT_COLUMNS


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _skewed(spark):
    rnd = random.Random(7)
    left = [("hot" if rnd.random() < 0.4 else f"k{rnd.randrange(20)}", i) for i in range(400)]
    left += [(None, 1000), (None, 1001), ("hot", 5)]  # a null key and a repeated row
    right = [("hot", f"h{j}") for j in range(30)] + [(f"k{i}", f"v{i}") for i in range(0, 20, 2)] + [(None, "n")]
    return (
        spark.createDataFrame(left, "k string, a int"),
        spark.createDataFrame(right, "rk string, b string"),
    )


def test_salted_inner_join_equals_plain_join(spark):
    left, right = _skewed(spark)
    plain = left.join(right, left["k"] == right["rk"])
    for rows_per_task in (3, 10, 1000):
        salted = salted_join(left, right, [F.col("k")], [F.col("rk")], "inner", rows_per_task)
        assert salted.columns == plain.columns
        assert _rows(salted) == _rows(plain)


def test_salted_left_join_equals_plain_join(spark):
    left, right = _skewed(spark)
    right = right.dropDuplicates(["rk"])
    plain = left.join(right, left["k"] == right["rk"], "left")
    salted = salted_join(left, right, [F.col("k")], [F.col("rk")], "left", 5)
    assert _rows(salted) == _rows(plain)


def test_equal_rows_many_pairs_and_null_keys_are_spread(spark, monkeypatch):
    from tarifstar.operators import joins

    monkeypatch.setattr(joins, "MAX_COPIES", 10)
    # 300 x 200 pairs of one key, under the limit of rows; most rows are equal to others.
    left = spark.createDataFrame([("hot", i % 3) for i in range(300)] + [(None, i) for i in range(500)], "k string, a int")
    right = spark.createDataFrame([("hot", i % 2) for i in range(200)] + [(None, 1)], "rk string, b int")
    plain = left.join(right, left["k"] == right["rk"])
    salted = salted_join(left, right, [F.col("k")], [F.col("rk")], "inner", 1000, pairs_per_task=1000)
    assert _rows(salted.groupBy(*salted.columns).count()) == _rows(plain.groupBy(*plain.columns).count())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = salted.groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 4 and max(r["count"] for r in tasks) < 60_000 / 2
        one = right.dropDuplicates(["rk"])
        looked_up = salted_join(left, one.hint("merge"), [F.col("k")], [F.col("rk")], "left", 1000)
        nulls = looked_up.where("k is null").groupBy(F.spark_partition_id()).count().collect()
        assert len(nulls) > 4 and sum(r["count"] for r in nulls) == 500
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_lookup_paths_agree(spark):
    left, right = _skewed(spark)
    dim = right.dropDuplicates(["rk"])
    size = 1000
    by_broadcast = lookup(left, dim, size, [F.col("k")], [F.col("rk")], broadcast_bytes=size)
    by_shuffle = lookup(left, dim, size, [F.col("k")], [F.col("rk")], broadcast_bytes=0, rows_per_task=4)
    assert _rows(by_broadcast) == _rows(by_shuffle)
    assert by_shuffle.count() == left.count()


def test_replicate_rows_repeats_each_row(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", None), ("d", 25), ("a", 3)], "x string, n int")
    out = replicate_rows(df, "n", partitions=4, chunk=4)
    counts = dict((r[0], r[1]) for r in out.groupBy("x").count().collect())
    assert counts == {"a": 6, "d": 25}
    assert out.columns == ["x", "n"]


def test_dense_ids_follow_natural_order_whatever_the_partitioning(spark, tmp_path):
    values = [f"m{i:03d}" for i in range(200)] + [None, "Z", "a", "É"]
    expected = sorted([v for v in values if v is not None], key=lambda s: s.encode("utf-8"))
    expected = [None] + expected
    for parts in (1, 3, 17):
        members = spark.createDataFrame([(v,) for v in values], "m string").repartition(parts)
        ids = dense_ids(members, ["m"], "id", str(tmp_path / f"ids{parts}"))
        got = [r.m for r in ids.orderBy("id").collect()]
        assert got == expected
        assert [r.id for r in ids.orderBy("id").collect()] == list(range(len(values)))


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    return find


def test_component_labels_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"v{rnd.randrange(60)}", f"v{rnd.randrange(60)}") for _ in range(45)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(40)]  # a long chain
    labels = dict(_rows(component_labels(spark.createDataFrame(edges, "src string, dst string"))))
    find = _union_find(edges)
    groups = {}
    for v in labels:
        groups.setdefault(find(v), set()).add(labels[v])
    assert all(len(g) == 1 for g in groups.values())
    assert len({lab for lab in labels.values()}) == len(groups)
    for v, lab in labels.items():
        assert lab == min(u for u in labels if find(u) == find(v))


def test_component_labels_of_a_long_chain_in_random_order(spark):
    names = [f"n{i:05d}" for i in range(4000)]
    random.Random(9).shuffle(names)
    edges = list(zip(names, names[1:])) + [("solo", "solo"), (None, "n00001")]
    labels = dict(_rows(component_labels(spark.createDataFrame(edges, "src string, dst string"))))
    assert labels == {**dict.fromkeys(names, "n00000"), "solo": "solo"}


def test_identity_clusters_link_keys_and_names(spark):
    # Made-up institutions: two spellings of one key, a shared name, and a loner.
    rows = [
        ("00071536", " Banco Um "), ("71536", "BANCO UM"), ("71536", "Banco 1"),
        ("22", "Banco 1"), ("33", "Outro"), ("44", None),
    ]
    complaints = spark.createDataFrame(rows, "CNPJ_IF string, INSTITUIO_FINANCEIRA string")
    got = {(r.CNPJ_IF, r.name): (r.cluster_key, r.cluster_size) for r in identity_clusters(complaints).collect()}
    assert got == {
        ("00071536", "BANCO UM"): (22, 4),
        ("71536", "BANCO UM"): (22, 4),
        ("71536", "BANCO 1"): (22, 4),
        ("22", "BANCO 1"): (22, 4),
        ("33", "OUTRO"): (33, 1),
    }


def test_fact_is_the_same_with_forced_shuffles_and_salts(spark, tmp_path):
    from tarifstar.operators import cleaning, modeling
    from tarifstar.sources.storage import read_table

    from .conftest import data_dir

    root = data_dir("sf0.001")
    complaints = cleaning.trusted_complaints(read_table(spark, root, "complaint_ranking_raw"))
    tariffs = cleaning.trusted_tariffs(read_table(spark, root, "tariff_envelopes"))
    dims = modeling.build_dimensions(complaints, str(tmp_path))
    default = modeling.fact_complaint_index(complaints, tariffs, dims)
    # Every lookup takes the shuffle path and every key with over 20 rows is split.
    forced = modeling.fact_complaint_index(complaints, tariffs, dims, broadcast_bytes=0, rows_per_task=20)
    assert "BroadcastExchange" in forced._jdf.queryExecution().executedPlan().toString()
    assert _rows(forced) == _rows(default)


def test_large_dimensions_are_joined_once_before_the_fan_out(spark, tmp_path):
    counts = {c: 1 for c in COUNT_COLUMNS}
    texts = {"TRIMESTRE": "1", "CATEGORIA": "a", "TIPO": "b", "INSTITUIO_FINANCEIRA": "c", "NDICE": "d"}
    fields = ", ".join(["ANO int", "CNPJ_IF string", *[f"{c} string" for c in texts], *[f"{c} bigint" for c in counts]])
    complaints = spark.createDataFrame([(2020, str(k % 3), *texts.values(), *counts.values()) for k in range(30)], fields)
    versions = spark.createDataFrame(
        [(str(k), "s", dt.date(2019, 1, 1), 1.0, dt.datetime(2020, 1, 1), "Real") for k in range(3)],
        "CNPJ string, CODIGOSERVICO string, DATAVIGENCIA date, VALORMAXIMO float, fetched_at timestamp, TIPOVALOR string",
    )
    dims = modeling.build_dimensions(complaints, str(tmp_path / "dims"))
    for build in (modeling.fact_complaint_index, modeling.fact_tariffs_in_force):
        fact = build(complaints, versions, dims, broadcast_bytes=0)
        assert fact._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
        assert fact.count() == 30
