"""Connected components as iterative Spark joins, and the identity clusters built on them.

``component_labels`` alternates large-star and small-star steps over the
edge list.  A large-star step links every neighbour greater than a vertex to
the least vertex of its neighbourhood; a small-star step does the same for
the lesser neighbours.  Both keep the components, never add edges, and reach
one star per component after a number of rounds logarithmic in the number of
vertices, however the vertices are numbered.  The loop ends when a round
changes no edge, so there is no limit on rounds.

Each round's edges are written to the shared folder to cut the lineage.
Minima are pre-aggregated before the shuffle, and the joins that spread them
are plain equi-joins whose hot keys adaptive execution splits.

Identity clusters: nodes are the distinct (key text, trimmed upper-cased
name) pairs of the trusted complaints with a name.  Two nodes are linked when
their keys have the same numeric value or their names are equal, so each node
is an edge between a key-value vertex and a name vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifstar.functions.numbers import lenient_integer
from tarifstar.functions.text import trim_white
from tarifstar.sources.storage import materialize, new_run_dir


def _fingerprint(edges: DataFrame) -> tuple:
    """Order-free summary of an edge list, to see whether a round changed it."""
    h = F.xxhash64("src", "dst")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(38,0)")), F.bit_xor(h)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each vertex's greater neighbours to the least vertex of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("_m"))
    return both.where(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its lesser neighbours to the least of them; ``src`` is the greater end."""
    least = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = edges.join(least, "src").where(F.col("dst") != F.col("_m")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return moved.unionByName(least.select("src", F.col("_m").alias("dst"))).distinct()


def component_labels(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Least vertex of each vertex's component, for an undirected edge list (src, dst).

    Returns (v, label) for every vertex of the list; a vertex that occurs
    only in an edge to itself is its own component.  Edges with a null end
    are ignored.  Rounds are written under ``work_dir`` (by default a fresh
    folder of the shared folder).
    """
    work_dir = work_dir or new_run_dir(edges.sparkSession, "components")
    given = materialize(edges.select("src", "dst").where("src is not null and dst is not null").distinct(), f"{work_dir}/edges")
    ordered = given.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    stars, seen, i = ordered, None, 0
    while True:
        stars = materialize(_small_star(_large_star(stars)), f"{work_dir}/stars_{i}")
        now = _fingerprint(stars)
        if now == seen:
            break
        seen, i = now, i + 1
    vertices = given.select(F.col("src").alias("v")).unionByName(given.select(F.col("dst").alias("v"))).distinct()
    labels = stars.select(F.col("src").alias("v"), F.col("dst").alias("_label"))
    return vertices.join(labels, "v", "left").select("v", F.coalesce("_label", "v").alias("label"))


def identity_clusters(complaints: DataFrame) -> DataFrame:
    """Per (key text, name) node: the least numeric key of its cluster and the cluster's size."""
    nodes = (
        complaints.where(F.col("INSTITUIO_FINANCEIRA").isNotNull())
        .select("CNPJ_IF", F.upper(trim_white("INSTITUIO_FINANCEIRA")).alias("name"))
        .distinct()
        .withColumn("_kv", lenient_integer("CNPJ_IF"))
    )
    key_vertex = F.concat(F.lit("k:"), F.col("_kv").cast("string"))
    name_vertex = F.concat(F.lit("n:"), F.col("name"))
    work_dir = new_run_dir(complaints.sparkSession, "clusters")
    nodes = materialize(nodes.select("CNPJ_IF", "name", "_kv", key_vertex.alias("src"), name_vertex.alias("dst")), f"{work_dir}/nodes")
    labels = component_labels(nodes, work_dir)
    labelled = nodes.join(labels.withColumnRenamed("v", "src"), "src")
    clusters = labelled.groupBy("label").agg(F.min("_kv").alias("cluster_key"), F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(clusters, "label").select("CNPJ_IF", "name", "cluster_key", "cluster_size")
