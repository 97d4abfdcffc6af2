"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard verification.

A document's set is its distinct five-word shingles (words split at ASCII
white space, A-Z lower-cased; a shorter text is one shingle).  Two documents
are linked when the Jaccard similarity of their full sets reaches the
threshold, and components of links form the groups of copies.

*Signature.*  Two permutations of the 32-bit ring give every coordinate: the
first scatters the shingles, the second is shifted circularly by k for
coordinate k, which is ``min(second(first(x) + k))`` over the set.
Coordinates are banded, and documents that share a band are candidates.  With
the default 20 bands of 4 rows a pair at the default threshold of 0.85 shares
no band with a probability below one in a million.

*Equal sets* are one class, so copies never meet each other.

*Verification* works on full sets, in two passes that never list all pairs of
a band.  First every member of a band is compared with the band's least
document.  The confirmed links join most of each group.  Then, in bands whose
members still lie in different components, the members outside the band's
largest component meet the members of other components, so no link that would
join two components is missed.  A parity mask of each set bounds the
difference of two sets from below, so that only pairs that can still reach the
threshold leave the join and are compared in full.  Members of very large such
bands, for instance pages of one template, meet on their rarest shingles
instead: similar sets must have one of those in common.

Hot keys: classes and band minima are aggregated before the shuffle, and joins
are equi-joins whose hot partitions adaptive execution splits.  Lineage is cut
by tables in the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifstar.llm.batches import in_slices
from tarifstar.operators.components import component_labels
from tarifstar.sources.storage import materialize, new_run_dir

WORDS_PER_SHINGLE = 5
THRESHOLD_PERCENT = 85
BANDS = 20
ROWS_PER_BAND = 4

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Shingles signed at a time, which keeps the working arrays in the processor's cache.
_BLOCK = 2048
#: A band with more members doesn't compare them directly, but by their rarest shingles.
DIRECT_MEMBERS = 1_000
#: Bits of a set's parity mask.
_MASK_BITS = 512


def shingle_set(text: str | None, words_per_shingle: int = WORDS_PER_SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles; empty for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < words_per_shingle:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    last = len(words) - words_per_shingle + 1
    rolled = hashed[:last].copy()
    for k in range(1, words_per_shingle):
        rolled *= _ODD
        rolled ^= rolled >> np.uint64(29)
        rolled += hashed[k : k + last]
    return np.unique(rolled)


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers, applied in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of a non-empty set: coordinate k is the least ``second(first(x) + k)``."""
    first = _permute((shingles ^ (shingles >> np.uint64(32))).astype(np.uint32))
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(first), _BLOCK):
        np.minimum(least, _permute(first[None, start : start + _BLOCK] + shifts).min(axis=1), out=least)
    return least


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal coordinates in the same band."""
    coordinates = signature(shingles, bands * rows).reshape(bands, rows).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        keys = (keys ^ coordinates[:, k]) * _ODD
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def parity_mask(shingles: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of shingles falls on i.

    Where two masks differ, one of the sets has a shingle that the other lacks,
    so the number of differing bits never exceeds the sets' difference.
    """
    odd = np.bincount((shingles % np.uint64(_MASK_BITS)).astype(np.int64), minlength=_MASK_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signed(bands: int, rows: int, words: int):
    """Per document: set size, 128-bit set key, parity mask and band keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, high, low, masks, keys = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                if not len(shingles):
                    high.append(None), low.append(None), masks.append(None), keys.append(None)
                    continue
                digest = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)
                high.append(int(digest[0])), low.append(int(digest[1]))
                masks.append(parity_mask(shingles))
                keys.append(band_keys(shingles, bands, rows))
            yield pa.record_batch(
                [
                    *(batch.column(c) for c in ("doc_id", "text_key")),
                    *(pa.array(x, pa.int64()) for x in (sizes, high, low)),
                    *(pa.array(x, pa.list_(pa.int64())) for x in (masks, keys)),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_high", "set_low", "mask", "bands"],
            )

    return run


def _full_sets(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingle_set(text, words).view(np.int64) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs (src, dst) with ``100 * intersection >= percent * union`` on full sets."""
    left = sets.select(F.col("id").alias("src"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("dst"), F.col("shingles").alias("_b"))
    # Sets too unlike in size can't reach the threshold; they aren't intersected.
    sized = pairs.join(left, "src").join(right, "dst").withColumns({"_n": F.size("_a"), "_m": F.size("_b")})
    near = sized.where(100 * F.least("_n", "_m") >= percent * F.greatest("_n", "_m"))
    shared = near.withColumn("_s", F.size(F.array_intersect("_a", "_b")))
    return shared.where(100 * F.col("_s") >= percent * (F.col("_n") + F.col("_m") - F.col("_s"))).select("src", "dst")


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Of each set (id, shingles), those shingles of which any two sets that reach the threshold share at least one.

    Similar sets share at least ``percent`` of each one's n shingles.  So in one order for
    all sets, rarest first, they meet within the first n - percent * n + 1 of both.
    Shingles that only one set has come first and can't meet, so they are left out.
    """
    # The hash tells apart several texts of one document.
    each = sets.select("id", F.xxhash64("shingles").alias("_set"), F.size("shingles").alias("_n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("_sets")).where("_sets > 1")
    ordered = each.join(common, "shingle").groupBy("id", "_set", "_n").agg(F.sort_array(F.collect_list(F.struct("_sets", "shingle"))).alias("_s"))
    needed = F.size("_s") + 1 - F.ceil(F.col("_n") * percent / 100).cast("int")
    return ordered.where(needed > 0).select("id", F.explode(F.slice("_s", F.lit(1), needed)).alias("_s")).select("id", "_s.shingle").distinct()


def near_duplicates(
    docs: DataFrame,
    threshold_percent: int = THRESHOLD_PERCENT,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    bands: int = BANDS,
    rows_per_band: int = ROWS_PER_BAND,
    direct_members: int = DIRECT_MEMBERS,
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the least doc_id reachable over links, the document's
    own included, and ``kept`` marks the document that has it.  A null or
    wordless text has no shingles and no links.  Rows with the same doc_id
    count as one document: links of one hold for all.  A row without a doc_id
    gets no component and is kept.  Other columns are ignored.
    """
    work = new_run_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    signed = materialize(
        texts.mapInArrow(
            _signed(bands, rows_per_band, words_per_shingle),
            "doc_id bigint, text_key bigint, n_shingles bigint, set_high bigint, set_low bigint, mask array<bigint>, bands array<bigint>",
        ),
        f"{work}/signed",
    )
    # One class per distinct set, named by its least document.
    classes = materialize(
        signed.where("doc_id is not null and set_high is not null")
        .groupBy("set_high", "set_low")
        .agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "mask", "bands")).alias("c"))
        .select("set_high", "set_low", F.col("c.doc_id").alias("id"), "c.text_key", "c.n_shingles", "c.mask", "c.bands"),
        f"{work}/classes",
    )
    members = classes.select("id", F.explode("bands").alias("band")).distinct()
    least = members.groupBy("band").agg(F.min("id").alias("dst"), F.max("id").alias("_last")).where("dst != _last")
    shared = materialize(members.join(least.select("band", "dst"), "band"), f"{work}/shared_bands")
    stars = materialize(shared.where("id != dst").select(F.col("id").alias("src"), "dst").distinct(), f"{work}/stars")

    wanted = stars.select(F.col("src").alias("id")).unionByName(stars.select(F.col("dst").alias("id"))).distinct()
    wanted = classes.select("id", "text_key").join(wanted, "id").select(F.col("id").alias("doc_id"), "text_key").distinct()
    # A document that is repeated as a whole is shingled once.
    sets = texts.join(wanted, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id", "text_key"]).select(F.col("doc_id").alias("id"), "text")
    sets = materialize(sets.mapInArrow(_full_sets(words_per_shingle), "id bigint, shingles array<bigint>"), f"{work}/sets")
    links = materialize(_confirmed(stars, sets, threshold_percent).distinct(), f"{work}/links")
    labels = component_labels(links, f"{work}/star_components")

    # Bands whose members still lie in several components.
    placed = shared.select("band", "id").join(labels.withColumnRenamed("v", "id"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    counted = placed.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = counted.groupBy("band").agg(
        F.max(F.struct("n", "label")).alias("top"), F.count(F.lit(1)).alias("parts"), F.sum("n").alias("members")
    )
    largest = largest.where("parts > 1").select("band", F.col("top.label").alias("top"), "members")
    mixed = materialize(placed.join(largest, "band"), f"{work}/mixed_bands")
    described = mixed.join(classes.select("id", "n_shingles", "mask"), "id")
    direct = described.where(F.col("members") <= direct_members)
    outside = direct.where("label != top").select("band", F.col("id").alias("src"), F.struct("label", "n_shingles", "mask").alias("a"))
    others = direct.select("band", F.col("id").alias("dst"), "top", F.struct("label", "n_shingles", "mask").alias("b"))
    total = F.col("a.n_shingles") + F.col("b.n_shingles")
    apart = sum(F.bit_count(F.col("a.mask")[i].bitwiseXOR(F.col("b.mask")[i])) for i in range(_MASK_BITS // 64))
    # Between two members outside the largest component, one direction is enough.
    once = F.expr("a.label != b.label and (b.label = top or src < dst)")
    # With intersection s and difference d, total = 2s + d; the threshold on s bounds d.
    reachable = (100 + threshold_percent) * apart <= (100 - threshold_percent) * total
    open_pairs = outside.join(others, (outside.band == others.band) & once & reachable).select("src", "dst")

    crowded = described.where(F.col("members") > direct_members).select("id", F.struct("label", "n_shingles", "mask").alias("a")).distinct()
    crowded = materialize(crowded, f"{work}/crowded")
    if not crowded.isEmpty():
        rare = _rarest_shingles(sets.join(crowded.select("id").distinct(), "id", "left_semi"), threshold_percent).join(crowded, "id")
        rare = materialize(rare, f"{work}/rarest_shingles")
        one, two = rare.withColumnRenamed("id", "src"), rare.select("shingle", F.col("id").alias("dst"), F.col("a").alias("b"))
        met = one.join(two, (one.shingle == two.shingle) & F.expr("src < dst and a.label != b.label") & reachable)
        open_pairs = open_pairs.unionByName(met.select("src", "dst"))
    open_pairs = open_pairs.distinct()
    open_pairs = materialize(open_pairs.join(stars, ["src", "dst"], "left_anti"), f"{work}/open_pairs")
    more = materialize(_confirmed(open_pairs, sets, threshold_percent).distinct(), f"{work}/more_links")
    if not more.isEmpty():
        labels = component_labels(links.unionByName(more), f"{work}/components")

    named = classes.select("set_high", "set_low", "id").join(labels.withColumnRenamed("v", "id"), "id", "left")
    named = named.select("set_high", "set_low", F.coalesce("label", "id").alias("_label"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_label", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_high", "set_low")
        .join(named, ["set_high", "set_low"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )
