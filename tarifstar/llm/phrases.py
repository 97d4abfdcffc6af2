"""Phrases whose words occur together far more often than apart, found with word-level FM-indexes.

Each language's texts are cut into shards.  A shard is kept as an index: its word
positions are put in order of the words that follow them, and again in order of the
words before them, and only the neighbouring word of each position is stored
(the Burrows-Wheeler transforms of both directions).  All occurrences of a phrase are
then one interval of either order.  Adding a word at either end narrows one interval
by a rank query, and the other by the number of lesser words beside the phrase.

Words and pairs of words are counted first, and the counts of all shards summed.  Then
all shards grow the pairs that are frequent in the whole language by one word at a time,
in turn at the left and at the right, as long as all pairs within are frequent.  A phrase
can't be more frequent than the pairs in it, so nothing is missed.

A shard has up to one count for each of its words and each length of phrase.  They are
dealt to parts by the words of the phrase, packed, and summed part by part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarifstar.llm.batches import in_slices_of_bytes
from tarifstar.sources.storage import materialize, new_run_dir

#: Characters that no phrase goes across.
BREAKS = r"[.,;:!?\x0A-\x0D]"
#: Stands for a break; no word contains it.
_BREAK = "."
LONGEST_PHRASE = 5
#: UTF-8 bytes of text in a shard, and of those read at a time.
SHARD_BYTES = 6_000_000
_BYTES_AT_A_TIME = 2_000_000
#: Words of text for each part in which the shards' counts are summed.
PART_WORDS = 3_000_000

_SHARD = "lang string, words array<string>, counts array<bigint>, codes binary"
_INDEX = "shard bigint, word_ids array<bigint>, before binary, after binary"
_COUNTS = "part bigint, length bigint, shard bigint, ids binary, counts binary"
_PAIRS = "shard bigint, first array<bigint>, second array<bigint>, sums array<struct<first bigint, second bigint, n bigint>>"
_PHRASES = "ids array<bigint>, n bigint"


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers, by bytes of equal weight; as most numbers are small, little is left of the higher ones."""
    return pa.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(stored: pa.BinaryScalar) -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(stored.as_buffer()), "zstd") as stream:
        return np.frombuffer(stream.read(), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


# --- shards ---------------------------------------------------------------------------------------


def words_of(texts: pa.Array) -> pa.DictionaryArray:
    """All words of the texts in turn, with a break before each text and for each character that breaks phrases."""
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    marked = pc.binary_join_element_wise(_BREAK, pc.replace_substring_regex(lower, BREAKS, f" {_BREAK} "), " ")
    words = pc.ascii_split_whitespace(marked).flatten()
    return words.filter(pc.not_equal(words, "")).dictionary_encode()


def _shard(lang: str, runs: list[pa.DictionaryArray]) -> pa.RecordBatch:
    words = pa.chunked_array(runs).unify_dictionaries().combine_chunks()
    words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
    counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
    lists = [pa.ListArray.from_arrays([0, len(v)], v) for v in (words.dictionary, pa.array(counts, pa.int64()))]
    codes = pa.array([_packed(words.indices.to_numpy())])
    return pa.record_batch([pa.array([lang]), *lists, codes], names=["lang", "words", "counts", "codes"])


def _cut_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[int, list]] = {}
    for batch in in_slices_of_bytes(batches, "text", _BYTES_AT_A_TIME):
        for lang in batch.column("lang").unique().to_pylist():
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            size, runs = held.get(lang, (0, []))
            held[lang] = size + (pc.sum(pc.binary_length(texts)).as_py() or 0), [*runs, words_of(texts)]
            if held[lang][0] >= SHARD_BYTES:
                yield _shard(lang, held.pop(lang)[1])
    for lang, (_, runs) in held.items():
        yield _shard(lang, runs)


# --- the index of a shard -------------------------------------------------------------------------


def _order(symbols: np.ndarray) -> np.ndarray:
    """Positions in order of the ``LONGEST_PHRASE`` symbols from there on."""
    bits = int(symbols.max(initial=1)).bit_length()
    padded, n = np.concatenate([symbols, np.zeros(LONGEST_PHRASE, symbols.dtype)]), len(symbols)
    keys = []
    for first in range(0, LONGEST_PHRASE, 63 // bits):
        key = np.zeros(n, np.int64)
        for i in range(first, min(first + 63 // bits, LONGEST_PHRASE)):
            key <<= bits
            key |= padded[i : i + n]
        keys.append(key)
    return np.lexsort(keys[::-1])


def build_index(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For positions in order of what follows, the symbol before each; in order of what precedes, the one after.

    Symbol 0 is in no phrase.  The text must begin and end with it.
    """
    following, preceding = _order(symbols), len(symbols) - 1 - _order(symbols[::-1])
    return symbols[following - 1], symbols[(preceding + 1) % len(symbols)]


def grow(
    neighbours: np.ndarray, starts: np.ndarray, other_starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every phrase with every word beside it, given the phrases' intervals in both orders.

    ``neighbours`` belongs to the order of ``starts``.  Returns the phrase's number, the
    word, how often they occur together, and where the new intervals start.  Left out are
    phrases whose part without the far word isn't among those given.
    """
    n, base = len(neighbours), np.int64(neighbours.max(initial=0)) + 1
    ends = np.cumsum(sizes)
    rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
    pairs, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes) * base + neighbours[rows], return_counts=True)
    phrase, word = np.divmod(pairs, base)
    # Lesser words beside the same phrase come first in the other order.
    lesser = np.cumsum(counts) - counts
    other = other_starts[phrase] + lesser - lesser[np.searchsorted(phrase, phrase)]
    # The rank of the word among its own occurrences, added to the number of lesser symbols.
    start = np.searchsorted(np.sort(neighbours.astype(np.int64) * n + np.arange(n)), word * n + starts[phrase])
    known = np.zeros(n + 1, bool)
    known[rows] = True
    kept = (word > 0) & known[np.minimum(start, n)]
    return phrase[kept], word[kept], counts[kept], start[kept], other[kept]


def _index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard, codes, frequent = (batch.column(c)[row] for c in ("shard", "codes", "frequent"))
            codes = _unpacked(codes)
            symbol_of = np.zeros(codes.max(initial=0) + 1, np.int32)
            symbol_of[frequent.values.field("code").to_numpy()] = np.arange(1, len(frequent) + 1)
            symbols = np.concatenate([[0], symbol_of[codes], [0]]).astype(np.int32)
            # Several breaks or rare words in a row are as good as one.
            symbols = symbols[np.concatenate([[True], (symbols[1:] != 0) | (symbols[:-1] != 0)])]
            word_ids = pa.ListArray.from_arrays([0, len(frequent)], frequent.values.field("id"))
            transforms = [pa.array([_packed(x)]) for x in build_index(symbols)]
            yield pa.record_batch([pa.array([shard.as_py()], pa.int64()), word_ids, *transforms], names=["shard", "word_ids", "before", "after"])


def _pairs_of(before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pairs of words: first and second symbol, count, and where they start by what follows and by what precedes."""
    sizes = np.bincount(before)
    starts = (np.cumsum(sizes) - sizes)[1:]  # each word is an interval of both orders
    first, second, n, preceding, following = grow(after, starts, starts, sizes[1:])
    return first + 1, second, n, following, preceding


def _rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            before, after = (_unpacked(row[c]).astype(np.int32) for c in ("before", "after"))
            yield row, before, after, row["word_ids"].values.to_numpy()


def _in_parts(shard: int, ids: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """The counts of phrases, given by a row of word ids each, with one packed row for each part that has any."""
    mixed = np.zeros(len(ids), np.uint64)
    for word in ids.T:
        mixed = (mixed ^ word.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    part = (mixed % np.uint64(parts)).astype(np.int64)
    sizes = np.bincount(part, minlength=parts)
    members = np.split(np.argsort(part, kind="stable"), np.cumsum(sizes)[:-1])
    used = np.flatnonzero(sizes)
    numbers = [pa.array(x, pa.int64()) for x in (used, np.full(len(used), ids.shape[1]), np.full(len(used), shard))]
    packed_ids = pa.array([_packed(ids[members[p]].T.ravel()) for p in used], pa.binary())
    packed_counts = pa.array([_packed(counts[members[p]]) for p in used], pa.binary())
    return pa.record_batch([*numbers, packed_ids, packed_counts], names=["part", "length", "shard", "ids", "counts"])


def _count_pairs(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for row, before, after, word_ids in _rows_of(batches):
        first, second, n, *_ = _pairs_of(before, after)
        yield _in_parts(row["shard"].as_py(), word_ids[np.stack([first, second], axis=1) - 1], n, parts)


def _grow_pairs(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for row, before, after, word_ids in _rows_of(batches):
        first, second, n, following, preceding = _pairs_of(before, after)
        # Frequent pairs are given by the words' ids, and found by their symbols.
        by_id = np.argsort(word_ids)
        symbols = [by_id[np.searchsorted(word_ids, row[c].values.to_numpy(), sorter=by_id)] + 1 for c in ("first", "second")]
        base = np.int64(len(word_ids) + 1)
        frequent = np.isin(first * base + second, symbols[0] * base + symbols[1])
        phrases = np.stack([first, second], axis=1)[frequent]
        n, following, preceding = n[frequent], following[frequent], preceding[frequent]
        for length in range(3, LONGEST_PHRASE + 1):
            if length % 2:
                phrase, word, n, following, preceding = grow(before, following, preceding, n)
                phrases = np.column_stack([word, phrases[phrase]])
            else:
                phrase, word, n, preceding, following = grow(after, preceding, following, n)
                phrases = np.column_stack([phrases[phrase], word])
            yield _in_parts(row["shard"].as_py(), word_ids[phrases - 1], n, parts)


# --- all shards together --------------------------------------------------------------------------


def _sums(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all counts of a part: the phrases' words, the order that brings equal phrases together, where each begins there, and its sum."""
    counts = [_unpacked(x) for x in packed.column("counts")]
    ids = np.concatenate([_unpacked(x).reshape(-1, len(n)) for x, n in zip(packed.column("ids"), counts)], axis=1)
    order = np.lexsort(ids)
    differs = np.zeros(len(order), bool)
    differs[0] = True
    for word in ids:
        differs[1:] |= np.diff(word[order]) != 0
    begins = np.flatnonzero(differs)
    return ids, order, begins, np.add.reduceat(np.concatenate(counts)[order], begins)


def _frequent_phrases(packed: pa.Table, min_count: int) -> pa.Table:
    ids, order, begins, sums = _sums(packed)
    found = ids[:, order[begins[sums >= min_count]]]
    lists = pa.FixedSizeListArray.from_arrays(pa.array(found.T.ravel()), len(ids)).cast(pa.list_(pa.int64()))
    return pa.table({"ids": lists, "n": sums[sums >= min_count]})


def _frequent_pairs(packed: pa.Table, min_count: int) -> pa.Table:
    """For each shard those of its pairs that are frequent in all shards together, and the sums of those that no shard before it has."""
    ids, order, begins, sums = _sums(packed)
    total, new = np.zeros(len(order), np.int64), np.zeros(len(order), bool)
    total[order] = np.repeat(sums, np.diff(begins, append=len(order)))
    new[order[begins]] = True
    ends = np.cumsum([len(_unpacked(x)) for x in packed.column("counts")])

    def by_shard(kept: np.ndarray, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)[ends - 1]]), pa.int32()), values)

    frequent = total >= min_count
    first, second = (by_shard(frequent, pa.array(word[frequent])) for word in ids)
    new &= frequent
    new_sums = pa.StructArray.from_arrays([pa.array(x[new]) for x in (*ids, total)], names=["first", "second", "n"])
    return pa.table({"shard": packed.column("shard"), "first": first, "second": second, "sums": by_shard(new, new_sums)})


def frequent_phrases(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words with at least ``min_count`` occurrences (lang, words, n), and all words per lang."""
    spark = docs.sparkSession
    work = new_run_dir(spark, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shards = texts.mapInArrow(_cut_shards, _SHARD).withColumn("shard", F.monotonically_increasing_id())
    shards = materialize(shards, f"{work}/shards")
    words = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("code", "w"))
    words = words.select("shard", "lang", "code", F.col("w.words").alias("word"), F.col("w.counts").alias("n")).where(F.col("word") != _BREAK)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n_words"))

    same = Window.partitionBy("lang", "word")
    word_counts = words.withColumn("total", F.sum("n").over(same)).where(F.col("total") >= min_count)
    # A word's number is that of the first of its rows.
    word_counts = word_counts.withColumn("at", F.monotonically_increasing_id()).withColumn("id", F.min("at").over(same))
    word_counts = materialize(word_counts, f"{work}/frequent_words")
    codes = word_counts.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("code", "id"))).alias("frequent"))
    index = materialize(shards.select("shard", "codes").join(codes, "shard").mapInArrow(_index_shards, _INDEX), f"{work}/index")

    n_words = shards.agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n))).first()[0] or 0
    parts = 1 + n_words // PART_WORDS
    pairs = index.mapInArrow(lambda shard: _count_pairs(shard, parts), _COUNTS).groupBy("part")
    pairs = materialize(pairs.applyInArrow(lambda part: _frequent_pairs(part, min_count), _PAIRS), f"{work}/frequent_pairs")
    of_shard = pairs.groupBy("shard").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("first", "second")))
    longer = index.join(of_shard, "shard").mapInArrow(lambda shard: _grow_pairs(shard, parts), _COUNTS).groupBy("part", "length")
    longer = longer.applyInArrow(lambda part: _frequent_phrases(part, min_count), _PHRASES)
    several = pairs.select(F.inline("sums")).select(F.array("first", "second").alias("ids"), "n").unionByName(longer)
    single = word_counts.where("at = id").select("lang", "id", "word", F.col("total").alias("n"))
    spelt = several.select("ids", "n", F.posexplode("ids").alias("place", "id")).join(single.drop("n"), "id")
    spelt = spelt.groupBy("ids", "n").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    phrases = single.select("lang", F.array("word").alias("words"), "n").unionByName(spelt.select("lang", F.col("words.word").alias("words"), "n"))
    return materialize(phrases, f"{work}/phrases"), totals


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text) by how much more often their words occur together.

    A phrase of two to five words with ``a`` >= ``min_count`` occurrences is cut in two
    where the parts are most likely to meet by chance; its score is
    1000 * a * n / (l * r), rounded down, for n words in all and l and r occurrences of
    the parts.  Phrases that only occur within a longer one are left out.  ASCII letters
    are lower-cased.  A null text is empty, a null language is ``und``; repeated rows
    count each time, and other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, min_count)
    longer = phrases.where(F.size("words") > 1)
    parts = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cut = longer.select("lang", "words", F.col("n").alias("a"), parts)
    cut = cut.select("*", F.slice("words", 1, F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, F.size("words")).alias("right"))

    def counts(part: str, name: str) -> DataFrame:
        return phrases.select("lang", F.col("words").alias(part), F.col("n").alias(name))

    scored = cut.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"]).join(totals, "lang")
    # Decimals, as the products pass 64 bits.
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n_words", "l", "r")}
    scored = scored.withColumn("top", wide["a"] * wide["n_words"] * 1000).withColumn("bottom", wide["l"] * wide["r"])
    scored = scored.withColumn("score", F.expr("top div bottom"))
    best = scored.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r", "n_words")).alias("best")).select("lang", "words", "best.*")
    # One word less at either end: if a phrase is within any longer one, it is within such a one.
    within = longer.where(F.size("words") > 2).select(
        "lang", "n", F.explode(F.array(F.slice("words", 1, F.size("words") - 1), F.expr("slice(words, 2, size(words))"))).alias("words")
    )
    within = within.groupBy("lang", "words").agg(F.max("n").alias("a"))
    free = best.join(within, ["lang", "words", "a"], "left_anti").withColumn("phrase", F.array_join("words", " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = free.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
