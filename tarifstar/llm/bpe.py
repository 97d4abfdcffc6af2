"""Byte-pair encoding and decoding of whole texts with a given tokenizer file.

Most texts are encoded word by word.  The tokenizer drops white space, so the
ids of a text are those of its words in turn, and a word that many texts of a
task hold is encoded once.

A long text is cut in half, and the halves again, wherever the cuts fall.  The
pieces are rows of their own, encoded in parallel, and then joined in a tree.
Around each join a window is encoded anew, and it grows until its tokens agree
exactly with those of both sides: same ids at the same characters.  From a
token that both encodings share, byte-pair encoding goes on in the same way, so
the joined ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarifstar.llm.batches import in_slices, in_slices_of_bytes
from tarifstar.sources.storage import materialize, new_run_dir

#: Texts with more characters than this are encoded in pieces of at most this size.
PIECE_CHARS = 32_768
#: UTF-8 bytes of text that a task encodes together; words that occur in it again cost nothing.
_BYTES_AT_A_TIME = 16_000_000
#: Words in one call of the tokenizer. A call costs as much as many words, and its result is large.
_WORDS_PER_CALL = 10_000
_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
_FIRST_WINDOW = 64
#: Successive tokens that must agree on each side of a join.
_AGREED = 2

#: ids, first characters and ends of a text's tokens
Tokens = tuple[list[int], list[int], list[int]]


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer at ``path``, without truncation and padding; it must drop white space."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    alone = [i for word in ("a", "b1") for i in tokenizer.encode(word, add_special_tokens=False).ids]
    if tokenizer.encode("\n a \t b1 ", add_special_tokens=False).ids != alone:
        raise ValueError(f"{path}: the ids of a text must be those of its white-space separated words")
    return tokenizer


def _encoded(tokenizer: Tokenizer, text: str, at: int = 0) -> Tokens:
    found = tokenizer.encode(text, add_special_tokens=False)
    offsets = found.offsets
    return found.ids, [a + at for a, _ in offsets], [b + at for _, b in offsets]


def join_tokens(text: str, at: int, left: Tokens, right: Tokens, tokenizer: Tokenizer) -> Tokens:
    """Tokens of ``text`` from those of ``text[:at]`` and ``text[at:]`` (offsets in ``text``)."""
    # Added tokens are found before others; near the cut, a part of one may have been missed.
    margin = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    window = _FIRST_WINDOW + margin
    while True:
        low = bisect_right(left[1], at - window) - 1
        low = low if low >= 0 else None
        high = bisect_left(right[2], at + window)
        high = high if high < len(right[2]) else None
        start = 0 if low is None else left[1][low]
        stop = len(text) if high is None else right[2][high]
        middle = _encoded(tokenizer, text[start:stop], start)
        where = {token: i for i, token in enumerate(zip(*middle))}
        first = 0 if low is None else _agreement(where, left, range(low, len(left[0]) - _AGREED), lambda i: left[2][i + _AGREED - 1] <= at - margin)
        # The last token of the window may end differently in the whole text.
        last = None if high is None else _agreement(
            where, right, range(high - _AGREED, -1, -1), lambda i: right[1][i] >= at + margin, len(middle[0]) - 1
        )
        if first is not None and (high is None or last is not None):
            head, body = (0, 0) if low is None else first
            tail, end = (len(right[0]), len(middle[0])) if high is None else last
            return tuple(left[k][:head] + middle[k][body:end] + right[k][tail:] for k in range(3))
        window *= 2


def _agreement(where: dict, side: Tokens, candidates: range, allowed: Callable[[int], bool], before: int | None = None) -> tuple[int, int] | None:
    """Where successive tokens of ``side`` occur in the window: (index in side, index in window)."""
    for i in candidates:
        if not allowed(i):
            return None
        found = [where.get((side[0][k], side[1][k], side[2][k])) for k in range(i, i + _AGREED)]
        if None not in found and found[-1] - found[0] == _AGREED - 1 and (before is None or found[-1] < before):
            return i, found[0]
    return None


def join_pieces(pieces: list[str], tokens: list[Tokens], tokenizer: Tokenizer) -> Tokens:
    """Tokens of the concatenated pieces, joined pairwise in a tree; offsets start at each piece."""
    while len(pieces) > 1:
        joined_pieces, joined = [], []
        for i in range(0, len(pieces) - 1, 2):
            at = len(pieces[i])
            right = (tokens[i + 1][0], *([x + at for x in tokens[i + 1][k]] for k in (1, 2)))
            joined_pieces.append(pieces[i] + pieces[i + 1])
            joined.append(join_tokens(joined_pieces[-1], at, tokens[i], right, tokenizer))
        if len(pieces) % 2:
            joined_pieces.append(pieces[-1]), joined.append(tokens[-1])
        pieces, tokens = joined_pieces, joined
    return tokens[0]


@cache
def _tokenizer_of_worker(path: str) -> Tokenizer:
    """Loaded once by each Python worker, which runs many tasks in turn."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
    return load_tokenizer(path)


@cache
def _token_texts(path: str) -> pa.Array:
    tokenizer = _tokenizer_of_worker(path)
    return pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())


def _decoded(path: str, ids: pa.ListArray) -> pa.Array:
    """The text of each list of ids; without a decoder, that is its tokens with a space between them."""
    tokenizer = _tokenizer_of_worker(path)
    if tokenizer.decoder is not None:
        return pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
    bounds = pc.subtract(ids.offsets, ids.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(bounds, _token_texts(path).take(ids.flatten())), " ")


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids, first characters and ends of all words' tokens as three rows, and the number of each word's tokens."""
    tokens, numbers = [np.empty((3, 0), np.int32)], [np.empty(0, np.int64)]
    for i in range(0, len(words), _WORDS_PER_CALL):
        part = words[i : i + _WORDS_PER_CALL]
        found = np.array(_encoded(tokenizer, " ".join(part)), np.int32)
        begins = np.array([0, *accumulate(len(w) + 1 for w in part)])
        numbers.append(np.diff(np.searchsorted(found[1], begins)))
        found[1:] -= np.repeat(begins[:-1], numbers[-1]).astype(np.int32)
        tokens.append(found)
    return np.concatenate(tokens, axis=1), np.concatenate(numbers)


def encode_by_words(texts: pa.Array, tokenizer: Tokenizer, offsets: bool = False) -> list[pa.ListArray]:
    """Ids of each text, and with ``offsets`` their first characters and ends; each distinct word is encoded once."""
    texts = pc.fill_null(texts, "")
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    found, numbers = _encode_words(tokenizer, coded.dictionary.to_pylist())
    # For each word of the texts, the places of its tokens among those of the distinct words.
    cuts = np.concatenate([[0], np.cumsum(numbers)]).astype(np.int32)
    tokens = pa.ListArray.from_arrays(cuts, np.arange(cuts[-1], dtype=np.int32)).take(coded.indices)
    places = tokens.values.to_numpy()
    columns = [found[0][places]]
    if offsets:
        at = np.zeros(len(tokens), np.int32)
        at[pc.not_equal(split.flatten(), "").to_numpy(zero_copy_only=False)] = [m.start() for t in texts.to_pylist() for m in _WORDS.finditer(t)]
        moved = np.repeat(at, np.diff(tokens.offsets.to_numpy()))
        columns += [found[k][places] + moved for k in (1, 2)]
    # A text's tokens begin where those of its first word do.
    bounds = tokens.offsets.take(split.offsets)
    return [pa.ListArray.from_arrays(bounds, c) for c in columns]


def _encode_texts(path: str, decode: bool, keep: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices_of_bytes(batches, "text", _BYTES_AT_A_TIME):
            (ids,) = encode_by_words(batch.column("text"), _tokenizer_of_worker(path))
            # Long texts come with their ids.
            yield from _with_ids(batch.select(keep), pc.coalesce(batch.column("ids"), ids.cast(batch.schema.field("ids").type)), path, decode)

    return run


def _with_ids(kept: pa.RecordBatch, ids: pa.ListArray, path: str, decode: bool) -> Iterator[pa.RecordBatch]:
    """The result's rows in short batches, as ids and decoded texts are larger than the texts."""
    for part in in_slices([kept.append_column("ids", ids)]):
        yield part.append_column("decoded", _decoded(path, part.column("ids"))) if decode else part


def _encode_pieces(path: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices_of_bytes(batches, "text", _BYTES_AT_A_TIME):
            columns = encode_by_words(batch.column("text"), _tokenizer_of_worker(path), offsets=True)
            yield pa.record_batch([*batch.columns, *columns], names=[*batch.schema.names, "ids", "starts", "ends"])

    return run


def _join_text(path: str, keep: list[str]):
    def run(group: pa.Table) -> pa.Table:
        rows = group.sort_by("piece").to_pylist()
        tokens = [(r["ids"], r["starts"], r["ends"]) for r in rows]
        ids = join_pieces([r["text"] for r in rows], tokens, _tokenizer_of_worker(path))[0]
        return group.select(keep).slice(0, 1).append_column("ids", pa.array([ids], pa.list_(pa.int32())))

    return run


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    decode: bool = False,
    piece_chars: int = PIECE_CHARS,
    carried: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id and ids, and with ``decode`` the text that they decode to.

    The ids are those that the tokenizer gives for the whole text without
    adding special tokens.  A null text counts as empty and has no ids.  Rows
    are independent of each other, so null or repeated doc_ids are kept as they
    are.  The columns named in ``carried`` follow doc_id unchanged, and others are
    ignored.  The result is in order of those in ``order_by``, or in none; texts are
    sorted before they are encoded, as their ids take more room.  ``tokenizer_file``
    must be readable on every executor.
    """
    keep = ["doc_id", *carried]
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(keep).schema)
    schema = f"{kept}, ids array<int>" + ", decoded string" * decode
    size = F.length("text")
    texts = docs.select(*keep, "text")
    short = texts.where(size.isNull() | (size <= piece_chars)).withColumn("ids", F.lit(None).cast("array<int>"))
    long_ = texts.where(size > piece_chars).withColumn("row", F.monotonically_increasing_id())
    long_ = materialize(long_, f"{new_run_dir(docs.sparkSession, 'long-texts')}/texts")
    # Halved until no piece is too long.
    parts = F.pow(F.lit(2), F.ceil(F.log2(F.length("text") / piece_chars))).cast("int")
    cut = long_.withColumn("step", F.ceil(F.length("text") / parts).cast("int")).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.ceil(F.length("text") / F.col("step")).cast("int") - 1))
    )
    pieces = cut.select("row", "piece", *keep, F.substring("text", F.col("piece") * F.col("step") + 1, F.col("step")).alias("text"))
    tokens = pieces.repartition("row", "piece").mapInArrow(
        _encode_pieces(tokenizer_file), f"row bigint, piece int, {kept}, text string, ids array<int>, starts array<int>, ends array<int>"
    )
    joined = tokens.groupBy("row").applyInArrow(_join_text(tokenizer_file, keep), f"{kept}, ids array<int>")
    if order_by:  # a sort reads its input twice
        joined = materialize(joined, f"{new_run_dir(docs.sparkSession, 'long-texts')}/ids")
    both = short.unionByName(joined.withColumn("text", F.lit(None).cast("string")))
    both = both.orderBy(*order_by) if order_by else both
    return both.mapInArrow(_encode_texts(tokenizer_file, decode, keep), schema)
