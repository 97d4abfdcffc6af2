"""Exact token counts of texts and of all their prefixes.

A byte-level tokenizer first splits a text into pieces (a word with the space before
it, a number, punctuation, white space) and then merges bytes within each piece.  For
each distinct piece the token count of every prefix is built up byte by byte: the
tokens of a prefix are its last token and, before that, the tokens of a shorter
prefix, whose count is stored already.  The last token is the one that the tokenizer
leaves as it is when it follows the token before; exactly one does.

The counts of a text's prefixes follow from those of its pieces.  So its length in
tokens, and how much of it fits a budget, are looked up and never encoded again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tarifstar.llm.batches import in_slices_of_bytes

#: How byte-level tokenizers split a text into pieces.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters of older scripts, on whose kind all versions of Unicode agree.
_AGREED = re.compile("[\0-ԯ -⁯　-ヿ一-鿯가-힣]*")
#: Contractions of three characters; without the last one, they are two pieces.
_CONTRACTIONS = ("'re", "'ve", "'ll")
_SPACES = regex.compile(r"\s+")
_SPACE_AFTER_OTHERS = regex.compile(r"(?<=\S)\s")
#: Texts are split in parts of about this many characters, and this many bytes of them at a time.
_PART_CHARS = 1_000_000
_BYTES_AT_A_TIME = 4_000_000
#: Distinct pieces, and pairs of tokens, that a worker remembers.
_REMEMBERED = 500_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}
    return [chr(others.get(b, b)) for b in range(256)]


class PrefixCounts:
    """Token counts of all prefixes of pieces, for the byte-level tokenizer in the JSON file at ``path``."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        altered = any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        if not plain or altered or spec["normalizer"] or model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError(f"{path}: not a plain byte-level tokenizer")
        self._library_split = tokenizer.pre_tokenizer.pre_tokenize_str
        vocabulary: dict[str, int] = model["vocab"]
        self._merge = Tokenizer(BPE(vocab=vocabulary, merges=[tuple(m) for m in model["merges"]])).encode
        self._texts = {i: text for text, i in vocabulary.items()}
        #: Every ending of a token; those that aren't tokens themselves have no id.
        self._endings: dict[str, int] = {text[i:]: -1 for text in vocabulary for i in range(1, len(text))} | vocabulary
        self._stay_apart: dict[tuple[int, int], bool] = {}
        self._characters = dict(enumerate(byte_characters()))
        self._added = {t["content"]: (0,) * len(t["content"]) + (1,) for t in added}
        contents = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._added_strings = re.compile(f"({'|'.join(contents)})") if contents else None
        self._counts: dict[str, Sequence[int]] = dict(self._added)

    def _split(self, text: str) -> list[str]:
        if _AGREED.fullmatch(text):
            return _PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self._library_split(text)]

    def parts(self, text: str) -> Iterator[list[str]]:
        """The pieces of ``text`` in turn, in lists; strings of added tokens are pieces of their own."""
        for i, run in enumerate(self._added_strings.split(text) if self._added_strings else [text]):
            if i % 2:
                yield [run]
                continue
            start = 0
            while start < len(run):
                # A piece never goes on from another character to white space.
                cut = _SPACE_AFTER_OTHERS.search(run, start + _PART_CHARS)
                end = cut.start() if cut else len(run)
                yield self._split(run[start:end])
                start = end

    def learn(self, pieces: Iterable[str]) -> None:
        """Store the counts of all prefixes of ``pieces``; pieces in order share the work on what they begin with."""
        as_bytes = ((p.encode().decode("latin-1").translate(self._characters), p) for p in set(pieces).difference(self._counts))
        before, last, counts = "", [-1], [0]
        for piece, text in sorted(as_bytes):
            shared = next((i for i, (a, b) in enumerate(zip(before, piece)) if a != b), min(len(before), len(piece)))
            del last[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(piece) + 1):
                start, token = self._last_token(piece, end, last)
                last.append(token)
                counts.append(counts[start] + 1)
            own = counts if len(piece) == len(text) else [0, *(counts[i] for i in accumulate(len(c.encode()) for c in text))]
            self._counts[text] = bytes(own) if max(own) < 256 else np.array(own, np.int32)
            before = piece

    def _last_token(self, piece: str, end: int, last: list[int]) -> tuple[int, int]:
        """Start and id of the last token of ``piece[:end]``, given the last tokens of all shorter prefixes."""
        start = end - 1
        while True:
            token = self._endings[piece[start:end]]
            if token >= 0 and (start == 0 or self._apart(last[start], token)):
                return start, token
            start -= 1

    def _apart(self, a: int, b: int) -> bool:
        """Whether the tokenizer leaves the two tokens as they are, one after the other."""
        known = self._stay_apart.get((a, b))
        if known is None:
            known = self._stay_apart[a, b] = self._merge(self._texts[a] + self._texts[b]).ids == [a, b]
        return known

    def forget(self) -> None:
        """Start anew when too much is remembered."""
        if len(self._counts) > _REMEMBERED:
            self._counts = dict(self._added)
        if len(self._stay_apart) > 4 * _REMEMBERED:
            self._stay_apart = {}

    def totals(self, pieces: list[str]) -> list[int]:
        """Token counts of learnt pieces."""
        counts = self._counts
        return [int(counts[p][-1]) for p in pieces]

    def of_prefixes(self, text: str) -> np.ndarray:
        """Token counts of ``text[:0]``, ``text[:1]`` and so on, up to the whole text."""
        pieces = [p for part in self.parts(text) for p in part]
        spaces = list(_SPACES.finditer(text))
        self.learn([*pieces, *(m[0] for m in spaces)])
        counts, begins = np.zeros(len(text) + 1, np.int32), {0: 0}
        at = total = 0
        for piece in pieces:
            own = np.array(list(self._counts[piece]), np.int32)
            if piece in _CONTRACTIONS:
                own[2] = 2
            counts[at + 1 : at + len(piece) + 1] = total + own[1:]
            at, total = at + len(piece), total + int(own[-1])
            begins[at] = total
        # White space at the end of a prefix is one piece; before a word, its last character is not part of it.
        for m in spaces:
            if m.start() in begins:
                counts[m.start() + 1 : m.end() + 1] = begins[m.start()] + np.array(list(self._counts[m[0]]), np.int32)[1:]
        self._cut_added_strings(text, counts, begins)
        return counts

    def _cut_added_strings(self, text: str, counts: np.ndarray, begins: dict[int, int]) -> None:
        """A prefix that ends within the string of an added token has it as ordinary text, together with what is before."""
        for m in self._added_strings.finditer(text) if self._added_strings else ():
            start = max((b for b in begins if b < m.start() and not text[b - 1 : b].isspace()), default=m.start())
            if text[start : m.start()] in self._added:
                start = m.start()
            for end in range(m.start() + 1, m.end()):
                pieces = self._split(text[start:end])
                self.learn(pieces)
                counts[end] = begins[start] + sum(self.totals(pieces))

    def longest_prefix(self, text: str, budget: int) -> int:
        """Characters of the longest prefix with at most ``budget`` tokens."""
        at = total = 0
        safe = (0, 0)  # a place where every longer prefix is split, and the tokens before it
        over, before = None, ""
        for pieces in self.parts(text):
            for piece, n in zip(pieces, self.totals(pieces)):
                joined = piece in self._added and before not in self._added
                if over is None and not joined and not text[at - 1 : at].isspace():
                    safe = (at, total)
                at, total, before = at + len(piece), total + n, piece
                # White space may take fewer tokens at the end of a prefix, so a few more pieces are looked at.
                over = over + 1 if over is not None else 0 if total > budget else None
                if over == 2:
                    break
            if over == 2:
                break
        if over is None:
            return len(text)
        counts = self.of_prefixes(text[safe[0] : at])
        return safe[0] + int(np.flatnonzero(safe[1] + counts <= budget)[-1])


@cache
def _counts_of_worker(path: str) -> PrefixCounts:
    """Loaded once by each Python worker, which runs many tasks in turn."""
    return PrefixCounts(path)


def _count(path: str, budget: int, prefixes: bool, keep: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _counts_of_worker(path)
        for batch in in_slices_of_bytes(batches, "text", _BYTES_AT_A_TIME):
            texts = pc.fill_null(batch.column("text"), "").to_pylist()
            numbers = []
            for text in texts:
                n = 0
                for pieces in known.parts(text):
                    known.learn(pieces)
                    n += sum(known.totals(pieces))
                numbers.append(n)
            fitting = [len(t) if n <= budget else known.longest_prefix(t, budget) for t, n in zip(texts, numbers)]
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            out = batch.select(keep).append_column("n_bytes", sizes).append_column("n_tokens", pa.array(numbers, pa.int64())).append_column("fitting_chars", pa.array(fitting, pa.int64()))
            if prefixes:
                out = out.append_column("prefix_tokens", pa.array([known.of_prefixes(t) for t in texts], pa.list_(pa.int32())))
            known.forget()
            yield out

    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int, prefixes: bool = False) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_bytes`` in UTF-8, ``n_tokens``, and ``fitting_chars`` of its longest prefix within ``budget`` tokens.

    With ``prefixes``, ``prefix_tokens`` holds the count of every prefix, from the
    empty one on; :func:`tokens_of_prefix` and :func:`prefix_within` read it.  Counts are
    those of the tokenizer without tokens that it adds to a text; strings of special
    tokens in a text count as these.  A null text counts as empty.  Null or repeated
    doc_ids are kept, other columns are ignored.  ``tokenizer_file`` must be readable on
    every executor.
    """
    kept = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    schema = f"{kept}, n_bytes bigint, n_tokens bigint, fitting_chars bigint" + ", prefix_tokens array<int>" * prefixes
    return docs.select("doc_id", "text").mapInArrow(_count(tokenizer_file, budget, prefixes, ["doc_id"]), schema)


def tokens_of_prefix(chars: Column | int, counts: Column | str = "prefix_tokens") -> Column:
    """Tokens of the first ``chars`` characters of a text, from the stored counts; null if it is shorter."""
    return F.get(counts, F.lit(chars) if isinstance(chars, int) else chars)


def prefix_within(budget: Column | int, counts: Column | str = "prefix_tokens") -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens, from the stored counts."""
    stored = F.col(counts) if isinstance(counts, str) else counts
    fits = F.transform(stored, lambda n, i: F.when(n <= budget, i))
    return F.array_max(fits)
