"""Byte-level BPE that merges many words at once in padded matrices.

The distinct words of a batch are sorted into buckets of similar length.  A
bucket is a matrix with one word per row.  In every round each row merges its
leftmost pair of lowest rank, found in a hash table of token pairs, and closes
the gap, so that the matrix loses a column; rows without a pair left are taken
out.  Token ids are stored packed, as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from kedai.llm.batches import by_size, texts
from kedai.session import ship_package

#: Splits a text into the words that are encoded separately; the names stand for classes of characters.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}

#: Words whose encodings a worker remembers.
REMEMBERED_WORDS = 200_000
#: Cells of a matrix.
MATRIX_CELLS = 1 << 21
#: Bytes of the longest word that goes into a matrix; longer ones have a row of their own.
LONGEST_ROW = 128

_NONE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, each with its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def ranges(chars: Iterable[str]) -> str:
    """The characters as the inside of a pattern's set."""
    runs = groupby(enumerate(sorted(map(ord, chars))), lambda item: item[1] - item[0])
    ends = [(run[0][1], run[-1][1]) for run in (list(run) for _, run in runs)]
    return "".join(f"\\U{first:08x}-\\U{last:08x}" for first, last in ends)


@lru_cache(maxsize=1)
def split_patterns() -> tuple[str, str, str, str]:
    """A fast and an exact pattern for splitting, one that finds characters on which they differ, and one that soon
    rules out most texts: it finds characters from the first of those on.

    Libraries know different versions of Unicode, so the exact pattern spells
    out which characters the tokenizer's library takes for letters and numbers.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    exact, differing = {}, set()
    for name, pattern in CLASSES.items():
        matcher = tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=single, special_tokens={})
        members = set(bytes(matcher.encode_ordinary(every)).decode())
        exact[name] = ranges(members)
        differing |= members ^ set(regex.findall(pattern, every))
    fast, plain = SPLIT.format(**CLASSES), SPLIT.format(**exact)
    if not differing:
        return fast, plain, "(?!)", "(?!)"
    return fast, plain, f"[{ranges(differing)}]", f"[{min(differing)}-\U0010ffff]"


class PairTable:
    """A hash table from pairs of tokens to the token that they merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        found = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        left, right, merged = np.array(found, np.int64).reshape(-1, 3).T
        self._bits = max(4, int(4 * len(merged)).bit_length())
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.zeros(1 << self._bits, np.int32)
        keys = left << 32 | right
        slots = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self._keys[slots] == -1)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self._keys[slots[placed]], self._merged[slots[placed]] = keys[placed], merged[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, merged, slots = keys[rest], merged[rest], self._next(slots[rest])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self._bits) - 1)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token of each pair, or a number above all tokens where the pair does not merge or a side is negative."""
        keys = left.astype(np.int64) << 32 | right
        result = np.full(len(keys), _NONE, np.int32)
        at = np.flatnonzero((left >= 0) & (right >= 0))
        slots = self._slot(keys[at])
        while len(at):
            held = self._keys[slots]
            hit = held == keys[at]
            result[at[hit]] = self._merged[slots[hit]]
            further = ~hit & (held != -1)
            at, slots = at[further], self._next(slots[further])
        return result


class MatrixBpe:
    """Encodes texts by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int], patterns: tuple[str, str, str, str]):
        self._ranks = ranks
        self._fast, self._exact = regex.compile(patterns[0]), regex.compile(patterns[1])
        self._differing, self._far = re.compile(patterns[2]), re.compile(patterns[3])
        self._bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self._pairs = PairTable(ranks)
        self._known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        exact = self._far.search(text) and self._differing.search(text)
        return (self._exact if exact else self._fast).findall(text)

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        """The ids of words of at most ``width`` bytes."""
        found: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        filled = np.arange(width) < lengths[:, None]
        tokens = np.full((len(words), width), -1, np.int32)
        tokens[filled] = self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        merges = self._pairs.merge(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(words), width - 1)
        rows = np.arange(len(words))
        while len(rows):
            place = merges.argmin(axis=1) if merges.shape[1] else np.zeros(len(rows), np.int64)
            merged = merges[np.arange(len(rows)), place] if merges.shape[1] else np.full(len(rows), _NONE)
            done = merged == _NONE
            if done.any():
                left = tokens[done]
                ids = left[left >= 0].astype("<u4").tobytes()
                ends = np.cumsum(4 * (left >= 0).sum(axis=1)).tolist()
                for row, start, end in zip(rows[done].tolist(), [0, *ends], ends):
                    found[row] = ids[start:end]
                rows, tokens, merges, place, merged = (a[~done] for a in (rows, tokens, merges, place, merged))
                if not len(rows):
                    break
            every, column = np.arange(len(rows)), np.arange(tokens.shape[1] - 1)
            tokens[every, place] = merged
            tokens = np.where(column <= place[:, None], tokens[:, :-1], tokens[:, 1:])
            merges = np.where(column[:-1] < place[:, None], merges[:, :-1], merges[:, 1:])
            for side in (place - 1, place):
                inside = np.flatnonzero((side >= 0) & (side < merges.shape[1]))
                at = side[inside]
                merges[inside, at] = self._pairs.merge(tokens[inside, at], tokens[inside, at + 1])
        return found

    def _merge_long(self, word: bytes) -> bytes:
        """The ids of one long word; equal merges from left to right are made in one round, up to one that makes a lower pair."""
        tokens = self._bytes[np.frombuffer(word, np.uint8)]
        merges = self._pairs.merge(tokens[:-1], tokens[1:])
        while len(merges) and (lowest := merges.min()) != _NONE:
            places = np.flatnonzero(merges == lowest)
            # Of overlapping pairs every second one is left.
            starts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            places = places[(places - np.repeat(places[starts], np.diff(starts, append=len(places)))) % 2 == 0]
            padded = np.concatenate([[-1], tokens, [-1]])
            before = np.where(np.diff(places, prepend=-9) == 2, lowest, padded[places])
            merged = np.full(len(places), lowest)
            lower = np.minimum(self._pairs.merge(before, merged), self._pairs.merge(merged, padded[places + 3])) < lowest
            if lower.any():
                places = places[: lower.argmax() + 1]
            tokens[places] = lowest
            tokens, merges = np.delete(tokens, places + 1), np.delete(merges, places)
            places -= np.arange(len(places))
            near = np.unique(np.concatenate([places - 1, places]))
            near = near[(near >= 0) & (near < len(merges))]
            merges[near] = self._pairs.merge(tokens[near], tokens[near + 1])
        return tokens.astype("<u4").tobytes()

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words and remember their ids."""
        buckets: dict[int, list[str]] = defaultdict(list)
        for word in words:
            data = word.encode()
            token = self._ranks.get(data)
            if token is not None:
                self._known[word] = token.to_bytes(4, "little")
            elif len(data) > LONGEST_ROW:
                self._known[word] = self._merge_long(data)
            else:
                buckets[len(data) + 3 & ~3].append(word)
        for width, bucket in buckets.items():
            step = MATRIX_CELLS // width
            for start in range(0, len(bucket), step):
                part = bucket[start : start + step]
                self._known.update(zip(part, self._merge_rows([word.encode() for word in part], width)))

    def encode(self, batch: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        words = [self.split(text) for text in batch]
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        self.learn({w for text in words for w in text} - self._known.keys())
        return [b"".join(map(self._known.__getitem__, text)) for text in words]


@lru_cache(maxsize=1)
def _bpe(ranks: tuple[tuple[bytes, int], ...], patterns: tuple[str, str, str, str]) -> MatrixBpe:
    return MatrixBpe(dict(ranks), patterns)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the packed ``ids`` of every document; strings of special tokens are ordinary text, null counts as empty."""
    ship_package(docs.sparkSession)
    ranks, patterns = tuple(read_ranks(ranks_path).items()), split_patterns()
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("the text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "the text"):
            ids = _bpe(ranks, patterns).encode(texts(batch, "the text"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], [id_col, "ids"])

    return source.mapInArrow(run, StructType([source.schema[0], StructField("ids", BinaryType())]))


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """The rows with ``bytes_col``, the joined bytes of their packed ids' tokens; null ids give no bytes."""
    ship_package(encoded.sparkSession)
    by_id = {rank: token for token, rank in read_ranks(ranks_path).items()}
    tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())
    source = encoded.select(*(c for c in encoded.columns if c != bytes_col))
    at = source.columns.index(ids_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, ids_col):
            packed = [ids or b"" for ids in batch.column(at).to_pylist()]
            parts = tokens.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
            if parts.null_count:
                raise ValueError("an id has no token")
            # The tokens lie one after another, so a text's bytes are those from its first token to its last.
            starts = np.frombuffer(parts.buffers()[1], np.int64) if len(parts) else np.zeros(1, np.int64)
            ends = starts[np.cumsum([0, *(len(ids) // 4 for ids in packed)])]
            joined = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(packed), [None, pa.py_buffer(ends.tobytes()), parts.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, joined.cast(pa.binary())], [*batch.schema.names, bytes_col])

    return source.mapInArrow(run, StructType([*source.schema, StructField(bytes_col, BinaryType())]))
