"""BPE encoding that shares the work on common prefixes of words.

The distinct words of a batch, in sorted order, are the leaves of a trie in
depth-first order.  For every prefix only the last token of its encoding is
needed: the one token that ends there and may follow the encoding of what comes
before it.  A stack holds these last tokens along the current branch, so a
prefix that many words share is encoded once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Regex
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import Split

from kedai.llm.batches import by_size, texts
from kedai.llm.matrix_bpe import CLASSES, ranges
from kedai.llm.packing import byte_characters
from kedai.session import ship_package

#: Words whose encodings a worker remembers.
REMEMBERED_WORDS = 200_000
#: Pairs of tokens whose compatibility a worker remembers.
REMEMBERED_PAIRS = 300_000

#: Splits a text into words; the names stand for classes of characters.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{number}]|[^{space}{letter}{number}]+"
#: Characters after the Latin, Greek and Cyrillic scripts; only among these do libraries differ.
_FAR = re.compile("[\u0530-\U0010ffff]")
_ENDLESS = 1 << 60


class SplitRules(NamedTuple):
    """A fast and an exact pattern for words, one that finds the characters on which they differ, and the lower case of
    letters that Python does not change in the same way."""

    fast: str
    exact: str
    differing: str
    lower: dict[int, str]


@lru_cache(maxsize=1)
def split_rules() -> SplitRules:
    """How the tokenizers library splits texts.

    Libraries know different versions of Unicode, so the exact pattern spells
    out which characters this one takes for letters and numbers.
    """
    every = [*map(chr, range(0xD800)), *map(chr, range(0xE000, 0x110000))]
    exact, differing = {}, set()
    for name, pattern in CLASSES.items():
        pieces = Split(Regex(f"{pattern}+"), "removed", invert=True).pre_tokenize_str("".join(every))
        members = {char for piece, _ in pieces for char in piece}
        exact[name] = ranges(members)
        differing |= members ^ set(regex.findall(pattern, "".join(every)))
    lower = Lowercase().normalize_str("\n".join(every)).split("\n")
    every.remove("\n")
    changed = {ord(char): own for char, own in zip(every, filter(None, lower), strict=True) if own != char.lower()}
    return SplitRules(
        _WORDS.format(**CLASSES), _WORDS.format(**exact), f"[{ranges(differing)}]" if differing else "(?!)", changed)


class WordBpe:
    """A tokenizer file's lower-casing BPE over byte characters, with a suffix that marks the end of a word."""

    def __init__(self, tokenizer_json: str, rules: SplitRules | None = None):
        rules = rules or split_rules()
        self._fast, self._exact, self._differing = map(regex.compile, rules[:3])
        self._lower = rules.lower
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._shown = {byte: char for char, byte in byte_characters().items()}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self._ranks = {(a, b): i for i, (a, b) in enumerate(model["merges"])}
        self._parts: dict[str, tuple[str, str, int]] = {}
        for (a, b), rank in self._ranks.items():
            if a + b not in self._parts and self._reachable(a) and self._reachable(b) and not self._crossed(a, b, rank):
                self._parts[a + b] = (a, b, rank)
        merged = {a + b for a, b in self._ranks}
        self._tokens = {t for t in self.ids if t in self._parts or t not in merged}
        self._longest = max(map(len, self._tokens))
        self._pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _reachable(self, token: str) -> bool:
        return token in self._parts or len(token.removesuffix(self.end) or token) == 1

    def _edge(self, token: str, side: int, until: int) -> list[tuple[str, int]]:
        """Tokens that stand at one edge while ``token`` forms, each with the rank of the merge that ends it."""
        found = [(token, until)]
        while parts := self._parts.get(found[-1][0]):
            found.append((parts[side], parts[2]))
        return found

    def _crossed(self, left: str, right: str, until: int = _ENDLESS) -> bool:
        """Whether a merge across the border comes before ``left`` and ``right`` have formed."""
        for a, a_ends in self._edge(left, 1, until):
            for b, b_ends in self._edge(right, 0, until):
                rank = self._ranks.get((a, b))
                # Of equal merges the leftmost comes first.
                if rank is not None and rank < a_ends and (rank < b_ends or rank == b_ends != until):
                    return True
        return False

    def _follows(self, left: str, right: str) -> bool:
        pair = (left, right)
        fits = self._pairs.get(pair)
        if fits is None:
            if len(self._pairs) >= REMEMBERED_PAIRS:
                self._pairs.clear()
            fits = self._pairs[pair] = not self._crossed(left, right)
        return fits

    def _last_token(self, prefix: str, length: int, before: list[str | None], suffix: str) -> str:
        """The last token of the prefix's encoding; ``before`` has that of every shorter prefix."""
        for start in range(max(0, length - self._longest), length):
            token = prefix[start:length] + suffix
            if token in self._tokens and (start == 0 or self._follows(before[start], token)):
                return token
        raise ValueError(f"the vocabulary has no token for {prefix[length - 1] + suffix!r}")

    def learn(self, words: Iterable[str]) -> None:
        """Encode distinct words and remember their ids."""
        shown = sorted(("".join(map(self._shown.__getitem__, word.encode())), word) for word in words)
        branch: list[str | None] = [None]
        previous = ""
        for chars, word in shown:
            shared, most = 0, min(len(previous), len(chars) - 1, len(branch) - 1)
            while shared < most and previous[shared] == chars[shared]:
                shared += 1
            del branch[shared + 1 :]
            for length in range(shared + 1, len(chars)):
                branch.append(self._last_token(chars, length, branch, ""))
            token, at, found = self._last_token(chars, len(chars), branch, self.end), len(chars), []
            at += len(self.end)
            while True:
                found.append(self.ids[token])
                at -= len(token)
                if at <= 0:
                    break
                token = branch[at]
            self.known[word] = np.array(found[::-1], "<i4").tobytes()
            previous = chars

    def split(self, text: str) -> list[str]:
        """The normalised text's words, and the special tokens' strings where they occur."""
        if not any(name in text for name in self.special):
            return self._words(text)
        parts = self._special_pattern.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._words(part))]

    def _words(self, text: str) -> list[str]:
        # A capital sigma becomes the same letter everywhere, also at the end of a word.
        plain = normalize("NFC", text).replace("Σ", "σ")
        if not _FAR.search(plain):
            return self._fast.findall(plain.lower())
        plain = plain.translate(self._lower).lower()
        return (self._exact if self._differing.search(plain) else self._fast).findall(plain)

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [self.split(text) for text in batch]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for name, i in self.special.items():
            self.known[name] = np.array([i], "<i4").tobytes()
        self.learn({w for text in words for w in text} - self.known.keys())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, text)), "<i4") for text in words]


_made: dict[str, WordBpe] = {}


def _bpe(tokenizer_json: str, rules: SplitRules) -> WordBpe:
    """The worker's tokenizer, made once for a file."""
    if tokenizer_json not in _made:
        _made.clear()
        _made[tokenizer_json] = WordBpe(tokenizer_json, rules)
    return _made[tokenizer_json]


def encode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``ids`` (array of int) of every document, special tokens' strings included; null counts as empty."""
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    rules = split_rules()
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("the text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "the text"):
            ids = _bpe(spec, rules).encode(texts(batch, "the text"))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], [id_col, "ids"])

    return source.mapInArrow(run, StructType([source.schema[0], StructField("ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """The rows with ``text_col``: the tokens of their ids, separated by blanks; null ids give an empty text."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    tokens = pa.array([names.get(i) for i in range(max(names) + 1)])
    source = encoded.select(*(c for c in encoded.columns if c != text_col))
    at = source.columns.index(ids_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, ids_col):
            ids = batch.column(at)
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)], dtype=np.int64)
            words = pa.LargeListArray.from_arrays(pa.array(ends), tokens.take(ids.flatten()))
            joined = pc.binary_join(words, " ").cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, joined], [*batch.schema.names, text_col])

    return source.mapInArrow(run, StructType([*source.schema, StructField(text_col, StringType())]))
