"""Packing documents into token sequences of bounded size.

A document is a vector of demands: tokens, one place among the documents of a
sequence, and the attention it costs (the square of its tokens).  Pieces go,
largest first, to the open sequence that fits on every count and would have the
least left over.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from kedai.llm.batches import by_size, texts
from kedai.session import checkpoint_root, ship_package

SEQUENCE_TOKENS = 2048
#: Tokens, documents and attention that a sequence may hold.
CAPACITIES = (SEQUENCE_TOKENS, SEQUENCE_TOKENS, SEQUENCE_TOKENS**2)
#: Weight of what is left of each capacity; the later ones break ties between equally full sequences.
WEIGHTS = (1.0, 1e-6, 1e-6)
#: Pieces packed together in one task.
GROUP_PIECES = 10_000
#: Id written after each document.
SEPARATOR = 0
#: White space characters in a row that the fast encoder is not given.
LONG_RUN = 50_000

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoding with the vocabulary of a byte-level BPE tokenizer file whose ids are in merge order."""
    spec, byte = json.loads(tokenizer_json), byte_characters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _plain_tokenizer(tokenizer_json: str) -> Tokenizer:
    return Tokenizer.from_str(tokenizer_json)


def encode(tokenizer_json: str, text: str) -> list[int]:
    """The text's ids; the strings of special tokens give their ids.

    The fast encoder's pattern matcher runs out of stack on very long runs of
    white space, so texts with one go through the slower tokenizer.
    """
    encoding = byte_level_encoding(tokenizer_json)
    if len(text) > LONG_RUN and re.search(rf"\s{{{LONG_RUN}}}", text):
        return _plain_tokenizer(tokenizer_json).encode(text, add_special_tokens=False).ids
    if any(name in text for name in encoding.special_tokens_set):
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


def pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids`` of each document's token pieces.

    A document ends with one separator.  Only longer documents are cut, so that
    all pieces but the first have ``max_tokens``.  Null texts count as empty.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    columns = "piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    schema = StructType([source.schema["id"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            rows = []
            for key, text in zip(batch.column("id").to_pylist(), texts(batch, "text")):
                ids = array("I", encode(spec, text))
                ids.append(SEPARATOR)
                cuts = [0, *range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)]
                for i, (start, end) in enumerate(pairwise(cuts)):
                    part = ids[start:end]
                    rows.append((key, i, start, end - start, crc32(part), part)[: len(arrow)])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return source.mapInArrow(run, schema)


def best_fit(demands: np.ndarray, capacities: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and the tokens before it there.

    ``demands`` has a row for each piece and a column for each capacity.  Pieces
    are taken largest first.  Each goes to the sequence with room on all counts
    whose weighted residual would have the smallest norm, or else to a new one.
    """
    order = np.lexsort(tuple(-demands.T[::-1]))
    chosen, offsets = np.empty(len(demands), np.int64), np.empty(len(demands), np.int64)
    numbers, opened = np.empty(0, np.int64), 0
    least = demands.min(axis=0) if len(demands) else capacities
    scale = weights / capacities
    room = np.empty((len(demands), len(capacities)))
    count = 0
    for row in order:
        after = room[:count] - demands[row]
        fits = np.flatnonzero((after >= 0).all(axis=1))
        if len(fits):
            at = fits[np.argmin(np.square(after[fits] * scale).sum(axis=1))]
        else:
            at, count = count, count + 1
            room[at] = capacities
            numbers = np.append(numbers, opened)
            opened += 1
        chosen[row] = numbers[at]
        offsets[row] = capacities[0] - room[at, 0]
        room[at] -= demands[row]
        if (room[at] < least).any():
            count -= 1
            room[at], numbers[at] = room[count], numbers[count]
            numbers = numbers[:count]
    return chosen, offsets


def pack(
    parts: DataFrame,
    capacities: tuple[float, float, float] = CAPACITIES,
    weights: tuple[float, float, float] = WEIGHTS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """``parts`` (with ``id``, ``piece``, ``length``) with ``sequence_id`` and ``offset`` added.

    Pieces are dealt by hash into groups of about ``group_pieces`` that are
    packed independently, so a task's memory does not grow with the table; each
    group leaves at most a few sequences part full.  A piece over a capacity is
    an error.
    """
    ship_package(parts.sparkSession)
    groups = max(1, round(parts.count() / group_pieces))
    limits, scale = np.array(capacities, float), np.array(weights, float)
    dealt = parts.withColumn("group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "piece"], kind="stable").reset_index(drop=True)
        length = group["length"].to_numpy(float)
        demands = np.column_stack([length, np.ones(len(length)), length**2])
        if (demands > limits).any():
            raise ValueError("a piece is larger than a sequence may be")
        chosen, offsets = best_fit(demands, limits, scale)
        return group.assign(sequence_id=chosen * groups + group["group"], offset=offsets).drop(columns="group")

    schema = StructType([*parts.schema, *StructType.fromDDL("sequence_id long, offset long")])
    return dealt.groupBy("group").applyInPandas(run, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacities: tuple[int, int, int] = CAPACITIES,
    weights: tuple[float, float, float] = WEIGHTS,
) -> DataFrame:
    """Where each piece of each document goes in sequences of bounded tokens, documents and attention.

    By default only the limit of 2048 tokens binds, as the others follow from it.
    Documents are cut into pieces that fit every capacity.

    Columns: the id, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the
    ids as little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset``.  The token ids themselves come from ``pieces``.
    """
    checkpoint_root(docs.sparkSession)
    longest = min(capacities[0], math.isqrt(capacities[2]))
    placed = pack(pieces(docs, tokenizer_path, longest, False, id_col, text_col).checkpoint(), capacities, weights)
    return placed.withColumnRenamed("id", id_col)
