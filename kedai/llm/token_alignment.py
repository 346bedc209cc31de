"""Aligning the tokens that two tokenizers make of one text, by sparse incidence matrices.

For each tokenizer, a matrix says which tokens hold which bytes of the text.  The
product of one with the other's transpose links the tokens that share bytes.  Where
tokens of both end at the same byte, the text falls into groups; matrices of tokens
by groups tell which tokens share one.  Matrices are in compressed sparse row form,
and products are made row by row.  The texts of a batch lie one after another in one
matrix.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kedai.llm.batches import by_size, texts
from kedai.llm.matrix_bpe import MatrixBpe, split_patterns
from kedai.llm.packing import LONG_RUN, byte_level_encoding
from kedai.session import ship_package

#: Bytes of texts that are encoded together; a longer text comes alone.
BATCH_BYTES = 2 << 20
#: Bytes of text whose links are found at once; a longer group comes alone.
SLICE_BYTES = 1 << 20

_SPACE = "\u2581"


def _starts(members: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` numbers begins in a sorted list of ``members``, and the list's end."""
    return np.concatenate([[0], np.cumsum(np.bincount(members, minlength=n))])


@dataclass
class SparseRows:
    """A matrix of counts: row ``i`` has ``values[starts[i]:starts[i + 1]]`` at the columns named alike."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> SparseRows:
        """Rows that hold consecutive columns, each as many as its length says."""
        total = int(lengths.sum())
        return cls(np.concatenate([[0], np.cumsum(lengths)]), np.arange(total), np.ones(total, np.int64), total)

    @classmethod
    def of_members(cls, groups: np.ndarray, n_groups: int) -> SparseRows:
        """Rows that each belong to one group."""
        return cls(np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int64), n_groups)

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        return SparseRows(_starts(self.columns, self.width), self.row_numbers()[order], self.values[order], len(self.starts) - 1)

    def times(self, other: SparseRows) -> SparseRows:
        """The product; each row sums the other's rows at its own columns."""
        counts = np.diff(other.starts)[self.columns]
        offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        picked = np.repeat(other.starts[self.columns], counts) + offsets
        places = np.repeat(self.row_numbers(), counts) * other.width + other.columns[picked]
        values = np.repeat(self.values, counts) * other.values[picked]
        if (places[1:] < places[:-1]).any():
            order = np.argsort(places, kind="stable")
            places, values = places[order], values[order]
        first = np.flatnonzero(np.diff(places, prepend=-1))
        places, values = places[first], np.add.reduceat(values, first) if len(first) else values
        rows, columns = np.divmod(places, max(other.width, 1))
        return SparseRows(_starts(rows, len(self.starts) - 1), columns, values, other.width)


def token_groups(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The byte offsets at which tokens of both sides end, and the number of each token's group."""
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    marks = np.zeros(int(lengths_a.sum()) + 1, np.int8)
    marks[ends_a] += 1
    marks[ends_b] += 1
    common = [marks[ends] == 2 for ends in (ends_a, ends_b)]
    return ends_a[common[0]], *(np.cumsum(last) - last for last in common)


def overlap_links(lengths_a: np.ndarray, lengths_b: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the tokens that share bytes: rows and columns of the product of both incidence matrices.

    No token crosses one of ``ends``, so the product is made for slices between them.
    """
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    cuts = [0]
    while len(ends) and cuts[-1] < ends[-1]:
        cuts.append(int(ends[min(np.searchsorted(ends, cuts[-1] + SLICE_BYTES), len(ends) - 1)]))
    rows, columns = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start, end in zip(cuts, cuts[1:]):
        (first_a, last_a), (first_b, last_b) = (np.searchsorted(e, [start, end], side="right") for e in (ends_a, ends_b))
        tokens_a, tokens_b = SparseRows.of_runs(lengths_a[first_a:last_a]), SparseRows.of_runs(lengths_b[first_b:last_b])
        shared = tokens_a.times(tokens_b.transposed())
        rows.append(shared.row_numbers() + first_a)
        columns.append(shared.columns + first_b)
    return np.concatenate(rows), np.concatenate(columns)


class TokenPair:
    """A byte-level BPE tokenizer (a) and a piece tokenizer that puts a space before the text (b)."""

    def __init__(self, byte_json: str, pieces: bytes):
        self._a = byte_level_encoding(byte_json)
        self._ranks = self._a._mergeable_ranks
        self._slow: MatrixBpe | None = None
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = self._table({i: token for token, i in self._ranks.items()})
        self.bytes_b = self._table({i: self._piece(i) for i in range(self._b.get_piece_size())})
        size = max(len(self.bytes_a), len(self.bytes_b))
        self._shown = pa.array([f"{mark}{i}" for mark in ",|;" for i in range(size)], pa.large_string())

    @staticmethod
    def _table(tokens: dict[int, bytes]) -> pa.Array:
        return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.large_binary())

    def _piece(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self._b.is_byte(i) else piece.replace(_SPACE, " ").encode()

    def _encode_a(self, text: str) -> np.ndarray:
        # The fast encoder's pattern matcher runs out of stack on very long runs of white space.
        if len(text) > LONG_RUN and re.search(rf"\s{{{LONG_RUN}}}", text):
            self._slow = self._slow or MatrixBpe(self._ranks, split_patterns())
            return np.frombuffer(self._slow.encode([text])[0], "<u4").astype(np.int64)
        return np.array(self._a.encode_ordinary(text), np.int64)

    def encode(self, batch: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both tokenizers' ids of each text with a space before it; none where their bytes are not those of the text."""
        spaced = [" " + text if text else "" for text in batch]
        sides = [self._encode_a(text) for text in spaced], [np.array(ids, np.int64) for ids in self._b.encode(batch, num_threads=1)]
        plain = [text.encode() for text in spaced]
        for table, ids in zip((self.bytes_a, self.bytes_b), sides):
            tokens = table.take(pa.array(np.concatenate(ids)))
            joined = (tokens.buffers()[2] or b"") if len(tokens) else b""
            if bytes(joined) == b"".join(plain):
                continue
            for i, own in enumerate(ids):
                if b"".join(table.take(pa.array(own)).to_pylist()) != plain[i]:
                    plain[i], sides[0][i], sides[1][i] = b"", own[:0], own[:0]
        return sides

    def align(self, batch: list[str]) -> list[pa.Array]:
        """For each text: the numbers of tokens, groups, links and pairs that share a group, the groups, and the linked ids."""
        texts_a, texts_b = self.encode(batch)
        counts = [np.fromiter(map(len, side), np.int64, len(batch)) for side in (texts_a, texts_b)]
        a, b = np.concatenate(texts_a), np.concatenate(texts_b)
        lengths_a, lengths_b = (pc.binary_length(table).to_numpy()[ids] for table, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        ends, group_a, group_b = token_groups(lengths_a, lengths_b)
        text_a = np.repeat(np.arange(len(batch)), counts[0])
        in_group_a, in_group_b = SparseRows.of_members(group_a, len(ends)), SparseRows.of_members(group_b, len(ends))
        # Each token's row of the product of both matrices has all tokens of the other side in its group: only their number is needed.
        totals = SparseRows(np.arange(len(ends) + 1), np.zeros(len(ends), np.int64), np.diff(in_group_b.transposed().starts), 1)
        sharing = in_group_a.times(totals).values
        rows, columns = overlap_links(lengths_a, lengths_b, ends)
        per_text = lambda of, weights=None: np.bincount(of, weights, len(batch)).astype(np.int64)
        text_of_group = text_a[np.searchsorted(group_a, np.arange(len(ends)))]

        width_a, width_b = len(self.bytes_a), len(self.bytes_b)
        linked, times = np.unique((text_a[rows] * width_a + a[rows]) * width_b + b[columns], return_counts=True)
        starts = np.searchsorted(linked, np.arange(len(batch) + 1) * width_a * width_b).astype(np.int32)
        pairs = pa.StructArray.from_arrays(
            [pa.array((linked // width_b % width_a).astype(np.int32)), pa.array((linked % width_b).astype(np.int32)), pa.array(times)],
            ["a", "b", "n"])
        return [
            *map(pa.array, (*counts, per_text(text_of_group), per_text(text_a[rows]), per_text(text_a, sharing))),
            self._show_groups(a, b, group_a, group_b, counts[0] + counts[1]),
            pa.ListArray.from_arrays(pa.array(starts), pairs),
        ]

    def _show_groups(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2``."""
        side = np.concatenate([group_a * 2, group_b * 2 + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        # A comma within a side, a bar between the sides of a group, a semicolon between groups.
        mark = np.where(np.diff(side, prepend=-1) == 0, 0, np.where(side % 2, 1, 2))
        shown = self._shown.take(pa.array(mark * (len(self._shown) // 3) + np.concatenate([a, b])[order]))
        starts = np.frombuffer(shown.buffers()[1], np.int64) if len(shown) else np.zeros(1, np.int64)
        data = shown.buffers()[2] if len(shown) else b""
        ends = starts[np.cumsum([0, *counts])].tolist()
        return pa.array([bytes(data[start + 1 : end]).decode() for start, end in zip(ends, ends[1:])], pa.string())


@lru_cache(maxsize=1)
def _pair(byte_json: str, pieces: bytes) -> TokenPair:
    return TokenPair(byte_json, pieces)


def align(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer file (a) and a piece model (b) lie over each text.

    Columns: the id; ``n_a``, ``n_b``: tokens; ``n_groups``; ``n_links``: pairs
    of tokens that share bytes; ``n_sharing``: pairs of tokens in one group;
    ``groups``, as ``a1,a2|b1;a3|b2``; ``links``: the distinct linked ids with
    the number of their links.  Texts that are null, empty or changed by a
    tokenizer have no tokens.
    """
    ship_package(docs.sparkSession)
    with open(byte_path, encoding="utf-8") as first, open(piece_path, "rb") as second:
        files = first.read(), second.read()
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("the text"))
    schema = StructType([source.schema[0], *StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_links long, n_sharing long, groups string, "
        "links array<struct<a: int, b: int, n: long>>")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "the text", BATCH_BYTES):
            columns = _pair(*files).align(texts(batch, "the text"))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(c.cast(f.type) for c, f in zip(columns, list(arrow)[1:]))], schema=arrow)

    return source.mapInArrow(run, schema)


def rate_links(aligned: DataFrame) -> DataFrame:
    """The rows with ``n_best`` and ``count_sum`` in place of ``links``.

    A pair of ids counts as often as it is linked in the whole table.
    ``count_sum`` adds this number over the row's links, and ``n_best`` counts
    the links whose pair has the highest number that its b has, ties included.
    The rows are read twice, so they should be stored.
    """
    rows = aligned.withColumn("the row", F.monotonically_increasing_id())
    links = rows.select("the row", F.inline("links"))
    totals = links.groupBy("a", "b").agg(F.sum("n").alias("total"))
    best = F.max("total").over(Window.partitionBy("b"))
    totals = totals.withColumn("best", F.col("total") == best)
    rated = links.join(totals, ["a", "b"]).groupBy("the row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    return rows.drop("links").join(rated, "the row", "left").drop("the row").fillna(0, ["n_best", "count_sum"])
