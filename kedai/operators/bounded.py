"""Exact nearest-neighbour search that leaves out documents too far away to matter.

Documents lie in small cells around centroids, and neighbouring cells together in
large tiles.  The documents of each cell are sorted by their distance from the
centroid and cut into pieces, so that the few far ones don't widen the bounds of the
others; the farthest of all cells have tiles of their own.  Each question first searches the tile around its nearest cell; its k-th
best distance there is a limit for all others.  A piece is compared with a question
only if the question's own distance from the centroid differs from theirs by no more
than its limit, and if the piece leans far enough towards the cell that the question
is in.  A question is only sent to tiles with such a piece.  So the result equals
that of comparing everything.

Centroids come from a bounded sample.  They decide how much is left out, and never
the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.operators.search import (
    BLOCK_ROWS, HIT_SCHEMA, TILE_ROWS, common_length, exact_sq_dist, group_sizes, matrix_scores, rank_hits, tile_topk, unpack,
)
from kedai.session import checkpoint_root, ship_package

#: Cells at most, and sampled vectors for each; both bound what the driver holds.
MAX_CELLS, SAMPLE_PER_CELL = 512, 64
#: Documents of a cell at least, on average.
CELL_ROWS = 256
#: Documents and questions that are packed into one row at most; large ones are sent to fewer places.
MAX_TILE_ROWS, MAX_BLOCK_ROWS = 131_072, 65_536
#: Questions searched at once, and vectors on each side of one product, which then fits a core's cache.
SLICE_ROWS, RUN_ROWS = 8192, 512
#: Vectors whose distances are held at once: exact ones, and those from all centroids.
FEW_ROWS, CENTRE_ROWS = 2048, 64
#: Where the documents of a cell are cut into pieces, as shares of them, and how many a cell must have for that.
PIECE_ENDS, CUT_ROWS = (0.5, 0.9, 0.98), 256
#: Share of a cell's documents that are near enough to its centroid to stay in its tile; few tiles hold all others.
NEAR_SHARE = 0.98
#: With fewer cells than this all documents are compared at once, which takes fewer steps.
MIN_CELLS = 8
#: Share of the vectors' length by which rounding may falsify a distance.
ROUNDING = 1e-6


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * (a @ b.T), 0.0)


def _spread(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different vectors, drawn more often the farther they lie from those drawn before."""
    draw = np.random.default_rng(1)
    chosen = vectors[:1]
    squared = _squared(vectors, chosen)[:, 0]
    while len(chosen) < n and squared.sum() > 0:
        more = np.unique(draw.choice(len(vectors), min(max(1, n // 32), n - len(chosen)), p=squared / squared.sum()))
        chosen = np.concatenate([chosen, vectors[more]])
        squared = np.minimum(squared, _squared(vectors, vectors[more]).min(axis=1))
        squared[more] = 0
    return np.unique(chosen, axis=0)


def _chain(centroids: np.ndarray) -> np.ndarray:
    """An order in which each centroid is followed by the nearest of those left."""
    squared = _squared(centroids, centroids)
    order = [0]
    while len(order) < len(centroids):
        squared[:, order[-1]] = np.inf
        order.append(int(squared[order[-1]].argmin()))
    return np.array(order)


@dataclass
class Cells:
    """Centroids in an order that keeps near ones together, and for each cell its number of documents and their greatest distance from the centroid."""

    centroids: np.ndarray
    counts: np.ndarray
    radii: np.ndarray

    @classmethod
    def sampled(cls, docs: DataFrame, n_cells: int, steps: int = 10) -> Cells:
        """Cells, still empty, around centroids of documents picked by a hash of their id."""
        rows = docs.orderBy(F.xxhash64("id"), "id").limit(n_cells * SAMPLE_PER_CELL).select("embedding").toArrow()
        vectors = rows["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
        centroids = _spread(vectors, n_cells)
        for _ in range(steps):
            nearest, _ = cls(centroids, np.zeros(len(centroids), np.int64), np.zeros(len(centroids))).nearest(vectors)
            counts = np.bincount(nearest, minlength=len(centroids))
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, vectors)
            centroids = np.unique(sums[counts > 0] / counts[counts > 0, None], axis=0)
        centroids = centroids[_chain(centroids)]
        return cls(centroids, np.zeros(len(centroids), np.int64), np.zeros(len(centroids)))

    def nearest(self, vectors: np.ndarray, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The nearest cell of at least so many documents for each vector, and the distance from its centroid."""
        # A product with (x, 1) gives x.c - c.c/2, which falls as the distance of x and c grows.
        halves = np.where(self.counts >= least, -(self.centroids * self.centroids).sum(axis=1) / 2, -np.inf)
        right = np.concatenate([self.centroids, halves[:, None]], axis=1).T
        left = np.concatenate([vectors, np.ones((len(vectors), 1))], axis=1)
        cells = np.zeros(len(vectors), np.int64)
        for a in range(0, len(vectors), CENTRE_ROWS):
            cells[a : a + CENTRE_ROWS] = (left[a : a + CENTRE_ROWS] @ right).argmax(axis=1)
        return cells, np.sqrt(((vectors - self.centroids[cells]) ** 2).sum(axis=1))

    def within(self, vectors: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """For each vector and cell, whether a document of the cell may be as near as the squared distance ``limits``."""
        squared = _squared(vectors, self.centroids)
        slack = ROUNDING * np.sqrt((vectors * vectors).sum(1).max() + (self.centroids * self.centroids).sum(1).max())
        return (np.sqrt(squared) <= (np.sqrt(limits) + slack)[:, None] + self.radii) & (self.counts > 0)

    def bounds(self, vectors: np.ndarray, home: int) -> np.ndarray:
        """For each vector and cell, a distance that no document of the cell can be nearer than."""
        squared = _squared(vectors, self.centroids)
        between = np.sqrt(_squared(self.centroids[home][None], self.centroids)[0])
        # Documents lie on their own centroid's side of the plane half way to the home centroid.
        plane = np.divide(squared - squared[:, home, None], 2 * between, out=np.zeros_like(squared), where=between > 0)
        scale = np.sqrt((vectors * vectors).sum(1).max() + (self.centroids * self.centroids).sum(1).max())
        # Where centroids are close to each other, rounding shifts the plane further.
        slack = ROUNDING * scale * (1 + np.divide(scale, between, out=np.zeros_like(between), where=between > 0))
        return np.where(self.counts > 0, np.maximum(np.sqrt(squared) - self.radii, plane) - slack, np.inf)


def _place(rows: DataFrame, cells: Cells, key: str, least: int = 0) -> DataFrame:
    """``key, embedding, cell, distance`` of each row in its nearest cell of at least ``least`` documents."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)
                cell, distance = cells.nearest(vectors, least)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)], [key, "embedding", "cell", "distance"])

    source = rows.select(key, "embedding")
    return source.mapInArrow(run, T.StructType([*source.schema, *T.StructType.fromDDL("cell int, distance double")]))


def _of_cell(numbers: np.ndarray) -> Column:
    """The number that belongs to each row's ``cell``."""
    return F.element_at(F.lit(numbers.tolist()), F.col("cell") + 1)


def _packed(placed: DataFrame, parts: np.ndarray, key: str, name: str, *more: Column) -> DataFrame:
    """The vectors of each ``cell`` and ``part`` in one row; ``parts`` has the number of parts of each cell."""
    return placed.withColumn("part", F.pmod(F.xxhash64(key), _of_cell(parts)).cast("int")).groupBy("cell", "part").agg(
        F.collect_list(F.struct(F.col(key), F.col("embedding").alias("v"), *more)).alias(name))


def _parts(counts: np.ndarray, rows: int) -> np.ndarray:
    return np.maximum(1, -(-counts // rows))


def place_documents(docs: DataFrame, n_cells: int) -> tuple[DataFrame, Cells]:
    """The documents with their cells, and what is known of each cell."""
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    cells = Cells.sampled(docs, n_cells)
    placed = _place(docs, cells, "id").checkpoint()
    # One row for each cell.
    for cell, count, radius in placed.groupBy("cell").agg(F.count("id"), F.max("distance")).collect():
        cells.counts[cell], cells.radii[cell] = count, radius
    return placed, cells


def _limits(batch: pa.RecordBatch, i: int) -> np.ndarray:
    """How far each packed question's documents may be."""
    return batch.column("qs")[i].values.field("limit").to_numpy(zero_copy_only=False)


def _reach(cells: Cells, parts: np.ndarray, dim: int, upwards: bool):
    """For packed vectors with their ``limit``, the tiles of other cells that may hold documents within it."""
    fields = T.StructType.fromDDL("cell int, part int, qs array<struct<query_id: long, v: array<float>, limit: double>>")

    def run(batches):
        for batch in batches:
            for i, home in enumerate(batch.column("cell").to_pylist()):
                ids, vectors = unpack(batch.column("qs"), i, "query_id", dim)
                limits = _limits(batch, i)
                near = cells.bounds(vectors, home) <= np.sqrt(limits)[:, None]
                near[:, : home + 1 if upwards else 0] = False
                near[:, home] = False
                for cell in np.flatnonzero(near.any(axis=0)):
                    own = np.flatnonzero(near[:, cell])
                    offsets = pa.array(np.arange(len(own) + 1, dtype=np.int32) * dim)
                    lists = pa.ListArray.from_arrays(offsets, pa.array(vectors[own].ravel().astype(np.float32)))
                    some = pa.StructArray.from_arrays([pa.array(ids[own]), lists, pa.array(limits[own])], ["query_id", "v", "limit"])
                    row = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), some)
                    for part in range(parts[cell]):
                        yield pa.RecordBatch.from_arrays([pa.array([cell], pa.int32()), pa.array([part], pa.int32()), row], fields.names)

    return run, fields


def _score(dim: int):
    """Scores packed pairs, as far as they are within the limits."""

    def run(batches):
        for batch in batches:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for i in range(batch.num_rows):
                (qids, qv), (dids, dv) = unpack(batch.column("qs"), i, "query_id", dim), unpack(batch.column("ds"), i, "id", dim)
                limits = _limits(batch, i)
                approx, error = matrix_scores(qv, dv)
                q, d = np.nonzero(approx <= (limits + error)[:, None])
                score = exact_sq_dist(qv[q], dv[d])
                within = score <= limits[q]
                found.append((qids[q][within], dids[d][within], score[within]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], HIT_SCHEMA.names)

    return run


def _thinned(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions of the documents without those that k others with the same vector and a lower id keep from every result."""
    mix = (vectors * np.random.default_rng(1).normal(size=vectors.shape[1])).sum(axis=1)
    order = np.lexsort((ids, mix))
    new = np.r_[True, (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - first < k]


class _Tile:
    """The documents of some cells, in pieces of similar distance from their centroid."""

    def __init__(self, cells: Cells, ids: np.ndarray, vectors: np.ndarray, cell: np.ndarray, k: int):
        kept = _thinned(ids, vectors, k)
        rest = vectors[kept] - cells.centroids[cell[kept]]
        squared = (rest * rest).sum(axis=1)
        order = np.lexsort((squared, cell[kept]))
        self.ids, self.vectors, self.k = ids[kept][order], vectors[kept][order], k
        self.distances, self.spread = np.sqrt(squared[order]), squared.mean() if len(order) else 0.0
        self.cells, self.starts, sizes = np.unique(cell[kept][order], return_index=True, return_counts=True)
        self.centroids, self.all_centroids = cells.centroids[self.cells], cells.centroids
        ends = np.where(sizes[:, None] >= CUT_ROWS, np.ceil(np.outer(sizes, PIECE_ENDS)), 0).astype(np.int64)
        self.piece_starts = np.unique(self.starts[:, None] + np.c_[np.zeros_like(sizes), ends])
        self.piece_ends = np.r_[self.piece_starts[1:], len(order)].astype(np.int64)
        self.piece_cells = np.searchsorted(self.starts, self.piece_starts, side="right") - 1
        self.middle = self.vectors.mean(axis=0) if len(order) else np.zeros(vectors.shape[1])
        moved = self.vectors - self.middle
        self.norms = (moved * moved).sum(axis=1)
        # A product with (x, 1) gives x.y - y.y/2, which falls as the distance of x and y grows.
        self.sides = {np.float64: np.concatenate([moved, -self.norms[:, None] / 2], axis=1)}
        rest = rest[order]
        self.rest, self.to_own = rest.astype(np.float32), (rest * (self.centroids - self.middle)[np.repeat(np.arange(len(sizes)), sizes)]).sum(axis=1)
        self.leanings, self.known = np.zeros((len(self.piece_starts), len(cells.centroids))), np.zeros(len(cells.centroids), bool)

    def learn_leanings(self, homes: np.ndarray) -> None:
        """How far the documents of each piece lie at most from their centroid towards those of the cells ``homes``.

        This is the greatest product of x - c and h - c, for documents x, their centroid c and another one h.
        """
        new = np.unique(homes)
        new = new[~self.known[new]]
        self.known[new] = True
        towards = (self.all_centroids[new] - self.middle).astype(np.float32).T
        for piece, (start, end) in enumerate(zip(self.piece_starts, self.piece_ends)) if len(new) else ():
            self.leanings[piece, new] = np.max([
                (self.rest[a : min(a + RUN_ROWS, end)] @ towards - self.to_own[a : min(a + RUN_ROWS, end), None]).max(axis=0)
                for a in range(start, end, RUN_ROWS)], axis=0)

    def blur(self, homes: np.ndarray, squared: float = 0.0) -> float:
        """How far single precision may falsify bounds that use leanings towards ``homes``."""
        largest = max(squared, self.norms.max(initial=0.0), ((self.centroids - self.middle) ** 2).sum(axis=1).max(initial=0.0),
                      ((self.all_centroids[homes] - self.middle) ** 2).sum(axis=1).max())
        return 64 * (self.vectors.shape[1] + 4) * np.finfo(np.float32).eps * largest

    def first_limits(self, vectors: np.ndarray, from_centroids: np.ndarray) -> np.ndarray:
        """A squared distance that k documents of the tile are within, for each vector; infinite if there are fewer."""
        limits = np.full(len(vectors), np.inf)
        size = max(2 * RUN_ROWS, self.k)
        if len(self.ids) >= self.k:
            home = from_centroids.argmin(axis=0)
            for cell in np.unique(home):
                own = np.flatnonzero(home == cell)
                start = max(0, min(self.starts[cell], len(self.ids) - size))
                for some in np.split(own, range(RUN_ROWS, len(own), RUN_ROWS)):
                    approx, error = matrix_scores(vectors[some], self.vectors[start : start + size])
                    limits[some] = np.partition(approx, self.k - 1, axis=1)[:, self.k - 1] + error
        return limits

    def precision(self, squared: np.ndarray) -> tuple[type, np.ndarray]:
        """Single precision if it tells the documents of a cell apart, and how far it falsifies squared distances."""
        largest = squared + self.norms.max(initial=0.0)
        for kind in (np.float32, np.float64):
            error = 16 * (self.vectors.shape[1] + 4) * np.finfo(kind).eps * largest
            if error.max() <= 0.01 * self.spread and 1e-20 < largest.max() < 1e30:
                break
        return kind, error

    def reaching(self, piece: int, away: np.ndarray, from_home: np.ndarray, homes: np.ndarray, limits: np.ndarray,
                 reach: np.ndarray, blur: float) -> np.ndarray:
        """Positions of the questions that documents of a piece may be within the limits of.

        ``away`` and ``from_home`` are the questions' distances from the centroids of the piece's cell and of ``homes``.
        """
        low, high = self.distances[self.piece_starts[piece]], self.distances[self.piece_ends[piece] - 1]
        some = np.flatnonzero((away - reach <= high) & (away + reach >= low))
        # |q-x|^2 = |q-c|^2 + |x-c|^2 - 2 (x-c).(h-c) - 2 (x-c).(q-h), and the last product is at most |x-c| |q-h|.
        aside = from_home[some]
        length = np.clip(aside, low, high)
        bound = away[some] ** 2 + length * (length - 2 * aside) - 2 * self.leanings[piece, homes[some]]
        return some[bound <= limits[some] + blur]

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, limits: np.ndarray, homes: np.ndarray) -> tuple[np.ndarray, ...]:
        """The k nearest documents within the limits of each question: query ids, document ids and scores.

        ``homes`` are cells near the questions.  In many dimensions what sets a question apart from its cell's
        centroid and a document from its own has little to do with the way from one centroid to the other, so
        the documents' leanings towards the question's cell show more of them to be too far than distances alone.
        """
        # Taken from the middle of the tile, so that rounding stays small beside the distances that matter.
        moved, centroids = vectors - self.middle, self.centroids - self.middle
        from_centroids = np.sqrt(_squared(centroids, moved))
        open_ = np.isinf(limits)
        limits = limits.copy()
        if open_.any():
            limits[open_] = self.first_limits(vectors[open_], from_centroids[:, open_])
        slack = ROUNDING * np.sqrt((vectors * vectors).sum(1).max() + (self.centroids * self.centroids).sum(1).max())
        squared = (moved * moved).sum(axis=1)
        kind, error = self.precision(squared)
        right = self.sides.setdefault(kind, self.sides[np.float64].astype(kind))
        left = np.concatenate([moved, np.ones((len(ids), 1))], axis=1).astype(kind)
        self.learn_leanings(homes)
        from_home = np.sqrt(((vectors - self.all_centroids[homes]) ** 2).sum(axis=1))
        blur = self.blur(homes, squared.max())
        found, waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
        reach, least = np.sqrt(limits) + slack, ((squared - limits - error) / 2).astype(kind)
        for piece, cell in enumerate(self.piece_cells):
            near = self.reaching(piece, from_centroids[cell], from_home, homes, limits, reach, blur)
            asking = left[near]
            for start in range(self.piece_starts[piece], self.piece_ends[piece], RUN_ROWS) if len(near) else ():
                end = min(start + RUN_ROWS, self.piece_ends[piece])
                pairs = np.concatenate([
                    a * (end - start) + np.flatnonzero(asking[a : a + RUN_ROWS] @ right[start:end].T >= least[near[a : a + RUN_ROWS], None])
                    for a in range(0, len(near), RUN_ROWS)])
                for some in range(0, len(pairs), FEW_ROWS):
                    q, d = np.divmod(pairs[some : some + FEW_ROWS], end - start)
                    qs, ds = near[q], start + d
                    score = exact_sq_dist(vectors[qs], self.vectors[ds])
                    within = score <= limits[qs]
                    found.append((qs[within], self.ids[ds[within]], score[within]))
                    waiting += len(found[-1][0])
                if waiting > 4 * self.k * len(ids):
                    found, waiting = [self._best(found, limits)], 0
                    reach, least = np.sqrt(limits) + slack, ((squared - limits - error) / 2).astype(kind)
        q, d, score = self._best(found, limits)
        return ids[q], d, score

    def _best(self, found: list, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """The k best hits of each question; its limit falls to the last of them."""
        q, d, score = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort((d, score, q))
        q, d, score = q[order], d[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        last = place == self.k - 1
        limits[q[last]] = score[last]
        kept = place < self.k
        return q[kept], d[kept], score[kept]


def _packed_tile(batch: pa.RecordBatch, i: int, cells: Cells, dim: int, k: int) -> _Tile:
    ids, vectors = unpack(batch.column("ds"), i, "id", dim)
    return _Tile(cells, ids, vectors, batch.column("ds")[i].values.field("cell").to_numpy(zero_copy_only=False), k)


def _search(cells: Cells, k: int):
    """The k best documents within its limit for each packed question, in the tile packed beside it."""
    dim = cells.centroids.shape[1]

    def run(batches):
        number, tile = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                at = batch.column("tile")[i].as_py()
                if at != number:
                    number, tile = at, _packed_tile(batch, i, cells, dim, k)
                qids, qv = unpack(batch.column("qs"), i, "query_id", dim)
                limits = _limits(batch, i)
                homes = batch.column("qs")[i].values.field("cell").to_numpy(zero_copy_only=False)
                for a in range(0, len(qids), SLICE_ROWS):
                    part = slice(a, a + SLICE_ROWS)
                    hits = tile.nearest(qids[part], qv[part], limits[part], homes[part])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in hits], HIT_SCHEMA.names)

    return run


def bounded_topk(questions: DataFrame, docs: DataFrame, k: int, tile_rows: int | None = None,
                 block_rows: int | None = None, max_cells: int = MAX_CELLS, min_cells: int = MIN_CELLS) -> DataFrame:
    """The k nearest documents of each question: ``query_id, rank, id, score``, by score, then id.

    ``questions``: ``query_id, embedding``; ``docs``: ``id, embedding``.  Rows
    without a vector are left out.  All vectors must have one length.
    """
    docs, questions = (rows.where(F.col("embedding").isNotNull()) for rows in (docs, questions))
    sizes, lengths = group_sizes(docs.withColumn("_g", F.lit(0)), "_g")
    n = sizes.get(0, 0)
    if min(max_cells, n // (tile_rows or TILE_ROWS)) < min_cells:
        return tile_topk(questions, docs, k, tile_rows=tile_rows or TILE_ROWS, block_rows=block_rows or BLOCK_ROWS, known=(sizes, lengths))
    common_length(lengths, group_sizes(questions.withColumn("_g", F.lit(0)), "_g")[1])
    placed, cells = place_documents(docs, min(max_cells, n // min(tile_rows or CELL_ROWS, CELL_ROWS)))
    near, rest = pairs_to_compare(questions, placed, cells, k, tile_rows, block_rows)
    return rank_hits(near.unionByName(rest.mapInArrow(_search(cells, k), HIT_SCHEMA)), k)


def bounded_topk_within(questions: DataFrame, docs: DataFrame, k: int, group_col: str, large_rows: int = MIN_CELLS * TILE_ROWS) -> DataFrame:
    """The k nearest documents of each question among those of its groups, like ``tile_topk`` with a group column.

    Each group of ``large_rows`` documents or more has cells of its own; the others are compared whole.
    """
    docs, questions = (rows.where(F.col("embedding").isNotNull()) for rows in (docs, questions))
    sizes, lengths = group_sizes(docs, group_col)
    large = [group for group, n in sizes.items() if n >= large_rows]
    if not large:
        return tile_topk(questions, docs, k, group_col=group_col, known=(sizes, lengths))
    common_length(lengths, group_sizes(questions, group_col)[1])
    small = [group for group in sizes if group not in large]
    found = tile_topk(*(rows.where(F.col(group_col).isin(small)) for rows in (questions, docs)), k, group_col=group_col)
    for group in large:
        own = (rows.where(F.col(group_col) == F.lit(group)).drop(group_col) for rows in (questions, docs))
        found = found.unionByName(bounded_topk(*own, k))
    return rank_hits(found.drop("rank"), k)


def _tiles_of(counts: np.ndarray, tile_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The first tile of each cell, and how many tiles it fills; small neighbouring cells share one."""
    parts = _parts(counts, tile_rows)
    first, tile, held = np.zeros(len(counts), np.int64), 0, 0
    for cell, count in enumerate(counts):
        if held and held + count > tile_rows:
            tile, held = tile + 1, 0
        first[cell] = tile
        held += count
        if parts[cell] > 1:
            tile, held = tile + parts[cell], 0
    return first, parts


@dataclass
class _Pieces:
    """For each piece of all tiles, in the order of the tiles: its cell, its greatest distance from the centroid, and twice its leaning towards each cell."""

    tile: np.ndarray
    cell: np.ndarray
    high: np.ndarray
    blur: np.ndarray
    leanings: np.ndarray

    @classmethod
    def of(cls, tiles: DataFrame, cells: Cells, k: int) -> _Pieces:
        n, dim = cells.centroids.shape

        def run(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    tile = _packed_tile(batch, i, cells, dim, k)
                    tile.learn_leanings(np.arange(n))
                    pieces = len(tile.piece_starts)
                    offsets = pa.array(np.arange(pieces + 1, dtype=np.int32) * n)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(pieces, batch.column("tile")[i].as_py(), np.int32)), pa.array(tile.cells[tile.piece_cells].astype(np.int32)),
                        pa.array(tile.distances[tile.piece_ends - 1]),
                        pa.array(np.full(pieces, tile.blur(np.arange(n)))),
                        pa.ListArray.from_arrays(offsets, pa.array(tile.leanings.astype(np.float32).ravel()))], names)

        schema = "tile int, cell int, high double, blur double, leanings array<float>"
        names = T.StructType.fromDDL(schema).names
        # A few rows for each cell and tile.
        rows = tiles.mapInArrow(run, schema).toArrow().sort_by("tile")
        *columns, leanings = (rows[name].combine_chunks() for name in names)
        tile, cell, high, blur = (column.to_numpy() for column in columns)
        return cls(tile, cell, high.astype(np.float32), blur.astype(np.float32), 2 * leanings.flatten().to_numpy().reshape(-1, n).T)

    def reached(self, cells: Cells, vectors: np.ndarray, homes: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """For each question and piece, whether a document may be within the question's limit; see ``_Tile.reaching``."""
        squared = _squared(vectors, cells.centroids)
        aside = np.sqrt(squared[np.arange(len(homes)), homes])
        # In single precision, and with 0 for the least distance of the piece's documents from their centroid.
        bound = np.maximum(aside.astype(np.float32)[:, None] - self.high, 0)
        bound *= bound
        bound += (squared - (aside**2 + limits)[:, None]).astype(np.float32)[:, self.cell]
        bound -= self.leanings[homes]
        largest = (vectors * vectors).sum(1).max() + (cells.centroids * cells.centroids).sum(1).max()
        spread = squared.max()
        rounding = ROUNDING * np.sqrt(largest * spread) + 64 * np.finfo(np.float32).eps * spread
        return (bound <= self.blur + np.float32(rounding)) & cells.within(vectors, limits)[:, self.cell]


def _tiles_within(cells: Cells, pieces: _Pieces):
    """Adds to each question the ``tiles`` that may hold documents within its limit."""
    tiles, starts = np.unique(pieces.tile, return_index=True)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)
                limits, homes = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("limit", "cell"))
                reached = np.concatenate([
                    np.logical_or.reduceat(pieces.reached(cells, vectors[a : a + CENTRE_ROWS], homes[a : a + CENTRE_ROWS], limits[a : a + CENTRE_ROWS]), starts, axis=1)
                    for a in range(0, len(vectors), CENTRE_ROWS)])
                found = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, reached.sum(axis=1).cumsum()].astype(np.int32)), pa.array(tiles[np.nonzero(reached)[1]].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "tiles"])

    return run


def pairs_to_compare(questions: DataFrame, placed: DataFrame, cells: Cells, k: int,
                     tile_rows: int | None = None, block_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The best documents of the tile around each question, and packed questions (``qs``) with the tiles (``ds``) still to compare."""
    cores = questions.sparkSession.sparkContext.defaultParallelism
    # Few documents may leave no cell with k of them; then one of the fullest is the first.
    asked = _place(questions, cells, "query_id", min(k, int(cells.counts.max()))).drop("distance").checkpoint()
    tile_rows = tile_rows or int(np.clip(cells.counts.sum() // 16, TILE_ROWS, MAX_TILE_ROWS))
    first, parts = _tiles_of(cells.counts, tile_rows)
    tile_of = lambda key: (_of_cell(first) + F.pmod(F.xxhash64(key), _of_cell(parts))).cast("int").alias("tile")
    # One row for each cell.
    edges = cells.radii.copy()
    for cell, edge in placed.groupBy("cell").agg(F.percentile_approx("distance", NEAR_SHARE, 1000)).collect():
        edges[cell] = edge
    near_tiles, far_tiles = int((first + parts).max()), -(-int((1 - NEAR_SHARE) * cells.counts.sum() + 1) // tile_rows)
    far = (near_tiles + F.pmod(F.xxhash64("id"), F.lit(far_tiles))).cast("int")
    tile = F.when(F.col("distance") > _of_cell(edges), far).otherwise(tile_of("id")).alias("tile")
    tiles = placed.select("id", "embedding", "cell", tile).groupBy("tile").agg(
        F.collect_list(F.struct("id", F.col("embedding").alias("v"), "cell")).alias("ds")).checkpoint()

    def pairs(rows: DataFrame) -> DataFrame:
        # One row for each tile.
        asking = dict(rows.groupBy("tile").count().collect())
        size = block_rows or int(np.clip(sum(asking.values()) // (4 * cores), BLOCK_ROWS, MAX_BLOCK_ROWS))
        blocks = np.zeros(near_tiles + far_tiles, np.int64)
        blocks[list(asking)] = [-(-n // size) for n in asking.values()]
        n_blocks = F.element_at(F.lit(blocks.tolist()), F.col("tile") + 1)
        # Each block takes long for its size, so most should have a task of their own.
        spread = lambda side: side.repartition(4 * int(np.clip(blocks.sum(), 1, 8 * cores)), "tile", "block")
        packed = spread(rows.withColumn("block", F.pmod(F.xxhash64("query_id"), n_blocks))).groupBy("tile", "block").agg(
            F.collect_list(F.struct("query_id", F.col("embedding").alias("v"), "limit", "cell")).alias("qs"))
        copies = tiles.where(n_blocks > 0).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)))
        return packed.join(spread(copies), ["tile", "block"]).select("tile", "qs", "ds")

    home = asked.select("query_id", "embedding", "cell", tile_of("query_id"))
    near = pairs(home.withColumn("limit", F.lit(float("inf")))).mapInArrow(_search(cells, k), HIT_SCHEMA).checkpoint()
    limit = F.when(F.count("id") < k, float("inf")).otherwise(F.max("score")).alias("limit")
    limited = home.join(near.groupBy("query_id").agg(limit), "query_id", "left").fillna(float("inf"), "limit")
    reached = limited.mapInArrow(_tiles_within(cells, _Pieces.of(tiles, cells, k)), T.StructType([*limited.schema, *T.StructType.fromDDL("tiles array<int>")]))
    others = reached.withColumn("tiles", F.array_remove("tiles", F.col("tile"))).where(F.size("tiles") > 0).checkpoint()
    return near, pairs(others.select("query_id", "embedding", "limit", "cell", F.explode("tiles").alias("tile")))


def close_pairs(docs: DataFrame, max_score: float, tile_rows: int = TILE_ROWS, max_cells: int = MAX_CELLS,
                min_cells: int = MIN_CELLS) -> DataFrame:
    """Every pair of documents with a squared distance of at most ``max_score``: ``id_a < id_b``, ``score``.

    Pairs of one cell are compared tile by tile, others only where the cells'
    bounds allow it; no two tiles are compared twice.
    """
    docs = docs.where(F.col("embedding").isNotNull())
    sizes, lengths = group_sizes(docs.withColumn("_g", F.lit(0)), "_g")
    if not sizes:
        return docs.sparkSession.createDataFrame([], "id_a long, id_b long, score double")
    dim = common_length(lengths, set())
    n_cells = min(max_cells, sizes[0] // tile_rows)
    if n_cells < min_cells:
        placed, cells = docs.withColumn("cell", F.lit(0)), Cells(np.zeros((1, dim)), np.array([sizes[0]]), np.full(1, np.inf))
    else:
        placed, cells = place_documents(docs, n_cells)
    parts = _parts(cells.counts, tile_rows)
    tiles = _packed(placed, parts, "id", "ds")
    blocks = tiles.select("cell", "part", F.transform("ds", lambda d: F.struct(
        d["id"].alias("query_id"), d["v"].alias("v"), F.lit(float(max_score)).alias("limit"))).alias("qs"))
    same = blocks.withColumnRenamed("part", "other").join(tiles, "cell").where("other <= part")
    several = [same.where("other < part")]
    if len(parts) > 1:
        reach, fields = _reach(cells, parts, dim, upwards=True)
        several.append(blocks.select("cell", "qs").mapInArrow(reach, fields).join(tiles, ["cell", "part"]))
    score = lambda pairs: pairs.select("qs", "ds").mapInArrow(_score(dim), HIT_SCHEMA)
    found = score(same.where("other = part")).where("query_id < id")
    for pairs in several:
        found = found.unionByName(score(pairs))
    return found.select(F.least("query_id", "id").alias("id_a"), F.greatest("query_id", "id").alias("id_b"), "score")
