"""Exact search that skips cells, against comparing every question with every document."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kedai.operators import bounded
from kedai.operators.bounded import Cells, _Tile, bounded_topk, bounded_topk_within, close_pairs, pairs_to_compare, place_documents
from kedai.operators.retrieval import mmr_retrieve, similarity_topk
from kedai.operators.search import exact_sq_dist


def vectors(n, topics, seed, spread=0.05, dim=12):
    draw = np.random.default_rng(seed)
    centres = np.random.default_rng(1).normal(size=(topics, dim))
    found = centres[draw.integers(0, topics, n)] + spread * draw.normal(size=(n, dim))
    found[: n // 8] = found[0]
    return found.astype(np.float32)


def table(spark, values, key):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + [(10_000, None)], f"{key} long, embedding array<float>")


def nearest(questions, docs, k):
    found = set()
    for q, vector in enumerate(questions.astype(float)):
        scores = exact_sq_dist(np.repeat(vector[None], len(docs), 0), docs.astype(float))
        order = np.lexsort((np.arange(len(docs)), scores))[:k]
        found |= {(q, rank, int(d), float(scores[d])) for rank, d in enumerate(order, 1)}
    return found


@pytest.mark.parametrize("spread,k", [(0.05, 3), (0.05, 40), (2.0, 5), (0.0, 4)])
def test_equals_comparing_everything(spark, spread, k):
    docs, questions = vectors(900, 15, 2, spread), vectors(80, 18, 3, spread)
    found = bounded_topk(table(spark, questions, "query_id"), table(spark, docs, "id"), k, tile_rows=50, block_rows=16)
    assert set(map(tuple, found.collect())) == nearest(questions, docs, k)


def test_large_groups_are_searched_through_cells_of_their_own(spark, monkeypatch):
    docs, questions = vectors(300, 15, 2), vectors(40, 18, 3)
    grouped = table(spark, docs, "id").withColumn("g", F.when(F.col("id") < 200, "large").otherwise("small"))
    asked = table(spark, questions, "query_id").withColumn("g", F.explode(F.array(F.lit("large"), F.lit("small"))))
    searched = []
    monkeypatch.setattr(bounded, "bounded_topk", lambda *a: searched.append(bounded_topk(*a, tile_rows=20, block_rows=16)) or searched[-1])
    found = bounded_topk_within(asked, grouped, 4, "g", large_rows=150)
    assert set(map(tuple, found.collect())) == nearest(questions, docs, 4) and len(searched) == 1


def test_many_questions_meet_few_documents_of_mixed_topics(spark):
    # Half of the topics are small and would share a cell if centres were drawn by frequency.
    docs = np.concatenate([vectors(1500, 3, 2), vectors(300, 60, 4)])
    placed, cells = place_documents(table(spark, docs, "id").where("embedding is not null"), 100)
    assert np.median(cells.radii[cells.counts > 0]) < 0.5 and placed.count() == len(docs)
    reached = cells.within(docs.astype(float), np.full(len(docs), 0.2)) @ cells.counts
    assert reached.mean() < 0.45 * len(docs)


def test_few_pairs_are_compared(spark):
    docs, questions = vectors(2000, 20, 2), vectors(100, 20, 3)
    placed, cells = place_documents(table(spark, docs, "id").where("embedding is not null"), 40)
    _, rest = pairs_to_compare(table(spark, questions, "query_id").where("embedding is not null"), placed, cells, 5, 50, 16)
    later = rest.select(F.sum(F.size("qs") * F.size("ds"))).first()[0] or 0
    first = np.bincount(cells.nearest(questions.astype(float), 5)[0], minlength=len(cells.counts)) @ cells.counts
    assert later + first < 0.3 * len(docs) * len(questions)


def test_few_far_documents_do_not_send_questions_to_every_tile(spark):
    docs, questions = vectors(6000, 20, 2, dim=64)[750:], vectors(100, 20, 3, dim=64)
    docs[::70] += 0.9 * np.random.default_rng(5).normal(size=docs[::70].shape).astype(np.float32)
    placed, cells = place_documents(table(spark, docs, "id").where("embedding is not null"), 20)
    _, rest = pairs_to_compare(table(spark, questions, "query_id").where("embedding is not null"), placed, cells, 5, 300, 100)
    assert (rest.select(F.sum(F.size("qs") * F.size("ds"))).first()[0] or 0) < 0.03 * len(docs) * len(questions)


@pytest.mark.parametrize("offset", [0.0, 3000.0])
def test_documents_that_lean_away_from_a_question_are_not_compared(monkeypatch, offset):
    # Topics are hardly farther apart than their documents and questions are from their centres.
    docs, questions = (vectors(n, 20, seed, 0.7, dim=64)[n // 8 :].astype(float) + offset for n, seed in ((3000, 2), (400, 3)))
    centres = np.random.default_rng(1).normal(size=(20, 64)) + offset
    cells = Cells(centres, np.zeros(20, np.int64), np.zeros(20))
    (cell, _), (homes, _) = cells.nearest(docs), cells.nearest(questions)
    tile = _Tile(cells, np.arange(len(docs)), docs, cell, 3)
    compared, reaching = [], _Tile.reaching
    monkeypatch.setattr(_Tile, "reaching", lambda self, piece, *a: compared.append(
        len(found := reaching(self, piece, *a)) * (self.piece_ends[piece] - self.piece_starts[piece])) or found)
    q, d, score = tile.nearest(np.arange(len(questions)), questions, np.full(len(questions), np.inf), homes)
    assert {(a, b, c) for a, b, c in zip(q, d, score)} == {(q, d, score) for q, _, d, score in nearest(questions, docs, 3)}
    assert sum(compared) < 0.2 * len(docs) * len(questions)


def test_equal_documents_are_found_at_distance_zero():
    # Rounding must not put a centre farther from a question than the documents that both are equal to.
    for vector in np.random.default_rng(4).normal(size=(200, 64)):
        cells = Cells(vector[None], np.array([9]), np.zeros(1))
        tile = _Tile(cells, np.arange(9), np.repeat(vector[None], 9, 0), np.zeros(9, np.int64), 3)
        _, found, _ = tile.nearest(np.array([1]), vector[None], np.zeros(1), np.zeros(1, np.int64))
        assert found.tolist() == [0, 1, 2]


@pytest.mark.parametrize("tile_rows", [30, 5000])
def test_close_pairs_equal_comparing_everything(spark, tile_rows):
    docs = vectors(400, 30, 5, 0.02)
    wanted = {(a, b) for a in range(400) for b in range(a + 1, 400) if ((docs[a].astype(float) - docs[b]) ** 2).sum() <= 0.01}
    found = close_pairs(table(spark, docs, "id"), 0.01, tile_rows).collect()
    assert len(found) == len(wanted) and {(r.id_a, r.id_b) for r in found} == wanted


def test_empty_tables_and_other_lengths(spark):
    none, some = table(spark, [], "id"), table(spark, vectors(30, 3, 1), "id")
    questions = table(spark, vectors(4, 3, 1), "query_id")
    assert bounded_topk(questions, none, 3).count() == close_pairs(none, 1.0).count() == 0
    assert bounded_topk(table(spark, [], "query_id"), some, 3, tile_rows=3).count() == 0
    with pytest.raises(ValueError, match="lengths"):
        bounded_topk(table(spark, vectors(4, 3, 1, dim=5), "query_id"), some, 3, tile_rows=3).count()


def test_diverse_picks_survive_zero_vectors(spark):
    docs = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])], "id long, embedding array<float>")
    questions = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 0.1])], "query_id long, embedding array<float>")
    picks = mmr_retrieve(similarity_topk(questions, docs, 3), questions, docs, 3).orderBy("query_id", "pick_order").collect()
    assert [(r.query_id, r.id) for r in picks] == [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (2, 1)]
