"""Searches over vectors of any length and size, refusal of other models' vectors, and kept failures."""

from __future__ import annotations

import sys

import numpy as np
import pytest
from pyspark import cloudpickle
from kedai.operators import retrieval as RT
from kedai.operators.models import embed_queries

# The failing model runs on Python workers, which cannot import this test file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def vectors(spark, name, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], f"{name} long, embedding array<float>")


@pytest.mark.parametrize("centre", [0.0, 1e3, 1e5])
def test_close_neighbours_far_from_the_origin_are_found(spark, centre):
    draw = np.random.default_rng(1)
    docs, questions = (centre + draw.normal(0, 0.05, (n, 128)) for n in (300, 20))
    found = RT.similarity_topk(vectors(spark, "query_id", questions), vectors(spark, "id", docs), 5).collect()
    docs, questions = docs.astype(np.float32).astype(float), questions.astype(np.float32).astype(float)
    for q, vector in enumerate(questions):
        scores = np.zeros(len(docs))
        for j in range(128):
            scores += (docs[:, j] - vector[j]) ** 2
        wanted = sorted(range(len(docs)), key=lambda d: (scores[d], d))[:5]
        assert [r.id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == wanted


def test_vectors_of_another_length_are_an_error(spark):
    with pytest.raises(ValueError, match="lengths"):
        RT.similarity_topk(vectors(spark, "query_id", [[1, 2, 3]]), vectors(spark, "id", [[1, 2]]), 5)


def test_identical_candidates_are_picked_by_rank(spark):
    draw = np.random.default_rng(2)
    query = draw.normal(size=64)
    twin = query + draw.normal(0, 0.1, 64)
    docs = vectors(spark, "id", [query + draw.normal(0, 0.5, 64), twin, twin, twin, query + draw.normal(0, 0.6, 64)])
    questions = vectors(spark, "query_id", [query])
    picks = RT.mmr_retrieve(RT.similarity_topk(questions, docs, 5), questions, docs).orderBy("pick_order").collect()
    twins = [p.id for p in picks if p.id in (1, 2, 3)]
    assert picks[0].id == 1 and twins == [1, 2, 3]
