"""Nearest-neighbour search, cuts, relaxation, diversity and routing on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kedai.config import DEFAULT
from kedai.operators import retrieval as RT
from kedai.operators.search import tile_topk

S2 = DEFAULT.with_(vector_dim=2)
DOCS = [(1, [0.96, 0.28]), (2, [0.8, 0.6]), (3, [0.6, -0.8]), (4, [0.0, 1.0]), (5, [-1.0, 0.0])]


def docs_df(spark, ids=(1, 2, 3, 4, 5)):
    return spark.createDataFrame([d for d in DOCS if d[0] in ids], "id bigint, embedding array<float>")


def query_df(spark):
    return spark.createDataFrame([(100, [1.0, 0.0])], "query_id bigint, embedding array<float>")


def ids(df, order="rank"):
    return [r["id"] for r in df.orderBy(order).collect()]


def test_threshold_cut_is_strict(spark):
    cand = RT.similarity_topk(query_df(spark), docs_df(spark), 15, S2)
    assert ids(RT.threshold_retrieve(cand, 0.3, 5)) == [1]
    assert ids(RT.threshold_retrieve(cand, 2.0, 5)) == [1, 2, 3]


def test_diagnostics_split(spark):
    cand = RT.similarity_topk(query_df(spark), docs_df(spark), 3, S2)
    rows = {r["id"]: (r["accepted"], r["reject_reason"]) for r in RT.retrieval_diagnostics(cand, 0.5, 1).collect()}
    assert rows == {1: (True, None), 2: (False, "over_k"), 3: (False, "over_threshold")}


@pytest.mark.parametrize("k, picks", [(2, [1, 3]), (3, [1, 3, 2])])
def test_mmr_prefers_diverse(spark, k, picks):
    q, d = query_df(spark), docs_df(spark)
    cand = RT.similarity_topk(q, d, 2 * k, S2)
    out = RT.mmr_retrieve(cand, q, d, k, settings=S2)
    assert ids(out, "pick_order") == picks


def _cuts(spark, threshold, in_domain):
    return spark.createDataFrame([(100, threshold, min(0.85, threshold + 0.2), in_domain)],
                                 "query_id bigint, threshold double, relaxed double, in_domain boolean")


@pytest.mark.parametrize("doc_ids, in_domain, hits, cut", [
    ((1, 2, 3, 4, 5), True, [1], 0.3),
    ((2, 3, 4, 5), True, [2], 0.5),
    ((2, 3, 4, 5), False, [], None),
])
def test_relaxed_second_pass(spark, doc_ids, in_domain, hits, cut):
    cand = RT.similarity_topk(query_df(spark), docs_df(spark, doc_ids), 15, S2)
    out = RT.relaxed_retrieve(cand, _cuts(spark, 0.3, in_domain), 5)
    assert ids(out) == hits
    if cut is not None:
        assert {r["cut_used"] for r in out.collect()} == {cut}


def _random_vectors(rng, n, dim, dups=0):
    v = rng.normal(size=(n, dim))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    v = v.astype(np.float32)
    for i in range(dups):
        v[n - 1 - i] = v[i]
    return v


def _brute(q, d, k):
    out = {}
    for i, qv in enumerate(q):
        diff = qv.astype(np.float64) - d.astype(np.float64)
        acc = np.zeros(len(d))
        for j in range(d.shape[1]):
            acc += diff[:, j] * diff[:, j]
        order = sorted(range(len(d)), key=lambda x: (acc[x], x))[:k]
        out[i] = [(x, acc[x]) for x in order]
    return out


def test_tiled_search_is_exact(spark):
    rng = np.random.default_rng(1)
    d = _random_vectors(rng, 300, 16, dups=20)
    q = _random_vectors(rng, 40, 16)
    qdf = spark.createDataFrame([(i, q[i].tolist()) for i in range(len(q))], "query_id bigint, embedding array<float>")
    ddf = spark.createDataFrame([(i, d[i].tolist()) for i in range(len(d))], "id bigint, embedding array<float>")
    got = tile_topk(qdf, ddf, 7, tile_rows=32, block_rows=8).collect()
    want = _brute(q, d, 7)
    by_q = {}
    for r in got:
        by_q.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    for i, hits in want.items():
        mine = sorted(by_q[i])
        assert [x[1] for x in mine] == [h[0] for h in hits]
        assert [x[2] for x in mine] == [h[1] for h in hits]


def test_search_by_named_area_reads_its_tables_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    places = ["Sleman", "Bantul", None, "Kota Lor", "Sleman", "sleman dan Bantul"]
    docs = spark.createDataFrame([(i, places[i % 6], [float(i), 0.0]) for i in range(60)], "id long, location string, embedding array<float>")
    asked = [(1, "kopi di Sleman"), (2, "kopi"), (3, None), (4, "bantul atau sleman"), (5, "kopi di Kulon Progo")]
    questions = spark.createDataFrame([(q, text, [20.2, 0.0]) for q, text in asked], "query_id long, question string, embedding array<float>")
    located, named = docs.withColumn("location", counted("location")), questions.withColumn("question", counted("question"))
    found = {}
    for row in RT.named_area_topk(named, located, 3).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.id)
    assert found == {1: [22, 18, 23], 2: [20, 21, 19], 3: [20, 21, 19], 4: [19, 22, 18]}
    assert read.value == 65
