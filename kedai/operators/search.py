"""Nearest-neighbour search between question vectors and document vectors.

The scoring layout is a grid of bounded tiles:

* documents are hashed into *tiles* of about ``tile_rows`` vectors and each
  tile is packed into one row;
* questions are hashed into *blocks* of about ``block_rows`` vectors and each
  block is packed into one row, then paired with every tile of its group by an
  equi-join on the tile number (the pairing table is tiny: one row per block
  and tile);
* each (block, tile) pair is scored in NumPy inside ``mapInArrow`` and emits
  only its local top ``k`` per question, so no per-pair rows ever exist;
* a window keyed by ``query_id`` keeps the global top ``k``; Spark's
  ``WindowGroupLimit`` trims each side of that shuffle.

An optional group column restricts the pairing to matching groups, which is
how the cell-probing (inverted file) search reuses the same kernel.

Scores are squared Euclidean distances in double precision, summed in element
order exactly like ``aggregate(zip_with(...))`` in SQL.  A fast matrix product
ranks the pairs first; every pair that its rounding error could bring among a
tile's k best is then re-scored exactly, so the final order (score, then id) is
exact.  The error bound grows with the vectors' length and norms.

All vectors of one search must have one length; others are an error.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.session import ship_package

TILE_ROWS = 4096
BLOCK_ROWS = 1024

HIT_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def exact_sq_dist(q: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Row-wise squared distance between matching rows, summed in element order."""
    diff = q - d
    acc = np.zeros(diff.shape[0], dtype=np.float64)
    for j in range(diff.shape[1]):
        acc += diff[:, j] * diff[:, j]
    return acc


def matrix_scores(qv: np.ndarray, dv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances by matrix product, and how far each question's may be off."""
    q_norms, d_norms = (qv * qv).sum(1), (dv * dv).sum(1)
    approx = q_norms[:, None] + d_norms[None, :] - 2.0 * (qv @ dv.T)
    error = 16 * (qv.shape[1] + 4) * np.finfo(np.float64).eps * (q_norms + d_norms.max())
    return approx, error


def unpack(list_col: pa.ListArray, i: int, key: str, dim: int):
    start = list_col.offsets[i].as_py()
    stop = list_col.offsets[i + 1].as_py()
    items = list_col.values.slice(start, stop - start)
    ids = items.field(key).to_numpy(zero_copy_only=False)
    vec_lists = items.field("v")
    flat = vec_lists.flatten().to_numpy(zero_copy_only=False)
    vecs = flat.astype(np.float64).reshape(len(ids), dim) if len(ids) else np.zeros((0, dim))
    return ids, vecs


def local_topk(qids, qv, dids, dv, k: int):
    """Exact top-k of each question within one tile: (query_id, id, score) arrays."""
    if len(qids) == 0 or len(dids) == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, np.zeros(0)
    approx, error = matrix_scores(qv, dv)
    kk = min(k, len(dids))
    if kk < len(dids):
        kth = np.partition(approx, kk - 1, axis=1)[:, kk - 1]
    else:
        kth = approx.max(axis=1)
    qi, di = np.nonzero(approx <= (kth + 2 * error)[:, None])
    exact = exact_sq_dist(qv[qi], dv[di])
    cand_q = qids[qi]
    cand_d = dids[di]
    order = np.lexsort((cand_d, exact, cand_q))
    cand_q, cand_d, exact = cand_q[order], cand_d[order], exact[order]
    # Position of each candidate within its question's run, to keep the first k.
    starts = np.r_[0, np.nonzero(np.diff(cand_q))[0] + 1]
    run_start = np.repeat(starts, np.diff(np.r_[starts, len(cand_q)]))
    keep = (np.arange(len(cand_q)) - run_start) < kk
    return cand_q[keep], cand_d[keep], exact[keep]


def _scorer(k: int, dim: int):
    def score(batches):
        for rb in batches:
            qcol = rb.column("qs")
            dcol = rb.column("ds")
            out_q, out_d, out_s = [], [], []
            for i in range(rb.num_rows):
                qids, qv = unpack(qcol, i, "query_id", dim)
                dids, dv = unpack(dcol, i, "id", dim)
                a, b, c = local_topk(qids, qv, dids, dv, k)
                out_q.append(a)
                out_d.append(b)
                out_s.append(c)
            if out_q:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(out_q), pa.int64()),
                     pa.array(np.concatenate(out_d), pa.int64()),
                     pa.array(np.concatenate(out_s), pa.float64())],
                    names=["query_id", "id", "score"])
    return score


def group_sizes(df: DataFrame, group_col: str) -> tuple[dict, set[int]]:
    """Rows of each group, and the lengths that the vectors have."""
    # One row per group: bounded by the number of groups, not by the data.
    rows = df.groupBy(group_col).agg(
        F.count(F.lit(1)), F.min(F.size("embedding")), F.max(F.size("embedding"))).collect()
    return {r[0]: r[1] for r in rows}, {n for r in rows for n in r[2:]}


def common_length(doc_lengths: set[int], question_lengths: set[int]) -> int:
    """The length that all vectors share; different lengths cannot be compared and are an error."""
    if len(doc_lengths) > 1 or question_lengths - doc_lengths:
        raise ValueError(f"document vectors have lengths {sorted(doc_lengths)}, question vectors {sorted(question_lengths)}")
    return next(iter(doc_lengths))


def _size_map(sizes: dict, per: int):
    pairs = []
    for g, n in sizes.items():
        pairs += [F.lit(g), F.lit(max(1, math.ceil(n / per)))]
    return F.create_map(*pairs) if pairs else F.create_map(F.lit(0), F.lit(1))


def tile_topk(questions: DataFrame, docs: DataFrame, k: int,
              group_col: str | None = None, tile_rows: int = TILE_ROWS,
              block_rows: int = BLOCK_ROWS, known: tuple[dict, set[int]] | None = None) -> DataFrame:
    """Exact top-k documents per question (within matching groups, if given).

    ``questions``: ``query_id, embedding[, group]``; ``docs``: ``id, embedding[, group]``.
    Returns ``query_id, rank, id, score`` with ``rank`` from 1 by (score, id).
    A question that appears in several groups is ranked over all of them.
    ``known``: the result of ``group_sizes`` for the documents, if already counted.
    """
    ship_package(questions.sparkSession)
    g = group_col
    docs = docs.where(F.col("embedding").isNotNull())
    questions = questions.where(F.col("embedding").isNotNull())
    if g is None:
        docs = docs.withColumn("_g", F.lit(0))
        questions = questions.withColumn("_g", F.lit(0))
    else:
        docs = docs.withColumnRenamed(g, "_g")
        questions = questions.withColumnRenamed(g, "_g")

    d_sizes, d_lengths = known or group_sizes(docs, "_g")
    if not d_sizes:
        return questions.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    q_sizes, q_lengths = group_sizes(questions, "_g")
    dim = common_length(d_lengths, q_lengths)
    n_tiles = _size_map(d_sizes, tile_rows)
    n_blocks = _size_map(q_sizes, block_rows)

    tiles = (
        docs.withColumn("_t", F.pmod(F.xxhash64("id"), F.element_at(n_tiles, F.col("_g"))))
        .groupBy("_g", "_t")
        .agg(F.collect_list(F.struct(F.col("id"), F.col("embedding").alias("v"))).alias("ds"))
    )
    blocks = (
        questions.where(F.col("_g").isin(list(d_sizes)))
        .withColumn("_b", F.pmod(F.xxhash64("query_id", "_g"), F.element_at(n_blocks, F.col("_g"))))
        .groupBy("_g", "_b")
        .agg(F.collect_list(F.struct(F.col("query_id"), F.col("embedding").alias("v"))).alias("qs"))
        .withColumn("_t", F.explode(F.sequence(F.lit(0).cast("long"),
                                                (F.element_at(n_tiles, F.col("_g")) - 1).cast("long"))))
    )
    pairs = blocks.join(tiles, ["_g", "_t"]).select("qs", "ds")
    hits = pairs.mapInArrow(_scorer(k, dim), HIT_SCHEMA)
    return rank_hits(hits, k)


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Global top-k per question from partial top-k lists; ties go to the lower id."""
    w = Window.partitionBy("query_id").orderBy(F.col("score"), F.col("id"))
    return (
        hits.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(int(k)))
        .select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")
    )


def usable_vector(embedding, dim: int) -> Column:
    """Whether an array has ``dim`` elements, all of them finite; false for null."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(embedding) == dim) & finite, F.lit(False))


def label_query_vectors(vectors: DataFrame, docs: DataFrame, dim: int) -> DataFrame:
    """Stored query vectors with the ``problem`` that keeps each from a search of ``docs``, null if there is none.

    A vector can only be compared with documents of its own model (``docs.model``).
    """
    models = docs.select("model").where("model is not null").distinct().withColumn("known", F.lit(True))
    problem = (
        F.when(F.col("embedding").isNull(), "null_embedding")
        .when(F.size("embedding") != dim, "bad_dimension")
        .when(~usable_vector(F.col("embedding"), dim), "not_finite")
        .when(F.col("known").isNull(), "other_model")
    )
    return vectors.join(models, "model", "left").withColumn("problem", problem).drop("known")


def search_newest_vectors(labelled: DataFrame, docs: DataFrame, k: int = 5) -> DataFrame:
    """Per question, the nearest documents of its newest usable vector's model.

    ``labelled``: rows of ``label_query_vectors``; ``docs``: ``id, embedding, model``.
    Returns ``query_id, vector_id, refused, ids``: the vector used (null if none
    is usable), how many are unusable, and the documents, nearest first.
    """
    from kedai.operators.bounded import bounded_topk_within

    usable = F.col("problem").isNull()
    newest = F.max(F.when(usable, F.struct("embedded_at", "vector_id")))["vector_id"].alias("vector_id")
    questions = labelled.groupBy("query_id").agg(newest, F.count_if(~usable).alias("refused"))
    chosen = labelled.join(questions.select("vector_id"), "vector_id", "left_semi").select("query_id", "embedding", "model")
    hits = bounded_topk_within(chosen, docs.where("model is not null"), k, "model")
    found = hits.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id")))["id"].alias("ids"))
    return questions.join(found, "query_id", "left").select(
        "query_id", "vector_id", "refused", F.coalesce("ids", F.array().cast("array<bigint>")).alias("ids"))
