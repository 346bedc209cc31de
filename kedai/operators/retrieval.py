"""Retrieval operators over ranked candidates: top-k, cuts, diagnostics, relaxation, MMR.

All of them start from one exact candidate search (``bounded.bounded_topk``) at
the fetch depth they need (k, 2k or 3k) and then work on at most that many
rows per question, partitioned by ``query_id``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.config import DEFAULT, Settings
from kedai.operators.bounded import bounded_topk, bounded_topk_within
from kedai.operators.reports import named_areas
from kedai.session import checkpoint_root, ship_package


def similarity_topk(questions: DataFrame, docs: DataFrame, k: int = 5,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Exact k nearest documents per question: ``query_id, rank, id, score``."""
    return bounded_topk(questions.select("query_id", "embedding"), docs.select("id", "embedding"), k)


def named_area_topk(questions: DataFrame, docs: DataFrame, k: int = 5, settings: Settings = DEFAULT) -> DataFrame:
    """The k nearest documents in the areas that a question names; of all documents if it names none.

    ``questions``: ``query_id, question, embedding``; ``docs``: ``id, location,
    embedding``.  Documents are grouped by the areas that they lie in, so a
    question only meets the groups that share one of its own.
    """
    checkpoint_root(docs.sparkSession)
    # The search reads both tables several times for each large group.
    placed = docs.select(
        "id", "embedding", F.array_join(F.array_sort(named_areas(F.col("location"), settings)), ",").alias("areas")).checkpoint()
    # One row for each combination of service areas that occurs.
    groups = [row[0] for row in placed.where("areas != ''").select("areas").distinct().collect()]
    named = questions.select("query_id", "embedding", named_areas(F.col("question"), settings).alias("named")).checkpoint()
    within = F.filter(F.lit(groups) if groups else F.array().cast("array<string>"),
                      lambda group: F.arrays_overlap(F.split(group, ","), F.col("named")))
    local = named.where(F.size("named") > 0).select("query_id", "embedding", F.explode(within).alias("areas"))
    anywhere = named.where(F.coalesce(F.size("named"), F.lit(0)) < 1).select("query_id", "embedding")
    return bounded_topk_within(local, placed.where("areas != ''"), k, "areas").unionByName(
        bounded_topk(anywhere, placed.select("id", "embedding"), k))


def _threshold_col(threshold) -> Column:
    if isinstance(threshold, Column):
        return threshold
    if isinstance(threshold, str):
        return F.col(threshold)
    return F.lit(float(threshold))


def with_cuts(candidates: DataFrame, cuts: DataFrame | None) -> DataFrame:
    return candidates if cuts is None else candidates.join(cuts, "query_id")


def threshold_retrieve(candidates: DataFrame, threshold=None, k: int = 5,
                       cuts: DataFrame | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Candidates strictly closer than the cut and within rank k; ranks are kept.

    ``threshold`` is a number or the name of a per-question column found in
    ``cuts`` (``query_id`` plus that column).
    """
    t = _threshold_col(settings.base_threshold if threshold is None else threshold)
    return (
        with_cuts(candidates, cuts)
        .where((F.col("score") < t) & (F.col("rank") <= F.lit(int(k))))
        .select("query_id", "rank", "id", "score")
    )


def retrieval_diagnostics(candidates: DataFrame, threshold=None, k: int = 5,
                          cuts: DataFrame | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Every candidate with ``accepted`` and ``reject_reason`` (over_threshold, over_k)."""
    t = _threshold_col(settings.base_threshold if threshold is None else threshold)
    under = F.col("score") < t
    within = F.col("rank") <= F.lit(int(k))
    return with_cuts(candidates, cuts).select(
        "query_id", "rank", "id", "score",
        (under & within).alias("accepted"),
        F.when(under & within, F.lit(None).cast("string"))
        .when(~under, F.lit("over_threshold"))
        .otherwise(F.lit("over_k")).alias("reject_reason"),
    )


def relaxed_retrieve(candidates: DataFrame, cuts: DataFrame, k: int = 5) -> DataFrame:
    """Hits at each question's first cut, or at its relaxed cut when the first pass is
    empty and the question is in domain.  ``cuts``: ``query_id, threshold, relaxed, in_domain``.

    Rank 1 is the nearest candidate, so the first pass is empty exactly when
    the best score is not under the first cut; one search serves both passes.
    """
    w = Window.partitionBy("query_id")
    best = F.min("score").over(w)
    first_empty = best >= F.col("threshold")
    cut = F.when(first_empty & F.coalesce(F.col("in_domain"), F.lit(False)), F.col("relaxed")).otherwise(F.col("threshold"))
    return (
        candidates.join(cuts.select("query_id", "threshold", "relaxed", "in_domain"), "query_id")
        .withColumn("cut_used", cut)
        .where((F.col("score") < F.col("cut_used")) & (F.col("rank") <= F.lit(int(k))))
        .select("query_id", "rank", "id", "score", "cut_used")
    )


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine similarity of all rows of ``a`` with all rows of ``b``, for each question; 0 where a vector is all zero.

    Products are summed in element order, so that equal vectors give equal values.
    """
    dots = np.zeros((len(a), a.shape[1], b.shape[1]))
    squares = np.zeros(a.shape[:2]), np.zeros(b.shape[:2])
    for j in range(a.shape[2]):
        dots += a[:, :, None, j] * b[:, None, :, j]
        squares[0][:] += a[:, :, j] * a[:, :, j]
        squares[1][:] += b[:, :, j] * b[:, :, j]
    lengths = np.sqrt(squares[0])[:, :, None] * np.sqrt(squares[1])[:, None, :]
    return np.divide(dots, lengths, out=np.zeros_like(dots), where=lengths > 0)


def mmr_picks(questions: np.ndarray, candidates: np.ndarray, counts: np.ndarray, k: int, lam: float) -> np.ndarray:
    """Positions of up to ``k`` picks for each question, -1 where its candidates run out.

    ``candidates`` holds a matrix for each question, nearest first, of which the first ``counts`` rows count.
    """
    relevance = _cosines(candidates, questions[:, None])[:, :, 0]
    similar = _cosines(candidates, candidates)
    every = np.arange(len(questions))
    open_ = np.arange(candidates.shape[1]) < counts[:, None]
    picks = np.full((len(questions), k), -1)
    gain, redundancy = relevance, np.full(relevance.shape, -np.inf)
    for turn in range(min(k, candidates.shape[1])):
        best = np.where(open_, gain, -np.inf).argmax(axis=1)
        picks[:, turn] = np.where(open_.any(axis=1), best, -1)
        open_[every, best] = False
        redundancy = np.maximum(redundancy, similar[every, best])
        gain = lam * relevance - (1.0 - lam) * redundancy
    return picks


def mmr_retrieve(candidates: DataFrame, questions: DataFrame, docs: DataFrame, k: int = 5,
                 lam: float | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Greedy maximal marginal relevance over each question's candidates.

    ``candidates`` are the 2k nearest; each question's list is bounded by the
    fetch depth, so it is gathered into one row and picked in NumPy.
    Output: ``query_id, rank, id, score, pick_order``.
    """
    ship_package(candidates.sparkSession)
    lam = settings.mmr_lambda if lam is None else lam
    lists = (
        candidates.join(docs.select("id", F.col("embedding").alias("d_emb")), "id")
        .groupBy("query_id")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score", "d_emb"))).alias("c"))
        .join(questions.select("query_id", F.col("embedding").alias("q_emb")), "query_id")
    )

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def pick(q_emb: pd.Series, embs: pd.Series) -> pd.Series:
        counts = embs.map(len).to_numpy(dtype=np.int64)
        if not len(counts):
            return pd.Series([], dtype=object)
        questions = np.stack(q_emb.to_numpy()).astype(np.float64)
        candidates = np.zeros((len(counts), counts.max(), questions.shape[1]))
        candidates[np.arange(counts.max()) < counts[:, None]] = np.stack([vector for own in embs for vector in own])
        return pd.Series([row[row >= 0] for row in mmr_picks(questions, candidates, counts, k, lam).astype(np.int32)])

    picked = lists.withColumn("_p", pick(F.col("q_emb"), F.transform("c", lambda x: x["d_emb"])))
    return picked.select(
        "query_id",
        F.posexplode("_p").alias("_i", "_pos"),
        "c",
    ).select(
        "query_id",
        F.element_at("c", F.col("_pos") + 1)["rank"].alias("rank"),
        F.element_at("c", F.col("_pos") + 1)["id"].alias("id"),
        F.element_at("c", F.col("_pos") + 1)["score"].alias("score"),
        (F.col("_i") + 1).cast("int").alias("pick_order"),
    )
