"""Answering a table of questions end to end.

Screening, one exact candidate search, both retrieval passes, routing,
context, generation and citations, expressed as one DataFrame plan per
stage.  Flagged, invalid and hitless questions never reach a model: they
are filtered out before the embedding and generation operators and come
back through a ``unionByName`` with their fixed replies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.config import DEFAULT, Settings
from kedai.functions.markdown import with_normalized_markdown
from kedai.functions.screening import relaxed_cut, threshold_for_words
from kedai.operators.answers import build_prompts, route_column
from kedai.operators.context import assemble_context, collect_sources
from kedai.operators.models import embed_queries, generate_answers, materialize
from kedai.operators.retrieval import relaxed_retrieve, similarity_topk, threshold_retrieve
from kedai.operators.screening import screen_columns

SOURCES_TYPE = "array<struct<name:string,location:string>>"


def screen(questions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    cols = screen_columns("question", settings)
    return questions.select("query_id", "question", "embedding", *[c.alias(n) for n, c in cols.items()]) \
        .withColumn("relaxed", relaxed_cut("threshold", settings))


def adaptive_hits(questions: DataFrame, doc_vectors: DataFrame, settings: Settings = DEFAULT,
                  relax: bool = True) -> DataFrame:
    """Hits at each question's adaptive cut, with the in-domain second pass when ``relax``.

    ``questions``: ``query_id, question, embedding``.  Rows without a vector are skipped;
    those without a text have no cut and so no hits.
    """
    from kedai.functions.screening import domain_flag
    from kedai.functions.text import word_count

    k = settings.top_k
    qv = questions.where(F.col("embedding").isNotNull())
    cand = similarity_topk(qv.select("query_id", "embedding"), doc_vectors, k, settings)
    cuts = qv.select("query_id", threshold_for_words(word_count("question"), settings).alias("threshold"),
                     domain_flag("question", settings).alias("in_domain")) \
        .withColumn("relaxed", relaxed_cut("threshold", settings))
    if relax:
        return relaxed_retrieve(cand, cuts, k)
    return threshold_retrieve(cand, "threshold", k, cuts=cuts.select("query_id", "threshold"))


def question_context(questions: DataFrame, doc_vectors: DataFrame, documents: DataFrame,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Per question with a vector: hits at the first adaptive cut and the resulting context."""
    qv = questions.where(F.col("embedding").isNotNull())
    hits = adaptive_hits(qv, doc_vectors, settings, relax=False)
    ctx = assemble_context(hits, documents, qv, settings)
    return ctx.select("query_id", F.col("n_hits").alias("n_sources"), "context")


def answer_questions(questions: DataFrame, doc_vectors: DataFrame, documents: DataFrame,
                     embedder, generator, settings: Settings = DEFAULT,
                     index_model: str | None = None, failures_path: str | None = None) -> DataFrame:
    """One response per question: ``query_id, status, answer, sources,
    follow_up_suggestions, fallback_type, error_kind``.

    Failed generations (``query_id, error_kind, attempts``) are added to the
    table at ``failures_path``, if given.
    """
    s = settings
    screened = materialize(screen(questions, s))
    ok = screened.where(F.col("status") == "ok")
    live = ok.where(~F.coalesce(F.col("injection"), F.lit(False)))

    missing = live.where(F.col("embedding").isNull()).select("query_id", "question")
    fresh = embed_queries(missing, embedder, s, index_model=index_model).withColumnRenamed("embedding", "_new")
    vectors = live.join(fresh, "query_id", "left").select(
        "query_id", "question", F.coalesce(F.col("embedding"), F.col("_new")).alias("embedding"))
    vectors = materialize(vectors)

    hits = materialize(adaptive_hits(vectors, doc_vectors, s, relax=True).select("query_id", "rank", "id", "score"))
    counts = hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_hits"))
    routed = ok.join(counts, "query_id", "left").withColumn(
        "route", route_column(F.col("injection"), F.col("n_hits"), F.col("in_domain")))

    to_generate = routed.where(F.col("route") == "generate").select("query_id", "question")
    contexts = assemble_context(hits.join(to_generate.select("query_id"), "query_id", "left_semi"),
                                documents, to_generate, s)
    prompts = build_prompts(contexts.select("query_id", "context"), to_generate, s)
    generated = generate_answers(prompts, generator, s)
    if failures_path is not None:
        generated.where(F.col("error_kind").isNotNull()).select("query_id", "error_kind", "attempts") \
            .write.mode("append").parquet(failures_path)
    sources = collect_sources(hits, documents)

    answered = with_normalized_markdown(generated, "answer", "answer", s).join(sources, "query_id", "left").select(
        "query_id", F.lit("ok").alias("status"), "answer",
        F.coalesce(F.col("sources"), F.array().cast(SOURCES_TYPE)).alias("sources"),
        F.array().cast("array<string>").alias("follow_up_suggestions"),
        F.lit(None).cast("string").alias("fallback_type"),
        "error_kind",
    )
    fallback = routed.where(F.col("route") != "generate")
    generic = F.col("route") == "too_generic"
    fallbacks = fallback.select(
        "query_id", F.lit("ok").alias("status"),
        F.when(generic, F.lit(s.need_detail_reply)).otherwise(F.lit(s.out_of_scope_reply)).alias("answer"),
        F.array().cast(SOURCES_TYPE).alias("sources"),
        F.when(generic, F.array(*[F.lit(x) for x in s.follow_up_suggestions]))
        .otherwise(F.array().cast("array<string>")).alias("follow_up_suggestions"),
        F.col("route").alias("fallback_type"),
    )
    invalid = screened.where(F.col("status") != "ok").select(
        "query_id", "status",
        F.lit(None).cast("string").alias("answer"),
        F.lit(None).cast(SOURCES_TYPE).alias("sources"),
        F.lit(None).cast("array<string>").alias("follow_up_suggestions"),
        F.lit(None).cast("string").alias("fallback_type"),
    )
    return answered.unionByName(fallbacks, allowMissingColumns=True).unionByName(invalid, allowMissingColumns=True)


def retry_failed(attempts: DataFrame, questions: DataFrame, doc_vectors: DataFrame, documents: DataFrame,
                 embedder, generator, settings: Settings = DEFAULT, failures_path: str | None = None) -> DataFrame:
    """Answer again each question whose latest attempt failed.

    Returns ``query_id, attempt, last_error, failures, status, answer,
    error_kind``.  New failures (``query_id, attempt, error_kind``) are added to
    the table at ``failures_path``, if given.
    """
    latest = F.max(F.struct("attempt", "generated_at", "answer_id", "error_kind"))
    failed = attempts.groupBy("query_id").agg(latest.alias("latest"), F.count("error_kind").alias("failures")).where(
        "latest.error_kind is not null").select(
        "query_id", (F.col("latest.attempt") + 1).cast("int").alias("attempt"),
        F.col("latest.error_kind").alias("last_error"), "failures")
    again = questions.join(failed, "query_id", "left_semi")
    replies = answer_questions(again, doc_vectors, documents, embedder, generator, settings)
    result = failed.join(replies.select("query_id", "status", "answer", "error_kind"), "query_id")
    if failures_path is not None:
        result.where("error_kind is not null").select("query_id", "attempt", "error_kind").write.mode("append").parquet(failures_path)
    return result
