"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the service's tables as ``<name>.parquet``.  Jobs that
persist something (indexes, quarantine tables, carried state) write under a
fresh location in the shared checkpoint folder of the session.  The stand-in
embedding and chat models are used unless a job is given other factories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.config import DEFAULT, Settings
from kedai.functions.screening import tier_label
from kedai.functions.text import is_blank
from kedai.models.embedders import HashingEmbedder
from kedai.models.generators import ExtractiveGenerator
from kedai.models.http_embedder import HttpEmbedder, text_measures
from kedai.operators import answers as A
from kedai.operators import corpus as C
from kedai.operators import reports as R
from kedai.operators import retrieval as RT
from kedai.operators import screening as S
from kedai.operators import usage as U
from kedai.operators.active_clients import DailyClients
from kedai.operators.bounded import close_pairs
from kedai.operators.context import assemble_context as _assemble, collect_sources as _collect
from kedai.operators.ivf import CellIndex, approx_topk as _approx, fit_ivf_cells as _fit_cells
from kedai.operators.keywords import KeywordIndex, fuse_ranks, words_of
from kedai.operators.models import (
    complete_prompts as _complete, embed_passages as _embed_passages,
    embed_queries as _embed_queries, generate_answers as _generate, materialize, model_info,
)
from kedai.operators.passages import nearest_by_passage
from kedai.operators.search import label_query_vectors, search_newest_vectors, usable_vector
from kedai.plans import answering as P
from kedai.plans import ingest as I
from kedai.plans.common import VenueData
from kedai.plans.responses import ResponseTable
from kedai.session import work_path
from kedai.sources import tables
from kedai.sources.index_store import PASSAGE_SCHEMA, IndexStore


def default_embedder(settings: Settings = DEFAULT):
    return HashingEmbedder(dim=settings.vector_dim)


def default_generator():
    return ExtractiveGenerator()


# ---------------------------------------------------------------- corpus

def select_corpus_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return C.select_corpus_columns(v.rows, v.settings)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return C.assign_ids(v.rows.select("row_id", "src_file", "src_line")).select("row_id", "id")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return C.clean_text(v.rows, v.settings)


def build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return VenueData(spark, data_dir).documents


def corpus_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return R.corpus_quality_report(v.rows, v.settings)


def corpus_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return R.corpus_duplicates(C.clean_text(v.rows, v.settings), v.settings)


def corpus_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return R.corpus_rollup(C.clean_text(v.rows, v.settings))


# ---------------------------------------------------------------- index

def ingest_corpus(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """Build and publish the index from all venue records; returns the published rows."""
    v = VenueData(spark, data_dir)
    store = IndexStore(spark, work_path(spark, "index"))
    return I.rebuild_index(store, v.rows, embedder or default_embedder(v.settings), v.settings)


def rebuild_index(spark: SparkSession, data_dir: str, index_path: str | None = None, embedder=None) -> DataFrame:
    v = VenueData(spark, data_dir)
    store = IndexStore(spark, index_path or work_path(spark, "index"))
    return I.rebuild_index(store, v.rows, embedder or default_embedder(v.settings), v.settings)


def open_index(spark: SparkSession, data_dir: str, index_path: str | None = None, embedder=None) -> DataFrame:
    v = VenueData(spark, data_dir)
    store = IndexStore(spark, index_path or work_path(spark, "index"))
    return I.open_index(store, lambda: v.rows, embedder or default_embedder(v.settings), v.settings)


def append_index(spark: SparkSession, data_dir: str, embedder=None, first_suffix: str = "_b0.csv") -> DataFrame:
    """Index the first delivery, then append every later one after the highest id."""
    v = VenueData(spark, data_dir)
    emb = embedder or default_embedder(v.settings)
    store = IndexStore(spark, work_path(spark, "index"))
    first = F.col("src_file").endswith(first_suffix)
    I.rebuild_index(store, v.rows.where(first), emb, v.settings)
    return I.append_index(store, v.rows.where(~first), emb, v.settings)


def index_count(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    v = VenueData(spark, data_dir)
    store = IndexStore(spark, work_path(spark, "index"))
    I.rebuild_index(store, v.rows, embedder or default_embedder(v.settings), v.settings)
    return I.index_count_of(store)


def index_from_cached_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    rows = I.index_from_cached_vectors(v.rows, v.vectors, v.settings)
    models = [row[0] for row in v.vectors.where(F.col("embedding").isNotNull()).select("model").distinct().limit(2).collect()]
    store = IndexStore(spark, work_path(spark, "index"))
    # No embedder has the name of a mixed index, so none can be taken for its only model.
    name = "unknown" if not models else models[0] if len(models) == 1 else "mixed"
    return store.publish(rows, name, v.settings.vector_dim)


def validate_vectors(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Label each stored vector's problem; quarantine the unusable ones and list unembedded records."""
    v = VenueData(spark, data_dir)
    dim = v.settings.vector_dim
    live = v.rows.select("row_id").withColumn("_live", F.lit(True))
    e = F.col("embedding")
    bad_value = F.exists(e, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    labelled = v.vectors.join(live, "row_id", "left").select(
        "row_id", "model", "embedding",
        F.when(e.isNull(), F.lit("null_embedding"))
        .when(F.col("_live").isNull(), F.lit("orphan"))
        .when(F.size(e) != F.lit(dim), F.lit("bad_dimension"))
        .when(bad_value, F.lit("not_finite"))
        .otherwise(F.lit(None).cast("string")).alias("problem"),
    )
    labelled = materialize(labelled)
    base = quarantine_path or work_path(spark, "vectors")
    labelled.where(F.col("problem").isNotNull()).write.mode("errorifexists").parquet(f"{base}/quarantine")
    v.rows.select("row_id", "src_file", "src_line").join(v.vectors.select("row_id"), "row_id", "left_anti") \
        .write.mode("errorifexists").parquet(f"{base}/unembedded")
    return labelled.select("row_id", "problem")


def embed_passages(spark: SparkSession, data_dir: str, embedder=None) -> DataFrame:
    """Embed every document and store the vectors with the model's name and dimension."""
    v = VenueData(spark, data_dir)
    emb = embedder or default_embedder(v.settings)
    out = _embed_passages(v.documents, emb, v.settings)
    name, dim = model_info(emb)
    path = work_path(spark, "passages")
    out.withColumn("model", F.lit(name)).withColumn("dim", F.lit(dim)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("id", "embedding")


def _index_model(spark: SparkSession, index_path: str | None) -> str | None:
    """The model that embedded the index, if there is an index to search."""
    return IndexStore(spark, index_path).info()["model"] if index_path else None


def embed_over_http(spark: SparkSession, data_dir: str, embedder: HttpEmbedder | None = None) -> DataFrame:
    """Embed every document through a hosted service's JSON requests; a stand-in takes its place unless one is given."""
    v = VenueData(spark, data_dir)
    client = embedder or HttpEmbedder("", "text-measures", "no key needed", dim=3, send=text_measures)
    return _embed_passages(v.documents, client, v.settings)


def embed_queries(spark: SparkSession, data_dir: str, embedder=None, index_path: str | None = None) -> DataFrame:
    """Embed all questions; with ``index_path``, only by the model that embedded that index."""
    v = VenueData(spark, data_dir)
    emb = embedder or default_embedder(v.settings)
    return materialize(_embed_queries(v.questions, emb, v.settings, index_model=_index_model(spark, index_path)))


def question_embedding_backfill(spark: SparkSession, data_dir: str, embedder=None,
                                index_path: str | None = None) -> DataFrame:
    """Keep stored query vectors, compute the missing ones, and merge both by query_id.

    With ``index_path``, only the model that embedded that index may compute them.
    """
    v = VenueData(spark, data_dir)
    emb = embedder or default_embedder(v.settings)
    todo = v.questions.where(~is_blank("question"))
    fresh = _embed_queries(todo.where(F.col("embedding").isNull()), emb, v.settings,
                           index_model=_index_model(spark, index_path))
    merged = todo.select("query_id", "embedding").join(fresh.withColumnRenamed("embedding", "_new"), "query_id", "left")
    return materialize(merged.select(
        "query_id", F.coalesce(F.col("embedding"), F.col("_new")).alias("embedding"),
        F.col("embedding").isNull().alias("filled")))


def refresh_index(spark: SparkSession, data_dir: str, embedder=None, index_path: str | None = None) -> DataFrame:
    """Bring the index up to date, sending only records without a current vector to the model."""
    v = VenueData(spark, data_dir)
    store = IndexStore(spark, index_path or work_path(spark, "index"))
    done = I.refresh_index(store, v.rows, v.vectors, embedder or default_embedder(v.settings),
                           work_path(spark, "refreshed"), v.settings)
    return done.select("id", "content", "metadata", "embedding", "reused")


def supersede_venues(spark: SparkSession, data_dir: str, embedder=None, index_path: str | None = None) -> DataFrame:
    """Apply the deliveries day by day, so that the index keeps one current document per venue account.

    ``replaced`` is the number of earlier documents of the account that were deleted.
    """
    v = VenueData(spark, data_dir)
    store = IndexStore(spark, index_path or work_path(spark, "current_venues"))
    day = F.to_date("delivered_at")
    for (date,) in v.rows.select(day).distinct().orderBy(day).collect():
        I.apply_delivery(store, v.rows.where(day == F.lit(date)), embedder or default_embedder(v.settings), v.settings)
    account = I.account_of(F.col("source"), v.settings).alias("account")
    records = C.clean_text(v.rows, v.settings).select(account).where("account is not null").groupBy("account").count()
    current = store.merge().withColumn("account", I.account_of(F.col("metadata.source"), v.settings))
    return current.join(records, "account", "left").select(
        "id", "content", "metadata", "embedding", F.coalesce(F.col("count") - 1, F.lit(0)).alias("replaced"))


def ingest_passages(spark: SparkSession, data_dir: str, embedder=None, index_path: str | None = None) -> DataFrame:
    """Split every venue document into overlapping passages and index each with its own vector."""
    v = VenueData(spark, data_dir)
    store = IndexStore(spark, index_path or work_path(spark, "passage_index"), PASSAGE_SCHEMA)
    return I.ingest_passages(store, v.documents, embedder or default_embedder(v.settings), v.settings)


# ---------------------------------------------------------------- questions

def validate_questions(spark: SparkSession, data_dir: str, max_length: int | None = None,
                       measure: str | None = None) -> DataFrame:
    v = VenueData(spark, data_dir)
    return S.validate_questions(v.questions, v.settings, max_length, measure)


def flag_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.flag_injection(VenueData(spark, data_dir).questions)


def flag_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.flag_domain(VenueData(spark, data_dir).questions)


def adaptive_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.adaptive_threshold(VenueData(spark, data_dir).questions)


def screen_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.screen_questions(VenueData(spark, data_dir).questions)


def keyword_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.keyword_hit_counts(VenueData(spark, data_dir).questions)


def injection_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return R.injection_daily_counts(v.questions, v.requests, v.settings)


def repeated_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.repeated_questions(VenueData(spark, data_dir).questions)


# ---------------------------------------------------------------- retrieval

def similarity_topk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    v = VenueData(spark, data_dir)
    return v.candidates(k)


def approx_topk(spark: SparkSession, data_dir: str, k: int = 5, n_cells: int = 64, n_probe: int = 8) -> DataFrame:
    v = VenueData(spark, data_dir)
    return _approx(v.query_vectors, v.doc_vectors, k, n_cells, n_probe, v.settings.vector_dim)


def ivf_index_reuse(spark: SparkSession, data_dir: str, k: int = 5, index_path: str | None = None) -> DataFrame:
    """Search through a stored cell index; it is fitted first only if there is none at ``index_path``."""
    v = VenueData(spark, data_dir)
    index = CellIndex(spark, index_path or work_path(spark, "cell_index"))
    if not index.exists():
        index.fit(v.doc_vectors, dim=v.settings.vector_dim)
    return index.search(v.query_vectors, v.doc_vectors, k)


def search_stored_vectors(spark: SparkSession, data_dir: str, k: int = 5, quarantine_path: str | None = None) -> DataFrame:
    """Search with each question's newest stored vector; unusable vectors go to a quarantine table."""
    v = VenueData(spark, data_dir)
    dim = v.settings.vector_dim
    docs = v.vectors.where(usable_vector(F.col("embedding"), dim)).join(v.rows.select("row_id"), "row_id", "left_semi") \
        .select(F.col("row_id").alias("id"), "embedding", "model")
    labelled = materialize(label_query_vectors(tables.read_table(spark, data_dir, tables.QUESTION_VECTORS), docs, dim))
    labelled.where("problem is not null").write.mode("errorifexists").parquet(
        quarantine_path or work_path(spark, "refused_vectors"))
    return search_newest_vectors(labelled, docs, k)


def fit_ivf_cells(spark: SparkSession, data_dir: str, n_cells: int = 64) -> DataFrame:
    v = VenueData(spark, data_dir)
    cells, _ = _fit_cells(v.doc_vectors, n_cells, v.settings.vector_dim)
    return cells


def threshold_retrieve(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    v = VenueData(spark, data_dir)
    return RT.threshold_retrieve(v.candidates(v.settings.top_k), threshold, v.settings.top_k, settings=v.settings)


def retrieval_diagnostics(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    v = VenueData(spark, data_dir)
    return RT.retrieval_diagnostics(v.candidates(v.fetch_depth()), threshold, v.settings.top_k, settings=v.settings)


def relaxed_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return P.adaptive_hits(v.questions, v.doc_vectors, v.settings, relax=True)


def mmr_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    k = v.settings.top_k
    cand = v.candidates(v.settings.mmr_fetch_factor * k)
    return RT.mmr_retrieve(cand, v.query_vectors, v.doc_vectors, k, settings=v.settings)


def nearest_distance_quantiles(spark: SparkSession, data_dir: str,
                               qs=(0.1, 0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    v = VenueData(spark, data_dir)
    best = v.candidates(1)
    est = best.agg(F.percentile_approx("score", list(qs), 10000).alias("v"))
    return est.select(F.posexplode("v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("double"))


def _best_with_cuts(v: VenueData) -> DataFrame:
    usable = v.questions.where(F.col("embedding").isNotNull() & ~is_blank("question"))
    best = v.candidates(1).select("query_id", F.col("score").alias("best"))
    return usable.select("query_id").join(v.cuts, "query_id").join(best, "query_id", "left")


def threshold_tier_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word-count tier: questions with first-pass hits, hits only when relaxed, or none.

    Rank 1 decides both passes, so only the single nearest document is searched.
    """
    v = VenueData(spark, data_dir)
    b = _best_with_cuts(v)
    first = F.col("best") < F.col("threshold")
    relaxed = ~first & F.coalesce(F.col("in_domain"), F.lit(False)) & (F.col("best") < F.col("relaxed"))
    return b.groupBy(tier_label("word_count").alias("tier")).agg(
        F.count(F.lit(1)).cast("long").alias("questions"),
        F.count(F.when(first, 1)).cast("long").alias("first_pass"),
        F.count(F.when(relaxed, 1)).cast("long").alias("relaxed_only"),
        F.count(F.when(~F.coalesce(first, F.lit(False)) & ~F.coalesce(relaxed, F.lit(False)), 1)).cast("long").alias("none"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str, max_score: float = 0.01) -> DataFrame:
    v = VenueData(spark, data_dir)
    pairs = close_pairs(v.doc_vectors, max_score)
    digest = v.documents.select("id", F.sha2("content", 256).alias("h"))
    return (
        pairs.join(digest.withColumnRenamed("id", "id_a").withColumnRenamed("h", "ha"), "id_a")
        .join(digest.withColumnRenamed("id", "id_b").withColumnRenamed("h", "hb"), "id_b")
        .select("id_a", "id_b", "score", (F.col("ha") == F.col("hb")).alias("same_text"))
    )


def document_retrieval_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    hits = P.adaptive_hits(v.questions, v.doc_vectors, v.settings, relax=False)
    return hits.groupBy("id").agg(
        F.count(F.lit(1)).cast("long").alias("hits"),
        F.min("rank").cast("int").alias("best_rank"),
        F.avg("score").alias("mean_score"))


def unretrieved_documents(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    v = VenueData(spark, data_dir)
    reached = v.candidates(k).select("id").distinct()
    clean = C.clean_text(v.rows, v.settings).select(F.col("row_id").alias("id"), "location", "category")
    return v.doc_vectors.select("id").join(reached, "id", "left_anti").join(clean, "id")


def _keyword_hits(v: VenueData, k: int, index_path: str | None = None) -> DataFrame:
    fields = C.clean_text(v.rows, v.settings)
    words = F.concat(*(words_of(name) for _, name in v.settings.corpus_columns))
    index = KeywordIndex.build(fields.select(F.col("row_id").alias("id"), words.alias("words")),
                               index_path or work_path(v.spark, "keyword_index"))
    return index.search(v.questions, k)


def keyword_search(spark: SparkSession, data_dir: str, k: int = 5, index_path: str | None = None) -> DataFrame:
    """The venues whose text best matches each question's words, through a stored inverted index."""
    return _keyword_hits(VenueData(spark, data_dir), k, index_path)


def hybrid_search(spark: SparkSession, data_dir: str, k: int = 5, depth: int = 15) -> DataFrame:
    """The venues that vector search and keyword search, ``depth`` documents each, place highest together."""
    v = VenueData(spark, data_dir)
    return fuse_ranks(v.candidates(depth), _keyword_hits(v, depth), k)


def search_passages(spark: SparkSession, data_dir: str, k: int = 5, embedder=None, index_path: str | None = None) -> DataFrame:
    """The venues whose best passage is nearest to each question, through a stored passage index."""
    v = VenueData(spark, data_dir)
    emb = embedder or default_embedder(v.settings)
    path = index_path or work_path(spark, "passage_index")
    store = IndexStore(spark, path, PASSAGE_SCHEMA)
    if not store.exists():
        ingest_passages(spark, data_dir, emb, path)
    asked = materialize(_embed_queries(v.questions, emb, v.settings, index_model=store.info()["model"]))
    return nearest_by_passage(asked, store.read(), k)


def search_named_area(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The nearest venues within the area that each question names."""
    v = VenueData(spark, data_dir)
    usable = usable_vector(F.col("embedding"), v.settings.vector_dim)
    places = C.clean_text(v.rows, v.settings).select(F.col("row_id").alias("id"), "location")
    docs = v.vectors.where(usable).select(F.col("row_id").alias("id"), "embedding").join(places, "id")
    return RT.named_area_topk(v.questions.where(usable), docs, k, v.settings)


def evaluate_retrieval(spark: SparkSession, data_dir: str, k: int = 5, depth: int = 15) -> DataFrame:
    """How well vector, keyword and hybrid search find the venues that reviewers tagged for each question."""
    v = VenueData(spark, data_dir)
    relevant = materialize(R.relevant_venues(tables.read_table(spark, data_dir, tables.ANSWER_CITATIONS), v.answers, v.questions, v.rows))
    vector, keyword = materialize(v.candidates(depth)), materialize(_keyword_hits(v, depth))
    hits = {"vector": vector, "keyword": keyword, "hybrid": fuse_ranks(vector, keyword, k)}
    return R.retrieval_quality({name: found.where(F.col("rank") <= k) for name, found in hits.items()}, relevant)


def tune_distance_cuts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per word-count tier, the distance cut that best separates recommended venues from others."""
    v = VenueData(spark, data_dir)
    usable = v.questions.where("question is not null and embedding is not null")
    relevant = materialize(R.relevant_venues(tables.read_table(spark, data_dir, tables.ANSWER_CITATIONS), v.answers, usable, v.rows))
    return R.best_cuts(v.candidates(k), relevant, v.cuts)


# ---------------------------------------------------------------- context and answers

def question_context(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return P.question_context(v.questions, v.doc_vectors, v.documents, v.settings)


def _relaxed_hits(v: VenueData) -> DataFrame:
    return P.adaptive_hits(v.questions, v.doc_vectors, v.settings, relax=True)


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return _assemble(_relaxed_hits(v), v.documents, v.query_vectors, v.settings)


def collect_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return _collect(_relaxed_hits(v), v.documents)


def context_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    ctx = _assemble(_relaxed_hits(v), v.documents, v.query_vectors, v.settings).where(F.col("n_hits") > 0)
    return ctx.join(v.cuts.select("query_id", "word_count"), "query_id").groupBy(
        tier_label(F.coalesce(F.col("word_count"), F.lit(0))).alias("tier")).agg(
        F.count(F.lit(1)).cast("long").alias("questions"),
        F.avg("n_hits").alias("mean_hits"),
        F.avg(F.length("context")).alias("mean_chars"),
        F.max(F.length("context")).cast("int").alias("max_chars"))


def _routes(v: VenueData) -> tuple[DataFrame, DataFrame]:
    q = v.questions
    ok = q.where(F.col("embedding").isNotNull()).select(
        "query_id", "question", "embedding",
        S.screen_columns("question", v.settings)["status"].alias("status")).where(F.col("status") == "ok")
    hits = materialize(P.adaptive_hits(ok, v.doc_vectors, v.settings, relax=True))
    counts = hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_hits"))
    screened = ok.select("query_id", S.screen_columns("question", v.settings)["injection"].alias("injection"),
                         S.screen_columns("question", v.settings)["in_domain"].alias("in_domain"))
    return A.route_fallbacks(screened, counts), hits


def route_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    routes, _ = _routes(VenueData(spark, data_dir))
    return routes


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    routes, hits = _routes(v)
    gen = routes.where(F.col("route") == "generate").select("query_id")
    q = v.questions.join(gen, "query_id", "left_semi")
    ctx = _assemble(hits.join(gen, "query_id", "left_semi"), v.documents, q, v.settings)
    return A.build_prompts(ctx.select("query_id", "context"), q, v.settings)


def generate_answers(spark: SparkSession, data_dir: str, generator=None) -> DataFrame:
    v = VenueData(spark, data_dir)
    return _generate(build_prompts(spark, data_dir), generator or default_generator(), v.settings)


def complete_prompts(spark: SparkSession, data_dir: str, generator=None) -> DataFrame:
    v = VenueData(spark, data_dir)
    return _complete(v.questions, generator or default_generator(), v.settings)


def normalize_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.normalize_answers(VenueData(spark, data_dir).answers)


def link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.link_sources(VenueData(spark, data_dir).answers)


def latest_answer_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.latest_answer_per_question(VenueData(spark, data_dir).answers)


def source_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.source_citation_counts(VenueData(spark, data_dir).answers)


def generation_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.generation_error_summary(VenueData(spark, data_dir).answers)


def upsert_responses(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge each UTC day of attempts into the response table, in date order."""
    v = VenueData(spark, data_dir)
    table = ResponseTable(spark, table_path or work_path(spark, "responses"), v.settings)
    days = [r[0] for r in v.answers.select(F.to_date("generated_at").alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        table.merge(v.answers.where(F.to_date("generated_at") == F.lit(day)), batch_id=str(day))
    return table.read_final()


def fallback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    routes, _ = _routes(v)
    status = S.screen_columns("question", v.settings)["status"]
    q = v.questions.select("query_id", F.to_date("asked_at").alias("day"), status.alias("status"),
                           F.col("embedding").isNull().alias("_noemb"))
    outcome = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("_noemb"), F.lit("not_embedded"))
        .otherwise(F.col("route"))
    )
    return q.join(routes.select("query_id", "route"), "query_id", "left").groupBy(
        "day", outcome.alias("outcome")).agg(F.count(F.lit(1)).cast("long").alias("questions"))


def answer_questions(spark: SparkSession, data_dir: str, embedder=None, generator=None,
                     failures_path: str | None = None) -> DataFrame:
    """Answer all questions; failed generations are kept in a table of their own."""
    v = VenueData(spark, data_dir)
    done = P.answer_questions(v.questions, v.doc_vectors, v.documents,
                              embedder or default_embedder(v.settings), generator or default_generator(),
                              v.settings, failures_path=failures_path or work_path(spark, "generation_failures"))
    return done.drop("error_kind")


def retry_failed_answers(spark: SparkSession, data_dir: str, embedder=None, generator=None,
                         failures_path: str | None = None) -> DataFrame:
    """Answer again every question whose latest attempt failed; new failures are kept in a table of their own."""
    v = VenueData(spark, data_dir)
    return P.retry_failed(v.answers, v.questions, v.doc_vectors, v.documents,
                          embedder or default_embedder(v.settings), generator or default_generator(),
                          v.settings, failures_path or work_path(spark, "retry_failures"))


def reuse_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return A.reuse_answers(v.requests, v.questions, v.answers)


def answer_quality_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    citations = tables.read_table(spark, data_dir, tables.ANSWER_CITATIONS)
    return R.complete_answers_by_tier(v.answers, citations, v.questions, _relaxed_hits(v))


def asked_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    venues = C.clean_text(v.rows, v.settings).select(F.col("row_id").alias("id"), "location")
    return R.asked_areas(v.questions, venues, _relaxed_hits(v), v.settings)


# ---------------------------------------------------------------- request logs

def resolve_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.resolve_clients(VenueData(spark, data_dir).requests)


def minute_limit(spark: SparkSession, data_dir: str, per_minute: int | None = None) -> DataFrame:
    return U.minute_limit(VenueData(spark, data_dir).requests, per_minute=per_minute)


def daily_quota(spark: SparkSession, data_dir: str, daily: int | None = None) -> DataFrame:
    return U.daily_quota(VenueData(spark, data_dir).requests, daily=daily)


def usage_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.usage_guard(VenueData(spark, data_dir).requests)


def dedupe_request_log(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    v = VenueData(spark, data_dir)
    path = out_path or work_path(spark, "request_log")
    U.distinct_requests(v.requests).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def client_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return R.client_daily_usage(U.usage_guard(v.requests), v.requests)


def top_denied_clients(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return R.top_denied_clients(U.usage_guard(VenueData(spark, data_dir).requests), n)


def late_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_request_report(VenueData(spark, data_dir).requests)


def distinct_clients_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_clients_daily_approx(VenueData(spark, data_dir).requests)


def active_clients_rolling(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Clients active in the 1, 7 and 28 days up to each day, estimated from stored daily summaries."""
    daily = DailyClients(spark, path or work_path(spark, "daily_clients"))
    daily.add("log", VenueData(spark, data_dir).requests)
    return daily.active()


def request_gate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    v = VenueData(spark, data_dir)
    return U.request_gates(v.requests, v.settings).select("request_id", "client", "status", "reason")


def usage_guard_incremental(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """usage_guard run once per UTC day of logged_at, carrying per-client state between runs."""
    from kedai.streaming.quota import run_daily

    v = VenueData(spark, data_dir)
    return run_daily(v.requests, state_path or work_path(spark, "quota_daily"), v.settings)


def usage_guard_stream(spark: SparkSession, data_dir: str, base_path: str | None = None) -> DataFrame:
    """usage_guard over the request log read as a stream from the data folder."""
    from kedai.streaming.quota import run_usage_stream

    v = VenueData(spark, data_dir)
    return run_usage_stream(spark, data_dir, base_path or work_path(spark, "quota_stream"), v.settings,
                            name_glob=f"{tables.CHAT_REQUESTS}.parquet")


def hourly_request_counts_stream(spark: SparkSession, data_dir: str, base_path: str | None = None) -> DataFrame:
    """Requests per client and event-time hour, counted as the log streams in."""
    from kedai.streaming.hourly import run_hourly_counts

    VenueData(spark, data_dir)
    return run_hourly_counts(spark, data_dir, base_path or work_path(spark, "hourly_stream"),
                             name_glob=f"{tables.CHAT_REQUESTS}.parquet")


def client_sessions_stream(spark: SparkSession, data_dir: str, base_path: str | None = None) -> DataFrame:
    """Each client's visits, with pauses under 30 minutes, grouped as the log streams in."""
    from kedai.streaming.sessions import run_client_visits

    VenueData(spark, data_dir)
    return run_client_visits(spark, data_dir, base_path or work_path(spark, "visits_stream"),
                             name_glob=f"{tables.CHAT_REQUESTS}.parquet")


def unanswered_questions_stream(spark: SparkSession, data_dir: str, base_path: str | None = None) -> DataFrame:
    """Each question's first successful answer within a day, matched as both tables stream in."""
    from kedai.streaming.waits import run_answer_waits

    VenueData(spark, data_dir)
    return run_answer_waits(spark, tables.stream_path(data_dir, tables.ASKED_QUESTIONS),
                            tables.stream_path(data_dir, tables.DRAFT_ANSWERS),
                            base_path or work_path(spark, "waits_stream"))


def answer_stream(spark: SparkSession, data_dir: str, base_path: str | None = None,
                  embedder=None, generator=None) -> DataFrame:
    """Gate and answer the streamed request log against an index of the venue records.

    The index is opened (built first when missing) with the same embedder
    that embeds the questions, so both sides use one model.
    """
    from kedai.streaming.answers import run_answer_stream

    v = VenueData(spark, data_dir)
    emb = embedder or default_embedder(v.settings)
    base = base_path or work_path(spark, "answer_stream")
    index = I.open_index(IndexStore(spark, f"{base}/index"), lambda: v.rows, emb, v.settings)
    return run_answer_stream(spark, data_dir, base, index, emb, generator or default_generator(), v.settings,
                             name_glob=f"{tables.CHAT_REQUESTS}.parquet")
