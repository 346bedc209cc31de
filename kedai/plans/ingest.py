"""Building, replacing, opening and extending the document index."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.config import DEFAULT, DELIVERED_FILES, Settings
from kedai.functions.text import WS
from kedai.operators.corpus import assign_ids, build_documents, clean_fields, clean_text, select_corpus_columns, venue_documents
from kedai.operators.models import embed_documents, embed_texts, model_info
from kedai.operators.passages import split_passages
from kedai.operators.search import usable_vector
from kedai.sources.corpus_csv import read_corpus_csv
from kedai.sources.index_store import IndexError_, IndexStore


def corpus_documents(raw: DataFrame, settings: Settings = DEFAULT, start=1) -> DataFrame:
    """Raw records to numbered documents: check columns, number by delivery order, clean, render."""
    fields = select_corpus_columns(raw, settings, keep=("row_id", "src_file", "src_line"))
    numbered = assign_ids(fields, ("src_file", "src_line"),
                          "row_id" if "row_id" in fields.columns else "src_line", start=start)
    return build_documents(clean_fields(numbered, settings), settings)


def ingest_corpus(raw: DataFrame, embedder, settings: Settings = DEFAULT,
                  partitions: int | None = None) -> DataFrame:
    """Raw records to index rows ``id, content, metadata, embedding`` (not yet persisted)."""
    docs = corpus_documents(raw, settings)
    return embed_documents(docs, embedder, settings, partitions).select("id", "content", "metadata", "embedding")


def rebuild_index(store: IndexStore, raw: DataFrame, embedder, settings: Settings = DEFAULT,
                  partitions: int | None = None) -> DataFrame:
    """Replace the index with a fresh build; on any failure the published index stays."""
    name, dim = model_info(embedder)
    rows = ingest_corpus(raw, embedder, settings, partitions)
    return store.publish(rows, name, dim)


def open_index(store: IndexStore, load_raw: Callable[[], DataFrame], embedder,
               settings: Settings = DEFAULT) -> DataFrame:
    """The current index, built first when it is missing or empty; fails if still empty,
    or if another model than the embedder's made its vectors."""
    current = store.read()
    if current is not None and not current.isEmpty():
        stored, (name, _) = store.info()["model"], model_info(embedder)
        if stored != name:
            raise IndexError_(f"index was embedded with {stored!r}, not {name!r}")
        return current
    built = rebuild_index(store, load_raw(), embedder, settings)
    if built.isEmpty():
        raise IndexError_(f"index at {store.path} is still empty after a rebuild")
    return built


def append_index(store: IndexStore, raw: DataFrame, embedder, settings: Settings = DEFAULT,
                 partitions: int | None = None) -> DataFrame:
    """Append later records with ids after the current maximum; nothing is deduplicated."""
    name, _ = model_info(embedder)
    start = store.max_id() + 1
    docs = corpus_documents(raw, settings, start=start)
    rows = embed_documents(docs, embedder, settings, partitions).select("id", "content", "metadata", "embedding")
    store.append(rows, name)
    return store.read()


def index_from_cached_vectors(rows: DataFrame, vectors: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Index rows from records and stored vectors, without calling a model (id = row_id)."""
    stored = vectors.where(F.col("embedding").isNotNull()).select(F.col("row_id").alias("id"), "embedding")
    return venue_documents(rows, settings).join(stored, "id").select("id", "content", "metadata", "embedding")


def refresh_index(store: IndexStore, rows: DataFrame, vectors: DataFrame, embedder, refreshed_path: str,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Publish an index of the current records, embedding only those without a current vector.

    A stored vector (``row_id, embedding, embedded_at``) is current if it is
    usable and no older than the record's delivery.  The result, ``id, content,
    metadata, embedding, reused, embedded_at``, is written to ``refreshed_path``
    before it is published; ``refreshed_vectors`` turns it into the stored
    vectors of the next refresh.  If a model call fails, the old index stays.
    """
    name, _ = model_info(embedder)
    delivered = rows.select(F.col("row_id").alias("id"), "delivered_at")
    stored = vectors.where(usable_vector(F.col("embedding"), settings.vector_dim)).select(
        F.col("row_id").alias("id"), "embedding", "embedded_at")
    current = stored.join(delivered, "id").where("embedded_at >= delivered_at").select("id", "embedding", "embedded_at")
    documents = venue_documents(rows, settings)
    kept = documents.join(current, "id").withColumn("reused", F.lit(True))
    fresh = embed_documents(documents.join(current.select("id"), "id", "left_anti"), embedder, settings)
    # A delivery dated ahead of this machine's clock must not make its new vector look old.
    dated = fresh.join(delivered, "id").withColumn(
        "embedded_at", F.greatest(F.current_timestamp(), "delivered_at")).drop("delivered_at").withColumn("reused", F.lit(False))
    kept.unionByName(dated).write.mode("errorifexists").parquet(refreshed_path)
    result = store.spark.read.parquet(refreshed_path)
    store.publish(result, name, settings.vector_dim)
    return result


def refreshed_vectors(refreshed: DataFrame) -> DataFrame:
    return refreshed.select(F.col("id").alias("row_id"), "embedding", "embedded_at")


def account_of(source, settings: Settings = DEFAULT) -> Column:
    """The venue account that a cleaned source names, whatever its spelling; null if it names none."""
    bare = F.lower(F.regexp_replace(F.regexp_replace(source, "^@+", ""), rf"^(/|{WS})+|(/|{WS})+\z", ""))
    missing = {"", "-", *(token.lower() for token in settings.na_tokens)}
    return F.when(~bare.isin(*missing), bare)


def apply_delivery(store: IndexStore, rows: DataFrame, embedder, settings: Settings = DEFAULT) -> None:
    """Bring the index up to date with a delivery: each account's latest record replaces those before it.

    Records that name no account are all kept.  Replaced documents are deleted
    by id in the same step in which the new ones appear, so a failed delivery
    changes nothing, and a repeated one neither.
    """
    name, dim = model_info(embedder)
    if not store.exists():
        store.publish(store.spark.createDataFrame([], store.schema), name, dim)
    index = store.read()
    fields = clean_text(rows, settings).join(rows.select("row_id", "delivered_at"), "row_id")
    account = account_of(F.col("source"), settings)
    latest = Window.partitionBy("account").orderBy(F.desc("delivered_at"), F.desc("row_id"))
    kept = fields.withColumn("account", account).withColumn("place", F.row_number().over(latest)).where("account is null or place = 1")
    new = kept.join(index.select(F.col("id").alias("row_id")), "row_id", "left_anti").checkpoint()
    held = index.select("id", account_of(F.col("metadata.source"), settings).alias("account"))
    replaced = held.join(new.where("account is not null").select("account"), "account", "left_semi")
    documents = build_documents(new, settings, id_col="row_id")
    store.change(embed_documents(documents, embedder, settings), replaced, name)


def ingest_passages(store: IndexStore, documents: DataFrame, embedder, settings: Settings = DEFAULT) -> DataFrame:
    """Publish an index of the documents' overlapping passages, each with its own vector."""
    name, dim = model_info(embedder)
    passages = split_passages(documents)
    return store.publish(embed_texts(passages, "id", "text", "passage: ", embedder, settings, keep=("passage", "text")), name, dim)


def ingest_delivered_files(store: IndexStore, path: str, embedder, settings: Settings = DELIVERED_FILES) -> DataFrame:
    """Build and publish the index from venue CSV files with the headers they are delivered with."""
    return rebuild_index(store, read_corpus_csv(store.spark, path), embedder, settings)


def index_count(index: DataFrame | None) -> DataFrame:
    """``doc_count, ready`` for an index frame, or for a missing index."""
    if index is None:
        raise ValueError("use index_count_of(store) for a possibly missing index")
    return index.agg(F.count(F.lit(1)).alias("doc_count")).select(
        F.col("doc_count").cast("long"), (F.col("doc_count") > 0).alias("ready"))


def index_count_of(store: IndexStore) -> DataFrame:
    current = store.read()
    if current is None:
        return store.spark.createDataFrame([(0, False)], "doc_count bigint, ready boolean")
    return index_count(current)
