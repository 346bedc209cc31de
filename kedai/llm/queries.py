"""The corpus operators applied to whole tables: each takes a session and a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm import exact_dedup, language, licenses, main_text, matrix_bpe, packing, personal_data, phrases
from kedai.llm import prefix_bpe, quality_classifier, quality_rules, samples, simhash, token_alignment
from kedai.session import work_path
from kedai.sources.tables import read_table


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document mentions or contains."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the base kinds, a digest of their spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(of_kind, ("email", "ip", "card", "phone")),
        F.sha2(personal_data.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s["score"]).alias("scores"),
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a classifier fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    weights = quality_classifier.train(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.score(docs, weights).select(
        "doc_id", samples.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the component of near duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document and its share."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify(docs, language.train(docs))
    return found.select("doc_id", samples.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document, and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.apply_rules(docs, quality_rules.train(docs, read_table(spark, data_dir, "labels")))


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    path = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    encoded = prefix_bpe.encode(read_table(spark, data_dir, "documents"), path)
    return prefix_bpe.decode(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The training sequence and offset of each document's token pieces."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text.extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of its copies stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_byte_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's byte-level token ids and of the bytes that they decode to."""
    path = _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = matrix_bpe.encode(read_table(spark, data_dir, "documents"), path)
    return matrix_bpe.decode(encoded, path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens align in each document, and how common the linked pairs are in the whole table."""
    files = _tokenizer("byte_bpe_50k.json", tokenizer_dir), _tokenizer("piece_bpe_32k.model", tokenizer_dir)
    aligned = token_alignment.align(read_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    path = work_path(spark, "token_alignment")
    aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_sharing", "links", digest).write.parquet(path)
    return token_alignment.rate_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_sharing")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))
