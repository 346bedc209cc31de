"""From raw documents to packed training sequences, in stages that each write their result.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")

Every stage takes a session, the documents that the stage before it kept, and
the data folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm import exact_dedup, language, packing, personal_data, simhash
from kedai.session import work_path
from kedai.sources.tables import read_table

#: Only if the main language has a smaller share can a document be no usable text of any language.
MIN_LANGUAGE_SHARE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that neither one language nor a mixture explains.

    If no document names its language, all with letters stay.
    """
    models = language.train(docs)
    if not models.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, models, with_fit=True)
    unexplained = (F.col("score") < MIN_LANGUAGE_SHARE) & (F.col("fit") < 0)
    rejected = found.where((F.col("lang_pred") == language.UNKNOWN) | unexplained).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each component of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    found = personal_data.find_personal_data(docs)
    clean = found.withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written to the shared work folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "pipeline", name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
