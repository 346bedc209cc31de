"""Readers for the service's tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data
folder.  Readers return the raw DataFrame; callers select the columns they
need so that Spark prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VENUE_ROWS = "venue_rows"
VENUE_VECTORS = "venue_vectors"
ASKED_QUESTIONS = "asked_questions"
DRAFT_ANSWERS = "draft_answers"
CHAT_REQUESTS = "chat_requests"
QUESTION_VECTORS = "question_vectors"
ANSWER_CITATIONS = "answer_citations"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table as a pattern that matches it alone, since a stream can't be opened on the path of a single file."""
    return table_path(data_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def venue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VENUE_ROWS)


def venue_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VENUE_VECTORS)


def asked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ASKED_QUESTIONS)


def draft_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DRAFT_ANSWERS)


def chat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHAT_REQUESTS)


def searchable_vectors(rows: DataFrame, vectors: DataFrame) -> DataFrame:
    """Stored vectors that can be searched: non-null and still backed by a venue record.

    The existence check is a left-semi join on row_id, so deleted records'
    vectors drop out without pulling any venue text into the search.
    """
    live = rows.select("row_id")
    return (
        vectors.where(F.col("embedding").isNotNull())
        .join(live, "row_id", "left_semi")
        .select(F.col("row_id").alias("id"), "embedding")
    )


def question_vectors(questions: DataFrame) -> DataFrame:
    """Questions that carry a query vector."""
    return questions.where(F.col("embedding").isNotNull()).select("query_id", "embedding")
