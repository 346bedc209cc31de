"""Shared inputs of the jobs: the venue corpus, its vectors and the questions.

``VenueData`` reads the tables of one data folder and derives the frames
several jobs need (searchable vectors, documents, per-question cuts, exact
candidates) so each job states only what it adds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.config import DEFAULT, Settings
from kedai.functions.screening import domain_flag, relaxed_cut, threshold_for_words
from kedai.functions.text import word_count
from kedai.operators.corpus import venue_documents
from kedai.operators.retrieval import similarity_topk
from kedai.session import ensure_session_defaults
from kedai.sources import tables


class VenueData:
    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT):
        self.spark = ensure_session_defaults(spark)
        self.data_dir = data_dir
        self.settings = settings

    @cached_property
    def rows(self) -> DataFrame:
        return tables.venue_rows(self.spark, self.data_dir)

    @cached_property
    def vectors(self) -> DataFrame:
        return tables.venue_vectors(self.spark, self.data_dir)

    @cached_property
    def questions(self) -> DataFrame:
        return tables.asked_questions(self.spark, self.data_dir)

    @cached_property
    def answers(self) -> DataFrame:
        return tables.draft_answers(self.spark, self.data_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.chat_requests(self.spark, self.data_dir)

    @cached_property
    def doc_vectors(self) -> DataFrame:
        """Searchable documents: ``id, embedding``."""
        return tables.searchable_vectors(self.rows, self.vectors)

    @cached_property
    def documents(self) -> DataFrame:
        """Documents keyed by row_id: ``id, content, metadata``."""
        return venue_documents(self.rows, self.settings)

    @cached_property
    def query_vectors(self) -> DataFrame:
        return tables.question_vectors(self.questions)

    @cached_property
    def cuts(self) -> DataFrame:
        """Per question: ``query_id, word_count, threshold, relaxed, in_domain``."""
        s = self.settings
        return self.questions.select(
            "query_id",
            word_count("question").alias("word_count"),
            domain_flag("question", s).alias("in_domain"),
        ).withColumn("threshold", threshold_for_words("word_count", s)) \
         .withColumn("relaxed", relaxed_cut("threshold", s))

    def candidates(self, depth: int) -> DataFrame:
        """Exact ``depth`` nearest documents per question with a vector."""
        return similarity_topk(self.query_vectors, self.doc_vectors, depth, self.settings)

    def fetch_depth(self) -> int:
        return self.settings.threshold_fetch_factor * self.settings.top_k
