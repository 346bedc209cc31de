"""Keyword search over an inverted index, in which rare words count more.

Documents are dealt into tiles.  A tile lists for each of its words the documents
that have it, with the score that the word adds if a question has it too.  The index
also keeps the greatest of these scores for each word and tile, and the best of each
word overall.  The k-th best score of one of a question's words is a score that its
k best documents reach.  A tile whose greatest scores fall short of it, as do most
that lack the question's rarer words, is never read for that question; in the other
tiles only documents that share a word with it are scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.session import checkpoint_root, ship_package

#: How fast further occurrences of a word stop counting, and how far a document's length weakens them.
SATURATION, LENGTH_SHARE = 1.2, 0.75
TILE_DOCUMENTS = 4096
BLOCK_QUESTIONS = 1024
#: Decimals of the score that decide ranks.
DECIMALS = 6


def words_of(text: str | Column) -> Column:
    """The lower-cased runs of letters, marks and numbers; none for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{N}]+)")), F.array().cast("array<string>"))


def _best_of_tile(k: int):
    """The k best documents of a tile for each question of a block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for questions, lists in zip(batch.column("questions"), batch.column("lists")):
                words = lists.values
                postings = words.field("documents")
                starts = postings.offsets.to_numpy()
                ids, at = np.unique(postings.flatten().field("id").to_numpy(), return_inverse=True)
                scores = postings.flatten().field("score").to_numpy()
                place = {word: slice(*ends) for word, *ends in zip(words.field("word").to_pylist(), starts - starts[0], starts[1:] - starts[0])}
                found = []
                for question in questions.as_py():
                    own = [place[word] for word in question["words"] if word in place]
                    total = np.bincount(np.concatenate([at[s] for s in own]), np.concatenate([scores[s] for s in own]), len(ids))
                    rounded = total.round(DECIMALS)
                    # Every word adds something, so documents without a shared word have 0.
                    good = np.flatnonzero(total)
                    if len(good) > k:
                        good = good[rounded[good] >= np.partition(rounded[good], -k)[-k]]
                    good = good[np.lexsort((ids[good], -rounded[good]))[:k]]
                    found.append((np.full(len(good), question["query_id"]), ids[good], total[good], rounded[good]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "id", "score", "rounded"])

    return run


@dataclass
class KeywordIndex:
    """``tiles``: ``tile, lists`` of postings; ``greatest``: the best score of each ``word`` and ``tile``;
    ``best``: the ``depth`` best scores of each word, with their ``place``."""

    tiles: DataFrame
    greatest: DataFrame
    best: DataFrame
    depth: int

    @classmethod
    def build(cls, docs: DataFrame, path: str, depth: int = 15, tile_documents: int = TILE_DOCUMENTS) -> KeywordIndex:
        """Index ``docs`` (``id, words``, an array) in new tables under ``path``; an index is never overwritten."""
        spark = docs.sparkSession
        # Several steps read the words, and splitting texts takes longer than reading them.
        docs.select("id", "words").write.mode("errorifexists").parquet(f"{path}/documents")
        docs = spark.read.schema("id long, words array<string>").parquet(f"{path}/documents")
        n, mean = docs.agg(F.count("id"), F.avg(F.size("words"))).first()
        counts = docs.select("id", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy(
            "id", "length", "word").agg(F.count("*").alias("f"))
        holding = counts.groupBy("word").agg(F.count("*").alias("holding"))
        rarity = F.log(1 + (n - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
        weakened = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / (mean or 1.0))
        score = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + weakened)
        tile = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-n // tile_documents))))
        counts.join(holding, "word").groupBy(tile.alias("tile"), "word").agg(
            F.collect_list(F.struct("id", score.alias("score"))).alias("documents")
        ).groupBy("tile").agg(F.collect_list(F.struct("word", "documents")).alias("lists")).write.mode("errorifexists").parquet(f"{path}/tiles")
        tiles = spark.read.parquet(f"{path}/tiles")
        lists = tiles.select("tile", F.inline("lists"))
        lists.select("tile", "word", F.array_max("documents.score").alias("greatest")).write.mode("errorifexists").parquet(f"{path}/greatest")
        # Of each tile only its best postings take part.
        top = lists.select("word", F.explode(F.slice(F.sort_array("documents.score", asc=False), 1, depth)).alias("score"))
        place = F.row_number().over(Window.partitionBy("word").orderBy(F.desc("score"))).alias("place")
        top.select("word", "score", place).where(F.col("place") <= depth).write.mode("errorifexists").parquet(f"{path}/best")
        return cls(tiles, *(spark.read.parquet(f"{path}/{name}") for name in ("greatest", "best")), depth)

    def tiles_to_read(self, asked: DataFrame, k: int) -> DataFrame:
        """``query_id, tile, words`` for the tiles that can hold one of the k best; ``asked``: the distinct ``query_id, word``."""
        reached = self.best.where(F.col("place") == k).select("word", F.col("score").alias("kth"))
        lowest = asked.join(reached, "word").groupBy("query_id").agg((F.max("kth") - 10.0**-DECIMALS).alias("lowest"))
        sums = asked.join(self.greatest, "word").groupBy("query_id", "tile").agg(
            F.sum("greatest").alias("most"), F.collect_list("word").alias("words"))
        return sums.join(lowest, "query_id", "left").where("lowest is null or most >= lowest").select("query_id", "tile", "words")

    def search(self, questions: DataFrame, k: int = 5, block_questions: int = BLOCK_QUESTIONS) -> DataFrame:
        """The k documents that match each question's words best: ``query_id, rank, id, score``.

        Ranks follow the score rounded to six decimals, then the id.  Questions
        that share no word with any document have no rows.  Each distinct set
        of words is searched once.
        """
        if k > self.depth:
            raise ValueError(f"the index was built for searches of up to {self.depth} documents")
        checkpoint_root(questions.sparkSession)
        ship_package(questions.sparkSession)
        asked = questions.select("query_id", F.array_sort(F.array_distinct(words_of("question"))).alias("words"))
        distinct = asked.groupBy("words").agg(F.min("query_id").alias("first")).checkpoint()
        block = F.pmod(F.xxhash64("query_id"), F.lit(max(1, -(-distinct.count() // block_questions)))).alias("block")
        words = distinct.select(F.col("first").alias("query_id"), F.explode("words").alias("word"))
        blocks = self.tiles_to_read(words, k).groupBy("tile", block).agg(F.collect_list(F.struct("query_id", "words")).alias("questions"))
        hits = blocks.join(self.tiles, "tile").select("questions", "lists").mapInArrow(
            _best_of_tile(k), "query_id long, id long, score double, rounded double")
        best = Window.partitionBy("query_id").orderBy(F.desc("rounded"), "id")
        top = hits.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
        return asked.join(distinct, "words").join(top.withColumnRenamed("query_id", "first"), "first").select("query_id", "rank", "id", "score")


def fuse_ranks(vector_hits: DataFrame, keyword_hits: DataFrame, k: int = 5, offset: int = 60) -> DataFrame:
    """The k documents that two ranked lists place highest together.

    A document scores 1 / (``offset`` + rank) in each list that holds it; equal
    sums go to the lower ``vector_rank``, documents without one last.
    """
    lists = (hits.select("query_id", "id", F.col("rank").alias(name)) for hits, name in
             ((vector_hits, "vector_rank"), (keyword_hits, "keyword_rank")))
    both = next(lists).join(next(lists), ["query_id", "id"], "full")
    share = lambda name: F.coalesce(1 / (offset + F.col(name)), F.lit(0.0))
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), F.asc_nulls_last("vector_rank"), "id")
    scored = both.withColumn("score", share("vector_rank") + share("keyword_rank")).withColumn("rank", F.row_number().over(best))
    return scored.where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "id", "score", "vector_rank", "keyword_rank")
