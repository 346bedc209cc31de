"""Keyword search against scoring every document, and what the index leaves unread."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kedai.operators.keywords import KeywordIndex, fuse_ranks, words_of


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(5)
    # Common words come first: a few are in nearly every document.
    return [[f"w{int(draw.paretovariate(0.7)) % 400}" for _ in range(draw.randint(0, 30))] for _ in range(1500)]


@pytest.fixture(scope="module")
def index(spark, corpus, tmp_path_factory):
    rows = spark.createDataFrame(list(enumerate(corpus)), "id long, words array<string>")
    return KeywordIndex.build(rows, str(tmp_path_factory.mktemp("keywords") / "index"), depth=6, tile_documents=20)


def best(corpus, question, k):
    holding, mean = Counter(w for doc in corpus for w in set(doc)), sum(map(len, corpus)) / len(corpus)
    scores = {}
    for i, doc in enumerate(corpus):
        for word in {w.lower() for w in question.split()} & set(doc):
            f, n = doc.count(word), holding[word]
            rarity = math.log(1 + (len(corpus) - n + 0.5) / (n + 0.5))
            scores[i] = scores.get(i, 0) + rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(doc) / mean))
    return [i for i, _ in sorted(scores.items(), key=lambda item: (-round(item[1], 6), item[0]))[:k]]


def test_equals_scoring_every_document(spark, corpus, index):
    draw = random.Random(6)
    asked = [" ".join(f"W{int(draw.paretovariate(0.7)) % 420}" for _ in range(draw.randint(1, 6))) for _ in range(120)] + ["w1", "w1 w2 W1", ""]
    questions = spark.createDataFrame([*enumerate(asked), (999, None)], "query_id long, question string")
    found = {}
    for row in index.search(questions, 6).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.id)
    assert found == {q: ids for q, text in enumerate(asked) if (ids := best(corpus, text, 6))}


def test_most_tiles_are_left_out_for_rare_words(spark, index):
    asked = spark.createDataFrame([(1, "w1"), (1, "w77"), (2, "w90"), (2, "w1")], "query_id long, word string")
    read = {row.query_id: row["count"] for row in index.tiles_to_read(asked, 3).groupBy("query_id").count().collect()}
    assert index.tiles.count() > 70 and set(read) == {1, 2} and max(read.values()) < 35


def test_search_deeper_than_the_index_is_refused(spark, index):
    with pytest.raises(ValueError, match="up to 6"):
        index.search(spark.createDataFrame([(1, "w1")], "query_id long, question string"), 7)


def test_no_documents(spark, tmp_path):
    empty = KeywordIndex.build(spark.createDataFrame([], "id long, words array<string>"), str(tmp_path / "index"))
    assert empty.search(spark.createDataFrame([(1, "w1")], "query_id long, question string")).count() == 0


def test_words(spark):
    text = "Kopi-susu, café №5\tÉÉ"
    assert spark.range(1).select(words_of(F.lit(text)), words_of(F.lit(None).cast("string"))).first()[:] == (["kopi", "susu", "café", "5", "éé"], [])


def test_equal_sums_go_to_the_better_vector_rank(spark):
    hits = lambda rows: spark.createDataFrame([(1, rank, id) for rank, id in rows], "query_id long, rank int, id long")
    fused = fuse_ranks(hits([(2, 10), (7, 11), (9, 12)]), hits([(7, 10), (2, 11), (9, 13)]), 4).orderBy("rank").collect()
    assert [(r.id, r.vector_rank, r.keyword_rank) for r in fused] == [(10, 2, 7), (11, 7, 2), (12, 9, None), (13, None, 9)]


def test_texts_are_split_once(spark, tmp_path):
    split = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def words(text):
        split.add(1)
        return text.split()

    rows = spark.createDataFrame([(i, f"kopi susu {i % 7}") for i in range(50)], "id long, text string")
    KeywordIndex.build(rows.select("id", words("text").alias("words")), str(tmp_path / "index"), tile_documents=20)
    assert split.value == 50
