"""Document quality from supervised subword embeddings.

Each hashed word, word pair and character n-gram has a learned vector.  A
document is the average of its vectors, and a softmax layer turns that into a
probability.  Both layers are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from kedai.llm.batches import by_size, texts
from kedai.llm.hashed_text import features
from kedai.llm.samples import balanced_sample, held_out
from kedai.session import ship_package

BUCKETS = 1 << 16
DIMENSIONS = 8
#: Labelled documents of each class that the model is fitted on.
SAMPLE_PER_CLASS = 1500
EPOCHS = 12
RATE = 4.0
#: Features without any weight that every document is averaged with, so that very short texts stay near 0.5.
NEUTRAL_FEATURES = 50


def labelled_features(docs: DataFrame, labels: DataFrame, label_col: str, size: int, buckets: int, balanced: bool = True,
                      id_col: str = "doc_id", text_col: str = "text") -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(label, buckets, shares) of a bounded sample of labelled documents that are not held out.

    The sample has about ``size`` documents of each label if ``balanced``, else
    about ``size`` in all.  ``shares`` says what part of the document's features
    each bucket has.
    """
    ship_package(docs.sparkSession)
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(~held_out(F.col("id")))
    marked = marked.where("label is not null").withColumn("stratum", F.col("label") if balanced else F.lit(0))
    sample = balanced_sample(marked, "stratum", "id", size).dropDuplicates(["id"])
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            rows = [np.unique(features(text, buckets), return_counts=True) for text in texts(batch, "text")]
            found = [pa.array([row[i].astype(np.int32) for row in rows], pa.list_(pa.int32())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *found], ["id", "label", "found", "n"])

    schema = StructType([source.schema["id"], *StructType.fromDDL("label int, found array<int>, n array<int>")])
    table = source.select("id", "label", "text").mapInArrow(run, schema).toArrow().sort_by("id")
    columns = (table.column(name).combine_chunks() for name in ("found", "n"))
    pairs = zip(table.column("label").to_pylist(), *columns)
    rows = [(label, found.values.to_numpy(), n.values.to_numpy().astype(np.float32)) for label, found, n in pairs]
    return [(label, found, n / n.sum()) for label, found, n in rows if len(found)]


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 7) -> np.ndarray:
    """What each bucket adds to the log-odds of label 1, for a document's average."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output = random.normal(0, 0.1, (DIMENSIONS, 2))
    steps = EPOCHS * len(rows)
    for step in range(steps):
        if step % len(rows) == 0:
            order = random.permutation(len(rows))
        label, found, shares = rows[order[step % len(rows)]]
        rate = RATE * (1 - step / steps)
        mean = shares @ vectors[found]
        chances = np.exp(mean @ output - (mean @ output).max())
        error = chances / chances.sum()
        error[label] -= 1
        back = output @ error
        output -= 0.1 * rate * np.outer(mean, error)
        vectors[found] -= rate * 10 * np.outer(shares, back)
    odds = vectors @ output
    return odds[:, 1] - odds[:, 0]


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", per_class: int = SAMPLE_PER_CLASS,
          id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Fit the classifier on about ``per_class`` documents of each label; without labels every score is 0.5."""
    rows = labelled_features(docs, labels, label_col, per_class, BUCKETS, True, id_col, text_col)
    return fit(rows) if rows else np.zeros(BUCKETS)


def score(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (probability of label 1) of every document; empty and null texts score the prior, 0.5.

    The average of vectors times the output layer equals the average of the
    products, so each feature costs one lookup.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("the text"))
    compact = weights.astype(np.float32)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "the text"):
            found = (compact[features(text, BUCKETS)] for text in texts(batch, "the text"))
            odds = np.array([x.sum(dtype=float) / (len(x) + NEUTRAL_FEATURES) for x in found])
            chances = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chances)], [id_col, "score"])

    return source.mapInArrow(run, StructType([source.schema[0], StructField("score", DoubleType())]))
