"""Rules that decide whether a document is good enough to train on.

Two fixed rules reject texts that are too short or repeat themselves.  The rest
is up to a logistic regression on hashed word and character n-grams, whose
output is calibrated to a probability and compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kedai.llm.batches import by_size, texts
from kedai.llm.hashed_text import WHITE, as_bytes, features, windows, word_hashes, word_starts
from kedai.llm.quality_classifier import labelled_features
from kedai.session import ship_package

BUCKETS = 1 << 16
#: Labelled documents that the model is fitted on.
SAMPLE_SIZE = 6000
EPOCHS = 10
#: Features without any weight that every document is averaged with, so that very short texts keep the usual odds.
NEUTRAL_FEATURES = 50

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: Documents stay if label 1 is at least this likely.
MIN_PROBABILITY = 0.4

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class QualityModel:
    """Weight of each bucket, and the line that turns a document's average weight into calibrated log-odds."""

    weights: np.ndarray
    slope: float
    base: float

    def probability(self, found: np.ndarray) -> float:
        """Of label 1, for a document with these features."""
        average = self.weights[found].sum(dtype=float) / (len(found) + NEUTRAL_FEATURES)
        return float(1 / (1 + np.exp(-np.clip(self.slope * average + self.base, -500, 500))))


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in them, symbols, repeated lines, and words inside repeated five-word windows.

    Windows are compared by 64-bit hashes of their words.
    """
    data = as_bytes(text)
    starts = word_starts(data)
    in_words = int(np.count_nonzero(((data & 0xC0) != 0x80) & ~WHITE[data]))
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    runs = windows(word_hashes(data, starts), REPEAT_WINDOW)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    covered = np.zeros(len(starts), dtype=bool)
    repeated = np.concatenate([order[1:][same], order[:-1][same]])
    for i in range(REPEAT_WINDOW):
        covered[repeated + i] = True
    return len(starts), in_words, int(_SYMBOLS[data].sum()), len(lines) - len(set(lines)), int(covered.sum())


def fit(rows: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 7) -> QualityModel:
    """Logistic regression on four rows in five; the other fifth calibrates its output."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    learn, check = order[len(rows) // 5 :], order[: len(rows) // 5]
    weights, steps = np.zeros(BUCKETS), EPOCHS * len(learn)
    for step in range(steps):
        label, found, shares = rows[learn[step % len(learn)]]
        odds = shares @ weights[found]
        error = label - 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        weights[found] += 300 * (1 - step / steps) * error * shares
    output = np.array([rows[i][2] @ weights[rows[i][1]] for i in check])
    labels = np.array([rows[i][0] for i in check], float)
    if len(set(labels)) < 2:
        return QualityModel(weights, 1.0, 0.0)
    # Targets short of 0 and 1 keep the line finite where the classes separate perfectly.
    good = labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    design, line = np.column_stack([output / (output.std() or 1), np.ones(len(output))]), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ line, -500, 500)))
        curvature = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        line += np.linalg.solve(curvature, design.T @ (target - chance) - 1e-3 * line)
    return QualityModel(weights, float(line[0] / (output.std() or 1)), float(line[1]))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", size: int = SAMPLE_SIZE,
          id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit on about ``size`` labelled documents; without labels every document is good with probability 0.5."""
    rows = labelled_features(docs, labels, label_col, size, BUCKETS, False, id_col, text_col)
    return fit(rows) if len(rows) > 1 else QualityModel(np.zeros(BUCKETS), 1.0, 0.0)


def apply_rules(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the statistics, ``base_failed``, ``probability`` and ``kept`` of every document.

    A null text has no words and fails the fixed rules.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("the text"))
    columns = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, probability double, kept boolean"
    )
    schema = StructType([source.schema[0], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def judge(text: str) -> tuple:
        counts = text_statistics(text)
        failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]
        probability = model.probability(features(text, BUCKETS))
        return *counts, failed, probability, not failed and probability >= MIN_PROBABILITY

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "the text"):
            rows = zip(*map(judge, texts(batch, "the text")))
            columns = [pa.array(c, f.type) for c, f in zip(rows, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=arrow)

    return source.mapInArrow(run, schema)
