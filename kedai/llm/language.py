"""Language identification by a mixture of language models.

Every language has likelihoods of hashed byte n-grams.  A document is taken for
a mixture of languages.  Expectation-maximisation estimates the proportions,
and a language joins the mixture only if the likelihood gains more than a
penalty for the extra parameter.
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
from kedai.llm.samples import balanced_sample, held_out
from kedai.session import ship_package

UNKNOWN = "und"
#: Training documents of each language.
SAMPLE_PER_LANGUAGE = 1000
BUCKETS = 1 << 14
GRAM = 4
#: Added to the count of every n-gram of every language.
SMOOTHING = 0.5
#: Gain in log-likelihood that a further language must bring, for each unit of the log of the text's length.
PENALTY = 2.0 * GRAM
STEPS = 30

#: Bytes as the models see them: ASCII letters in lower case, other ASCII characters as a blank.
_FOLDED = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(128)] + [*range(128, 256)], np.uint32)


@dataclass(frozen=True)
class LanguageModels:
    """``likelihoods`` has a row for each n-gram bucket and a column for each language."""

    languages: tuple[str, ...]
    likelihoods: np.ndarray


def gram_counts(text: str) -> np.ndarray:
    """How often each bucket's n-grams occur; those that start with a blank but hold no letter do not count."""
    data = _FOLDED[np.frombuffer(text.lower().encode(), np.uint8)]
    data = data[(data != 32) | (np.roll(data, 1) != 32)] if len(data) else data
    if len(data) < GRAM:
        data = np.concatenate([data, np.full(GRAM - len(data), 32, np.uint32)])
    count = len(data) - GRAM + 1
    mixed = np.zeros(count, np.uint32)
    for i in range(GRAM):
        mixed = (mixed ^ data[i : i + count]) * np.uint32(0x01000193)
    return np.bincount((mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1), minlength=BUCKETS)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModels:
    """N-gram likelihoods from about ``per_language`` whole documents of each language, none of them held out."""
    ship_package(docs.sparkSession)
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        ~held_out(F.col("id")) & (F.length("text") > 0)
    )
    sample = balanced_sample(known, "lang", "id", per_language).select("lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in by_size(batches, "text"):
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch, "text")):
                totals[lang] = totals.get(lang, 0) + gram_counts(text)
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "bucket": found, "n": total[found]})

    rows = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n")).collect()
    languages = tuple(sorted({row[0] for row in rows}))
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    for lang, bucket, n in rows:
        counts[bucket, languages.index(lang)] += n
    return LanguageModels(languages, counts / counts.sum(axis=0))


def mixture(counts: np.ndarray, likelihoods: np.ndarray) -> np.ndarray:
    """The proportion of each language in a text with these n-gram counts."""
    used = np.flatnonzero(counts)
    weight, given = counts[used].astype(float), likelihoods[used]
    total = weight.sum()
    shares = np.zeros(likelihoods.shape[1])
    best = int(np.argmax(weight @ np.log(given)))
    shares[best] = 1.0
    density = given[:, best]
    price = PENALTY * np.log1p(total)
    while True:
        # The likelihood is concave in the proportions, so this is the most that any change can add to it.
        gain = (weight / density) @ given - total
        added = int(np.argmax(np.where(shares > 0, -np.inf, gain)))
        if shares[added] > 0 or gain[added] <= price:
            return shares
        chosen = np.flatnonzero(shares).tolist() + [added]
        part = given[:, chosen]
        trial = np.full(len(chosen), 1 / len(chosen))
        for _ in range(STEPS):
            trial = trial * ((weight / (part @ trial)) @ part) / total
        new = part @ trial
        if weight @ np.log(new / density) <= price:
            return shares
        shares = np.zeros_like(shares)
        shares[chosen], density = trial, new


def mixture_fit(counts: np.ndarray, likelihoods: np.ndarray, shares: np.ndarray) -> float:
    """Mean log of how much likelier the mixture makes the text's n-grams than chance does."""
    used = np.flatnonzero(counts)
    return float(counts[used] @ np.log(likelihoods[used] @ shares * len(likelihoods)) / counts.sum())


def identify(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text", with_fit: bool = False) -> DataFrame:
    """The id, ``lang_pred``, ``score`` and ``languages`` of every document.

    ``lang_pred`` is the language with the largest proportion, ``score`` that
    proportion, ``languages`` all languages of the mixture, largest first.  A
    null text or one without a letter is ``und`` with score 0, and so is every
    text if the models know no language.  If asked for, ``fit`` says how well
    the whole mixture explains the text: below 0 it does worse than chance.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("the text"))
    schema = StructType([source.schema[0], *StructType.fromDDL("lang_pred string, score double, languages array<string>" + ", fit double" * with_fit)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "the text"):
            rows = []
            for text in texts(batch, "the text"):
                if not models.languages or not any(map(str.isalpha, text)):
                    rows.append((UNKNOWN, 0.0, [], 0.0)[: len(arrow) - 1])
                    continue
                counts = gram_counts(text)
                shares = mixture(counts, models.likelihoods)
                ranked = [int(i) for i in np.argsort(-shares, kind="stable") if shares[i] > 0]
                row = (models.languages[ranked[0]], min(1.0, float(shares[ranked[0]])), [models.languages[i] for i in ranked])
                rows.append((*row, mixture_fit(counts, models.likelihoods, shares)) if with_fit else row)
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=arrow)

    return source.mapInArrow(run, schema)
