import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from kedai.llm import phrases
from kedai.llm.phrases import CountAutomaton, compose, mine_phrases, unite

WORDS = ["a", "b", "New", "york", "The", "of", "é", "\x1cx", "日本", "x\xa0y", "c"]
SEPARATORS = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", ";"]


def texts(n=60, seed=4):
    draw = random.Random(seed)
    return ["".join(draw.choice(WORDS[: draw.randint(2, 11)]) + draw.choice(SEPARATORS) for _ in range(draw.randint(0, 120))) for _ in range(n)]


def expected(rows, least=10, top=2000):
    """The phrases by counting every run in plain Python."""
    runs, found = {}, []
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                runs.setdefault(lang or "und", Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in runs.items():
        n, kept = sum(c for run, c in f.items() if len(run) == 1), []
        for run, a in f.items():
            if len(run) < 2 or a < least:
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[run[:k]] * f[run[k:]]), k, f[run[:k]], f[run[k:]]) for k in range(1, len(run)))
            longer = [c for other, c in f.items() if len(other) == 3 > len(run) and c >= least and run in pairwise(other)]
            if not any(100 * c >= 50 * a for c in longer):
                kept.append((-score, -a, " ".join(run).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 150)
    monkeypatch.setattr(phrases, "SPLIT_BYTES", 40)


@pytest.mark.parametrize("range_states", [100, 10_000_000])
def test_equals_plain_counting(spark, small_pieces, monkeypatch, range_states):
    monkeypatch.setattr(phrases.range_borders, "__defaults__", (range_states,))
    rows = [(text, lang) for lang, seed in (("en", 1), (None, 2), ("en2", 3)) for text in texts(40, seed)] + [(None, "en"), ("", "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("rank", F.lit(1)).repartition(3)
    assert sorted(map(tuple, mine_phrases(docs).collect())) == expected(rows)
    assert sorted(map(tuple, mine_phrases(docs, least=2, top=5).collect())) == expected(rows, 2, 5)


def test_scores_beyond_64_bits(spark):
    f = F.lit(3 * 10**12).cast("decimal(16,0)")
    assert spark.range(1).select(((f * f * 1_000_000).alias("squared")), (f * f).alias("product")).selectExpr("squared div product").first()[0] == 10**6


def as_counts(machine):
    return {p: w for _, names, weights in machine.paths() for p, w in zip(names.to_pylist(), weights.tolist()) if w}


def automaton(text):
    stream = phrases._Stream()
    for words in phrases._split(text.encode()):
        stream.add(words)
    return stream.count()[0]


def test_cutting_and_uniting_keeps_all_weights():
    whole = automaton(" ".join(texts(8)))
    counts = as_counts(whole)
    borders = sorted({tuple(p.split(b" ")) for p in random.Random(1).sample(sorted(counts), 12)} | {(b"missing", b"b"), (b"a", b"aa", b"a")})
    parts = [CountAutomaton.from_bytes(part.to_bytes()) for part in whole.cut(borders)]
    for part, low, high in zip(parts, [(), *borders], [*borders, (b"\xff",)], strict=True):
        assert all(low <= tuple(p.split(b" ")) < high for p in as_counts(part))
    assert as_counts(unite(parts)) == counts
    assert as_counts(unite([whole, *parts]).pruned(6)) == {p: 2 * w for p, w in counts.items() if w >= 3}


def test_composing_looks_up_weights():
    counts = as_counts(machine := automaton(" ".join(texts(5))))
    wanted = sorted(counts)[::3] + [b"not there", b"a zzz"]
    assert as_counts(compose(machine, CountAutomaton.from_paths(wanted))) == {p: counts[p] for p in wanted[:-2]}


def test_tables_without_phrases(documents):
    assert mine_phrases(documents([])).count() == 0
    assert mine_phrases(documents([None, "", "one two"])).count() == 0
