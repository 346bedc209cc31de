"""Model calls (batching, alignment, retries, failure replies) and the persisted index
(build, failed rebuild, open, append)."""

from __future__ import annotations

import json
import os
import sys

import pytest
from pyspark import cloudpickle

from kedai.config import DEFAULT
from kedai.models.calls import embed_batches
from kedai.models.embedders import EmbeddingError, HashingEmbedder
from kedai.operators.corpus import MissingColumnsError
from kedai.operators.models import complete_prompts, embed_passages
from kedai.plans import ingest as I

# The fake models below run on Python workers, which cannot import this test file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Recorder:
    """A fake embedding client that logs each call's size to a file and can misbehave."""

    def __init__(self, log_path: str, reverse: bool = False, short: bool = False, fail_first: int = 0):
        self.log_path, self.reverse, self.short, self.fail_first = log_path, reverse, short, fail_first
        self.name, self.dim, self.calls = "fake", 3, 0

    def __call__(self):
        return self

    def embed(self, texts):
        self.calls += 1
        with open(self.log_path, "a") as fh:
            fh.write(json.dumps(len(texts)) + "\n")
        if self.calls <= self.fail_first:
            raise RuntimeError("temporary failure")
        reply = [{"index": i, "embedding": [float(len(t)), float(i), 1.0]} for i, t in enumerate(texts)]
        if self.short:
            reply = reply[:-1]
        return list(reversed(reply)) if self.reverse else reply


def _calls(path):
    if not os.path.exists(path):
        return []
    return [json.loads(x) for x in open(path)]


def test_batches_of_32_and_no_call_for_nothing(scratch):
    log = os.path.join(scratch, "calls")
    client = Recorder(log)
    out = embed_batches(client, [f"t{i}" for i in range(70)], 32, sleep=lambda s: None)
    assert _calls(log) == [32, 32, 6] and len(out) == 70
    embed_batches(Recorder(log + "2"), [], 32)
    assert _calls(log + "2") == []


def test_replies_realigned_by_index(scratch):
    client = Recorder(os.path.join(scratch, "calls"), reverse=True)
    texts = ["a", "bbb", "cc"]
    out = embed_batches(client, texts, 32)
    assert [v[0] for v in out] == [1.0, 3.0, 2.0]


def test_retry_waits_then_succeeds(scratch):
    waits = []
    client = Recorder(os.path.join(scratch, "calls"), fail_first=2)
    out = embed_batches(client, ["x"], 32, attempts=3, base_delay=2.0, sleep=waits.append)
    assert waits == [2.0, 4.0] and len(out) == 1


def test_count_mismatch_fails_after_three_attempts(scratch):
    log = os.path.join(scratch, "calls")
    with pytest.raises(EmbeddingError):
        embed_batches(Recorder(log, short=True), ["x", "y"], 32, attempts=3, sleep=lambda s: None)
    assert _calls(log) == [2, 2, 2]


def test_spark_embedding_uses_bounded_calls(spark, scratch):
    log = os.path.join(scratch, "calls")
    docs = spark.createDataFrame([(i, f"doc {i}") for i in range(70)], "id bigint, content string").coalesce(1)
    out = embed_passages(docs, Recorder(log), DEFAULT).collect()
    assert sorted(_calls(log)) == [6, 32, 32]
    assert {r["id"]: r["embedding"][0] for r in out} == {i: float(len(f"passage: doc {i}")) for i in range(70)}


RAW = ("row_id bigint, src_file string, src_line bigint, kota string, akun_instagram string, "
       "kategori_tempat string, deskripsi string, opini string")


def raw_rows(spark, n, file="venues_b0.csv", first_id=1):
    # Made-up venue records, with a repeated row, NA tokens and odd white space.
    rows = [(first_id + i, file, i + 2, "Sleman", f"@shop{i % 3}", "Cafe", f"desc {i}  x", "NA" if i % 2 else None)
            for i in range(n)]
    return spark.createDataFrame(rows, RAW)


class Broken(HashingEmbedder):
    def embed(self, texts):
        raise RuntimeError("model down")


def test_missing_columns_are_named(spark):
    raw = raw_rows(spark, 2).withColumnRenamed("kota", "Kota")
    with pytest.raises(MissingColumnsError) as err:
        I.corpus_documents(raw, DEFAULT)
    assert "kota" in str(err.value) and "Kota" in str(err.value)
