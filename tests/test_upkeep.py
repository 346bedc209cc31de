"""Keeping an index and its answers up to date: nothing that is still good is made anew."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark import cloudpickle
from kedai.models.embedders import HashingEmbedder
from kedai.plans import  jobs
from kedai.plans.common import VenueData

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NoModel(HashingEmbedder):
    """A model that must not be called."""

    def embed(self, texts):
        raise AssertionError("the model was called")


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_retry_answers_only_questions_whose_latest_attempt_failed(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    v = VenueData(spark, folder)
    latest, failures = {}, {}
    for a in v.answers.select("query_id", "attempt", "generated_at", "answer_id", "error_kind").collect():
        latest[a[0]] = max(latest.get(a[0], a), a, key=lambda r: r[1:4])
        failures[a[0]] = failures.get(a[0], 0) + (a[4] is not None)
    known = {r[0] for r in v.questions.select("query_id").collect()}
    want = {q: (a[1] + 1, a[4], failures[q]) for q, a in latest.items() if a[4] is not None and q in known}
    rows = jobs.retry_failed_answers(spark, folder).collect()
    assert {r["query_id"]: (r["attempt"], r["last_error"], r["failures"]) for r in rows} == want
    assert len(rows) == len(want) > 0
    assert all((r["answer"] is not None) == (r["status"] == "ok") and r["error_kind"] is None for r in rows)
