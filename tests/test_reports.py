"""Reports and merged tables against plain Python over the same rows."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from kedai.config import DEFAULT
from kedai.plans import jobs
from kedai.plans.common import VenueData


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def tables(spark, folder):
    return VenueData(spark, folder)


@pytest.fixture(scope="module")
def requests(tables):
    """Each request once, by id."""
    return {r["request_id"]: r for r in tables.requests.collect()}


@pytest.fixture(scope="module")
def decisions(spark, folder):
    return {r["request_id"]: r for r in jobs.usage_guard(spark, folder).collect()}


def test_daily_usage_and_most_denied_clients(spark, folder, requests, decisions):
    want, denied, total = defaultdict(Counter), Counter(), Counter()
    for i, d in decisions.items():
        want[d["client"], requests[i]["ts"].date()][d["reason"]] += 1
        denied[d["client"]] += not d["allowed"]
        total[d["client"]] += 1
    got = {(r["client"], r["day"]): r for r in jobs.client_daily_usage(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        n = want[key]
        assert (r["requests"], r["ok"], r["minute_denied"], r["daily_denied"]) == (sum(n.values()), n["ok"], n["minute"], n["daily"])
    ranked = sorted((-n, c.encode(), c) for c, n in denied.items() if n)[:10]
    top = jobs.top_denied_clients(spark, folder).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [(i + 1, c, -n, total[c]) for i, (n, _, c) in enumerate(ranked)]


def test_gate_status(spark, folder, requests):
    rows = jobs.request_gate_status(spark, folder).collect()
    assert len(rows) == len(requests)
    for r in rows:
        text = requests[r["request_id"]]["question"]
        if text is not None and len(text) > DEFAULT.max_question_length:
            assert (r["status"], r["reason"]) == ("too_long", None)
        elif r["reason"] != "ok":
            assert r["status"] == "denied" and r["reason"] in ("minute", "daily")
        else:
            assert r["status"] == ("accepted" if (text or "").strip() else "empty")


def test_hourly_counts(spark, folder, requests, decisions):
    want = Counter((decisions[i]["client"], r["ts"].replace(minute=0, second=0, microsecond=0)) for i, r in requests.items())
    rows = jobs.hourly_request_counts_stream(spark, folder).collect()
    assert {(r["client"], r["window_start"]): r["requests"] for r in rows} == want and len(rows) == len(want)


def test_injections_by_day(spark, folder, tables, requests):
    texts = [(r["asked_at"].date(), "question", r["question"]) for r in tables.questions.collect()]
    texts += [(r["ts"].date(), "request", r["question"]) for r in requests.values()]
    want = Counter(
        (day, origin, i + 1) for day, origin, text in texts if text is not None
        for i, pattern in enumerate(DEFAULT.injection_patterns) if re.search(pattern, text.lower()))
    rows = jobs.injection_daily_counts(spark, folder).collect()
    assert {tuple(r)[:3]: r["texts"] for r in rows} == want


def test_outcomes_by_day_and_prompts(spark, folder, tables):
    status = {r["query_id"]: r["status"] for r in jobs.validate_questions(spark, folder).collect()}
    route = {r["query_id"]: r["route"] for r in jobs.route_fallbacks(spark, folder).collect()}
    want, asked = Counter(), {}
    for q in tables.questions.collect():
        i = q["query_id"]
        asked[i] = q["question"]
        outcome = status[i] if status[i] != "ok" else "not_embedded" if q["embedding"] is None else route[i]
        want[q["asked_at"].date(), outcome] += 1
    assert {tuple(r)[:2]: r["questions"] for r in jobs.fallback_summary(spark, folder).collect()} == want

    contexts = {r["query_id"]: r["context"] for r in jobs.assemble_context(spark, folder).collect()}
    prompts = {r["query_id"]: r["messages"] for r in jobs.build_prompts(spark, folder).collect()}
    assert prompts.keys() == {i for i, r in route.items() if r == "generate"}
    for i, (system, user) in prompts.items():
        assert (system["role"], system["content"], user["role"]) == ("system", DEFAULT.system_prompt, "user")
        before, between, after = re.split(r"\{context\}|\{question\}", DEFAULT.user_template)
        assert user["content"] == before + contexts[i] + between + asked[i] + after


def test_backfill_keeps_stored_vectors(spark, folder, tables):
    stored = {r["query_id"]: r["embedding"] for r in tables.questions.collect() if (r["question"] or "").strip()}
    rows = jobs.question_embedding_backfill(spark, folder).collect()
    assert {r["query_id"] for r in rows} == stored.keys() and len(rows) == len(stored)
    for r in rows:
        assert r["filled"] == (stored[r["query_id"]] is None)
        assert len(r["embedding"]) == 64 if r["filled"] else r["embedding"] == stored[r["query_id"]]


def test_distance_quantiles_are_near_their_ranks(spark, folder):
    best = sorted(r["score"] for r in jobs.similarity_topk(spark, folder, k=1).collect())
    for q, value in jobs.nearest_distance_quantiles(spark, folder).collect():
        below, upto = sum(x < value for x in best), sum(x <= value for x in best)
        assert below - 0.01 * len(best) <= q * len(best) <= upto + 0.01 * len(best)
