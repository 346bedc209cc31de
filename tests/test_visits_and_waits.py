"""Streams give what a batch run gives, whatever the deliveries and restarts."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

import pytest
from kedai.models.embedders import EmbeddingError
from kedai.models.http_embedder import HttpEmbedder, text_measures
from kedai.operators.active_clients import DailyClients
from kedai.operators.models import embed_passages
from kedai.streaming.sessions import run_client_visits
from kedai.streaming.waits import run_answer_waits

START = datetime(2026, 3, 1)
REQUEST = "request_id bigint, ts timestamp, logged_at timestamp, forwarded_for string, peer_host string, question string"
LONG = 400 * 86_400


def deliver(spark, folder, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def request(number, minutes, client="a"):
    ts = START + timedelta(minutes=minutes)
    return number, ts, ts, client, None, "made up"


def visits(df):
    return sorted((r.client, (r.session_start - START).total_seconds() / 60, (r.last_request - START).total_seconds() / 60, r.requests)
                  for r in df.collect())


def test_late_request_joins_two_visits_across_a_restart(spark, scratch):
    source, base = f"{scratch}/log", f"{scratch}/run"
    deliver(spark, source, REQUEST, [request(1, 0), request(2, 40), request(3, 70), request(4, 0, "b"), request(4, 0, "b")])
    assert visits(run_client_visits(spark, source, base)) == [("a", 0, 0, 1), ("a", 40, 40, 1), ("a", 70, 70, 1), ("b", 0, 0, 1)]
    deliver(spark, source, REQUEST, [request(5, 20), request(1, 0), request(6, 5_000)])
    joined = [("a", 0, 40, 3), ("a", 70, 70, 1), ("a", 5_000, 5_000, 1), ("b", 0, 0, 1)]
    assert visits(run_client_visits(spark, source, base)) == joined
    assert visits(run_client_visits(spark, source, base)) == joined


@pytest.mark.parametrize("answers_first", [True, False])
def test_waits_do_not_depend_on_the_order_of_arrival(spark, scratch, answers_first):
    at = lambda hours: START + timedelta(hours=hours)
    asked = [(1, at(0)), (2, at(0)), (3, at(0)), (4, at(5)), (5, at(900))]
    given = [(12, 1, at(24), None), (11, 1, at(24), None), (13, 2, at(24.001), None), (14, 3, at(1), "other"),
             (15, 4, at(4), None), (16, 4, at(6), None), (17, 4, at(7), None), (18, 99, at(800), None)]
    q, a, base = f"{scratch}/asked", f"{scratch}/given", f"{scratch}/run"
    tables = [(q, "query_id bigint, asked_at timestamp", asked),
              (a, "answer_id bigint, query_id bigint, generated_at timestamp, error_kind string", given)]
    for folder, schema, _ in tables:
        deliver(spark, folder, schema, [])
    for folder, schema, rows in reversed(tables) if answers_first else tables:
        for part in (rows[:3], rows[3:]):
            deliver(spark, folder, schema, part)
            found = run_answer_waits(spark, q, a, base, lateness_s=LONG if answers_first else 86_400)
    assert sorted(map(tuple, found.collect())) == [
        (1, True, 11, 86_400.0), (2, False, None, None), (3, False, None, None), (4, True, 16, 3_600.0), (5, False, None, None)]


def test_late_request_changes_only_its_own_day(spark, scratch):
    daily = DailyClients(spark, scratch)
    daily.add("1", spark.createDataFrame([request(1, 0), request(2, 3 * 1440, "b")], REQUEST))
    daily.add("2", spark.createDataFrame([request(3, 5, "c")], REQUEST))
    assert sorted(map(tuple, daily.active().collect())) == [(date(2026, 3, 1), 2, 2, 2), (date(2026, 3, 4), 1, 3, 3)]


def test_service_replies_are_put_in_order_and_checked(spark):
    texts = ['"quoted"\nline', "emoji 🙂 \\ end", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, content string")
    service = HttpEmbedder("", "m", "made-up key", send=text_measures)
    found = {r.id: r.embedding for r in embed_passages(docs, service).collect()}
    assert found == {i: [len(t) + 9, t.count(" ") + 1, t.count("\n")] for i, t in enumerate(texts)}
    with pytest.raises(EmbeddingError):
        embed_passages(docs, HttpEmbedder("", "m", None, send=text_measures))
    short = HttpEmbedder("", "m", "made-up key", send=lambda *call: b'{"data": [{"index": 0, "embedding": [1]}]}')
    with pytest.raises(EmbeddingError):
        short.embed(["a", "b"])
