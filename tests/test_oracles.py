"""Each job with stated SQL returns exactly what that SQL returns, over two table sets.

The table sets are the small scale (sf0.01) and the odd copy, which holds
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from kedai.plans import jobs
from kedai.plans.oracles import ORACLE_SQL

from compare import diff, duck_rows, spark_rows

TABLES = ("venue_rows", "venue_vectors", "asked_questions", "draft_answers", "chat_requests", "question_vectors", "answer_citations")


def _folder(data_root: str, name: str) -> str:
    return os.path.join(data_root, name)


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_root, tables, name):
    folder = _folder(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    df = getattr(jobs, name)(spark, folder)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(_duck(folder), ORACLE_SQL[name], cols)
    assert diff(got, want) == []
