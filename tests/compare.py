"""Order-insensitive comparison of Spark and DuckDB results, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
from pyspark.sql import Row

REL_TOL = 1e-9
ABS_TOL = 1e-9


def normalize(v):
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(v):
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    if isinstance(v, float):
        return ("f", round(v, 6))
    if v is None:
        return ("", "")
    return (type(v).__name__, v)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return sorted((normalize(tuple(r[c] for c in columns)) for r in df.select(*columns).collect()), key=_sort_key)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((normalize(tuple(row[i] for i in idx)) for row in res.fetchall()), key=_sort_key)


def diff(got, want, limit: int = 5) -> list:
    """Up to ``limit`` mismatches between two sorted row lists ([] when equal)."""
    out = []
    if len(got) != len(want):
        out.append(f"row count {len(got)} != {len(want)}")
    for a, b in zip(got, want):
        if not close(a, b):
            out.append((a, b))
            if len(out) >= limit:
                break
    return out
