"""Comparison helpers for tests: rows as multisets, floats within a relative tolerance."""

from __future__ import annotations

import collections
import datetime
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _shape(row):
    return tuple("<f>" if isinstance(x, float) else repr(x) for x in row)


def same_rows(left, right, rel=1e-7) -> bool:
    """True when two row lists are equal as multisets, floats compared with a relative tolerance."""
    a = collections.Counter(tuple(_norm(x) for x in r) for r in left)
    b = collections.Counter(tuple(_norm(x) for x in r) for r in right)
    if a == b:
        return True
    ra, rb = list((a - b).elements()), list((b - a).elements())
    if len(ra) != len(rb):
        return False
    def order(r):
        return _shape(r), [x for x in r if isinstance(x, float)]

    ra.sort(key=order)
    rb.sort(key=order)
    for x, y in zip(ra, rb):
        if _shape(x) != _shape(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and not math.isclose(u, v, rel_tol=rel, abs_tol=1e-9):
                return False
    return True


def duck_rows(tables_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every Parquet table of ``tables_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con.execute(sql).fetchall()
