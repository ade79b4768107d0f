"""Each job against the SQL beside its code, run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import os

import pytest

from larder.cli import JOBS as ALL_JOBS

from .helpers import duck_rows, same_rows

LIBRARY = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "larder")


def _sql_files():
    return {os.path.splitext(os.path.basename(p))[0]: p
            for p in glob.glob(os.path.join(LIBRARY, "**", "*.sql"), recursive=True)}


JOBS = {name: ALL_JOBS[name] for name in _sql_files()}


def test_every_sql_file_has_a_job():
    assert set(_sql_files()) <= set(ALL_JOBS)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, tables, name):
    base = os.path.join(data_root, tables)
    with open(_sql_files()[name], encoding="utf-8") as fh:
        expected = duck_rows(base, fh.read())
    got = [tuple(r) for r in JOBS[name](spark, base).collect()]
    assert same_rows(got, expected), name
