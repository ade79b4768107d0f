"""Nearest neighbours against comparing all rows, with equal points, dense and empty regions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from larder import schemas
from larder.operators.neighbours import nearest_rows


def distances_by_hand(rows, k):
    return {i: sorted(math.dist(p, q) for j, q in rows.items() if j != i)[:k] for i, p in rows.items()}


def check(got, rows, k):
    found = {}
    for r in sorted(got, key=lambda r: (r[0], r[1])):
        found.setdefault(r[0], []).append(r)
        assert math.isclose(math.dist(rows[r[0]], rows[r[2]]), r[3], abs_tol=1e-9) and r[0] != r[2]
    want = distances_by_hand(rows, k)
    assert {i for i, d in want.items() if d} == found.keys()
    for i, rs in found.items():
        assert [r[1] for r in rs] == list(range(1, len(want[i]) + 1)) and len({r[2] for r in rs}) == len(rs)
        assert all(math.isclose(r[3], d, abs_tol=1e-9) for r, d in zip(rs, want[i]))


@pytest.mark.parametrize("n, cell", [(900, 40), (900, 4000), (7, 40), (1, 40), (0, 40)])
def test_equals_comparing_all_rows(spark, n, cell):
    rng = random.Random(n)
    spots = [lambda: (0.0, 0.0, 0.0), lambda: tuple(rng.uniform(0, 100) for _ in range(3)), lambda: (0.0, 0.0, rng.uniform(0, 100)),
             lambda: tuple(50 + rng.uniform(0, 0.01) for _ in range(3)), lambda: tuple(float(rng.randrange(4)) for _ in range(3)), lambda: (-3.0, 99.0, -0.0)]
    rows = {i * 7: rng.choice(spots)() for i in range(n)}
    table = spark.createDataFrame([(i, *p) for i, p in rows.items()], "food long, a double, b double, c double")
    check([tuple(r) for r in nearest_rows(table, "food", ["a", "b", "c"], 5, cell).collect()], rows, 5)
