"""Spans of releases from stored summaries, field drift of API bodies, and overlapping intervals."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

from pyspark.sql import functions as F

from larder import schemas
from larder.operators.intervals import overlapping_pairs
from larder.plans.api import payload_field_drift


def test_unknown_and_retyped_fields_are_reported(spark, scratch):
    """All bodies are made up for the test; some are deliberately broken."""
    bodies = [(1, '{"a": 1, "b": {"c": [1, "x", {"d": null}]}}'), (1, '{"a": 2}'), (2, '{"a": "2", "a b": true, "": []}'), (2, '{"a": NaN}'),
              (2, '{"a": 1'), (2, "[1]"), (2, None), (3, '{"a": ' + "9" * 5000 + "}"), (3, '{"b": {}, "b": {}}'), (3, "[" * 100_000)]
    rows = [(i, dt.datetime(2030, 1, day, 23, 59), 500, b) for i, (day, b) in enumerate(bodies)]
    table = spark.createDataFrame(rows, "request_id long, fetched_at timestamp, status int, payload string")
    for f in schemas.API_PAYLOAD:
        if f.name not in table.columns:
            table = table.withColumn(f.name, F.lit(None).cast(f.dataType))
    table.write.parquet(f"{scratch}/api_payload.parquet")
    got = sorted((r.fetch_date.day, r.path, r.json_type, r.bodies, r.is_new) for r in payload_field_drift(spark, scratch, f"{scratch}/lake").collect())
    assert got == [
        (1, "a", "number", 2, True), (1, "b", "object", 1, True), (1, "b.c", "array", 1, True), (1, "b.c[]", "number", 1, True),
        (1, "b.c[]", "object", 1, True), (1, "b.c[]", "string", 1, True), (1, "b.c[].d", "null", 1, True),
        (2, "", "array", 1, True), (2, "a", "string", 1, True), (2, "a b", "boolean", 1, True),
        (3, "a", "number", 1, False), (3, "b", "object", 1, False)]
    landed = spark.read.parquet(f"{scratch}/lake")
    assert landed.count() == len(bodies)
    assert [r[0] for r in landed.select(F.try_variant_get("body", "$.b.c[1]", "string").alias("x")).dropna().collect()] == ["x"]


def test_overlaps_equal_comparing_all_intervals(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        low = rng.choice([5.0, rng.uniform(0, 100), float(rng.randrange(10))])
        rows.append((i, rng.choice([1, 2, None]), low, low + rng.choice([0.0, 1.0, rng.uniform(0, 3), 200.0])))
    table = spark.createDataFrame(rows, "id int, year int, low double, high double")
    got = [tuple(sorted((r.a.id, r.b.id))) for r in overlapping_pairs(table, "year", "low", "high", bins=9).collect()]
    want = {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3]}
    assert len(got) == len(set(got)) and set(got) == want
