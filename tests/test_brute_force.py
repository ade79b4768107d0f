"""Queries without a SQL statement, checked against plain-Python versions on the sf0.01 tables."""

from __future__ import annotations

import csv
import re

from larder.plans import catalog, tutorial
from tests.test_rules import python_key_rule


def test_headerless_csv_matches_python_csv(spark, data_root):
    base = f"{data_root}/sf0.01"
    lines = spark.read.parquet(f"{base}/brewery_line.parquet").select("file_name", "line_no", "text").collect()
    expected = []
    for line in lines:
        fields = next(csv.reader([line.text]))[:5]
        fields += [None] * (5 - len(fields))
        expected.append(tuple(f if f != "" else None for f in fields))
    got = [tuple(r) for r in tutorial.csv_scan_headerless(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_barcode_groups_match_union_find(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{base}/branded_food.parquet").select("fdc_id", "gtin_upc").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_code = {}
    for r in rows:
        key = python_key_rule(r.fdc_id)
        code = re.sub(r"^0+", "", r.gtin_upc.strip()) if r.gtin_upc is not None else ""
        if key is None or code == "":
            continue
        by_code.setdefault(code, set()).add(key)
    for keys in by_code.values():
        keys = sorted(keys)
        for k in keys[1:]:
            a, b = find(keys[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for k in {k for ks in by_code.values() for k in ks}:
        members.setdefault(find(k), []).append(k)
    expected = sorted((k, min(g), len(g)) for g in members.values() if len(g) >= 2 for k in g)
    got = sorted(tuple(r) for r in catalog.gtin_duplicate_groups(spark, base).collect())
    assert got == expected
