"""Distributed operators against plain-Python brute force, including a group holding a third of the rows."""

from __future__ import annotations

import itertools
import random
import statistics

from pyspark.sql import functions as F

from larder.operators.ordering import top_k_with_ties, with_position
from larder.operators import similarity
from larder.operators.similarity import connected_components, minhash_near_pairs
from larder.operators.stats import exact_median


def _rows_with_hot_group(seed=7, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = 0 if i % 3 == 0 else rnd.randint(1, 40)     # group 0 holds a third of all rows
        v = float(rnd.choice([rnd.randint(0, 50), rnd.random() * 100]))
        rows.append((g, i, v))
    rows += [(41, 10_000, 5.0)] * 4 + [(42, 10_001, None)]   # repeated rows, a NULL value
    return rows


def test_top_k_with_ties_matches_brute_force(spark):
    rows = [r for r in _rows_with_hot_group() if r[2] is not None]
    df = spark.createDataFrame(rows, "g INT, item INT, v DOUBLE").distinct()
    got = sorted(tuple(r) for r in top_k_with_ties(df, ["g"], "v", 5, salt_buckets=8)
                 .select("g", "item", "v", "rank").collect())
    expected = []
    distinct_rows = set(rows)
    for g in {r[0] for r in distinct_rows}:
        members = [r for r in distinct_rows if r[0] == g]
        for r in members:
            rank = 1 + sum(1 for o in members if o[2] > r[2])
            if rank <= 5:
                expected.append((r[0], r[1], r[2], rank))
    assert got == sorted(expected)


def test_exact_median_matches_statistics(spark):
    rows = [r for r in _rows_with_hot_group() if r[2] is not None]
    rows += [(None, 1, 3.0), (None, 2, 4.0)]                    # NULL group key is a group
    df = spark.createDataFrame(rows, "g INT, item INT, v DOUBLE")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, _, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert abs(got[g] - statistics.median(values)) < 1e-9


def test_with_position_numbers_every_row_in_order(spark):
    rows = [(i % 17, float(i % 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "a INT, b DOUBLE").repartition(7)
    out = with_position(df, [F.col("b").desc(), F.col("a").asc()]).orderBy("position").collect()
    assert [r.position for r in out] == list(range(500))
    keys = [(-r.b, r.a) for r in out]
    assert keys == sorted(keys)


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_minhash_pairs_equal_exact_pairs(spark):
    rnd = random.Random(3)
    vocab = [f"w{i}" for i in range(60)]
    sets = {}
    base = set(rnd.sample(vocab, 20))
    for k in range(120):
        if k < 40:
            s = set(base)                                        # a large class of identical sets
        elif k < 80:
            s = set(base)
            s.discard(rnd.choice(sorted(s)))                     # near copies: Jaccard 0.95
            if k % 2:
                s.add(rnd.choice(vocab))
        else:
            s = set(rnd.sample(vocab, rnd.randint(1, 25)))
        sets[k] = s
    df = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "k INT, tokens ARRAY<STRING>")
    got = {(r.key_a, r.key_b): r.jaccard for r in minhash_near_pairs(df, "k", "tokens", 0.9).collect()}
    expected = {(a, b): _jaccard(sets[a], sets[b]) for a, b in itertools.combinations(sorted(sets), 2)
                if _jaccard(sets[a], sets[b]) >= 0.9}
    assert set(got) == set(expected)
    assert all(abs(got[p] - expected[p]) < 1e-12 for p in expected)


def test_near_pairs_of_large_groups_are_complete_and_never_shuffled(spark, monkeypatch):
    """Made-up long sets that differ in few of 90 words, so that nearly all of them are alike."""
    monkeypatch.setattr(similarity, "_BLOCK", 40)
    rnd = random.Random(8)
    vocab = [f"w{i}" for i in range(90)]
    sets = {k: set(vocab) - set(rnd.sample(vocab, rnd.randint(0, 9))) for k in range(150)}
    sets |= {k: set(rnd.sample(vocab[:12], rnd.randint(8, 12))) for k in range(150, 260)}
    df = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "k INT, tokens ARRAY<STRING>")
    pairs = minhash_near_pairs(df, "k", "tokens", 0.9)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("MapInArrow")[0]
    expected = sorted((a, b, _jaccard(sets[a], sets[b])) for a, b in itertools.combinations(sorted(sets), 2)
                      if _jaccard(sets[a], sets[b]) >= 0.9)
    assert len(expected) > 5000
    assert sorted(map(tuple, pairs.collect())) == expected


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(n, f"b{rnd.randint(0, 60)}") for n in range(200)] + [(n, f"b{n + 1000}") for n in range(200)]
    edges += [(n, "hot") for n in range(0, 200, 3)]              # one link shared by a third of the nodes
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_link = {}
    for n, link in edges:
        by_link.setdefault(link, []).append(n)
    for nodes in by_link.values():
        for n in nodes[1:]:
            ra, rb = find(nodes[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for n, _ in edges:
        expected[n] = min(m for m, _ in edges if find(m) == find(n))
    df = spark.createDataFrame(edges, "node INT, link STRING")
    got = {r.node: r.component for r in connected_components(df, "node", "link").collect()}
    assert got == expected


def test_connected_components_follow_a_long_chain(spark):
    chain = [(n, f"code{n + k}") for n in range(300) for k in (0, 1)]
    df = spark.createDataFrame(chain + [(1000, "alone"), (1001, None)], "node INT, link STRING")
    got = {r.node: r.component for r in connected_components(df.where("link is not null"), "node", "link").collect()}
    assert got == {n: 0 for n in range(300)} | {1000: 1000}
