"""The amount limits, the food key rule and the count-and-mean aggregate on small hand-made rows."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.keys import food_key, keep_amount
from larder.operators.api import parsed
from larder.operators.profile import summarize

AMOUNT_SCHEMA = "fdc_id INT, name STRING, amount DOUBLE, unit_name STRING"


def _kept(spark, rows):
    df = spark.createDataFrame(rows, AMOUNT_SCHEMA)
    return [tuple(r) for r in df.where(keep_amount("amount", "unit_name")).collect()]


def test_limits_apply_to_their_own_unit_only(spark):
    rows = [(31, "Starch", 250.0, "G"), (32, "Starch", 62.5, "G"), (33, "Sodium", 140_000.0, "MG"), (34, "Sodium", 820.0, "MG"),
            (35, "Selenium", 140_000.0, "UG"), (36, "Energy", 3_700.0, "kJ")]
    assert {r[0] for r in _kept(spark, rows)} == {32, 34, 35, 36}


def test_limit_edges(spark):
    dropped = [(1, "a", 100.0, "G"), (2, "a", 100000.0, "MG"), (3, "a", float("nan"), "G"),
               (4, "a", float("nan"), "MG")]
    kept = [(5, "a", None, "G"), (6, "a", 500.0, None), (7, "a", 500.0, "g"), (8, "a", -1.0, "G"),
            (9, "a", 100000.0, "mg"), (10, "a", None, None)]
    out = {r[0] for r in _kept(spark, dropped + kept)}
    assert out == {5, 6, 7, 8, 9, 10}


def _keys(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "fdc_id STRING")
    return [r[0] for r in df.select(food_key("fdc_id")).collect()]


def test_key_edge_cases(spark):
    assert _keys(spark, [" 12 ", "+12", "12.7", "007", ".5", "12.", "-3.9", "12\n", "\t5"]) == \
        [12, 12, 12, 7, 0, 12, -3, 12, 5]
    assert _keys(spark, ["", None, "1e3", "1.2.3", "2147483648", "12a", '101847"', ".", "+", "1 2"]) == \
        [None] * 10


def python_key_rule(text):
    """Plain-Python statement of the key rule."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t, flags=re.ASCII):
        return None
    sign = "-" if t.startswith("-") else ""
    digits = re.match(r"[+-]?(\d*)", t).group(1) or "0"
    value = int(sign + digits)
    return value if -(2 ** 31) <= value < 2 ** 31 else None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-. a\n", max_size=12), min_size=1, max_size=30))
def test_key_rule_matches_python_version(spark, texts):
    assert _keys(spark, texts) == [python_key_rule(t) for t in texts]


COUNT_SCHEMA = "name STRING, amount DOUBLE, branded_food_category STRING"


def _summary_any(spark, rows):
    return [tuple(r) for r in summarize(spark.createDataFrame(rows, COUNT_SCHEMA)).collect()]


def _summary(spark, rows):
    return sorted(_summary_any(spark, rows))


def test_summarize_groups_by_name_and_category(spark):
    rows = [("Fibre", 2.5, "Soups"), ("Fibre", 4.0, "Soups"), ("Fibre", 8.5, "Soups"), ("Fibre", 1.0, "Snacks"),
            ("Zinc", 0.25, "Soups"), ("Zinc", 0.75, None), ("Zinc", 1.25, None)]
    assert sorted(_summary_any(spark, rows), key=repr) == sorted(
        [("Fibre", "Soups", 3, 5.0), ("Fibre", "Snacks", 1, 1.0), ("Zinc", "Soups", 1, 0.25), ("Zinc", None, 2, 1.0)], key=repr)


def test_summarize_counts_null_amounts_but_skips_them_in_the_mean(spark):
    out = _summary(spark, [("A", 10.0, "X"), ("A", None, "X"), ("B", None, None), ("B", None, None)])
    assert out[0] == ("A", "X", 2, 10.0)
    assert out[1][:3] == ("B", None, 2) and out[1][3] is None


def test_nan_mean_stays_nan(spark):
    out = _summary(spark, [("A", float("nan"), "X"), ("A", 1.0, "X")])
    assert out[0][2] == 2 and math.isnan(out[0][3])


def test_keep_amount_is_never_null(spark):
    df = spark.createDataFrame([(None, None), (1.0, None), (None, "G")], "amount DOUBLE, unit_name STRING")
    assert [r[0] for r in df.select(keep_amount("amount", "unit_name")).collect()] == [True, True, True]
    assert df.where(F.lit(True)).count() == 3


def test_stable_mean_does_not_depend_on_row_order(spark):
    import random
    from fractions import Fraction

    from larder.functions.keys import stable_mean

    rnd = random.Random(9)
    values = [rnd.uniform(-1e6, 1e6) * 10 ** rnd.randint(-6, 0) for _ in range(5000)]
    means = set()
    for seed in range(4):
        shuffled = values[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame([(v,) for v in shuffled], "x DOUBLE").repartition(7 + seed)
        means.add(df.agg(stable_mean("x")).first()[0])
    assert len(means) == 1
    exact = float(sum(map(Fraction, values)) / len(values))
    assert math.isclose(means.pop(), exact, rel_tol=1e-12)
    odd = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x DOUBLE").agg(stable_mean("x")).first()[0]
    assert math.isnan(odd)
    big = spark.createDataFrame([(1.0,), (float("inf"),)], "x DOUBLE").agg(stable_mean("x")).first()[0]
    assert big == float("inf")
    assert spark.createDataFrame([(None,)], "x DOUBLE").agg(stable_mean("x")).first()[0] is None
    for values in ([1.23456789e-9, 4e-13], [1e21, 3e21, 2.5], [7e14, -2e16, 0.1]):
        mean = spark.createDataFrame([(v,) for v in values], "x DOUBLE").agg(stable_mean("x")).first()[0]
        assert math.isclose(mean, math.fsum(values) / len(values), rel_tol=1e-12)


def test_usable_bodies_hold_an_id_of_32_bits_and_are_parsed_for_one_condition(spark):
    # Bodies made up for the test, most of them unusable on purpose.
    bodies = {
        '{"fdc_id": 2147483647}': True, '{"fdc_id": 2147483648}': False, '{"fdc_id": -2147483648}': True,
        '{"fdc_id": 7, "servingSize": "many", "nutrients": 3}': True, '{"fdc_id": 99999999999999999999}': False,
        '{"fdc_id": 1.5}': False, '{"fdc_id": "7"}': False, '{"fdc_id": null}': False, "{}": False, '[{"fdc_id": 7}]': False,
        '{"fdc_id": 7': False, "": False, None: False}
    rows = [(i, 1, 25, 7, None, status, body) for i, (body, status) in enumerate((b, s) for b in bodies for s in (200, 404, None))]
    fetches = spark.createDataFrame(rows, schemas.TABLES["api_payload"])
    got = {(r.payload, r.status): r.usable for r in parsed(fetches).collect()}
    assert got == {(b, s): usable and s == 200 for b, usable in bodies.items() for s in (200, 404, None)}
    plan = parsed(fetches).where("usable")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2  # for the condition, and for the rows that meet it
