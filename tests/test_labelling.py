"""Predicted categories: earlier ones first, words where they tell something, the commonest one otherwise."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from larder import schemas
from larder.operators.labelling import predict_labels, train_labels
from larder.plans.catalog import missing_category_predict
from larder.sources.tables import read_table

NOW, BEFORE, FIRST = dt.date(2023, 4, 20), dt.date(2022, 10, 28), dt.date(2021, 10, 28)


def branded(spark, folder, rows):
    table = spark.createDataFrame(rows, "fdc_id string, branded_food_category string, ingredients string, release_date date")
    for f in schemas.BRANDED_FOOD:
        if f.name not in table.columns:
            table = table.withColumn(f.name, F.lit(None).cast(f.dataType))
    table.write.parquet(f"{folder}/branded_food.parquet")


def test_words_tell_the_category_and_history_comes_first(spark, scratch):
    rng = random.Random(2)
    words = {"Bread": ["flour", "yeast", "rye"], "Soup": ["broth", "leek", "stock"]}
    rows = [(str(i), c if i % 9 else c.upper(), ", ".join(rng.sample(words[c], 2) + ["salt"]), NOW)
            for i in range(300) for c in [rng.choice(["Bread", "Soup", "Soup"])]]
    rows += [("1000", None, "RYE, flour", NOW), ("1001", " ", "leek; salt", NOW), ("1002", None, None, NOW), ("x", None, "rye", NOW),
             ("1003", None, "rye", NOW), (" 1003", "Old", "rye", BEFORE), ("1003", "Older", "rye", FIRST), ("1003", "New", "rye", BEFORE),
             ("1004", "Gone", "rye", BEFORE), ("1000", None, "RYE, flour", NOW), ("1005", None, "rye", NOW), ("1005 ", "Soup ", "rye", NOW)]
    branded(spark, scratch, rows)
    got = sorted(map(tuple, missing_category_predict(spark, scratch).collect()))
    assert got == [(1000, "Bread", "model"), (1001, "Soup", "model"), (1002, "Soup", "model"), (1003, "New", "history")]


def test_without_categories_nothing_is_predicted(spark, scratch):
    branded(spark, scratch, [("1", None, "rye", NOW), ("2", None, "rye", NOW), ("2", "Bread", "rye", BEFORE)])
    assert list(map(tuple, missing_category_predict(spark, scratch).collect())) == [(2, "Bread", "history")]


@pytest.mark.parametrize("telling", [True, False])
def test_hidden_labels_are_predicted_at_least_as_well_as_by_the_commonest(spark, telling):
    rng = random.Random(4)
    rows = [(i, c, [f"{c if telling and rng.random() < 0.5 else 'w'}{rng.randrange(40)}" for _ in range(8)])
            for i in range(4000) for c in [rng.choice("aaabbcd")]]
    table = spark.createDataFrame(rows, "id long, label string, tokens array<string>")
    model = train_labels(table.where("id % 10 != 3"), "id", "label", "tokens")
    hidden = {i: c for i, c, _ in rows if i % 10 == 3}
    got = {r.id: r.label for r in predict_labels(table.where("id % 10 = 3"), model, "id", "tokens").collect()}
    right = sum(got[i] == c for i, c in hidden.items()) / len(hidden)
    assert right > 0.95 if telling else right >= sum(c == "a" for c in hidden.values()) / len(hidden) - len(hidden) ** -0.5


def test_every_food_without_category_gets_one_and_a_rerun_the_same(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = sorted(map(tuple, missing_category_predict(spark, base).collect()))
    assert got == sorted(map(tuple, missing_category_predict(spark, base).collect()))
    latest = read_table(spark, base, "branded_food").where(F.col("release_date") == F.lit(NOW))
    listed = {r[0].strip() for r in latest.select("branded_food_category").dropna().collect()}
    assert got and len({r[0] for r in got}) == len(got) and all(c in listed for _, c, source in got if source == "model")
