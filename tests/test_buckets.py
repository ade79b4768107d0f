"""Bucketed landing: the same profile, without moving measurements to join them with their foods."""

from __future__ import annotations

import datetime as dt

import pytest

from larder import schemas
from larder.plans.profile import profile_for_release, profile_from_buckets
from larder.sinks.buckets import CATALOG, MEASUREMENTS, food_buckets, land_by_food
from larder.sinks.warehouse import LoadValidationError, read_chunk_prefix
from larder.sources.tables import read_table
from tests.helpers import same_rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_profile_is_the_same_and_measurements_stay_where_they_are(spark, data_root, scratch, tables):
    base = f"{data_root}/{tables}"
    land_by_food(spark, base, scratch, buckets=64)
    land_by_food(spark, base, scratch, release=dt.date(2022, 4, 28), buckets=64)
    assert food_buckets(spark, scratch, MEASUREMENTS).count() == read_table(spark, base, "food_nutrient").where("release_date is not null").count()
    nutrient = read_table(spark, base, "nutrient")
    for day in (None, "2022-04-28"):
        assert same_rows(profile_from_buckets(spark, scratch, nutrient, day).collect(), profile_for_release(spark, base, day).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts, foods = (food_buckets(spark, scratch, t) for t in (MEASUREMENTS, CATALOG))
        plan = facts.where("release_date = '2022-04-28'").join(foods.where("release_date = '2022-04-28'"), "fdc_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_other_files_among_the_chunks_are_an_error(spark, scratch):
    for name in ("a.csv", "b.txt"):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as f:
            f.write("x\n1\n")
    with pytest.raises(LoadValidationError, match="b.txt"):
        read_chunk_prefix(spark, scratch, schemas.WAREHOUSE_FOOD)
