"""Release jobs: scheduled runs, idempotent landing and snapshot upserts, quarantined keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from larder.plans import quality, releases
from larder.sources.tables import read_table, release_rows


def test_refresh_without_a_release_writes_nothing(spark, data_root, scratch):
    out = releases.release_report_refresh(spark, f"{data_root}/sf0.001", "2022-04-27", lake_dir=scratch + "/lake",
                                          report_dir=scratch + "/report")
    assert out.count() == 0
    assert not os.path.exists(scratch + "/lake") and not os.path.exists(scratch + "/report")


def test_refresh_twice_gives_the_same_rows_and_tables(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    first = releases.release_report_refresh(spark, base, "2022-04-28", lake_dir=scratch + "/lake",
                                            report_dir=scratch + "/r1").collect()
    second = releases.release_report_refresh(spark, base, "2022-04-28", lake_dir=scratch + "/lake",
                                             report_dir=scratch + "/r2").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    landed = spark.read.parquet(scratch + "/lake/food_nutrient.parquet")
    source = read_table(spark, base, "food_nutrient").where(F.col("release_date") == "2022-04-28")
    assert landed.count() == source.count()
    assert [r[0].isoformat() for r in landed.select("release_date").distinct().collect()] == ["2022-04-28"]


def test_snapshot_land_rerun_is_idempotent(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    a = releases.release_snapshot_land(spark, base, scratch + "/lake").collect()
    b = releases.release_snapshot_land(spark, base, scratch + "/lake").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    raw = spark.read.parquet(f"{base}/food.parquet")
    assert spark.read.parquet(scratch + "/lake/food.parquet").count() == raw.count()


def test_snapshot_upsert_is_idempotent_and_order_free(spark, data_root):
    food = read_table(spark, f"{data_root}/odd", "food")
    dates = sorted(r[0] for r in food.select("release_date").distinct().collect())
    one_by_one = None
    for d in dates:
        one_by_one = releases.upsert_snapshot(one_by_one, releases.snapshot_rows(release_rows(food, d)))
    again = releases.upsert_snapshot(one_by_one, releases.snapshot_rows(release_rows(food, dates[-1])))
    at_once = releases.snapshot_rows(food).transform(lambda rows: releases.upsert_snapshot(None, rows))
    cols = ["fdc_id", *releases.FOOD_ATTRIBUTES, "first_release", "last_release"]
    a = sorted(map(tuple, one_by_one.select(cols).collect()), key=repr)
    assert a == sorted(map(tuple, again.select(cols).collect()), key=repr)
    assert a == sorted(map(tuple, at_once.select(cols).collect()), key=repr)


def test_key_quarantine_writes_clean_integer_tables(spark, data_root, scratch):
    base = f"{data_root}/odd"
    bad = quality.food_key_quarantine(spark, base, scratch)
    clean = spark.read.parquet(scratch + "/clean/food")
    assert dict(clean.dtypes)["fdc_id"] == "int"
    rejected = spark.read.parquet(scratch + "/quarantine/food").count()
    assert clean.count() + rejected == spark.read.parquet(f"{base}/food.parquet").count()
    assert bad.where(F.col("source") == "food").agg(F.sum("bad_rows")).first()[0] == rejected


def test_range_refresh_equals_single_runs_and_can_be_split(spark, data_root, scratch):
    base, lake = f"{data_root}/sf0.001", scratch + "/lake"
    whole = releases.release_range_refresh(spark, base).collect()
    days = sorted({r.release_date for r in whole})
    assert len(days) > 1
    parts = releases.release_range_refresh(spark, base, days[1], lake_dir=lake).collect()
    parts += releases.release_range_refresh(spark, base, "2022-04-25", days[0], lake_dir=lake).collect()
    assert sorted(map(repr, whole)) == sorted(map(repr, parts))
    assert sorted(os.listdir(lake + "/reports")) == [f"release_date={d}" for d in days]
    single = releases.release_report_refresh(spark, base, days[0]).collect()
    assert sorted(repr(tuple(r)) for r in single) == sorted(repr(tuple(r)[1:]) for r in whole if r.release_date == days[0])


def test_range_without_days_writes_nothing(spark, data_root, scratch):
    out = releases.release_range_refresh(spark, f"{data_root}/sf0.001", "2022-05-01", "2022-04-01", lake_dir=scratch + "/lake")
    assert out.count() == 0 and not os.path.exists(scratch + "/lake")
