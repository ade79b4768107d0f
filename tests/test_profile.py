"""The nutrient profile and its relatives on a small hand-made release with awkward rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from larder import schemas
from larder.plans import profile
from larder.sinks.report import read_report

D1 = dt.date(2022, 4, 28)
D2 = dt.date(2022, 10, 28)


def _write(spark, base, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.mode("overwrite").parquet(f"{base}/{name}.parquet")


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("release"))
    _write(spark, base, "nutrient", [
        (1, "Protein", "G", 203.0, 1),
        (2, "Energy", "KCAL", 208.0, None),
        (3, "Energy", "kJ", 268.0, 3),
        (4, "Carbohydrate, by difference", "G", 205.0, 4),
        (5, "Iodine, I", None, 314.0, 5),
        (6, "Protein", "G", 203.5, 6),
    ])
    _write(spark, base, "food", [
        ("10", "branded_food", "a", None, "2022-01-01", D2),
        ("10", "branded_food", "a", None, "2022-01-01", D2),   # exact repeat: multiplies its measurements
        (" 11 ", "branded_food", "b", None, None, D2),
        ("12a", "branded_food", "c", None, None, D2),          # unusable key: dropped
        ("13", "foundation_food", "d", 4, None, D2),           # no brand row: NULL category
        ("10", "branded_food", "a", None, None, D1),
    ])
    _write(spark, base, "branded_food", [
        ("10", "Owner", None, "000123", "X", 1.0, "g", "Cereal", "US", D2),
        ("11", "Owner", None, "123", "X", 1.0, "g", "Bread", "US", D2),
        ("14", "Owner", None, "999", "X", 1.0, "g", "Candy", "US", D2),  # brand-only: never matches
        ("10", "Owner", None, "000123", "X", 1.0, "g", "Old", "US", D1),
    ])
    fn = [
        (100, 10, 203, 20.0), (101, 10, 208, 50.0), (102, 10, 268, 210.0), (103, 11, 203, 10.0),
        (104, 11, 203, None), (105, 11, 205, 100.0), (106, 13, 205, 30.0), (107, 14, 203, 1.0),
        (108, 10, 1001, 5.0),        # matches a nutrient id, not a number: dropped
        (109, 11, 314, 7.0),         # NULL unit: kept
        (110, 12, 203, 1.0),         # food with an unusable key
        (111, 13, 205, float("nan")),  # NaN grams: dropped
    ]
    rows = [(i, f, n, a, None, None, None, None, None, None, D2) for i, f, n, a in fn]
    rows.append((200, 10, 203, 99.0, None, None, None, None, None, None, D1))
    _write(spark, base, "food_nutrient", rows)
    _write(spark, base, "food_category", [(1, "c", "Cat")])
    return base


def test_nutrient_profile(spark, release, scratch):
    out = sorted(tuple(r) for r in profile.nutrient_profile(spark, release, report_dir=scratch + "/r").collect())
    assert out == [
        ("Carbohydrate, by difference", None, 1, 30.0, "G"),  # food-only row: NULL category; 100 G dropped
        ("Energy", "Cereal", 4, 130.0, "KCAL"),     # kcal 50 and kJ 210, each twice: one name, two units
        ("Energy", "Cereal", 4, 130.0, "kJ"),
        ("Iodine, I", "Bread", 1, 7.0, None),
        ("Protein", "Bread", 2, 10.0, "G"),
        ("Protein", "Bread", 2, 10.0, "G"),         # two nutrient rows share the name Protein
        ("Protein", "Cereal", 2, 20.0, "G"),
        ("Protein", "Cereal", 2, 20.0, "G"),
    ]


def test_report_file(spark, release, scratch):
    profile.nutrient_profile(spark, release, report_dir=scratch + "/r").count()
    files = [f for f in os.listdir(scratch + "/r") if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(scratch, "r", files[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == ",name,branded_food_category,sample_size,avg(amount) per 100g,unit_name"
    assert lines[1].startswith("0,Protein,Cereal,2,20.0,G")
    back = read_report(spark, scratch + "/r").orderBy("position").collect()
    assert [r.position for r in back] == list(range(8))
    assert [r.name for r in back] == ["Protein"] * 4 + ["Iodine, I", "Energy", "Energy",
                                                         "Carbohydrate, by difference"]


def test_by_unit_lists_each_group_once(spark, release):
    out = sorted(tuple(r) for r in profile.nutrient_profile_by_unit(spark, release).collect())
    assert ("Energy", "KCAL", "Cereal", 2, 50.0) in out and ("Energy", "kJ", "Cereal", 2, 210.0) in out
    assert ("Protein", "G", "Bread", 2, 10.0) in out
    assert len(out) == len(set(out))


def test_rollup_levels(spark, release):
    out = {(r.level, r.name, r.branded_food_category): (r.sample_size, r.avg_amount)
           for r in profile.nutrient_profile_rollup(spark, release).collect()}
    assert out[(0, None, None)][0] == 10
    assert out[(1, "Protein", None)][0] == 4 and math.isclose(out[(1, "Protein", None)][1], 50.0 / 3)
    assert out[(2, "Carbohydrate, by difference", None)] == (1, 30.0)
    assert out[(1, "Carbohydrate, by difference", None)] == (1, 30.0)


def test_category_ranking_threshold_is_strict(spark, release):
    rows = profile.category_ranking(spark, release, nutrient_name="Protein", min_samples=1).collect()
    assert sorted((r.position, r.branded_food_category) for r in rows) == [(0, "Bread"), (1, "Bread"),
                                                                          (2, "Cereal"), (3, "Cereal")]
    assert profile.category_ranking(spark, release, nutrient_name="Protein", min_samples=2).count() == 0


def test_sort_amount_desc_nan_first_null_last(spark, release, scratch):
    rows = profile.sort_amount_desc(spark, release, output_dir=scratch + "/s").orderBy("position").collect()
    amounts = [r.amount for r in rows]
    assert [r.position for r in rows] == list(range(len(rows)))
    assert amounts[-1] is None
    numbers = [a for a in amounts if a is not None]
    assert numbers == sorted(numbers, reverse=True)
    assert not any(isinstance(a, float) and math.isnan(a) for a in amounts)  # NaN grams were dropped


def test_all_releases_agrees_with_single_release(spark, release, scratch):
    every = profile.nutrient_profile_all_releases(spark, release)
    for d in (D1, D2):
        one = profile.nutrient_profile(spark, release, release=d, report_dir=f"{scratch}/{d}").collect()
        part = every.where(every.release_date == d).drop("release_date").collect()
        assert sorted(map(tuple, part)) == sorted(map(tuple, one))


def test_report_of_several_files_is_in_order(spark, release, scratch):
    from larder.operators.ordering import with_position
    from larder.sinks.report import write_report

    positioned = with_position(profile.profile_for_release(spark, release), profile.report_order())
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        write_report(positioned, scratch + "/split")
    finally:
        spark.conf.unset(merging)
    files = sorted(f for f in os.listdir(scratch + "/split") if f.endswith(".csv"))
    assert len(files) >= 2
    for f in files:
        with open(os.path.join(scratch, "split", f), encoding="utf-8") as fh:
            assert fh.readline().startswith(",name,branded_food_category")
    back = read_report(spark, scratch + "/split").orderBy("position").collect()
    assert [r.position for r in back] == list(range(positioned.count()))
