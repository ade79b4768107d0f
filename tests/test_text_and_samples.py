"""Text parsing of brewery lines, word counting, sampling, sketches and small utility jobs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from larder.operators.conform import composite_key, display_name, split_part_after
from larder.plans import catalog, tutorial
from larder.sources.text import brewery_typed, csv_scan_headerless_frame

LINES = [
    (",NAME,CITY,STATE,ID",),
    ("1,Kestrel Brewery,Briarwood, ZV,295",),
    ('2,"Pinecrest Brewing, Ltd",Ironvale, WR,178',),   # a quoted comma shifts the fields
    ("3,Short",),
    ("4,Café Ünter,Town, QP,12 ",),
    ("5,X,Y, AB,,extra,fields",),
]


def test_brewery_fields_split_at_every_comma(spark):
    rows = brewery_typed(spark.createDataFrame(LINES, "text STRING")).collect()
    assert [r.NUM for r in rows] == [None, 1, 2, 3, 4, 5]
    assert all(r.NAME is None or len(r.NAME) == 100 for r in rows)
    assert rows[1].STATE.startswith(" ZV") and rows[1].ID == 295
    assert rows[2].NAME.rstrip() == '"Pinecrest Brewing' and rows[2].CITY.rstrip() == ' Ltd"' and rows[2].ID is None
    assert rows[3].CITY is None and rows[3].ID is None
    assert rows[4].NAME.rstrip() == "Café Ünter" and rows[4].ID == 12
    assert rows[5].ID is None


def test_headerless_csv_honours_quotes(spark):
    rows = csv_scan_headerless_frame(spark.createDataFrame(LINES, "text STRING")).collect()
    assert tuple(rows[0]) == (None, "NAME", "CITY", "STATE", "ID")
    assert tuple(rows[2]) == ("2", "Pinecrest Brewing, Ltd", "Ironvale", " WR", "178")
    assert tuple(rows[3]) == ("3", "Short", None, None, None)
    assert tuple(rows[5]) == ("5", "X", "Y", " AB", None)


def test_column_helpers_give_null_without_error(spark):
    df = spark.createDataFrame([("a", None, "1 - Food Stand - x"), (None, "b", "Restaurant"), ("c", "d", None)],
                               "x STRING, y STRING, t STRING")
    rows = df.select(display_name("x", "y").alias("d"), composite_key(F.col("x"), F.col("y")).alias("k"),
                     split_part_after("t").alias("s"), F.get(F.array(F.lit(1.0)), 1).alias("g")).collect()
    assert [tuple(r) for r in rows] == [(None, None, "Food Stand", None), (None, None, None, None),
                                         ("c, d", "c_d", None, None)]


def test_word_count_keeps_case_and_punctuation(spark, data_root, scratch):
    counts = {r.word: r.occurrences for r in tutorial.word_count(spark, f"{data_root}/sf0.001", scratch).collect()}
    assert ",NAME,CITY,STATE,ID" in counts
    assert all(w and not any(c in w for c in " \t\n\r\f") for w in counts)


def test_stratified_sample_is_reproducible_and_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.1"
    a = catalog.stratified_food_sample(spark, base, seed=11)
    b = catalog.stratified_food_sample(spark, base, seed=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    bf = spark.read.parquet(f"{base}/branded_food.parquet")
    latest = bf.agg(F.max("release_date")).first()[0]
    from larder.operators.matching import keyed
    members = keyed(bf.where(F.col("release_date") == latest)).select("fdc_id", "branded_food_category").distinct()
    sizes = {r[0]: r[1] for r in members.groupBy("branded_food_category").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("branded_food_category").count().collect()}
    same = (a["fdc_id"] == members["fdc_id"]) & a["branded_food_category"].eqNullSafe(members["branded_food_category"])
    assert a.join(members, same, "left_anti").count() == 0
    for cat, n in sizes.items():
        assert abs(kept.get(cat, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_distinct_owner_sketch_is_close(spark, data_root):
    base = f"{data_root}/sf0.1"
    approx = {(r[0], r[1]): r[2] for r in catalog.distinct_owners_approx(spark, base).collect()}
    bf = spark.read.parquet(f"{base}/branded_food.parquet")
    from larder.functions.keys import normalized_text
    exact = {(r[0], r[1]): r[2] for r in bf.groupBy(
        "release_date", normalized_text("branded_food_category").alias("c")).agg(
        F.countDistinct(normalized_text("brand_owner"))).collect()}
    assert set(approx) == set(exact)
    close = [abs(approx[k] - exact[k]) <= max(1, round(0.05 * exact[k])) for k in exact]
    assert sum(close) >= 0.95 * len(close)
    assert all(abs(approx[k] - exact[k]) <= max(1, round(0.10 * exact[k])) for k in exact)


def test_rebalance_and_limit(spark, data_root):
    base = f"{data_root}/sf0.01"
    parts = {r.partition_id: r.row_count for r in tutorial.rebalance(spark, base).collect()}
    total = spark.read.parquet(f"{base}/restaurant_nested.parquet").count()
    assert sorted(parts) == [0, 1, 2, 3] and sum(parts.values()) == total
    assert max(parts.values()) - min(parts.values()) <= total // 4
    rows = catalog.limit_rows(spark, base).collect()
    food = [tuple(r) for r in spark.read.parquet(f"{base}/food.parquet").collect()]
    assert len(rows) == 10 and all(tuple(r) in food for r in rows)


def test_headerless_fields_honour_doubled_quotes_and_plain_backslashes(spark):
    from larder.sources.text import csv_scan_headerless_frame

    lines = ['1,"say ""hi"" x",b,c,5', '2,"a\\",b,c,5']
    got = csv_scan_headerless_frame(spark.createDataFrame([(x,) for x in lines], "text STRING")).collect()
    assert [tuple(r)[:3] for r in got] == [("1", 'say "hi" x', "b"), ("2", "a\\", "b")]
