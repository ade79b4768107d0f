"""Landing, warehouse publishing and chunking: reruns, failures and partial loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from larder import schemas
from larder.operators.api import id_range_chunks
from larder.sinks.landing import land_tables
from larder.sinks.warehouse import LoadValidationError, load_prefix_table, publish, read_published, \
    write_chunked_csv


def test_landing_twice_gives_no_duplicates_and_keeps_other_releases(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    lake = scratch + "/lake"
    land_tables(spark, base, lake, ("food",))
    before = spark.read.parquet(f"{lake}/food.parquet").groupBy("release_date").count().collect()
    d = max(r.release_date for r in before)
    land_tables(spark, base, lake, ("food",), release=d)
    land_tables(spark, base, lake, ("food",), release=d)
    after = spark.read.parquet(f"{lake}/food.parquet").groupBy("release_date").count().collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))
    src = spark.read.parquet(f"{base}/food.parquet").count()
    assert spark.read.parquet(f"{lake}/food.parquet").count() == src


def test_id_range_chunks(spark):
    rows = [tuple(r) for r in id_range_chunks(spark, 1105904, 1105930, 10).orderBy("chunk_start").collect()]
    assert rows == [(1105904, 1105913), (1105914, 1105923), (1105924, 1105930)]
    assert id_range_chunks(spark, 10, 5, 3).count() == 0
    with pytest.raises(ValueError):
        id_range_chunks(spark, 1, 5, 0)


@pytest.mark.parametrize("start,end,step", [(1, 1, 1), (1, 100, 7), (5, 60, 55), (0, 9, 100)])
def test_chunks_cover_each_id_once(spark, start, end, step):
    chunks = id_range_chunks(spark, start, end, step)
    ids = chunks.select(F.explode(F.sequence("chunk_start", "chunk_end")).alias("i"))
    got = sorted(r.i for r in ids.collect())
    assert got == list(range(start, end + 1))


def _food_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.WAREHOUSE_FOOD).withColumn("chunk", F.lit("FDCID_1_25"))


def test_failed_load_keeps_previous_tables(spark, scratch):
    warehouse = scratch + "/wh"
    good = _food_rows(spark, [(1, "a, \"quoted\"", "1/2/2023", " Owner", "Cat", "X", "US", 1.5, "g")])
    write_chunked_csv(good, scratch + "/good")
    first = load_prefix_table(spark, scratch + "/good", schemas.WAREHOUSE_FOOD, warehouse, "food",
                              {"ingredients": schemas.INGREDIENTS_MAX_CHARS})
    assert [tuple(r) for r in first.collect()] == [(1, "a, \"quoted\"", "1/2/2023", " Owner", "Cat", "X", "US", 1.5,
                                                     "g")]
    too_long = _food_rows(spark, [(2, "b", None, None, None, "I" * 2049, None, None, None)])
    write_chunked_csv(too_long, scratch + "/long")
    with pytest.raises(LoadValidationError):
        load_prefix_table(spark, scratch + "/long", schemas.WAREHOUSE_FOOD, warehouse, "food",
                          {"ingredients": schemas.INGREDIENTS_MAX_CHARS})
    # A malformed number in one of the files: made up for the test.
    bad = spark.createDataFrame([("3", "c", "not a number")], "fdc_id STRING, description STRING, x STRING")
    bad_rows = bad.select("fdc_id", "description", F.lit(None).cast("string").alias("p"), F.lit(None).cast("string").alias("o"),
               F.lit(None).cast("string").alias("c"), F.lit(None).cast("string").alias("i"),
               F.lit(None).cast("string").alias("m"), F.col("x").alias("servingSize"),
               F.lit(None).cast("string").alias("u"), F.lit("FDCID_3_3").alias("chunk"))
    write_chunked_csv(bad_rows, scratch + "/bad")
    with pytest.raises(LoadValidationError):
        load_prefix_table(spark, scratch + "/bad", schemas.WAREHOUSE_FOOD, warehouse, "food")
    assert [r.fdc_id for r in read_published(spark, warehouse, "food").collect()] == [1]


def test_many_small_chunk_files_are_loaded_by_few_tasks(spark, scratch):
    ids = range(1, 41)
    write_chunked_csv(spark.createDataFrame([(i, f"food {i}") for i in ids], "fdc_id INT, description STRING").select(
        "fdc_id", "description", F.format_string("FDCID_%d_%d", "fdc_id", "fdc_id").alias("chunk")), scratch + "/chunks")
    schema = "fdc_id INT, description STRING"
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.sources.parallelPartitionDiscovery.parallelism")
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], "4m")  # as much as opening one file counts by default
    try:
        loaded = load_prefix_table(spark, scratch + "/chunks", schema, scratch + "/wh", "food")
        assert [spark.conf.get(n) for n in names[1:]] == before[1:]
    finally:
        spark.conf.set(names[0], before[0])
    assert sorted(map(tuple, loaded.collect())) == [(i, f"food {i}") for i in ids]
    assert len(loaded.inputFiles()) <= 8


def test_two_tables_publish_together(spark, scratch):
    warehouse = scratch + "/wh"
    a = spark.createDataFrame([(1,)], "x INT")
    b = spark.createDataFrame([(2,)], "y INT")
    publish(spark, warehouse, {"food": a, "nutrients": b})
    publish(spark, warehouse, {"food": spark.createDataFrame([(3,)], "x INT"),
                               "nutrients": spark.createDataFrame([(4,)], "y INT")})
    assert read_published(spark, warehouse, "food").first().x == 3
    assert read_published(spark, warehouse, "nutrients").first().y == 4


def test_release_discover_ranges(spark, data_root):
    from larder.plans.releases import release_discover

    base = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in release_discover(spark, base).collect()]
    assert [r[0].isoformat() for r in rows] == ["2022-04-28"]
    assert rows[0][1].endswith("_2022-04-28.zip") and rows[0][2].endswith("_Central_csv_2022-04-28")
    assert release_discover(spark, base, "2022-04-30", "2022-04-25").count() == 0
    assert release_discover(spark, base, "2021-10-28", "2021-10-28").count() == 1


def test_empty_text_stays_apart_from_missing_text(spark, scratch):
    warehouse = scratch + "/wh"
    rows = _food_rows(spark, [(1, "", None, "", "Cat", None, "US", 1.5, "g")])
    write_chunked_csv(rows, scratch + "/csv")
    got = load_prefix_table(spark, scratch + "/csv", schemas.WAREHOUSE_FOOD, warehouse, "food").collect()
    assert [tuple(r) for r in got] == [(1, "", None, "", "Cat", None, "US", 1.5, "g")]


def test_jobs_read_the_landed_tables_and_prune_releases(spark, data_root, scratch, capsys):
    from larder.plans.profile import nutrient_profile
    from larder.sources.tables import latest_release, read_table, release_rows

    base, lake = f"{data_root}/sf0.001", scratch + "/lake"
    land_tables(spark, base, lake, ("food", "branded_food", "food_nutrient", "nutrient"))
    assert sorted(map(repr, nutrient_profile(spark, lake).collect())) == sorted(map(repr, nutrient_profile(spark, base).collect()))
    measured = read_table(spark, lake, "food_nutrient")
    release_rows(measured, latest_release(measured)).explain("formatted")
    assert "release_date" in capsys.readouterr().out.split("PartitionFilters")[1].split("\n")[0]


def test_landing_does_not_sort_the_rows_of_a_task(spark, data_root, scratch, monkeypatch):
    spark.sql("CREATE TABLE landed_plan (x INT, d INT) USING parquet PARTITIONED BY (d)")
    insert, plans = "EXPLAIN INSERT INTO landed_plan SELECT CAST(id AS INT), CAST(id AS INT) FROM range(9)", []
    write = DataFrameWriter.parquet

    def watched(self, path, *args, **options):
        plans.append(spark.sql(insert).first()[0])
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    land_tables(spark, f"{data_root}/sf0.001", scratch, ("food", "branded_food"))
    assert len(plans) == 2 and not any("Sort" in p for p in plans)
    assert "Sort" in spark.sql(insert).first()[0]
