"""Sources and sinks by round trip, and the shape of the flagship plan."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.plans import profile
from larder.sources.files import read_csv, read_csv_inferred, read_json, read_json_inferred, write_csv, write_json

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])


def test_csv_round_trip_keeps_newlines_quotes_and_blanks(spark, data_root, scratch):
    original = spark.read.schema(DOCUMENTS).parquet(f"{data_root}/sf0.001/documents.parquet")
    assert original.where(F.col("text").contains("\n")).count() > 0
    write_csv(original, scratch + "/docs")
    back = read_csv(spark, scratch + "/docs", DOCUMENTS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))
    inferred = read_csv_inferred(spark, scratch + "/docs")
    assert inferred.count() == original.count() and "doc_id" in inferred.columns


def test_nested_json_round_trip(spark, data_root, scratch):
    original = spark.read.schema(schemas.RESTAURANT_NESTED).parquet(f"{data_root}/odd/restaurant_nested.parquet")
    write_json(original, scratch + "/nested")
    back = read_json(spark, scratch + "/nested", schemas.RESTAURANT_NESTED)
    assert sorted(map(str, back.collect())) == sorted(map(str, original.collect()))
    inferred = read_json_inferred(spark, scratch + "/nested")
    assert dict(inferred.dtypes)["fields"].startswith("struct<")


def test_flagship_plan_shape(spark, data_root):
    plan = profile.profile_for_release(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(release_date), EqualTo(release_date," in plan
