"""Large CSV files cut at any byte give the records that a sequential reader finds."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import types as T

from larder import schemas
from larder.sinks.landing import land_csv_tables
from larder.sources.records import read_csv_by_name
from larder.sources.tables import read_table

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("amount", T.DoubleType())])


@pytest.fixture
def small_splits(spark):
    """Files are cut every 600 bytes, so some records of many lines lie in several splits."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in before:
        spark.conf.set(k, "600")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def made_up_notes(n: int) -> list[str]:
    """Invented texts with line breaks, commas and quotes in all places, and one over many splits."""
    rng = random.Random(11)
    notes = ["".join(rng.choice(['a', 'é', ',', '"', '\n', ' ', '\r\n', 'long words ']) for _ in range(rng.randint(1, 30))) for _ in range(n)]
    return notes + ['\n"\n' * 200, "\n" * 300, '"', "\n"]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_every_cut_gives_the_records_of_a_sequential_reader(spark, scratch, small_splits, end):
    rows = [(i, note, i / 8) for i, note in enumerate(made_up_notes(120))]
    for part, names in enumerate((["id", "note", "amount"], ["extra", "amount", "id", "note"])):
        with open(f"{scratch}/part{part}.csv", "w", encoding="utf-8", newline="") as f:
            out = csv.DictWriter(f, names, lineterminator=end)
            out.writeheader()
            out.writerows({"id": i, "note": t, "amount": x, "extra": "un,used"} if part else {"id": i, "note": t, "amount": x}
                          for i, t, x in rows[part::2])
        with open(f"{scratch}/part{part}.csv", encoding="utf-8", newline="") as f:
            assert [(int(r["id"]), r["note"], float(r["amount"])) for r in csv.DictReader(io.StringIO(f.read(), newline=""))] == rows[part::2]
    assert spark.read.text(scratch).rdd.getNumPartitions() > 10
    assert sorted(map(tuple, read_csv_by_name(spark, scratch, SCHEMA).collect())) == rows


def test_missing_columns_and_values_of_other_types_are_errors(spark, scratch):
    for name, text in (("none", "id,amount\n1,2\n"), ("bad", "id,note,amount\n1,x,two\n"), ("empty", "amount,id,note\n"), ("blank", ""), ("nulls", 'note,amount,id\n"",,\n,1,2\n')):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(text)
    with pytest.raises(ValueError, match="no column note"):
        read_csv_by_name(spark, f"{scratch}/none.csv", SCHEMA)
    with pytest.raises(SparkRuntimeException, match="malformed amount: two"):
        read_csv_by_name(spark, f"{scratch}/bad.csv", SCHEMA).collect()
    assert read_csv_by_name(spark, [f"{scratch}/empty.csv", f"{scratch}/blank.csv"], SCHEMA).collect() == []
    assert read_csv_by_name(spark, f"{scratch}/blank.csv", SCHEMA).collect() == []
    assert sorted(map(tuple, read_csv_by_name(spark, f"{scratch}/nulls.csv", SCHEMA).collect()), key=repr) == [(2, None, 1.0), (None, "", None)]


def test_a_release_with_other_column_order_lands_under_the_right_names(spark, scratch):
    os.mkdir(f"{scratch}/csv")
    with open(f"{scratch}/csv/food.csv", "w", encoding="utf-8") as f:
        f.write('"fdc_id","description","data_type","market","food_category_id","publication_date"\n"1","Soup, hot","branded_food","US","","2020-01-01"\n')
    land_csv_tables(spark, f"{scratch}/csv", f"{scratch}/lake", ["food"], release="2020-04-01")
    landed = read_table(spark, f"{scratch}/lake", "food").select(*schemas.FOOD.fieldNames()).first()
    assert (landed.data_type, landed.description, str(landed.release_date)) == ("branded_food", "Soup, hot", "2020-04-01")


def test_files_of_one_line_records_are_read_where_they_lie(spark, scratch, small_splits):
    """Made-up rows, one of which repeats the header; nothing is copied before it is read."""
    os.mkdir(f"{scratch}/plain")
    rows = [("id", "note")] + [(str(i), f'a "quoted", note {i} ') for i in range(200)] + [("7", ""), ("id", "note")]
    for part in range(2):
        with open(f"{scratch}/plain/{part}.csv", "w", encoding="utf-8", newline="") as f:
            csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([("note", "id")] + [r[::-1] for r in rows])
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("note", T.StringType())])
    found = read_csv_by_name(spark, f"{scratch}/plain", schema)
    assert "FileScan csv" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == sorted(rows * 2)


def test_lines_of_blanks_are_records_too(spark, scratch):
    with open(f"{scratch}/one.csv", "w", encoding="utf-8") as f:
        f.write("note\na\n  \nb\n")
    found = read_csv_by_name(spark, f"{scratch}/one.csv", T.StructType([SCHEMA["note"]]))
    assert sorted(r.note for r in found.collect()) == ["  ", "a", "b"]
