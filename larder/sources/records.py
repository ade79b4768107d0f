"""Large CSV files whose quoted fields may hold line breaks, read by many tasks.

A line break ends a record when the quotes before it pair up.  A task that starts
in the middle of a file can't know that, so it counts quotes from its own start
and keeps the lines under both readings.  The counts of all splits, one row each,
then tell which reading holds, and only records of several lines are put together.
Files in which every line is a record, as most tables of numbers are, go to Spark's own
reader.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.session import checkpoint, small_table
from larder.sources.files import READ_CSV_OPTIONS


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with their number in the split, whether the quotes before and in them are odd, and how many
    lines up to them follow an odd number of quotes."""
    split, quotes, lines, after_odd = None, 0, 0, 0
    for batch in batches:
        line, file, start = batch.columns
        count = pc.fill_null(pc.count_substring(line, '"'), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        files, starts = pc.dictionary_encode(file).indices.to_numpy(), start.to_numpy()
        edges = [0, *(np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1), len(count)] if len(count) else [0]
        for a, b in zip(edges, edges[1:]):
            if (file[a].as_py(), starts[a]) != split:
                split, quotes, lines, after_odd = (file[a].as_py(), starts[a]), 0, 0, 0
            upto = quotes + count[a:b].cumsum()
            inside = (upto - count[a:b]) & 1
            number, odd_lines = lines + np.arange(1, b - a + 1), after_odd + inside.cumsum()
            yield pa.RecordBatch.from_arrays(
                [line[a:b], file[a:b], start[a:b], pa.array(number), pa.array(inside), pa.array(count[a:b] & 1), pa.array(odd_lines)],
                ["line", "file", "split", "number", "inside", "odd", "after_odd"])
            quotes, lines, after_odd = int(upto[-1]), int(number[-1]), int(odd_lines[-1])


def _splits(lines: DataFrame) -> DataFrame:
    """One row per split: its file's header, whether it starts within a field, and which record its first lines continue."""
    sizes = lines.groupBy("file", "split").agg(F.sum("odd").alias("odd"), F.max("number").alias("lines"), F.max("after_odd").alias("after_odd"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("open", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2)
    starts = F.when(F.col("open") == 1, F.col("after_odd")).otherwise(F.col("lines") - F.col("after_odd"))
    last = F.last(F.when(starts > 0, F.struct(F.col("split").alias("from"), starts.alias("record"))), ignorenulls=True)
    headers = lines.where("split = 0 and number = 1").select("file", F.col("line").alias("header"), (F.col("odd") == 1).alias("broken"))
    return sizes.select("file", "split", "open", last.over(before).alias("last")).join(headers, "file")


def csv_records(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, list[str]]:
    """``header`` (first line of the file) and ``record`` (raw text of one record) of every CSV file under ``path``,
    and the different headers, of which the files of one release have one or a few.

    Files are split between tasks however large they are.  Fields in quotes may hold line breaks, commas and
    doubled quotes; a quote inside a field without quotes is not allowed.  Lines end in LF or CRLF.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    place = text.metadataColumn("_metadata")
    text = text.select("value", place["file_path"].alias("file"), place["file_block_start"].alias("split"))
    # Written once: the splits of a file may differ when it is read again.
    lines = checkpoint(text.mapInArrow(
        _numbered, "line string, file string, split long, number long, inside long, odd long, after_odd long"))
    splits = small_table(_splits(lines))
    broken = splits.where("broken").select("file").first()
    if broken:
        raise ValueError(f"line break or lone quote in the header of {broken[0]}")
    lines = lines.join(splits, ["file", "split"]).where("split > 0 or number > 1")
    whole = (F.col("inside") == F.col("open")) & (F.col("odd") == 0)
    record = F.when(F.col("open") == 1, F.col("after_odd")).otherwise(F.col("number") - F.col("after_odd"))
    parts = lines.where(~whole).withColumn("record", record).select(
        "file", "header", F.when(F.col("record") > 0, F.col("split")).otherwise(F.col("last.from")).alias("from"),
        F.when(F.col("record") > 0, F.col("record")).otherwise(F.col("last.record")).alias("record"), F.struct("split", "number", "line").alias("part"))
    joined = parts.groupBy("file", "header", "from", "record").agg(F.sort_array(F.collect_list("part"))["line"].alias("lines"))
    records = lines.where(whole).select("header", F.col("line").alias("record")).unionAll(
        joined.select("header", F.concat_ws("\n", "lines").alias("record")))
    return records, [r[0] for r in splits.select("header").distinct().collect()]


def _plain_header(spark: SparkSession, path: str | list[str]) -> str | None:
    """The header that all files share, if each of their lines is one record to any CSV reader; otherwise None."""
    text = spark.read.option("lineSep", "\n").text(path)
    place = text.metadataColumn("_metadata")
    text = text.select("value", place["file_path"].alias("file"), (place["file_block_start"] == 0).alias("top"))
    found = text.where("top").first()
    if not found:
        return None
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    # Readers skip lines of blanks, and take a carriage return for the end of a line.
    odd = (quotes % 2 == 1) | F.col("value").contains("\r") | F.col("value").rlike("^[\\x00-\\x20]+$")
    at = F.when(F.col("top"), F.col("line"))
    files = text.withColumn("line", F.monotonically_increasing_id()).groupBy("file").agg(
        F.max(odd).alias("odd"), F.min(at).alias("first"), F.min(F.when(F.col("value") == found.value, at)).alias("header"))
    return None if files.where("odd or not first <=> header").first() else found.value


def read_csv_by_name(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Large CSV files as a typed table, whose columns are found by name in each file's header.

    Other columns of a file are ignored, a missing one is an error, and so is a value that doesn't fit its type.
    Nothing between commas is NULL.  A pair of quotes is empty text, and NULL in columns of other types.
    """
    def columns(header: str) -> list[str]:
        names = next(csv.reader([header.removesuffix("\r").removeprefix("﻿")]))
        missing = [f.name for f in schema if f.name not in names]
        if missing:
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        return names

    plain = _plain_header(spark, path)
    if plain is not None:
        names = columns(plain)
        options = READ_CSV_OPTIONS | {"mode": "FAILFAST", "multiLine": "false", "lineSep": "\n", "columnPruning": "false"}
        rows = spark.read.schema(", ".join(f"c{i} string" for i in range(len(names)))).options(**options).csv(path)
        return rows.select(*[_typed(f, F.col(f"c{names.index(f.name)}")).alias(f.name) for f in schema])
    records, headers = csv_records(spark, path)
    found: Column | None = None
    for header in headers or [",".join(schema.fieldNames())]:
        names = columns(header)
        ended = F.regexp_replace("record", "\r$", "") if header.endswith("\r") else F.col("record")
        row = F.from_csv(ended, ", ".join(f"c{i} string" for i in range(len(names))), READ_CSV_OPTIONS | {"mode": "FAILFAST"})
        ordered = F.struct(*[row[f"c{names.index(f.name)}"].alias(f.name) for f in schema])
        here = F.col("header") == header
        found = F.when(here, ordered) if found is None else found.when(here, ordered)
    return records.where("record not in ('', '\\r')").select(found.alias("row")).select(*[_typed(f, F.col("row")[f.name]).alias(f.name) for f in schema])


def _typed(field: T.StructField, text: Column) -> Column:
    """A text field in its declared type; text that doesn't fit stops the job, whatever the session's settings."""
    if isinstance(field.dataType, T.StringType):
        return text
    value, wrong = text.try_cast(field.dataType), F.concat(F.lit(f"malformed {field.name}: "), text)
    return F.when(value.isNotNull() | (F.coalesce(text, F.lit("")) == ""), value).otherwise(F.raise_error(wrong))
