"""Warehouse tables: chunked CSV extracts, validated loads and publishing several tables at once.

A published table lives under ``<warehouse>/<table>/load_id=<id>``.  A load
becomes visible only when a row naming it is appended to the commit log
``<warehouse>/_commits``; readers take the newest committed load.  Tables
written by a load that fails before its commit are never read, so the
previous pair stays readable, and several tables published under one load id
appear together or not at all.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.session import small_files

# CSV dialect of the chunk extracts: a header line, quotes doubled inside
# quoted fields, blanks kept.
CHUNK_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

COMMITS = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampType()),
])


class LoadValidationError(ValueError):
    """A staged load failed validation; nothing was published."""


def write_chunked_csv(df: DataFrame, path: str, label: str = "chunk") -> None:
    """Write one CSV file (with header) per id chunk, in folders named by the chunk label."""
    (df.repartition(label).write.mode("overwrite").options(**CHUNK_CSV_OPTIONS)
       .partitionBy(label).csv(path))


def read_chunk_prefix(spark: SparkSession, prefix: str, schema: T.StructType) -> DataFrame:
    """All chunk CSV files under ``prefix``, fields bound by position to ``schema``.

    Each file's header line is skipped.  ``FAILFAST`` turns a malformed value
    into an error when the rows are read, and a file of another kind is an error.
    """
    names = spark.read.option("recursiveFileLookup", "true").format("binaryFile").load(prefix).select("path")
    other = names.where("path not rlike '[.]csv([.]gz)?$'").first()
    if other:
        raise LoadValidationError(f"not a CSV file: {other[0]}")
    return (spark.read.schema(schema).options(**CHUNK_CSV_OPTIONS)
            .option("mode", "FAILFAST").option("multiLine", "true")
            .option("nullValue", "\u0001")  # keeps empty text apart from a missing field
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{csv,csv.gz}")
            .csv(prefix))


def stage_validated(df: DataFrame, staging: str, max_chars: dict[str, int] | None = None) -> DataFrame:
    """Write every column of ``df`` to ``staging`` (so every value is parsed) and check text lengths.

    Raises :class:`LoadValidationError` when a value does not parse or a text
    column is longer than allowed.  Returns the staged table.
    """
    spark = df.sparkSession
    try:
        df.write.mode("overwrite").parquet(staging)
    except Exception as exc:
        raise LoadValidationError(f"malformed value in load: {exc}") from exc
    staged = spark.read.parquet(staging)
    for column, limit in (max_chars or {}).items():
        if staged.where(F.char_length(column) > limit).limit(1).count() > 0:
            raise LoadValidationError(f"{column} longer than {limit} characters")
    return staged


def new_load_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def load_path(warehouse: str, table: str, load_id: str) -> str:
    """Folder of one table's rows in one load."""
    return f"{warehouse}/{table}/load_id={load_id}"


def commit(spark: SparkSession, warehouse: str, tables: list[str], load_id: str) -> None:
    """Make the load ``load_id`` of ``tables`` visible, all at once, by appending one commit row."""
    row = spark.createDataFrame([(load_id, sorted(tables), None)], COMMITS).withColumn(
        "committed_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").json(f"{warehouse}/_commits")


def publish(spark: SparkSession, warehouse: str, tables: dict[str, DataFrame], load_id: str | None = None) -> str:
    """Write several tables under one load id, then commit them together."""
    load_id = load_id or new_load_id()
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(load_path(warehouse, name, load_id))
    commit(spark, warehouse, list(tables), load_id)
    return load_id


def latest_commit(spark: SparkSession, warehouse: str, table: str) -> str | None:
    """The newest committed load id that contains ``table``, or None."""
    try:
        commits = spark.read.schema(COMMITS).json(f"{warehouse}/_commits")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = (commits.where(F.array_contains("tables", table))
           .agg(F.max(F.struct("committed_at", "load_id")).alias("c")).first())
    return None if row is None or row["c"] is None else row["c"]["load_id"]


def read_published(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    load_id = latest_commit(spark, warehouse, table)
    if load_id is None:
        raise FileNotFoundError(f"no committed load of {table} in {warehouse}")
    return spark.read.parquet(f"{warehouse}/{table}/load_id={load_id}")


def load_prefix_table(spark: SparkSession, prefix: str, schema: T.StructType, warehouse: str, table: str,
                      max_chars: dict[str, int] | None = None) -> DataFrame:
    """Validated full refresh of one table from a folder of chunk CSVs.

    Every column of every file is parsed and checked before anything is
    published; on failure the previous load stays the readable one.
    """
    load_id = new_load_id()
    with small_files(spark):
        stage_validated(read_chunk_prefix(spark, prefix, schema), load_path(warehouse, table, load_id), max_chars)
    commit(spark, warehouse, [table], load_id)
    return read_published(spark, warehouse, table)


WAREHOUSE_LIMITS = {"ingredients": schemas.INGREDIENTS_MAX_CHARS}
