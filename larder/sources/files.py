"""Readers and writers of raw text formats with declared schemas (CSV and JSON)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV dialect for extracts: header line, quotes doubled inside quoted fields,
# blanks around values kept, embedded newlines allowed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


# With a null marker that no text holds, a missing field (nothing between commas) stays apart from empty
# text (a pair of quotes).
READ_CSV_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0001"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """CSV with a header, bound to a declared schema (no inference pass over the data)."""
    return (spark.read.schema(schema).options(**READ_CSV_OPTIONS)
            .option("mode", "FAILFAST" if strict else "PERMISSIVE").csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and types inferred from the values (one extra pass over the data)."""
    return spark.read.options(**READ_CSV_OPTIONS).option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines bound to a declared (possibly nested) schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with structs and arrays inferred from the records."""
    return spark.read.json(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)
