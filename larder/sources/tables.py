"""Readers of the landed tables: one Parquet table per name under a base folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it names it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, at = file_system(spark, path)
    return fs.exists(at)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def latest_release(df: DataFrame) -> dt.date | None:
    """The greatest ``release_date`` of a release table.

    One small aggregate over a single column; the answer becomes a literal, so
    later filters on it reach the Parquet scan (and partition pruning when the
    table is partitioned by release).
    """
    return df.agg(F.max("release_date")).first()[0]


def resolve_release(df: DataFrame, release: dt.date | str | None) -> dt.date | None:
    if release is None:
        return latest_release(df)
    if isinstance(release, str):
        return dt.date.fromisoformat(release)
    return release


def release_rows(df: DataFrame, release: dt.date) -> DataFrame:
    """Rows of one release; the equality is pushed into the scan."""
    return df.where(F.col("release_date") == F.lit(release))
