"""Landing dump tables, from Parquet or from published CSV folders, into release-partitioned storage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas
from larder.session import open_partitions
from larder.sources.records import read_csv_by_name
from larder.sources.tables import path_exists, read_table, table_path


def land_tables(spark: SparkSession, base: str, lake: str, names, release: dt.date | None = None) -> None:
    """Copy tables from ``base`` into the folder ``lake``, raw and complete, where ``read_table`` finds them.

    Dated tables are partitioned by ``release_date`` and written with dynamic
    partition overwrite: landing a release again replaces exactly its
    partitions and leaves the others alone, so reruns and restarts never
    duplicate rows.  Undated tables (dimensions) are replaced whole.  With
    ``release`` set, only that release is landed.
    """
    for name in names:
        df = read_table(spark, base, name)
        if release is not None and "release_date" in df.columns:
            df = df.where(F.col("release_date") == F.lit(release))
        _land(df, table_path(lake, name))


def _land(df: DataFrame, target: str) -> None:
    if "release_date" in df.columns:
        # Each open file holds a row group in memory, so row groups are small.
        with open_partitions(df.sparkSession):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("parquet.block.size", 32 << 20)
               .partitionBy("release_date").parquet(target))
    else:
        df.write.mode("overwrite").parquet(target)


def land_csv_tables(spark: SparkSession, folder: str, lake: str, names, release: dt.date | str | None = None) -> None:
    """Land the files ``<folder>/<table>.csv`` of a published release, typed by their declared schemas.

    Columns are found by name in any order; further ones are ignored.  The files have no ``release_date``; dated tables get ``release`` and replace that release only.  A
    value that doesn't fit its type fails the job instead of becoming NULL.
    """
    for name in names:
        fields = schemas.TABLES[name].fields
        df = read_csv_by_name(spark, f"{folder}/{name}.csv", T.StructType([f for f in fields if f.name != "release_date"]))
        if "release_date" in schemas.TABLES[name].fieldNames():
            if release is None:
                raise ValueError(f"{name} needs the date of its release")
            df = df.withColumn("release_date", F.lit(release).cast("date"))
        _land(df, table_path(lake, name))


def land_csv_release(spark: SparkSession, folder: str, lake: str, release: str | None = None) -> None:
    """Land every dump table that has a CSV file in ``folder``; dated tables are skipped without a ``release``."""
    names = ["nutrient", "food_category"] + (list(schemas.RELEASE_TABLES) if release else [])
    land_csv_tables(spark, folder, lake, [n for n in names if path_exists(spark, f"{folder}/{n}.csv")], release)
