"""Measurements and foods landed side by side, so that joining them needs no shuffle.

Both tables are partitioned by release, and within it bucketed and sorted by food id
into equal numbers of buckets.  Each task then joins one bucket of the one with the
same bucket of the other, as they lie in storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.matching import food_catalog_by_release
from larder.sources.tables import path_exists, read_table

MEASUREMENTS, CATALOG = "measurements", "food_catalog"

_COLUMNS = {
    MEASUREMENTS: "id BIGINT, fdc_id BIGINT, nutrient_id BIGINT, amount DOUBLE",
    CATALOG: "fdc_id BIGINT, branded_food_category STRING",
}


def food_buckets(spark: SparkSession, folder: str, table: str, buckets: int = 64) -> DataFrame:
    """``MEASUREMENTS`` or ``CATALOG`` in ``folder``, empty at first; state the same number of buckets each time."""
    return spark.table(_opened(spark, folder, table, buckets))


def _opened(spark: SparkSession, folder: str, table: str, buckets: int) -> str:
    """Make the table known to the session, with the releases that earlier ones landed, and return its name."""
    name = f"{table}_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({_COLUMNS[table]}, release_date DATE) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
                  f"PARTITIONED BY (release_date) CLUSTERED BY (fdc_id) SORTED BY (fdc_id) INTO {buckets} BUCKETS LOCATION '{folder}/{table}'")
        if path_exists(spark, f"{folder}/{table}"):
            spark.sql(f"MSCK REPAIR TABLE {name}")
    return name


def land_by_food(spark: SparkSession, base: str, folder: str, release: dt.date | None = None, buckets: int = 64) -> None:
    """Land all releases of ``base``, or one, in ``folder``; a release landed again is replaced and others stay.

    The catalog holds each food's key with its branded categories, as the nutrient profile joins them.
    """
    catalog = food_catalog_by_release(read_table(spark, base, "food"), read_table(spark, base, "branded_food"))
    for table, rows in ((MEASUREMENTS, read_table(spark, base, "food_nutrient")), (CATALOG, catalog)):
        name = _opened(spark, folder, table, buckets)
        rows = rows.select(*[F.col(c).cast(t).alias(c) for c, t in spark.table(name).dtypes])
        if release is not None:
            rows = rows.where(F.col("release_date") == F.lit(release))
        rows.repartition(buckets, "fdc_id").sortWithinPartitions("release_date", "fdc_id").write.insertInto(name, overwrite=True)
