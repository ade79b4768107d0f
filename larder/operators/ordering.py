"""Global row numbering and per-group top-k without single-task windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.session import checkpoint, small_table


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 0-based ``position`` following ``order`` (a total or partial order).

    A window without partitioning would pull every row into one task.  Here
    the rows are range-partitioned by a global sort, numbered inside each
    partition, and shifted by the row counts of the partitions before them.
    The sorted, tagged rows are checkpointed once so the counting pass and
    the numbering pass read the same rows.  The offsets table has one row per
    partition.
    """
    # A row id as the last sort key lets even a mass of identical rows split
    # over several range partitions.
    tagged = checkpoint(
        df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, F.col("_tie"))
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    # One row per partition of the sorted result: bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mid") - F.col("_first")).cast("long")
    )
    cols = [name] + [c for c in df.columns]
    return out.select(*cols)


def write_in_order(df: DataFrame, order: list[Column], folder: str) -> None:
    """Write ``df`` to ``folder`` with one global sort: each file is sorted, and files follow each other by name."""
    df.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, "_tie").drop("_tie").write.mode("overwrite").parquet(folder)


def read_in_order(spark: SparkSession, folder: str, name: str = "position") -> DataFrame:
    """The rows that ``write_in_order`` wrote, each with its 0-based ``position``: its place in its file and the rows of
    the files before, of which there is one line each to add up."""
    table = spark.read.parquet(folder)
    place = table.metadataColumn("_metadata")
    rows = table.select("*", F.regexp_extract(place["file_name"], r"^part-(\d+)", 1).cast("long").alias("_file"), place["row_index"].alias("_row"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = rows.groupBy("_file").agg(F.count("*").alias("_size")).select("_file", before.alias("_before"))
    return rows.join(F.broadcast(files), "_file").select((F.col("_before") + F.col("_row")).alias(name), *table.columns)


def top_k_with_ties(df: DataFrame, group: list[str], value: str, k: int, salt_buckets: int = 64) -> DataFrame:
    """Rows whose rank within their group is at most ``k``; ties at the cut are kept.

    rank = 1 + number of rows of the group with a strictly greater ``value``.
    Hot groups are split: each (group, salt) bucket keeps its k largest rows,
    which bounds the candidates per group by ``salt_buckets * k`` and yields the
    group's k-th largest value as the cut.  Ranks are then computed over the
    distinct values at or above the cut (at most k per group), and joined back.
    No step puts all rows of one group into one task.
    """
    # Salt by row id, so a hot group (even one whose rows share a value) spreads evenly.
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(salt_buckets)))
    local = salted.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(F.col(value).desc()))
    ).where(F.col("_rn") <= k)
    cut = (
        local.withColumn("_grn", F.row_number().over(Window.partitionBy(*group).orderBy(F.col(value).desc())))
        .groupBy(*group)
        .agg(F.max(F.when(F.col("_grn") == k, F.col(value))).alias("_cut"))
    )
    kept = df.join(small_table(cut), group).where(F.col("_cut").isNull() | (F.col(value) >= F.col("_cut")))
    per_value = kept.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranks = per_value.select(
        *group, value,
        (F.lit(1) + F.coalesce(F.sum("_c").over(
            Window.partitionBy(*group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
        ), F.lit(0))).cast("int").alias("rank"),
    )
    return kept.drop("_cut").join(small_table(ranks), [*group, value])
