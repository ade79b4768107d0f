"""Aggregates that need more than Spark's one-pass aggregate functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import checkpoint, small_table


def distinct_measurements(fn: DataFrame) -> DataFrame:
    """One row per measurement id and release.

    Rows equal in (id, release_date) are copies, so one of them stands for
    all; a partial aggregate removes copies before the shuffle.
    """
    return fn.groupBy("release_date", "id").agg(
        F.max("fdc_id").alias("fdc_id"), F.max("nutrient_id").alias("nutrient_id"), F.max("amount").alias("amount"))


def exact_median(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Median with linear interpolation per group, without gathering a group in one task.

    Rows are globally sorted by (group, value), which range-partitions even a
    single huge group over many tasks, and numbered through per-partition
    offsets.  A row's rank inside its group is its global number minus the
    group's first number; the two middle ranks are picked by a filter and
    interpolated.  Output: ``group`` columns and ``median`` (groups with at
    least one value only).
    """
    # The row id breaks ties, so even a group of identical values spreads over
    # several sorted partitions instead of one.
    order = [F.col(g).asc_nulls_first() for g in group] + [F.col(value).asc(), F.col("_tie").asc()]
    tagged = checkpoint(
        values.select(*group, value).withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition of the sorted rows: bounded by the partition count.
    offsets = F.broadcast(sizes.select(
        "_pid", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before")))
    numbered = tagged.join(offsets, "_pid").select(
        *group, value, (F.col("_before") + F.col("_mid") - F.col("_first")).alias("_pos"))
    bounds = numbered.groupBy(*group).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_cnt"))
    # Global positions of the two middle values of each group.  Positions are
    # unique, so joining on them spreads a huge group evenly.
    targets = bounds.select(
        *group, "_cnt",
        F.explode(F.array(
            F.struct((F.col("_start") + F.floor((F.col("_cnt") - 1) / 2)).alias("_at"), F.lit(True).alias("_is_lo")),
            F.struct((F.col("_start") + F.ceil((F.col("_cnt") - 1) / 2)).alias("_at"), F.lit(False).alias("_is_lo")),
        )).alias("_t"),
    ).select(*group, "_cnt", "_t._at", "_t._is_lo")
    # Two rows per group: written once so the planner can broadcast it
    # instead of shuffling every numbered row.
    targets = small_table(targets)
    picked = numbered.select("_pos", value).join(targets, targets["_at"] == numbered["_pos"])
    lo = F.max(F.when(F.col("_is_lo"), F.col(value)))
    hi = F.max(F.when(~F.col("_is_lo"), F.col(value)))
    cnt = F.max("_cnt")
    frac = ((cnt - 1) / 2) - F.floor((cnt - 1) / 2)
    return picked.groupBy(*group).agg((lo + (hi - lo) * frac).alias("median"))
