"""Pairs of intervals that overlap, found without comparing all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint, small_table


def overlapping_pairs(rows: DataFrame, group: str, low: str, high: str, bins: int = 64) -> DataFrame:
    """Columns ``a`` and ``b``, structs of all columns of two rows of one ``group`` whose closed intervals overlap.

    Each pair appears once, with the row that starts later as ``b``.  It is found in the bin where ``b`` starts, so
    a wide interval is copied into the bins that it covers and never meets a row twice.  Bins hold about equally
    many starts, wherever they crowd.  ``low`` must not exceed ``high``.
    """
    edges = small_table(rows.groupBy(F.col(group).alias("_group")).agg(
        F.array_distinct(F.percentile_approx(low, [i / bins for i in range(1, bins)])).alias("_edges")))
    place = lambda x: F.size(F.filter("_edges", lambda e: e <= F.col(x)))
    placed = checkpoint(rows.withColumn("_id", F.monotonically_increasing_id()).join(edges, F.col(group).eqNullSafe(F.col("_group"))).select(
        F.struct(*rows.columns).alias("row"), "_id", "_group", F.col(low).alias("_low"), F.col(high).alias("_high"),
        place(low).alias("_first"), place(high).alias("_last")))
    a = placed.select(F.col("row").alias("a"), F.col("_id").alias("a_id"), F.col("_group").alias("a_group"), F.col("_low").alias("a_low"),
                      F.col("_high").alias("a_high"), F.explode(F.sequence("_first", "_last")).alias("a_bin"))
    later = (F.col("a_low") < F.col("_low")) | ((F.col("a_low") == F.col("_low")) & (F.col("a_id") < F.col("_id")))
    met = F.col("a_group").eqNullSafe(F.col("_group")) & (F.col("a_bin") == F.col("_first"))
    return a.join(placed, met & later & (F.col("_low") <= F.col("a_high"))).select("a", F.col("row").alias("b"))
