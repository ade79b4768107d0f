"""Sinks of streams whose later batches replace or add to the rows of earlier ones.

Every batch writes its rows as a partition of its own, which a repeated batch
overwrites.  From time to time all finished batches are merged into a base table,
which the commit log makes visible at once, and later batches start a new folder.  A
reader takes the newest base and that folder only, so reading costs the same however
long the stream has run.  A merge that stops half-way is never seen and is done again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.sinks.warehouse import latest_commit, load_path, publish
from larder.sources.tables import path_exists

EPOCH = T.StructField("epoch", T.LongType())


@dataclass(frozen=True)
class VersionedSink:
    """``columns`` are those of a batch; ``current`` reduces rows of several batches, which also have their ``epoch``,
    to those that count.  A sink belongs to one stream checkpoint, whose batch numbers it relies on."""

    columns: T.StructType
    current: Callable[[DataFrame], DataFrame]

    def _base(self, spark: SparkSession, folder: str) -> tuple[str | None, int]:
        """The newest base table and the first batch that it doesn't hold."""
        load = latest_commit(spark, folder, "base")
        return load, int(load.split("-")[0]) if load else 0

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """The rows that count after all finished batches, with the ``epoch`` of each."""
        load, first = self._base(spark, folder)
        schema, later = T.StructType([*self.columns.fields, EPOCH]), f"{folder}/from={first}"
        rows = spark.read.schema(schema).parquet(later) if path_exists(spark, later) else spark.createDataFrame([], schema)
        if load:
            rows = rows.unionByName(spark.read.schema(schema).parquet(load_path(folder, "base", load)))
        return self.current(rows)

    def write(self, batch: DataFrame, folder: str, epoch: int, merge_every: int = 50) -> None:
        """Write the rows of one batch; before that, merge the batches so far if ``merge_every`` have come up."""
        spark = batch.sparkSession
        _, first = self._base(spark, folder)
        if epoch < first:
            raise ValueError(f"{folder} already holds batch {epoch}; a new checkpoint needs a new sink")
        if epoch - first >= merge_every:
            # A batch starts once all before it are finished, so the base holds each of them whole.
            publish(spark, folder, {"base": self.read(spark, folder)}, f"{epoch:020d}-{uuid.uuid4().hex[:8]}")
            first = epoch
        (batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(f"{folder}/from={first}"))


def newest(*keys: str, by: tuple[str, ...] = ()) -> Callable[[DataFrame], DataFrame]:
    """Per key, the rows of the batch with the greatest ``by`` columns, or of the last batch."""

    def current(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(F.struct(*by, "epoch"))["epoch"].alias("_epoch"))
        same = [rows[k].eqNullSafe(last[f"_{k}"]) for k in keys]
        return rows.join(last, [*same, rows["epoch"] == last["_epoch"]], "left_semi")

    return current


def totals(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Per key, the sums of all other columns."""

    def current(rows: DataFrame) -> DataFrame:
        summed = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in rows.schema if f.name not in (*keys, "epoch")]
        return rows.groupBy(*keys).agg(*summed, F.max("epoch").alias("epoch"))

    return current
