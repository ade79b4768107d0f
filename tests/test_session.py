"""Settings that jobs change for their own steps only."""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import functions as F

from larder.session import checkpoint


def test_written_steps_pass_long_texts_to_python_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    rows = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))

    @F.pandas_udf("long")
    def batch_bytes(texts: pd.Series) -> pd.Series:
        return pd.Series([int(texts.str.len().sum())] * len(texts))

    def per_batch(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [int(batch["text"].str.len().sum())]})

    for frame in (rows.select(batch_bytes("text").alias("size")), rows.mapInPandas(per_batch, "size long")):
        assert checkpoint(frame).agg(F.max("size")).first()[0] < 10_000_000
    assert spark.conf.get(setting) == before


def test_written_steps_read_few_rows_at_a_time(spark):
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(setting)

    @F.udf("string")
    def in_task(_):
        return TaskContext.get().getLocalProperty(setting)

    assert checkpoint(spark.range(1).select(in_task("id").alias("rows"))).first()[0] == "512"
    assert spark.conf.get(setting) == before
