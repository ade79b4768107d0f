"""Weighted shards of a corpus by rendezvous hashing.

Each record key draws one number per shard from a hash of key and shard, scaled
by the shard's weight, and the record goes where its number is best.  A shard
draws the same whatever the others are, so adding one moves only the records
that it wins, and removing one moves only the records that it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.texts import read_documents
from larder.session import freed_shuffles, small_table, work_dir


def shard_of(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a record key; shards get records in proportion to their weights.

    The key's text decides, so a key that changes from INT to BIGINT stays where it was.  A shard of weight 0
    takes nothing.  NULL is a key like any other: all such records share one shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    name = F.xxhash64(F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit("")))

    def waiting_time(shard: int, weight: float) -> Column:
        # An exponential clock whose rate is the weight: the first to ring wins in proportion to its rate.
        uniform = (F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(2.0 ** 52)
        return F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("time"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[waiting_time(i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def write_shards(docs: DataFrame, folder: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Write ``docs`` to ``folder`` as Parquet, one subfolder ``shard=<number>`` for each shard, in order of ``key``.

    All columns are kept; one named ``shard`` is replaced.  A shard is spread over many files, and rows that
    share a key, or lack one, over several tasks.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"]).alias("row"),
                       shard_of(key, weights).alias("shard"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("place"))
    order = ["shard", "key", "place"]
    with freed_shuffles(docs.sparkSession):
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*", "shard").write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """The rows that ``write_shards`` wrote, with ``shard`` and ``slot``, their gapless number within the shard from 0.

    A slot is the row's place in its file plus the rows of the shard's files before it, so only one row per
    file is ever sorted.
    """
    table = spark.read.parquet(folder)
    place = table.metadataColumn("_metadata")
    rows = table.select(F.struct(*[F.col(f"`{c}`") for c in table.columns if c != "shard"]).alias("row"), "shard",
                        place["file_name"].alias("file"), place["row_index"].alias("index"))
    files = rows.groupBy("shard", "file").agg(F.count("*").alias("size"), F.min(F.struct(f"row.{key}")).alias("first"))
    earlier = Window.partitionBy("shard").orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    before = small_table(files.select("shard", "file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))
    return rows.join(before, ["shard", "file"]).select("row.*", "shard", (F.col("before") + F.col("index")).alias("slot"))


def document_shards(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """Write all documents to equal shards and report where each one lies, and where it would with one shard more.

    A document's size is that of its text in UTF-8 bytes plus one.
    """
    folder = work_dir(spark, "shards")
    write_shards(read_documents(spark, base), folder, [1.0] * shards)
    text = F.coalesce(F.col("text"), F.lit(""))
    return read_shards(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", [1.0] * (shards + 1)).alias("grown_shard"))
