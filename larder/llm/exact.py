"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, so new digests
meet it in a sort-merge anti-join that never shuffles or sorts what is
already there, and only unseen ones are appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import read_documents
from larder.session import checkpoint, freed_shuffles, work_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: str = "text") -> Column:
    """The text with A-Z in lower case and nothing else changed; NULL counts as empty.

    In a text of single-byte characters ``lower`` changes nothing but A-Z and is much faster.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    return F.when(F.octet_length(t) == F.char_length(t), F.lower(t)).otherwise(F.translate(t, _UPPER, _LOWER))


def digest_index(spark: SparkSession, folder: str, buckets: int = 64) -> str:
    """Open the index in ``folder``, which is created when missing, and return its table name.

    Each row holds a digest, the key of the row that stays for it and how many equal texts its first
    batch had.  An index keeps the number of buckets it was created with, so state the same one each time.
    """
    name = "digest_index_" + hashlib.sha256(folder.encode()).hexdigest()[:16]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT, group_size BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'")
    return name


def deduplicate(docs: DataFrame, index: str, buckets: int = 64, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Mark which rows of a batch stay, and append the batch's unseen digests to ``index``.

    Returns one row per row of ``docs``: the key, ``keep_id``, ``group_size`` (equal texts in this batch),
    ``kept`` and ``text_sha256``.  Of equal new texts the row with the largest key stays; a text that the
    index holds already stays with the row that brought it, so running a batch twice gives the same answer.
    A NULL key loses against any other.  Rows that repeat both key and text share one answer.
    """
    spark = docs.sparkSession
    rows = checkpoint(docs.select(F.col(key).alias("_key"), F.sha2(normalised(text).cast("binary"), 256).alias("digest")))
    groups = checkpoint(rows.groupBy("digest").agg(F.max("_key").alias("keep_id"), F.count("*").alias("group_size")))
    unseen = groups.join(spark.table(index).select("digest").hint("merge"), "digest", "left_anti")
    with freed_shuffles(spark):
        unseen.repartition(buckets, "digest").sortWithinPartitions("digest").write.insertInto(index)
    stays = groups.select("digest", "group_size").join(spark.table(index).select("digest", "keep_id").hint("merge"), "digest")
    return rows.join(checkpoint(stays), "digest").select(
        F.col("_key").alias(key), "keep_id", "group_size", F.col("_key").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which documents stay when equal texts are folded, starting from an empty index."""
    return deduplicate(read_documents(spark, base), digest_index(spark, work_dir(spark, "digest-index")))
