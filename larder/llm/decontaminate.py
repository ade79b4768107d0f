"""Finds benchmark items inside documents: MinHash containment search, then exact containment.

An item's shingles are ordered by a hash, and the first few are its MinHash
sketch.  Items are partitioned by size, and each partition's sketches are long
enough that a document which holds the wanted share of an item must hold one of
the sketch's shingles: of n shingles at most n - ceil(share * n) may be missing.
So the search loses nothing, however long the document is.  Documents are
searched for the sketches alone; only those with a hit are read again and
compared with all shingles of the items they hit.  Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.texts import read_documents
from larder.session import small_table

WORDS = 5


def shingled(table: DataFrame, text: str, size: int = WORDS, shorter: Sequence[int] = ()) -> DataFrame:
    """``table`` with ``shingles``: hashes of its ``size``-word runs, repeats included.

    Words are runs of letters and digits in lower case, so marks and line breaks don't hide a passage.
    A text with fewer words has one shingle, a text without any has none.  ``shorter`` adds the runs of other lengths.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda x: x != "")

    def runs_of(w: Column, length: int, least: int) -> Column:
        starts = F.when(F.size(w) >= least, F.sequence(F.lit(1), F.greatest(F.size(w) - (length - 1), F.lit(1))))
        return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, length))), F.array().cast("array<bigint>"))

    def runs(w: Column) -> Column:
        whole = runs_of(w, size, 1)
        return F.concat(whole, *[runs_of(w, n, n) for n in shorter]) if shorter else whole

    # The outer transform gives the word list a name, so that it is split once and not for every run.
    hashed = F.transform(words, lambda x: F.xxhash64(x))
    return table.withColumn("shingles", F.transform(F.array(hashed), runs)[0])


def _sketched(items: DataFrame, item: str, text: str, percent: int) -> DataFrame:
    """Each item's distinct shingles with ``n``, their number, and ``sketch``: whether one is in the MinHash sketch."""
    rows = shingled(items.select(F.col(item).alias("_item"), F.xxhash64(text).alias("_version"), text), text).select(
        "_item", "_version", F.explode("shingles").alias("_s")).distinct()
    one = Window.partitionBy("_item", "_version")
    rank = F.row_number().over(one.orderBy(F.xxhash64(F.lit("sketch"), "_s"), "_s"))
    largest = F.pow(F.lit(2), F.ceil(F.log2("n")))  # the largest size in the item's partition
    missing = F.floor(largest * (100 - percent) / 100)
    return rows.withColumn("_rank", rank).withColumn("n", F.count("*").over(one)).select(
        "_item", "_version", "_s", "n", (F.col("_rank") <= missing + 1).alias("sketch"))


def _short_lengths(items: DataFrame, text: str) -> list[int]:
    """The lengths, in words, of items that are too short for a whole shingle; at most ``WORDS - 1`` numbers."""
    words = F.size(F.filter(F.split(F.col(text), r"[^\p{L}\p{N}]+"), lambda x: x != ""))
    return sorted(r[0] for r in items.select(words.alias("words")).where(F.col("words").between(1, WORDS - 1)).distinct().collect())


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80, key: str = "doc_id", item: str = "item_id",
                    text: str = "text") -> DataFrame:
    """Pairs of a document and an item of whose distinct shingles it holds ``percent`` or more.

    Returns ``key``, ``item``, ``item_shingles`` and ``found``.  NULL and empty texts hold nothing and are
    never found.  An item of fewer than five words is found where exactly its words follow one another, so leave
    out items that are mere everyday words.  Rows that repeat a document or an item give one pair.
    """
    index = small_table(_sketched(items, item, text, percent))
    shorter = _short_lengths(items, text)
    rows = docs.select(F.col(key).alias("_doc"), F.xxhash64(text).alias("_copy"), F.xxhash64(key, text).alias("_row"), text)

    def places(of: DataFrame) -> DataFrame:
        # The outer form, whose NULLs match nothing, since Spark guards the other by a filter that hashes each text twice.
        return shingled(of, text, shorter=shorter).select("_doc", "_copy", "_row", F.explode_outer("shingles").alias("_s"))

    sketches = index.where("sketch").select("_s", "_item", "_version")
    pairs = small_table(places(rows).join(sketches, "_s").select("_row", "_item", "_version").distinct())
    # Each pair is named by its row's hash, which also holds for documents without a key.
    hits = places(rows.join(pairs, "_row", "left_semi")).join(index, "_s").withColumn("_named", F.xxhash64("_item"))
    named = pairs.select("_row", F.xxhash64("_item").alias("_named"), "_version")
    counted = hits.join(named, ["_row", "_named", "_version"], "left_semi").select(
        "_doc", "_copy", "_item", "_version", "n", "_s").distinct().groupBy("_doc", "_copy", "_item", "_version", "n").agg(
        F.count("*").alias("found"))
    return counted.where(F.col("found") * 100 >= F.col("n") * percent).groupBy("_doc", "_item").agg(
        F.max("n").alias("item_shingles"), F.max("found").alias("found")).select(
        F.col("_doc").alias(key), F.col("_item").alias(item), "item_shingles", "found")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold which benchmark items, and how many of an item's shingles."""
    return contained_items(read_documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
