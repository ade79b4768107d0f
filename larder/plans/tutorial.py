"""Jobs over the small tutorial inputs: restaurants, breweries, birth rates and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.conform import display_name as display_name_col
from larder.operators.conform import harmonize, midpoint
from larder.operators.intervals import overlapping_pairs
from larder.session import checkpoint, small_table, work_dir
from larder.sources.tables import read_table
from larder.sources.text import brewery_typed, csv_scan_headerless_frame

# Word separators of the word count: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = r"[ \t\n\r\f]+"


def harmonize_tables(spark: SparkSession, base: str) -> DataFrame:
    """The flat and nested restaurant tables merged into the common 15-column schema."""
    return harmonize(read_table(spark, base, "restaurant_flat"), read_table(spark, base, "restaurant_nested"))


def restaurant_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Harmonized restaurants per county and establishment type (NULL type is a group)."""
    return harmonize_tables(spark, base).groupBy("county", "type").agg(F.count(F.lit(1)).alias("restaurants"))


def word_count(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Occurrences of each word over every line of the brewery files, written to a folder.

    Words are maximal runs of characters other than the five separators; case,
    punctuation and accents are kept.  The counts are written as Parquet and
    read back.
    """
    out = output_dir or work_dir(spark, "word_count")
    lines = read_table(spark, base, "brewery_line")
    words = lines.select(F.explode(F.split("text", WORD_SEPARATORS)).alias("word")).where(F.col("word") != "")
    words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def brewery_state_counts(spark: SparkSession, base: str) -> DataFrame:
    """Breweries per state, each file's first (header) line skipped."""
    lines = read_table(spark, base, "brewery_line").where(F.col("line_no") > 1)
    state = F.regexp_replace(F.col("STATE"), r"^\s+|\s+$", "")
    typed = brewery_typed(lines).select(F.when(state != "", state).alias("state"))
    return typed.groupBy("state").agg(F.count(F.lit(1)).alias("breweries"))


def csv_scan_headerless(spark: SparkSession, base: str) -> DataFrame:
    """The brewery lines read as headerless CSV: every field a string named by position."""
    return csv_scan_headerless_frame(read_table(spark, base, "brewery_line"))


def display_name(spark: SparkSession, base: str) -> DataFrame:
    """'last, first' display name of each author."""
    return read_table(spark, base, "author").select("author_id", display_name_col("lname", "fname")
                                                    .alias("display_name"))


def interval_midpoint(spark: SparkSession, base: str) -> DataFrame:
    """Midpoint of each birth-rate confidence interval."""
    return read_table(spark, base, "birth_rate").select(
        "year", "county", "state", midpoint("lower_confidence_limit", "upper_confidence_limit").alias("midpoint"))


def birth_rate_replicate(spark: SparkSession, base: str, copies: int = 61) -> DataFrame:
    """The birth-rate table grown to ``copies`` copies, limits renamed, with midpoint and limit copies.

    Copies are made by a generator on each row (no join and no repeated
    scans), so the work is one pass over the input.
    """
    br = read_table(spark, base, "birth_rate")
    grown = br.select("*", F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy"))
    renamed = grown.withColumnsRenamed({"lower_confidence_limit": "lcl", "upper_confidence_limit": "ucl"})
    return renamed.select(
        "year", "county", "state", "birth_rate", "lcl", "ucl", midpoint("lcl", "ucl").alias("avg"),
        F.col("lcl").alias("lcl2"), F.col("ucl").alias("ucl2"))


def rebalance(spark: SparkSession, base: str, partitions: int = 4) -> DataFrame:
    """Spread the nested restaurant records evenly over ``partitions`` and report the sizes."""
    spread = read_table(spark, base, "restaurant_nested").repartition(partitions)
    sizes = spread.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("row_count"))
    ids = spark.range(partitions).select(F.col("id").cast("int").alias("partition_id"))
    return ids.join(sizes, "partition_id", "left").select(
        "partition_id", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))



def birth_rate_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """For every two counties in a year, how many of their confidence intervals overlap, of all pairs of them.

    Rates whose intervals overlap can't be told apart.  Rows without a proper interval are left out; repeated ones
    count each time.
    """
    low, high = "lower_confidence_limit", "upper_confidence_limit"
    kept = read_table(spark, base, "birth_rate").where(~F.isnan(low) & ~F.isnan(high) & (F.col(low) <= F.col(high)))
    intervals = checkpoint(kept.groupBy("year", "state", "county", low, high).agg(F.count("*").alias("n")))
    found = overlapping_pairs(intervals, "year", low, high)
    place = lambda side: F.struct(f"{side}.state", f"{side}.county")
    overlaps = found.where(place("a") != place("b")).groupBy(
        F.col("a.year").alias("year"), F.least(place("a"), place("b")).alias("x"), F.greatest(place("a"), place("b")).alias("y")).agg(
        F.sum(F.col("a.n") * F.col("b.n")).alias("overlaps"))
    totals = small_table(intervals.groupBy("year", F.struct("state", "county").alias("place")).agg(F.sum("n").alias("n")))
    for side in "xy":
        overlaps = overlaps.join(totals.select("year", F.col("place").alias(side), F.col("n").alias(f"n_{side}")), ["year", side])
    return overlaps.select("year", F.col("x.state").alias("state_a"), F.col("x.county").alias("county_a"), F.col("y.state").alias("state_b"),
                           F.col("y.county").alias("county_b"), "overlaps", (F.col("n_x") * F.col("n_y")).alias("pairs"))
