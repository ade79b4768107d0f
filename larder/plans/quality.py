"""Data-quality jobs: amount limits, key cleaning, repeats, orphans and load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.keys import food_key, over_limit
from larder.operators.matching import match_nutrients
from larder.session import work_dir
from larder.sources.tables import read_table


def flagged_measurements(spark: SparkSession, base: str) -> DataFrame:
    """Every measurement of every release matched to nutrients, with ``keep_row``.

    One row per match (a repeated nutrient number repeats the measurement).
    ``keep_row`` is false for amounts at or above their unit's limit.
    """
    fn = read_table(spark, base, "food_nutrient")
    nutrient = read_table(spark, base, "nutrient")
    matched = match_nutrients(fn, nutrient, nutrient_columns=("unit_name",))
    return matched.withColumn("keep_row", ~over_limit("amount", "unit_name"))


def amount_limit_flag(spark: SparkSession, base: str) -> DataFrame:
    """Marks each matched measurement as kept or dropped by the unit limits, removing none."""
    return flagged_measurements(spark, base).select("id", "fdc_id", "release_date", "unit_name", "amount",
                                                    "keep_row")


def amount_limit_quarantine(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Measurements dropped as implausible, written to a quarantine table for review.

    One scan and one write: matched measurements go to a table partitioned by
    ``keep_row`` and release, so ``keep_row=true`` holds the measurements kept
    for profiling and ``keep_row=false`` is the quarantine.  The returned
    frame reads the quarantine back.
    """
    out = output_dir or work_dir(spark, "amount_limit_quarantine")
    flagged = flagged_measurements(spark, base).select(
        "id", "fdc_id", "nutrient_id", "amount", "unit_name", "release_date", "keep_row")
    flagged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("keep_row", "release_date").parquet(out)
    landed = spark.read.schema(flagged.schema).parquet(out)
    return landed.where(~F.col("keep_row")).select("id", "fdc_id", "nutrient_id", "amount", "unit_name",
                                                   "release_date")


def food_key_quarantine(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """Split food and brand rows by key usability.

    Rows with a usable key are written to ``clean/<table>`` with an integer
    ``fdc_id``; the others are written unchanged to ``quarantine/<table>``.
    Returns, per source table, raw id text and release, how many input rows
    were rejected.
    """
    out = output_dir or work_dir(spark, "food_key_quarantine")
    for name in ("food", "branded_food"):
        df = read_table(spark, base, name).withColumn("_key", food_key("fdc_id"))
        clean = df.where(F.col("_key").isNotNull()).withColumn("fdc_id", F.col("_key")).drop("_key")
        clean.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("release_date") \
            .parquet(f"{out}/clean/{name}")
        rejected = df.where(F.col("_key").isNull()).drop("_key")
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
    parts = [
        spark.read.schema(schemas.TABLES[name]).parquet(f"{out}/quarantine/{name}")
        .groupBy("fdc_id", "release_date").agg(F.count(F.lit(1)).alias("bad_rows"))
        .select(F.lit(name).alias("source"), "fdc_id", "release_date", "bad_rows")
        for name in ("food", "branded_food")
    ]
    return parts[0].unionByName(parts[1])


def food_nutrient_dedup(spark: SparkSession, base: str, output_dir: str | None = None) -> DataFrame:
    """One copy of each distinct measurement row, written partitioned by release.

    All eleven columns are compared (NULL equals NULL, NaN equals NaN).  The
    distinct runs as a partial aggregate before its shuffle, so a heavily
    repeated row collapses inside each task.
    """
    out = output_dir or work_dir(spark, "food_nutrient_dedup")
    read_table(spark, base, "food_nutrient").dropDuplicates() \
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("release_date").parquet(out)
    return spark.read.schema(schemas.FOOD_NUTRIENT).parquet(out).select(*schemas.FOOD_NUTRIENT.fieldNames())


def orphan_fact_report(spark: SparkSession, base: str) -> DataFrame:
    """Per release, measurements with no nutrient number, only a nutrient id, or no listed food."""
    fn = read_table(spark, base, "food_nutrient").select("release_date", "fdc_id", "nutrient_id")
    nutrient = read_table(spark, base, "nutrient")
    food = read_table(spark, base, "food")
    nbrs = nutrient.select(F.col("nutrient_nbr").alias("_nbr")).where("_nbr IS NOT NULL").distinct()
    ids = nutrient.select(F.col("id").cast("double").alias("_nid")).where("_nid IS NOT NULL").distinct()
    foods = food.select("release_date", food_key("fdc_id").alias("_fid")).where("_fid IS NOT NULL").distinct() \
        .withColumn("_listed", F.lit(True))
    nid = F.col("nutrient_id").cast("double")
    joined = (fn.join(nbrs, nid == F.col("_nbr"), "left")
              .join(ids, nid == F.col("_nid"), "left")
              .join(foods, (fn["release_date"] == foods["release_date"]) & (fn["fdc_id"] == foods["_fid"]), "left")
              .select(fn["release_date"], "_nbr", "_nid", "_listed"))
    no_nbr = F.col("_nbr").isNull()
    return joined.groupBy("release_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(no_nbr, 1)).alias("no_nutrient_nbr"),
        F.count(F.when(no_nbr & F.col("_nid").isNotNull(), 1)).alias("id_only"),
        F.count(F.when(F.col("_listed").isNull(), 1)).alias("no_food"),
    )


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each dump table per release; undated tables report a NULL release."""
    parts = []
    for name in ("food_nutrient", "food", "branded_food"):
        parts.append(read_table(spark, base, name).groupBy("release_date").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "release_date", "row_count"))
    for name in ("nutrient", "food_category"):
        parts.append(read_table(spark, base, name).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.lit(None).cast("date").alias("release_date"),
                             "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingredients_length_violations(spark: SparkSession, base: str,
                                  max_chars: int = schemas.INGREDIENTS_MAX_CHARS) -> DataFrame:
    """Branded foods per release whose ingredients exceed the warehouse column (code points)."""
    bf = read_table(spark, base, "branded_food")
    n = F.char_length("ingredients")
    return (bf.where(n > max_chars).groupBy("fdc_id", "release_date")
            .agg(F.max(n).cast("int").alias("n_chars")))
