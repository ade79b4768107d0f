"""Jobs over ``release_archive``, the table of release downloads with what each request brought."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.keys import keep_amount
from larder.operators.matching import food_catalog_by_release
from larder.operators.profile import summarize
from larder.plans.profile import report_order
from larder.session import checkpoint, small_batches, work_dir
from larder.sinks.report import write_report
from larder.sources.archives import MEMBERS, csv_layouts, csv_rows, members, unpack
from larder.sources.tables import read_table, table_path

# The files that make up a release.
RELEASE_FILES = ("food", "branded_food", "food_nutrient", "nutrient")


def kept_requests(archives: DataFrame) -> DataFrame:
    """Of each url the latest request whose archive arrived whole or, without one, the latest request.

    ``members`` lists the archive's files and is NULL when none arrived whole.  An archive is whole when the
    status is 200, its length is the announced one and every file in it unpacks.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(members=[members(c) for c in batch.pop("content")])

    whole = (F.col("status") == 200) & (F.length("content") == F.col("bytes"))
    columns = "request_id long, release_date date, url string, requested_at timestamp, status int, bytes long"
    names = [c.split()[0] for c in columns.split(", ")]
    read = archives.select(*names, F.when(whole, F.col("content")).alias("content")).mapInPandas(listed, f"{columns}, members {MEMBERS}")
    # Written once, in small batches, since archives are large and unpacking them is the costly part.
    read = checkpoint(read)
    rank = F.struct(F.col("members").isNotNull(), "requested_at", "request_id")
    best = read.groupBy("url").agg(F.max_by("request_id", rank).alias("request_id"))
    return read.join(best.select("request_id"), "request_id", "left_semi")


def _contents(archives: DataFrame, kept: DataFrame) -> DataFrame:
    """``url``, ``release_date`` and ``content`` of the kept archives that arrived whole."""
    usable = checkpoint(kept.where("members is not null").select("request_id"))
    return archives.join(usable, "request_id", "left_semi").select("url", "release_date", "content")


def release_fetch_manifest(spark: SparkSession, base: str, target_dir: str | None = None) -> DataFrame:
    """Which release archives arrived whole, and the files that each one unpacks to.

    One row per url and file, or one with NULL ``member`` for a url without a whole archive.  Files are written
    below ``target_dir``, or a fresh shared folder, each archive's in a folder named by its url's SHA-256.
    """
    target = target_dir or work_dir(spark, "release_archives")
    archives = read_table(spark, base, "release_archive")
    kept = checkpoint(kept_requests(archives))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"files": [unpack(c, f"{target}/{f}") for c, f in zip(batch["content"], batch["folder"])]})

    folder = F.sha2(F.coalesce("url", F.lit("")), 256).alias("folder")
    with small_batches(spark):
        _contents(archives, kept).select(folder, "content").mapInPandas(write, "files long").agg(F.sum("files")).collect()
    # An archive without files gives no row; a url without an archive gives one.
    listed = F.coalesce("members", F.array(F.lit(None).cast(MEMBERS[6:-1])))
    return kept.select("release_date", "url", "status", "bytes", F.explode(listed).alias("file")).select(
        "release_date", "url", "status", "bytes", "file.member", "file.member_bytes", "file.sha256")


def release_layout_report(spark: SparkSession, base: str) -> DataFrame:
    """The columns of every CSV file in each release archive: position, name, inferred type and number of values.

    The type is the narrowest of BIGINT, DOUBLE, DATE and STRING that fits every value, NULL for a column without
    values.  White space around values is ignored.
    """
    archives = read_table(spark, base, "release_archive")
    found = _contents(archives, kept_requests(archives)).mapInPandas(
        csv_layouts, "url string, release_date date, member string, position int, column_name string, column_type string, filled long")
    return checkpoint(found)


def land_archives(spark: SparkSession, contents: DataFrame, lake: str) -> dict[str, DataFrame]:
    """Lands the tables of release archives under ``lake``, by release date and archive, and returns them.

    Landing an archive again replaces its rows and leaves other archives alone.
    """
    landed = {}
    for name in RELEASE_FILES:
        fields = [f for f in schemas.TABLES[name].fields if f.name != "release_date"]
        text = ", ".join(f"{f.name} string" for f in fields)
        rows = contents.mapInPandas(csv_rows(name, [f.name for f in fields]), f"{text}, url string, release_date date, archive string")
        typed = rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields], "url", "release_date", "archive")
        with small_batches(spark):
            (typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("release_date", "archive").parquet(table_path(lake, name)))
        landed[name] = spark.read.schema(typed.schema).parquet(table_path(lake, name))
    return landed


def archive_to_report(spark: SparkSession, base: str, lake_dir: str | None = None) -> DataFrame:
    """The nutrient profile of each downloaded release archive, from the download on.

    Archives that arrived whole and hold all files of a release are landed as tables under ``lake_dir`` or a fresh
    shared folder, and each one's report is written there as CSV.  Archives never mix, also not those of one date.
    """
    lake = lake_dir or work_dir(spark, "archive_to_report")
    archives = read_table(spark, base, "release_archive")
    paths = F.transform("members", lambda m: F.substring_index(m["member"], "/", -1))
    complete = F.size(F.array_intersect(paths, F.array(*[F.lit(f"{n}.csv") for n in RELEASE_FILES]))) == len(RELEASE_FILES)
    kept = checkpoint(kept_requests(archives).where(complete))
    archive = F.sha2(F.coalesce("url", F.lit("")), 256).alias("archive")
    tables = land_archives(spark, _contents(archives, kept).select("*", archive), lake)
    # The folder may hold archives of earlier runs.
    now = checkpoint(kept.select(archive))
    food, branded, facts, nutrient = (tables[n].join(now, "archive", "left_semi") for n in RELEASE_FILES)
    numbers = nutrient.select("archive", F.col("nutrient_nbr").cast("double").alias("number"), "name", "unit_name")
    matched = facts.withColumn("number", F.col("nutrient_id").cast("double")).join(numbers, ["archive", "number"])
    rows = matched.where(keep_amount("amount", "unit_name")).join(food_catalog_by_release(food, branded, "archive"), ["archive", "fdc_id"])
    summary = summarize(rows, ("archive", "url", "release_date", "name", "branded_food_category"))
    profile = summary.join(nutrient.select("archive", "name", "unit_name"), ["archive", "name"])
    # One archive's profile has a row per nutrient and category, however many measurements it has.
    position = F.row_number().over(Window.partitionBy("archive").orderBy(*report_order())) - 1
    positioned = checkpoint(profile.withColumn("position", position))
    write_report(positioned, f"{lake}/report", by="archive")
    return positioned.select("url", "release_date", "name", "branded_food_category", "sample_size", "avg_amount", "unit_name")
