"""Jobs over the fetches of the chunked REST client."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.keys import food_key, trim_space
from larder.operators.api import chunk_label, food_rows, is_json_object, latest_usable, nutrient_rows, parsed
from larder.operators.matching import keyed
from larder.session import checkpoint, small_files, work_dir
from larder.sinks.warehouse import (
    WAREHOUSE_LIMITS,
    commit,
    load_path,
    new_load_id,
    read_chunk_prefix,
    read_published,
    stage_validated,
    write_chunked_csv,
)
from larder.sources.tables import latest_release, read_table, release_rows


def fetch_status_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per response status: requests, distinct ids, bodies present and bodies that are not JSON objects."""
    f = read_table(spark, base, "api_payload")
    return f.groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("fdc_id").alias("distinct_ids"),
        F.count("payload").alias("with_body"),
        F.count(F.when(F.col("payload").isNotNull() & ~is_json_object("payload"), 1)).alias("bad_body"))


def chunk_coverage_check(spark: SparkSession, base: str) -> DataFrame:
    """Per fetched chunk: ids in range, requested, usable, asked more than once, and outside the range."""
    f = parsed(read_table(spark, base, "api_payload"))
    per_id = f.groupBy("chunk_start", "chunk_end", "fdc_id").agg(
        F.count(F.lit(1)).alias("_asks"), F.max(F.col("usable").cast("int")).alias("_usable"))
    inside = F.col("fdc_id").between(F.col("chunk_start"), F.col("chunk_end"))
    out = per_id.groupBy("chunk_start", "chunk_end").agg(
        F.count(F.lit(1)).alias("ids_requested"),
        F.count(F.when(F.col("_usable") == 1, 1)).alias("ids_usable"),
        F.count(F.when(F.col("_asks") > 1, 1)).alias("ids_repeated"),
        F.sum(F.when(~inside, F.col("_asks")).otherwise(0)).alias("ids_outside"),
    )
    return out.select("chunk_start", "chunk_end", (F.col("chunk_end") - F.col("chunk_start") + 1).alias("ids_in_range"),
                      "ids_requested", "ids_usable", "ids_repeated", "ids_outside")


def chunk_fetch_plan(spark: SparkSession, base: str, start: int | None = None, end: int | None = None,
                     step: int = 25) -> DataFrame:
    """Id chunks still to be fetched: those with foods of the latest release that have no usable record.

    Chunks of ``step`` ids run from ``start`` to ``end`` (by default the least and the greatest listed
    food).  ``listed`` and ``missing`` count a chunk's foods and those without a record; ``never_asked``
    marks chunks of which no id was ever requested.
    """
    food = read_table(spark, base, "food")
    listed = keyed(release_rows(food, latest_release(food))).select(F.col("fdc_id").cast("long").alias("id"))
    if start is None or end is None:
        least, greatest = listed.agg(F.min("id"), F.max("id")).first()
        start, end = least if start is None else start, greatest if end is None else end
    asked = parsed(read_table(spark, base, "api_payload")).select(
        F.col("fdc_id").alias("id"), F.lit(False).alias("listed"), F.lit(True).alias("asked"), F.col("usable").alias("fetched"))
    ids = listed.select("id", F.lit(True).alias("listed"), F.lit(False).alias("asked"), F.lit(False).alias("fetched")) \
        .unionByName(asked).where(F.col("id").between(F.lit(start), F.lit(end))) \
        .groupBy("id").agg(*[F.max(c).alias(c) for c in ("listed", "asked", "fetched")])
    first = F.col("id") - F.pmod(F.col("id") - F.lit(start), F.lit(step))
    chunks = ids.groupBy(first.cast("long").alias("chunk_start")).agg(
        F.count_if("listed").alias("listed"), F.count_if(F.col("listed") & ~F.col("fetched")).alias("missing"),
        (~F.max("asked")).alias("never_asked"))
    return chunks.where("missing > 0") \
        .withColumn("chunk_end", F.least(F.col("chunk_start") + (step - 1), F.lit(end)).cast("long")) \
        .select("chunk_start", "chunk_end", chunk_label().alias("label"), "listed", "missing", "never_asked")


def payload_nutrients(spark: SparkSession, base: str) -> DataFrame:
    """One warehouse nutrients row per element of each kept record's nutrient list."""
    return nutrient_rows(latest_usable(read_table(spark, base, "api_payload")))


def api_food(spark: SparkSession, base: str) -> DataFrame:
    """The warehouse food rows of the kept records, without writing anything."""
    return food_rows(latest_usable(read_table(spark, base, "api_payload")))


def api_to_warehouse(spark: SparkSession, base: str, warehouse_dir: str | None = None) -> DataFrame:
    """Fetched records into the warehouse ``food`` and ``nutrients`` tables, published together.

    Steps: keep each food's latest usable record; write food and nutrients as
    CSV per id chunk (``FDCID_{start}_{end}``); load both folders by position
    into the declared tables, parsing and checking every value; then publish
    both under one load id.  A failure leaves the previous pair readable, and
    a rerun publishes the same tables.  Returns the published food table.
    """
    warehouse = warehouse_dir or work_dir(spark, "warehouse")
    load_id = new_load_id()
    extract = f"{warehouse}/_extract/{load_id}"
    # Written once, so that bodies are parsed and compared once for both tables.
    kept = checkpoint(latest_usable(read_table(spark, base, "api_payload"))).withColumn("chunk", chunk_label())
    write_chunked_csv(food_rows(kept, ("chunk",)), f"{extract}/FOODS")
    write_chunked_csv(nutrient_rows(kept, ("chunk",)), f"{extract}/NUTRIENTS")
    # Both tables are parsed, checked and written under the new load id first;
    # only then does one commit row make the pair visible.
    with small_files(spark):
        stage_validated(read_chunk_prefix(spark, f"{extract}/FOODS", schemas.WAREHOUSE_FOOD),
                        load_path(warehouse, "food", load_id), WAREHOUSE_LIMITS)
        stage_validated(read_chunk_prefix(spark, f"{extract}/NUTRIENTS", schemas.WAREHOUSE_NUTRIENTS),
                        load_path(warehouse, "nutrients", load_id))
    commit(spark, warehouse, ["food", "nutrients"], load_id)
    return read_published(spark, warehouse, "food")


def api_dump_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """API food records against the latest dump release, field by field."""
    api = api_food(spark, base).select(
        F.col("fdc_id").alias("_aid"), F.col("brandOwner").alias("_ao"), F.col("brandedFoodCategory").alias("_ac"))
    bf = read_table(spark, base, "branded_food")
    dump = keyed(release_rows(bf, latest_release(bf)))
    nl = F.struct(F.col("brand_owner").isNull(), F.col("brand_owner"),
                  F.col("branded_food_category").isNull(), F.col("branded_food_category"))
    one = dump.groupBy(F.col("fdc_id").alias("_did")).agg(F.min(nl).alias("_s")).select(
        "_did", F.col("_s.brand_owner").alias("_do"), F.col("_s.branded_food_category").alias("_dc"))
    j = api.join(one, api["_aid"] == one["_did"], "full")
    both = F.col("_aid").isNotNull() & F.col("_did").isNotNull()
    return j.select(
        F.coalesce("_aid", "_did").alias("fdc_id"),
        F.when(both, "both").when(F.col("_aid").isNotNull(), "api_only").otherwise("dump_only").alias("status"),
        F.when(both, ~_folded("_ao").eqNullSafe(_folded("_do"))).alias("owner_differs"),
        F.when(both, ~_folded("_ac").eqNullSafe(_folded("_dc"))).alias("category_differs"))


def _folded(c: str):
    """Text compared without surrounding white space or case."""
    return F.lower(trim_space(c))


def _utc_day(c: str):
    """The day of a moment in UTC, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(c) / 86400).cast("int"))


def payload_release_match(spark: SparkSession, base: str) -> DataFrame:
    """Each usable API record beside the release that was current for its food on the day of the fetch.

    ``release_date`` is the food's newest release up to that day, ``age_days`` its age, and the last two columns tell
    whether owner and category differ from it; all are NULL without such a release.  A food has few releases, so
    they travel as one sorted list, and a food fetched very often needs no sorting of its fetches.
    """
    fetches = parsed(read_table(spark, base, "api_payload")).where("usable").select(
        "request_id", F.col("body.fdc_id").cast("int").alias("fdc_id"), "fetched_at", _utc_day("fetched_at").alias("day"),
        _folded("body.brandOwner").alias("owner"), _folded("body.brandedFoodCategory").alias("category"))
    listed = F.struct(F.col("fdc_id").alias("text"), _folded("brand_owner").alias("owner"), _folded("branded_food_category").alias("category"))
    releases = read_table(spark, base, "branded_food").where("release_date is not null").groupBy(
        food_key("fdc_id").alias("fdc_id"), "release_date").agg(F.min(listed).alias("row")).where("fdc_id is not null")
    releases = releases.groupBy("fdc_id").agg(F.sort_array(F.collect_list(F.struct("release_date", "row.owner", "row.category")), asc=False).alias("releases"))
    now = fetches.join(releases, "fdc_id", "left").withColumn("now", F.get(F.filter("releases", lambda r: r["release_date"] <= F.col("day")), 0))
    differs = lambda c: F.when(F.col("now").isNotNull(), ~F.col(c).eqNullSafe(F.col(f"now.{c}"))).alias(f"{c}_differs")
    return now.select("request_id", "fdc_id", "fetched_at", "now.release_date", F.datediff("day", "now.release_date").alias("age_days"),
                      differs("owner"), differs("category"))


def _json_paths(text: str) -> set[tuple[str, str]]:
    """The path and type of every value inside a JSON object; none for other texts."""

    def refused(constant: str) -> None:
        raise ValueError(constant)

    try:
        # Numbers are not needed, however long they are.
        body = json.loads(text, parse_int=len, parse_float=len, parse_constant=refused)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(body, dict):
        return set()
    found, open_ = set(), [(None, body)]
    while open_:
        path, value = open_.pop()
        inside = ((k if path is None else f"{path}.{k}", v) for k, v in value.items()) if isinstance(value, dict) else ((f"{path}[]", v) for v in value)
        for at, v in inside:
            found.add((at, _JSON_TYPES[type(v)]))
            if isinstance(v, (dict, list)):
                open_.append((at, v))
    return found


_JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def payload_field_drift(spark: SparkSession, base: str, lake_dir: str | None = None) -> DataFrame:
    """By day and path, the types of the values that API bodies hold, and whether a type is new there.

    Paths join field names by ``.`` and write ``[]`` for the elements of an array.  Before, every fetch is landed
    under ``lake_dir``, by day, with its body as it came and as a variant, which keeps fields that no schema knows.
    """
    lake = lake_dir or work_dir(spark, "payload_field_drift")
    fetches = read_table(spark, base, "api_payload").withColumn("fetch_date", _utc_day("fetched_at"))
    (fetches.withColumn("body", F.try_parse_json("payload")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("fetch_date").parquet(lake))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter((day, *p) for day, text in zip(batch["fetch_date"], batch["payload"]) for p in _json_paths(text))
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["fetch_date", "path", "json_type", "bodies"])

    landed = spark.read.parquet(lake).where("payload is not null").select("fetch_date", "payload")
    found = landed.mapInPandas(count, "fetch_date date, path string, json_type string, bodies long")
    days = found.groupBy("fetch_date", "path", "json_type").agg(F.sum("bodies").alias("bodies"))
    first = F.min("fetch_date").over(Window.partitionBy("path", "json_type"))
    return days.withColumn("is_new", F.col("fetch_date") == first)
