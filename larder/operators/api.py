"""Parsing and normalising API fetches into the warehouse food and nutrients rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import schemas

# Typed view of a record body.  ``fdc_id`` is a 64-bit integer so that a
# fractional or textual id does not parse (and the record is unusable);
# ``nutrient_number`` stays text exactly as given.
BODY = T.StructType([
    T.StructField("fdc_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("publicationDate", T.StringType()),
    T.StructField("brandOwner", T.StringType()),
    T.StructField("brandedFoodCategory", T.StringType()),
    T.StructField("ingredients", T.StringType()),
    T.StructField("marketCountry", T.StringType()),
    T.StructField("servingSize", T.DoubleType()),
    T.StructField("servingSizeUnit", T.StringType()),
    T.StructField("nutrients", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("nutrient_id", T.IntegerType()),
        T.StructField("nutrient_number", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("unitName", T.StringType()),
    ]))),
])


def is_json_object(payload: str | Column) -> Column:
    """True when the text parses as a JSON object (NULL text gives False)."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(F.json_object_keys(c).isNotNull(), F.lit(False))


def parsed(fetches: DataFrame) -> DataFrame:
    """Fetches with ``body`` (typed record) and ``usable``.

    Usable: status 200, a body that is a JSON object, and an integer
    ``fdc_id`` within 32 bits.
    """
    body = F.from_json("payload", BODY)
    out = fetches.withColumn("body", F.when(is_json_object("payload"), body))
    # One condition on the id: Spark parses the body anew for each one that a later filter holds.
    usable = (F.col("status") == 200) & F.col("body.fdc_id").try_cast("int").isNotNull()
    return out.withColumn("usable", F.coalesce(usable, F.lit(False)))


def latest_usable(fetches: DataFrame, max_ingredients: int = schemas.INGREDIENTS_MAX_CHARS) -> DataFrame:
    """Per food id, its latest usable fetch (greatest fetched_at, then request_id).

    A food whose kept ingredients are longer than ``max_ingredients`` is
    rejected with its nutrients.  The choice is one partial aggregate (max of
    a struct), so a food fetched many times costs one partial row per task.
    Output: ``fdc_id`` (INT), ``chunk_start``, ``chunk_end``, ``fetched_at``,
    ``request_id`` and ``body``.
    """
    p = parsed(fetches).where("usable")
    latest = p.groupBy(F.col("body.fdc_id").cast("int").alias("fdc_id")).agg(
        F.max(F.struct("fetched_at", "request_id", "chunk_start", "chunk_end", "body")).alias("_k"))
    kept = latest.select("fdc_id", "_k.fetched_at", "_k.request_id", "_k.chunk_start", "_k.chunk_end", "_k.body")
    too_long = F.coalesce(F.char_length("body.ingredients") > max_ingredients, F.lit(False))
    return kept.where(~too_long)


def food_rows(kept: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Warehouse food rows from kept bodies, in load order."""
    return kept.select(
        "fdc_id", "body.description", "body.publicationDate", "body.brandOwner", "body.brandedFoodCategory",
        "body.ingredients", "body.marketCountry", "body.servingSize", "body.servingSizeUnit", *extra)


def nutrient_rows(kept: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Warehouse nutrients rows: one per element of each kept body's nutrient list."""
    el = kept.select("fdc_id", *extra, F.explode("body.nutrients").alias("n"))
    return el.select("fdc_id", "n.name", "n.nutrient_id", "n.nutrient_number", "n.amount", "n.unitName", *extra)


def chunk_label(start: str | Column = "chunk_start", end: str | Column = "chunk_end") -> Column:
    """Label of an id chunk: ``FDCID_{start}_{end}``."""
    return F.format_string("FDCID_%d_%d", F.col(start) if isinstance(start, str) else start,
                           F.col(end) if isinstance(end, str) else end)


def id_range_chunks(spark, start: int, end: int, step: int) -> DataFrame:
    """Split the inclusive id interval [start, end] into ranges of ``step`` ids, the last clipped."""
    if step <= 0:
        raise ValueError("step must be positive")
    if start > end:
        return spark.createDataFrame([], "chunk_start BIGINT, chunk_end BIGINT")
    return spark.range(start, end + 1, step).select(
        F.col("id").alias("chunk_start"), F.least(F.col("id") + step - 1, F.lit(end)).alias("chunk_end"))
