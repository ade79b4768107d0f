"""Joins that attach nutrients to measurements and categories to foods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.keys import food_key


def match_nutrients(facts: DataFrame, nutrient: DataFrame, nutrient_columns=("name", "unit_name"),
                    dim_key: str = "nutrient_nbr") -> DataFrame:
    """Attach nutrient rows to measurements where ``nutrient_id`` equals ``dim_key``.

    A measurement matches every nutrient row with that number (so a repeated
    number repeats the measurement) and vanishes when none matches.  Both
    sides are compared as doubles so that a fractional number such as 203.5 is
    never truncated into a false match.  The nutrient table is a small,
    fixed dimension; Spark's planner broadcasts it from its on-disk size (and
    would fall back to a shuffle join past its broadcast threshold), so the
    large measurement table is not shuffled for this join.
    """
    extra = [c for c in nutrient_columns if c != dim_key]
    dim = nutrient.select(F.col(dim_key).cast("double").alias("_nbr"), *extra).where(F.col("_nbr").isNotNull())
    return facts.join(dim, facts["nutrient_id"].cast("double") == dim["_nbr"], "inner").drop("_nbr")


def keyed(df: DataFrame, key: str = "fdc_id") -> DataFrame:
    """Rows with a usable food key, ``fdc_id`` replaced by its integer value."""
    return df.withColumn(key, food_key(key)).where(F.col(key).isNotNull())


def food_catalog(food: DataFrame, branded: DataFrame) -> DataFrame:
    """Foods with their branded category: ``fdc_id INT, branded_food_category``.

    Semantically a full outer join of foods and brand rows on the cleaned key
    that keeps the food side's key.  Brand rows without a food get a NULL key
    and can never match a measurement, so the full join is written as the
    left join it reduces to.  Repeated rows on either side multiply.
    """
    f = keyed(food).select("fdc_id")
    b = keyed(branded).select(F.col("fdc_id").alias("_bid"), "branded_food_category")
    return f.join(b, f["fdc_id"] == b["_bid"], "left").select("fdc_id", "branded_food_category")


def food_catalog_by_release(food: DataFrame, branded: DataFrame, release: str = "release_date") -> DataFrame:
    """The food catalog of every release at once: ``release_date, fdc_id, branded_food_category``.

    The same food-side join as :func:`food_catalog`, matched within each release, which the column ``release`` names.
    """
    f = keyed(food).select(release, "fdc_id")
    b = keyed(branded).select(F.col(release).alias("_brd"), F.col("fdc_id").alias("_bid"),
                              "branded_food_category")
    cond = (f[release] == b["_brd"]) & (f["fdc_id"] == b["_bid"])
    return f.join(b, cond, "left").select(release, "fdc_id", "branded_food_category")
