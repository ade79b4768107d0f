"""The nutrient profile: per nutrient and branded category, count and mean of plausible amounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.keys import keep_amount, stable_mean
from larder.operators.matching import food_catalog, match_nutrients
from larder.sources.tables import release_rows


def plausible_matches(food_nutrient: DataFrame, nutrient: DataFrame, release: dt.date | None,
                      columns=("id", "fdc_id", "nutrient_id", "amount", "release_date"),
                      limits: dict[str, float] | None = None,
                      nutrient_columns=("name", "unit_name")) -> DataFrame:
    """Measurements of one release (or all) matched to nutrients, implausible amounts dropped.

    Output columns: ``columns`` plus ``nutrient_columns`` (``unit_name`` is
    always read, since the limits depend on it).  The limit
    test spans both join sides, so Spark evaluates it right after the
    broadcast join, inside the same code-generated stage.
    """
    facts = food_nutrient if release is None else release_rows(food_nutrient, release)
    needed = list(dict.fromkeys([*columns, "nutrient_id", "amount"]))
    dim_columns = list(dict.fromkeys([*nutrient_columns, "unit_name"]))
    matched = match_nutrients(facts.select(*needed), nutrient, nutrient_columns=dim_columns)
    kept = matched.where(keep_amount("amount", "unit_name", limits))
    return kept.select(*columns, *nutrient_columns)


def profile_rows(food_nutrient: DataFrame, nutrient: DataFrame, food: DataFrame, branded: DataFrame,
                 release: dt.date, limits: dict[str, float] | None = None,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Joined, limit-filtered measurement rows of a release: name, unit_name, amount, branded_food_category.

    ``extra`` adds columns such as ``fdc_id``.
    """
    facts = plausible_matches(food_nutrient, nutrient, release, columns=("fdc_id", "amount"), limits=limits)
    catalog = food_catalog(release_rows(food, release), release_rows(branded, release))
    return facts.join(catalog, "fdc_id").select(*extra, "name", "unit_name", "amount", "branded_food_category")


def summarize(rows: DataFrame, keys=("name", "branded_food_category")) -> DataFrame:
    """Row count (repeats and NULL amounts included) and mean of non-NULL amounts per group.

    Spark aggregates partially before the shuffle, so a hot group costs one
    partial row per task, not its rows.  The mean is order-independent, so a
    rerun gives the same figures to the last bit.
    """
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sample_size"),
        stable_mean("amount").alias("avg_amount"),
    )


def attach_units(summary: DataFrame, nutrient: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Give each summary row the unit of every nutrient row sharing its name.

    A name listed under k units appears k times, once per unit, with the same
    figures; a name missing from the nutrient table disappears.  ``extra``
    columns of the summary are kept in front.
    """
    units = nutrient.select("name", "unit_name")
    return summary.join(units, "name").select(*extra, "name", "branded_food_category", "sample_size",
                                              "avg_amount", "unit_name")


def nutrient_profile_frame(food_nutrient: DataFrame, nutrient: DataFrame, food: DataFrame, branded: DataFrame,
                           release: dt.date, limits: dict[str, float] | None = None) -> DataFrame:
    rows = profile_rows(food_nutrient, nutrient, food, branded, release, limits)
    return attach_units(summarize(rows), nutrient)


def nutrient_profile_by_unit_frame(food_nutrient: DataFrame, nutrient: DataFrame, food: DataFrame,
                                   branded: DataFrame, release: dt.date) -> DataFrame:
    """Groups by name, unit and category together, so each group is listed once."""
    rows = profile_rows(food_nutrient, nutrient, food, branded, release)
    return summarize(rows, ("name", "unit_name", "branded_food_category")).select(
        "name", "unit_name", "branded_food_category", "sample_size", "avg_amount")


def nutrient_profile_rollup_frame(food_nutrient: DataFrame, nutrient: DataFrame, food: DataFrame,
                                  branded: DataFrame, release: dt.date) -> DataFrame:
    """Profile with per-name subtotals and a grand total (level 2, 1 and 0)."""
    rows = profile_rows(food_nutrient, nutrient, food, branded, release)
    out = rows.rollup("name", "branded_food_category").agg(
        F.count(F.lit(1)).alias("sample_size"),
        stable_mean("amount").alias("avg_amount"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return out.select(level.alias("level"), "name", "branded_food_category", "sample_size", "avg_amount")
