"""Nutrient profile jobs over the landed release tables.

Each job takes the session and the folder holding the tables, and returns a
DataFrame.  The release defaults to the latest one in ``food_nutrient``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.matching import food_catalog_by_release
from larder.operators.ordering import read_in_order, with_position, write_in_order
from larder.operators.profile import (
    attach_units,
    nutrient_profile_by_unit_frame,
    nutrient_profile_frame,
    nutrient_profile_rollup_frame,
    plausible_matches,
    summarize,
)
from larder.session import work_dir
from larder.sinks.buckets import CATALOG, MEASUREMENTS, food_buckets, land_by_food
from larder.sinks.report import write_report
from larder.sources.tables import read_table, release_rows, resolve_release

DEFAULT_RANKING_NUTRIENT = "Carbohydrate, by difference"


def _inputs(spark: SparkSession, base: str):
    return (read_table(spark, base, "food_nutrient"), read_table(spark, base, "nutrient"),
            read_table(spark, base, "food"), read_table(spark, base, "branded_food"))


def report_order():
    """Report order: name, then mean, both descending with NULL last; the rest break ties."""
    return [F.col("name").desc_nulls_last(), F.col("avg_amount").desc_nulls_last(),
            F.col("branded_food_category").asc_nulls_last(), F.col("unit_name").asc_nulls_last(),
            F.col("sample_size").asc_nulls_last()]


def profile_for_release(spark: SparkSession, base: str, release: dt.date | str | None = None) -> DataFrame:
    fn, nutrient, food, branded = _inputs(spark, base)
    d = resolve_release(fn, release)
    return nutrient_profile_frame(fn, nutrient, food, branded, d)


def nutrient_profile(spark: SparkSession, base: str, release: dt.date | str | None = None,
                     report_dir: str | None = None) -> DataFrame:
    """Per nutrient name and branded category of one release: row count, mean amount and unit.

    The report is also written as CSV (0-based index, the report header, rows
    by name and mean, both descending) to ``report_dir`` or to a fresh folder
    under the session's shared folder.
    """
    profile = profile_for_release(spark, base, release)
    positioned = with_position(profile, report_order())
    write_report(positioned, report_dir or work_dir(spark, "nutrient_profile_report"))
    return positioned.select("name", "branded_food_category", "sample_size", "avg_amount", "unit_name")


def nutrient_profile_by_unit(spark: SparkSession, base: str, release: dt.date | str | None = None) -> DataFrame:
    """Nutrient profile grouped by name, unit and category, so a name under two units is kept apart."""
    fn, nutrient, food, branded = _inputs(spark, base)
    return nutrient_profile_by_unit_frame(fn, nutrient, food, branded, resolve_release(fn, release))


def nutrient_profile_rollup(spark: SparkSession, base: str, release: dt.date | str | None = None) -> DataFrame:
    """Nutrient profile with subtotals per nutrient name and a grand total."""
    fn, nutrient, food, branded = _inputs(spark, base)
    return nutrient_profile_rollup_frame(fn, nutrient, food, branded, resolve_release(fn, release))


def category_ranking(spark: SparkSession, base: str, release: dt.date | str | None = None,
                     nutrient_name: str = DEFAULT_RANKING_NUTRIENT, min_samples: int = 10) -> DataFrame:
    """Categories of one nutrient ranked by mean amount, ascending with NULL last.

    Only groups with more than ``min_samples`` rows are kept; ``position`` is 0-based.
    """
    profile = profile_for_release(spark, base, release)
    chosen = profile.where((F.col("name") == F.lit(nutrient_name)) & (F.col("sample_size") > min_samples))
    ranked = with_position(chosen, [F.col("avg_amount").asc_nulls_last(),
                                    F.col("branded_food_category").asc_nulls_last(),
                                    F.col("unit_name").asc_nulls_last()])
    return ranked.select("position", "branded_food_category", "avg_amount", "sample_size", "unit_name")


def sort_amount_desc(spark: SparkSession, base: str, release: dt.date | str | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Plausible measurements of one release numbered by amount, largest first.

    NaN sorts first, then numbers, NULL last.  The rows are sorted once, written in
    that order to ``output_dir`` or a fresh shared folder, and numbered by their place there.
    """
    fn = read_table(spark, base, "food_nutrient")
    nutrient = read_table(spark, base, "nutrient")
    d = resolve_release(fn, release)
    rows = plausible_matches(fn, nutrient, d, columns=("id", "fdc_id", "amount")).select(
        "id", "fdc_id", "name", "amount", "unit_name")
    folder = output_dir or work_dir(spark, "sort_amount_desc")
    write_in_order(rows, [F.col("amount").desc_nulls_last(), F.col("id").asc(), F.col("fdc_id").asc(),
                          F.col("name").asc_nulls_last(), F.col("unit_name").asc_nulls_last()], folder)
    return read_in_order(spark, folder)


def nutrient_profile_bucketed(spark: SparkSession, base: str, release: dt.date | str | None = None, lake_dir: str | None = None) -> DataFrame:
    """The nutrient profile from measurements that lie bucketed by food beside the food catalog.

    Pays off when one landing serves many profiles: measurements then reach their categories without a shuffle.
    """
    lake = lake_dir or work_dir(spark, "nutrient_profile_bucketed")
    land_by_food(spark, base, lake)
    return profile_from_buckets(spark, lake, read_table(spark, base, "nutrient"), release)


def profile_from_buckets(spark: SparkSession, lake: str, nutrient: DataFrame, release: dt.date | str | None = None) -> DataFrame:
    """The nutrient profile of a release that ``land_by_food`` landed in ``lake``."""
    measurements = food_buckets(spark, lake, MEASUREMENTS)
    day = resolve_release(measurements, release)
    facts = plausible_matches(measurements, nutrient, day, columns=("fdc_id", "amount"))
    rows = facts.join(release_rows(food_buckets(spark, lake, CATALOG), day), "fdc_id")
    return attach_units(summarize(rows), nutrient)


def nutrient_profile_all_releases(spark: SparkSession, base: str) -> DataFrame:
    """The nutrient profile of every release in one pass, for comparing releases.

    Same matching, limits, key rule and catalog as :func:`nutrient_profile`,
    applied within each release; one scan of each table instead of one job
    per release.  Columns: ``release_date`` plus the profile columns.
    """
    fn, nutrient, food, branded = _inputs(spark, base)
    facts = plausible_matches(fn, nutrient, None, columns=("release_date", "fdc_id", "amount"),
                              nutrient_columns=("name",))
    rows = facts.join(food_catalog_by_release(food, branded), ["release_date", "fdc_id"])
    summary = summarize(rows, ("release_date", "name", "branded_food_category"))
    return attach_units(summary, nutrient, extra=("release_date",))
