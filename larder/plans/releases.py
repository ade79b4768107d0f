"""Jobs across releases: snapshots, histories, diffs, discovery, landing and the scheduled refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder import schemas
from larder.functions.keys import trim_space
from larder.operators.matching import keyed
from larder.operators.ordering import with_position
from larder.operators.profile import nutrient_profile_frame
from larder.plans.profile import report_order
from larder.session import work_dir
from larder.sinks.landing import land_tables
from larder.sinks.report import write_report
from larder.sources.tables import read_table, release_rows, table_path

FOOD_ATTRIBUTES = ["data_type", "description", "food_category_id", "publication_date"]


def _least_nulls_last(cols: list[str]) -> Column:
    """A struct whose ascending order is ``cols`` ascending with NULL last, column by column."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def release_index(df: DataFrame) -> DataFrame:
    """Distinct releases of a table numbered 0, 1, ... in date order.

    The release dates are collected once (a release is a dated snapshot, so
    there are few of them) and turned into a literal table, which is
    broadcast: its size is the number of dates just counted.
    """
    spark = df.sparkSession
    dates = sorted(r[0] for r in df.select("release_date").distinct().collect() if r[0] is not None)
    rows = [(d, i) for i, d in enumerate(dates)]
    return F.broadcast(spark.createDataFrame(rows, "release_date DATE, _idx INT"))


def _food_versions(spark: SparkSession, base: str) -> DataFrame:
    """Per valid key and release, the least attribute tuple (NULL last): one row each."""
    food = keyed(read_table(spark, base, "food"))
    picked = food.groupBy("fdc_id", "release_date").agg(F.min(_least_nulls_last(FOOD_ATTRIBUTES)).alias("_v"))
    return picked.select("fdc_id", "release_date", *[F.col(f"_v.{c}").alias(c) for c in FOOD_ATTRIBUTES])


def snapshot_rows(release_food: DataFrame) -> DataFrame:
    """Food rows of one or more releases in snapshot form, one row per valid key and release."""
    food = keyed(release_food)
    picked = food.groupBy("fdc_id", "release_date").agg(F.min(_least_nulls_last(FOOD_ATTRIBUTES)).alias("_v"))
    return picked.select("fdc_id", *[F.col(f"_v.{c}").alias(c) for c in FOOD_ATTRIBUTES],
                         F.col("release_date").alias("first_release"), F.col("release_date").alias("last_release"))


def upsert_snapshot(snapshot: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge snapshot-form rows into a snapshot by key.

    The merged row keeps the earliest first release, the latest last release,
    and the attributes of the latest release (the least tuple when several
    rows share it).  The merge is associative and idempotent, so applying
    releases one at a time, in any grouping, or again, gives the same table.
    """
    rows = incoming if snapshot is None else snapshot.unionByName(incoming)
    latest_first = F.struct(F.datediff(F.lit("9999-12-31").cast("date"), "last_release").alias("_age"),
                            _least_nulls_last(FOOD_ATTRIBUTES).alias("_v"))
    merged = rows.groupBy("fdc_id").agg(
        F.min("first_release").alias("first_release"),
        F.max("last_release").alias("last_release"),
        F.min(latest_first).alias("_pick"))
    return merged.select("fdc_id", *[F.col(f"_pick._v.{c}").alias(c) for c in FOOD_ATTRIBUTES],
                         "first_release", "last_release")


def latest_food_snapshot(spark: SparkSession, base: str, snapshot_dir: str | None = None) -> DataFrame:
    """Current food table: each food from the latest release that lists it, with first and last release.

    Releases are upserted one at a time, in date order, into a snapshot table;
    each version is written to its own folder and read back, which also cuts
    the lineage between releases.
    """
    out = snapshot_dir or work_dir(spark, "latest_food_snapshot")
    food = read_table(spark, base, "food")
    releases = sorted(r[0] for r in food.select("release_date").distinct().collect() if r[0] is not None)
    current = None
    for i, d in enumerate(releases):
        merged = upsert_snapshot(current, snapshot_rows(release_rows(food, d)))
        merged.write.mode("overwrite").parquet(f"{out}/v{i}")
        current = spark.read.parquet(f"{out}/v{i}")
    if current is None:
        return snapshot_rows(food)
    return current.select("fdc_id", *FOOD_ATTRIBUTES, "first_release", "last_release")


def food_release_history(spark: SparkSession, base: str) -> DataFrame:
    """Versioned history: one row per unbroken run of releases with unchanged attributes.

    Per key there is at most one row per release, so the window that finds
    runs holds a bounded number of rows whatever the size of the table.
    """
    versions = _food_versions(spark, base)
    idx = release_index(read_table(spark, base, "food"))
    v = versions.join(idx, "release_date")
    w = Window.partitionBy("fdc_id").orderBy("_idx")
    same_as_prev = F.lit(True)
    for c in FOOD_ATTRIBUTES:
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = v.withColumn(
        "_new", ~(F.coalesce(F.lag("_idx").over(w) == F.col("_idx") - 1, F.lit(False)) & same_as_prev)
    ).withColumn("_run", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("fdc_id", "_run").agg(
        F.min("release_date").alias("valid_from"), F.max("release_date").alias("valid_to"),
        *[F.first(c).alias(c) for c in FOOD_ATTRIBUTES],
    ).select("fdc_id", "valid_from", "valid_to", "data_type", "description", "food_category_id",
             "publication_date")


def _with_previous(current: DataFrame, key: list[str], idx: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each (key, release) state with the state of the release before it.

    ``current`` has ``key``, ``release_date`` and a ``_state`` column.  The
    result has ``key``, ``release_date`` (the later release), ``_new`` and
    ``_old`` states; with ``how='full'`` one side may be missing.
    """
    cur = current.join(idx, "release_date").select(*key, "_idx", F.col("_state").alias("_new"))
    prev = current.join(idx, "release_date").select(*key, (F.col("_idx") + 1).alias("_idx"),
                                                    F.col("_state").alias("_old"))
    max_idx = idx.count() - 1
    paired = cur.join(prev, [*key, "_idx"], how).where((F.col("_idx") >= 1) & (F.col("_idx") <= max_idx))
    return paired.join(idx, "_idx").drop("_idx")


def release_diff_foods(spark: SparkSession, base: str) -> DataFrame:
    """Foods added, removed or changed in each release since the one before it.

    A food's state in a release is its set of distinct attribute tuples.  The
    sets are compared without gathering them: tuples of release r and of its
    predecessor are matched by a null-safe full join on (key, release,
    tuple), and per key and release an unmatched tuple on either side means
    the sets differ.
    """
    food = keyed(read_table(spark, base, "food"))
    idx = release_index(food)
    max_idx = idx.count() - 1
    tuples = food.select("fdc_id", "release_date", *FOOD_ATTRIBUTES).distinct().join(idx, "release_date")
    cur = tuples.select("fdc_id", "_idx", *FOOD_ATTRIBUTES, F.lit(True).alias("_in_new"))
    prev = tuples.select(F.col("fdc_id").alias("_pf"), (F.col("_idx") + 1).alias("_pi"),
                         *[F.col(c).alias(f"_p_{c}") for c in FOOD_ATTRIBUTES], F.lit(True).alias("_in_old"))
    cond = (cur["fdc_id"] == prev["_pf"]) & (cur["_idx"] == prev["_pi"])
    for c in FOOD_ATTRIBUTES:
        cond = cond & cur[c].eqNullSafe(prev[f"_p_{c}"])
    paired = cur.join(prev, cond, "full").select(
        F.coalesce("fdc_id", "_pf").alias("fdc_id"), F.coalesce("_idx", "_pi").alias("_idx"), "_in_new", "_in_old")
    per_key = paired.where((F.col("_idx") >= 1) & (F.col("_idx") <= max_idx)).groupBy("fdc_id", "_idx").agg(
        F.max(F.col("_in_new").isNotNull()).alias("_any_new"),
        F.max(F.col("_in_old").isNotNull()).alias("_any_old"),
        F.max(F.col("_in_new").isNull() | F.col("_in_old").isNull()).alias("_unmatched"))
    change = (F.when(~F.col("_any_old"), "added").when(~F.col("_any_new"), "removed")
              .when(F.col("_unmatched"), "changed"))
    return per_key.join(idx, "_idx").select("release_date", "fdc_id", change.alias("change")) \
        .where(F.col("change").isNotNull())


def category_drift(spark: SparkSession, base: str) -> DataFrame:
    """Branded foods whose trimmed category changed between consecutive releases."""
    bf = keyed(read_table(spark, base, "branded_food"))
    cat = trim_space("branded_food_category")
    states = bf.groupBy("fdc_id", "release_date").agg(
        F.min(F.struct(cat.isNull().alias("_null"), cat.alias("c"))).alias("_s")
    ).select("fdc_id", "release_date", F.col("_s.c").alias("_state"))
    paired = _with_previous(states, ["fdc_id"], release_index(bf))
    return paired.where(~F.col("_new").eqNullSafe(F.col("_old"))).select(
        "fdc_id", "release_date", F.col("_old").alias("old_category"), F.col("_new").alias("new_category"))


def release_amount_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Measurements whose amount changed between consecutive releases (NaN equals NaN)."""
    fn = read_table(spark, base, "food_nutrient")
    states = fn.groupBy("id", "release_date").agg(
        F.max(F.struct("amount", "fdc_id", "nutrient_id")).alias("_state"))
    paired = _with_previous(states, ["id"], release_index(fn))
    changed = paired.where(~F.col("_new.amount").eqNullSafe(F.col("_old.amount")))
    return changed.select("id", "release_date", F.col("_new.fdc_id").alias("fdc_id"),
                          F.col("_new.nutrient_id").alias("nutrient_id"),
                          F.col("_old.amount").alias("old_amount"), F.col("_new.amount").alias("new_amount"))


# Names of a release's archive and unpacked folder; the product prefix is a parameter.
ARCHIVE_NAME_FORMAT = "%s_%s.zip"
FOLDER_NAME_FORMAT = "%s_Central_csv_%s"


def release_discover(spark: SparkSession, base: str, first: str | dt.date = "2022-04-25",
                     last: str | dt.date = "2022-04-30", product: str = "***") -> DataFrame:
    """Candidate days of a date range that have a release, with archive and folder names."""
    lo, hi = F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")
    # A range whose first day is after its last is empty (sequence would count down).
    days = spark.range(1).where(lo <= hi).select(F.explode(F.sequence(lo, hi)).alias("release_date"))
    present = read_table(spark, base, "food_nutrient").select("release_date").distinct()
    found = days.join(present, "release_date", "left_semi")
    d = F.date_format("release_date", "yyyy-MM-dd")
    return found.select("release_date",
                        F.format_string(ARCHIVE_NAME_FORMAT, F.lit(product), d).alias("archive_name"),
                        F.format_string(FOLDER_NAME_FORMAT, F.lit(product), d).alias("folder_name"))


def release_snapshot_land(spark: SparkSession, base: str, lake_dir: str | None = None) -> DataFrame:
    """Land every release of the dump tables, raw and complete, and report what was landed."""
    lake = lake_dir or work_dir(spark, "lake")
    land_tables(spark, base, lake, schemas.RELEASE_TABLES)
    parts = [
        spark.read.schema(schemas.TABLES[name]).parquet(table_path(lake, name))
        .groupBy("release_date").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "release_date", "row_count")
        for name in schemas.RELEASE_TABLES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def release_report_refresh(spark: SparkSession, base: str, run_date: str | dt.date = "2022-04-28",
                           lake_dir: str | None = None, report_dir: str | None = None) -> DataFrame:
    """Scheduled run for one date: land the release if it exists and write its profile report.

    Nothing is written when no release has that date.  Landing overwrites only
    that date's partitions, so a rerun or a resumed run gives the same tables.
    """
    d = dt.date.fromisoformat(str(run_date))
    fn_source = read_table(spark, base, "food_nutrient")
    empty = spark.createDataFrame([], "position BIGINT, name STRING, branded_food_category STRING, "
                                      "sample_size BIGINT, avg_amount DOUBLE, unit_name STRING")
    if release_rows(fn_source, d).limit(1).count() == 0:
        return empty
    lake = lake_dir or work_dir(spark, "lake")
    land_tables(spark, base, lake, schemas.RELEASE_TABLES, release=d)
    land_tables(spark, base, lake, ("nutrient", "food_category"))

    def landed(name):
        return spark.read.schema(schemas.TABLES[name]).parquet(table_path(lake, name))

    profile = nutrient_profile_frame(landed("food_nutrient"), landed("nutrient"), landed("food"),
                                     landed("branded_food"), d)
    positioned = with_position(profile, report_order())
    write_report(positioned, report_dir or f"{lake}/reports/release_date={d.isoformat()}")
    return positioned.select("position", "name", "branded_food_category", "sample_size", "avg_amount",
                             "unit_name")


def release_range_refresh(spark: SparkSession, base: str, first: str | dt.date = "2022-04-25",
                          last: str | dt.date | None = None, lake_dir: str | None = None) -> DataFrame:
    """Scheduled runs for every day from ``first`` to ``last`` (default: the latest release) that has a release.

    Each release is landed and reported by :func:`release_report_refresh`, which replaces only what
    belongs to its date; so a range can be run again, resumed or split into shorter ones.  Reports lie in
    ``<lake>/reports/release_date=<day>``.
    """
    lake = lake_dir or work_dir(spark, "lake")
    day = F.col("release_date")
    wanted = day >= F.lit(str(first)).cast("date")
    if last is not None:
        wanted &= day <= F.lit(str(last)).cast("date")
    # One row per release in the range, however large the releases are.
    days = sorted(r[0] for r in read_table(spark, base, "food_nutrient").where(wanted).select(day).distinct().collect())
    out = spark.createDataFrame([], "release_date DATE, position BIGINT, name STRING, branded_food_category STRING, "
                                    "sample_size BIGINT, avg_amount DOUBLE, unit_name STRING")
    for d in days:
        report = release_report_refresh(spark, base, d, lake_dir=lake)
        out = out.unionByName(report.withColumn("release_date", F.lit(d)))
    return out


def landed_column_summary(spark: SparkSession, lake: str) -> DataFrame:
    """Per landed table, release and column: rows, filled values and the total length of texts.

    A check that landing lost nothing.  Undated tables have a NULL release; ``text_chars`` is NULL for
    columns that hold no text.
    """
    parts = []
    for name in (*schemas.RELEASE_TABLES, "nutrient", "food_category"):
        table = read_table(spark, lake, name)
        dated = "release_date" in table.columns
        columns = [f for f in schemas.TABLES[name].fields if f.name != "release_date"]
        each = F.array(*[F.struct(
            F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"), F.count(f.name).alias("filled"),
            (F.coalesce(F.sum(F.char_length(f.name)), F.lit(0)) if f.dataType.typeName() == "string"
             else F.lit(None)).cast("long").alias("text_chars")) for f in columns])
        day = F.col("release_date") if dated else F.lit(None).cast("date")
        parts.append(table.groupBy(day.alias("release_date")).agg(each.alias("_c"))
                     .select(F.lit(name).alias("table_name"), "release_date", F.inline("_c")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
