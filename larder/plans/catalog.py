"""Brand catalog jobs over ``branded_food`` (and ``food`` for dates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.keys import food_key, normalized_text, stable_mean, trim_space, word_tokens
from larder.operators.labelling import predict_labels, train_labels
from larder.operators.matching import keyed
from larder.operators.similarity import connected_components, near_pairs
from larder.session import checkpoint, small_table
from larder.sources.tables import latest_release, read_table, release_rows


def brand_owner_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Per release and normalised owner: distinct foods and distinct normalised categories."""
    bf = keyed(read_table(spark, base, "branded_food"))
    return bf.groupBy("release_date", normalized_text("brand_owner").alias("owner_key")).agg(
        F.countDistinct("fdc_id").alias("foods"),
        F.countDistinct(normalized_text("branded_food_category")).alias("categories"))


def market_country_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per release and market country: distinct foods and mean serving size of distinct rows."""
    bf = keyed(read_table(spark, base, "branded_food")).select(
        "release_date", "fdc_id", "market_country", "serving_size").distinct()
    return bf.groupBy("release_date", "market_country").agg(
        F.countDistinct("fdc_id").alias("foods"), stable_mean("serving_size").alias("avg_serving_size"))


# Spellings of serving units in the brand rows and the unit each stands for
# (compared lower-cased and trimmed).
SERVING_UNITS = {"g": "g", "grm": "g", "ml": "ml", "mlt": "ml"}


def serving_unit(c: str = "serving_size_unit"):
    """The normalised serving unit: 'g' or 'ml' for their known spellings, else the trimmed lower-cased text."""
    u = F.lower(trim_space(c))
    expr = None
    for spelling, unit in SERVING_UNITS.items():
        expr = (F.when(u == spelling, F.lit(unit)) if expr is None else expr.when(u == spelling, F.lit(unit)))
    return expr.otherwise(u)


def serving_size_by_unit(spark: SparkSession, base: str) -> DataFrame:
    """Per release, market country and normalised serving unit: foods and their mean serving size.

    Takes distinct (valid key, country, unit, serving size) rows, so repeated
    brand rows count once, and reads 'g', 'GRM', 'g ' (and 'ml', 'MLT') as
    one unit each.
    """
    bf = keyed(read_table(spark, base, "branded_food")).select(
        "release_date", "fdc_id", "market_country", serving_unit().alias("serving_unit"), "serving_size").distinct()
    return bf.groupBy("release_date", "market_country", "serving_unit").agg(
        F.countDistinct("fdc_id").alias("foods"), stable_mean("serving_size").alias("avg_serving_size"))


def distinct_owners_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct normalised owners per normalised category and release (HyperLogLog++)."""
    bf = read_table(spark, base, "branded_food")
    return bf.groupBy("release_date", normalized_text("branded_food_category").alias("category_key")).agg(
        F.approx_count_distinct(normalized_text("brand_owner"), rsd).alias("approx_owners"))


def category_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per release and category, brand-listed foods and how many of them have any measurement."""
    bf = keyed(read_table(spark, base, "branded_food")).select(
        "release_date", "fdc_id", "branded_food_category").distinct()
    measured = read_table(spark, base, "food_nutrient").select(
        "release_date", F.col("fdc_id").alias("_mid")).distinct().withColumn("_m", F.lit(True))
    joined = bf.join(measured, (bf["release_date"] == measured["release_date"]) & (bf["fdc_id"] == measured["_mid"]),
                     "left").select(bf["release_date"], "fdc_id", "branded_food_category", "_m")
    return joined.groupBy("release_date", "branded_food_category").agg(
        F.countDistinct("fdc_id").alias("foods"),
        F.countDistinct(F.when(F.col("_m"), F.col("fdc_id"))).alias("measured"))


def _latest_branded(spark: SparkSession, base: str) -> DataFrame:
    bf = read_table(spark, base, "branded_food")
    return release_rows(bf, latest_release(bf))


def ingredient_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Ingredient words of the latest release: foods listing each word and total occurrences."""
    rows = _latest_branded(spark, base).select("fdc_id", "ingredients").distinct()
    tokens = rows.select("fdc_id", F.explode(word_tokens("ingredients")).alias("token"))
    return tokens.groupBy("token").agg(F.countDistinct("fdc_id").alias("foods"),
                                       F.count(F.lit(1)).alias("occurrences"))


def near_duplicate_ingredients(spark: SparkSession, base: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of foods of the latest release with nearly identical ingredient word sets."""
    bf = keyed(_latest_branded(spark, base))
    # A food's different rows count together.
    words = bf.select("fdc_id", F.array_distinct(word_tokens("ingredients")).alias("words")).where("size(words) > 0")
    sets = checkpoint(words.groupBy("fdc_id").agg(F.array_distinct(F.flatten(F.collect_set("words"))).alias("tokens")))
    pairs = near_pairs(sets, "fdc_id", "tokens", threshold)
    return pairs.select(F.col("key_a").alias("fdc_id_a"), F.col("key_b").alias("fdc_id_b"), "jaccard")


def gtin_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Foods that are one product by barcode (leading zeros ignored), grouped across releases."""
    bf = keyed(read_table(spark, base, "branded_food"))
    barcode = F.regexp_replace(trim_space("gtin_upc"), "^0+", "")
    edges = bf.select("fdc_id", barcode.alias("barcode")).where(
        F.col("barcode").isNotNull() & (F.col("barcode") != ""))
    comps = connected_components(edges, "fdc_id", "barcode")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").where(F.col("group_size") >= 2).select(
        "fdc_id", F.col("component").alias("group_id"), "group_size")


def product_reformulations(spark: SparkSession, base: str) -> DataFrame:
    """Releases in which a product's ingredient words differ from those it had before, with the words added and removed.

    A product is a barcode without leading zeros, whatever its food id.  Releases in which it has no words are skipped.
    """
    barcode = F.regexp_replace(trim_space("gtin_upc"), "^0+", "").alias("barcode")
    words = read_table(spark, base, "branded_food").select(barcode, "release_date", F.explode(word_tokens("ingredients")).alias("word"))
    # Words are gathered before the shuffle; a product has one row per release after it.
    sets = words.where("barcode != ''").groupBy("barcode", "release_date").agg(F.sort_array(F.collect_set("word")).alias("words"))
    releases = Window.partitionBy("barcode").orderBy("release_date")
    both = sets.withColumn("previous_release", F.lag("release_date").over(releases)).withColumn("earlier", F.lag("words").over(releases))
    return both.where(F.col("words") != F.col("earlier")).select(
        "barcode", "release_date", "previous_release", F.array_except("words", "earlier").alias("added"),
        F.array_except("earlier", "words").alias("removed"))


def stratified_food_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of (food, category) members of the latest release.

    Each member is kept when a hash of its key and the seed falls below the
    fraction, so every category is sampled at the same rate, independently
    per member, and a rerun with the same seed keeps the same rows.
    """
    members = keyed(_latest_branded(spark, base)).select("fdc_id", "branded_food_category").distinct()
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.col("fdc_id"), F.lit(seed)), F.lit(scale))
    return members.where(u < F.lit(int(fraction * scale)))


def limit_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the food table, in no stated order."""
    return read_table(spark, base, "food").limit(n)


def publication_lag(spark: SparkSession, base: str) -> DataFrame:
    """Publication dates parsed (ISO or M/D/YYYY) and their lead time before each release, in days."""
    food = read_table(spark, base, "food").select("release_date", "fdc_id", "publication_date").distinct()
    t = trim_space("publication_date")
    pub = (F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
           .when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "M/d/yyyy")))
    return food.withColumn("pub_date", pub).withColumn(
        "lag_days", F.datediff("release_date", "pub_date").cast("int"))


# What a category may be told from.
_TRAITS = ("brand_owner", "brand_name", "ingredients", "serving_size_unit", "market_country")


def missing_category_predict(spark: SparkSession, base: str) -> DataFrame:
    """A category for each branded food of the latest release that lists none.

    ``source`` tells whether it is the food's newest earlier category (``history``) or one predicted from its
    ingredients, owner, brand and serving (``model``).  Categories that differ in case only are one, shown as
    most foods write it.  Without any categorised food in the release there is nothing to predict from, and only
    foods with a history are listed.
    """
    branded = read_table(spark, base, "branded_food")
    latest = latest_release(branded)
    category = F.nullif(trim_space("branded_food_category"), F.lit(""))
    rows = branded.select(food_key("fdc_id").alias("fdc_id"), category.alias("category"), "release_date", *_TRAITS).where("fdc_id is not null")
    now = rows.where(F.col("release_date") == F.lit(latest))
    traits = F.array_compact(F.array(*[F.concat(F.lit(f"{c}: "), normalized_text(F.col(c).cast("string"))) for c in _TRAITS if c != "ingredients"]))
    tokens = F.concat(traits, F.coalesce(word_tokens("ingredients"), F.array().cast("array<string>")))
    # Of a food's different rows the least one describes it, which copies don't change.
    foods = checkpoint(now.groupBy("fdc_id").agg(
        F.min("category").alias("category"), F.min(F.struct(*_TRAITS)).alias("traits")).select("fdc_id", "category", "traits.*")
        .select("fdc_id", "category", F.array_distinct(tokens).alias("tokens")))
    missing = foods.where("category is null")
    earlier = rows.where((F.col("release_date") < F.lit(latest)) & F.col("category").isNotNull())
    known = earlier.join(missing, "fdc_id", "left_semi").groupBy("fdc_id", "release_date").agg(F.min("category").alias("category")).groupBy(
        "fdc_id").agg(F.max_by("category", "release_date").alias("category"))
    known = checkpoint(known.withColumn("source", F.lit("history")))
    spelled = foods.groupBy(F.lower("category").alias("label"), "category").count().groupBy("label").agg(
        F.min(F.struct(-F.col("count"), "category"))["category"].alias("category"))
    model = train_labels(foods.withColumn("label", F.lower("category")), "fdc_id", "label", "tokens")
    if model is None:
        return known
    guessed = predict_labels(missing.join(known, "fdc_id", "left_anti"), model, "fdc_id", "tokens")
    return known.unionByName(guessed.join(small_table(spelled), "label").select("fdc_id", "category", F.lit("model").alias("source")))
