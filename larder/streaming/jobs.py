"""Structured Streaming jobs: landing measurements, keeping API nutrients current, hourly fetch
counts and an incrementally maintained nutrient profile.

Every job reads its table as a stream of files, keeps its progress in a
checkpoint folder, runs either to completion over what
has arrived (scheduled runs) or continuously (``every="1 minute"``), and writes through ``foreachBatch``
into a sink that tolerates replays: a restarted query re-runs at most the
last, uncommitted batch, and each batch's output is written so that running
it twice leaves the same table.

Sinks whose rows later batches replace or add to are described in ``versions``.  One
that no batch has reached yet reads as an empty table.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larder import schemas
from larder.functions.keys import exact_part, inexact_part, keep_amount
from larder.operators.api import BODY, parsed
from larder.operators.matching import food_catalog, match_nutrients
from larder.operators.profile import attach_units
from larder.session import work_dir
from larder.sources.tables import file_system, path_exists, read_table, release_rows, resolve_release, table_path
from larder.streaming.versions import VersionedSink, newest, totals


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``source`` as a stream of Parquet files, with its declared schema.

    ``source/<name>.parquet`` may be a folder of files (each file arrives as
    it appears) or a single file.
    """
    path = table_path(source, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    fs, at = file_system(spark, path)
    if not fs.isFile(at):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


def _start(writer, every: str | None) -> StreamingQuery | None:
    """Start a stream writer.

    With ``every`` unset, process everything available now and wait for it
    (a scheduled run); otherwise keep running, one batch per ``every``
    (for example ``"1 minute"``), and return the running query.
    """
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


# Landing measurements -------------------------------------------------------

def land_measurement_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            every: str | None = None) -> StreamingQuery | None:
    """Land ``food_nutrient`` files into ``target`` partitioned by release, without repeats.

    Each batch removes its own repeats, then drops rows already landed (a
    null-safe anti-join on all columns) and appends the rest.  The landed
    side is read only for the batch's releases (partition pruning) and id
    ranges (row groups skipped by their statistics).  A replayed batch finds
    its rows already landed, so restarts add nothing twice.
    """
    columns = schemas.FOOD_NUTRIENT.fieldNames()

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates()
        if path_exists(spark, target):
            # Per release in the batch, the id range it covers: one small row per release.
            spans = rows.groupBy("release_date").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).collect()
            if not spans:
                return
            in_batch = F.lit(False)
            for span in spans:
                in_batch = in_batch | ((F.col("release_date") == F.lit(span["release_date"]))
                                       & F.col("id").between(span["lo"], span["hi"]))
            landed = spark.read.schema(schemas.FOOD_NUTRIENT).parquet(target).where(in_batch)
            cond = [rows[c].eqNullSafe(landed[c]) for c in columns]
            rows = rows.join(landed, cond, "left_anti")
        rows.select(*columns).write.mode("append").partitionBy("release_date").parquet(target)

    writer = (stream_table(spark, source, "food_nutrient", max_files_per_trigger)
              .writeStream.foreachBatch(land).option("checkpointLocation", checkpoint))
    return _start(writer, every)


def food_nutrient_stream_land(spark: SparkSession, base: str, target: str | None = None,
                              checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the measurement stream and return the landed table."""
    root = work_dir(spark, "food_nutrient_stream_land")
    target = target or f"{root}/table"
    land_measurement_stream(spark, base, target, checkpoint or f"{root}/checkpoint", max_files_per_trigger)
    return spark.read.schema(schemas.FOOD_NUTRIENT).parquet(target).select(*schemas.FOOD_NUTRIENT.fieldNames())


# Current API nutrients ------------------------------------------------------

_ELEMENT = BODY["nutrients"].dataType.elementType

_PAYLOAD_SINK = VersionedSink(T.StructType([
    T.StructField("fdc_id", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("rejected", T.BooleanType()),
    T.StructField("n", _ELEMENT),
]), newest("fdc_id", by=("fetched_at", "request_id")))


def normalize_payload_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             every: str | None = None, merge_every: int = 50) -> StreamingQuery | None:
    """Append, per batch, each fetched food's latest usable record of that batch to a versioned sink.

    Each record contributes one marker row (its version, and whether it was
    rejected) plus one row per nutrient element.  :func:`current_payload_nutrients`
    keeps, per food, the rows of its newest version, so a later fetch replaces
    a food's rows whatever order the fetches arrive in.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        usable = parsed(batch).where("usable")
        best = usable.groupBy(F.col("body.fdc_id").cast("int").alias("fdc_id")).agg(
            F.max(F.struct("fetched_at", "request_id", "body")).alias("_k"))
        best = best.select("fdc_id", "_k.fetched_at", "_k.request_id", "_k.body")
        rejected = F.coalesce(F.char_length("body.ingredients") > schemas.INGREDIENTS_MAX_CHARS, F.lit(False))
        elements = best.select(
            "fdc_id", "fetched_at", "request_id", rejected.alias("rejected"),
            F.explode(F.concat(F.array(F.lit(None).cast(_ELEMENT)),
                               F.coalesce("body.nutrients", F.array().cast(T.ArrayType(_ELEMENT)))))
            .alias("n"))
        _PAYLOAD_SINK.write(elements, sink, batch_id, merge_every)

    writer = (stream_table(spark, source, "api_payload", max_files_per_trigger)
              .writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return _start(writer, every)


def current_payload_nutrients(spark: SparkSession, sink: str) -> DataFrame:
    """Per food, the nutrient rows of its newest record version (none if that version was rejected).

    A batch holds one version of a food, so of a fetch that was delivered again in a later batch
    only the last delivery's rows count.
    """
    cur = _PAYLOAD_SINK.read(spark, sink)
    kept = cur.where(~F.col("rejected") & F.col("n").isNotNull())
    return kept.select("fdc_id", "n.name", "n.nutrient_id", "n.nutrient_number", "n.amount", "n.unitName")


def payload_stream_normalize(spark: SparkSession, base: str, sink: str | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the warehouse nutrients rows current from the fetch stream and return them."""
    root = work_dir(spark, "payload_stream_normalize")
    sink = sink or f"{root}/sink"
    normalize_payload_stream(spark, base, sink, checkpoint or f"{root}/checkpoint", max_files_per_trigger)
    return current_payload_nutrients(spark, sink)


# Hourly fetch counts --------------------------------------------------------

_HOURLY_SINK = VersionedSink(T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fdc_id", T.LongType()),
    T.StructField("requests", T.LongType()),
]), totals("window_start", "status", "fdc_id"))


def hourly_fetch_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               max_files_per_trigger: int | None = None,
                               every: str | None = None, merge_every: int = 50) -> StreamingQuery | None:
    """Fetches per UTC hour, status and food id, however late they arrive.

    Each batch is counted on its own and the counts are added up when the sink is
    read, so no state is kept and no fetch comes too late.  Counts are per food id, so a
    busy hour is spread over many rows and distinct ids can still be told.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window("fetched_at", "1 hour")["start"].alias("window_start"), "status", "fdc_id").agg(
            F.count(F.lit(1)).alias("requests"))
        _HOURLY_SINK.write(counts, sink, batch_id, merge_every)

    writer = (stream_table(spark, source, "api_payload", max_files_per_trigger)
              .writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return _start(writer, every)


def hourly_counts_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Requests and distinct ids per hour and status."""
    return _HOURLY_SINK.read(spark, sink).groupBy("window_start", "status").agg(
        F.sum("requests").cast("long").alias("requests"), F.count("fdc_id").alias("distinct_ids"))


def fetch_hourly_counts(spark: SparkSession, base: str, sink: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """API fetches per UTC hour and status from the fetch stream, late rows included."""
    root = work_dir(spark, "fetch_hourly_counts")
    sink = sink or f"{root}/sink"
    hourly_fetch_counts_stream(spark, base, sink, checkpoint or f"{root}/checkpoint", max_files_per_trigger)
    return hourly_counts_from_sink(spark, sink)


# Incremental nutrient profile -----------------------------------------------

_PROFILE_SINK = VersionedSink(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("branded_food_category", T.StringType()),
    T.StructField("sample_size", T.LongType()),
    T.StructField("_n", T.LongType()),
    T.StructField("_exact", T.DecimalType(38, 12)),
    T.StructField("_rest", T.DoubleType()),
]), totals("name", "branded_food_category"))


def release_part(path: str, release: dt.date) -> str:
    """The part of a sink or checkpoint folder that belongs to one release."""
    return f"{path}/release_date={release}"


def incremental_profile_stream(spark: SparkSession, source: str, static_base: str, release: dt.date, sink: str,
                               checkpoint: str, max_files_per_trigger: int | None = None,
                               every: str | None = None, merge_every: int = 50) -> StreamingQuery | None:
    """Maintain per (name, category) counts and sums of the release's measurements as they stream in.

    The nutrient dimension and the food catalog are static; each batch is
    joined to them and summed up on its own, and the sums are added up when the
    sink is read.  Every release has its own progress and output under ``checkpoint`` and
    ``sink``, so a newer release never mixes with the one before it and starts with
    the first file, however many files earlier runs have read.
    """
    nutrient = read_table(spark, static_base, "nutrient")
    catalog = food_catalog(release_rows(read_table(spark, static_base, "food"), release),
                           release_rows(read_table(spark, static_base, "branded_food"), release))
    facts = release_rows(stream_table(spark, source, "food_nutrient", max_files_per_trigger), release)
    matched = match_nutrients(facts.select("fdc_id", "nutrient_id", "amount"), nutrient)
    rows = matched.where(keep_amount("amount", "unit_name")).join(catalog, "fdc_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("name", "branded_food_category").agg(
            F.count(F.lit(1)).alias("sample_size"), F.count("amount").alias("_n"),
            F.sum(exact_part("amount")).alias("_exact"), F.sum(inexact_part("amount")).alias("_rest"))
        _PROFILE_SINK.write(sums, release_part(sink, release), batch_id, merge_every)

    writer = (rows.select("name", "branded_food_category", "amount").writeStream.foreachBatch(write)
              .option("checkpointLocation", release_part(checkpoint, release)))
    return _start(writer, every)


def nutrient_profile_incremental(spark: SparkSession, base: str, release: dt.date | str | None = None,
                                 sink: str | None = None, checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    """The nutrient profile of a release (default latest), maintained from the measurement stream.

    ``base`` holds the static tables; measurements stream from ``source``
    (default ``base``).
    """
    root = work_dir(spark, "nutrient_profile_incremental")
    sink = sink or f"{root}/sink"
    d = resolve_release(read_table(spark, base, "food_nutrient"), release)
    incremental_profile_stream(spark, source or base, base, d, sink, checkpoint or f"{root}/checkpoint",
                               max_files_per_trigger)
    mean = (F.coalesce(F.col("_exact").cast("double"), F.lit(0.0)) + F.col("_rest")) / F.col("_n")
    summary = _PROFILE_SINK.read(spark, release_part(sink, d)).select(
        "name", "branded_food_category", "sample_size", F.when(F.col("_n") > 0, mean).alias("avg_amount"))
    return attach_units(summary, read_table(spark, base, "nutrient"))

