"""Session-level helpers: a sensible session, the shared work folder and guarded broadcasts."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_READ_ROWS = "spark.sql.parquet.columnarReaderBatchSize"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_CSV_BUFFER = "spark.sql.csv.parser.inputBufferSize"


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "larder") -> SparkSession:
    """A session tuned for the jobs here: adaptive execution on, UTC clock, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, taken from ``spark.checkpoint.dir``.

    The setting must name storage that every executor and the driver can
    reach; a folder set with ``SparkContext.setCheckpointDir`` also counts.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    return folder.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/larder-work/{name}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside remove their shuffle files when they end, so that a job of many steps
    needs the disk of its largest step only.  The session's own setting is restored afterwards."""
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


@contextlib.contextmanager
def small_batches(spark: SparkSession, size: str = "4m", rows: int = 512) -> Iterator[None]:
    """Queries run inside read Parquet files ``rows`` rows at a time and hand rows to Python in batches of about
    ``size``, so that batches of long texts and their copies take little of an executor's memory.  The session's
    own settings are restored afterwards."""
    before = {name: spark.conf.get(name) for name in (_BATCH_BYTES, _READ_ROWS)}
    spark.conf.set(_BATCH_BYTES, size)
    spark.conf.set(_READ_ROWS, str(rows))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextlib.contextmanager
def open_partitions(spark: SparkSession, most: int = 8) -> Iterator[None]:
    """Writes inside keep the files of up to ``most`` partitions open in a task, instead of sorting the task's
    rows by partition first, for which they are all held in memory.  Further partitions are sorted as usual.
    The session's own setting is restored afterwards."""
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, str(most))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


@contextlib.contextmanager
def small_files(spark: SparkSession, cost: str = "256k") -> Iterator[None]:
    """Queries run inside read folders of very many small files.  A few tasks for each core list the folders,
    instead of one task for each folder, and a task reads as many files as fit its partition when opening one
    counts as reading ``cost``.  The CSV reader takes a new buffer for each file, so that one is small too.  The
    session's own settings are restored afterwards."""
    settings = {_LISTING_TASKS: str(4 * spark.sparkContext.defaultParallelism), _OPEN_COST: cost, _CSV_BUFFER: str(64 << 10)}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    Used where a result is read twice and both reads must see the same rows
    (for example to number rows after a sort), and to keep iterative plans
    short.  The table lives on shared storage, so losing an executor never
    loses it, and it is columnar, so later reads prune columns.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/larder-tables/{uuid.uuid4().hex}"
    with freed_shuffles(spark), small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_table(df: DataFrame) -> DataFrame:
    """Materialise a derived table that is expected to be small.

    Once written, its size is known from its files, so Spark's planner
    broadcasts it when it is under the broadcast threshold and uses a
    shuffle join otherwise; the join reads the stored rows instead of
    recomputing the plan that produced them.
    """
    return checkpoint(df)
