"""A training-corpus pipeline: identify languages, remove copies, near copies and benchmark text, then tokenise.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``.  All but the last return
the columns of ``docs`` unchanged, with the rows that the stage keeps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm import bpe, decontaminate, exact, language, near
from larder.llm.texts import read_documents
from larder.session import checkpoint, small_table, work_dir


def _without(docs: DataFrame, dropped: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``dropped`` returns, given the rows and the name of a column that numbers them.

    Documents may share a doc_id or lack one, so decisions are made about rows.  A row's number comes from its file
    and its place in it, which are the same in every read, so no copy of the texts is needed.
    """
    row = "row_number"
    while row in docs.columns:
        row += "_"
    place = docs.metadataColumn("_metadata")
    files = docs.select(place["file_path"].alias("path")).distinct()
    number = small_table(files.select("path", F.row_number().over(Window.orderBy("path")).alias("file")))
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), place["file_path"].alias("path"), place["row_index"].alias("at"))
    rows = found.join(number, "path").select("doc.*", (F.col("file").cast("long") * 2 ** 40 + F.col("at")).alias(row))
    return rows.join(checkpoint(dropped(rows, row).select(row).distinct()), row, "left_anti").select(docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, in the small batches of a written step; texts without any letter go."""
    found = language.identify_languages(docs, language.train_language_model(docs))
    return checkpoint(found.where(~F.col("lang_pred").eqNullSafe(F.lit(language.UNDETERMINED))).select(docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    index = exact.digest_index(spark, work_dir(spark, "digest-index"))
    return _without(docs, lambda rows, row: exact.deduplicate(rows, index, key=row).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by 80 percent of their five-word shingles."""
    return _without(docs, lambda rows, row: near.near_duplicate_groups(rows, key=row).where("not kept"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, lambda rows, row: decontaminate.contained_items(rows, items, key=row))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, encoded in the small batches of a written step to bound memory."""
    return checkpoint(bpe.encode_documents(docs, bpe.tokenizer_json("word_bpe_49k.json")))


STAGES = [
    ("language identification", keep_identified),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("BPE encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
