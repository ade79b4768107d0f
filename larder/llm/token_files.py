"""Token ids as Parquet list columns that allow selective reads.

Documents lie in ascending order of their key, in files that hold one key
range each.  Row groups and pages are kept small and carry indexes, so a reader
fetches the pages of the keys it wants, and the token column only when it asks
for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.bpe import Encoder, tokenizer_json
from larder.llm.texts import made_once, read_documents, slices
from larder.session import freed_shuffles, work_dir


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int, key: str = "doc_id", text: str = "text",
                      encoding: str = "dictionary", row_group_mb: int = 32, page_kb: int = 256) -> None:
    """Encode each whole text, append ``end_id`` and write ``key``, ``n_tokens`` and ``ids`` to ``folder``.

    ``encoding`` is ``dictionary`` (ids in as many bits as the file's vocabulary needs) or ``delta``
    (binary-packed differences, for ids that rise or vary little).  NULL counts as an empty text and gets
    the end id alone.  Rows without a key come first; rows that share a key stay side by side.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding: {encoding}")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast([definition])
    kind = dict(docs.dtypes)[key]
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = made_once(shared, Encoder)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for s in slices(texts):
                ids = [x + end for x in encoder.encode(texts[s])]
                sizes = np.fromiter((len(x) // 4 for x in ids), np.int64, len(ids))
                offsets = pa.array(np.concatenate([[0], sizes.cumsum()]), pa.int32())
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[s.start: s.stop], pa.array(sizes), pa.ListArray.from_arrays(offsets, values)],
                    [key, "n_tokens", "ids"])

    ordered = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text")).repartitionByRange(key).sortWithinPartitions(key)
    options = {"parquet.block.size": row_group_mb << 20, "parquet.page.size": page_kb << 10, "parquet.writer.version": "PARQUET_2_0",
               "parquet.enable.dictionary": str(encoding == "dictionary").lower(), "compression": "zstd"}
    with freed_shuffles(spark):
        ordered.mapInArrow(encode, f"{key} {kind}, n_tokens long, ids array<int>").write.options(**options).parquet(folder)


def token_positions(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all documents before it) and ``n_tokens``, read without the token column.

    Sums run within each file and over one row per file, never over all documents in one task.
    """
    rows = spark.read.parquet(folder).select(key, "n_tokens", F.col("_metadata.file_name").alias("_file"))
    files = rows.groupBy("_file").agg(F.sum("n_tokens").alias("_sum"))
    before = F.coalesce(F.sum("_sum").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.sum("n_tokens").over(Window.partitionBy("_file").orderBy(key).rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_upto", within).join(files.select("_file", before.alias("_before")), "_file").select(
        key, (F.col("_before") + F.col("_upto") - F.col("n_tokens")).alias("start"), "n_tokens")


def token_checksums(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and the CRC-32 of each document's ids as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values, edges = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sums], [key, "ids_crc32"])

    return tokens.select(key, "ids").mapInArrow(check, f"{key} {dict(tokens.dtypes)[key]}, ids_crc32 long")


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents in key order and report what the files hold."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_documents(spark, base), folder, tokenizer_json("byte_bpe_50k.json"), end_id=2)
    return token_positions(spark, folder).join(token_checksums(spark.read.parquet(folder)), "doc_id")
