"""Small helpers that the text operators share: tables, folds, words, shingles and run summaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table under ``base`` (any path that Spark can read)."""
    return spark.read.parquet(f"{base}/documents.parquet")


def fold(key: str, folds: int) -> Column:
    """A stable fold number 0..folds-1 of a row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def utf8(text: str = "text") -> Column:
    """The text as UTF-8 bytes, NULL as none; bytes reach Python without being decoded."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def words(text: bytes) -> list[bytes]:
    """Runs of bytes other than blanks (0x20, 0x09-0x0D), with A-Z in lower case."""
    return text.lower().split()


def slices(texts: Sequence[bytes], limit: int = 1_000_000, rows: int = 1 << 62) -> Iterator[slice]:
    """Cuts a batch into runs of at most ``rows`` whole texts of about ``limit`` bytes, to bound what is held at once."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit or i - start == rows:
            yield slice(start, i)
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield slice(start, len(texts))


def made_once(shared: Broadcast, build: Callable[[Any], Any]) -> Any:
    """What ``build`` makes of ``shared``, a broadcast list of one entry; made once in each Python worker.

    A worker keeps its broadcasts between tasks, so later tasks find what earlier ones made and have learned.
    """
    if len(shared.value) == 1:
        shared.value.append(build(shared.value[0]))
    return shared.value[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's ``size``-word shingles.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    tokens = words(text)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    if len(h) == 0:
        return h
    size = min(size, len(h))
    out = h[: len(h) - size + 1].copy()
    for j in range(1, size):
        out = out * _STEP + h[j: len(h) - size + 1 + j]
    return np.unique(mix(out + np.uint64(size)))
