"""Language identification with string kernels.

A text is the set of its byte n-grams (a blended spectrum of several lengths,
presence only), and the kernel of two texts is the normalised size of the
common part.  Kernel ridge regression, one against the rest for each language,
is fitted in the space that a few hundred landmark texts span (the Nystroem
approximation).  The kernel is linear in the presence vector, so landmarks
and coefficients fold into one matrix, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import fold, read_documents
from larder.session import small_batches

UNDETERMINED = "und"
_LENGTHS = (2, 3, 4)
_BITS = 16
_ROWS = 64


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def ngram_presence(text: bytes) -> np.ndarray:
    """Sorted slots (of 2**16) of the n-grams of length 2 to 4 that the whole text holds."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    seen = np.zeros(1 << _BITS, bool)
    for n in _LENGTHS:
        if len(b) >= n:
            code = np.full(len(b) - n + 1, n, np.uint32)
            for j in range(n):
                code = code * np.uint32(257) + b[j: len(b) - n + 1 + j]
            seen[(code * np.uint32(2654435761)) >> np.uint32(32 - _BITS)] = True
    return np.flatnonzero(seen)


def _dense(sets: list[np.ndarray]) -> np.ndarray:
    """Presence vectors of unit length, one row for each set."""
    x = np.zeros((len(sets), 1 << _BITS), np.float32)
    for row, s in zip(x, sets):
        row[s] = 1 / np.sqrt(max(1, len(s)))
    return x


def fit_kernel_ridge(sets: list[np.ndarray], labels: list[str], landmarks: int = 300,
                     ridge: float = 0.1, seed: int = 7) -> LanguageModel:
    """Fit one-against-rest kernel ridge regression on n-gram sets, spanned by ``landmarks`` of them."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    z = _dense([sets[i] for i in rng.permutation(len(sets))[:landmarks]])
    values, vectors = np.linalg.eigh((z @ z.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    to_features = vectors[:, keep] / np.sqrt(values[keep])
    phi = np.concatenate([(_dense(sets[i: i + _ROWS]) @ z.T) @ to_features for i in range(0, len(sets), _ROWS)])
    phi = np.hstack([phi, np.ones((len(phi), 1))])
    y = np.array([[1.0 if label == lang else -1.0 for lang in languages] for label in labels])
    weight = 1 / np.array([labels.count(label) for label in labels])
    weighted = phi * (weight / weight.mean())[:, None]
    penalty = np.eye(phi.shape[1]) * ridge
    penalty[-1, -1] = 1e-9
    coefficients = np.linalg.solve(weighted.T @ phi + penalty, weighted.T @ y)
    folded = z.T @ (to_features @ coefficients[:-1]).astype(np.float32)
    return LanguageModel(languages, folded, coefficients[-1].astype(np.float32))


def train_language_model(docs: DataFrame, per_language: int = 1000, text: str = "text",
                         lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from labelled texts, about ``per_language`` (the bound of the sample) for each language.

    Rows are drawn by a hash of their key, so a rerun draws the same ones.
    Rows with no language or no text are left out.  Without any labelled row
    the model knows no language.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    unknowing = LanguageModel([], np.zeros((1 << _BITS, 0), np.float32), np.zeros(0, np.float32))
    if not counts:
        return unknowing
    scale = 1 << 30
    rate = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(scale * min(1.0, per_language / n)))])
    draw = F.pmod(F.xxhash64(F.lit("language sample"), key), F.lit(scale))
    sample = labelled.where(draw < rate[F.col(lang)]).select(F.col(lang).alias("lang"), F.lower(text).cast("binary").alias("t"))

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"],
                                "slots": [ngram_presence(t).astype("<u2").tobytes() for t in batch["t"]]})

    with small_batches(docs.sparkSession):
        rows = sample.mapInPandas(presence, "lang string, slots binary").collect()
    if not rows:
        return unknowing
    rows.sort(key=lambda r: (r.lang, r.slots))
    return fit_kernel_ridge([np.frombuffer(r.slots, "<u2") for r in rows], [r.lang for r in rows])


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1, higher: surer) from each whole text.

    A text that is NULL, empty or without any letter gets ``und`` and score 0, any other gets NULL and
    score 0 from a model that knows no language.
    Columns of these two names in ``docs`` are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("struct<lang: string, score: double>")
    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = LanguageModel(*shared.value)
        names = np.array(m.languages, dtype=object)
        for series in texts:
            margins = [np.zeros((0, len(names)))]
            for i in range(0, len(series), _ROWS):
                margins.append(_dense([ngram_presence(t) for t in series.iloc[i: i + _ROWS]]) @ m.weights + m.bias)
            f = np.concatenate(margins)
            yield pd.DataFrame({"lang": names[f.argmax(axis=1)], "score": np.clip((f.max(axis=1) + 1) / 2, 0, 1).astype(float)})

    known = has_letter(text)
    if not model.languages:
        return docs.withColumns({"lang_pred": F.when(~known, UNDETERMINED), "lang_score": F.lit(0.0)})
    found = classify(F.lower(F.coalesce(F.col(text), F.lit(""))).cast("binary"))
    out = docs.drop("lang_pred", "lang_score").withColumn("_found", found)
    return out.withColumns({
        "lang_pred": F.when(known, F.col("_found.lang")).otherwise(UNDETERMINED),
        "lang_score": F.when(known, F.col("_found.score")).otherwise(0.0)}).drop("_found")


def language_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside fold 2 of 4."""
    docs = read_documents(spark, base)
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
