"""Quality classifier: histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import fold, read_documents, utf8
from larder.session import checkpoint

FEATURES = ("log_bytes", "log_words", "word_length", "distinct_words", "top_word", "same_as_next", "upper", "digits",
            "blanks", "line_breaks", "sentence_marks", "other_marks", "non_ascii", "marked_words", "lone_marks",
            "distinct_lines", "line_length", "byte_entropy", "longest_word", "capitalised")


def _byte_classes() -> np.ndarray:
    """Rows: which bytes are upper case, digits, blanks, sentence marks, other marks, not ASCII."""
    b = np.arange(256)
    upper, digit, blank = (b >= 65) & (b <= 90), (b >= 48) & (b <= 57), np.isin(b, [9, 10, 11, 12, 13, 32])
    sentence = np.isin(b, [ord(c) for c in ".,;:?'\"-"])
    letter = upper | ((b >= 97) & (b <= 122))
    high = b >= 128
    return np.array([upper, digit, blank, sentence, ~(letter | digit | blank | sentence | high), high], float)


_CLASSES = _byte_classes()


def document_statistics(text: bytes) -> list[float]:
    """The values of ``FEATURES`` for one whole text; an empty text gives all zeros."""
    if not text:
        return [0.0] * len(FEATURES)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n = len(text)
    upper, digits, blanks, sentence, other, high = (_CLASSES @ histogram / n).tolist()
    share = histogram[histogram > 0] / n
    tokens = text.split()
    counts: dict[bytes, int] = {}
    for t in tokens:
        counts[t] = counts.get(t, 0) + 1
    w = max(1, len(tokens))
    lines = text.split(b"\n")
    marked = sum(k for t, k in counts.items() if t[-1:] in b"!#$%&*" and len(t) > 1)
    return [np.log1p(n), np.log1p(len(tokens)), (n - blanks * n) / w, len(counts) / w, max(counts.values(), default=0) / w,
            sum(a == b for a, b in zip(tokens, tokens[1:])) / w, upper, digits, blanks, histogram[10] / n, sentence, other,
            high, marked / w, sum(k for t, k in counts.items() if len(t) == 1 and not t.isalnum()) / w,
            len(set(lines)) / len(lines), np.log1p(n / len(lines)), float(-(share * np.log2(share)).sum()),
            np.log1p(max(map(len, counts), default=0)), sum(k for t, k in counts.items() if t[:1].isupper()) / w]


class Trees(NamedTuple):
    """Complete binary trees as flat arrays (tree x node): the children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15,
              penalty: float = 1.0) -> Trees:
    """Boost regression trees on the logistic loss; splits come from per-node histograms of ``bins`` quantile bins."""
    n, d = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins)[1:-1])) for j in range(d)]
    binned = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], axis=1)
    offsets = np.arange(d) * bins
    mean = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    start = float(np.log(mean / (1 - mean)))
    margin = np.full(n, start)
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, hessian = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            slot = ((node - first)[:, None] * d * bins + offsets + binned).ravel()
            g = np.bincount(slot, np.repeat(gradient, d), width * d * bins).reshape(width, d, bins)
            h = np.bincount(slot, np.repeat(hessian, d), width * d * bins).reshape(width, d, bins)
            gl, hl = g.cumsum(axis=2), h.cumsum(axis=2)
            ga, ha = gl[:, :, -1:], hl[:, :, -1:]
            gain = gl ** 2 / (hl + penalty) + (ga - gl) ** 2 / (ha - hl + penalty) - ga ** 2 / (ha + penalty)
            gain[(hl < 1) | (ha - hl < 1)] = 0
            for k in range(width):
                j, b = divmod(int(gain[k].argmax()), bins)
                if gain[k, j, b] > 1e-6 and b < len(edges[j]):
                    feature[t, first + k], threshold[t, first + k] = j, edges[j][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, gradient, inner + 1) / (np.bincount(at, hessian, inner + 1) + penalty)
        margin += leaf[t, at]
    return Trees(feature, threshold, leaf, start)


def tree_scores(model: Trees, x: np.ndarray) -> np.ndarray:
    """Probabilities for many rows at once: all rows walk down a tree together, one level at a time."""
    rows, inner = np.arange(len(x)), model.feature.shape[1]
    margin = np.full(len(x), model.start)
    for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
        node = np.zeros(len(x), np.int64)
        while len(node) and node[0] < inner:
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        margin += leaf[node - inner]
    return 1 / (1 + np.exp(-margin))


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the array ``stats`` of each document's ``FEATURES``, over its whole text."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"k": batch["k"], "stats": [document_statistics(t) for t in batch["t"]]})

    kind = dict(docs.dtypes)[key]
    return docs.select(F.col(key).alias("k"), utf8(text).alias("t")) \
        .mapInPandas(compute, f"k {kind}, stats array<float>").withColumnRenamed("k", key)


def train_quality_model(stats: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                        sample: int = 20000) -> Trees:
    """Learn from at most about ``sample`` labelled documents, drawn by a hash of their key.

    Rows without a label are left out; of several labels of a document the largest counts.
    With nothing labelled, the model gives every document a score of one half.
    """
    one = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_y"))
    known = one.count()
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit("quality sample"), key), F.lit(scale)) < int(scale * min(1.0, sample / max(1, known)))
    rows = stats.join(one.where(draw), key).select(key, "_y", "stats").collect()
    if not rows:
        return Trees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    rows.sort(key=lambda r: (r[0], r.stats))
    return fit_trees(np.array([r.stats for r in rows], float), np.array([r["_y"] for r in rows], float))


def score_quality(stats: DataFrame, model: Trees) -> DataFrame:
    """``stats`` with ``score``: the probability of label 1 for each document, empty texts included."""
    shared = stats.sparkSession.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        x = np.stack(values.to_numpy()).astype(float) if len(values) else np.zeros((0, len(FEATURES)))
        return pd.Series(tree_scores(Trees(*shared.value), x))

    return stats.withColumn("score", score("stats"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document, learned from the labels outside fold 1 of 3."""
    stats = checkpoint(with_statistics(read_documents(spark, base)))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out)
    scored = score_quality(stats, train_quality_model(stats, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
