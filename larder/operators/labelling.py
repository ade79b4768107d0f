"""Predicts a label from the words of a row, with a naive Bayes model counted on Spark.

Words speak for a label as far as held-out rows bear them out: the weight of their
evidence against the labels' own frequencies is chosen by how well a tenth of the
labelled rows is predicted from the other nine.  Words that say nothing end with weight 0, and
then the commonest label is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint

_WEIGHTS = (0.0, 0.03, 0.1, 0.3, 1.0)
_SMOOTHING = 5.0  # how many words of a label's own it takes to outweigh the words of all labels


@dataclass
class LabelModel:
    labels: list[str]  # commonest first, ties in alphabetical order
    words: dict[str, int]
    rows: np.ndarray  # labelled rows per label
    counts: np.ndarray  # rows per word and label
    weight: float = 1.0

    def scores(self, tokens: list[list[str]], weights: tuple[float, ...]) -> Iterator[np.ndarray]:
        """For each row and weight the place of the likeliest label."""
        words_in = self.counts.sum(0)
        share = (self.counts.sum(1) + 1.0) / (self.counts.sum() + len(self.words) + 1.0)
        evidence = np.log((self.counts / share[:, None] + _SMOOTHING) / (words_in + _SMOOTHING))
        prior = np.log(self.rows + 0.5)
        for row in tokens:
            known = sorted({self.words[t] for t in row if t in self.words})
            yield np.array([(prior + w * evidence[known].sum(0)).argmax() for w in weights])


def train_labels(rows: DataFrame, key: str, label: str, tokens: str, most_words: int = 5000, most_labels: int = 1000) -> LabelModel | None:
    """Learn to tell ``label`` from ``tokens``, an array of distinct words; None without a labelled row.

    Only counts leave Spark, for the commonest ``most_words`` words and ``most_labels`` labels, which bounds the model.
    """
    held = (F.crc32(F.col(key).cast("string").cast("binary")) % 10 == 0).alias("held")
    rows = checkpoint(rows.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), F.coalesce(tokens, F.array().cast("array<string>")).alias("tokens"), held))
    sizes = rows.groupBy("label").agg(F.count("*").alias("n"), F.sum((~F.col("held")).cast("int")).alias("seen"))
    sizes = sizes.orderBy(F.desc("n"), "label").limit(most_labels).toPandas()
    if sizes.empty:
        return None
    every = rows.select("label", "held", F.explode("tokens").alias("word"))
    common = every.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(most_words).select("word")
    counted = every.join(F.broadcast(common), "word").groupBy("word", "label").agg(
        F.count("*").alias("n"), F.sum((~F.col("held")).cast("int")).alias("seen")).toPandas()
    place = {x: i for i, x in enumerate(sizes["label"])}
    counted = counted[counted["label"].isin(place)]
    words = {w: i for i, w in enumerate(sorted(set(counted["word"])))}

    def model(column: str) -> LabelModel:
        counts = np.zeros((len(words), len(place)))
        counts[counted["word"].map(words).to_numpy(int), counted["label"].map(place).to_numpy(int)] = counted[column]
        return LabelModel(list(place), words, sizes[column].to_numpy(float), counts)

    shared = rows.sparkSession.sparkContext.broadcast(model("seen"))

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            right = np.zeros(len(_WEIGHTS), int)
            for label, found in zip(batch["label"], shared.value.scores(batch["tokens"].tolist(), _WEIGHTS)):
                right += found == place.get(label, -1)
            yield pd.DataFrame({"weight": range(len(_WEIGHTS)), "hits": right})

    right = {r.weight: r.hits for r in rows.where("held").mapInPandas(hits, "weight int, hits long").groupBy("weight").agg(F.sum("hits").alias("hits")).collect()}
    final, best = model("n"), max(right.values(), default=0)
    # The least weight that does as well as the best one within a standard error.
    final.weight = next(w for i, w in enumerate(_WEIGHTS) if right.get(i, 0) >= best - best ** 0.5)
    return final


def predict_labels(rows: DataFrame, model: LabelModel, key: str, tokens: str) -> DataFrame:
    """``key`` and the likeliest ``label`` of each row; the commonest one where no word is known."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in batches:
            found = [m.labels[int(i[0])] for i in m.scores([t if t is not None else [] for t in batch["tokens"]], (m.weight,))]
            yield pd.DataFrame({key: batch[key], "label": pd.Series(found, dtype=object)})

    return rows.select(key, F.col(tokens).alias("tokens")).mapInPandas(predict, f"{key} {dict(rows.dtypes)[key]}, label string")
