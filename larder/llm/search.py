"""Ranked lexical search for a set of items, straight from the documents' texts.

All terms of the items form one Aho-Corasick automaton, in which a blank guards
both ends of each term, so that only whole terms match.  It is sent to every
task, which reads the texts twice: once to count in how many documents each term
occurs, once to score.  No index of the documents is built and no text is
shuffled; a task hands on its best documents for each item and nothing else.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.texts import read_documents, slices, utf8

#: Bytes of a term: digits, ASCII letters (A-Z read as a-z) and all characters beyond ASCII. Others are blanks.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

_ITEM_BYTES = 8_000_000


def terms(text: bytes) -> list[bytes]:
    """The terms of a text, repeats included."""
    return text.translate(_TERM_BYTES).split()


class _Items:
    """The automaton of a block of items, and which items each term leads to."""

    def __init__(self, texts: list[bytes]):
        import ahocorasick

        self.count = len(texts)
        self.number: dict[bytes, int] = {}
        pairs = np.array([(self.number.setdefault(t, len(self.number)), i) for i, text in enumerate(texts) for t in terms(text)],
                         np.int64).reshape(-1, 2)
        (term, self.item), self.times = (x.T if x.ndim == 2 else x for x in np.unique(pairs, axis=0, return_counts=True))
        self.items_of = np.bincount(term, minlength=len(self.number))
        self.first = self.items_of.cumsum() - self.items_of
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for t, i in self.number.items():
            self.automaton.add_word(f" {t.decode('latin-1')} ", i)
        self.automaton.make_automaton()

    def found(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of terms of each text; text, term and occurrences for each term of the items in it."""
        plain = [t.translate(_TERM_BYTES) for t in texts]
        length = np.array([len(t.split()) for t in plain], np.int64)
        if not self.number:
            return length, *np.zeros((3, 0), np.int64)
        hits = [np.fromiter(map(itemgetter(1), self.automaton.iter(f" {t.decode('latin-1')} ")), np.int64) for t in plain]
        owner = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
        code, tf = np.unique(owner * len(self.number) + np.concatenate(hits), return_counts=True)
        return length, code // len(self.number), code % len(self.number), tf


def _item_blocks(items: DataFrame, item: str, text: str, limit: int) -> Iterator[pa.Table]:
    """``items`` in blocks whose texts have about ``limit`` bytes together, one row for each item."""
    rows = items.groupBy(F.col(item).alias("item")).agg(F.max(utf8(text)).alias("text"))
    blocks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // limit
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", item: str = "item_id",
                   text: str = "text", item_bytes: int = _ITEM_BYTES) -> DataFrame:
    """The ``k`` documents that match each item best: ``item``, ``rank``, ``key`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  A term weighs
    floor(1000 ln((2N + 2) / (2 df + 1))), N being the documents with a term and df those with this one.  With
    tf occurrences in a document of n terms, when documents have L terms in all, it adds
    weight * (10^9 tf div (1000 tf + 12 (75 + 25 n N div L))) each time the item names it.

    Equal scores are ranked by ascending key, NULL last.  Documents that score 0 are left out, so items and texts
    without terms (NULL and empty ones) don't appear.  Rows that repeat a document's key are documents of their
    own; of rows that repeat an item's, the greatest text counts.  Items whose texts exceed ``item_bytes``
    together are searched in blocks of about that size, which bounds what is sent to the tasks.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), utf8(text).alias("text"))
    best = []
    for block in _item_blocks(items, item, text, item_bytes):
        shared = spark.sparkContext.broadcast((block["text"].to_pylist(), block["item"].combine_chunks()))
        best.append(_best_of_block(rows, shared, _weights(rows, shared), k, dict(items.dtypes)[item]))
    # A first round among tasks of the same remainder keeps the last one small, however many tasks there were.
    order = [F.col("score").desc(), F.col("key").asc_nulls_last()]
    found = reduce(DataFrame.unionAll, best).withColumn("rank", F.row_number().over(Window.partitionBy("item", "part").orderBy(*order)))
    found = found.where(F.col("rank") <= k).withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
    return found.where(F.col("rank") <= k).select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def _weights(rows: DataFrame, shared) -> tuple[np.ndarray, int, int]:
    """The weight of each term of the items, the documents with a term, and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Items(shared.value[0])
        df, documents, length = np.zeros(len(items.number), np.int64), 0, 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for s in slices(texts):
                n, _, term, _ = items.found(texts[s])
                df += np.bincount(term, minlength=len(df))
                documents, length = documents + int((n > 0).sum()), length + int(n.sum())
        at = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], at])), pa.array(np.concatenate([[documents, length], df[at]]))],
                                         ["term", "n"])

    counts = dict(map(tuple, rows.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    documents, length = counts.pop(-2, 0), counts.pop(-1, 0)
    weights = np.zeros(len({t for x in shared.value[0] for t in terms(x)}), np.int64)
    for term, df in counts.items():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    return weights, documents, length


def _best_of_block(rows: DataFrame, shared, corpus: tuple[np.ndarray, int, int], k: int, item_type: str) -> DataFrame:
    """``item``, ``part``, ``key`` and ``score`` of the best ``k`` documents that each task has seen for each item."""
    sent = rows.sparkSession.sparkContext.broadcast(corpus)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, (weights, documents, length) = _Items(shared.value[0]), sent.value
        best, least = None, np.zeros(items.count, np.int64)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for s in slices(texts, rows=1 + 4_000_000 // (items.count + 1)):
                n, doc, term, tf = items.found(texts[s])
                usual = 75 + np.array([25 * x * documents // max(length, 1) for x in n.tolist()], np.int64)
                part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * usual[doc]))
                # Each pair of document and term leads to the items of the term.
                reach = items.items_of[term]
                at = np.repeat(items.first[term] - reach.cumsum() + reach, reach) + np.arange(reach.sum())
                score = np.zeros((len(n), items.count), np.int64)
                np.add.at(score, (np.repeat(doc, reach), items.item[at]), np.repeat(part, reach) * items.times[at])
                d, i = np.nonzero((score > 0) & (score >= least))
                if not len(d):
                    continue
                new = pa.table({"item": i, "key": batch.column(0)[s.start: s.stop].take(pa.array(d)), "score": score[d, i]})
                best = new if best is None else pa.concat_tables([best, new])
                best = best.take(pc.sort_indices(best, [("item", "ascending"), ("score", "descending"), ("key", "ascending")]))
                i = best["item"].to_numpy()
                rank = np.arange(len(i)) - np.searchsorted(i, i)
                least[i[rank == k - 1]] = best["score"].to_numpy()[rank == k - 1]
                best = best.filter(pa.array(rank < k)).combine_chunks()
        if best is not None:
            part = np.full(len(best), TaskContext.get().partitionId() % 1000, np.int32)
            for b in pa.table([shared.value[1].take(best["item"].combine_chunks()), pa.array(part), best["key"], best["score"]],
                              ["item", "part", "key", "score"]).to_batches():
                yield b

    return rows.mapInArrow(search, f"item {item_type}, part int, key {dict(rows.dtypes)['key']}, score long")


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(read_documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
