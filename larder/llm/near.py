"""Near-duplicate documents: fast similarity sketching, banding, exact verification, linked groups.

A document is the set of its word shingles.  Sketches are filled in rounds: in
each of the first t rounds every shingle falls into a hashed bin, in the next t
rounds all fall into one bin each, so all t coordinates fill, and two sketches
agree in a coordinate with a probability equal to the sets' similarity, with
Chernoff-like concentration.  Documents that agree in a band of coordinates are
candidates, and every link is confirmed on the full sets.

Groups of thousands of near copies are never paired off.  Candidates are first
compared with the most central member of each bucket; only documents which that
leaves apart from others of their group are then compared with the group, in
blocks that fit in memory and give back no more links than they have documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import mix, read_documents, shingle_set, slices, utf8
from larder.operators.similarity import linked_groups
from larder.session import checkpoint

BANDS, BAND = 30, 5
_BLOCK = 512


def similarity_sketch(sets: list[np.ndarray], size: int = BANDS * BAND) -> np.ndarray:
    """One row of ``size`` filled coordinates for each non-empty set of hashes."""
    full = np.uint64(2 ** 64 - 1)
    sketch = np.full(len(sets) * size, full)
    x = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for i in range(2 * size):
        h = mix(x + np.uint64((i + 1) * 0xD1342543DE82EF95 % 2 ** 64))
        bin_ = (h % np.uint64(size)).astype(np.int64) if i < size else i - size
        value = (np.uint64(i) << np.uint64(54)) | (mix(h) >> np.uint64(10))
        np.minimum.at(sketch, owner * size + bin_, value)
        open_ = (sketch.reshape(-1, size) == full).any(axis=1)
        keep = open_[owner]
        x, owner = x[keep], owner[keep]
        if not len(x):
            break
    return sketch.reshape(-1, size)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each sketch."""
    parts = sketch.reshape(len(sketch), BANDS, BAND)
    key = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(sketch), 1), np.uint64)
    for j in range(BAND):
        key = mix(key * np.uint64(0xD1342543DE82EF95) + parts[:, :, j])
    return key.view(np.int64)


def _described(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``id``, ``n`` (set size), ``set`` (128-bit digest of the set) and ``bands`` of each document."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[s] for b in batches for s in slices(b["t"])):
            sets = [shingle_set(t, words) for t in batch["t"]]
            keys = iter(band_keys(similarity_sketch([s for s in sets if len(s)])))
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "n": [len(s) for s in sets],
                                "set": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                                "bands": [next(keys) if len(s) else None for s in sets]})

    return docs.select(F.col(key).alias("id"), utf8(text).alias("t")).mapInPandas(
        describe, f"id {dict(docs.dtypes)[key]}, n long, set binary, bands array<long>")


def _sets(docs: DataFrame, wanted: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``set`` and its ``shingles`` for one document of each wanted set."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[s] for b in batches for s in slices(b["t"])):
            sets = [shingle_set(t, words) for t in batch["t"]]
            yield pd.DataFrame({"set": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "shingles": [s.view(np.int64) for s in sets]})

    one = docs.select(F.col(key).alias("id"), utf8(text).alias("t")).join(wanted.select("id"), "id", "left_semi")
    return one.mapInPandas(compute, "set binary, shingles array<long>").join(wanted.select("set"), "set", "left_semi") \
        .dropDuplicates(["set"])


def _close(shared, a, b, percent: int):
    """Whether two sets of sizes a and b with ``shared`` common members reach the similarity."""
    return 100 * shared >= percent * (a + b - shared)


def _block_links(percent: int):
    """For a block of asking documents and a block of their group: links that join what isn't joined yet."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ask, group = rows[rows["asks"]], rows[~rows["asks"]]
        sets = [np.asarray(s, np.int64) for s in ask["shingles"]]
        if not sets or group.empty:
            return pd.DataFrame({"a": [], "b": []})
        values = np.concatenate(sets)
        order = values.argsort(kind="stable")
        values, owner = values[order], np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
        sizes = np.array([len(s) for s in sets])
        labels = ask["component"].to_numpy(dtype=object)
        links, joined = [], {}

        def root(x: bytes) -> bytes:
            while joined.get(x, x) != x:
                x = joined[x]
            return x

        for key, component, shingles in zip(group["set"], group["component"], group["shingles"]):
            s = np.asarray(shingles, np.int64)
            lo, hi = np.searchsorted(values, s, "left"), np.searchsorted(values, s, "right")
            n = hi - lo
            at = np.repeat(lo - np.concatenate([[0], n.cumsum()[:-1]]), n) + np.arange(n.sum())
            shared = np.bincount(owner[at], minlength=len(sets))
            for i in np.flatnonzero(_close(shared, sizes, len(s), percent)):
                x, y = root(labels[i]), root(component)
                if x != y:
                    joined[x] = y
                    links.append((ask["set"].iloc[i], key))
        return pd.DataFrame(links, columns=["a", "b"])

    return compare


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked when their sets of distinct ``words``-word shingles have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the least key that links lead to, and that document is kept.
    A text with fewer words is one shingle.  Texts without words (NULL included) and rows without a key are
    linked with nothing and kept.  Two documents at 80 percent share a band with probability 0.999993.
    """
    rows = checkpoint(_described(docs, key, text, words))
    linked = rows.where("id is not null and set is not null")
    classes = linked.groupBy("set").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    buckets = classes.select("set", F.explode("bands").alias("band"))
    crowded = buckets.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    buckets = checkpoint(buckets.join(crowded, "band"))

    # The member that meets most others lies nearest to the middle of its bucket.
    weight = buckets.groupBy("set").agg(F.sum("size").alias("weight"))
    middle = buckets.join(weight, "set").groupBy("band").agg(F.max(F.struct("weight", "set"))["set"].alias("lead"))
    pairs = checkpoint(buckets.join(middle, "band").where("set != lead").select("lead", "set").distinct())
    wanted = checkpoint(linked.groupBy("set").agg(F.min("id").alias("id")).join(weight.select("set"), "set", "left_semi"))
    sets = checkpoint(_sets(docs, wanted, key, text, words))
    lead = sets.select(F.col("set").alias("lead"), F.col("shingles").alias("_lead"))
    shared = F.size(F.array_intersect("_lead", "shingles"))
    links = checkpoint(pairs.join(sets, "set").join(lead, "lead").where(
        _close(shared, F.size("_lead"), F.size("shingles"), percent)).select(F.col("lead").alias("a"), F.col("set").alias("b")))

    # Candidate groups that the comparisons with their middles left in several parts.
    groups = linked_groups(pairs, "lead", "set").select(F.col("node").alias("set"), F.col("component").alias("group"))
    parts = linked_groups(links, "a", "b").select(F.col("node").alias("set"), "component")
    members = checkpoint(groups.join(parts, "set", "left").withColumn("component", F.coalesce("component", "set")))
    sized = members.groupBy("group", "component").agg(F.count("*").alias("part"))
    largest = sized.groupBy("group").agg(F.max(F.struct("part", "component"))["component"].alias("core"), F.sum("part").alias("size"),
                                         F.count("*").alias("parts")).where("parts > 1 and size > 2")
    apart = members.join(largest, "group").withColumn("blocks", F.ceil(F.col("size") / _BLOCK).cast("int")).withColumn(
        "own", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")).withColumn("asks", F.col("component") != F.col("core"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asking = apart.where("asks").withColumn("other", every).select("group", F.col("own").alias("x"), F.col("other").alias("y"), "set", "component", "asks")
    asked = apart.withColumn("other", every).select("group", F.col("other").alias("x"), F.col("own").alias("y"), "set", "component", F.lit(False).alias("asks"))
    more = asking.unionByName(asked).join(sets, "set").groupBy("group", "x", "y").applyInPandas(_block_links(percent), "a binary, b binary")

    joined = linked_groups(links.unionByName(checkpoint(more)), "a", "b").withColumnRenamed("node", "set")
    least = joined.join(wanted, "set").groupBy("component").agg(F.min("id").alias("least"))
    named = checkpoint(joined.join(least, "component").select("set", "least"))
    alone = linked.groupBy("set").agg(F.min("id").alias("first"))
    label = checkpoint(alone.join(named, "set", "left").select("set", F.coalesce("least", "first").alias("component_id")))
    found = linked.join(label, "set").select("id", "n", "component_id").unionByName(
        rows.where("id is null or set is null").select("id", "n", F.col("id").alias("component_id")))
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicate_groups(read_documents(spark, base), words=3, percent=85)
