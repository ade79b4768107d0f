"""Removes passages that occur earlier in the corpus, byte for byte.

Every window of ``least`` bytes belongs to the bucket of its least 32-byte gram
(by hash), so equal windows meet wherever they lie, and neighbouring windows
mostly travel together as one run.  Runs that are equal as a whole need only
their first place.  The rest of a bucket goes into an enhanced suffix array: a
stack scan over its common-prefix lengths walks the tree of intervals, and an
interval whose suffixes have different bytes before them is a maximal repeat,
with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.texts import mix, read_documents, slices, utf8
from larder.session import checkpoint

_GRAM = 32
_DEPTH = 16  # eight-byte words by which suffixes are ordered
_BUCKET = 8_000  # runs for one suffix array, about a megabyte
_CROWD = 10_000  # differing runs of one gram from which their windows are counted instead


def _window_runs(text: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows and gram of each run in some joined texts, and whether the gram comes
    more than once in the run, as it does where a run repeats itself.  No window crosses an end."""
    h = mix(np.arange(1, 257, dtype=np.uint64))[text]
    for step in (1, 2, 4, 8, 16):
        h = h[:-step] * np.uint64(0xD1342543DE82EF95) + h[step:]
        h ^= h >> np.uint64(31)
    grams = h
    width, size = 1, least - _GRAM + 1
    while width < size:
        step = min(width, size - width)
        h = np.minimum(h[:-step], h[step:])
        width += step
    inside = np.ones(len(h), bool)
    for end in ends[:-1]:
        inside[max(0, end - least + 1): end] = False
    change = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (inside[1:] != inside[:-1])]))
    count = np.diff(change, append=len(h))
    keep = inside[change]
    first, count = change[keep], count[keep]
    gram, last = h[first], first + count - 1
    begun = np.concatenate([[0], (grams[: len(h)] == h).cumsum()])
    in_last = (np.lib.stride_tricks.sliding_window_view(grams, size)[last] == gram[:, None]).sum(axis=1)
    return first, count, gram, begun[last] - begun[first] + in_last > 1


def _runs(least: int):
    """Map step: the runs of each text, where only the first of equal runs goes on to the shuffle."""
    names = ["bucket", "content", "id", "start", "windows", "folded"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[s] for b in batches for s in slices(b["t"], 2_000_000)):
            batch = batch[batch["t"].map(len) >= least]
            if batch.empty:
                continue
            joined = b"".join(batch["t"])
            ends = batch["t"].map(len).to_numpy().cumsum()
            first, windows, gram, folded = _window_runs(np.frombuffer(joined, np.uint8), ends, least)
            doc = np.searchsorted(ends, first, "right")
            content = np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(first.tolist(), (first + windows + least - 1).tolist())),
                                  np.uint64, len(first))
            start = first - np.concatenate([[0], ends[:-1]])[doc]
            ids = batch["id"].to_numpy()[doc]
            order = np.lexsort((start, ids, content, gram))
            table = pd.DataFrame(dict(zip(names, (gram, content, ids, start, windows, folded)))).iloc[order]
            head = np.flatnonzero(np.concatenate([[True], np.diff(gram[order]) != 0]) | np.concatenate([[True], np.diff(content[order]) != 0]))
            lead = np.repeat(head, np.diff(head, append=len(order)))
            again = (ids[order] == ids[order][lead]) & (start[order] == start[order][lead])
            table["seen"] = ~again
            table = table[~again | (lead == np.arange(len(order)))]
            # What is known to be a repeat has no more to meet; it spreads over all partitions.
            spread = mix(table["id"].to_numpy().astype(np.uint64) + table["start"].to_numpy().astype(np.uint64))
            table["bucket"] = np.where(table["seen"], spread, table["bucket"].to_numpy()).view(np.int64)
            table["content"] = table["content"].to_numpy().view(np.int64)
            yield table

    return find


def suffix_order(text: np.ndarray, at: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that start ``at`` in order, and the length of each one's common prefix with the one before.

    Suffixes are ordered by their first 128 bytes; ``room`` is how far each one reaches.
    """
    b = np.concatenate([text, np.zeros(8 * _DEPTH + 8, np.uint8)]).astype(np.uint64)
    word = np.zeros(len(b) - 7, np.uint64)
    for j in range(8):
        word = (word << np.uint64(8)) | b[j: len(b) - 7 + j]
    # Bytes past a suffix's reach count as zero, so that a short suffix doesn't come between longer ones.
    past = [np.uint64(8) * np.clip(8 * k + 8 - room, 0, 8).astype(np.uint64) for k in range(_DEPTH)]
    keys = [np.where(p < 64, word[at + 8 * k] >> np.minimum(p, np.uint64(63)) << np.minimum(p, np.uint64(63)), np.uint64(0)) for k, p in enumerate(past)]
    order = np.lexsort(keys[::-1])
    at, room = at[order], room[order]
    common, equal = np.zeros(len(at), np.int64), np.arange(1, len(at))
    for k in range(_DEPTH):
        differ = word[at[equal] + 8 * k] ^ word[at[equal - 1] + 8 * k]
        for j in range(7, -1, -1):
            common[equal] += (differ >> np.uint64(8 * j)) == 0
        equal = equal[differ == 0]
    common[1:] = np.minimum(common[1:], np.minimum(room[1:], room[:-1]))
    return order, common


def prefix_intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """The common-prefix interval tree, children first: prefix length, first and last suffix of each interval."""
    stack: list[tuple[int, int]] = []
    near = np.flatnonzero(common >= least)
    for run in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1) if len(near) else []:
        for i, length in zip([*run.tolist(), int(run[-1]) + 1], [*common[run].tolist(), 0]):
            low = i - 1
            while stack and stack[-1][0] > length:
                deep, low = stack.pop()
                yield deep, low, i - 1
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, low))


def maximal_repeats(pieces: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all places, in the joined pieces, of each maximal repeat of ``least`` bytes or more.

    A repeat is maximal when neither the byte before nor the byte after its places is the same for all.
    Repeats never cross pieces; one of over 128 bytes comes as overlapping repeats of up to 128.
    """
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    ends = sizes.cumsum()
    end = np.repeat(ends, sizes)
    at = np.flatnonzero(end - np.arange(len(text)) >= least)
    if not len(at):
        return
    order, common = suffix_order(text, at, end[at] - at)
    at = at[order]
    begins = np.isin(at, ends - sizes)
    before = np.where(begins, -1 - at, text[at - 1].astype(np.int64))
    changes = np.concatenate([[0], (before[1:] != before[:-1]).cumsum()])
    for length, low, high in prefix_intervals(common, least):
        if changes[high] > changes[low] or length == 8 * _DEPTH:  # a longer repeat has parts of this length all along
            yield length, at[low: high + 1]


def _later_places(least: int):
    """For one bucket of runs: the spans that a repeat covers at any place but its first."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["id", "start"]).sort_values(["id", "start"])  # so places in the joined runs are in order
        pieces = rows["piece"].tolist()
        sizes = np.array([len(p) for p in pieces])
        offsets = sizes.cumsum() - sizes
        reach = np.zeros(sizes.sum(), np.int64)
        for length, places in maximal_repeats(pieces, least):
            later = places[places != places.min()]
            reach[later] = np.maximum(reach[later], length)
        at = np.flatnonzero(reach)
        piece = np.searchsorted(offsets, at, "right") - 1
        start = rows["start"].to_numpy()[piece] + at - offsets[piece]
        return pd.DataFrame({"id": rows["id"].to_numpy()[piece], "first": start, "end": start + reach[at]}).pipe(_united)

    return find


def _united(spans: pd.DataFrame) -> pd.DataFrame:
    """Joins overlapping and touching spans of each document; ``spans`` are in order."""
    if spans.empty:
        return spans
    top = spans.groupby("id")["end"].cummax().groupby(spans["id"]).shift(fill_value=-1)
    part = (spans["first"] > top).cumsum().rename("part")
    return spans.groupby(part, as_index=False).agg({"id": "first", "first": "first", "end": "max"})[["id", "first", "end"]]


def repeated_spans(docs: DataFrame, least: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``first``, ``end``: byte spans covered by a ``least``-byte string that also starts earlier.

    Earlier means in a document with a smaller key, or before it in the same document.  Spans may overlap.
    Rows without a key and texts under ``least`` bytes have none; rows that repeat a key count as one document.
    """
    if least < 2 * _GRAM:
        raise ValueError(f"repeats of under {2 * _GRAM} bytes are not supported")
    kind = dict(docs.dtypes)[key]
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), utf8(text).alias("t"))
    runs = texts.mapInPandas(_runs(least), f"bucket long, content long, id {kind}, start long, windows long, folded boolean, seen boolean")
    equal = Window.partitionBy("bucket", "content").orderBy("id", "start")
    place = F.struct("id", "start")
    runs = runs.withColumn("later", place > F.first(place).over(equal)).withColumn("lead", F.row_number().over(equal) == 1)
    runs = runs.withColumn("contents", F.sum(F.col("lead").cast("int")).over(Window.partitionBy("bucket")))
    runs = checkpoint(runs.where("seen or later or (lead and (contents > 1 or folded))"))
    whole = runs.where("seen or later").select("id", F.col("start").alias("first"), (F.col("start") + F.col("windows") + least - 1).alias("end"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[s] for b in batches for s in slices(b["t"])):
            out = []
            for k, t, wanted in zip(batch["id"], batch["t"], batch["runs"]):
                for run in wanted:
                    a, b = run["start"], run["start"] + run["windows"]
                    if run["crowded"]:
                        out += [(None, k, i, xxhash.xxh3_128_digest(t[i: i + least])) for i in range(a, b)]
                    else:
                        out.append((run["bucket"], k, a, t[a: b + least - 1]))
            yield pd.DataFrame(out, columns=["bucket", "id", "start", "piece"]).astype({"bucket": "Int64"})

    mixed = runs.where("not seen and not later").select("id", F.struct("bucket", "start", "windows", (F.col("contents") > _CROWD).alias("crowded")).alias("run"))
    wanted = mixed.groupBy("id").agg(F.collect_list("run").alias("runs"))
    pieces = checkpoint(texts.join(wanted, "id").mapInPandas(cut, f"bucket long, id {kind}, start long, piece binary"))
    buckets = max(1, pieces.where("bucket is not null").count() // _BUCKET)
    partly = pieces.where("bucket is not null").groupBy(F.pmod("bucket", F.lit(buckets)).alias("b")).applyInPandas(
        _later_places(least), f"id {kind}, first long, end long")
    windows = pieces.where("bucket is null")
    earliest = windows.groupBy("piece").agg(F.min(place).alias("origin"))
    crowded = windows.join(earliest, "piece").where(place > F.col("origin")).select("id", F.col("start").alias("first"), (F.col("start") + least).alias("end"))
    return whole.unionByName(partly).unionByName(crowded)


def remove_repeats(docs: DataFrame, least: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``removed`` (spans, joined and in order) and ``kept`` (the remaining bytes) of each document."""
    spans = checkpoint(repeated_spans(docs, least, key, text).groupBy("id").agg(F.collect_list(F.struct("first", "end")).alias("spans")))

    @F.pandas_udf("struct<removed: array<struct<first: long, end: long>>, kept: binary>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        removed, kept = [], []
        for t, found in zip(texts, spans):
            joined: list[list[int]] = []
            for a, b in sorted((s["first"], min(s["end"], len(t))) for s in (found if found is not None else [])):
                if joined and a <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], b)
                elif a < b:
                    joined.append([a, b])
            edges = [0, *[x for span in joined for x in span], len(t)]
            removed.append([{"first": a, "end": b} for a, b in joined])
            kept.append(b"".join([t[a:b] for a, b in zip(edges[::2], edges[1::2])]))
        return pd.DataFrame({"removed": removed, "kept": kept})

    rows = docs.select(F.col(key).alias("id"), utf8(text).alias("t")).join(spans, "id", "left")
    return rows.withColumn("_cut", cut("t", "spans")).select(
        F.col("id").alias(key), F.octet_length("t").cast("long").alias("n_bytes"), "_cut.removed", "_cut.kept")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document when passages of 100 bytes or more that occur earlier are removed."""
    out = remove_repeats(read_documents(spark, base))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
