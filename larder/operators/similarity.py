"""Set similarity and connected components as distributed DataFrame jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint, small_table

# Into how many parts sets may be cut.  The steps keep the numbers few, as a set is cut anew for each one it needs.
_PARTS = [1, 2, 3, 4, 5, 7]
while _PARTS[-1] < 1 << 20:
    _PARTS.append(_PARTS[-1] * 4 // 3)

_BLOCK = 8000  # rows of a group that one task compares with as many others
_PAIRS = 1 << 18  # pairs compared at once


def _word_hashes(sets: DataFrame, tokens: str) -> Column:
    """The tokens as sorted 64-bit numbers, with a seed under which no two different tokens share one."""
    words = checkpoint(sets.select(F.explode(tokens).alias("word")).distinct())
    seed = 0
    while words.groupBy(F.xxhash64("word", F.lit(seed))).count().where("count > 1").first():
        seed += 1
    return F.array_sort(F.transform(tokens, lambda t: F.xxhash64(t, F.lit(seed))))


def _cut(sets: DataFrame, threshold: float) -> DataFrame:
    """One row per set and number of parts it is cut into: ``parts`` holds a hash of each part's words.

    Two sets that are similar enough differ in few words, at most in a share of the larger one's size.  Cut into
    more parts than that, they have a part in common.  The larger set (``own``) settles the number of parts, so a
    set is also cut as the larger ones need it that may be similar to it.
    """
    share = 2 * (1 - threshold) / (1 + threshold)
    levels = F.array(*[F.lit(k) for k in _PARTS])

    def needed(size: Column) -> Column:
        least = F.floor(size * share + 1e-6) + 1
        return F.array_min(F.filter(levels, lambda k: k >= least))

    size = F.size("words")
    own, most = needed(size), needed(F.floor(size / threshold + 1e-6))
    rows = sets.withColumn("own", own).withColumn("most", most)
    rows = rows.withColumn("cut", F.explode(F.filter(levels, lambda k: (k >= F.col("own")) & (k <= F.col("most")))))
    part = lambda i: F.xxhash64("cut", i, F.filter("words", lambda w: F.pmod(w, F.col("cut")) == i))
    return rows.select("key", "words", (F.col("cut") == F.col("own")).alias("own"),
                       F.transform(F.sequence(F.lit(0), F.col("cut") - 1), part).alias("parts"))


def _bits(words: pa.ListArray) -> np.ndarray:
    """Each set as a row of bits, in 64-bit numbers; a column stands for 64 of the words that occur here."""
    found, number = np.unique(words.flatten().to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    bits = np.zeros((len(found) // 64 + 1) * len(words), np.uint64)
    np.bitwise_or.at(bits, (number >> 6) * len(words) + row, np.uint64(1) << (number & 63).astype(np.uint64))
    return bits.reshape(-1, len(words))


def _compared(rows: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """The similar pairs within whole groups, which lie one after the other."""
    rows = rows.combine_chunks()
    group, left, right, side, part, own = (rows[c].to_numpy() for c in ("group", "left", "right", "side", "part", "own"))
    words, parts = (rows[c].combine_chunks() for c in ("words", "parts"))
    size, bits, key = np.diff(words.offsets.to_numpy()), _bits(words), rows["key"]
    first, hashes = parts.offsets.to_numpy(), parts.values.to_numpy()
    at = np.arange(len(group))
    new = np.r_[True, (np.diff(group) != 0) | (np.diff(left) != 0) | (np.diff(right) != 0)]
    end = np.r_[np.flatnonzero(new)[1:], len(group)][new.cumsum() - 1]
    # A row meets those after it; between two blocks, a row of the first meets all of the second, which comes last.
    second = np.r_[0, (side != left).cumsum()]
    others = np.where(left == right, end - at - 1, np.where(side == left, second[end] - second[at], 0))
    upto = others.cumsum()
    for done in range(0, int(upto[-1]), _PAIRS):
        pair = np.arange(done, min(done + _PAIRS, int(upto[-1])))
        a = np.searchsorted(upto, pair, "right")
        b = end[a] - (upto[a] - pair)
        keep = own[a] | own[b]
        a, b = a[keep], b[keep]
        # A pair with several parts in common counts in the first.
        for earlier in range(int(part[a].max(initial=0))):
            keep = (part[a] <= earlier) | (hashes[first[a] + np.minimum(earlier, part[a])] != hashes[first[b] + np.minimum(earlier, part[a])])
            a, b = a[keep], b[keep]
        both = np.zeros(len(a), np.int64)
        for column in bits:
            both += np.bitwise_count(column[a] & column[b])
        jaccard = both / (size[a] + size[b] - both)
        keep = jaccard >= threshold
        if keep.any():
            found = pa.table([key.take(pa.array(a[keep])), key.take(pa.array(b[keep])), pa.array(jaccard[keep])], ["a", "b", "jaccard"])
            yield from found.combine_chunks().to_batches()


def near_pairs(sets: DataFrame, key: str, tokens: str, threshold: float) -> DataFrame:
    """All pairs ``key_a < key_b`` whose token sets have Jaccard similarity >= ``threshold``, which is above 0.

    ``sets`` holds one non-empty, distinct token array per key.  Sets are cut into so many parts that similar ones
    have a part in common, and those with a common part are compared whole; no pair is missed.  Pairs go straight
    to the output: however many there are, only sets are shuffled.  Groups of more than 8000 sets are dealt to
    several tasks, two blocks to each.
    Output: ``key_a``, ``key_b``, ``jaccard``.
    """
    rows = checkpoint(_cut(sets.select(F.col(key).alias("key"), _word_hashes(sets, tokens).alias("words")), threshold))
    large = rows.select(F.explode("parts").alias("group")).groupBy("group").count().where(F.col("count") > _BLOCK)
    large = small_table(large.select("group", F.ceil(F.col("count") / _BLOCK).cast("int").alias("blocks")))
    entries = rows.select("*", F.posexplode("parts").alias("part", "group")).join(large, "group", "left")
    blocks = F.coalesce("blocks", F.lit(1))
    entries = entries.withColumn("side", F.pmod(F.xxhash64("key"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    place = ["group", "left", "right"]
    entries = entries.select("key", "words", "own", "parts", "part", "group", "side", F.least("side", "other").alias("left"),
                             F.greatest("side", "other").alias("right")).repartition(*place).sortWithinPartitions(*place, "side")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in (pa.Table.from_batches([b]) for b in batches if b.num_rows):
            held = batch if held is None else pa.concat_tables([held, batch])
            last = held.slice(held.num_rows - 1).select(place).to_pylist()[0]
            whole = held.num_rows - int(np.logical_and.reduce([held[c].to_numpy() == v for c, v in last.items()]).sum())
            if whole:
                yield from _compared(held.slice(0, whole), threshold)
                held = held.slice(whole)
        if held is not None:
            yield from _compared(held, threshold)

    kind = sets.schema[key].dataType.simpleString()
    pairs = entries.mapInArrow(compare, f"a {kind}, b {kind}, jaccard double")
    return pairs.select(F.least("a", "b").alias("key_a"), F.greatest("a", "b").alias("key_b"), "jaccard")


minhash_near_pairs = near_pairs  # its earlier name


def linked_groups(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph: ``node``, ``component`` (its least node).

    ``edges`` holds pairs of nodes of one orderable type; NULL ends are ignored.
    Every round hangs each node's neighbours under the least of them, first the
    larger neighbours and then the smaller ones (the "large-star" and "small-star"
    steps), which shortens long chains fast; it ends when a round changes nothing.
    A round is two partial aggregates and two joins, so a node with very many
    links is pre-aggregated and its join can be split.  Each round's edges are
    written to the shared folder.  Nodes without an edge are not returned.
    """
    pair = edges.select(F.greatest(left, right).alias("_u"), F.least(left, right).alias("_v")) \
        .where(F.col(left).isNotNull() & F.col(right).isNotNull())
    nodes = checkpoint(pair.distinct())
    current = nodes.where("_u != _v")
    seen = None
    while True:
        both = current.unionByName(current.select(F.col("_v").alias("_u"), F.col("_u").alias("_v")))
        least = both.groupBy("_u").agg(F.min("_v").alias("_m")).select("_u", F.least("_u", "_m").alias("_m"))
        large = both.where("_v > _u").join(least, "_u").select(F.col("_v").alias("_u"), F.col("_m").alias("_v")) \
            .distinct()
        large = checkpoint(large)
        least = large.groupBy("_u").agg(F.min("_v").alias("_m"))
        small = large.join(least, "_u").where("_v != _m").select(F.col("_v").alias("_u"), F.col("_m").alias("_v")) \
            .unionByName(least.select("_u", F.col("_m").alias("_v"))).where("_u != _v").distinct()
        current = checkpoint(small)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("_u", "_v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    alone = nodes.select(F.explode(F.array("_u", "_v")).alias("node")).distinct()
    roots = current.groupBy("_u").agg(F.min("_v").alias("_m"))
    return alone.join(roots, F.col("node") == F.col("_u"), "left") \
        .select("node", F.coalesce("_m", "node").alias("component"))


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Connected components of nodes joined through shared link values.

    ``edges`` has (node, link) rows; two nodes are connected when they share a
    link.  Each link value becomes a star around its least node, and the stars
    are merged by ``linked_groups``.  Output: ``node``, ``component`` (least
    node of its component).
    """
    e = checkpoint(edges.select(F.col(node).alias("_n"), F.col(link).alias("_l")).distinct())
    hubs = e.groupBy("_l").agg(F.min("_n").alias("_h"))
    stars = e.join(hubs, "_l").select("_n", "_h")
    return linked_groups(stars, "_n", "_h").select(F.col("node").alias(node), "component")
