"""Aligns the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes.  Where a token of each ends at the
same byte, the text is cut, and the tokens between two cuts form a group.

Texts are handled in byte ranges.  What a range holds is a fragment: an open
prefix (tokens up to its first cut), closed groups, and an open suffix (tokens
after its last cut).  Joining two neighbours closes the group that the suffix of
one and the prefix of the other make up, in whatever order neighbours are joined.
So the ranges of a very long text are tokenised by different tasks, and their
fragments are joined up a tree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.bpe import Encoder, byte_letters, tokenizer_json
from larder.llm.texts import made_once, read_documents, slices
from larder.session import checkpoint

#: A blank that no token of either kind crosses from the left: one between two characters that are not white space.
_CUT = re.compile(r" (?<=\S )(?=\S)")

_FAN = 8  # fragments joined at once
_FREQUENT = 500_000  # pairs of ids whose counts are sent to every task


class Aligner:
    """Tokenises texts with a byte-level tokenizers file and a sentencepiece model, and knows the bytes of each id."""

    def __init__(self, files: tuple[str, bytes]):
        from sentencepiece import SentencePieceProcessor

        self.left, self.right = Encoder(files[0], special=False), SentencePieceProcessor(model_proto=files[1])
        letters = {letter: byte for byte, letter in byte_letters().items()}
        spelled = self.left.tokenizer.get_vocab(with_added_tokens=True)
        left = {i: bytes(letters.get(c, ord(c) & 255) for c in t) for t, i in spelled.items()}
        pieces = [self.right.id_to_piece(i) for i in range(self.right.get_piece_size())]
        self.left_bytes = [left.get(i, b"") for i in range(max(left) + 1)]
        self.right_bytes = [bytes([int(p[3:5], 16)]) if self.right.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.left_size, self.right_size = (np.array([len(x) for x in side]) for side in (self.left_bytes, self.right_bytes))

    def tokens(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """The ids that each side gives a blank and the text, None when one of them loses bytes."""
        for text, a, b in zip(texts, self.left.encode([" " + t for t in texts]), self.right.encode(texts, num_threads=1)):
            left, right = np.frombuffer(a, "<u4").astype(np.int32), np.array(b, np.int32)
            spelled = (b"".join(map(side.__getitem__, ids)) for side, ids in ((self.left_bytes, left.tolist()), (self.right_bytes, b)))
            yield (left, right) if all(x == b" " + text.encode() for x in spelled) else None

    def fragments(self, texts: list[str], ranges: list[tuple[int, int]]) -> list[tuple[np.ndarray, ...] | None]:
        """Fragments of the tokens that end within a byte range of a blank and the text.

        A fragment has the ids of both sides, and for both the sizes of prefix, groups and suffix in tokens.
        """
        out = []
        for found, (start, end) in zip(self.tokens(texts), ranges):
            if found is None:
                out.append(None)
                continue
            a, b = found
            a_end, b_end = self.left_size[a].cumsum(), self.right_size[b].cumsum()
            a_in, b_in = (slice(*np.searchsorted(x, [start, end], "right")) for x in (a_end, b_end))
            a_end, b_end = a_end[a_in], b_end[b_in]
            b_cut = np.searchsorted(b_end, a_end)
            same = np.flatnonzero(np.append(b_end, -1)[b_cut] == a_end)
            out.append((a[a_in], b[b_in], np.diff(same + 1, prepend=0, append=len(a_end)), np.diff(b_cut[same] + 1, prepend=0, append=len(b_end))))
        return out


def join_fragments(fragments: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """One fragment from neighbours in text order; joining is associative."""
    a, b, *sizes = zip(*fragments)

    def joined(parts: tuple[np.ndarray, ...]) -> np.ndarray:
        # The suffix of each part and the prefix of the next fall on the same place and are added up.
        first = np.cumsum([0] + [len(p) - 1 for p in parts])
        out = np.zeros(first[-1] + 1, np.int64)
        for p, i in zip(parts, first):
            out[i: i + len(p)] += p
        return out

    return np.concatenate(a), np.concatenate(b), *map(joined, sizes)


def byte_ranges(text: str, size: int) -> Iterator[tuple[int, int, str]]:
    """Ranges of about ``size`` characters of a blank and the text, which may end inside a token.

    Each comes with the words that it touches, and its start and end in bytes of a blank and these words.
    A stretch without a blank to cut at is never handed out twice, so such a range can be longer.
    """
    whole = " " + text
    begin = left = 0
    while begin < len(whole):
        end = min(begin + size, len(whole))
        after = _CUT.search(whole, end)
        right = after.start() if after else len(whole)
        if right - end > size:
            end = right
        start = len(whole[left:begin].encode())
        yield start, start + len(whole[begin:end].encode()), whole[left + 1: right]
        begin = at = end
        while (at := whole.rfind(" ", left + 1, at + 1)) > 0 and not _CUT.match(whole, at):
            at -= 1
        left = max(left, at)


_SIDES = ["a_ids", "b_ids", "a_sizes", "b_sizes"]
_FRAGMENT = ", ".join(f"{c} array<int>" for c in _SIDES)


def _columns(fragments: list[tuple[np.ndarray, ...] | None]) -> list[pa.Array]:
    """Fragments as four list columns, NULL for None."""
    out = []
    for i in range(4):
        parts = [None if f is None else f[i] for f in fragments]
        offsets = np.concatenate([[0], np.cumsum([0 if p is None else len(p) for p in parts])])
        values = np.concatenate([p for p in parts if p is not None] or [np.zeros(0)]).astype(np.int32)
        out.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values), mask=pa.array([p is None for p in parts])))
    return out


def _lists(column: pa.Array) -> list[np.ndarray]:
    """The entries of a list column, empty ones for NULL."""
    values, edges = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(edges, edges[1:])]


def aligned_tokens(docs: DataFrame, left: str, right: bytes, key: str = "doc_id", text: str = "text", size: int = 65_536) -> DataFrame:
    """``key``, ``row`` and the tokens of both sides with the sizes of their groups, for every row of ``docs``.

    ``left`` is a byte-level tokenizers file, which encodes a blank and the text, ``right`` a sentencepiece BPE
    model, which adds that blank itself.  Special tokens are neither added nor recognised.  ``a_ids`` and
    ``b_ids`` hold the ids, ``a_sizes`` and ``b_sizes`` how many of them each group takes.  All four are NULL when
    the text is NULL or empty, or the tokens of one side don't spell it byte for byte.  ``row`` tells rows apart
    that share a key.  Texts of over ``size`` characters are spread over tasks in ranges of that size.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast([(left, right)])
    kind = dict(docs.dtypes)[key]
    long = F.coalesce(F.char_length(text) >= size, F.lit(False))
    # Long and other texts are numbered in two scans, so each kind has numbers of its own.
    number = F.monotonically_increasing_id() * 2 + long.cast("long")
    rows = docs.select(F.col(key).alias("key"), number.alias("row"), F.col(text).alias("text"), long.alias("long"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2).to_pylist()):
                for n, (start, end, words) in enumerate(byte_ranges(text, size)):
                    yield pa.RecordBatch.from_arrays([batch.column(0)[i: i + 1], batch.column(1)[i: i + 1], *(
                        pa.array([x]) for x in (n, start, end, words))], ["key", "row", "range", "start", "end", "text"])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = made_once(shared, Aligner)
        for batch in batches:
            texts = batch.column(5).to_pylist()
            ranges = list(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()))
            for s in slices([t or "" for t in texts]):
                found = iter(aligner.fragments([t for t in texts[s] if t], [r for r, t in zip(ranges[s], texts[s]) if t]))
                yield pa.RecordBatch.from_arrays([c[s.start: s.stop] for c in batch.columns[:3]] + _columns(
                    [next(found) if t else None for t in texts[s]]), ["key", "row", "range", *_SIDES])

    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by("range").combine_chunks()
        lost = any(group["a_ids"].is_null().to_pylist())
        parts = list(zip(*(_lists(group[c].combine_chunks()) for c in _SIDES)))
        return pa.table([*group.select(["key", "row", "to"]).slice(0, 1).columns, *_columns([None if lost else join_fragments(parts)])],
                        ["key", "row", "range", *_SIDES])

    fragment = f"key {kind}, row long, range long, {_FRAGMENT}"
    whole = rows.where("not long").select("key", "row", F.lit(0).cast("long").alias("range"), F.lit(0).cast("long").alias("start"),
                                     (F.octet_length("text") + 1).cast("long").alias("end"), "text")
    ranges = rows.where("long").drop("long").mapInArrow(cut, f"key {kind}, row long, range long, start long, end long, text string")
    parts = checkpoint(ranges.repartition("row", "range").mapInArrow(tokenise, fragment))
    count = (parts.agg(F.max("range")).first()[0] or 0) + 1
    while count > 1:
        parts = checkpoint(parts.withColumn("to", F.floor(F.col("range") / _FAN)).groupBy("row", "to").applyInArrow(join, fragment))
        count = -(-count // _FAN)
    every = checkpoint(whole.mapInArrow(tokenise, fragment)).unionByName(parts)
    # A text ends with a cut, so its suffix is empty and no group.
    groups = [F.slice(c, 1, F.size(c) - 1).alias(c) for c in _SIDES[2:]]
    return every.select(F.col("key").alias(key), "row", "a_ids", "b_ids", *groups)


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids and group sizes of each row, as 64-bit integers."""
    for row in zip(*(_lists(batch.column(c)) for c in _SIDES)):
        yield tuple(x.astype(np.int64) for x in row)


def _links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """The pairs of tokens that end together, which are the last ones of each group, as one number for both ids."""
    return a[a_sizes.cumsum() - 1] << 32 | b[b_sizes.cumsum() - 1]


def linked_ids(aligned: DataFrame) -> DataFrame:
    """How often tokens of two ids end together: ``pair`` (id of the first side * 2^32 + that of the second), its
    count ``n``, and ``best``, whether no other id of the first side ends more often with that of the second."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_links(*g) for g in _groups(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(found), return_counts=True)], ["pair", "n"])

    pairs = checkpoint(aligned.select(*_SIDES).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    second = F.col("pair").bitwiseAND(F.lit(2 ** 32 - 1)).alias("second")
    most = pairs.groupBy(second).agg(F.max("n").alias("most"))
    return checkpoint(pairs.withColumn("second", second).join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def alignment_figures(aligned: DataFrame, frequent: int = _FREQUENT, key: str = "doc_id") -> DataFrame:
    """Counts and a digest of the groups of each row of ``aligned``, and how usual its links are in all rows.

    ``n_links`` counts the pairs of tokens that end together, ``n_best`` those whose ids do so most often for the
    id of the second side, ``count_sum`` adds up how often the ids of each do so in all rows.  The ``frequent``
    commonest pairs are looked up within the tasks; the others, none of which is common, are joined.
    """
    pairs = linked_ids(aligned)
    common = pairs.orderBy(F.desc("n"), "pair").limit(frequent).toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([common[c].to_numpy() for c in ("pair", "n", "best")])
    fields = ["key", "row", "n_a", "n_b", "n_groups", "n_best", "count_sum", "groups", "rest"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = (np.append(x, 0).astype(np.int64) for x in shared.value)
        pair[-1] = np.iinfo(np.int64).max
        written: list[str] = []  # each id followed by each separator

        def line(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
            top = int(max(a.max(), b.max())) + 1
            written.extend([f"{i}{s}" for i in range(len(written) // 3, top) for s in ",|;"])
            a_end, b_end = a_sizes.cumsum(), b_sizes.cumsum()
            order = np.empty(len(a) + len(b), np.int64)
            a, b = a * 3, b * 3
            a[a_end - 1] += 1
            b[b_end - 1] += 2
            order[np.arange(len(a)) + np.repeat(b_end - b_sizes, a_sizes)] = a
            order[np.arange(len(b)) + np.repeat(a_end, b_sizes)] = b
            return "".join(map(written.__getitem__, order.tolist()))[:-1]

        for batch in batches:
            rows = []
            for groups in _groups(batch.select(_SIDES)):
                if not len(groups[0]):
                    rows.append((0, 0, 0, 0, 0, "", None))
                    continue
                links = _links(*groups)
                at = np.searchsorted(pair, links)
                known = pair[at] == links
                rows.append((len(groups[0]), len(groups[1]), len(links), int(best[at[known]].sum()), int(n[at[known]].sum()),
                             line(*groups), links[~known] if not known.all() else None))
            types = [pa.int64()] * 5 + [pa.string(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("row"), *map(pa.array, zip(*rows), types)], fields)

    kind = dict(aligned.dtypes)[key]
    found = aligned.select(F.col(key).alias("key"), "row", *_SIDES).mapInArrow(
        describe, f"key {kind}, row long, {', '.join(f'{c} long' for c in fields[2:7])}, groups string, rest array<long>")
    found = checkpoint(found.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))))
    rest = found.select("row", F.explode("rest").alias("pair")).join(pairs, "pair").groupBy("row").agg(
        F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more"))
    add = lambda column, more: (F.col(column) + F.coalesce(F.col(more), F.lit(0))).alias(column)
    return found.join(rest, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), add("n_best", "more_best"),
        add("count_sum", "more"), F.col("groups").alias("groups_sha256"))


def token_alignment(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokens of each document line up; ``tokenizers`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return alignment_figures(aligned_tokens(read_documents(spark, base), tokenizer_json("byte_bpe_50k.json", tokenizers), pieces))
