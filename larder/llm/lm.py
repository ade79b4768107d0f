"""Language-model scoring with Brown word classes.

Exchange clustering moves words between classes so that class bigrams predict
the corpus best.  It starts with types: words that are frequent enough are types
of their own, all others share a type with the words of the same ending.  Then
every other word moves from its ending's class to the class that its own
neighbours speak for; this step is dealt out by word, so the vocabulary may be of
any size.  The probability of a word is that of its class after the class before
it, times that of the word in the class, each smoothed.  All counts cover the
whole training corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import fold, read_documents, slices, utf8, words
from larder.session import checkpoint

END = b" "  # the token that ends every text; no word holds a blank
_FLUSH = 500_000


class Vocabulary(NamedTuple):
    """``numbers``: frequent word -> its place in ``counts``; the first ``own`` are types, followed by those of ``endings``."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    own: int
    endings: dict[bytes, int]
    tokens: int
    distinct: int


class ClassModel(NamedTuple):
    """``numbers``: frequent word -> its place in ``counts`` and ``classes``; ``endings``: ending -> class of unseen words.

    ``rarer`` is a table of ``token`` and ``class`` for all other words of the corpus.  ``transition`` holds
    log10 probabilities of a class after another, ``room`` log10(tokens + words + 1) of each class.
    """

    numbers: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    endings: dict[bytes, int]
    rarer: DataFrame
    transition: np.ndarray
    room: np.ndarray
    tokens: int
    distinct: int


def token_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``token``, ``n`` over all texts, the end of each text included; counts are summed before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for t in batch["t"]:
                held.update(words(t))
                held[END] += 1
                if len(held) > _FLUSH:
                    yield pd.DataFrame({"token": list(held), "n": list(held.values())})
                    held.clear()
        yield pd.DataFrame({"token": pd.Series(list(held), dtype=object), "n": pd.Series(list(held.values()), dtype="int64")})

    return docs.select(utf8(text).alias("t")).mapInPandas(count, "token binary, n long") \
        .groupBy("token").agg(F.sum("n").alias("n"))


def _numbered(docs: DataFrame, numbers: dict[bytes, int], key: str, text: str) -> DataFrame:
    """All tokens as numbers, in one row for each megabyte or so of texts.

    ``numbers`` holds for every row; other words are listed in ``words`` and numbered from there on.  ``ids``
    are 32-bit numbers, all lower halves before all upper ones, which packs well.  A 0 ends each text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = len(shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for s in slices(texts):
                memo: dict[bytes, int] = {}
                others: list[bytes] = []
                ids: list[int] = []
                for t in texts[s]:
                    tokens = words(t)
                    for w in set(tokens):
                        if w not in memo:
                            memo[w] = shared.value.get(w, first + len(others))
                            if memo[w] == first + len(others):
                                others.append(w)
                    ids.extend(map(memo.__getitem__, tokens))
                    ids.append(0)
                rows = batch.column(0)[s.start: s.stop]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.array([others], pa.list_(pa.binary())),
                     pa.array([np.array(ids, "<u4").view("<u2").reshape(-1, 2).T.tobytes()])], ["keys", "words", "ids"])

    rows = docs.select(F.col(key).alias("k"), utf8(text).alias("t"))
    found = rows.mapInArrow(number, f"keys array<{dict(rows.dtypes)['k']}>, words array<binary>, ids binary")
    return checkpoint(found.withColumn("part", F.monotonically_increasing_id()))


def _ids(packed: bytes) -> np.ndarray:
    low, high = np.frombuffer(packed, "<u2").reshape(2, -1).astype(np.int64)
    return low + (high << 16)


def _before(classes: np.ndarray) -> np.ndarray:
    """The class before each token; a text starts after the end of another."""
    return np.concatenate([[0], classes[:-1]])


def _best_classes(left: np.ndarray, right: np.ndarray, own: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class of each word or type under which the corpus is likeliest, given the classes of all others.

    ``left`` and ``right`` count the classes before and after each, ``own`` are the present classes, and
    ``pairs[a, b]`` counts class b after class a.  Class 0 is kept for the ends of texts.
    """
    c = len(pairs)
    size = pairs.sum(axis=0)
    f = lambda x: x * np.log(np.maximum(x, 1))
    best = own.copy()
    for i in range(0, len(own), 1000):
        s = slice(i, i + 1000)
        o, m = own[s], left[s].sum(axis=1)
        gain = -2 * (f(size + m[:, None]) - f(size))
        stay = -2 * (f(size[o]) - f(size[o] - m))
        for near, table in ((right[s], pairs), (left[s], pairs.T)):
            row, beside = np.nonzero(near)
            if len(row) == 0:
                continue
            n = near[row, beside]
            steps, which = np.unique(np.stack([beside, n]), axis=1, return_inverse=True)
            x, more = steps[0].astype(np.int64), steps[1]
            change = (f(table[:, x] + more) - f(table[:, x])).T
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            gain[row[starts]] += np.add.reduceat(change[which.ravel()], starts)
            there = table[o[row], beside]
            stay += np.bincount(row, f(there) - f(there - n), len(o))
        gain[np.arange(len(o)), o] = stay
        gain[:, 0] = -np.inf
        best[s] = gain.argmax(axis=1)
    return best


def _exchange(left: np.ndarray, right: np.ndarray, classes: np.ndarray, turn: int) -> np.ndarray:
    """Move types to their best classes.

    Every other type may move in one turn, so that types which attract each other don't swap places for
    ever.  Type 0, the end of a text, stays alone in class 0.
    """
    best = _best_classes(left, right, classes, left.T @ np.eye(left.shape[1])[classes])
    moves = (np.arange(len(classes)) % 2 == turn % 2) & (np.arange(len(classes)) > 0)
    return np.where(moves, best, classes)


def _contexts(typed: DataFrame, classes: np.ndarray, c: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each class comes before and after each type, over the whole corpus."""
    size = len(classes) * c
    shared = typed.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 * size, np.int64)
        for batch in batches:
            for blob in batch["types"]:
                t = np.frombuffer(blob, "<u2").astype(np.int64)
                k = shared.value[t]
                total[:size] += np.bincount(t * c + _before(k), minlength=size)
                total[size:] += np.bincount(t[:-1] * c + k[1:], minlength=size)
        slots = np.flatnonzero(total)
        for i in range(0, len(slots), _FLUSH):
            yield pd.DataFrame({"slot": slots[i: i + _FLUSH], "n": total[slots[i: i + _FLUSH]]})

    found = typed.mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(2 * size)
    total[found["slot"].to_numpy()] = found["n"].to_numpy()
    return total[:size].reshape(-1, c), total[size:].reshape(-1, c)


def _word_classes(numbered: DataFrame, frequent: list[bytes], own: int, endings: dict[bytes, int], assigned: np.ndarray,
                  pairs: np.ndarray) -> DataFrame:
    """``token``, ``class`` and ``n`` of every word that is no type of its own, by the classes of its neighbours.

    Each word's neighbours are gathered in one task.  Such a word is rare enough that none has many.
    """
    kind = lambda w: endings.get(w[-2:], endings[b""])
    types = np.array([*range(own), *map(kind, frequent[own:])], np.int64)
    shared = numbered.sparkSession.sparkContext.broadcast((frequent, types, endings, assigned, pairs))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, types, endings, assigned, _ = shared.value
        for batch in batches:
            for others, packed in zip(batch.column(0), batch.column(1)):
                others, ids = others.as_py(), _ids(packed.as_py())
                k = assigned[np.concatenate([types, np.array([endings.get(w[-2:], endings[b""]) for w in others], np.int64)])[ids]]
                at = np.flatnonzero(ids >= own)
                at = at[np.argsort(ids[at], kind="stable")]
                found, first = np.unique(ids[at], return_index=True)
                near = np.stack([k[at - 1] * (at > 0), k[at + 1]], axis=1).astype("u1")  # an end follows every word
                edges = np.append(first, len(at)).astype("<i4") * 2
                tokens = [frequent[i] if i < len(frequent) else others[i - len(frequent)] for i in found.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens, pa.binary()), pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(edges), pa.py_buffer(near.tobytes())])],
                    ["token", "near"])

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, _, endings, assigned, pairs = shared.value
        c, held = len(pairs), pd.DataFrame({"token": [], "near": []}, dtype=object)
        for batch in chain(batches, [None]):  # a word's rows may go on in the next batch
            rows = pd.concat([held, batch], ignore_index=True)
            if rows.empty:
                continue
            word = (rows["token"] != rows["token"].shift()).to_numpy().cumsum() - 1
            whole = len(rows) if batch is None else int(np.searchsorted(word, word[-1]))
            held = rows[whole:]
            if whole == 0:
                continue
            tokens = rows["token"][:whole][np.diff(word[:whole], prepend=-1) > 0]
            near = np.frombuffer(b"".join(rows["near"][:whole]), "u1").reshape(-1, 2)
            at = np.repeat(word[:whole], rows["near"][:whole].map(len) // 2) * c
            left, right = (np.bincount(at + near[:, side], minlength=len(tokens) * c).reshape(-1, c) for side in (0, 1))
            before = assigned[np.array([endings.get(w[-2:], endings[b""]) for w in tokens])]
            yield pd.DataFrame({"token": tokens.to_numpy(), "class": _best_classes(left, right, before, pairs), "n": left.sum(axis=1)})

    dealt = numbered.select("words", "ids").mapInArrow(gather, "token binary, near binary").repartition("token").sortWithinPartitions("token")
    return checkpoint(dealt.mapInPandas(choose, "token binary, class int, n long"))


def _looked_up(numbered: DataFrame, table: DataFrame) -> DataFrame:
    """For each part of ``numbered``: places, classes and counts of those of its ``words`` that are in ``table``.

    They are three lists of numbers, which take less room in a shuffle than a list of rows.
    """
    hits = numbered.select("part", F.posexplode("words").alias("at", "token")).join(table, "token")
    rows = hits.groupBy("part").agg(F.collect_list(F.struct("at", "class", "n")).alias("rows"))
    return checkpoint(rows.select("part", F.struct("rows.at", "rows.class", "rows.n").alias("found")))


def _with_found(numbered: DataFrame, found: DataFrame) -> DataFrame:
    """``numbered`` beside what was found for it; of ``words``, only the endings travel, which class all others."""
    endings = F.transform("words", lambda w: F.substring(w, -2, 2)).alias("words")
    return numbered.select("part", "keys", endings, "ids").join(found, "part", "left").select("keys", "words", "ids", "found")


def _read_parts(batches: Iterator[pa.RecordBatch], classes: np.ndarray, counts: np.ndarray, endings: dict[bytes, int]) -> Iterator[tuple]:
    """The keys of each row of ``_with_found``, and the class, count and number of each of its tokens."""
    for batch in batches:
        for i in range(len(batch)):
            keys, others, packed, found = (batch.column(j)[i] for j in range(4))
            others = others.as_py()
            k, n = np.full(len(others), -1), np.zeros(len(others), np.int64)
            if found.is_valid:
                at, k_found, n_found = (x.values.to_numpy(zero_copy_only=False) for x in found.values())
                k[at], n[at] = k_found, n_found
            for j in np.flatnonzero(k < 0).tolist():
                k[j] = endings.get(others[j][-2:], endings[b""])
            ids = _ids(packed.as_py())
            yield keys.values, np.concatenate([classes, k])[ids], np.concatenate([counts, n])[ids], ids


def _vocabulary(counts: DataFrame, word_share: int = 50_000, known_share: int = 1_000_000, ending_share: int = 10_000) -> Vocabulary:
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = (F.col("n") * known_share >= tokens) | (F.col("n") * word_share >= tokens)
    table = counts.where(frequent).toArrow().to_pydict()
    ranked = dict(sorted(zip(table["token"], table["n"]), key=lambda x: (-x[1], x[0])))
    ranked = {END: ranked.pop(END, 0)} | ranked
    own = 1 + sum(n * word_share >= tokens for w, n in ranked.items() if w != END)
    shared = counts.where((F.col("n") * word_share < tokens) & (F.col("token") != F.lit(END)))
    by_ending = shared.groupBy(F.substring("token", -2, 2).alias("ending")).agg(F.sum("n").alias("n"))
    table = by_ending.where(F.col("n") * ending_share >= tokens).toArrow().to_pydict()
    endings = {b"": own} | {e: i for i, e in enumerate(sorted(table["ending"]), own + 1)}
    return Vocabulary({w: i for i, w in enumerate(ranked)}, np.array(list(ranked.values())), own, endings, tokens, distinct)


def _fit(numbered: DataFrame, vocabulary: Vocabulary, classes: int = 40, turns: int = 6) -> tuple[ClassModel, DataFrame]:
    """The model of some numbered texts, and what ``_looked_up`` finds for them."""
    numbers, counts, own, endings, tokens, distinct = vocabulary
    frequent, size = list(numbers), own + len(endings)
    context = numbered.sparkSession.sparkContext
    kind = lambda w: endings.get(w[-2:], endings[b""])
    types = context.broadcast((np.array([*range(own), *map(kind, frequent[own:])]), endings))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, endings = types.value
        for batch in batches:
            for others, packed in zip(batch.column(0), batch.column(1)):
                rest = np.array([endings.get(w[-2:], endings[b""]) for w in others.as_py()], np.int64)
                blob = np.concatenate([known, rest])[_ids(packed.as_py())].astype("<u2").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([blob])], ["types"])

    typed = checkpoint(numbered.select("words", "ids").mapInArrow(encode, "types binary"))
    assigned = np.where(np.arange(size) == 0, 0, 1 + np.arange(size) % (classes - 1))
    for turn in range(turns):
        assigned = _exchange(*_contexts(typed, assigned, classes), assigned, turn)
    left, _ = _contexts(typed, assigned, classes)
    words_of = _word_classes(numbered, frequent, own, endings, assigned, left.T @ np.eye(classes)[assigned])

    placed = np.concatenate([assigned[:own], np.zeros(len(frequent) - own, np.int64)])
    travels = F.col("n") >= int(counts[own:].min()) if len(frequent) > own else F.lit(False)
    table = words_of.where(travels).toArrow().to_pydict()
    placed[[numbers[w] for w in table["token"]]] = table["class"]
    rarer = words_of.where(~travels)
    distinct_in = np.bincount(placed, counts > 0, classes)
    for k, n in rarer.groupBy("class").count().collect():
        distinct_in[k] += n
    endings = {e: int(assigned[i]) for e, i in endings.items()}
    final = context.broadcast((placed, counts, endings))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes, np.int64)
        for _, k, _, _ in _read_parts(batches, *final.value):
            total += np.bincount(_before(k) * classes + k, minlength=classes * classes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["slot", "n"])

    found = _looked_up(numbered, rarer)
    counted = _with_found(numbered, found).mapInArrow(count_pairs, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = checkpoint(counted).toArrow()
    pairs = np.zeros(classes * classes)
    pairs[table["slot"].to_numpy()] = table["n"].to_numpy()
    pairs = pairs.reshape(classes, classes)
    in_class = pairs.sum(axis=0)
    share = (in_class + 1) / (in_class + 1).sum()
    transition = np.log10((pairs + share) / (pairs.sum(axis=1, keepdims=True) + 1))
    room = np.log10(in_class + distinct_in + 1)
    return ClassModel(numbers, counts, placed, endings, rarer.select("token", "class"), transition, room, tokens, distinct), found


def train_class_model(docs: DataFrame, counts: DataFrame, classes: int = 40, turns: int = 6, word_share: int = 50_000,
                      known_share: int = 1_000_000, ending_share: int = 10_000, text: str = "text") -> ClassModel:
    """Fit the model on all of ``docs``; ``counts`` are their ``token_counts``.

    A word is a type of its own when it makes up one of ``word_share`` tokens or more, an ending when it
    makes up one of ``ending_share``.  So there can be no more than that many of either, however large
    the corpus is, and class tables fit in memory.  All other words get their classes afterwards, one by
    one.  Words above one in ``known_share`` travel with the model, the others are joined when scoring.
    """
    if not 2 <= classes <= 256:
        raise ValueError(f"classes must be 2 to 256, not {classes}")
    vocabulary = _vocabulary(counts, word_share, known_share, ending_share)
    return _fit(_numbered(docs.select(text, F.lit(0).alias("_key")), vocabulary.numbers, "_key", text), vocabulary, classes, turns)[0]


def _score(numbered: DataFrame, found: DataFrame, model: ClassModel, key: str) -> DataFrame:
    shared = numbered.sparkSession.sparkContext.broadcast(
        (model.classes, model.counts, model.endings, model.transition, model.room, np.log10(model.tokens + model.distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, counts, endings, transition, room, space = shared.value
        for keys, k, n, ids in _read_parts(batches, classes, counts, endings):
            ends = np.flatnonzero(ids == 0)
            starts = np.concatenate([[0], ends[:-1] + 1])
            logs = np.log10(n + 1)
            total = lambda x: pa.array(np.add.reduceat(x, starts))
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(ends + 1 - starts), total((n > 0).astype(np.int64)), total(logs - space), total(transition[_before(k), k] + logs - room[k])],
                [key, "n_tokens", "n_known", "base_score", "score"])

    kind = numbered.schema["keys"].dataType.elementType.simpleString()
    return _with_found(numbered, found).mapInArrow(
        score, f"`{key}` {kind}, n_tokens long, n_known long, base_score double, score double")


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each whole text.

    ``base_score`` is the log10 probability under single words with add-one smoothing, ``score`` that under
    the class model.  NULL and empty texts consist of their end only.  Classes of rarer words are joined
    from the model and their counts from ``counts``, once for each megabyte or so of texts.  One row comes
    back for each row of ``docs``, repeated rows included.
    """
    numbered = _numbered(docs, model.numbers, key, text)
    return _score(numbered, _looked_up(numbered, counts.join(model.rarer, "token")), model, key)


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """The log10 probability of every document, learned from all documents outside fold 2 of 7."""
    docs = read_documents(spark, base)
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    training = docs.where(~held_out)
    counts = checkpoint(token_counts(training))
    vocabulary = _vocabulary(counts)
    numbered = _numbered(training, vocabulary.numbers, "doc_id", "text")
    model, found = _fit(numbered, vocabulary)
    scores = _score(numbered, found, model, "doc_id").unionByName(score_texts(docs.where(held_out), model, counts))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
