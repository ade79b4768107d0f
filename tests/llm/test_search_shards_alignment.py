"""Search, shards and token alignment against brute force, on small made-up tables with awkward rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import pytest

from larder.llm import align, search, shards
from larder.llm.bpe import tokenizer_json
from larder.session import work_dir
from tests.llm.test_text_operators import SCHEMA, made_up_texts


@pytest.fixture(scope="module")
def rows():
    extra = ["a▁b c", "<s> x </s> <|endoftext|> y", "naïve  café — 東京 は 大きい x", "don't stop, 12 345!", "é " * 50, "слово и дело " * 40]
    return made_up_texts() + [(1000 + i, t) for i, t in enumerate(extra)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, 1, "s", "b", 2, "c", "t") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def best_by_hand(rows, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    words = lambda t: term.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    held = [(i, collections.Counter(words(t))) for i, t in rows]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    documents, length = len(held), sum(n for *_, n in held)
    df = collections.Counter(w for _, c, _ in held for w in c)
    out = []
    for item, text in items.items():
        found = []
        for i, c, n in held:
            m = 75 + 25 * n * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * m))
                        for w in words(text) if w in c)
            found += [(i, score)] if score else []
        found.sort(key=lambda x: (-x[1], x[0] is None, x[0] or 0))
        out += [(item, rank + 1, i, s) for rank, (i, s) in enumerate(found[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("item_bytes", [10_000_000, 12_000])
def test_search_equals_scoring_every_document(spark, docs, rows, item_bytes):
    items = {i: t for i, (_, t) in enumerate(rows[::6])} | {900: "tic tic É x", 901: "", 902: None, None: "tac"}
    table = spark.createDataFrame([*items.items(), (900, "tic")], "item_id long, text string")
    got = search.best_documents(docs, table, k=5, item_bytes=item_bytes)
    assert sorted(map(tuple, got.collect()), key=repr) == best_by_hand(rows, items, 5)


def test_search_without_documents_or_items_finds_nothing(spark, docs, nothing):
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert search.best_documents(nothing, items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0


def test_shards_keep_every_row_and_number_it_without_gaps(spark, docs, rows, nothing):
    folder = work_dir(spark, "test-shards")
    shards.write_shards(docs.withColumn("shard", docs.score), folder, [1, 0, 2.5])
    got = shards.read_shards(spark, folder).collect()
    assert sorted([(r.doc_id, r.text) for r in got], key=repr) == sorted(rows, key=repr)
    assert got[0].asDict().keys() == {*docs.columns, "shard", "slot"}
    for shard in (0, 2):
        mine = sorted((r.slot, r.doc_id if r.doc_id is not None else -1) for r in got if r.shard == shard)
        assert [slot for slot, _ in mine] == list(range(len(mine)))
        assert [i for _, i in mine] == sorted(i for _, i in mine)
    assert {r.shard for r in got} == {0, 2}
    folder = work_dir(spark, "test-shards")
    shards.write_shards(nothing, folder, [1, 1])
    with pytest.raises(ValueError):
        shards.shard_of("doc_id", [0, 0])


def test_a_new_shard_takes_its_share_and_moves_nothing_else(spark):
    keys = spark.range(40_000)
    before, after = [1, 2, 1], [1, 2, 1, 4]
    moved = keys.select(shards.shard_of("id", before).alias("a"), shards.shard_of("id", after).alias("b"),
                        shards.shard_of(keys.id.cast("int"), after).alias("c")).toPandas()
    assert (moved.b == moved.c).all()
    assert ((moved.a == moved.b) | (moved.b == 3)).all()
    assert all(abs(n / 40_000 - w / 8) < 0.01 for n, w in zip(moved.b.value_counts(sort=False).sort_index(), after))


def aligned_by_hand(texts):
    """Groups of whole texts, tokenised in one piece."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters = {c: b for b, c in align.byte_letters().items()}
    out = []
    for text in texts:
        a = [(i, bytes(letters.get(c, ord(c) & 255) for c in a_side.id_to_token(i))) for i in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode())
             for i in b_side.encode(text) for p in [b_side.id_to_piece(i)]] if text else []
        if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == b" " + text.encode():
            out.append([])
            continue
        ends = [], []
        for side, found in zip((a, b), ends):
            for _, x in side:
                found.append((found[-1] if found else 0) + len(x))
        groups, start = [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(([i for i, _ in a[start[0]: stop[0]]], [i for i, _ in b[start[1]: stop[1]]]))
            start = stop
        out.append(groups)
    return out


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.mark.parametrize("size, frequent", [(65_536, 10_000), (7, 20)])
def test_aligned_tokens_equal_whole_texts_however_they_are_cut(spark, docs, rows, pieces, size, frequent):
    few = rows if size > 7 else [r for r in rows if len(r[1] or "") < 2000]
    table = docs if size > 7 else docs.where("text is null or length(text) < 2000")
    whole = aligned_by_hand([t for _, t in few])
    counts = collections.Counter((g[0][-1], g[1][-1]) for groups in whole for g in groups)
    best = collections.Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = []
    for (i, _), groups in zip(few, whole):
        n = [counts[g[0][-1], g[1][-1]] for g in groups]
        line = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
                     sum(x == best[g[1][-1]] for x, g in zip(n, groups)), sum(n), hashlib.sha256(line.encode()).hexdigest() if line else ""))
    aligned = align.aligned_tokens(table, tokenizer_json("byte_bpe_50k.json"), pieces, size=size)
    got = align.alignment_figures(aligned, frequent)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_fragments_of_any_cut_join_to_the_same_whole(pieces):
    aligner = align.Aligner((tokenizer_json("byte_bpe_50k.json"), pieces))
    text = "Unbelievably, electroencephalographers re-examined 東京 notwithstanding"
    end = len(text.encode()) + 1
    whole = aligner.fragments([text], [(0, end)])[0]
    for i in range(1, end):
        for j in range(i, end):
            a, b, c = aligner.fragments([text] * 3, [(0, i), (i, j), (j, end)])
            left, right = align.join_fragments([align.join_fragments([a, b]), c]), align.join_fragments([a, align.join_fragments([b, c])])
            assert all((x == y).all() and (x == z).all() for x, y, z in zip(left, right, whole))


def test_alignment_of_nothing(nothing, pieces):
    aligned = align.aligned_tokens(nothing, tokenizer_json("byte_bpe_50k.json"), pieces)
    assert align.alignment_figures(aligned).count() == 0


def test_reported_shards_describe_the_whole_texts(spark, data_root):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    got = shards.document_shards(spark, f"{data_root}/sf0.001").collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in docs.items()}
    assert all(r.grown_shard in (r.shard, 8) for r in got)
