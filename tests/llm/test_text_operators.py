"""The text operators against brute force, on small made-up tables with awkward rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from larder.llm import bpe, decontaminate, exact, language, lm, near, quality, repeats, token_files
from larder.llm.preferences import preference_examples
from larder.llm.texts import words
from larder.session import work_dir

#: Columns with the names that the operators use inside, to show that they don't clash.
SCHEMA = "doc_id long, text string, lang string, id long, set string, bucket string, _found int, score string, t string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies, near copies, repeated rows, shared passages, very long, empty and missing ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    plain = [" ".join(word() for _ in range(rng.randint(3, 120))) for _ in range(25)]
    passage = " ".join(word() for _ in range(40))
    base = [word() for _ in range(90)]
    near_copies = []
    for k in range(30):
        copy = list(base)
        for _ in range(k % 6):
            copy[rng.randrange(90)] = word()
        near_copies.append(" ".join(copy))
    texts = plain + plain[:6] + [t.upper() for t in plain[3:5]] + [f"{word()} {passage} {word()}" for _ in range(8)] + near_copies
    texts += [None, "", " \n\t ", "!!", "7", "x", "tic tac " * 300, "z" * 30_000, "İß   é", plain[0] + "\n\n" + plain[1]]
    rows: list[tuple[int | None, str | None]] = [(i * 3, t) for i, t in enumerate(texts)]
    return rows + [rows[4], rows[4], (None, "no key"), (None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "aa" if t and "a" in t else None, 1, "s", "b", 2, "c", "t") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_largest_key_and_later_batches_meet_the_index(spark, docs, rows, nothing):
    index = exact.digest_index(spark, work_dir(spark, "test-index"), buckets=4)
    low = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(low(t), []).append(i)
    got = exact.deduplicate(docs, index, buckets=4).collect()
    want = []
    for i, t in rows:
        same = groups[low(t)]
        keep = max((x for x in same if x is not None), default=None)
        want.append((i, keep, len(same), i == keep, hashlib.sha256(low(t).encode()).hexdigest()))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {(r.doc_id, r.kept) for r in exact.deduplicate(docs, index, buckets=4).collect()} == {(w[0], w[3]) for w in want}
    later = spark.createDataFrame([(10_000, rows[0][1]), (10_001, "unseen")], "doc_id long, text string")
    assert {(r.doc_id, r.kept) for r in exact.deduplicate(later, index, buckets=4).collect()} == {(10_000, False), (10_001, True)}
    assert exact.deduplicate(nothing, index, buckets=4).count() == 0


def shingles(text, size):
    w = words((text or "").encode())
    return frozenset(tuple(w[i: i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups_equal_all_pairs(docs, rows, nothing, size, percent):
    sets = {i: shingles(t, size) for i, t in rows if i is not None}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if label[b] > label[a] and x and y and 100 * len(x & y) >= percent * len(x | y):
                    label[b], changed = label[a], True
    got = near.near_duplicate_groups(docs, size, percent).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), label[r.doc_id], label[r.doc_id] == r.doc_id)
        else:
            assert r.component_id is None and r.kept
    assert near.near_duplicate_groups(nothing).count() == 0


def test_sketch_coordinates_agree_as_often_as_sets_do():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2 ** 63, 400).astype(np.uint64)
    a, b = near.similarity_sketch([x[:300], x[100:]], 2000)
    assert abs((a == b).mean() - 0.5) < 0.05
    tiny = near.similarity_sketch([x[:1], x[:2]])
    assert (tiny < np.uint64(2 ** 64 - 1)).all()


@pytest.mark.parametrize("crowd", [10_000, 2])
def test_repeats_are_removed_byte_for_byte(docs, rows, nothing, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "_CROWD", crowd)
    seen: set[bytes] = set()
    want = {}
    for i, t in sorted({r for r in rows if r[0] is not None}, key=lambda r: r[0]):
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for a in range(len(b) - 99):
            if b[a: a + 100] in seen:
                gone[a: a + 100] = True
            seen.add(b[a: a + 100])
        want[i] = (len(b), bytes(x for x, g in zip(b, gone) if not g))
    for r in repeats.remove_repeats(docs).collect():
        if r.doc_id is not None:
            assert (r.n_bytes, bytes(r.kept)) == want[r.doc_id]
            assert r.n_bytes - len(r.kept) == sum(s.end - s.first for s in r.removed)
        else:
            assert r.removed == []
    assert repeats.remove_repeats(nothing).count() == 0


def test_maximal_repeats_have_all_their_places():
    rng = random.Random(2)
    pieces = [bytes(rng.choice(b"ab") for _ in range(60)) for _ in range(4)]
    text = b"".join(pieces)
    places: dict[bytes, list[int]] = {}
    for p in range(4):
        for a in range(p * 60, p * 60 + 60):
            for b in range(a + 8, p * 60 + 61):
                places.setdefault(text[a:b], []).append(a)
    def maximal(s, at):
        before = {text[a - 1] if a % 60 else -a - 1 for a in at}
        after = {text[a + len(s)] if (a + len(s)) % 60 else -a - 1 for a in at}
        return len(at) > 1 and len(before) > 1 and len(after) > 1
    want = {(len(s), tuple(at)) for s, at in places.items() if maximal(s, at)}
    assert {(n, tuple(sorted(at.tolist()))) for n, at in repeats.maximal_repeats(pieces, 8)} == want


def test_benchmark_items_are_found_by_exact_containment(spark, docs, rows, nothing):
    items = [(1, rows[0][1]), (2, " ".join(rows[6][1].split()[:30])), (3, None), (4, "x"), (5, "never seen anywhere at all"), (None, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    import regex

    def words(t):
        return regex.findall(r"[\p{L}\p{N}]+", (t or "").lower())

    def runs(w, size):
        return {tuple(w[i: i + size]) for i in range(len(w) - size + 1)}

    def holds(t, q):
        size = min(5, len(q))
        return size > 0 and 100 * len(runs(q, size) & runs(t, size)) >= 80 * len(runs(q, size))
    want = {(d, i) for d, t in rows for i, q in items if holds(words(t), words(q))}
    assert {(r.doc_id, r.item_id) for r in decontaminate.contained_items(docs, table).collect()} == want
    assert decontaminate.contained_items(nothing, table).count() == 0
    assert decontaminate.contained_items(docs, table.limit(0)).count() == 0


def test_short_benchmark_items_are_found_inside_longer_texts(spark):
    # Texts made up for the test.
    docs = spark.createDataFrame([
        (1, "One two three four, five six seven eight."), (2, "three four"), (3, "four three two one and so on and on"),
        (None, "all of THREE four and more of the same")], "doc_id long, text string")
    items = spark.createDataFrame([(10, "three  four"), (11, "Seven"), (12, "two three four five six"), (13, "eight nine")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.found) for r in decontaminate.contained_items(docs, items).collect()}
    assert got == {(1, 10, 1), (2, 10, 1), (None, 10, 1), (1, 11, 1), (1, 12, 1)}


def test_benchmark_search_starts_from_the_sketches(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert decontaminate.contained_items(docs, items).count() == 1
    sketched = decontaminate._sketched
    monkeypatch.setattr(decontaminate, "_sketched", lambda *a: sketched(*a).selectExpr("* except (sketch)", "false as sketch"))
    assert decontaminate.contained_items(docs, items).count() == 0


def test_class_model_scores(docs, rows, nothing):
    counts = lm.token_counts(docs)
    model = lm.train_class_model(docs, counts, classes=6, word_share=200, ending_share=100, known_share=400)
    got = lm.score_texts(docs, model, counts).collect()
    tokens = [w for _, t in rows for w in [*words((t or "").encode()), lm.END]]
    n, v = len(tokens), len(set(tokens))
    assert (model.tokens, model.distinct, len(got)) == (n, v, len(rows))
    base = {i: sum(np.log10((tokens.count(w) + 1) / (n + v + 1)) for w in [*words((t or "").encode()), lm.END]) for i, t in rows[:12]}
    for r in got:
        assert r.n_known == r.n_tokens and np.isfinite(r.score)
        if r.doc_id in base:
            assert r.base_score == pytest.approx(base[r.doc_id])
    none = lm.token_counts(nothing)
    assert lm.score_texts(docs, lm.train_class_model(nothing, none), none).count() == len(rows)


def test_rare_words_take_the_class_of_their_neighbours(spark):
    """Invented sentences: ``zork`` and ``bork`` are as rare and end alike, but stand in different places."""
    rng = random.Random(4)
    nouns, verbs = ["cat", "dog", "cow", "hen"], ["eats", "sees", "has", "wants"]
    texts = [f"the {rng.choice(nouns)} {rng.choice(verbs)} the {rng.choice(nouns)}" for _ in range(400)]
    texts += [f"the zork {v} the zork" for v in verbs] + [f"the {n} bork the {n}" for n in nouns + nouns]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    docs = frame(texts).repartition(3)
    counts = lm.token_counts(docs)
    for known_share in (20, 10_000):  # classes are joined, or travel with the model
        model = lm.train_class_model(docs, counts, classes=4, word_share=50, ending_share=500, known_share=known_share)
        usual, swapped = (r.score for r in lm.score_texts(frame(["the zork bork the cat", "the bork zork the cat"]), model, counts).orderBy("doc_id").collect())
        assert usual > swapped + 1


def test_only_endings_of_words_travel_to_what_was_found_for_them(spark):
    docs = spark.createDataFrame([(1, "the sleeping cat a"), (2, None)], "doc_id LONG, text STRING")
    numbered = lm._numbered(docs.coalesce(1), {lm.END: 0, b"the": 1}, "doc_id", "text")
    table = spark.createDataFrame([(bytearray(b"cat"), 5, 2)], "token BINARY, class INT, n LONG")
    row, = lm._with_found(numbered, lm._looked_up(numbered, table)).collect()
    whole = [bytes(w) for w in numbered.first().words]
    assert sorted(whole) == [b"a", b"cat", b"sleeping"]
    assert [bytes(w) for w in row.words] == [w[-2:] for w in whole]
    assert row.found == ([whole.index(b"cat")], [5], [2])
    nothing_found = lm._with_found(numbered, lm._looked_up(numbered, table.where("n > 2"))).first()
    assert nothing_found.found is None and nothing_found["keys"] == [1, 2]


def test_languages_and_quality_of_held_out_texts(spark, data_root, docs, rows, nothing):
    base = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    found = language.language_predictions(spark, base).where("held_out").join(truth, "doc_id").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98
    labels = spark.read.parquet(f"{base}/labels.parquet")
    found = quality.document_quality(spark, base).where("held_out").join(labels, "doc_id").toPandas()
    assert (found["quality"] == found["predicted"]).mean() > 0.95
    known = language.identify_languages(docs, language.train_language_model(docs)).collect()
    assert {r.lang_pred for r in known if not any(c.isalpha() for c in r.text or "")} == {"und"} and len(known) == len(rows)
    assert {r.lang_pred for r in language.identify_languages(docs, language.train_language_model(nothing)).collect()} == {"und", None}
    stats = quality.with_statistics(docs)
    unlabelled = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_quality(stats, quality.train_quality_model(stats, unlabelled)).collect()} == {0.5}


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_tokenizer_on_whole_texts(docs, rows, nothing, file):
    from tokenizers import Tokenizer

    definition = bpe.tokenizer_json(file)
    plain = Tokenizer.from_str(definition)
    for r in bpe.encode_documents(docs, definition, decode=True).collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == plain.decode(ids, skip_special_tokens=False)
    encoder, rng = bpe.Encoder(definition), random.Random(3)
    for letters in ("ab", "é😀aß́", " \n\t", "'st 1", "<|endoftext|>x", "  a.", "漢字かな"):
        for leaf in (7, 40, 130):
            text = "".join(rng.choice(letters) for _ in range(500))
            ids = plain.encode(text, add_special_tokens=False).ids
            assert encoder.concatenated(text, leaf) == ids == np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
    assert bpe.encode_documents(nothing, definition).count() == 0


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_hold_every_id_in_key_order(spark, docs, rows, nothing, encoding):
    from tokenizers import Tokenizer

    definition = bpe.tokenizer_json("byte_bpe_50k.json")
    folder = work_dir(spark, "test-tokens")
    token_files.write_token_files(docs, folder, definition, end_id=2, encoding=encoding)
    plain, at, want = Tokenizer.from_str(definition), 0, set()
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        if i is not None:
            want.add((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    sums = token_files.token_checksums(spark.read.parquet(folder))
    got = token_files.token_positions(spark, folder).join(sums, "doc_id").select("doc_id", "start", "n_tokens", "ids_crc32")
    assert {tuple(r) for r in got.collect()} == want
    empty = work_dir(spark, "test-tokens")
    token_files.write_token_files(nothing, empty, definition, end_id=2)
    assert token_files.token_positions(spark, empty).count() == 0


def test_preference_pairs_share_their_prompt(spark):
    """All turns are made up for the test."""
    schema = "pair_id long, turn long, role string, text string, _key string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Sum?"), (1, 3, "assistant", "4"),
              (2, 0, None, None), (3, 0, "user", "same"), (4, 0, "user", "one side"), (None, 0, "user", "x"), (5, 0, "user", "a"), (5, 1, "assistant", "b")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Sum?"), (1, 3, "assistant", "five"), (1, 4, "user", "No"),
                (2, 0, "assistant", "?"), (3, 0, "user", "same"), (5, 0, "user", "a")]
    frame = lambda rows: spark.createDataFrame([(*r, "k") for r in rows], schema)
    got = {r.pair_id: r for r in preference_examples(frame(chosen), frame(rejected)).collect()}
    assert set(got) == {1, 2, 5}
    one = got[1]
    assert one.prompt_turns == 3 and one.prompt.count("Hello") == 1 and one.prompt.endswith("Sum?<|im_end|>\n")
    assert [one.chosen[m.first: m.end] for m in one.chosen_mask] == ["4<|im_end|>\n"]
    assert [one.rejected[m.first: m.end] for m in one.rejected_mask] == ["five<|im_end|>\n"]
    assert (got[5].rejected, got[5].rejected_mask, got[2].prompt) == ("", [], "")
    assert preference_examples(frame(chosen).limit(0), frame(rejected)).count() == 0
