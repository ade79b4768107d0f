"""The corpus pipeline on made-up documents whose ids repeat or are missing."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from larder.llm.bpe import Encoder, tokenizer_json
from larder.llm.texts import read_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _write(spark, folder, rows, items):
    spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_no_text_is_lost_and_no_copy_kept(spark, scratch):
    rng = random.Random(9)
    text = lambda n=60: " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 8))) for _ in range(n))
    plain, item, near = [text() for _ in range(12)], text(20), text(200)
    rows = [(i // 2, t) for i, t in enumerate(plain)] + [(None, t) for t in plain[:3]] + [(0, plain[5].upper()), (3, plain[3]), (3, plain[3])]
    rows += [(None, text()), (None, "12 345 !"), (1, None), (2, ""), (4, f"{text()} {item} {text()}"), (7, near), (7, near + " end")]
    _write(spark, scratch, rows, [(1, item)])
    out = corpus_pipeline.run(spark, scratch).collect()
    got = sorted(r.text.lower().removesuffix(" end") for r in out)
    assert got == sorted({(t or "").lower().removesuffix(" end") for _, t in rows if t and t != "12 345 !" and item not in t})
    encoder = Encoder(tokenizer_json("word_bpe_49k.json"))
    for r in out:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.n_tokens == len(ids) and ids == encoder.tokenizer.encode(r.text, add_special_tokens=False).ids


def test_an_empty_corpus_passes(spark, scratch):
    _write(spark, scratch, [], [(1, "a benchmark item of some words")])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_languages_are_told_in_a_written_step(spark, scratch):
    rows = [(1, "some words"), (2, "12 345 !"), (3, None), (3, "more words")]
    _write(spark, scratch, rows, [(1, "an item")])
    out = corpus_pipeline.keep_identified(spark, read_documents(spark, scratch), scratch)
    assert sorted(r.text for r in out.collect()) == ["more words", "some words"]
    assert "Python" not in out._jdf.queryExecution().executedPlan().toString()
