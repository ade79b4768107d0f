"""BPE encoding and decoding of whole texts with a tokenizers file.

Plain byte-level vocabularies go to a library that merges whole texts fast.  For
others, a text is cut at single blanks between two other characters, where no known
split pattern lets a token cross, and equal pieces are encoded once per worker.
Long pieces without such a blank are encoded by tree concatenation: halves are
encoded in parallel, and at each join a growing window is encoded anew until it
agrees with a token of either side.  Since a BPE encoding is the only sequence
whose neighbouring tokens all fit each other, the joined sequence is the exact one.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import made_once, read_documents, slices

_LONG = 8192  # characters from which a piece without a safe cut is encoded in parts
_LEAF = 2048
_HELD = 100_000  # pieces whose ids a worker remembers, besides as many older ones
_CUT = re.compile(r" (?<=\S )(?=\S)")

#: Letters, ASCII marks and single line breaks, which split patterns keep apart; digits and apostrophes are left out.
_PARTS = re.compile(r"[^\W\d_]+|[!-&(-/:-@\[-^`{-~]+|\n(?=[^\W\d_])")

#: How byte-level tokenizers split texts before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Token = tuple[int, int, int]  # id, first character, end


def tokenizer_json(file: str, folder: str | None = None) -> str:
    """The text of a tokenizers file, read on the driver and sent with the job; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell bytes: printable ones as themselves, the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(256 + i) for i, b in enumerate(others)}


def _ranked(definition: str) -> Any:
    """The same encoding for a faster library, which encodes whole texts, or None when it can't express it.

    It merges the bytes whose joined id is least, so ids must follow the order of merges; and it takes plain
    byte-level splitting only, and special tokens that stand for themselves.
    """
    import tiktoken

    parts = json.loads(definition)
    model, vocab = parts["model"], parts["model"].get("vocab")
    plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if parts["normalizer"] or not plain.items() <= (parts["pre_tokenizer"] or {}).items() or model["type"] != "BPE":
        return None
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    odd = [t for t in parts["added_tokens"] if t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"]]
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    if odd or merged != list(range(256, 256 + len(merged))) or any(model.get(x) for x in ("dropout", "ignore_merges", "end_of_word_suffix")):
        return None
    letters = {letter: byte for byte, letter in byte_letters().items()}
    ranks = {bytes(letters.get(c, ord(c) & 255) for c in t): i for t, i in vocab.items() if t not in special}
    return tiktoken.Encoding("ranked", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Encodes whole texts exactly as ``encode(text, add_special_tokens=False)`` of the tokenizers library does.

    Unless ``special``, the strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str, special: bool = True):
        from tokenizers import Tokenizer

        # Spark keeps every core busy with a task; only the parts of a long text are worth threads of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = not special
        #: Ids of pieces that follow a blank, and of those that don't.
        self.held: dict[str, bytes] = {}
        self.bare: dict[str, bytes] = {}
        #: The pieces that were held before the last time there were too many; those still in use come back.
        self.older: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_letters()
        self.ranked = _ranked(definition)
        self.allowed = "all" if special else set()
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")
        #: What stands for the blank before a word, None when words can't be looked up one by one.
        self.blank = {"\u0120a": "\u0120", "a": ""}.get(split[0][0]) if len(split) == 1 else None

    def _tokens(self, text: str, spans: list[tuple[int, int]]) -> list[list[Token]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        found = self.tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return [[(i, s + a, e + a) for i, (s, e) in zip(x.ids, x.offsets)] for x, (a, _) in zip(found, spans)]

    def _join(self, text: str, left: list[Token], right: list[Token], first: int, cut: int, end: int) -> list[Token]:
        """The tokens of text[first:end] from those of its parts before and after ``cut``."""
        width = 64
        while True:
            a, b = max(first, cut - width), min(end, cut + width)
            middle = self._tokens(text, [(a, b)])[0]
            # A token is a witness when no other token shares its characters.
            clear = [i for i, t in enumerate(middle) if t[1] < t[2] and (i == 0 or middle[i - 1][2] <= t[1])
                     and (i + 1 == len(middle) or middle[i + 1][1] >= t[2])]
            place_left = {t: i for i, t in enumerate(left) if t[1] >= a}
            place_right = {t: i for i, t in enumerate(right) if t[2] <= b}
            from_left = next((i for i in reversed(clear) if a < middle[i][1] and middle[i][2] <= cut and middle[i] in place_left), None)
            from_right = next((i for i in clear if middle[i][1] >= cut and middle[i][2] < b and middle[i] in place_right), None)
            if (a == first or from_left is not None) and (b == end or from_right is not None):
                head = [] if a == first else left[: place_left[middle[from_left]]]
                tail = [] if b == end else right[place_right[middle[from_right]] + 1:]
                return head + middle[0 if a == first else from_left: None if b == end else from_right + 1] + tail
            width *= 2

    def concatenated(self, text: str, leaf: int = _LEAF) -> list[int]:
        """Encode one long text by halves: all leaves in one parallel batch, then joins up the tree."""
        edges = [*range(0, len(text), leaf), len(text)]
        parts = [(a, b, t) for (a, b), t in zip(zip(edges, edges[1:]), self._tokens(text, list(zip(edges, edges[1:]))))]
        while len(parts) > 1:
            joined = [(l[0], r[1], self._join(text, l[2], r[2], l[0], l[1], r[1])) for l, r in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2:]
        return [t[0] for t in parts[0][2]] if parts else []

    def _encode_words(self, words: list[str], held: dict[str, bytes], blank: str) -> None:
        """Letters only: such a piece is one word to the split pattern and goes straight to the merges."""
        plain = " ".join(words)
        if self.tokenizer.normalizer:
            plain = self.tokenizer.normalizer.normalize_str(plain)
        merge, letters, odd = self.tokenizer.model.tokenize, self.letters, []
        for piece, word in zip(words, plain.split(" ")):
            if word.isascii():
                held[piece] = array("I", [t.id for t in merge(blank + word)]).tobytes()
            elif word.isalpha():
                held[piece] = array("I", [t.id for t in merge(blank + word.encode().decode("latin-1").translate(letters))]).tobytes()
            else:
                odd.append(piece)
        self._encode_any(odd, held)

    def _encode_any(self, pieces: list[str], held: dict[str, bytes]) -> None:
        before = " " if held is self.held else ""
        for p, e in zip(pieces, self.tokenizer.encode_batch([before + p for p in pieces], add_special_tokens=False)):
            held[p] = array("I", e.ids).tobytes()

    def _encode_missing(self, pieces: set[str], held: dict[str, bytes]) -> None:
        before = " " if held is self.held else ""
        plain, made, rest = [], {}, []
        for p in pieces:
            if len(p) >= _LONG:
                held[p] = array("I", self.concatenated(before + p)).tobytes()
            elif self.blank is None:
                rest.append(p)
            elif p.isalpha():
                plain.append(p)
            elif p[-1] in ",." and p[:-1].isalpha():
                made[p] = (p[:-1], p[-1])
            elif "".join(parts := _PARTS.findall(p)) == p and not any(x in p for x in self.special):
                made[p] = parts
            else:
                rest.append(p)
        self._encode_any(rest, held)
        self._encode_words(plain, held, self.blank if before else "")
        for own, blank, needed in ((held, self.blank if before else "", {x[0] for x in made.values()}),
                                   (self.bare, "", {y for x in made.values() for y in x[1:]})):
            new = needed - own.keys()
            self._encode_words([x for x in new if x.isalpha()], own, blank)
            self._encode_any([x for x in new if not x.isalpha()], own)
        for p, parts in made.items():
            if len(parts) > 1:
                held[p] = held[parts[0]] + b"".join([self.bare[x] for x in parts[1:]])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.ranked:
            return [array("I", self.ranked.encode(text, allowed_special=self.allowed, disallowed_special=())).tobytes() for text in texts]
        if len(self.held) + len(self.bare) > _HELD:
            self.older = self.held, self.bare
            self.held, self.bare = {}, {}
        cut = [_CUT.split(text) for text in texts]
        first = [pieces.pop(0) for pieces in cut]
        for pieces, held, older in ((set(first) - {""}, self.bare, self.older[1]), (set().union(*cut), self.held, self.older[0])):
            missing = pieces - held.keys()
            held.update({p: older[p] for p in missing & older.keys()})
            self._encode_missing(missing - older.keys(), held)
        get = self.held.__getitem__
        return [(self.bare[a] if a else b"") + b"".join(map(get, pieces)) for a, pieces in zip(first, cut)]

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(x, "<u4").tolist() for x in ids], skip_special_tokens=False)


def encode_documents(docs: DataFrame, definition: str, text: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with ``ids`` (little-endian unsigned 32-bit integers), ``n_tokens`` and, if asked for, ``decoded``.

    NULL counts as an empty text, which has no ids.  Columns of these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast([definition])

    @F.pandas_udf("struct<ids: binary, decoded: string>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = made_once(shared, Encoder)
        for batch in batches:
            for s in slices(batch):
                ids = encoder.encode(batch.iloc[s].tolist())
                decoded = encoder.decode(ids) if decode else [None] * len(ids)
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(decoded, dtype=object)})

    out = docs.drop("ids", "n_tokens", "decoded").withColumn("_found", run(F.coalesce(F.col(text), F.lit(""))))
    out = out.withColumn("ids", F.col("_found.ids")).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
    return (out.withColumn("decoded", F.col("_found.decoded")) if decode else out).drop("_found")


def encoding_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of the ids of every document, and of the text that they decode to."""
    docs = read_documents(spark, base).select("doc_id", "text")
    out = encode_documents(docs, tokenizer_json("word_bpe_49k.json"), decode=True)
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
