"""Preference formatting: pairs of conversations become a shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _turns(rows: DataFrame, key: str, name: str) -> DataFrame:
    """One row per conversation with its turns in order; a turn that is repeated exactly counts once."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.array_sort(F.collect_set(turn)).alias(name))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(CLOSE))), "")


def _trained(turns: Column) -> Column:
    """Character spans [first, end) of what the assistant says, its closing mark included, in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,end:int>>").alias("spans"))

    def add(seen: Column, t: Column) -> Column:
        first = seen["at"] + F.char_length(_head(t))
        end = first + F.char_length(t["text"]) + len(CLOSE)
        span = F.array(F.struct(first.alias("first"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["role"] == "assistant", F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda seen: seen["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame, key: str = "pair_id") -> DataFrame:
    """One training example for each pair of conversations that differ.

    Both tables hold a row per turn: ``key``, ``turn``, ``role``, ``text``.  The turns that both
    conversations start with are rendered once, as ``prompt``; what follows is ``chosen`` and ``rejected``,
    each with the spans that a loss should cover (``chosen_mask``, ``rejected_mask``): the assistant's words
    and the mark that closes them.  ``prompt_turns`` counts the shared turns.

    A NULL role counts as the user's, a NULL text as empty.  If one conversation continues the other, the
    shorter one has an empty completion.  Equal conversations, keys on one side only and rows without a
    key give nothing.  A conversation is one example and therefore one row.
    """
    both = _turns(chosen, key, "_c").join(_turns(rejected, key, "_r"), "_key")
    shorter = F.least(F.size("_c"), F.size("_r"))
    same = F.zip_with(F.slice("_c", 1, shorter), F.slice("_r", 1, shorter),
                      lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]))
    differs = F.array_position(same, False).cast("int")
    both = both.withColumn("prompt_turns", F.when(differs == 0, shorter).otherwise(differs - 1)) \
        .where((F.col("prompt_turns") < F.size("_c")) | (F.col("prompt_turns") < F.size("_r")))
    rest = {c: F.slice(c, F.col("prompt_turns") + 1, F.size(c)) for c in ("_c", "_r")}
    return both.select(
        F.col("_key").alias(key), "prompt_turns", _render(F.slice("_c", 1, F.col("prompt_turns"))).alias("prompt"),
        _render(rest["_c"]).alias("chosen"), _trained(rest["_c"]).alias("chosen_mask"),
        _render(rest["_r"]).alias("rejected"), _trained(rest["_r"]).alias("rejected_mask"))
