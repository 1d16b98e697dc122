"""Preference pairs for training: one prompt, and the two completions that differ.

A pair holds a chosen and a rejected conversation. The longest run of turns that both begin
with is rendered once as the prompt. What follows is rendered for each, with the character spans
that training should learn from: the assistant's words and their end mark. All other text (headers
and other speakers) is masked.

Defined results: a NULL role or text is an empty one; turns are ordered by number, then role and text, and a
repeated row counts once; a pair of equal conversations has the whole conversation as prompt and empty
completions; a conversation that lacks its partner forms no pair; empty tables give no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turns(rows: DataFrame, name: str) -> DataFrame:
    """All turns of each conversation in order."""
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return turns.distinct().groupBy("conv_id").agg(listed.alias(name))


def _common_turns(a: Column, b: Column) -> Column:
    """How many turns both conversations begin with; turn numbers don't matter."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce((x.role == y.role) & (x.text == y.text), F.lit(False)))
    first = F.array_position(same, False)
    return F.when(first == 0, F.size(same)).otherwise(first - 1).cast("int")


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn.role, F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t.text, F.lit(f"{TURN_END}\n"))), "")


def _learned_spans(turns: Column) -> Column:
    """Start and end, in characters of the rendered turns, of what the assistant says, end marks included."""
    sizes = F.transform(
        turns,
        lambda t: F.struct(
            F.length(_header(t)).alias("head"), (F.length(t.text) + len(TURN_END)).alias("said"), (t.role == "assistant").alias("learn")
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        begin = state.at + t["head"]
        span = F.struct(begin.alias("start"), (begin + t["said"]).alias("end"))
        spans = F.when(t["learn"], F.concat(state.spans, F.array(span))).otherwise(state.spans)
        return F.struct((begin + t["said"] + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(sizes, start, add, lambda state: state.spans)


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per ``conv_id`` in both tables of ``conv_id``, ``turn``, ``role``, ``text``.

    Returns ``prompt_turns``, ``prompt``, and for each side its completion and the spans to learn from.
    """
    pairs = _turns(chosen, "_chosen").join(_turns(rejected, "_rejected"), "conv_id")
    pairs = pairs.withColumn("prompt_turns", _common_turns(F.col("_chosen"), F.col("_rejected")))
    rest = {k: F.slice(f"_{k}", F.col("prompt_turns") + 1, F.greatest(F.size(f"_{k}") - F.col("prompt_turns"), F.lit(0))) for k in ("chosen", "rejected")}
    return pairs.select(
        "conv_id",
        "prompt_turns",
        _rendered(F.slice("_chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        *[x for k, turns in rest.items() for x in (_rendered(turns).alias(k), _learned_spans(turns).alias(f"{k}_spans"))],
    )
