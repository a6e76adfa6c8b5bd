"""Formatting preference data: one prompt, and a chosen and a rejected completion of it.

The prompt is the longest run of turns with which both conversations begin; it
is rendered once.  What follows in each conversation is a list of segments, of
which only the assistant's words and the end of its turn are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "<|{role}|>\n"
TURN_END = "<|end|>\n"
LEARNED_ROLE = "assistant"


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per conversation, its turns in order; turns without a number come last."""
    turn = F.struct(
        F.col("turn").isNull().alias("late"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = F.sort_array(F.collect_list(turn))
    spoken = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy("conv_id").agg(spoken.alias(name))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, header: str = HEADER, turn_end: str = TURN_END, learned: str = LEARNED_ROLE
) -> DataFrame:
    """``(conv_id, prompt_turns, prompt, chosen, rejected)`` for each conversation that both tables have.

    ``chosen`` and ``rejected`` hold turns ``(conv_id, turn, role, text)``.  A
    completion is an array of ``(text, learn)`` whose texts, one after another,
    continue the prompt.  Null roles and texts count as empty.  If one
    conversation goes on where the other ends, the shorter completion is
    empty; both are if the conversations are equal.  Repeated turns are turns.
    A conversation is one row, as any trainer wants it.
    """
    before, after = header.split("{role}")
    opening = lambda t: F.concat(F.lit(before), t["role"], F.lit(after))
    pairs = _conversations(chosen, "_chosen").join(_conversations(rejected, "_rejected"), "conv_id")
    differs = F.zip_with("_chosen", "_rejected", lambda a, b: ~a.eqNullSafe(b))
    first = F.array_position(differs, True)
    shared = F.when(first == 0, F.size("_chosen")).otherwise(first - 1).cast("int")
    pairs = pairs.withColumn("prompt_turns", shared)
    prompt = F.transform(
        F.slice("_chosen", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(opening(t), t["text"], F.lit(turn_end))
    )

    def completion(turns: str) -> Column:
        own = F.slice(turns, F.col("prompt_turns") + 1, F.size(turns))
        segments = F.transform(
            own,
            lambda t: F.array(
                F.struct(opening(t).alias("text"), F.lit(False).alias("learn")),
                F.struct(F.concat(t["text"], F.lit(turn_end)).alias("text"), (t["role"] == learned).alias("learn")),
            ),
        )
        return F.flatten(segments)

    return pairs.select(
        "conv_id",
        "prompt_turns",
        F.array_join(prompt, "").alias("prompt"),
        completion("_chosen").alias("chosen"),
        completion("_rejected").alias("rejected"),
    )
