"""Format preference pairs for training: one prompt, a chosen and a rejected completion.

The prompt is the longest run of turns that both conversations begin with, rendered once.
What follows in either is its completion, rendered in segments with a mask that is 1 where a
model should learn (what the assistant says) and 0 elsewhere (headers, other roles).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit("\n"))), "")


def _segments(turns: Column) -> Column:
    """(text, mask) of each header and each text; the line end after a text belongs to it."""
    said = lambda t: F.struct(F.concat(t["text"], F.lit("\n")).alias("text"), (t["role"] == "assistant").cast("int").alias("mask"))
    return F.flatten(F.transform(turns, lambda t: F.array(F.struct(_header(t).alias("text"), F.lit(0).alias("mask")), said(t))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """(pair_id, prompt_turns, prompt, chosen, rejected, chosen_segments, rejected_segments) for each pair.

    ``turns`` has (pair_id, chosen, turn, role, text), ``chosen`` telling the conversation a turn
    belongs to. Turns are equal if role and text are. A null role reads as ``user``, a null text
    as empty; rows without a pair, a side or a turn number are left out. Equal turns of one number
    count once; others that share a number are turns of their own, in order of role and text. A
    pair with one side has an empty prompt and an empty completion for the other. Equal conversations are all prompt. A prompt never ends the
    conversation it was cut from in the middle of a turn, so prompt and completion join without
    a gap to the whole conversation.
    """
    said = F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    single = turns.where("pair_id IS NOT NULL AND chosen IS NOT NULL AND turn IS NOT NULL").select("pair_id", "chosen", "turn", *said).distinct()
    item = F.struct("turn", "role", "text")
    in_order = lambda side: F.transform(
        F.array_sort(F.collect_list(F.when(side, item))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))
    )
    pairs = single.groupBy("pair_id").agg(in_order(F.col("chosen")).alias("good"), in_order(~F.col("chosen")).alias("bad"))
    same = F.transform(F.arrays_zip("good", "bad"), lambda z: F.coalesce(z["good"] == z["bad"], F.lit(False)))
    first = F.array_position(same, False)
    cut = pairs.withColumn("n", F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int"))
    rest = lambda side: F.slice(side, F.col("n") + 1, F.greatest(F.size(side) - F.col("n"), F.lit(0)))
    return cut.select(
        "pair_id",
        F.col("n").alias("prompt_turns"),
        _render(F.slice("good", F.lit(1), F.col("n"))).alias("prompt"),
        _render(rest("good")).alias("chosen"),
        _render(rest("bad")).alias("rejected"),
        _segments(rest("good")).alias("chosen_segments"),
        _segments(rest("bad")).alias("rejected_segments"),
    )
