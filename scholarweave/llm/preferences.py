"""Preference formatting: a shared prompt and two masked completions per pair of conversations.

The chosen and the rejected conversation are compared turn by turn.  Turns before the first
difference are the prompt and are rendered once; from there on each side is a completion.  The
result has one row per rendered turn, so a conversation of any length is spread over tasks;
reading ``text`` in order of ``turn`` and ``place`` gives the prompt or completion.  ``learn`` marks what a
training loss counts: assistant turns of the completions.

Exact repeats of a message are taken once.  Different messages of one turn number, or without a
number (turn -1), follow each other by role and text and ``place`` counts them; null roles and
texts read as empty.  A pair that never differs is all prompt; a side that is missing has no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def placed_messages(turns: DataFrame, side: str) -> DataFrame:
    """Every different message of a turn once, with its place in the turn."""
    empty = F.lit("")
    said = F.struct(F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    different = (turns.where("conv_id is not null")
                 .select("conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"), said.alias(side)).distinct())
    place = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy(side)) - 1
    return different.withColumn("place", place)


def render(said: Column) -> Column:
    """One turn as training text."""
    return F.concat(F.lit("<|"), said["role"], F.lit("|>\n"), said["text"], F.lit("\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``(conv_id, part, turn, place, text, learn)`` from two tables ``(conv_id, turn, role, text)``."""
    both = placed_messages(chosen, "chosen").join(placed_messages(rejected, "rejected"),
                                                  ["conv_id", "turn", "place"], "full")
    at = F.struct("turn", "place")
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    forks = both.groupBy("conv_id").agg(F.min(F.when(differs, at)).alias("fork"))
    shared = F.col("fork").isNull() | (at < F.col("fork"))

    def piece(part: str, said: str, learn: Column) -> Column:
        return F.struct(F.lit(part).alias("part"), render(F.col(said)).alias("text"), learn.alias("learn"))

    pieces = F.when(shared, F.array(piece("prompt", "chosen", F.lit(False)))).otherwise(F.array(
        piece("chosen", "chosen", F.col("chosen.role") == "assistant"),
        piece("rejected", "rejected", F.col("rejected.role") == "assistant")))
    return (both.join(forks, "conv_id").select("conv_id", "turn", "place", F.explode(pieces).alias("piece"))
            .where("piece.text is not null").select("conv_id", "piece.part", "turn", "place", "piece.text", "piece.learn"))
