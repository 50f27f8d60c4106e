"""Cheapest repair of conversations whose turns were lost, emptied, repeated or given a wrong role.

A good conversation is empty, or an optional system message and then user and assistant in turn.
Messages may be kept (free), given another role (2) or deleted (3); an empty message may be
inserted anywhere (2).  Blank and repeated messages must go, and one cut off in mid-sentence
costs 1 unless deleted.

The costs to finish a conversation from each state of that grammar form a short vector.  Less its
smallest entry, only a few different vectors exist, so a table gives the vector before every
block of messages from the one after it.  A conversation is looked up block by block from its
end; then blocks are opened from the front, taking of equally cheap edits the first in the order
delete, insert, keep, rerole.

Null roles and texts count as one space.  Rows of one turn are taken in the order of role and
text, null turns come first, and a null ``conv_id`` names a conversation of its own.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, CUT_OFF = 2, 2, 3, 1
# States: nothing yet, after the system message, after a user, after an assistant.
FOLLOWING = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
MISSING = (2, 2, 3, 2)          # state after adding the message that fits
ADDED_ROLE = "uuau"             # and that message's role
FINISHED = (0, 2 * INSERT, INSERT, 0)
BLOCK = 4
# One letter per message: its role, in capitals if cut off; x must be deleted, o has no known role.
SYMBOLS = "xsuaoSUAO"
SPACE_OR_BREAK = r"[\x20\x09-\x0D]"


def costs_before(symbol: str, after: tuple) -> tuple:
    """Cost to finish from each state before a message, given the costs after it."""
    extra, best = CUT_OFF * symbol.isupper(), []
    for state in range(4):
        choices = [DELETE + after[state]]
        if symbol != "x":
            choices.append(REROLE + extra + after[MISSING[state]])
            if (state, symbol.lower()) in FOLLOWING:
                choices.append(extra + after[FOLLOWING[state, symbol.lower()]])
        best.append(min(choices))
    for _ in best:
        best = [min(cost, INSERT + best[MISSING[state]]) for state, cost in enumerate(best)]
    return tuple(best)


@lru_cache(maxsize=1)
def block_table() -> dict[tuple[tuple, str], tuple[tuple, int]]:
    """(vector after, block) to (vector before, cost taken off it), for blocks of 1 to BLOCK messages."""
    table, vectors = {}, [FINISHED]
    for vector in vectors:
        for symbol in SYMBOLS:
            before = costs_before(symbol, vector)
            low = min(before)
            table[vector, symbol] = tuple(c - low for c in before), low
            if table[vector, symbol][0] not in vectors:
                vectors.append(table[vector, symbol][0])
    for size in range(2, BLOCK + 1):
        for vector, block in product(vectors, map("".join, product(SYMBOLS, repeat=size))):
            inner, cost = table[vector, block[1:]]
            outer, more = table[inner, block[0]]
            table[vector, block] = outer, cost + more
    return table


@lru_cache(maxsize=200_000)
def open_block(block: str, after: tuple, state: int) -> tuple[str, int]:
    """The first of the cheapest edits of a block entered in ``state``, and the state it ends in.

    Edits are D (delete), K (keep), U and A (rerole to user, assistant), and u and a before a
    message for inserted ones.
    """
    costs = [after]
    for symbol in reversed(block):
        costs.append(costs_before(symbol, costs[-1]))
    edits = ""
    for symbol, now, then in zip(block, costs[::-1], costs[-2::-1]):
        extra = CUT_OFF * symbol.isupper()
        while now[state] != DELETE + then[state] and now[state] == INSERT + now[MISSING[state]]:
            edits, state = edits + ADDED_ROLE[state], MISSING[state]
        kept = FOLLOWING.get((state, symbol.lower()))
        if now[state] == DELETE + then[state]:
            edits += "D"
        elif kept is not None and now[state] == extra + then[kept]:
            edits, state = edits + "K", kept
        else:
            edits, state = edits + ADDED_ROLE[state].upper(), MISSING[state]
    return edits, state


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and edits of one conversation given as one symbol per message."""
    table, vector, cost, blocks = block_table(), FINISHED, 0, []
    for end in range(len(symbols), 0, -BLOCK):
        block = symbols[max(0, end - BLOCK):end]
        blocks.append((block, vector))
        vector, more = table[vector, block]
        cost += more
    cost, state, parts = cost + vector[0], 0, []
    for block, after in reversed(blocks):
        edits, state = open_block(block, after, state)
        parts.append(edits)
    while FINISHED[state]:
        parts.append(ADDED_ROLE[state])
        state = MISSING[state]
    return cost, "".join(parts)


def with_faults(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, place, fault)``: each message's place and its first fault, or null."""
    rows = messages.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    ink = F.regexp_replace("text", SPACE_OR_BREAK, "")
    return (rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)) - 1)
            .withColumn("seen", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")))
            .withColumn("fault", F.when(ink == "", "blank").when(F.col("seen") > 1, "duplicate")
                        .when(~F.right(ink, F.lit(1)).isin(".", "!", "?"), "truncated")).drop("seen"))


def symbol() -> Column:
    """The letter of a message from its role and fault."""
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """``(conv_id, cost, edits)`` per conversation, from the rows of ``with_faults``.

    Only one letter per message is gathered, first by thousands, so a conversation may have
    millions of messages.
    """

    @F.pandas_udf("cost long, edits string")
    def plan(symbols: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(s) for s in symbols], columns=["cost", "edits"])

    def gathered(rows: DataFrame, place: str, *keys: str) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct(place, "letters")))
        return rows.groupBy("conv_id", *keys).agg(F.array_join(ordered["letters"], "").alias("letters"))

    letters = faults.select("conv_id", "place", F.floor(F.col("place") / 1000).alias("part"), symbol().alias("letters"))
    whole = gathered(gathered(letters, "place", "part"), "part")
    return whole.select("conv_id", plan("letters").alias("plan")).select("conv_id", "plan.*")


def repaired_messages(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, place, step, turn, role, text, edit)``: the messages of the mended conversations in order.

    Inserted messages have an empty text and no turn; ``place`` and ``step`` give the order.
    """
    # The edits of one message: those inserted before it, then its own; the last may only insert.
    groups = F.regexp_extract_all("edits", F.lit("[ua]*[DKUA]|[ua]+$"), F.lit(0))
    edits = plans.select(F.col("conv_id").alias("conv"), F.posexplode(groups).alias("at", "group"))
    same = F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place"))
    each = edits.join(faults, same, "left").select(
        F.col("conv").alias("conv_id"), F.col("at").alias("place"), "turn", "role", "text",
        F.posexplode(F.split("group", "")).alias("step", "edit"))
    inserted = F.col("edit").isin("u", "a")
    return each.where("edit not in ('D', '')").select(
        "conv_id", "place", "step", F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        F.when(F.col("edit") == "K", "keep").when(inserted, "insert").otherwise("rerole").alias("edit"))
