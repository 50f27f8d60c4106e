"""Repair of conversations against a plain search over all edits; all messages are made up."""

import random
from functools import lru_cache

from scholarweave.llm import turn_repair

COLUMNS = "conv_id long, turn long, role string, text string, tokens int"


def plain_search(symbols: str) -> tuple[int, str]:
    """Cheapest edits by trying every one at every message, the smallest string first among equals."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @lru_cache(None)
    def best(at: int, state: str, inserts: int) -> tuple[int, str]:
        found = []
        if at == len(symbols) and state in ("", "a"):
            found.append((0, ""))
        if inserts < 4:
            found += [(2 + c, "I" + e) for r, s in after[state].items() if r != "s" for c, e in [best(at, s, inserts + 1)]]
        if at < len(symbols):
            symbol, role = symbols[at], symbols[at].lower()
            found += [(3 + c, "D" + e) for c, e in [best(at + 1, state, 0)]]
            if symbol != "x":
                cut = int(symbol.isupper())
                if role in after[state]:
                    found += [(cut + c, "K" + e) for c, e in [best(at + 1, role, 0)]]
                found += [(2 + cut + c, "R" + e) for r in after[state] if r != "s" for c, e in [best(at + 1, r, 0)]]
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def test_edits_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(3000):
        symbols = "".join(draw.choices(turn_repair.SYMBOLS, k=draw.randint(0, 11)))
        cost, edits = turn_repair.cheapest_edits(symbols)
        audit = edits.translate(str.maketrans("uaUA", "IIRR"))
        assert (cost, audit) == plain_search(symbols), symbols


def test_messages_are_mended(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So"), (1, 2, "assistant", "So"),
            (1, 3, "user", "And?"), (2, 5, "user", " \t"), (3, None, "user", "Hi."), (3, 1, "user", "Hi!"),
            (None, 1, None, None), (None, 2, "assistant", "Yes.")]
    rows = [(*r, 7) for r in rows]
    faults = turn_repair.with_faults(spark.createDataFrame(rows, COLUMNS)).cache()
    assert [r.fault for r in faults.where("conv_id = 1").orderBy("place").collect()] == [None, None, "truncated", "duplicate", None]
    plans = turn_repair.plan_repairs(faults)
    assert {r.conv_id: (r.cost, r.edits) for r in plans.collect()} == {
        1: (6, "KKKDKa"), 2: (3, "D"), 3: (2, "KA"), None: (5, "DuK")}
    mended = turn_repair.repaired_messages(faults, plans).orderBy("conv_id", "place", "step").collect()
    assert [(m.role, m.text) for m in mended if m.conv_id == 1] == [
        ("system", "Be brief."), ("user", "Why?"), ("assistant", "So"), ("user", "And?"), ("assistant", "")]
    assert [(m.role, m.text, m.edit) for m in mended if m.conv_id is None] == [("user", "", "insert"), ("assistant", "Yes.", "keep")]
    assert not [m for m in mended if m.conv_id == 2]


def test_long_and_missing_conversations(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Line {i}.", 0) for i in range(2500)]
    faults = turn_repair.with_faults(spark.createDataFrame(rows, COLUMNS))
    plan = turn_repair.plan_repairs(faults).first()
    assert (plan.cost, plan.edits) == plain_ends(2500)
    assert turn_repair.repaired_messages(faults, turn_repair.plan_repairs(faults)).count() == 2502
    none = turn_repair.with_faults(spark.createDataFrame([], COLUMNS))
    assert turn_repair.repaired_messages(none, turn_repair.plan_repairs(none)).count() == 0


def plain_ends(n: int) -> tuple[int, str]:
    """An assistant first and a user last: one insert at either end."""
    return 4, "u" + "K" * n + "a"
