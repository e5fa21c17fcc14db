"""The cheapest repair against all possible ones, and repaired turns of made-up conversations."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import functions as F

from alarmscope.llm.turn_repair import cheapest_edits, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"


def all_repairs(turns: str):
    """(cost, trail) of every repair with at most two insertions in a row."""
    def go(i, roles, trail, cost, inserted):
        if not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, trail
        else:
            code, extra = turns[i].lower(), 3 if turns[i].isupper() else 0
            yield from go(i + 1, roles, trail + "D", cost + 4, 0)
            if code != "-":
                yield from go(i + 1, roles + code, trail + "K", cost + extra, 0)
                for new in "ua":
                    yield from go(i + 1, roles + new, trail + "R", cost + extra + 3, 0)
        if inserted < 2:
            for new in "ua":
                yield from go(i, roles + new, trail + "I", cost + 3, inserted + 1)

    return go(0, "", "", 0, 0)


def test_cheapest_edits_equal_the_best_of_all_repairs():
    for size in range(4):
        for codes in itertools.product("suaSUAx-", repeat=size):
            assert cheapest_edits("".join(codes).encode()) == min(all_repairs("".join(codes)))
    for codes in ("aaSuu", "suuss", "-xxUA"):
        assert cheapest_edits(codes.encode()) == min(all_repairs(codes))


def test_a_long_conversation_is_repaired_whole():
    cost, trail = cheapest_edits(b"s" + b"uau" * 1000)
    assert (len(trail), cost) == (3001 + trail.count("I"), 3 * trail.count("I") + 3 * trail.count("R") + 4 * trail.count("D"))


def test_repaired_turns_keep_their_texts_and_report_the_faults(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "user", "Hello there."), (1, 2, "assistant", "Good day!"), (1, 3, "assistant", "Good day!"), (1, 4, "user", "It broke of"),
        (2, None, None, None), (2, 1, "system", "Be kind."), (2, 2, "user", "Why?\n"), (3, 5, "tool", "ok."), (None, 1, "assistant", "Yes."),
    ]
    # A column "position" of the input stands for one that clashes with the result's.
    found = repair_conversations(spark.createDataFrame(rows, TURNS).withColumn("position", F.lit("x"))).collect()
    turns = {c: [(r.edit, r.role, r.text) for r in found if r.conversation == c and r.position] for c in (1, 2, 3, None)}
    assert turns[1] == [("K", "user", "Hello there."), ("K", "assistant", "Good day!")]
    assert turns[2] == [("K", "system", "Be kind."), ("K", "user", "Why?\n"), ("I", "assistant", "")]
    assert turns[3] == []
    assert turns[None] == [("I", "user", ""), ("K", "assistant", "Yes.")]
    faults = {r.conversation: tuple(r.faults) for r in found if not r.position}
    assert faults[1] == (1, 0, 1, 1, 1, 8, "KKDD")
    assert faults[2] == (0, 1, 0, 0, 1, 7, "DKKI")
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_long_conversations_and_texts_come_out_in_order(spark):
    texts = [f"{'word ' * 2000}{i}." for i in range(3000)]
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", text) for i, text in enumerate(texts)]
    found = repair_conversations(spark.createDataFrame(rows, TURNS)).where("position > 0").select("position", "text").collect()
    assert [r.position for r in found] == [*range(1, 3001)] and [r.text for r in found] == texts
