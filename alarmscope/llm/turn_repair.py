"""Repair of conversations whose turns are missing, repeated, cut off or out of role.

A repaired conversation is empty, or begins with at most one system turn and goes on in
pairs of a user's and an assistant's turn. The cheapest edits that lead there are
found on a graph: a node is a place between turns with the roles seen so far, an edge is one
edit. An edge's weight is one integer. Its high digits are the edit's cost; below them
lies a fixed number of digits for the letters of the audit trail, first letter highest, with
zeros after the last. Comparing two integers so compares costs first and then audit
trails as text, and the smallest sum from the end back to the start is the answer.

Each conversation streams through one task, a row at a time: first a code of one
byte for each turn, then the turns themselves. Memory holds the codes and the trail, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Characters that count as space between words, and those that end a sentence.
SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
# Letters of the audit trail and what each edit costs.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
# What any edit but a deletion adds for a turn that breaks off.
TRUNCATED_COST = 3
LETTER_BITS = 3
LETTERS = {DELETE: 1, INSERT: 2, KEEP: 3, REROLE: 4}
# Roles seen so far, and where the initial of the next role leads. A conversation may end at the start and after an answer.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ENDS = (START, ASSISTANT)
FOLLOWS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
GOES, OTHER = "-", "x"
# Conversations up to this many turns are remembered with their answer, since short ones are often alike.
REMEMBERED_TURNS = 24

# Rows and characters after which a task passes its output on.
OUTPUT_ROWS = 5000
OUTPUT_CHARS = 4 << 20
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The cost and audit trail of the cheapest repair.

    ``turns`` has a byte for each turn: the initial of its role, or ``x`` for a role unlike the three known ones, in upper
    case if the turn breaks off; ``-`` if it must go. Of equally cheap trails the first in alphabetical order is taken.
    """
    return _remembered(turns) if len(turns) <= REMEMBERED_TURNS else _cheapest(turns)


def _cheapest(turns: bytes) -> tuple[int, str]:
    # Between two turns, three insertions lead where one does, so two are enough.
    width = LETTER_BITS * (len(turns) + 2 * (len(turns) + 1))
    letters = (1 << width) - 1
    no_way = 1 << (width + 64)

    def before(letter: str, extra: int, rest: int) -> int:
        """The weight from an edit on: its cost added, its letter put before the letters of the rest."""
        cost = (rest >> width) + COSTS[letter] + extra
        return cost << width | LETTERS[letter] << (width - LETTER_BITS) | (rest & letters) >> LETTER_BITS

    def with_insertions(weights: list[int]) -> list[int]:
        for _ in range(2):
            weights = [min(weights[at], *[before(INSERT, 0, weights[to]) for new, to in steps.items() if new in ROLES])
                       for at, steps in enumerate(STEPS)]
        return weights

    weights = with_insertions([0 if at in ENDS else no_way for at in range(len(STEPS))])
    for code in reversed(turns.decode()):
        role, extra = code.lower(), TRUNCATED_COST if code.isupper() else 0
        ways = [[before(DELETE, 0, rest)] for rest in weights]
        if code != GOES:
            for at, steps in enumerate(STEPS):
                ways[at] += [before(REROLE, extra, weights[to]) for new, to in steps.items() if new in ROLES]
                ways[at] += [before(KEEP, extra, weights[steps[role]])] if role in steps else []
        weights = with_insertions([min(found) for found in ways])
    best = weights[START]
    trail = oct(1 << width | best & letters)[3:].rstrip("0")
    return best >> width, trail.translate(str.maketrans({str(number): letter for letter, number in LETTERS.items()}))


_remembered = lru_cache(1 << 16)(_cheapest)


def _turn_code(role: str, fault: str | None) -> str:
    """The letter of a turn for ``cheapest_edits``."""
    if fault in ("blank", "duplicate"):
        return GOES
    code = role[:1] if role[:1] in ("s", "u", "a") else OTHER
    return code.upper() if fault else code


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task body over (conversation, outline, position, turn, role, fault, text): the outline of each conversation, then its turns."""
    schema = None
    rows: list[tuple] = []
    chars = 0
    codes, counts, seen = bytearray(), dict.fromkeys(COUNTS, 0), []
    conversation = trail = None
    place = at = number = 0

    def emit(edit: str, role: str, text: str) -> None:
        nonlocal at, number, chars
        if edit != KEEP:
            role = ROLES[next(new for new in STEPS[at] if new in ROLES)]
        at = STEPS[at][role[0]]
        number += 1
        chars += len(text)
        rows.append((conversation, number, edit, role, text, None))

    def insert() -> None:
        nonlocal place
        while place < len(trail) and trail[place] == INSERT:
            emit(INSERT, "", "")
            place += 1

    def output() -> pa.RecordBatch:
        nonlocal chars
        chars = 0
        columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)]
        rows.clear()
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for batch in batches:
        if schema is None:
            report = pa.struct([(name, pa.int64()) for name in COUNTS] + [("audit", pa.string())])
            schema = pa.schema([("conversation", batch.schema.field(0).type), ("position", pa.int32()), ("edit", pa.string()),
                                ("role", pa.string()), ("text", pa.string()), ("faults", report)])
        for name, outline, turn, role, fault, text in zip(*(column.to_pylist() for column in batch.columns)):
            if outline:
                if trail is not None:
                    insert()
                    trail, codes, counts, seen = None, bytearray(), dict.fromkeys(COUNTS, 0), []
                codes += _turn_code(role, fault).encode()
                if fault:
                    counts[fault] += 1
                if seen and seen[-1][:1] + role[:1] not in FOLLOWS:
                    counts["illegal"] += 1
                # The first and last turn number, how many there are, and the last role.
                first, last, numbers = seen[:3] if seen else (turn, None, 0)
                seen = [turn if first is None else first, last if turn is None else turn, numbers + (turn is not None and turn != last), role]
                continue
            if trail is None:
                first, last, numbers = seen[:3]
                counts["gaps"] = last - first + 1 - numbers if numbers else 0
                counts["cost"], trail = cheapest_edits(bytes(codes))
                conversation, place, at, number = name, 0, START, 0
                rows.append((conversation, 0, None, None, None, counts | {"audit": trail}))
            insert()
            if trail[place] != DELETE:
                emit(trail[place], role, text)
            place += 1
            if len(rows) >= OUTPUT_ROWS or chars >= OUTPUT_CHARS:
                yield output()
    if trail is not None:
        insert()
    if rows:
        yield output()


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The repaired turns of each conversation, after a row that says what was wrong with it.

    Returns (conversation, position, edit, role, text, faults). Rows with position 0 hold ``faults``: gaps in the turn
    numbers, turns that are blank, repeat an earlier one or break off (each turn counts for the first of these), illegal
    neighbours of roles, the cost of the repair and its audit trail. Rows from position 1 on hold the turns that
    stay, in order; inserted ones have an empty text.

    A null role or text counts as one space, and a null turn comes first. Turns of one number are taken by role and
    text. Rows without a conversation are one conversation. Other columns are ignored. An empty table gives an empty
    result. The rows of a conversation stay together and in order for operators that follow without a shuffle. Time grows with
    the square of a conversation's turns, to about 7 seconds for 20,000.
    """
    held = turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    # All windows below keep to the conversation, so this is the only shuffle.
    held = held.repartition("conversation")
    words = F.rtrim("text", F.lit(SPACE))
    again = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn")) > 1
    fault = (F.when(words == "", "blank").when(again, "duplicate")
             .when(~F.right(words, F.lit(1)).isin(*SENTENCE_ENDS), "truncated"))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    judged = held.withColumn("fault", fault).withColumn("position", F.row_number().over(order))
    twice = judged.withColumn("outline", F.explode(F.array(F.lit(True), F.lit(False))))
    streamed = twice.sortWithinPartitions("conversation", F.desc("outline"), "position").select(
        "conversation", "outline", "turn", "role", "fault", F.when(~F.col("outline"), F.col("text")).alias("text"))
    kind = turns.schema[conversation].dataType.simpleString()
    report = ", ".join([f"{name}: long" for name in COUNTS])
    return streamed.mapInArrow(
        _repair, f"conversation {kind}, position int, edit string, role string, text string, faults struct<{report}, audit: string>")
