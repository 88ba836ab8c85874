"""Finds and repairs broken conversations with the fewest changes.

A sound conversation has an optional system turn and then turns of user and
assistant in pairs.  Each row can be kept, given to the other role, or deleted,
and turns without text can be inserted.  The cheapest way is found row by row: for
each role that the repaired conversation may have reached, its cost so far is all
that later rows need to know.

Conversations are dealt over the tasks and read in order of their turns, so a
task holds one conversation's state, however long it is.  What it keeps for each
row is four bytes that lead back to the row before; a long conversation's are put
aside in a temporary file of the task.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"

# Costs of edits.  A row that breaks off costs more if it stays.
DELETE, REROLE, INSERT, BROKEN_OFF = 4, 3, 3, 3

# What the repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
FOLLOWING = (USER, USER, ASSISTANT, USER)
NAMES = ("", "system", "user", "assistant")
SOUND_PAIRS = ("su", "ua", "au")

# Faults of a row; a blank or duplicate one must go.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# More bytes of a conversation's way back than this are put in a file.
KEPT_BYTES = 4 << 20

AUDIT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)

# Every way to treat a row: the state before it, turns inserted first, the edit.
WAYS = [(state, inserted, edit) for state in range(4) for inserted in range(3) for edit in "DKR"]
NO_WAY = len(WAYS)


def after_inserts(state: int, inserted: int) -> int:
    for _ in range(inserted):
        state = FOLLOWING[state]
    return state


@functools.cache
def next_states(states: tuple, initial: str, fault: int) -> tuple[int, tuple, bytes]:
    """What a row makes of the states before it: added cost, new states, the way to each.

    A state is ``(cost, rank)`` or None; costs count from the lowest, and ranks
    put the edits that led there in alphabetical order.  All of them end with
    a row's edit, so none is the start of another and ranks settle every tie.
    """
    best: list = [None] * 4
    for number, (before, inserted, edit) in enumerate(WAYS):
        if states[before] is None:
            continue
        cost, rank = states[before]
        cost, state = cost + INSERT * inserted, after_inserts(before, inserted)
        if edit == "D":
            cost += DELETE
        elif fault in (BLANK, DUPLICATE):
            continue
        else:
            if edit == "R":
                cost, state = cost + REROLE, FOLLOWING[state]
            elif initial == "s" and state == NOTHING:
                state = SYSTEM
            elif initial == NAMES[FOLLOWING[state]][0]:
                state = FOLLOWING[state]
            else:
                continue
            cost += BROKEN_OFF * (fault == TRUNCATED)
        way = (cost, rank, "I" * inserted + edit, number)
        if best[state] is None or way < best[state]:
            best[state] = way
    least = min(way[0] for way in best if way)
    order = sorted(way[1:3] for way in best if way)
    states = tuple(way and (way[0] - least, order.index(way[1:3])) for way in best)
    return least, states, bytes(way[3] if way else NO_WAY for way in best)


class Conversation:
    """The state of one conversation while its rows go by in order."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.faults, self.illegal, self.cost = [0, 0, 0, 0], 0, 0
        self.first_turn = self.last_turn = None
        self.turns, self.role = 0, None
        self.states: tuple = ((0, 0), None, None, None)
        # Hash of the repaired conversation that leads to each state.
        self.hashes = [hashlib.sha256(), None, None, None]
        self.ways = tempfile.SpooledTemporaryFile(max_size=KEPT_BYTES)

    def add(self, turn: int | None, role: str, text: str, fault: int) -> None:
        self.faults[fault] += 1
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        initial = role[:1]
        self.illegal += self.role is not None and self.role + initial not in SOUND_PAIRS
        self.role = initial
        cost, self.states, ways = next_states(self.states, initial, fault)
        self.cost += cost
        self.ways.write(ways)
        hashes, line = self.hashes, None
        self.hashes = [None] * 4
        for state, number in enumerate(ways):
            if number == NO_WAY:
                continue
            before, inserted, edit = WAYS[number]
            repaired = self._with_inserts(hashes[before], before, inserted)
            if edit != "D":
                line = text.encode() if line is None else line
                name = role if edit == "K" else NAMES[state]
                repaired.update(f"{chr(10) if before or inserted else ''}{name}:".encode())
                repaired.update(line)
            self.hashes[state] = repaired

    @staticmethod
    def _with_inserts(repaired, state: int, inserted: int):
        repaired = repaired.copy()
        for _ in range(inserted):
            repaired.update(f"{chr(10) if state else ''}{NAMES[FOLLOWING[state]]}:".encode())
            state = FOLLOWING[state]
        return repaired

    def result(self) -> tuple:
        ends = [
            (cost + INSERT * inserted, rank, "I" * inserted, state)
            for state, (cost, rank) in ((s, known) for s, known in enumerate(self.states) if known)
            for inserted in range(3)
            if after_inserts(state, inserted) in COMPLETE
        ]
        cost, _, last, state = min(ends)
        repaired = self._with_inserts(self.hashes[state], state, len(last))
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost + cost, self._audit(state) + last, repaired.hexdigest())

    def _audit(self, state: int) -> str:
        """Follow the ways back from the last row, a piece of them at a time."""
        edits, end = [], self.ways.seek(0, 2)
        while end:
            start = max(0, end - KEPT_BYTES)
            self.ways.seek(start)
            ways = self.ways.read(end - start)
            for at in range(len(ways) - 4, -1, -4):
                state, inserted, edit = WAYS[ways[at + state]]
                edits.append(edit + "I" * inserted)
            end = start
        self.ways.close()
        return "".join(edits)[::-1]


def in_turn_order(turns: DataFrame) -> DataFrame:
    """Rows dealt by conversation and sorted by turn, with their ``fault``.

    Rows with the same turn follow each other by role and text.  A NULL role or
    text counts as one blank.  ``fault`` is NULL for a row without both, which
    only says that its conversation exists.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
        (F.col("role").isNotNull() | F.col("text").isNotNull()).alias("stands"),
    ).repartition("conv_id")
    # Rows of a conversation are already together, so this only sorts them.
    same = Window.partitionBy("conv_id", "stands", "role", "text").orderBy("turn")
    said = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (
        F.when(~F.col("stands"), F.lit(None))
        .when(said == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), TRUNCATED)
        .otherwise(SOUND)
    )
    rows = rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text", "copy")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair, one row each.

    Takes ``conv_id, turn, role, text``; other columns are ignored.  Rows without a
    turn come first.  A row is *blank*, a *duplicate* of an earlier row of its
    conversation, or *truncated* if its text does not end like a sentence; the
    first that applies counts.  ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles cannot follow each other.  ``audit`` has a
    letter for each edit in order: Keep, Rerole, Delete or Insert; of equally
    cheap repairs it is the first in alphabetical order.  ``repaired_sha256`` is
    taken over the ``role:text`` lines of the repaired conversation.

    A row with neither role nor text adds no turn: a conversation of such rows is
    empty.  No rows give no rows.
    """
    rows = in_turn_order(turns).select(
        "conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("placed"), "role", "text",
        F.coalesce("fault", F.lit(-1)).alias("fault"),
    )
    return rows.mapInPandas(_audits, AUDIT_SCHEMA)


def _audits(frames):
    current, found = None, []
    columns = [c.split()[0] for c in AUDIT_SCHEMA.split(", ")]
    for frame in frames:
        for conv_id, turn, placed, role, text, fault in zip(*(frame[c].tolist() for c in frame.columns)):
            if current is None or current.conv_id != conv_id:
                if current:
                    found.append(current.result())
                current = Conversation(conv_id)
            if fault >= 0:
                current.add(turn if placed else None, role, text, fault)
        if found:
            yield pd.DataFrame(found, columns=columns)
            found = []
    if current:
        yield pd.DataFrame([current.result()], columns=columns)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the repaired conversations, in places from 0.

    ``audits`` holds the result of ``audit_conversations`` for the same rows.
    """
    rows = in_turn_order(turns).where("fault is not null").select("conv_id", F.lit(1).alias("part"), "turn", "role", "text", "copy")
    plans = audits.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("copy"))
    rows = plans.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "text", "copy")
    return rows.select("conv_id", "part", "role", "text").mapInPandas(_repaired, "conv_id long, place long, role string, text string")


def _repaired(frames):
    columns, audit, at, place, state = ["conv_id", "place", "role", "text"], "", 0, 0, NOTHING
    for frame in frames:
        found = []
        for conv_id, part, role, text in zip(*(frame[c].tolist() for c in frame.columns)):
            if part == 0:
                audit, at, place, state = text, 0, 0, NOTHING
            else:
                edit = audit[at]
                at += 1
                if edit != "D":
                    state = SYSTEM if edit == "K" and role[:1] == "s" else FOLLOWING[state]
                    found.append((conv_id, place, role if edit == "K" else NAMES[state], text))
                    place += 1
            while at < len(audit) and audit[at] == "I":
                state = FOLLOWING[state]
                found.append((conv_id, place, NAMES[state], ""))
                at, place = at + 1, place + 1
        yield pd.DataFrame(found, columns=columns)
