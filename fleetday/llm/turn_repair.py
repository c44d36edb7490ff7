"""Repair the order of turns in conversations by the cheapest edits.

A sound conversation is empty, or has users and assistants in turn, perhaps after
one system turn.  Turns can be kept, given another role, deleted or inserted.  The
edits are found by iterative deepening: a depth-first search tries them in
alphabetic order under a cost bound that grows by one, so the first path to a sound
end is the cheapest, and of those the first in the alphabet.  What could not be
finished from a place with some cost left is remembered and not tried again.

A long conversation streams past in stretches.  From each role that the turns so
far can end with, the search finds the cheapest way to each role that the stretch
can end with; only the best way to each is carried on, with a running digest of the
repaired text.  So memory does not grow with the texts, nor time with their square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What the repaired turns so far end with.
BEGINNING, SYSTEM, USER, ASSISTANT = range(4)
#: Where a kept turn leads, by the first letter of its role.
KEPT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: Where an inserted turn or one with a new role leads, and the names of those roles.
NEXT = [USER, USER, ASSISTANT, USER]
NAMES = {USER: "user", ASSISTANT: "assistant"}
SOUND_END = (BEGINNING, ASSISTANT)
RIGHT_PAIRS = {"su", "ua", "au"}
DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1
#: Turns that are searched at once.
STRETCH = 32
WHITE_SPACE = " \t\n\v\f\r"


class Turn(NamedTuple):
    """A turn as the search sees it."""

    initial: str
    must_go: bool
    truncated: bool


def cheapest_edits(turns: list[Turn], start: int = BEGINNING, goal: int | None = None) -> tuple[int, str] | None:
    """Cost and initials of the edits (Delete, Insert, Keep, Rerole) that lead from ``start`` to ``goal``.

    Without a goal they lead to a sound end.  With one, nothing is inserted
    after the last turn, and there may be no way.
    """
    least = [0]
    for turn in reversed(turns):
        kept = TRUNCATED * turn.truncated + RENAME * (turn.initial not in ("s", "u", "a"))
        least.append(least[-1] + (DELETE if turn.must_go else min(DELETE, kept)))
    least.reverse()
    hopeless: dict[tuple[int, int], int] = {}

    def path(i: int, state: int, left: int) -> str | None:
        if left < least[i] or left <= hopeless.get((i, state), -1):
            return None
        more = i < len(turns)
        if not more and (state in SOUND_END if goal is None else state == goal):
            return ""
        if more and (rest := path(i + 1, state, left - DELETE)) is not None:
            return "D" + rest
        if (more or goal is None) and (rest := path(i, NEXT[state], left - INSERT)) is not None:
            return "I" + rest
        if more and not turns[i].must_go:
            left_then = left - TRUNCATED * turns[i].truncated
            if (then := KEPT[state].get(turns[i].initial)) and (rest := path(i + 1, then, left_then)) is not None:
                return "K" + rest
            if (rest := path(i + 1, NEXT[state], left_then - RENAME)) is not None:
                return "R" + rest
        hopeless[i, state] = left
        return None

    # Deleting all turns after up to two inserted ones leads wherever turns can lead.
    for bound in range(least[0], DELETE * len(turns) + 2 * INSERT + 1):
        if (found := path(0, start, bound)) is not None:
            return bound, found
    return None


class _Conversation:
    """The repair of one conversation, whose turns come in order."""

    def __init__(self, conv_id):
        self.conv_id, self.waiting = conv_id, []
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        self.first_turn = self.last_turn = self.last_initial = None
        self.distinct_turns = 0
        # The best way to each state so far: cost, edits and digest of the repaired turns.
        self.ways = {BEGINNING: (0, "", hashlib.sha256())}

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if len(self.waiting) == STRETCH:
            self.ways = self._onward([g for g in range(4)])
            self.waiting = []
        said = text.rstrip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if repeated else "truncated" if said[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.last_initial is not None and self.last_initial + initial not in RIGHT_PAIRS:
            self.counts["illegal"] += 1
        self.last_initial = initial
        if turn is not None:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.distinct_turns += turn != self.last_turn
            self.last_turn = turn
        self.waiting.append((Turn(initial, fault in ("blank", "duplicate"), fault == "truncated"), role, text))

    def _onward(self, goals: list[int | None]) -> dict:
        """The best way through the waiting turns to each goal."""
        best = {}
        for state, (cost, edits, digest) in self.ways.items():
            # The beginning and a system turn are not come back to.
            for goal in (g for g in goals if g is None or g >= min(state, USER)):
                if found := cheapest_edits([t for t, *_ in self.waiting], state, goal):
                    way = (cost + found[0], edits + found[1], state, found[1], digest)
                    best[goal] = min(best.get(goal, way), way, key=lambda w: w[:2])
        return {goal: (cost, edits, self._digest(*way)) for goal, (cost, edits, *way) in best.items()}

    def _digest(self, state: int, edits: str, digest):
        digest, turns = digest.copy(), iter(self.waiting)
        for edit in edits:
            turn, role, text = (None, "", "") if edit == "I" else next(turns)
            if edit == "D":
                continue
            before, state = state, KEPT[state][turn.initial] if edit == "K" else NEXT[state]
            line = f"{role if edit == 'K' else NAMES[state]}:{text}"
            digest.update(("\n" * (before != BEGINNING) + line).encode())
        return digest

    def row(self) -> tuple:
        if self.last_turn is not None:
            self.counts["gaps"] = self.last_turn - self.first_turn + 1 - self.distinct_turns
        cost, edits, digest = self._onward([None])[None]
        return self.conv_id, *self.counts.values(), cost, edits, digest.hexdigest()


def repair_conversations(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns go by number, those without one first, and by role, then text
    where numbers are equal.  Null roles and texts count as empty.  ``listed`` may
    name further ``conv_id``, which are reported as empty conversations if no turn is left.

    Returns one row per ``conv_id``: ``gaps`` (turn numbers missing between the
    first and the last), ``blank``, ``duplicate`` (role and text seen before) and
    ``truncated`` turns, each counted by its first fault, ``illegal`` (neighbours
    whose roles may not follow each other), ``cost``, ``audit`` (initials of the edits)
    and ``repaired_sha256`` of the repaired ``role:text`` lines.  Blank and repeated
    turns are always deleted, and a truncated one that stays costs one more.
    """
    types = {"gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
             "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, id_type = None, None
        for batch in batches:
            done, id_type = [], batch.schema.field("conv_id").type
            for conv_id, turn, role, text, repeated in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Conversation(conv_id)
                if text is not None:
                    current.add(turn, role, text, repeated)
            yield table(done, id_type)
        if current:
            yield table([current.row()], id_type)

    def table(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * (len(types) + 1)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_type, *types.values()])], ["conv_id", *types])

    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    if listed is not None:  # rows without a text only name their conversation
        nothing = [F.lit(None).cast(t).alias(c) for c, t in rows.dtypes[1:]]
        rows = rows.unionByName(listed.select("conv_id").distinct().select("conv_id", *nothing))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = (rows.repartition("conv_id").withColumn("repeated", F.row_number().over(seen) > 1)
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(repaired, f"conv_id {dict(rows.dtypes)['conv_id']}, gaps long, blank long, duplicate long, "
                                        "truncated long, illegal long, cost long, audit string, repaired_sha256 string")
