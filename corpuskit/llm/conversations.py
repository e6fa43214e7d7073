"""Repair of conversations: the cheapest edits that make the turns alternate properly.

A proper conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns can be kept, given another role or deleted, and empty turns can be inserted.
A Viterbi search reads each conversation once, in order. Its survivors form a tree of decisions;
whatever all of them share is final, is written out at once and leaves memory. Equally cheap
survivors are ordered by all their open decisions, so ties end the same way on every run.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RENAME: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
FAULTS = ("blank", "duplicate", "truncated")
LEGAL_PAIRS = ("su", "ua", "au")
SPACES = " \t\n\v\f\r"
# What a conversation has so far: nothing, a system turn, an open user turn, or whole pairs.
NOTHING, SYSTEM, OPEN, PAIRS = range(4)
_AFTER_USER, _ROLES = (NOTHING, SYSTEM, PAIRS), {OPEN: "user", PAIRS: "assistant"}
# From any point, two insertions and one deletion lead wherever another survivor can get. One that is
# more expensive than the best by more than that can never win, nor tie.
_HOPELESS = 2 * COSTS[INSERT] + COSTS[DELETE] + TRUNCATED_COST
BATCH_ROWS, BATCH_CHARS = 4096, 4 << 20


def turn_fault(text: Column, repeated: Column) -> Column:
    """``blank``, ``duplicate``, ``truncated`` (no ``.``, ``!`` or ``?`` at the end) or null, first match first."""
    bare = F.rtrim(text, F.lit(SPACES))
    return (F.when(bare == "", "blank").when(repeated, "duplicate")
            .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated"))


@lru_cache(maxsize=4096)
def _inserted(state: int) -> tuple[tuple[int, str], ...]:
    """Where up to two insertions lead from a state."""
    if state == OPEN:
        return (state, ""), (PAIRS, INSERT)
    return ((state, ""), (OPEN, INSERT)) if state == PAIRS else ((state, ""), (OPEN, INSERT), (PAIRS, INSERT * 2))


def _read(state: int, initial: str, fault: str | None) -> Iterator[tuple[int, str, int]]:
    """The states that a turn can lead to, each with the edit and its cost."""
    yield state, DELETE, COSTS[DELETE]
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED_COST if fault else 0
    if state == NOTHING and initial == "s":
        yield SYSTEM, KEEP, extra
    to = OPEN if state in _AFTER_USER else PAIRS
    if initial == _ROLES[to][0]:
        yield to, KEEP, extra
    else:
        yield to, RENAME, COSTS[RENAME] + extra


@lru_cache(maxsize=1 << 16)
def _step(survivors: tuple[tuple[int, int], ...], initial: str, fault: str | None):
    """Survivors after one more turn, and for each the survivor it came from and its new edits.

    Survivors are (state, cost above the cheapest), ordered by their edits so far. Edits up to a turn
    always end with that turn's own, so none is the beginning of another: comparing the ranks first
    and the new edits second compares the whole sequences.
    """
    best = {}
    for rank, (state, cost) in enumerate(survivors):
        for between, inserts in _inserted(state):
            for to, edit, price in _read(between, initial, fault):
                found = (cost + len(inserts) * COSTS[INSERT] + price, rank, inserts + edit)
                best[to] = min(best.get(to, found), found)
    least = min(best.values())[0]
    ordered = sorted((rank, edits, to, cost - least) for to, (cost, rank, edits) in best.items() if cost - least <= _HOPELESS)
    return tuple((to, cost) for _, _, to, cost in ordered), tuple((rank, edits) for rank, edits, _, _ in ordered)


class _Node:
    """A decision in the tree; ``used`` counts the decisions and survivors that build on it."""

    __slots__ = ("edits", "parent", "used")

    def __init__(self, parent: _Node | None, edits: str) -> None:
        self.parent, self.edits, self.used = parent, edits, 0


class Repair:
    """The search over one conversation: ``read`` its turns in order, then ``finish``.

    Both return the edits that have become final.
    """

    def __init__(self) -> None:
        self.survivors, self.root = ((NOTHING, 0),), _Node(None, "")
        self.ends = [self.root]

    def read(self, role: str, fault: str | None) -> str:
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        self.survivors, came = _step(self.survivors, initial, fault)
        old, self.ends = self.ends, []
        for rank, edits in came:
            node = _Node(old[rank], edits)
            old[rank].used += 1
            self.ends.append(node)
        for node in old:
            while not node.used and node.parent is not None:
                node = node.parent
                node.used -= 1
        return self._settled()

    def _settled(self) -> str:
        if self.root.used != 1:
            return ""
        trail, node = [], self.ends[0]
        while node is not self.root:
            trail.append(node)
            node = node.parent
        final = []
        while self.root.used == 1 and trail:
            self.root = trail.pop()
            self.root.parent = None
            final.append(self.root.edits)
        return "".join(final)

    def finish(self) -> str:
        closing = {NOTHING: "", SYSTEM: INSERT * 2, OPEN: INSERT, PAIRS: ""}
        found = ((cost + len(closing[state]) * COSTS[INSERT], rank) for rank, (state, cost) in enumerate(self.survivors))
        rank = min(found)[1]
        edits, node = [closing[self.survivors[rank][0]]], self.ends[rank]
        while node is not self.root:
            edits.append(node.edits)
            node = node.parent
        return "".join(reversed(edits))


class _Conversation:
    """Turns whose edits are still open, and the state of the repaired conversation."""

    def __init__(self, key: object) -> None:
        self.key, self.search, self.turns, self.state = key, Repair(), deque(), NOTHING

    def settle(self, edits: str) -> Iterator[tuple]:
        for edit in edits:
            turn, role, text, fault = self.turns.popleft() if edit != INSERT else (None, None, "", None)
            named = role
            if edit == KEEP and self.state == NOTHING and role[:1] == "s":
                self.state = SYSTEM
            elif edit != DELETE:
                self.state = OPEN if self.state in _AFTER_USER else PAIRS
                named = role if edit == KEEP else _ROLES[self.state]
            yield self.key, turn, role, text, fault, edit, None if edit == DELETE else named


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Every turn with the ``edit`` it needs, and the inserted turns, in order within each conversation.

    Columns: the conversation and turn, ``role``, ``text``, ``fault`` (see :func:`turn_fault`), ``edit``
    (K keep, R give another role, D delete, I insert) and ``repaired_role``, null for deleted turns.
    Inserted turns have a null ``turn`` and ``role`` and an empty text. Turns are taken by number,
    nulls first, equal numbers by role and text. Null roles and texts count as one space, null
    conversations as one conversation; a repeated row is a duplicate. A role counts by its first
    letter. Columns beside these four are ignored, and an empty table gives an empty result.

    One task reads a conversation from start to end, sorted on disk where needed; it holds only turns
    whose edit isn't final. Rows of a conversation stay together and in order in the result.
    """
    blank = F.lit(" ")
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), blank).alias("role"), F.coalesce(F.col(text), blank).alias("text"))
    alike = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = rows.repartition("conversation").withColumn("again", F.row_number().over(alike) > 1)
    rows = rows.withColumn("fault", turn_fault(F.col("text"), F.col("again")))
    rows = rows.sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text", "again").drop("again")
    kinds = [rows.schema[c].dataType.simpleString() for c in ("conversation", "turn")]
    schema = (f"conversation {kinds[0]}, turn {kinds[1]}, role string, text string, fault string, edit string, "
              "repaired_role string")

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out, size, kind = None, [], 0, None
        for batch in batches:
            kind = kind or [batch.schema.field(0).type, batch.schema.field(1).type]
            for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.key != key:
                    if current is not None:
                        out.extend(current.settle(current.search.finish()))
                    current = _Conversation(key)
                current.turns.append(row)
                out.extend(current.settle(current.search.read(row[1], row[3])))
                size += len(row[2])
                if len(out) >= BATCH_ROWS or size > BATCH_CHARS:
                    yield _batch(out, kind)
                    out, size = [], 0
        if current is not None:
            out.extend(current.settle(current.search.finish()))
            yield _batch(out, kind)

    names = ["conversation", "turn", "role", "text", "fault", "edit", "repaired_role"]

    def _batch(out: list[tuple], kind: list[pa.DataType]) -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [*kind, *[pa.string()] * 5], strict=True)], names)

    return rows.mapInArrow(tasks, schema).withColumnsRenamed({"conversation": conversation, "turn": turn})


class _Audit:
    """Running figures of one conversation."""

    def __init__(self, key: object) -> None:
        self.key, self.faults, self.illegal, self.cost, self.edits = key, dict.fromkeys(FAULTS, 0), 0, 0, []
        self.digest, self.begun, self.before, self.first, self.last, self.distinct = hashlib.sha256(), False, None, None, None, 0

    def add(self, turn: int | None, role: str, text: str, fault: str, edit: str, named: str) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit]
        if fault:
            self.faults[fault] += 1
            self.cost += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
        if edit != INSERT:
            self.illegal += self.before is not None and self.before + role[:1] not in LEGAL_PAIRS
            self.before = role[:1]
            if turn is not None and turn != self.last:
                self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.begun else ''}{named}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.distinct
        return (self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def audit_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text") -> DataFrame:
    """One row a conversation: what was wrong with it and what :func:`repair_conversations` does about it.

    ``gaps`` counts the missing turn numbers between the first and the last (null turns don't count),
    ``blank``, ``duplicate`` and ``truncated`` the turns with that fault, ``illegal`` the neighbouring
    turns whose roles can't follow each other. ``cost`` is the price of the edits in ``audit``, one
    letter each. ``repaired_sha256`` is the digest of the repaired conversation, ``role:text`` a line.
    """
    repaired = repair_conversations(turns, conversation, turn, role, text)
    figures = ["gaps", *FAULTS, "illegal", "cost"]
    kind = repaired.schema[conversation].dataType.simpleString()
    schema = f"conversation {kind}, {', '.join(f'{c} bigint' for c in figures)}, audit string, repaired_sha256 string"

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out = None, []
        for batch in batches:
            types = [batch.schema.field(0).type, *[pa.int64()] * len(figures), pa.string(), pa.string()]
            for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.key != key:
                    out += [current.row()] if current else []
                    current = _Audit(key)
                current.add(*row)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
                out = []
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(current.row(), types, strict=True)], names)

    names = ["conversation", *figures, "audit", "repaired_sha256"]
    return repaired.mapInArrow(tasks, schema).withColumnRenamed("conversation", conversation)
