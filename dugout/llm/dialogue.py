"""Repair of damaged conversations at the least cost.

A sound conversation is an optional system turn and then user and assistant turns by
turns, each pair complete. Rows are kept, given another role or deleted, and empty
turns are put in, so that the whole costs least.

Each conversation streams through one task in the order of its turns. A first pass
runs backwards and carries, from one Arrow batch to the next, what the rest of the
conversation costs from each state. It leaves one byte on every row: the best edit in
each of the four states. Spark's sort turns the rows round again, on disk where they
don't fit in memory, and a second pass follows those bytes. So no task ever holds a
whole conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
_LETTERS = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}

#: States: nothing yet, after a system, a user and an assistant turn. Which turn may follow.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that a turn gets which is put in or given another role.
_WANTED = ("u", "u", "a", "u")
_NEVER = 1 << 30
_SPACE = " \t\n\x0b\x0c\r"


def _with_inserts(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The costs if turns may be put in first; two are always enough."""
    for _ in range(2):
        costs = tuple(min(c, COSTS[INSERT] + costs[_NEXT[s][_WANTED[s]]]) for s, c in enumerate(costs))
    return costs


#: What is still to pay in each state where a conversation ends.
END = _with_inserts((0, _NEVER, _NEVER, 0))


@lru_cache(maxsize=1 << 16)
def _step(later: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int]:
    """The costs before a row, less the smallest, given those after it, and the best
    edit in each state, two bits each. Of equally cheap edits the first letter wins."""
    extra = TRUNCATED_COST if fault == "truncated" else 0
    options = []
    for state in range(4):
        found = {DELETE: COSTS[DELETE] + later[state]}
        if fault not in ("blank", "duplicate"):
            found[REROLE] = COSTS[REROLE] + extra + later[_NEXT[state][_WANTED[state]]]
            if initial in _NEXT[state]:
                found[KEEP] = COSTS[KEEP] + extra + later[_NEXT[state][initial]]
        options.append(found)
    costs = _with_inserts(tuple(min(found.values()) for found in options))
    choice = 0
    for state, found in enumerate(options):
        found[INSERT] = COSTS[INSERT] + costs[_NEXT[state][_WANTED[state]]]
        best = min(letter for letter, cost in found.items() if cost == costs[state])
        choice |= _LETTERS.index(best) << 2 * state
    least = min(costs)
    return tuple(c - least for c in costs), choice


def _fault(nth: Column) -> Column:
    """The first fault of a row, else an empty text; ``nth`` counts its like so far."""
    solid = F.rtrim("text", F.lit(_SPACE))
    return (F.when(F.length(solid) == 0, "blank").when(nth > 1, "duplicate")
            .when(~F.right(solid, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its edit, and
    the turns put in between them: ``conv_id``, ``place`` (from 0), ``turn``, ``found_role``,
    ``fault`` (``blank``, ``duplicate``, ``truncated`` or empty), ``edit`` (D, I, K or R) and the
    repaired ``role`` and ``text``, null where the row is deleted. A turn put in has a
    null ``turn``, ``found_role`` and ``fault``.

    Rows are taken by turn, nulls first, then by role and text. Null roles and texts
    count as empty; a null ``conv_id`` is a conversation like any other. Other columns are
    ignored. Each task gives its conversations one after the other and each in order."""
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    # Both windows keep to the partitions by conversation, so the rows are shuffled once.
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "nth")
    rows = rows.withColumn("nth", F.row_number().over(alike)).withColumn("row", F.row_number().over(order))
    rows = rows.select("conv_id", "row", F.col("turn").cast("string").alias("turn"), "role", "text", _fault(F.col("nth")).alias("fault"))

    columns = "conv_id string, row int, turn string, role string, text string, fault string"
    planned = rows.sortWithinPartitions("conv_id", F.desc("row")).mapInPandas(_plan, f"{columns}, plan int")
    found = planned.sortWithinPartitions("conv_id", "row").mapInPandas(
        _follow, "conv_id string, place bigint, turn string, found_role string, fault string, edit string, role string, text string")
    return found.select(*(F.col(c).cast(turns.schema[c].dataType).alias(c) if c in ("conv_id", "turn") else c
                          for c in found.columns))


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, costs = object(), END
    for rows in batches:
        plans = []
        for own, role, fault in zip(rows["conv_id"], rows["role"], rows["fault"]):
            if own != conversation:
                conversation, costs = own, END
            costs, plan = _step(costs, role[:1], fault)
            plans.append(plan)
        yield rows.assign(plan=plans)


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "place", "turn", "found_role", "fault", "edit", "role", "text"]
    conversation, state, done = object(), 0, []

    def put_in() -> int:
        wanted = _WANTED[state]
        done.append((conversation, place, None, None, None, INSERT, ROLES[wanted], ""))
        return _NEXT[state][wanted]

    place = 0
    for rows in batches:
        done = []
        for own, turn, role, text, fault, plan in zip(*(rows[c] for c in ("conv_id", "turn", "role", "text", "fault", "plan"))):
            if own != conversation:
                while state in (1, 2):
                    state, place = put_in(), place + 1
                conversation, state, place = own, 0, 0
            while (edit := _LETTERS[plan >> 2 * state & 3]) == INSERT:
                state, place = put_in(), place + 1
            if edit == DELETE:
                done.append((own, place, turn, role, fault, edit, None, None))
            else:
                initial = role[:1] if edit == KEEP else _WANTED[state]
                done.append((own, place, turn, role, fault, edit, role if edit == KEEP else ROLES[initial], text))
                state = _NEXT[state][initial]
            place += 1
        yield pd.DataFrame(done, columns=columns)
    done = []
    while state in (1, 2):
        state, place = put_in(), place + 1
    yield pd.DataFrame(done, columns=columns)


class _Summary:
    """What is told of one conversation, row by row."""

    def __init__(self, conversation: str | None):
        self.conversation = conversation
        self.first = self.last = None
        self.distinct = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.initial, self.audit, self.digest, self.any = None, bytearray(), hashlib.sha256(), False

    def add(self, turn: str | None, found_role: str | None, fault: str | None, edit: str, role: str | None, text: str | None) -> None:
        self.audit += edit.encode()
        self.cost += COSTS[edit]
        if edit != DELETE:
            self.digest.update(f"{'\n' * self.any}{role}:{text}".encode())
            self.any = True
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
            self.cost += TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
        if self.initial is not None and self.initial + found_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = found_role[:1]
        if turn is not None:
            number = int(turn)
            self.distinct += number != self.last
            self.first, self.last = number if self.first is None else self.first, number

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def conversation_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``conversations``: ``gaps`` (turn numbers
    missing between the first and the last), rows that are ``blank``, ``duplicate`` or
    ``truncated``, ``illegal`` neighbours, the ``cost`` of the repair, ``audit`` (the letters of the
    edits in order) and ``repaired_sha256`` (of the repaired ``role:text`` lines). A
    conversation without rows in ``turns`` has zeros, an empty audit and no lines."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for rows in batches:
            done = []
            for own, *rest in zip(*(rows[c] for c in ("conv_id", "turn", "found_role", "fault", "edit", "role", "text"))):
                if current is None or own != current.conversation:
                    if current:
                        done.append(current.row())
                    current = _Summary(own)
                current.add(*rest)
            yield pd.DataFrame(done, columns=columns)
        if current:
            yield pd.DataFrame([current.row()], columns=columns)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = ["found_id", *counts, "audit", "repaired_sha256"]
    repaired = repaired_turns(turns)
    found = repaired.withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")}).mapInPandas(
        summarise, f"found_id string, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string")
    ids = conversations.select("conv_id").distinct()
    return ids.join(found, F.col("conv_id").cast("string").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
