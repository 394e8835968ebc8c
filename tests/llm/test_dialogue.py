"""Conversation repair against a search through all ways to repair."""

import hashlib
import heapq
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dugout.llm import dialogue

TURNS = "conv_id bigint, turn bigint, role string, text string, place string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
EMPTY = hashlib.sha256().hexdigest()


def fault(role, text, seen):
    solid = text.strip(" \t\n\x0b\x0c\r")
    return "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""


def cheapest(rows, faults):
    """Cost, letters and lines of the best repair, by trying edits in order of cost
    and then of letters."""
    waiting = [(0, "", 0, "", ())]
    while True:
        cost, letters, at, last, lines = heapq.heappop(waiting)
        if at == len(rows) and last in ("", "a"):
            ends = [(letters, lines)] + [(w[1], w[4]) for w in waiting if w[0] == cost and w[2] == at and w[3] in ("", "a")]
            return cost, *min(ends)
        push = lambda more, letter, step, role, line: heapq.heappush(
            waiting, (cost + more, letters + letter, at + step, role, lines + line))
        for role in FOLLOWS[last]:
            if role in NAMES:
                push(5, "I", 0, role, (f"{NAMES[role]}:",))
        if at < len(rows):
            role, text = rows[at]
            push(2, "D", 1, last, ())
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                if role and role[0] in FOLLOWS[last]:
                    push(extra, "K", 1, role[0], (f"{role}:{text}",))
                for other in FOLLOWS[last]:
                    if other in NAMES:
                        push(extra + 1, "R", 1, other, (f"{NAMES[other]}:{text}",))


def plain_report(turns):
    rows = sorted(((t is not None, t, r or "", x or "") for t, r, x in turns), key=lambda row: (row[0], row[1] or 0, *row[2:]))
    faults, seen = [], set()
    for _, _, role, text in rows:
        faults.append(fault(role, text, seen))
        seen.add((role, text))
    cost, letters, lines = cheapest([row[2:] for row in rows], faults)
    numbers = {row[1] for row in rows if row[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def turns():
    """Small conversations made up for the test, with every kind of damage."""
    draw = random.Random(5)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", "", None], ["Yes.", "No!", "Why?", "cut off", " \n", "", None, "é. "]
    return [(c if c else None, draw.choice([None, *range(8)]), draw.choice(roles), draw.choice(texts) if draw.random() < .6 else f"Answer {k}.")
            for c in range(300) for k in range(draw.randrange(8))]


def test_reports_equal_the_cheapest_repairs(spark, turns):
    conversations = defaultdict(list)
    for c, *turn in turns:
        conversations[c].append(turn)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 999, 999]], "conv_id bigint")
    frame = spark.createDataFrame([(*t, "x") for t in turns], TURNS)
    found = {r.conv_id: tuple(r)[1:] for r in dialogue.conversation_reports(frame, ids).collect()}
    assert found == {c: plain_report(t) for c, t in conversations.items()} | {999: (0, 0, 0, 0, 0, 0, "", EMPTY)}


def test_repaired_turns(spark):
    """A made-up conversation that lacks an answer, repeats one and breaks one off."""
    rows = [(1, 0, "user", "Hi.", ""), (1, 1, "assistant", "Hello.", ""), (1, 1, "assistant", "Hello.", ""), (1, 2, "user", "Cut", ""),
            (1, 3, "user", "Who?", ""), (1, 4, "user", "Me.", "")]
    found = dialogue.repaired_turns(spark.createDataFrame(rows, TURNS)).orderBy("place").collect()
    assert [(r.edit, r.fault, r.role, r.text) for r in found] == [
        ("K", "", "user", "Hi."), ("K", "", "assistant", "Hello."), ("D", "duplicate", None, None), ("D", "truncated", None, None),
        ("K", "", "user", "Who?"), ("R", "", "assistant", "Me.")]


def test_long_conversation_runs_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        turns = spark.range(5_000).select(F.lit(4).alias("conv_id"), F.col("id").alias("turn"),
                                          F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                          F.concat("id", F.lit(".")).alias("text"))
        report = dialogue.conversation_reports(turns.where("turn <> 2500"), turns).first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 2)
    assert report.audit == "K" * 2499 + "D" + "K" * 2499


def test_empty_table(spark):
    empty = spark.createDataFrame([], TURNS)
    assert dialogue.repaired_turns(empty).count() == dialogue.conversation_reports(empty, empty).count() == 0
