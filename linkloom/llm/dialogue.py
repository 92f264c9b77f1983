"""Repair of the turn structure of conversations.

Chat training needs an optional system turn followed by whole exchanges of one
user and one assistant turn. Real logs break that: turns are lost, repeated,
emptied, cut off or carry the wrong role. This operator finds the cheapest edits
that make each conversation well formed again:

* ``K`` keeps a turn (cost 0), ``R`` gives it the role that is due (2),
* ``D`` deletes it (3; blank and repeated turns must go),
* ``I`` inserts an empty turn of the role that is due (2).

A turn that stays although it is cut off adds 1. Of equally cheap edits the one
whose letters come first in ASCII order is taken, so results are repeatable.

The search is a depth-first branch-and-bound over (turn, state) nodes with an
explicit stack. One backward sweep gives every node a lower bound of what the
rest of the conversation costs. Children are tried in order of their bound, then
letter. A node is cut when its bound cannot beat the best complete repair so far,
or when its dominance table entry shows a prefix that was no worse. The bounds are
tight, so the time grows with the number of turns, however long a conversation is.

The search sees one letter and one flag of each turn. Texts stay in Spark: they are
joined back turn by turn, so a giant conversation is never held in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from linkloom.llm.common import stored

#: Characters that count as white space at the end of a turn.
BLANKS = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF_COST = 1

#: What is wrong with a turn; only the first fault counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# States of a well-formed conversation: nothing yet, after the system turn, after a
# user turn, after an assistant turn. It may end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
#: The state after the role that is due in each state.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

NEVER = 1 << 60


def _kept_state(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role, or None if it is not due."""
    if initial == "s" and state == START:
        return SYSTEM
    due = DUE[state]
    return due if initial == ROLES[due][0] else None


def _row_moves(state: int, initial: str, fault: int) -> Iterator[tuple[str, int, int]]:
    """Ways to deal with the next turn: letter, cost and the state after it."""
    yield DELETE, COSTS[DELETE], state
    if fault in (BLANK, DUPLICATE):
        return
    extra = CUT_OFF_COST if fault == TRUNCATED else 0
    kept = _kept_state(state, initial)
    if kept is not None:
        yield KEEP, COSTS[KEEP] + extra, kept
    yield REROLE, COSTS[REROLE] + extra, DUE[state]


def suffix_bounds(turns: list[tuple[str, int]]) -> list[tuple[int, ...]]:
    """For every position and state, the least that the turns from there on cost."""

    def with_inserts(costs: list[int]) -> tuple[int, ...]:
        best = []
        for state in range(4):
            once = DUE[state]
            best.append(min(costs[state], COSTS[INSERT] + costs[once], 2 * COSTS[INSERT] + costs[DUE[once]]))
        return tuple(best)

    bounds = [with_inserts([0 if state in ENDS else NEVER for state in range(4)])]
    for initial, fault in reversed(turns):
        after = bounds[-1]
        bounds.append(
            with_inserts([min(cost + after[to] for _, cost, to in _row_moves(state, initial, fault)) for state in range(4)])
        )
    bounds.reverse()
    return bounds


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """The cost and letters of the cheapest edits for ``turns``, a list of role
    initials and faults."""
    bounds = suffix_bounds(turns)
    reached: dict[tuple[int, int], int] = {}
    best_cost, best = NEVER, None
    # A node: position, state, cost so far, and its letters as a chain of pairs.
    stack: list[tuple[int, int, int, tuple | None]] = [(0, START, 0, None)]
    while stack:
        at, state, cost, letters = stack.pop()
        # Nodes come off the stack in order of bound, then letter: an equal one comes too late.
        if cost + bounds[at][state] >= best_cost or reached.get((at, state), NEVER) <= cost:
            continue
        reached[at, state] = cost
        if at == len(turns) and state in ENDS:
            best_cost, best = cost, letters
            continue
        children = [(cost + COSTS[INSERT], INSERT, at, DUE[state])]
        if at < len(turns):
            children += [(cost + step, letter, at + 1, to) for letter, step, to in _row_moves(state, *turns[at])]
        children.sort(key=lambda c: (c[0] + bounds[c[2]][c[3]], c[1]), reverse=True)
        stack.extend((to_at, to, total, (letters, letter)) for total, letter, to_at, to in children)
    audit = []
    while best:
        best, letter = best
        audit.append(letter)
    return best_cost, "".join(reversed(audit))


def _repaired_turns(initials: list[str], audit: str) -> Iterator[tuple[str | None, int | None]]:
    """Role and source position of every turn after the edits; a kept turn has
    no new role and an inserted one no source."""
    state, at = START, 0
    for letter in audit:
        if letter == INSERT:
            state = DUE[state]
            yield ROLES[state], None
            continue
        at += 1
        if letter == KEEP:
            state = _kept_state(state, initials[at - 1])
            yield None, at
        elif letter == REROLE:
            state = DUE[state]
            yield ROLES[state], at


def _plans(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Edits of every conversation in rows ``(conv_id, initial, fault, digest)``
    that come in order: one row for each turn of the result, and one at position 0
    with the counts of faults, the cost and the letters."""
    for conv_id, group in groupby(rows, key=itemgetter(0)):
        turns: list[tuple[str, int]] = []
        seen = set()
        for _, initial, fault, digest in group:
            if fault != BLANK and digest in seen:
                fault = DUPLICATE
            seen.add(digest)
            turns.append((initial, fault))
        initials = [initial for initial, _ in turns]
        faults = [fault for _, fault in turns]
        illegal = sum(pair not in LEGAL_PAIRS for pair in zip(initials, initials[1:]))
        cost, audit = cheapest_edits(turns)
        counts = [faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)]
        yield (conv_id, 0, None, None, *counts, illegal, cost, audit)
        for position, (role, source) in enumerate(_repaired_turns(initials, audit), 1):
            yield (conv_id, position, role, source, *[None] * 6)


def _in_order(df: DataFrame, function, schema: StructType, *order: str) -> DataFrame:
    """Apply ``function``, which turns an iterator of rows into another, to the
    rows of each conversation in order. Rows stream through; only what the function
    keeps is held."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        pending: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(zip(*pending, strict=True), arrow, strict=True)], schema=arrow
            )

        for row in function(rows):
            pending.append(row)
            if len(pending) == 10_000:
                yield batch()
                pending = []
        if pending:
            yield batch()

    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order).drop(*order).mapInArrow(run, schema)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair ``turns (conv_id, turn, role, text)``.

    Returns the repaired turns ``(conv_id, position, role, text)``, counted from 1,
    and one report per conversation: ``gaps`` (turn numbers missing between the
    first and the last), ``blank``, ``duplicate`` and ``truncated`` turns,
    ``illegal`` neighbours, the ``cost`` of the edits and their letters as ``audit``.

    Turns are taken by number, those without one first; equal numbers by role and text.
    A NULL text is blank and a NULL role is never due. A turn is a duplicate if an
    earlier one has its role and text. Rows without a ``conv_id`` are one
    conversation. Other columns are ignored, and an empty table gives empty results.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = stored(
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn(
            "source", F.row_number().over(order)
        ),
        "conversation-turns",
    )
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    seen_by_search = numbered.select(
        "conv_id",
        "source",
        F.left("role", F.lit(1)).alias("initial"),
        fault.alias("fault"),
        F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary")).alias("digest"),
    )
    schema = StructType(
        [
            StructField("conv_id", turns.schema["conv_id"].dataType),
            *StructType.fromDDL(
                "position int, role string, source int, blank bigint, duplicate bigint, truncated bigint, "
                "illegal bigint, cost bigint, audit string"
            ),
        ]
    )
    plans = stored(_in_order(seen_by_search, _plans, schema, "source"), "conversation-edits")

    edits = plans.where("position > 0").select("conv_id", "position", F.col("role").alias("new_role"), "source").alias("e")
    rows = numbered.alias("n")
    same = F.col("e.conv_id").eqNullSafe(F.col("n.conv_id")) & (F.col("e.source") == F.col("n.source"))
    repaired = edits.join(rows, same, "left").select(
        "e.conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )

    distinct_turns = numbered.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id")
    gaps = distinct_turns.agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps")
    ).alias("g")
    reports = plans.where("position = 0").alias("p")
    report = reports.join(gaps, F.col("p.conv_id").eqNullSafe(F.col("g.conv_id"))).select(
        "p.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    return repaired, report


def digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, joined by newlines,
    for ``turns (conv_id, position, role, text)``. Texts stream through the hash."""

    def hashed(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, key=itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, role, text) in enumerate(group):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    schema = StructType(
        [StructField("conv_id", turns.schema["conv_id"].dataType), *StructType.fromDDL("sha256 string")]
    )
    return _in_order(turns.select("conv_id", "position", "role", "text"), hashed, schema, "position")
