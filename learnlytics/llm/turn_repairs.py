"""Cheapest repairs of damaged conversations, by branch and bound.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Rows can be kept, given another role or deleted, and
empty turns can be inserted. The search goes depth first over (next row, last
role) with an explicit stack. A pass from the last row to the first gives the
least cost of all that follows each such node, so a branch that can't beat the
best repair found is dropped at once. A table of the nodes reached drops a branch
that comes to a node no cheaper than an earlier one did. Branches of equal
cost are tried in the order of their edits' letters, so the earlier one is also
the one to prefer. Every node is then entered about once, whatever the damage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.groups import bounds, whole_groups
from learnlytics.session import ship_package

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
SPACES = " \t\n\v\f\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Roles that may follow the last one; no role yet is a blank.
FOLLOWS = {" ": "su", "s": "u", "u": "a", "a": "u"}
NEVER = 1 << 60
#: Longest conversation whose repair a worker remembers, by the roles and faults of its rows.
REMEMBERED = 64

REPAIR = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired array<struct<role string, text string>>"
)


def edits(row: str, last: str) -> list[tuple[str, int, str]]:
    """Edits at a row after a role, in the order of their letters: letter, cost, new last role.

    A row is the initial of its role, in upper case if its text is truncated, ``-``
    if it must go, or empty after the last row.
    """
    wanted = FOLLOWS[last][-1]
    insert = ("I", INSERT, wanted)
    if not row:
        return [insert]
    found = [("D", DELETE, last), insert]
    if row != "-":
        extra, role = TRUNCATED * row.isupper(), row.lower()
        if role in FOLLOWS[last]:
            found.append(("K", extra, role))
        found.append(("R", REROLE + extra, wanted))
    return found


def least_costs(rows: list[str]) -> list[dict[str, int]]:
    """For each row, and the end, and each last role: the least cost of everything from there on."""
    after = {" ": 0, "a": 0, "s": NEVER, "u": NEVER}
    out = []
    for row in ["", *reversed(rows)]:
        here = {r: min([after[to] + cost for e, cost, to in edits(row, r) if e != "I"], default=after[r]) for r in FOLLOWS}
        for _ in range(2):  # two inserted turns lead from any role to any other
            here = {r: min(least, INSERT + here[FOLLOWS[r][-1]]) for r, least in here.items()}
        out.append(here)
        after = here
    return out[::-1]


def cheapest_repair(rows: list[str]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones, that whose letters come first."""
    bound, reached = least_costs(rows), [dict.fromkeys(FOLLOWS, NEVER) for _ in range(len(rows) + 1)]
    best, best_audit, path = NEVER, "", []
    stack = [(0, " ", 0, 0, "")]
    while stack:
        at, last, cost, depth, edit = stack.pop()
        if cost + bound[at][last] > best or cost >= reached[at][last]:
            continue
        reached[at][last] = cost
        path[max(depth - 1, 0) :] = edit
        if at == len(rows) and last in " a" and (cost, audit := "".join(path)) < (best, best_audit):
            best, best_audit = cost, audit
            continue
        row = rows[at] if at < len(rows) else ""
        ways = [(cost + c + bound[at + (e != "I")][to], e, c, to) for e, c, to in edits(row, last)]
        for _, e, c, to in sorted(ways, reverse=True):
            stack.append((at + (e != "I"), to, cost + c, depth + 1, e))
    return best, best_audit


@lru_cache(100_000)
def remembered(rows: str) -> tuple[int, str]:
    return cheapest_repair(list(rows))


def repaired(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """Carry out the edits on the turns."""
    out, rest, last = [], iter(turns), " "
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            last = role[0] if edit == "K" else FOLLOWS[last][-1]
            out.append({"role": role if edit == "K" else ROLES[last], "text": text})
    return out


def inspect(turns: list[tuple[str, str]]) -> tuple[str, int, int, int, int]:
    """Rows as :func:`edits` takes them, and the numbers of blank, repeated, truncated and misplaced turns."""
    seen, rows, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        role, text = turn
        row, end = role[:1] if role[:1] in ROLES else "x", text.rstrip(SPACES)[-1:]
        fault = "blank" if not end else "duplicate" if turn in seen else "truncated" if end not in ".!?" else None
        if fault:
            faults[fault] += 1
            row = row.upper() if fault == "truncated" else "-"
        seen.add(turn)
        rows.append(row)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return "".join(rows), *faults.values(), illegal


def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in REPAIR.split(", ", 8)]
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for table in whole_groups(batches, "conv_id"):
        conv, there = table.column("conv_id").to_numpy(), np.array(table.column("there"))
        number, role, text = (table.column(c).to_pylist() for c in ("turn", "role", "text"))
        at, out = bounds(conv), []
        for start, end in zip(at, at[1:]):
            rows = [k for k in range(start, end) if there[k]]
            turns = [(role[k], text[k]) for k in rows]
            known = {number[k] for k in rows} - {None}
            gaps = max(known) - min(known) + 1 - len(known) if known else 0
            code, *counts = inspect(turns)
            cost, audit = remembered(code) if len(code) <= REMEMBERED else cheapest_repair(list(code))
            out.append((int(conv[start]), gaps, *counts, cost, audit, repaired(turns, audit)))
        types = [*[pa.int64()] * 7, pa.string(), turn_type]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def repair_turns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out, and so are rows without a ``conv_id``. Turns are taken in ascending order,
    null first; equal numbers are ordered by role and text. A null role or text is
    one blank. ``conversations`` may name further ``conv_id`` that have no turns.
    A conversation is repaired in one task and must fit there.

    Returns one row per conversation: ``gaps`` in the numbers of its turns; turns
    that are ``blank``, a ``duplicate`` of an earlier one or ``truncated`` (no full
    stop, exclamation or question mark at the end), each counted for its first
    fault; ``illegal`` neighbours by role; ``cost`` and ``audit`` of the repair,
    one letter per edit (keep, re-role, delete, insert); and the ``repaired`` turns.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text, F.lit(True).alias("there"))
    if conversations is not None:
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))]
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), *nothing, F.lit(False).alias("there")))
    ordered = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(repair_batches, REPAIR)
