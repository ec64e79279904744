"""Repairs against a search through all edits, on made-up damaged chats."""

import re
from itertools import product

from learnlytics.llm import turn_repairs

COST = {"D": 3, "I": 2, "K": 0, "R": 2}


def plain_repair(rows):
    """Every way to edit the rows, with up to two turns inserted before each row and at the end."""
    found = []
    spots = [["", "I", "II"]] * (len(rows) + 1)
    for kinds in product("DKR", repeat=len(rows)):
        if any(r == "-" and k != "D" for r, k in zip(rows, kinds)):
            continue
        for inserted in product(*spots):
            edits = "".join(i + k for i, k in zip(inserted, [*kinds, ""]))
            letters = "".join("?" * len(i) + ("" if k in ("D", "") else "?" if k == "R" else r.lower()) for i, k, r in zip(inserted, [*kinds, ""], [*rows, ""]))
            odd = len(letters) % 2
            shape = ("s" if odd else "") + "ua" * (len(letters) // 2)
            if letters == "s" or any(a not in ("?", b) for a, b in zip(letters, shape)) or odd and letters[0] == "?":
                continue
            cost = sum(COST[e] for e in edits) + sum(k != "D" and r.isupper() for k, r in zip(kinds, rows))
            found.append((cost, edits))
    return min(found)


def test_repairs_are_the_cheapest():
    for n in range(4):
        for rows in product("suaUx-", repeat=n):
            assert turn_repairs.cheapest_repair(list(rows)) == plain_repair(rows), rows
    for rows in ("uuaa", "sAxu", "a-sU", "aaaa", "ssua", "xxSu"):
        assert turn_repairs.cheapest_repair(list(rows)) == plain_repair(rows), rows


def test_long_conversations_take_a_moment():
    rows = list("uaUauuaxa-" * 5000)
    cost, audit = turn_repairs.cheapest_repair(rows)
    assert len(audit.replace("I", "")) == len(rows) and cost == turn_repairs.least_costs(rows)[0][" "]


def test_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Why?"),
        (1, 4, "assistant", "Because"),
        (2, None, "user", "First."),
        (2, 5, "assistant", "ok.\n"),
        (2, 5, "assistant", "ok.\n"),
        (3, 1, None, "Hm."),
        (3, 1, "user", None),
        (3, 2, "assistant", "é!"),
        (None, 1, "user", "Nobody."),
        (4, 1, "system", "\t"),
    ]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn int, role string, text string, cost int, there string")
    extra = spark.createDataFrame([(1,), (5,)], "conv_id long")
    found = {r["conv_id"]: r for r in turn_repairs.repair_turns(turns, extra).collect()}
    facts = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in found.items()}
    assert facts == {
        1: (2, 0, 0, 1, 0, 1, "KKK"),
        2: (0, 0, 1, 0, 1, 3, "KKD"),
        3: (0, 1, 0, 0, 1, 5, "RDK"),
        4: (0, 1, 0, 0, 0, 3, "D"),
        5: (0, 0, 0, 0, 0, 0, ""),
    }
    assert [tuple(t) for t in found[3]["repaired"]] == [("user", "Hm."), ("assistant", "é!")]
    for r in found.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in r["repaired"]))
    assert turn_repairs.repair_turns(turns.where("false")).count() == 0


def test_conversations_split_between_batches(spark):
    """A made-up chat of 300 turns, read ten rows at a time."""
    rows = [(k % 3, k // 3, "user" if k // 3 % 2 == 0 else "assistant", f"Turn {k}.") for k in range(900)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        found = turn_repairs.repair_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [(r["cost"], r["audit"]) for r in found] == [(0, "K" * 300)] * 3
