"""Conversation prefixes against a dictionary of all beginnings."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlytics.llm import prefix_tries
from learnlytics.llm.double_array import DoubleArray

SCHEMA = "conv_id long, turn int, role string, text string, node string, part int, n_convs int"


def plain_nodes(talks):
    """All nodes of ``{conv_id: [(role, text), ...]}``, by walking every beginning."""
    members, ends = {}, {}
    for conv, turns in talks.items():
        ends.setdefault(tuple(turns), []).append(conv)
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[: len(node)] == node] for node in members}
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        out.add(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                len(children[node]),
                sum(not children[n] for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
            )
        )
    return out


def made_up_talks():
    """Made-up chats over a few words, so that many begin alike; some are copies, one is long, two are empty."""
    rng = np.random.default_rng(4)
    talks = {int(k): [("user" if t % 2 else "system", "ab€d"[: rng.integers(1, 5)]) for t in range(rng.integers(1, 7))] for k in rng.permutation(150)}
    talks |= {k: talks[3] for k in range(200, 260)}
    talks |= {300: [("user", f"turn {t}") for t in range(200)], 301: [("user", f"turn {t}") for t in range(150)], 302: [], 303: []}
    return talks


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_nodes_match_a_plain_search(spark, partitions):
    talks = made_up_talks()
    rows = [(conv, t, role, text, "x", 1, 2) for conv, turns in talks.items() for t, (role, text) in enumerate(turns)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        turns = spark.createDataFrame(rows, SCHEMA).orderBy(F.rand(1))
        found = prefix_tries.prefix_nodes(turns, spark.createDataFrame([(k,) for k in talks], "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_nodes(talks)


def test_odd_turns(spark):
    """Nulls are empty, a missing turn number comes first, repeated turns count, rows of no conversation don't."""
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 1, "user", "b"), (3, 0, "u", None)]
    turns = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    talks = {1: [("", "a"), ("user", "b")], 2: [("", "a"), ("user", "b"), ("user", "b")], 3: [("u", "")]}
    assert set(map(tuple, prefix_tries.prefix_nodes(turns).collect())) == plain_nodes(talks)
    assert prefix_tries.prefix_nodes(turns.where("false")).count() == 0


def test_states_share_the_arrays_without_clashes():
    rng = np.random.default_rng(6)
    sequences = [rng.integers(0, 300, rng.integers(0, 6)) for _ in range(3000)]
    trie = DoubleArray(np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]))
    reached = {}
    for depth, (rows, states) in enumerate(trie.walk()):
        for row, state in zip(rows, states):
            assert reached.setdefault(int(state), tuple(sequences[row][:depth])) == tuple(sequences[row][:depth])
    assert len(reached) == len({tuple(s[:d]) for s in sequences for d in range(len(s) + 1)})
    assert len(trie.check) < 4 * len(reached)
