"""Shared beginnings of conversations, found in double-array tries.

A conversation becomes a string of 16-byte units, one for each turn: a digest of
its role and text, and the length of the text. Equal conversations count as one
string with a weight. The strings are sorted and cut into shards of
neighbours, so that a beginning that half of all conversations share is spread
over many shards. Each shard numbers its turns densely and packs them into a
double-array trie.

A node in the middle of a shard belongs to that shard alone. Only nodes on the
paths to a shard's first and last string can be in other shards too. Each shard
also gets the last string of the shard before it: what that string passes has
been counted there. The sums of a shared node are then the sums of its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from learnlytics.llm.double_array import DoubleArray
from learnlytics.llm.groups import bounds, whole_groups
from learnlytics.session import fresh_dir, ship_package

UNIT = 16
#: Turns of one shard, at most about.
SHARD_TURNS = 1_000_000

RUN = "key binary, low long, n long, ids string"
STRING = "part int, key binary, low long, n long, ends string"
NODE = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
NOBODY = hashlib.sha256(b"").hexdigest()


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the units of each conversation, and list neighbouring conversations with equal units together."""
    for table in whole_groups(batches, "conv"):
        yield equal_strings(table.column("conv").to_numpy(), table.column("unit").to_pylist())


def equal_strings(conv: np.ndarray, units: list[bytes | None]) -> pa.RecordBatch:
    at = bounds(conv)
    groups: dict[bytes, list[int]] = {}
    for start, end in zip(at, at[1:]):
        groups.setdefault(b"".join(filter(None, units[start:end])), []).append(int(conv[start]))
    ids = list(groups.values())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(list(groups), pa.binary()),
            pa.array([i[0] for i in ids], pa.int64()),
            pa.array(list(map(len, ids)), pa.int64()),
            pa.array([",".join(map(str, i)) for i in ids], pa.string()),
        ],
        names=["key", "low", "n", "ids"],
    )


def distinct_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each string of a sorted shard; the ids of its conversations are hashed as they pass."""
    key = row = digest = None
    for batch in batches:
        done = []
        for part, next_key, low, n, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if next_key != key:
                if row:
                    done.append((*row, digest.hexdigest()))
                key, row, digest = next_key, [part, next_key, low, 0], hashlib.sha256()
            digest.update((("," if row[3] else "") + ids).encode())
            row[3] += n
        yield string_rows(done)
    if row:
        yield string_rows([(*row, digest.hexdigest())])


def string_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [("part", pa.int32()), ("key", pa.binary()), ("low", pa.int64()), ("n", pa.int64()), ("ends", pa.string())]
    columns = list(zip(*rows)) if rows else [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, types)], names=[name for name, _ in types])


def turn_ids(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dense ids of the turns of sorted strings, where each string starts, and the text length by id.

    Turns are numbered level by level, so that children of one node tend to have neighbouring ids.
    """
    first = np.concatenate([[0], np.cumsum([len(k) // UNIT for k in keys])]).astype(np.int64)
    units = np.frombuffer(b"".join(keys), f"V{UNIT}")
    distinct, code = np.unique(units, return_inverse=True)
    depth = np.arange(len(units)) - np.repeat(first[:-1], np.diff(first))
    met = code[np.argsort(depth, kind="stable")]
    seen = np.zeros(len(distinct), np.int64)
    seen[met[::-1]] = np.arange(len(met))[::-1]
    rank = np.empty(len(distinct), np.int64)
    rank[np.argsort(seen)] = np.arange(len(distinct))
    sizes = np.zeros(len(distinct), np.int64)
    if len(distinct):
        sizes[rank] = np.frombuffer(distinct.tobytes(), ">u4").reshape(-1, UNIT // 4)[:, -1]
    return rank[code], first, sizes


def shard_nodes(shard: pa.Table) -> pa.Table:
    """Nodes of one shard with their sums; ``node`` names those that other shards may have too."""
    shard = shard.sort_by("key")
    keys, n = shard.column("key").to_pylist(), shard.column("n").to_numpy()
    low, ends = shard.column("low").fill_null(0).to_numpy(), shard.column("ends").to_pylist()
    ids, first, sizes = turn_ids(keys)
    trie = DoubleArray(ids, first)
    slots = len(trie.check)
    count, least = np.zeros(slots, np.int64), np.full(slots, np.iinfo(np.int64).max)
    text, depth, end = np.zeros(slots, np.int64), np.zeros(slots, np.int64), np.full(slots, -1)
    counted, levels, edge = np.zeros(slots, bool), [], {}
    before = np.flatnonzero(n == 0)  # the last string of the shard before, if there is one
    members = np.flatnonzero(n)
    paths = {int(members[0]): hashlib.md5(), int(members[-1]): hashlib.md5()}
    for level, (rows, state) in enumerate(trie.walk()):
        np.add.at(count, state, n[rows])
        real = n[rows] > 0
        np.minimum.at(least, state[real], low[rows[real]])
        counted[state[np.isin(rows, before)]] = True
        levels.append(np.unique(state))
        depth[state] = level
        if level:
            text[state] = sizes[ids[first[rows] + level - 1]]
        stop = first[rows + 1] - first[rows] == level
        end[state[stop & real]] = rows[stop & real]
        for row, digest in paths.items():
            at = np.searchsorted(rows, row)
            if at < len(rows) and rows[at] == row:
                if level:
                    digest.update(keys[row][(level - 1) * UNIT : level * UNIT])
                edge[int(state[at])] = digest.digest()
        for row in before[np.isin(before, rows[stop])]:
            last = int(state[np.searchsorted(rows, row)])
    children, leaves, own_children = (np.zeros(slots, np.int64) for _ in range(3))
    saved = count * text - np.where(counted, 0, text)
    levels = [level[count[level] > 0] for level in levels]
    for level in reversed(levels):
        leaves[level] += children[level] == 0
        if len(before) and last in level:
            leaves[last] -= 1  # it counted as a leaf until these strings went on from it
        if level is levels[0]:
            break
        parent = trie.check[level]
        np.add.at(children, parent, 1)
        np.add.at(own_children, parent, ~counted[level])
        np.add.at(leaves, parent, leaves[level])
        np.add.at(saved, parent, saved[level])
    nodes = np.concatenate(levels)
    parent = np.maximum(trie.check[nodes], 0)
    shared = [edge.get(p) if s else None for p, s in zip(parent.tolist(), nodes.tolist())]
    known = np.array([s is None for s in shared]) & (nodes > 0)
    columns = [
        pa.array([edge.get(s) for s in nodes.tolist()], pa.binary()),
        pa.array(shared, pa.binary()),
        pa.array(least[nodes]),
        pa.array(depth[nodes]),
        pa.array(least[parent], mask=~known),
        *(pa.array(sums[nodes]) for sums in (count, own_children, leaves, saved)),
        pa.array([ends[row] if row >= 0 else None for row in end[nodes].tolist()], pa.string()),
    ]
    return pa.table(columns, names=[column.split()[0] for column in NODE.split(", ")])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one on, with what it shares.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in
    ascending order, null first; turns with equal numbers all count, in an
    order that depends only on their content. A null role or text is empty. Rows without a
    ``conv_id`` are left out, and so are other columns. ``conversations`` may name
    further ``conv_id`` that have no turns. Without conversations there are no nodes.
    The turns of one conversation must fit in a task as 16 bytes each.

    Returns one row per node: ``conv_id``, the smallest conversation that begins
    so; ``depth``, its number of turns; ``parent_conv_id``; ``n_convs`` that
    begin so; ``n_children``; ``n_leaves`` below it; ``saved_tokens``, the
    characters of repeated turns that a cache of the subtree saves; ``ends_sha256``
    of the ids of the conversations that end there, ascending, joined by commas.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    unit = F.unhex(F.concat(F.substring(digest, 1, 2 * UNIT - 8), F.lpad(F.hex(F.length(text)), 8, "0")))
    units = turns.select(F.col("conv_id").cast("long").alias("conv"), "turn", unit.alias("unit"))
    if conversations is not None:
        nothing = [F.lit(None).cast(units.schema[c].dataType).alias(c) for c in ("turn", "unit")]
        units = units.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv"), *nothing))
    folder = fresh_dir(spark, "prefix-tries")
    ordered = units.where("conv is not null").repartitionByRange("conv").sortWithinPartitions("conv", "turn", "unit")
    ordered.select("conv", "unit").mapInArrow(runs, RUN).write.parquet(f"{folder}/runs")
    found = spark.read.parquet(f"{folder}/runs")

    n_turns = found.agg(F.sum(F.length("key")) / UNIT).first()[0] or 0
    n_shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(n_turns // SHARD_TURNS) + 1)
    dealt = found.repartitionByRange(n_shards, "key").sortWithinPartitions("key", "low").select(F.spark_partition_id().alias("part"), "*")
    dealt.mapInArrow(distinct_strings, STRING).write.parquet(f"{folder}/strings")
    strings = spark.read.schema(STRING).parquet(f"{folder}/strings")

    # One row per shard, whatever the number of conversations.
    last = strings.groupBy("part").agg(F.max("key").alias("key"))
    last = last.select(F.lead("part").over(Window.orderBy("part")).alias("part"), "key").where("part is not null")
    last = last.select("part", "key", F.lit(None).cast("long").alias("low"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("string").alias("ends"))
    strings.unionByName(last).groupBy("part").applyInArrow(shard_nodes, NODE).write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(NODE).parquet(f"{folder}/nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *sums,
        F.max("ends_sha256").alias("ends_sha256"),
    )
    every = nodes.where("node is null").unionByName(shared)
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    below = every.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("found"))
    out = every.where("parent is null").unionByName(below.select(*every.columns))
    return out.drop("node", "parent").fillna({"ends_sha256": NOBODY})
