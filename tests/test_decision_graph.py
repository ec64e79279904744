"""Decision levels and their order on a small hand-worked dialogue graph."""

from __future__ import annotations

import pandas as pd

from learnlytics.operators import decisions
from learnlytics.operators.scenarios import SHRED_SCHEMA, Scenario

# Edges as source-target:type; 4 is not a decision.
EDGES = ["1-2:4", "2-3:3", "2-4:1", "3-5:3", "3-6:2", "4-5:3", "4-6:2", "5-7:4", "6-7:4"]


def _scenario(spark, edges):
    rows = []
    for i, e in enumerate(edges):
        rel, typ = e.split(":")
        src, dst = (int(x) for x in rel.split("-"))
        row = {f.name: None for f in SHRED_SCHEMA.fields}
        row.update(simid=1, simname="Graph", edge_ord=i, src=src, dst=dst, relationid=rel, relationtype=int(typ),
                   x=0.0, y=float(dst), performancebranch=0)
        rows.append(tuple(row[f.name] for f in SHRED_SCHEMA.fields))
    return Scenario(None, spark.createDataFrame(rows, SHRED_SCHEMA))


def _levels(spark, edges):
    sc = _scenario(spark, edges)
    groups = {r["decision_level"] for r in decisions.decision_level_groups(sc).collect()}
    order = {r["decision_level"]: r["decision_level_num"] for r in decisions.decision_level_order(sc).collect()}
    return groups, order


def test_two_levels_in_order(spark):
    groups, order = _levels(spark, EDGES)
    assert groups == {"[2] --> [3, 4]", "[3, 4] --> [5, 6]"}
    assert order == {"[2] --> [3, 4]": 1, "[3, 4] --> [5, 6]": 2}


def test_a_cycle_changes_nothing(spark):
    assert _levels(spark, EDGES + ["6-2:4"]) == _levels(spark, EDGES)


def test_graph_depths_stop_on_cycles():
    edges = pd.DataFrame({"simid": [1, 1, 1, 1], "src": [1, 2, 3, 9], "dst": [2, 3, 2, 9]})
    got = decisions._graph_depths(edges).set_index("node")["depth"].to_dict()
    assert got == {1: 0, 2: 1, 3: 2}
