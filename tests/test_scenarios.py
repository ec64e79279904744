"""Scenario documents and the decisions made in them, on four small documents written for these tests.

Sim 1 has one decision with two answers, sim 2 names its sections the other
way, sim 3 is cut off, and sim 4 has no edges.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from learnlytics.operators import decisions, scenarios
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables

DOCUMENTS = {
    1: """<scenario><info><description><name> Talk </name></description><section refId="s1" name="Opening"/></info>
        <element id="1" x="0" y="0"><dialog><statement>Start</statement></dialog>
          <link id="source-a" ref="2" type="3"><behavior refId="b1">Listens</behavior>
            <skill><score refId="11" label=" Listening " value="2"/></skill></link>
          <link id="source-b" ref="3" type="1"><behavior refId="b2">Interrupts</behavior><consequence>Mistrust</consequence></link>
        </element>
        <element id="2" x="1" y="5"><dialog><statement>Ask</statement><sections><section refId="s1"/></sections></dialog></element>
        <element id="3" x="2" y="5"><dialog><statement>Cut off</statement></dialog></element></scenario>""",
    2: """<scenario><info><description><simulation><name>Other</name></simulation></description><section ref="s9" id="Closing"/></info>
        <element id="7"><link id="source-c" ref="8" type="4"/></element>
        <element id="8"><dialog><statement>Bye</statement><sections><section refId="s9"/></sections></dialog></element></scenario>""",
    3: "<scenario><element id=",
    4: "<scenario/>",
}
DAY = dt.datetime(2024, 1, 2, 9)

# id, logid, simid, userid, relationid, minutes after nine; the first row landed twice
TAKEN = [
    (1, 1, 1, 1, "1-2", 1),
    (1, 1, 1, 1, "1-2", 1),
    (3, 2, 1, 2, "1-3", 1),
    (2, 2, 1, 2, "1-2", 2),
    (4, 2, 1, 2, "9-9", 3),
    (5, 9, 3, 1, "1-2", 1),
    (6, 9, 4, 1, "1-2", 1),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("scenario-lake")

    def write(table, **columns):
        pq.write_table(pa.table(columns), root / f"{table}.parquet")

    write("scenario_docs", simid=list(DOCUMENTS), xml=list(DOCUMENTS.values()))
    write("simulation", simid=[1, 2, 3, 4], name=["Talk", "Other", "Broken", "Empty"], fileUrl=pa.nulls(4, pa.string()))
    write("score", scoreid=[11], simid=[1], orderid=[1], label=["Listening"], bench=[70.0], hidden=[0])
    write("users", userid=[1, 2], uid=["a", "b"], roleid=[1, 1], groupid=[1, 1])
    write(
        "user_sim_log",
        **{"logid": [1, 2], "simid": [1, 1], "userid": [1, 2], "start": [DAY] * 2, "end": [DAY + dt.timedelta(hours=1)] * 2},
        **{"duration": [3600] * 2, "complete": [b"\x01"] * 2, "pass": [b"\x01"] * 2, "assess": [0] * 2},
        **{"languageid": [1] * 2, "dt": [DAY.date()] * 2},
    )
    ids, logs, sims, users, relations, minutes = map(list, zip(*TAKEN))
    ends = [DAY + dt.timedelta(minutes=m) for m in minutes]
    write(
        "user_dialogue_log",
        **{"id": ids, "logid": logs, "simid": sims, "userid": users, "relationid": relations, "relationType": [3] * len(ids), "end": ends},
    )
    return Tables(spark, str(root))


@pytest.fixture(scope="module")
def scenario(tables):
    return scenarios.Scenario(tables)


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_documents_become_edges_and_broken_ones_are_set_aside(scenario):
    edges = scenarios.shred_scenario_docs(scenario)
    assert _rows(edges, "simid", "simname", "relationid", "relationtype", "section", "choice") == {
        (1, "Talk", "1-2", 3, "Opening", "Ask"),
        (1, "Talk", "1-3", 1, None, "Cut off"),
        (2, "Other", "7-8", 4, "Closing", "Bye"),
    }
    assert _rows(scenario.quarantine, "simid") == {(3,)}
    assert _rows(scenarios.scenario_edge_skills(scenario), "relationid", "skillid", "skillname", "skillscore") == {
        ("1-2", 11, "Listening", 2.0),
        ("1-3", None, None, None),
        ("7-8", None, None, None),
    }


def test_dialogue_log_is_flagged_against_parsed_documents(tables, scenario):
    log = scenarios.clean_dialogue_log(tables, scenario)
    assert log.count() == 6
    assert _rows(log, "id", "known_edge", "doc_relationtype") == {
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 1),
        (4, 0, None),
        (5, None, None),
        (6, 0, None),
    }


def test_behaviours_count_learners(tables, scenario):
    counts = scenarios.behavior_counts(tables, Scope(), scenario)
    assert _rows(counts, "behavior", "consequence", "decisiontype", "n", "total", "pct") == {
        ("Listens", None, "Optimal", 2, 2, 100.0),
        ("Interrupts", "Mistrust", "Critical", 1, 2, 50.0),
    }


def test_the_last_choice_at_a_level_counts(tables, scenario):
    level = "[1] --> [2, 3]"
    choices = decisions.decision_level_choices(tables, Scope(), scenario)
    assert _rows(choices, "decision_level", "choice", "attempt", "n", "total_decision") == {
        (level, "Ask", "First Attempt", 2, 2),
        (level, "Ask", "Last Attempt", 0, 0),
    }
    skills = decisions.level_skills(tables, Scope(), scenario)
    assert {(r["decision_level"], *r["skills"]) for r in skills.collect() if r["simid"] == 1} == {(level, "Listening")}


@pytest.fixture(scope="module")
def untold(spark, tables, tmp_path_factory):
    """The same lake with another document: sections out of order, and one answer leads to a node without text."""
    document = """<scenario><info><description><name>Untold</name></description><section refId="s1" name="End"/><section refId="s2" name="Start"/></info>
        <element id="1"><link id="source-a" ref="2" type="4"/></element>
        <element id="2" y="9"><dialog><response>Well?</response><sections><section refId="s1"/></sections></dialog>
          <link id="source-b" ref="4" type="3"><skill><score refId="5" label="Listening"/><score refId="4" label="Own"/></skill></link>
          <link id="source-c" ref="5" type="3"/></element>
        <element id="4" y="2"><dialog><statement>Say</statement><sections><section refId="s2"/></sections></dialog>
          <link id="source-d" ref="2" type="1"/><link id="source-e" ref="5" type="1"/></element>
        <element id="5" y="3"/></scenario>"""
    root = tmp_path_factory.mktemp("untold")
    pq.write_table(pa.table({"simid": [1], "xml": [document]}), root / "scenario_docs.parquet")
    for name in ("simulation", "users", "user_sim_log"):
        tables.raw(name).write.parquet(f"{root}/{name}.parquet")
    pq.write_table(
        pa.table({"scoreid": [11, 12], "simid": [1, 1], "orderid": [2, 1], "label": ["Listening", "\u200bOwn "], "bench": [70.0, 1.0], "hidden": [0, 1]}),
        root / "score.parquet",
    )
    pq.write_table(pa.table({"uid": [" A"], "region": ["N"], "region_ord": [1], "department": ["d"], "tenure": ["t"], "tenure_ord": [1]}), root / "roster.parquet")
    taken = {"id": [1, 2], "logid": [1, 2], "simid": [1, 1], "userid": [1, 2], "relationid": ["2-4", "2-5"], "relationType": [3, 3]}
    pq.write_table(pa.table({**taken, "end": [DAY, DAY]}), root / "user_dialogue_log.parquet")
    return Tables(spark, str(root))


def test_choices_without_text_are_counted(untold):
    scenario, level = scenarios.Scenario(untold), "[2] --> [4, 5]"
    choices = decisions.decision_level_choices(untold, Scope(), scenario, {level: "Own prompt"}).where("attempt = 'First Attempt'")
    assert _rows(choices, "decision_level", "scenario", "choice", "choice_num", "n", "pct") == {
        (level, "Own prompt", "Say", 1, 1, 50.0),
        (level, "Own prompt", None, 2, 1, 50.0),
    }
    summary = decisions.demographic_decisions(untold, Scope(), scenario)
    assert _rows(summary.where("attempt = 'First Attempt'"), "region", "choice_num", "_n", "_denom") == {("N", 1, 1, 1)}
    shares = decisions.slice_decision_shares(summary, by="region", buckets=(("N",),))
    assert _rows(shares.where("attempt = 'First Attempt'"), "choice_num", "_n", "_denom", "_pct") == {(1, 1, 1, 100.0)}


def test_levels_are_numbered_by_section_then_depth(untold):
    scenario = scenarios.Scenario(untold)
    catalog = decisions.decision_catalog(scenario)
    assert _rows(catalog, "sectionid", "section", "decision_level_num", "decision_level") == {
        (1, "Start", 1, "[4] --> [2, 5]"),
        (2, "End", 2, "[2] --> [4, 5]"),
    }
    edges = scenarios.dialogue_edges(scenario)
    assert _rows(edges, "relationid", "decisiontype", "decision_node") == {
        ("1-2", None, 0), ("2-4", "Optimal", 1), ("2-5", "Optimal", 1), ("4-2", "Critical", 1), ("4-5", "Critical", 1)
    }


def test_hidden_skills_of_a_level(untold):
    scenario = scenarios.Scenario(untold)
    skills = lambda **options: {r["decision_level"]: r["skills"] for r in decisions.level_skills(untold, Scope(), scenario, **options).collect()}
    assert skills() == {"[2] --> [4, 5]": ["Own", "Listening"], "[4] --> [2, 5]": []}
    assert skills(show_hidden=False)["[2] --> [4, 5]"] == ["Listening"]


def test_only_learners_on_the_roster(untold):
    from learnlytics.operators.catalog import eligible_learners

    assert _rows(eligible_learners(untold, Scope(roster_only=True)), "userid") == {(1,)}
    assert _rows(eligible_learners(untold, Scope(roster_only=True, uids=("b",))), "userid") == {(2,)}


def test_outcomes_of_choices(tables, scenario):
    """Learner 2 chose the worse answer, and took the better one before it."""
    from learnlytics.operators.dialogue_flow import choice_outcomes

    log = tables.raw("user_dialogue_log")
    assert choice_outcomes(tables, scenario).where("simid = 1 and source = 1").count() == 0  # all ended at the same answer
    other = Tables(tables.spark, tables.root)
    other._cache["user_dialogue_log"] = log.where("id <> 2")
    assert _rows(choice_outcomes(other, scenario), "source", "target", "choice", "n", "pct_passed", "n_other", "diff") == {
        (1, 2, "Ask", 1, 100.0, 1, 0.0),
        (1, 3, "Cut off", 1, 100.0, 1, 0.0),
    }
