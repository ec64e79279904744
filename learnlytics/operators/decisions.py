"""Decision levels of the dialogue graphs, and the choices learners make at them.

A decision level groups the decision nodes that pose the same question: nodes
sharing a child and (when the node has parents) a parent. Levels are ordered by
breadth-first depth from the graph's entry nodes. Both run as Spark jobs over
all sims at once: grouping is a pair of self-joins keyed by (simid, node), and
the search is one grouped pandas step per sim's graph. The graphs come from the scenario
documents, one per sim, so these frames stay small and are broadcast into the
joins against the (large) dialogue log.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.functions.columns import pct, ratio, skill_label
from learnlytics.operators.catalog import map_simid
from learnlytics.operators.cohort import completion_cohort, first_last_attempts
from learnlytics.operators.demographics import DIMENSIONS, learner_demographics, slice_summary
from learnlytics.operators.frames import with_spine
from learnlytics.operators.scenarios import Scenario, decision_type, dialogue_edges
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables
from learnlytics.session import work_dir


def _label(members, children):
    def part(arr):
        return F.concat(F.lit("["), F.array_join(F.transform(F.array_sort(arr), lambda x: x.cast("string")), ", "), F.lit("]"))

    return F.concat(part(members), F.lit(" --> "), part(children))


def level_members(sc: Scenario) -> DataFrame:
    """(simid, decision_level, member, children, members) for every level, one row per member."""
    return sc.shared("level_members", lambda: _level_members(sc))


def _level_members(sc: Scenario) -> DataFrame:
    de = dialogue_edges(sc)
    kids = de.filter(F.col("relationtype").between(1, 3)).select("simid", F.col("src").alias("v"), F.col("dst").alias("c")).distinct()
    parents = de.select("simid", F.col("dst").alias("v"), F.col("src").alias("p")).distinct()
    a, b = kids.alias("a"), kids.alias("b")
    share_child = a.join(b, ["simid", "c"]).select("simid", F.col("a.v").alias("v"), F.col("b.v").alias("u")).distinct()
    pa, pb = parents.alias("pa"), parents.alias("pb")
    share_parent = (
        pa.join(pb, ["simid", "p"]).select("simid", F.col("pa.v").alias("v"), F.col("pb.v").alias("u")).distinct()
    ).withColumn("_sp", F.lit(True))
    has_parent = parents.select("simid", "v").distinct().withColumn("_hp", F.lit(True))
    cand = share_child.join(share_parent, ["simid", "v", "u"], "left").join(has_parent, ["simid", "v"], "left")
    group = cand.filter(F.col("_hp").isNull() | F.col("_sp").isNotNull()).select("simid", "v", "u")
    child_sets = group.join(kids.withColumnRenamed("v", "u"), ["simid", "u"]).groupBy("simid", "v").agg(
        F.array_sort(F.collect_set("c")).alias("children")
    )
    by_level = group.join(child_sets, ["simid", "v"]).groupBy("simid", "children").agg(
        F.array_sort(F.collect_set("u")).alias("members")
    )
    levels = by_level.withColumn("decision_level", _label(F.col("members"), F.col("children")))
    node_level = child_sets.join(levels.select("simid", "children", "decision_level"), ["simid", "children"])
    return node_level.select("simid", F.col("v").alias("member"), "decision_level", "children").join(
        levels.select("simid", "decision_level", "members"), ["simid", "decision_level"]
    )


def decision_level_groups(sc: Scenario) -> DataFrame:
    """One row per sim and decision node with its level label and performance-branch flag."""
    return sc.shared("decision_level_groups", lambda: _decision_level_groups(sc))


def _decision_level_groups(sc: Scenario) -> DataFrame:
    nodes = level_members(sc)
    flags = sc.edges.filter(F.col("src").isNotNull()).groupBy("simid", F.col("src").alias("m")).agg(
        F.max("performancebranch").alias("pb")
    )
    members = nodes.select("simid", "decision_level", F.explode("members").alias("m")).distinct()
    lvl_flag = members.join(flags, ["simid", "m"], "left").groupBy("simid", "decision_level").agg(
        F.max(F.coalesce(F.col("pb"), F.lit(0))).alias("performancebranch")
    )
    return nodes.join(lvl_flag, ["simid", "decision_level"]).select(
        "simid",
        F.col("member").alias("dialogueid"),
        "decision_level",
        F.col("performancebranch").cast("int"),
    )


def _graph_depths(edges: pd.DataFrame) -> pd.DataFrame:
    """Breadth-first depth of every node reachable from the entry nodes of one sim's graph."""
    simid = edges["simid"].iloc[0]
    nexts: dict = {}
    for a, b in zip(edges["src"], edges["dst"]):
        nexts.setdefault(a, set()).add(b)
    targets = set(edges["dst"])
    nodes = set(edges["src"]) | targets
    frontier = sorted(nodes - targets)
    depth = {n: 0 for n in frontier}
    level = 0
    while frontier:
        level += 1
        reached = []
        for n in frontier:
            for m in nexts.get(n, ()):
                if m not in depth:
                    depth[m] = level
                    reached.append(m)
        frontier = reached
    return pd.DataFrame({"simid": simid, "node": list(depth), "depth": list(depth.values())}).astype(
        {"simid": "int64", "node": "int64", "depth": "int32"}
    )


DEPTH_SCHEMA = T.StructType(
    [T.StructField("simid", T.LongType()), T.StructField("node", T.LongType()), T.StructField("depth", T.IntegerType())]
)


def node_depths(sc: Scenario) -> DataFrame:
    """Fewest edges from any entry node (no incoming edge) to each reachable node.

    One sim's graph is the edge list of its single scenario document, so the
    search runs per sim in one grouped pandas step: a group holds one
    document's edges (bounded by the document, not by learner activity), and
    all sims are searched in one job instead of one job per search wave.
    Cycles stop the search; nodes only reachable through a cycle from no
    entry node get no depth.
    """
    de = dialogue_edges(sc).select("simid", F.col("src").cast("bigint"), F.col("dst").cast("bigint"))
    de = de.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    return sc.shared("node_depths", lambda: de.groupBy("simid").applyInPandas(_graph_depths, DEPTH_SCHEMA))


def decision_level_order(sc: Scenario) -> DataFrame:
    """Dense rank of each level's least member depth; unreachable levels get null."""
    return sc.shared("decision_level_order", lambda: _decision_level_order(sc))


def _decision_level_order(sc: Scenario) -> DataFrame:
    members = level_members(sc).select("simid", "decision_level", F.explode("members").alias("node")).distinct()
    depths = node_depths(sc)
    d = members.join(depths, ["simid", "node"], "left").groupBy("simid", "decision_level").agg(F.min("depth").alias("d"))
    ranked = d.withColumn(
        "decision_level_num",
        F.when(F.col("d").isNotNull(), F.dense_rank().over(Window.partitionBy("simid").orderBy(F.col("d").asc_nulls_last()))),
    )
    return ranked.select("simid", "decision_level", F.col("decision_level_num").cast("int"))


def _node_info(sc: Scenario) -> DataFrame:
    """Per target node: section, y and response text, from any edge into it."""
    e = sc.edges.filter(F.col("dst").isNotNull())
    return e.groupBy("simid", F.col("dst").alias("node")).agg(
        F.min_by(F.struct("section", "y", "result"), "edge_ord").alias("info"),
        F.max(F.when(F.col("relationtype").between(1, 3), F.col("relationtype"))).alias("best_in"),
    ).select("simid", "node", "info.*", "best_in")


def decision_catalog(sc: Scenario, manual_levels: Mapping[str, str] | None = None) -> DataFrame:
    """Ordered levels with sections, prompts and numbered choices (see ``_decision_catalog``)."""
    if manual_levels:
        return _decision_catalog(sc, manual_levels)
    return sc.shared("decision_catalog", lambda: _decision_catalog(sc))


def _decision_catalog(sc: Scenario, manual_levels: Mapping[str, str] | None = None) -> DataFrame:
    """Ordered levels with sections, prompts and numbered choices.

    Levels with a single node and a single exit are not decisions and are
    dropped. Sections are numbered by their smallest ``y``; levels are
    renumbered by section, then by depth. The prompt is the response text of the member
    reached by the best incoming edge, else "Decision Level #n". Distinct
    choice texts are numbered per level and decision type in document order.
    ``manual_levels`` relabels prompts by level label, without renumbering.
    """
    lm = level_members(sc)
    groups = decision_level_groups(sc).select("simid", "decision_level", "performancebranch").distinct()
    order = decision_level_order(sc)
    levels = lm.select("simid", "decision_level", "members", "children").distinct()
    levels = levels.filter(~((F.size("members") == 1) & (F.size("children") == 1)))
    members = levels.select("simid", "decision_level", F.explode("members").alias("node"))
    info = _node_info(sc)
    mi = members.join(info, ["simid", "node"], "left")
    lvl = mi.groupBy("simid", "decision_level").agg(
        F.min_by("section", F.struct(F.col("y").isNull(), "y", "node")).alias("section"),
        F.min("y").alias("y"),
        F.max_by("result", F.struct(F.coalesce("best_in", F.lit(0)), -F.col("node"))).alias("prompt"),
    )
    lvl = lvl.join(order, ["simid", "decision_level"], "left").join(groups, ["simid", "decision_level"], "left")
    sim_w = Window.partitionBy("simid")
    sec_y = lvl.groupBy("simid", "section").agg(F.min("y").alias("sy"))
    sec_y = sec_y.withColumn("sectionid", F.dense_rank().over(sim_w.orderBy(F.col("sy").asc_nulls_last(), "section")))
    numbered = sec_y.select("simid", F.col("section").alias("of_section"), "sectionid")
    lvl = lvl.join(numbered.withColumnRenamed("simid", "of_sim"), (F.col("simid") == F.col("of_sim")) & F.col("section").eqNullSafe(F.col("of_section")))
    place = ("sectionid", F.col("decision_level_num").asc_nulls_last(), F.col("y").asc_nulls_last(), "decision_level")
    lvl = lvl.drop("of_sim", "of_section").withColumn("decision_level_num", F.dense_rank().over(sim_w.orderBy(*place)))
    prompt = F.coalesce(F.col("prompt"), F.concat(F.lit("Decision Level #"), F.col("decision_level_num").cast("string")))
    if manual_levels:
        pairs = []
        for k, v in manual_levels.items():
            pairs += [F.lit(k), F.lit(v)]
        prompt = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col("decision_level")), prompt)
    lvl = lvl.withColumn("scenario", prompt)
    out_edges = sc.edges.filter(F.col("relationtype").between(1, 3)).select(
        "simid", F.col("src").alias("node"), "relationid", "relationtype", "choice", "feedback", "coaching", "edge_ord"
    )
    rows = members.join(out_edges, ["simid", "node"]).join(lvl, ["simid", "decision_level"])
    # Windows take missing texts as equal, so a choice without text has a number like any other.
    kind = ["simid", "decision_level", "relationtype"]
    rows = rows.withColumn("first_ord", F.min("edge_ord").over(Window.partitionBy(*kind, "choice")))
    rows = rows.withColumn("choice_num", F.dense_rank().over(Window.partitionBy(*kind).orderBy("first_ord")))
    return rows.select(
        "simid",
        F.col("sectionid").cast("int"),
        "section",
        F.col("decision_level_num").cast("int"),
        "scenario",
        "decision_level",
        "relationid",
        "relationtype",
        decision_type(F.col("relationtype")).alias("decisiontype"),
        F.col("choice_num").cast("int"),
        "choice",
        "feedback",
        "coaching",
        F.coalesce(F.col("performancebranch"), F.lit(0)).cast("int").alias("performancebranch"),
    )


CHOICE_KEY = ["simid", "decision_level", "relationtype", "choice_num"]
ATTEMPT_LABELS = (("First Attempt",), ("Last Attempt",))


def _decision_order(end, row_id):
    """One number that orders decisions by end, then id; decisions without an end come first.

    ``end`` is read off its own clock, so the session's time zone has no say.
    A single fixed-width number lets ``max_by`` run as a hash aggregate.
    """
    days = F.datediff(F.to_date(end), F.lit("1970-01-01").cast("date")).cast("bigint")
    minutes = (days * 24 + F.hour(end)) * 60 + F.minute(end)
    micros = minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), end) * 1_000_000).cast("bigint")
    whole = F.coalesce(micros, F.lit(-(10**17))).cast("decimal(18,0)")
    return (whole * F.lit(Decimal(10**19)) + row_id.cast("decimal(19,0)")).cast("decimal(38,0)")


def last_choices(t: Tables, scope: Scope, catalog: DataFrame, fl: DataFrame | None = None) -> DataFrame:
    """Each first/last completed attempt's last choice at every level it reached.

    Columns: simid, userid, label, decision_level, relationtype, choice_num.
    Performance-branch levels are left out. ``fl`` (first/last attempts) may be
    passed in so a caller that also needs it computes the cohort once.
    """
    if fl is None:
        fl = first_last_attempts(t, scope)
    fl = fl.select("logid", "userid", "label")
    # Rows landed twice are identical copies and cannot change a max_by, so
    # the largest table is not shuffled a second time to de-duplicate it.
    log = t.raw("user_dialogue_log").select(
        "logid", map_simid(F.col("simid"), scope).alias("simid"), "relationid", _decision_order(F.col("end"), F.col("id")).alias("at")
    )
    cat = t.small(catalog.filter(F.col("performancebranch") == 0).select("simid", "relationid", *CHOICE_KEY[1:]).distinct())
    # The broadcast catalogue drops rows that are no decisions before the log is shuffled.
    rows = log.join(cat, ["simid", "relationid"]).join(fl, "logid")
    # Both picks come from the row with the greatest order, which is unique to its id.
    return rows.groupBy("logid", "simid", "userid", "label", "decision_level").agg(
        F.max_by("relationtype", "at").alias("relationtype"), F.max_by("choice_num", "at").alias("choice_num")
    ).drop("logid")


def _usual_choices(t: Tables, scope: Scope, catalog: DataFrame) -> DataFrame:
    """``last_choices`` for the levels as the documents give them, which several metrics of a report count."""
    return t.share(("last_choices", scope), lambda: last_choices(t, scope, catalog))


def decision_level_choices(
    t: Tables, scope: Scope, sc: Scenario, manual_levels: Mapping[str, str] | None = None
) -> DataFrame:
    """Share of learners making each choice at each level, on first and last completions.

    ``manual_levels`` gives levels prompts of the author's choice, as in ``decision_catalog``.
    """
    # The catalogue is bounded by the scenario documents and stored once.
    catalog = decision_catalog(sc, manual_levels)
    fl = first_last_attempts(t, scope).select("logid", "simid", "userid", "label")
    usual = manual_levels is None
    choices = _usual_choices(t, scope, catalog) if usual else last_choices(t, scope, catalog, fl)
    # Every completion-cohort learner has exactly one first attempt, so the
    # learner count per sim is the first-attempt count: no second cohort pass.
    total_attempt = fl.groupBy("simid", "label").agg(F.count(F.lit(1)).alias("total_attempt"))
    total_sim = total_attempt.filter(F.col("label") == "First Attempt").select(
        "simid", F.col("total_attempt").alias("total_sim")
    )
    n = choices.groupBy("label", *CHOICE_KEY).agg(F.count(F.lit(1)).alias("n"))
    # One choice per attempt and level reached: a level's total is the sum of its choice counts.
    total_decision = n.groupBy("simid", "label", "decision_level").agg(F.sum("n").alias("total_decision"))
    spine = with_spine(n.select(*CHOICE_KEY).distinct(), ATTEMPT_LABELS, ("label",))
    out = spine.join(n, ["label", *CHOICE_KEY], "left").join(total_decision, ["simid", "label", "decision_level"], "left")
    out = out.join(total_attempt, ["simid", "label"], "left").join(total_sim, "simid", "left")
    for c in ("n", "total_decision", "total_attempt", "total_sim"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    info = catalog.groupBy(*CHOICE_KEY).agg(
        F.first("sectionid").alias("sectionid"),
        F.first("section").alias("section"),
        F.first("decision_level_num").alias("decision_level_num"),
        F.first("scenario").alias("scenario"),
        F.first("decisiontype").alias("decisiontype"),
        F.min_by("choice", "relationid").alias("choice"),
        F.min_by("feedback", "relationid").alias("feedback"),
        F.min_by("coaching", "relationid").alias("coaching"),
    )
    out = out.join(t.small(info), CHOICE_KEY)
    return out.select(
        "simid",
        "sectionid",
        "section",
        "decision_level_num",
        "scenario",
        "decision_level",
        "decisiontype",
        "choice_num",
        "choice",
        F.coalesce(F.col("feedback"), F.lit("-")).alias("feedback"),
        F.coalesce(F.col("coaching"), F.lit("-")).alias("coaching"),
        F.col("label").alias("attempt"),
        (F.lit(4) - F.col("relationtype")).cast("int").alias("decision_ord"),
        "n",
        "total_sim",
        "total_attempt",
        "total_decision",
        pct("n", "total_decision").alias("pct"),
        ratio("total_decision", "total_attempt").alias("rect_height"),
    )


def level_skills(t: Tables, scope: Scope, sc: Scenario, show_hidden: bool = True) -> DataFrame:
    """Names of the skills that each level's decision edges test: catalogue order, then skills that only the document has.

    Without ``show_hidden``, only catalogue skills that aren't hidden are listed.
    """
    lm = level_members(sc)
    levels = lm.select("simid", "decision_level").distinct()
    members = lm.select("simid", "decision_level", F.explode("members").alias("src")).distinct()
    edges = sc.edges.filter(F.col("relationtype").between(1, 3)).select("simid", "src", F.explode("skills").alias("s"))
    skills = members.join(edges, ["simid", "src"]).select(
        "simid", "decision_level", F.col("s.skillid").alias("skillid"), skill_label(F.col("s.skillname")).alias("skillname")
    ).filter(F.col("skillname").isNotNull())
    known = t.dim("score").groupBy(map_simid(F.col("simid"), scope).alias("simid"), skill_label(F.col("label")).alias("skillname")).agg(
        F.min("orderid").alias("orderid"), F.min(F.coalesce("hidden", F.lit(0))).alias("hidden"), F.lit(True).alias("known")
    )
    keyed = skills.join(t.small(known), ["simid", "skillname"], "left")
    if not show_hidden:
        keyed = keyed.filter(F.col("known") & (F.col("hidden") != 1))
    per_name = keyed.groupBy("simid", "decision_level", "skillname").agg(
        F.max("known").alias("known"), F.min("orderid").alias("orderid"), F.min("skillid").alias("skillid")
    )
    by_id = F.when(F.col("known").isNull(), F.col("skillid"))
    place = F.struct(F.col("known").isNull(), F.col("orderid").isNull(), "orderid", by_id.isNull(), by_id, "skillname")
    lists = per_name.groupBy("simid", "decision_level").agg(
        F.transform(F.array_sort(F.collect_list(place)), lambda x: x["skillname"]).alias("skills")
    )
    out = levels.join(lists, ["simid", "decision_level"], "left")
    return out.select("simid", "decision_level", F.coalesce(F.col("skills"), F.array().cast("array<string>")).alias("skills"))


def demographic_decisions(t: Tables, scope: Scope, sc: Scenario) -> DataFrame:
    """Choice counts per level and demographic combination, with one summable denominator per level.

    ``_n`` counts learners making a choice; zero-filled across first and last
    attempts for every choice seen in the combination. ``_denom`` (learners who
    reached the level) sits on the first choice row of each level and is 0 on
    the others, so sums over any slice stay exact.
    """
    # The catalogue is bounded by the scenario documents and stored once.
    catalog = decision_catalog(sc)
    choices = _usual_choices(t, scope, catalog)
    demo = learner_demographics(t, scope).select("userid", *DIMENSIONS)
    for d in DIMENSIONS:
        demo = demo.filter(F.col(d).isNotNull())
    rows = choices.join(demo, "userid")
    keys = ["simid", *DIMENSIONS, "decision_level", "relationtype", "choice_num"]
    n = rows.groupBy("label", *keys).agg(F.count(F.lit(1)).alias("_n"))
    # One choice per attempt and level reached: a level's total is the sum of its choice counts.
    denom = n.groupBy("label", "simid", *DIMENSIONS, "decision_level").agg(F.sum("_n").alias("_d"))
    spine = with_spine(n.select(*keys).distinct(), ATTEMPT_LABELS, ("label",))
    out = spine.join(n, ["label", *keys], "left").join(denom, ["label", "simid", *DIMENSIONS, "decision_level"], "left")
    w = Window.partitionBy("label", "simid", *DIMENSIONS, "decision_level").orderBy("relationtype", "choice_num")
    first_row = F.row_number().over(w) == 1
    return out.select(
        "simid",
        *DIMENSIONS,
        F.col("label").alias("attempt"),
        "decision_level",
        "relationtype",
        "choice_num",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("_n"),
        F.when(first_row, F.coalesce(F.col("_d"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("_denom"),
    )


def slice_decision_shares(summary: DataFrame, **slice_args) -> DataFrame:
    """Re-bucket demographic decision counts and recompute each level's shares per bucket."""
    keys = ("simid", "attempt", "decision_level", "relationtype", "choice_num")
    sliced = slice_summary(summary, keys=keys, measures=("_n", "_denom"), **slice_args)
    level = Window.partitionBy("bucket", "simid", "attempt", "decision_level")
    return sliced.withColumn("_denom", F.sum("_denom").over(level).cast("bigint")).withColumn(
        "_pct", pct("_n", "_denom")
    ).withColumn("_n", F.col("_n").cast("bigint"))
