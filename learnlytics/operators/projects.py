"""Course (project) roll-ups: a project is a named, ordered set of sims.

The project map is a small frame (project, project_order, simid, sim_order),
bounded by the sim catalogue, and is broadcast into every join. Per-learner
work is keyed by (project, userid) so no single task holds a whole course.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.columns import end_or_start_date, pct
from learnlytics.operators import engagement, outcomes
from learnlytics.operators.catalog import project_map, sim_catalog
from learnlytics.operators.cohort import learner_attempts, completion_cohort
from learnlytics.functions.columns import activity_date
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables, shared


def project_members(t: Tables, scope: Scope) -> DataFrame:
    """Every (project, member sim) with simname and position in the project list."""
    pm = project_map(t, scope)
    cat = sim_catalog(t, scope).select("simid", "simname")
    return t.small(pm.join(t.small(cat), "simid"))


def _project_learners(t: Tables, scope: Scope) -> tuple[DataFrame, DataFrame]:
    """Completion-cohort (project, simid, userid) pairs, and per-project totals."""
    pm = project_members(t, scope)
    pairs = completion_cohort(t, scope).select("simid", "userid").distinct()
    in_proj = pairs.join(pm.select("project", "simid"), "simid")
    size = pm.groupBy("project").agg(F.countDistinct("simid").alias("size"))
    per = in_proj.groupBy("project", "userid").agg(F.countDistinct("simid").alias("k"))
    per = per.join(t.small(size), "project")
    totals = per.groupBy("project").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("k") == F.col("size")).alias("total_all_complete")
    )
    return in_proj, totals


@shared
def project_engagement(t: Tables, scope: Scope) -> DataFrame:
    """Learners who completed any / all sims of each project, and each sim's share."""
    pm = project_members(t, scope)
    in_proj, totals = _project_learners(t, scope)
    per_sim = in_proj.groupBy("project", "simid").agg(F.count(F.lit(1)).alias("n"))
    out = pm.join(totals, "project", "left").join(per_sim, ["project", "simid"], "left")
    for c in ("total", "total_all_complete", "n"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.select(
        "project",
        "simid",
        "simname",
        "sim_order",
        "total",
        "total_all_complete",
        pct("total_all_complete", "total").alias("pct_all_complete"),
        "n",
        pct("n", "total").alias("pct"),
    )


def project_engagement_over_time(t: Tables, scope: Scope) -> DataFrame:
    """New completers per member sim and period, plus the project's distinct completers."""
    pm = project_members(t, scope).select("project", "simid")
    eot = engagement.engagement_over_time(t, scope)
    _, totals = _project_learners(t, scope)
    out = eot.join(pm, "simid").join(totals.select("project", F.col("total").alias("complete_any_sim")), "project", "left")
    return out.select(
        "project",
        "simid",
        "simname",
        "time_freq",
        "dt",
        "dt_char",
        "n",
        "total",
        "pct",
        "n_cum",
        F.coalesce(F.col("complete_any_sim"), F.lit(0)).cast("bigint").alias("complete_any_sim"),
    )


def recent_engagement(t: Tables, scope: Scope, days: int = 7) -> DataFrame:
    """All-time project engagement next to learners who first started in the last ``days`` days.

    Recent learners: their earliest start over all the project's sims (attempts
    active by the window end) is on or after ``end - (days - 1)``, and they
    completed some project sim by the window end. ``n`` counts those who
    completed this sim.
    """
    import datetime as _dt

    recent_start = scope.end_date - _dt.timedelta(days=days - 1)
    pm = project_members(t, scope)
    att = learner_attempts(t, scope)
    att = att.filter(activity_date(F.col("complete"), F.col("start_ts"), F.col("end_ts")) <= F.lit(scope.end_date))
    done = (F.col("complete") == 1) & (end_or_start_date(F.col("start_ts"), F.col("end_ts")) <= F.lit(scope.end_date))
    per_sim = att.join(pm.select("project", "simid"), "simid").groupBy("project", "simid", "userid").agg(
        F.min(F.to_date("start_ts")).alias("first_d"), F.max(done.cast("int")).alias("done")
    )
    per = per_sim.groupBy("project", "userid").agg(F.min("first_d").alias("first_d"), F.max("done").alias("done"))
    recent = per.filter((F.col("first_d") >= F.lit(recent_start)) & (F.col("done") == 1)).select("project", "userid")
    totals = recent.groupBy("project").agg(F.count(F.lit(1)).alias("total"))
    n = (
        per_sim.filter(F.col("done") == 1)
        .join(recent, ["project", "userid"], "left_semi")
        .groupBy("project", "simid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    last = pm.join(totals, "project", "left").join(n, ["project", "simid"], "left")
    last = last.select(
        "project",
        "simid",
        "simname",
        F.lit(f"Completed (Last {days} days)").alias("period"),
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    ).withColumn("pct", pct("n", "total"))
    all_time = project_engagement(t, scope).select(
        "project", "simid", "simname", F.lit("Completed (All Time)").alias("period"), "total", "n", "pct"
    )
    return all_time.unionByName(last)


def project_skill_pass_rates(t: Tables, scope: Scope) -> DataFrame:
    """Skill pass-attempt buckets of every member sim, with the sim's place in its project."""
    members = project_members(t, scope).select("project", "simid", "sim_order")
    rates = outcomes.skill_pass_rates(t, scope).join(members, "simid")
    return rates.select(
        "project", "simid", "simname", "sim_order", "orderid", "skillname", "stat_order", "stat", "n", "total", "pct", "total_pct"
    )


def project_pass_rates(t: Tables, scope: Scope) -> DataFrame:
    """Overall pass-attempt buckets per member sim, with the sim's total pass rate."""
    pm = project_members(t, scope).select("project", "simid", "sim_order")
    pr = outcomes.overall_pass_rates(t, scope)
    total_rate = pr.groupBy("simid").agg(F.sum("pct").alias("total_pass_rate"))
    out = pr.join(pm, "simid").join(total_rate, "simid")
    return out.select(
        "project", "simid", "simname", "sim_order", "stat_order", "stat", "n", "total", "pct", "total_pass_rate"
    )


def project_time_spent(t: Tables, scope: Scope) -> DataFrame:
    pm = project_members(t, scope).select("project", "simid", "sim_order")
    ts = engagement.time_spent(t, scope).filter(F.col("stat_order") == 1)
    return ts.join(pm, "simid").select(
        "project", "simid", "simname", "sim_order", "n", "total", "pct", "avg_cum_duration"
    )


def project_practice_mode(t: Tables, scope: Scope) -> DataFrame:
    pm = project_members(t, scope).select("project", "simid", "sim_order")
    pr = engagement.practice_mode(t, scope)
    return pr.join(pm, "simid").select(
        "project", "simid", "simname", "sim_order", "total", "n", "pct", "avg_practice_duration"
    )


def shared_skills(t: Tables, scope: Scope) -> DataFrame:
    """First and last means of skill names that recur in two or more sims of a project."""
    pm = project_members(t, scope).select("project", "simid", "simname")
    sk = outcomes.skill_rows(t, scope).select("simid", "orderid", "skillname")
    one_per_sim = sk.groupBy("simid", "skillname").agg(F.min("orderid").alias("orderid"))
    in_proj = one_per_sim.join(pm, "simid")
    shared = (
        in_proj.groupBy("project", "skillname")
        .agg(F.countDistinct("simid").alias("k"))
        .filter(F.col("k") >= 2)
        .select("project", "skillname")
    )
    rows = in_proj.join(shared, ["project", "skillname"], "left_semi")
    base = outcomes.skill_baseline(t, scope).select(
        "simid", "orderid", "skillname", "attempt", "n", "avg_skillscore"
    )
    last = (
        outcomes.skill_improvement(t, scope)
        .filter(F.col("attempt") == "Last Attempt")
        .select("simid", "orderid", "skillname", "attempt", "n", "avg_skillscore")
    )
    facts = base.unionByName(last)
    out = rows.join(facts, ["simid", "orderid", "skillname"])
    return out.select("project", "simid", "simname", "skillname", "attempt", "n", "avg_skillscore")
