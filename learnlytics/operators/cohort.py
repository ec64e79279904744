"""Attempt cohorts and attempt numbering.

Every metric starts from the current state of each attempt, restricted to
eligible learners and scoped sims. The window filters follow one rule: the
end-of-window filter comes before the per-learner window, the start-of-window
filter after it, so a learner's true first start is never hidden.

The per-learner windows are partitioned by (simid, userid): fine-grained keys,
so a hot sim spreads over many tasks, and the later per-learner aggregations
reuse that partitioning without another shuffle. A report stores the cohorts
of its scope once (``store_cohorts``), and its metrics then read them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.columns import activity_date, end_or_start_date
from learnlytics.operators.catalog import eligible_learners, map_simid, scope_sims
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables

PAIR = ("simid", "userid")


def merged_attempts(t: Tables, scope: Scope) -> DataFrame:
    """Current attempts with absorbed sims mapped to their target; original_simid kept."""
    cur = t.current
    return cur.withColumn("original_simid", F.col("simid")).withColumn("simid", map_simid(F.col("simid"), scope))


def learner_attempts(t: Tables, scope: Scope) -> DataFrame:
    """Current attempts of eligible learners at scoped sims (merged), with durations as stored.

    Metrics of time leave out attempts whose duration was never recorded.
    """
    stored = merged_attempts(t, scope).withColumn("duration", F.col("stored_duration"))
    att = stored.join(scope_sims(t, scope), "simid", "left_semi")
    return att.join(eligible_learners(t, scope).select("userid"), "userid", "left_semi")


def activity_cohort(t: Tables, scope: Scope) -> DataFrame:
    """Attempts of learners whose first start at a sim falls in the window."""
    stored = t.kept(("activity_cohort", scope))
    if stored is not None:
        return stored
    att = learner_attempts(t, scope)
    act = activity_date(F.col("complete"), F.col("start_ts"), F.col("end_ts"))
    kept = att.filter(act <= F.lit(scope.end_date))
    first = F.min(F.to_date("start_ts")).over(Window.partitionBy(*PAIR))
    return kept.withColumn("_first", first).filter(F.col("_first") >= F.lit(scope.start_date)).drop("_first")


def completion_cohort(t: Tables, scope: Scope) -> DataFrame:
    """Completed attempts of learners whose first completed start falls in the window."""
    stored = t.kept(("completion_cohort", scope))
    if stored is not None:
        return stored
    att = learner_attempts(t, scope).filter(F.col("complete") == 1)
    kept = att.filter(end_or_start_date(F.col("start_ts"), F.col("end_ts")) <= F.lit(scope.end_date))
    first = F.min(F.to_date("start_ts")).over(Window.partitionBy(*PAIR))
    return kept.withColumn("_first", first).filter(F.col("_first") >= F.lit(scope.start_date)).drop("_first")


def by_end(desc: bool = False):
    """Attempt order by end (missing ends last), then logid."""
    if desc:
        return [F.col("end_ts").desc_nulls_first(), F.col("logid").desc()]
    return [F.col("end_ts").asc_nulls_last(), F.col("logid").asc()]


def number_attempts(cohort: DataFrame) -> DataFrame:
    """attempt, attempt_rev, n_attempts and running cum_seconds / cum_minutes.

    Attempts are ordered by end then logid; the running total uses a RANGE frame
    on end, so attempts with equal end share a value. Null durations add 0.
    """
    pair = Window.partitionBy(*PAIR)
    fwd = pair.orderBy(*by_end())
    rev = pair.orderBy(*by_end(desc=True))
    running = pair.orderBy(F.col("end_ts").asc_nulls_last()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        cohort.withColumn("attempt", F.row_number().over(fwd).cast("int"))
        .withColumn("attempt_rev", F.row_number().over(rev).cast("int"))
        .withColumn("n_attempts", F.count(F.lit(1)).over(pair).cast("int"))
        .withColumn("cum_seconds", F.sum(F.coalesce(F.col("duration"), F.lit(0))).over(running))
        .withColumn("cum_minutes", F.col("cum_seconds") / F.lit(60.0))
    )


def numbered_attempts(t: Tables, scope: Scope) -> DataFrame:
    stored = t.kept(("numbered_attempts", scope))
    return number_attempts(completion_cohort(t, scope)) if stored is None else stored


def store_cohorts(t: Tables, scope: Scope, out: str) -> None:
    """Write both cohorts and the numbered attempts of a scope once, for every metric of a report."""

    def store(*builds: Callable[[Tables, Scope], DataFrame]) -> None:
        for build in builds:
            t.keep((build.__name__, scope), build(t, scope), f"{out}/{build.__name__}")

    # The numbers need the completed attempts; the other cohort is written meanwhile.
    with ThreadPoolExecutor(1) as beside:
        activity = beside.submit(store, activity_cohort)
        store(completion_cohort, numbered_attempts)
        activity.result()


def first_last_attempts(t: Tables, scope: Scope) -> DataFrame:
    """'First Attempt' for every pair, 'Last Attempt' for pairs with two or more."""
    num = numbered_attempts(t, scope)
    return num.filter((F.col("attempt") == 1) | ((F.col("attempt_rev") == 1) & (F.col("n_attempts") >= 2))).select(
        "*", F.when(F.col("attempt") == 1, F.lit("First Attempt")).otherwise(F.lit("Last Attempt")).alias("label")
    )


def number_by_start(cohort: DataFrame) -> DataFrame:
    """Attempt numbers by start then logid, abandoned attempts included (pass metrics)."""
    w = Window.partitionBy(*PAIR).orderBy(F.col("start_ts").asc_nulls_last(), F.col("logid").asc())
    return cohort.withColumn("attempt", F.row_number().over(w).cast("int"))
