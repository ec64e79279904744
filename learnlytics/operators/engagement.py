"""Engagement and time metrics: who started, completed, came back, and for how long.

Every result carries ``simid, simname`` and lists every scoped sim and bucket,
zero-filled. Aggregations run in two steps, first per (sim, learner), then per
sim, each with map-side partial aggregation. Windows over the sim alone are
applied only to those small aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.calendar import grain, period_label, period_sequence, period_start
from learnlytics.functions.columns import end_or_start_date, pct, ratio
from learnlytics.operators.catalog import map_simid, sim_catalog
from learnlytics.operators.cohort import (
    activity_cohort,
    completion_cohort,
    first_last_attempts,
    numbered_attempts,
)
from learnlytics.operators.frames import partition_sum, running_sum, with_spine, zero_fill
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables, shared

ENGAGEMENT_STATS = (
    (1, "Not Completed"),
    (2, "Completed"),
    (3, "2 or more"),
    (4, "3 or more"),
    (5, "4 or more"),
)

TIME_STATS = (
    (1, "All Attempts"),
    (2, "Attempt 1"),
    (3, "Attempt 2"),
    (4, "Attempt 3"),
    (5, "4+ Attempts"),
)


def _catalog(t: Tables, scope: Scope) -> DataFrame:
    return sim_catalog(t, scope).select("simid", "simname")


def learner_engagement(t: Tables, scope: Scope) -> DataFrame:
    """Learners per sim by completed attempts: none, one or more, 2+, 3+, 4+."""
    per = activity_cohort(t, scope).groupBy("simid", "userid").agg(F.sum("complete").alias("c"))
    c = F.col("c")
    per_sim = per.groupBy("simid").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(c == 0).alias("s1"),
        F.count_if(c >= 1).alias("s2"),
        F.count_if(c >= 2).alias("s3"),
        F.count_if(c >= 3).alias("s4"),
        F.count_if(c >= 4).alias("s5"),
    )
    facts = per_sim.select(
        "simid",
        "total",
        F.explode(F.array(*[F.struct(F.lit(i).alias("stat_order"), F.col(f"s{i}").alias("n")) for i in range(1, 6)])).alias("x"),
    ).select("simid", "total", "x.stat_order", "x.n")
    spine = with_spine(_catalog(t, scope), ENGAGEMENT_STATS, ("stat_order", "stat"))
    out = zero_fill(spine, facts, ("simid", "stat_order"), ("n", "total"))
    return out.select(
        "simid",
        "simname",
        F.col("stat_order").cast("int"),
        "stat",
        "n",
        "total",
        pct("n", "total").alias("pct"),
    )


def stacked_engagement_shares(t: Tables, scope: Scope) -> DataFrame:
    """Running offsets and shares of the Not Completed / Completed split per sim."""
    eng = learner_engagement(t, scope).filter(F.col("stat_order") <= 2)
    share = ratio("n", "total")
    lower = running_sum("share", ("simid",), ("stat_order",)) - F.col("share")
    return (
        eng.withColumn("share", share)
        .withColumn("lower", lower)
        .select("simid", "stat_order", "stat", "lower", (F.col("lower") + F.col("share")).alias("upper"), "share")
    )


def _over_time(t: Tables, scope: Scope, facts: DataFrame, total: DataFrame, running_total: bool = True) -> DataFrame:
    """Spread per-period counts over a gap-free calendar of every scoped sim."""
    g = grain(scope.start_date, scope.end_date)
    spine = _catalog(t, scope).withColumn("dt", F.explode(period_sequence(scope.start_date, scope.end_date, g)))
    out = zero_fill(spine, facts, ("simid", "dt"), ("n",))
    if total is None:
        out = out.withColumn("total", partition_sum("n", ("simid",)).cast("bigint"))
    else:
        out = zero_fill(out, total, ("simid",), ("total",))
    return out.select(
        "simid",
        "simname",
        F.lit(g).alias("time_freq"),
        "dt",
        period_label(F.col("dt"), g).alias("dt_char"),
        "n",
        "total",
        pct("n", "total").alias("pct"),
        running_sum("n", ("simid",), ("dt",)).cast("bigint").alias("n_cum"),
    )


def engagement_over_time(t: Tables, scope: Scope) -> DataFrame:
    """New completers per sim and period (first completion only), with running total."""
    g = grain(scope.start_date, scope.end_date)
    first = completion_cohort(t, scope).groupBy("simid", "userid").agg(
        F.min(end_or_start_date(F.col("start_ts"), F.col("end_ts"))).alias("d")
    )
    first = first.filter(F.col("d").between(F.lit(scope.start_date), F.lit(scope.end_date)))
    facts = first.groupBy("simid", period_start(F.col("d"), g).alias("dt")).agg(F.count(F.lit(1)).alias("n"))
    return _over_time(t, scope, facts, None)


def _completed_in_window(t: Tables, scope: Scope) -> DataFrame:
    coh = activity_cohort(t, scope).filter(F.col("complete") == 1)
    d = end_or_start_date(F.col("start_ts"), F.col("end_ts"))
    return coh.withColumn("d", d).filter(F.col("d").between(F.lit(scope.start_date), F.lit(scope.end_date)))


def active_completers_over_time(t: Tables, scope: Scope) -> DataFrame:
    """Distinct learners with a completion in each period; a learner may count in several."""
    g = grain(scope.start_date, scope.end_date)
    per = (
        _completed_in_window(t, scope)
        .select("simid", "userid", period_start(F.col("d"), g).alias("dt"))
        .distinct()
    )
    facts = per.groupBy("simid", "dt").agg(F.count(F.lit(1)).alias("n"))
    total = per.select("simid", "userid").distinct().groupBy("simid").agg(F.count(F.lit(1)).alias("total"))
    return _over_time(t, scope, facts, total)


def completions_over_time(t: Tables, scope: Scope) -> DataFrame:
    """Completed attempts per sim and period, labelled by period start, with running total."""
    g = grain(scope.start_date, scope.end_date)
    done = _completed_in_window(t, scope)
    facts = done.groupBy("simid", period_start(F.col("d"), g).alias("dt")).agg(F.count(F.lit(1)).alias("n"))
    return _over_time(t, scope, facts, None)


@shared
def time_spent(t: Tables, scope: Scope) -> DataFrame:
    """Exact median running minutes: overall, attempts 1-3, and last attempt of 4+ learners.

    The median is taken over whole seconds and divided afterwards: the exact
    percentile keeps one counter per distinct value of a group, and integer
    seconds keep that set small even for a hot sim.
    """
    num = numbered_attempts(t, scope)
    a, rev, k = F.col("attempt"), F.col("attempt_rev"), F.col("n_attempts")
    buckets = F.filter(
        F.array(
            F.when(rev == 1, F.lit(1)),
            F.when(a == 1, F.lit(2)),
            F.when(a == 2, F.lit(3)),
            F.when(a == 3, F.lit(4)),
            F.when((rev == 1) & (k >= 4), F.lit(5)),
        ),
        lambda x: x.isNotNull(),
    )
    rows = num.select("simid", "cum_seconds", F.explode(buckets).alias("stat_order"))
    facts = rows.groupBy("simid", "stat_order").agg(
        F.count(F.lit(1)).alias("n"), (F.median("cum_seconds") / F.lit(60.0)).alias("avg_cum_duration")
    )
    spine = with_spine(_catalog(t, scope), TIME_STATS, ("stat_order", "stat"))
    out = zero_fill(spine, facts, ("simid", "stat_order"), ("n",))
    total = F.max(F.when(F.col("stat_order") == 1, F.col("n"))).over(Window.partitionBy("simid"))
    out = out.withColumn("total", F.coalesce(total, F.lit(0)).cast("bigint"))
    return out.select(
        "simid",
        "simname",
        F.col("stat_order").cast("int"),
        "stat",
        "n",
        "total",
        pct("n", "total").alias("pct"),
        F.coalesce(F.col("avg_cum_duration"), F.lit(0.0)).alias("avg_cum_duration"),
    )


def practice_by_learner(t: Tables, scope: Scope) -> DataFrame:
    """Summed practice seconds per (sim, learner), pre-aggregated before any join."""
    ex = t.raw("explore_sim_log")
    return ex.groupBy(map_simid(F.col("simid").cast("bigint"), scope).alias("simid"), "userid").agg(
        F.sum(F.coalesce(F.col("duration"), F.lit(0))).alias("practice_seconds")
    )


@shared
def practice_mode(t: Tables, scope: Scope) -> DataFrame:
    """Share of completers who practised, and the median of their practice minutes."""
    learners = completion_cohort(t, scope).select("simid", "userid").distinct()
    joined = learners.join(practice_by_learner(t, scope), ["simid", "userid"], "left")
    facts = joined.groupBy("simid").agg(
        F.count(F.lit(1)).alias("total"),
        F.count("practice_seconds").alias("n"),
        (F.median("practice_seconds") / F.lit(60.0)).alias("avg_practice_duration"),
    )
    out = zero_fill(_catalog(t, scope), facts, ("simid",), ("total", "n"))
    return out.select("simid", "simname", "total", "n", pct("n", "total").alias("pct"), "avg_practice_duration")


def attempt_duration_summary(t: Tables, scope: Scope) -> DataFrame:
    """Minutes per first and last completed attempt: count, sum, min, max, mean, exact median."""
    fl = first_last_attempts(t, scope).filter(F.col("duration").isNotNull())
    return fl.groupBy("simid", F.col("label").alias("attempt")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("duration") / F.lit(60.0)).alias("sum_minutes"),
        (F.min("duration") / F.lit(60.0)).alias("min_minutes"),
        (F.max("duration") / F.lit(60.0)).alias("max_minutes"),
        (F.avg("duration") / F.lit(60.0)).alias("mean_minutes"),
        (F.median("duration") / F.lit(60.0)).alias("median_minutes"),
    )
