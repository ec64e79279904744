"""Outcomes: pass rates, skill baselines and improvement, score histograms.

Skill scores are first resolved to one value per (attempt, skill): the greatest
non-null value of its rows, aggregated with map-side combine before any join.
The skill catalogue is a fixed-size dimension and is broadcast; attempt and
score logs meet in a shuffle join keyed by logid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.columns import pct, skill_label, usable_bench
from learnlytics.operators.catalog import map_simid, sim_catalog, skill_catalog
from learnlytics.operators.cohort import activity_cohort, first_last_attempts, number_by_start
from learnlytics.operators.frames import partition_sum, with_spine, zero_fill
from learnlytics.scope import Scope
from learnlytics.session import work_dir
from learnlytics.sources.lake import Tables, shared

PASS_STATS = ((1, "1"), (2, "2"), (3, "3"), (4, "4+"))
SKILL_KEY = ("simid", "orderid", "skillname")


def resolved_scores(t: Tables) -> DataFrame:
    """One value per (logid, scoreid): the greatest non-null value (null when all are null)."""
    return t.raw("sim_score_log").groupBy("logid", "scoreid").agg(F.max("value").alias("value"))


def clean_score_log(t: Tables, scope: Scope) -> DataFrame:
    """One row per (logid, scoreid) with resolved value, row count and skill details."""
    log = t.raw("sim_score_log")
    # id is unique, so the two picks come from the same row; fixed-width values
    # keep this a hash aggregate with a map-side partial step.
    per = log.groupBy("logid", "scoreid").agg(
        F.max("value").alias("value"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("simid", "id").alias("first_simid"),
        F.min_by("userid", "id").alias("first_userid"),
    )
    sk = t.dim("score").select(
        "scoreid", skill_label(F.col("label")).alias("skillname"), usable_bench(F.col("bench")).alias("bench")
    )
    return per.join(sk, "scoreid", "left").select(
        "logid",
        "scoreid",
        F.col("first_simid").alias("simid"),
        F.col("first_userid").alias("userid"),
        "skillname",
        "bench",
        "value",
        "n_rows",
    )


def _skills(t: Tables, scope: Scope, show_hidden: bool | None = None) -> DataFrame:
    return t.small(skill_catalog(t, scope, show_hidden))


def learner_skill_scores(t: Tables, scope: Scope, attempts: DataFrame, show_hidden: bool | None = None) -> DataFrame:
    """Scores of the given attempts (logid, simid, userid, ...) on the scope's skills.

    Returns the attempt columns plus orderid, skillname and value (non-null only).
    """
    scores = resolved_scores(t).filter(F.col("value").isNotNull())
    sk = _skills(t, scope, show_hidden).select("scoreid", F.col("simid").alias("skill_simid"), "orderid", "skillname")
    joined = attempts.join(scores, "logid").join(sk, "scoreid")
    joined = joined.filter(F.col("skill_simid") == F.col("simid")).drop("skill_simid")
    # Merged sims align skills by order: a learner has one score per skill key.
    keys = [c for c in attempts.columns if c != "logid"] + ["orderid", "skillname"]
    return joined.groupBy(*keys).agg(F.max("value").alias("value"), F.min("logid").alias("logid"))


def skill_rows(t: Tables, scope: Scope, show_hidden: bool | None = None) -> DataFrame:
    """Skill catalogue rows keyed by (simid, orderid, skillname), with simname."""
    sk = _skills(t, scope, show_hidden).groupBy(*SKILL_KEY).agg(F.max("bench").alias("bench"), F.max("hidden").alias("hidden"))
    cat = sim_catalog(t, scope).select("simid", "simname")
    return sk.join(t.small(cat), "simid")


def _attempt_label(label: str):
    return F.col("label") == F.lit(label)


@shared
def skill_baseline(t: Tables, scope: Scope) -> DataFrame:
    """Mean first-completion score per skill; ``n`` is the sim's completer count."""
    fl = first_last_attempts(t, scope)
    first = fl.filter(_attempt_label("First Attempt")).select("simid")
    ls = first_completion_scores(t, scope)
    facts = ls.groupBy(*SKILL_KEY).agg(F.avg("value").alias("avg_skillscore"), F.count(F.lit(1)).alias("n_scores"))
    n_sim = first.groupBy("simid").agg(F.count(F.lit(1)).alias("n_sim"))
    out = skill_rows(t, scope).join(facts, list(SKILL_KEY), "left").join(n_sim, "simid", "left")
    has = F.col("n_scores").isNotNull()
    return out.select(
        "simid",
        "simname",
        "orderid",
        "skillname",
        "bench",
        "hidden",
        F.lit("First Attempt").alias("attempt"),
        F.when(has, F.coalesce(F.col("n_sim"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("avg_skillscore"), F.lit(0.0)).alias("avg_skillscore"),
    )


@shared
def skill_improvement(t: Tables, scope: Scope) -> DataFrame:
    """First and last means for learners with 2+ completions, and the mean paired change."""
    fl = first_last_attempts(t, scope).filter(F.col("n_attempts") >= 2)
    ls = first_last_scores(t, scope).filter(F.col("n_attempts") >= 2)
    paired = ls.groupBy("simid", "userid", "orderid", "skillname").agg(
        F.max(F.when(_attempt_label("First Attempt"), F.col("value"))).alias("v_first"),
        F.max(F.when(_attempt_label("Last Attempt"), F.col("value"))).alias("v_last"),
    )
    facts = paired.groupBy(*SKILL_KEY).agg(
        F.avg("v_first").alias("avg_first"),
        F.avg("v_last").alias("avg_last"),
        F.avg(F.col("v_last") - F.col("v_first")).alias("avg_chg"),
    )
    n_sim = fl.filter(_attempt_label("First Attempt")).groupBy("simid").agg(F.count(F.lit(1)).alias("n"))
    base = skill_rows(t, scope).join(facts, list(SKILL_KEY), "left").join(n_sim, "simid", "left")
    base = with_spine(base, (("First Attempt",), ("Last Attempt",)), ("attempt",))
    first = F.col("attempt") == F.lit("First Attempt")
    return base.select(
        "simid",
        "simname",
        "orderid",
        "skillname",
        "bench",
        "hidden",
        "attempt",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.when(first, F.col("avg_first")).otherwise(F.col("avg_last")), F.lit(0.0)).alias("avg_skillscore"),
        F.when(~first, F.col("avg_chg")).alias("avg_chg_skillscore"),
    )


def _pass_buckets(per_learner: DataFrame, keys: list[str]) -> DataFrame:
    """Count learners by first passing attempt (1, 2, 3, 4+) per key."""
    bucket = F.least(F.col("p"), F.lit(4))
    return per_learner.filter(F.col("p").isNotNull()).groupBy(*keys, bucket.alias("stat_order")).agg(
        F.count(F.lit(1)).alias("n")
    )


def _completers(coh: DataFrame) -> DataFrame:
    """(simid, userid) pairs with a completed cohort attempt, and per-sim totals."""
    return coh.groupBy("simid", "userid").agg(F.max("complete").alias("done")).filter(F.col("done") == 1).drop("done")


@shared
def overall_pass_rates(t: Tables, scope: Scope) -> DataFrame:
    """Learners by the attempt number (by start, abandoned included) of their first pass."""
    num = number_by_start(activity_cohort(t, scope))
    per = num.groupBy("simid", "userid").agg(
        F.min(F.when(F.col("passed") == 1, F.col("attempt"))).alias("p"), F.max("complete").alias("done")
    ).filter(F.col("done") == 1)
    totals = per.groupBy("simid").agg(F.count(F.lit(1)).alias("total"))
    facts = _pass_buckets(per, ["simid"])
    n_skills = (
        t.dim("score")
        .filter(F.col("bench") > 0)
        .groupBy(map_simid(F.col("simid").cast("bigint"), scope).alias("simid"))
        .agg(F.count(F.lit(1)).alias("n_skills"))
    )
    spine = with_spine(sim_catalog(t, scope).select("simid", "simname"), PASS_STATS, ("stat_order", "stat"))
    out = zero_fill(spine, facts, ("simid", "stat_order"), ("n",))
    out = zero_fill(out, totals, ("simid",), ("total",))
    out = zero_fill(out, t.small(n_skills), ("simid",), ("n_skills",))
    return out.select(
        "simid",
        "simname",
        "n_skills",
        F.col("stat_order").cast("int"),
        "stat",
        "n",
        "total",
        pct("n", "total").alias("pct"),
    )


@shared
def skill_pass_rates(t: Tables, scope: Scope) -> DataFrame:
    """Per skill with a pass mark: learners by the attempt that first reached it."""
    num = number_by_start(activity_cohort(t, scope))
    completers = _completers(num)
    totals = completers.groupBy("simid").agg(F.count(F.lit(1)).alias("total"))
    sk = _skills(t, scope).filter(F.col("bench").isNotNull())
    scores = resolved_scores(t).filter(F.col("value").isNotNull())
    att = num.select("logid", "simid", "userid", "attempt").join(completers, ["simid", "userid"], "left_semi")
    passing = (
        att.join(scores, "logid")
        .join(sk.select("scoreid", F.col("simid").alias("skill_simid"), "orderid", "skillname", "bench"), "scoreid")
        .filter((F.col("skill_simid") == F.col("simid")) & (F.col("value") >= F.col("bench")))
    )
    per = passing.groupBy("simid", "userid", "orderid", "skillname").agg(F.min("attempt").alias("p"))
    facts = _pass_buckets(per, ["simid", "orderid", "skillname"])
    rows = skill_rows(t, scope).filter(F.col("bench").isNotNull()).select("simid", "simname", "orderid", "skillname")
    spine = with_spine(rows, PASS_STATS, ("stat_order", "stat"))
    out = zero_fill(spine, facts, ("simid", "orderid", "skillname", "stat_order"), ("n",))
    out = zero_fill(out, totals, ("simid",), ("total",)).withColumn("pct", pct("n", "total"))
    return out.select(
        "simid",
        "simname",
        "orderid",
        "skillname",
        F.col("stat_order").cast("int"),
        "stat",
        "n",
        "total",
        "pct",
        partition_sum("pct", ("simid", "orderid", "skillname")).alias("total_pct"),
    )


@shared
def first_last_scores(t: Tables, scope: Scope, show_hidden: bool | None = None) -> DataFrame:
    """Learner scores at the first and last completed attempt, told apart by ``label``."""
    fl = first_last_attempts(t, scope).select("logid", "simid", "userid", "label", "n_attempts")
    return learner_skill_scores(t, scope, fl, show_hidden)


def first_completion_scores(t: Tables, scope: Scope, show_hidden: bool | None = None) -> DataFrame:
    """Learner scores at the first completed attempt: simid, userid, orderid, skillname, value."""
    scores = first_last_scores(t, scope) if show_hidden is None else first_last_scores(t, scope, show_hidden)
    return scores.filter(_attempt_label("First Attempt")).drop("label", "n_attempts")


def skill_score_histogram(t: Tables, scope: Scope) -> DataFrame:
    """Equal-width bins of first-completion scores; bin count by Freedman-Diaconis.

    Scores are first counted per distinct value and stored, so the statistics
    and the bins both read those counts: the logs are read once, and a sim with
    most of the scores is combined before it is shuffled.
    """
    key = ["simid", "skillname"]
    work_dir(t.spark)
    scores = first_completion_scores(t, scope).groupBy(*key, "value").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    stats = scores.groupBy(*key).agg(
        F.sum("c").alias("cnt"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.75)), F.col("c")).alias("q"),
    )
    iqr = F.col("q")[1] - F.col("q")[0]
    h = F.lit(2.0) * iqr / F.pow(F.col("cnt").cast("double"), F.lit(1.0 / 3.0))
    k = F.when((iqr <= 0) | (F.col("hi") == F.col("lo")), F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil((F.col("hi") - F.col("lo")) / h).cast("int"))
    )
    stats = stats.withColumn("k", k.cast("int"))
    span = F.col("hi") - F.col("lo")
    idx = F.when(span == 0, F.lit(1)).otherwise(
        F.least(F.col("k"), (F.floor((F.col("value") - F.col("lo")) * F.col("k") / span) + 1).cast("int"))
    )
    binned = scores.join(t.small(stats.select(*key, "lo", "hi", "k")), key).groupBy(*key, idx.alias("bin")).agg(
        F.sum("c").alias("n")
    )
    spine = stats.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("k"))))
    out = zero_fill(spine, binned, (*key, "bin"), ("n",))
    return out.select(
        "simid",
        "skillname",
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * span / F.col("k")).alias("bin_lower"),
        (F.col("lo") + F.col("bin") * span / F.col("k")).alias("bin_upper"),
        "n",
        pct("n", "cnt").alias("pct"),
    )
