"""Routes through a sim's dialogue: whole paths, where attempts stop, and how choices go with passing.

The dialogue log is the largest table. Each metric shuffles it once, by attempt,
and shrinks it there to one row per attempt, node or choice. Rows that landed
twice are identical, so sets and picks by time take them once without
another shuffle. Ranks within a sim come from counts of counts, since a busy
sim can have millions of different paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.columns import pct
from learnlytics.operators.scenarios import Scenario
from learnlytics.sources.lake import Tables

#: Edges between two nodes of a document; other ids stand for jumps that the player makes.
EDGE = r"^([0-9]+)-([0-9]+)$"
CHOICES = (1, 3)


def learner_log(t: Tables, completed: bool) -> DataFrame:
    """Dialogue rows of learners' attempts, with the attempt's own sim and learner."""
    attempts = t.current.join(t.learners.select("userid"), "userid", "left_semi")
    if completed:
        attempts = attempts.filter(F.col("complete") == 1)
    log = t.raw("user_dialogue_log").select("logid", "id", "relationid", F.col("relationType").alias("relationtype"), "end")
    return log.join(attempts.select("logid", "simid", "userid", "complete", "passed"), "logid")


def _node(group: int) -> Column:
    return F.regexp_extract("relationid", EDGE, group).cast("bigint")


def dialogue_paths(t: Tables) -> DataFrame:
    """Every route that completed attempts took, with its share of the sim's attempts and its passes."""
    steps = F.array_sort(F.collect_set(F.struct("end", "id", "relationid")))
    per_attempt = learner_log(t, completed=True).groupBy("logid", "simid", "userid", "passed").agg(
        F.array_join(F.transform(steps, lambda s: s["relationid"]), " > ").alias("path")
    )
    per_learner = per_attempt.groupBy("simid", "path", "userid").agg(F.count(F.lit(1)).alias("n"), F.sum("passed").alias("passed"))
    paths = per_learner.groupBy("simid", "path").agg(
        F.sum("n").alias("n_attempts"), F.count(F.lit(1)).alias("n_learners"), F.sum("passed").cast("bigint").alias("n_passed")
    )
    # One row per sim and number of attempts: how many paths are as common, and how many are more so.
    sizes = paths.groupBy("simid", "n_attempts").agg(F.count(F.lit(1)).alias("n"))
    commoner = Window.partitionBy("simid").orderBy(F.col("n_attempts").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select(
        "simid",
        "n_attempts",
        (F.coalesce(F.sum("n").over(commoner), F.lit(0)) + 1).alias("path_rank"),
        F.sum(F.col("n") * F.col("n_attempts")).over(Window.partitionBy("simid")).alias("total"),
    )
    return paths.join(ranks, ["simid", "n_attempts"]).select(
        "simid",
        "path",
        "path_rank",
        "n_attempts",
        "n_learners",
        pct("n_attempts", "total").alias("pct"),
        "n_passed",
        pct("n_passed", "n_attempts").alias("pct_passed"),
    )


def abandonment_points(t: Tables) -> DataFrame:
    """For each node: attempts that reached it, and abandoned attempts whose last step led there."""
    edges = learner_log(t, completed=False).withColumn("source", _node(1)).withColumn("target", _node(2))
    per_attempt = edges.filter(F.col("relationid").rlike(EDGE)).groupBy("logid", "simid", "complete").agg(
        F.array_union(F.collect_set("source"), F.collect_set("target")).alias("nodes"),
        F.max_by("target", F.struct("end", "id")).alias("stop"),
    )
    reached = per_attempt.select("simid", F.explode("nodes").alias("node"), "stop", "complete")
    stopped = (F.col("node") == F.col("stop")) & (F.col("complete") == 0)
    return reached.groupBy("simid", "node").agg(
        F.count(F.lit(1)).alias("n_reached"), F.count_if(stopped).alias("n_abandoned")
    ).withColumn("pct", pct("n_abandoned", "n_reached"))


def choice_outcomes(t: Tables, sc: Scenario) -> DataFrame:
    """For each choice at a point: how often attempts that made it passed, beside those that chose otherwise there.

    An attempt counts with its last choice at a point. Points where all chose the same are left out.
    """
    choices = learner_log(t, completed=True).filter(F.col("relationtype").between(*CHOICES) & F.col("relationid").rlike(EDGE))
    last = choices.groupBy("logid", "simid", "passed", _node(1).alias("source")).agg(
        F.max_by(_node(2), F.struct("end", "id")).alias("target")
    )
    made = last.groupBy("simid", "source", "target").agg(F.count(F.lit(1)).alias("n"), F.sum("passed").alias("passed"))
    # One row per edge that learners took, which the documents bound.
    point = Window.partitionBy("simid", "source")
    made = made.select(
        "*", (F.sum("n").over(point) - F.col("n")).alias("n_other"), (F.sum("passed").over(point) - F.col("passed")).alias("passed_other")
    ).filter(F.col("n_other") > 0)
    texts = sc.edges.groupBy("simid", F.col("src").alias("source"), F.col("dst").alias("target")).agg(F.min_by("choice", "edge_ord").alias("choice"))
    made = made.withColumn("pct_passed", pct("passed", "n")).withColumn("pct_passed_other", pct("passed_other", "n_other"))
    return made.join(t.small(texts), ["simid", "source", "target"], "left").select(
        "simid",
        "source",
        "target",
        "choice",
        "n",
        "pct_passed",
        "n_other",
        "pct_passed_other",
        (F.col("pct_passed") - F.col("pct_passed_other")).alias("diff"),
    )
