"""Skill scores adjusted for who played the sim.

Each learner gets one ability over all sims and each skill one ease, so that they
explain the first-completion scores with the least squared error, both held
towards zero. Given the eases, a learner's ability follows from the learner's own scores.
That leaves one equation per skill, which conjugate gradients solve. Every step
is one pass over the learners' stored scores, without a shuffle of them, and
moves only one number per skill.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.operators.catalog import skill_catalog
from learnlytics.operators.cohort import first_last_attempts
from learnlytics.operators.outcomes import resolved_scores
from learnlytics.scope import Scope
from learnlytics.session import fresh_dir
from learnlytics.sources.lake import Tables

#: The solver stops when the equations are off by so small a part of their right side.
TOLERANCE = 1e-12


def first_scores(t: Tables, scope: Scope) -> DataFrame:
    """Scores at learners' first completions, one per learner and skill, hidden skills included."""
    first = first_last_attempts(t, scope).filter(F.col("label") == "First Attempt").select("logid", "simid", "userid")
    skills = skill_catalog(t, scope, show_hidden=True).select("scoreid", F.col("simid").alias("skill_simid"))
    scores = first.join(resolved_scores(t).filter(F.col("value").isNotNull()), "logid").join(t.small(skills), "scoreid")
    return scores.filter(F.col("skill_simid") == F.col("simid")).groupBy("userid", "scoreid").agg(F.max("value").alias("value"))


def per_skill(learners: DataFrame, eases: np.ndarray | None = None) -> np.ndarray:
    """Sum over each skill's learners of (sum over the learner's skills) / (their number + 1).

    What is summed over a learner's skills are the ``eases``, or the scores if none are given.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in batches:
            skills, counts = batch.column("skills"), np.diff(batch.column("skills").offsets.to_numpy())
            flat = skills.flatten().to_numpy()
            values = batch.column("scores").flatten().to_numpy() if eases is None else eases[flat]
            owner = np.repeat(np.arange(len(counts)), counts)
            ability = np.bincount(owner, values, len(counts)) / (counts + 1)
            found = np.bincount(flat, ability[owner], len(total))
            found[: len(total)] += total
            total = found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["skill", "part"])

    sums = learners.mapInArrow(run, "skill long, part double").groupBy("skill").agg(F.sum("part")).collect()
    out = np.zeros(max((s for s, _ in sums), default=-1) + 1)
    for skill, value in sums:
        out[skill] = value
    return out


def solve(learners: DataFrame, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Eases of all skills, given the number and the sum of each skill's scores (less the overall mean)."""
    weight = counts + 1.0
    ease, rest = np.zeros(len(counts)), sums - per_skill(learners)
    goal = TOLERANCE * np.linalg.norm(rest)
    scaled = rest / weight
    step, fit = scaled, rest @ scaled
    for _ in range(2 * len(counts) + 10):
        if np.linalg.norm(rest) <= goal:
            break
        change = weight * step - per_skill(learners, step)
        length = fit / (step @ change)
        ease, rest = ease + length * step, rest - length * change
        scaled, before = rest / weight, fit
        fit = rest @ scaled
        step = scaled + fit / before * step
    return ease


def adjusted_skill_scores(t: Tables, scope: Scope) -> DataFrame:
    """Per skill with a score: the plain mean, and the mean that an average learner would get."""
    spark, folder = t.spark, fresh_dir(t.spark, "adjusted-scores")
    first_scores(t, scope).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    # One row per skill, which the catalogue bounds.
    skills = scores.groupBy("scoreid").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")).orderBy("scoreid").collect()
    counts, totals = (np.array([r[c] for r in skills], float) for c in ("n", "total"))
    mean = totals.sum() / counts.sum() if skills else 0.0
    numbers = spark.createDataFrame([(r["scoreid"], k) for k, r in enumerate(skills)], "scoreid long, skill int")
    centred = scores.join(t.small(numbers), "scoreid").select("userid", F.struct("skill", (F.col("value") - mean).alias("score")).alias("s"))
    listed = centred.groupBy("userid").agg(F.collect_list("s").alias("s"))
    listed.select(F.col("s.skill").alias("skills"), F.col("s.score").alias("scores")).write.parquet(f"{folder}/learners")
    eases = solve(spark.read.parquet(f"{folder}/learners"), counts, totals - counts * mean) if skills else []
    found = [(r["scoreid"], r["n"], r["total"] / r["n"], float(mean + e)) for r, e in zip(skills, eases)]
    result = spark.createDataFrame(found, "scoreid long, n long, avg_skillscore double, adj_skillscore double")
    names = skill_catalog(t, scope, show_hidden=True).select("scoreid", "simid", "skillname")
    return names.join(result, "scoreid").select("scoreid", "simid", "skillname", "n", "avg_skillscore", "adj_skillscore")
