"""Adjusted skill scores against a dense least-squares solution."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from learnlytics.operators.adjusted_scores import adjusted_skill_scores, first_scores
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables


def dense(scores):
    """Ability and ease of everyone and everything, held towards zero by one extra row each."""
    learners, skills = (sorted({s[k] for s in scores}) for k in (0, 1))
    rows = np.zeros((len(scores), len(learners) + len(skills)))
    for row, (learner, skill, _) in enumerate(scores):
        rows[row, learners.index(learner)] = rows[row, len(learners) + skills.index(skill)] = 1
    mean = np.mean([s[2] for s in scores])
    goal = np.concatenate([[s[2] - mean for s in scores], np.zeros(rows.shape[1])])
    found = np.linalg.lstsq(np.vstack([rows, np.eye(rows.shape[1])]), goal, rcond=None)[0]
    return dict(zip(skills, mean + found[len(learners) :]))


def test_equals_a_dense_solution(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    want = dense([tuple(r) for r in first_scores(tables, Scope()).select("userid", "scoreid", "value").collect()])
    rows = adjusted_skill_scores(tables, Scope()).collect()
    assert {r["scoreid"] for r in rows} == want.keys()
    assert max(abs(r["adj_skillscore"] - want[r["scoreid"]]) for r in rows) < 1e-8


def test_a_constant_moves_every_score(spark, data_dir):
    """Made-up change for the test: every score is ten points higher, or there are none."""
    adjusted = []
    for change in (F.col("value"), F.col("value") + 10, F.lit(None).cast("double")):
        tables = Tables(spark, f"{data_dir}/sf0.001")
        tables._cache["sim_score_log"] = tables.raw("sim_score_log").withColumn("value", change)
        adjusted.append({r["scoreid"]: r["adj_skillscore"] for r in adjusted_skill_scores(tables, Scope()).collect()})
    assert all(abs(adjusted[1][k] - v - 10) < 1e-8 for k, v in adjusted[0].items()) and adjusted[2] == {}
