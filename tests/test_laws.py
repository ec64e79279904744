"""Laws every result obeys on any lake, and independence from input order and partitioning."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from learnlytics.operators import engagement, surveys
from learnlytics.plans import jobs
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables


def test_engagement_buckets_are_cumulative(spark, data_dir):
    rows = jobs.learner_engagement(spark, f"{data_dir}/sf0.001").collect()
    by_sim = defaultdict(dict)
    for r in rows:
        by_sim[r["simid"]][r["stat_order"]] = r
    for stats in by_sim.values():
        assert sorted(stats) == [1, 2, 3, 4, 5]
        assert stats[1]["n"] + stats[2]["n"] == stats[1]["total"]
        assert stats[2]["n"] >= stats[3]["n"] >= stats[4]["n"] >= stats[5]["n"]


def test_running_total_ends_at_total(spark, data_dir):
    rows = jobs.engagement_over_time(spark, f"{data_dir}/sf0.001").collect()
    last = {}
    for r in rows:
        if r["simid"] not in last or r["dt"] > last[r["simid"]]["dt"]:
            last[r["simid"]] = r
    assert all(r["n_cum"] == r["total"] for r in last.values())


def test_choice_shares_sum_to_100(spark, data_dir):
    rows = jobs.survey_choices(spark, f"{data_dir}/sf0.001").collect()
    per_q = defaultdict(float)
    totals = {}
    for r in rows:
        per_q[r["questionid"]] += r["pct"]
        totals[r["questionid"]] = r["total"]
    for q, s in per_q.items():
        assert abs(s - (100.0 if totals[q] else 0.0)) < 1e-6


def test_sliced_means_recombine_exactly(spark):
    from learnlytics.operators.demographics import slice_summary

    # Two regions merged into one bucket: the mean is re-derived from sums and counts.
    summary = spark.createDataFrame(
        [(1, 1, "Listening", "North", "Sales", "1y", 1, 100.0), (1, 1, "Listening", "South", "Sales", "1y", 3, 180.0)],
        "simid bigint, orderid int, skillname string, region string, department string, tenure string, _n bigint, _tot double",
    )
    rows = slice_summary(summary, by="region", buckets=(("North", "South"),)).collect()
    assert [(r["bucket"], r["_n"], r["_tot"], r["_avg"]) for r in rows] == [("North + South", 4, 280.0, 70.0)]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=13), seed=st.integers(min_value=0, max_value=10_000))
def test_results_ignore_row_order_and_partitioning(spark, data_dir, parts, seed):
    lake = f"{data_dir}/sf0.001"
    base = Tables(spark, lake)
    shuffled = Tables(spark, lake)
    for name in ("user_sim_log", "users", "quiz_answer"):
        shuffled._cache[name] = base.raw(name).orderBy(F.rand(seed)).repartition(parts)
    for metric in (engagement.learner_engagement, engagement.time_spent, surveys.survey_yes_no):
        a = metric(base, Scope())
        b = metric(shuffled, Scope()).select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
