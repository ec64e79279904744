"""Hand-worked cases: one sim, ten attempts, a one-month window.

Expected values were worked out by hand from the metric definitions. Each
attempt starts at 09:00 on its day and ends the given minutes later.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from learnlytics.functions import calendar
from learnlytics.functions.columns import flag01
from learnlytics.operators import cohort, engagement, outcomes
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables

# logid, userid, day, complete, passed, minutes, score
ATTEMPTS = [
    (1, 1, "2024-01-02", 1, 1, 10, 80),
    (2, 2, "2024-01-03", 0, 0, 1, None),
    (3, 2, "2024-01-04", 1, 0, 20, 50),
    (4, 2, "2024-01-05", 1, 1, 10, 90),
    (5, 3, "2024-01-06", 0, 0, 1, None),
    (6, 4, "2023-12-30", 0, 0, 1, None),
    (7, 4, "2024-01-07", 1, 1, 40, 70),
    (8, 5, "2024-01-30", 1, 0, 50, 40),
    (9, 5, "2024-01-31", 1, 1, 5, 95),
    (10, 6, "2024-01-08", 1, 1, 5, 100),
]
SCOPE = Scope(start_date="2024-01-01", end_date="2024-01-30")


@pytest.fixture(scope="module")
def lake(tmp_path_factory):
    root = tmp_path_factory.mktemp("small-lake")

    def write(name, table):
        pq.write_table(table, root / f"{name}.parquet")

    write("simulation", pa.table({"simid": pa.array([1], pa.int64()), "name": [" Negotiation "], "fileUrl": [None]}))
    write(
        "score",
        pa.table(
            {
                "scoreid": pa.array([11], pa.int64()),
                "simid": pa.array([1], pa.int64()),
                "orderid": pa.array([1], pa.int32()),
                "label": ["Listening"],
                "bench": [70.0],
                "hidden": pa.array([0], pa.int32()),
            }
        ),
    )
    write(
        "users",
        pa.table(
            {
                "userid": pa.array([1, 2, 3, 4, 5, 6], pa.int64()),
                "uid": ["a", "b", "c", "d", "e", "f"],
                "roleid": pa.array([1, 1, 1, 1, 1, 2], pa.int32()),
                "groupid": pa.array([1] * 6, pa.int64()),
            }
        ),
    )
    starts, ends, completes, passes, days, durations = [], [], [], [], [], []
    for _, _, day, complete, passed, minutes, _ in ATTEMPTS:
        d = dt.date.fromisoformat(day)
        start = dt.datetime.combine(d, dt.time(9, 0))
        starts.append(start)
        ends.append(start + dt.timedelta(minutes=minutes))
        completes.append(bytes([complete]))
        passes.append(bytes([passed]))
        days.append(d)
        durations.append(minutes * 60)
    write(
        "user_sim_log",
        pa.table(
            {
                "logid": pa.array([a[0] for a in ATTEMPTS], pa.int64()),
                "simid": pa.array([1] * len(ATTEMPTS), pa.int64()),
                "userid": pa.array([a[1] for a in ATTEMPTS], pa.int64()),
                "start": pa.array(starts, pa.timestamp("us")),
                "end": pa.array(ends, pa.timestamp("us")),
                "duration": pa.array(durations, pa.int64()),
                "complete": pa.array(completes, pa.binary()),
                "pass": pa.array(passes, pa.binary()),
                "assess": pa.array([0] * len(ATTEMPTS), pa.int32()),
                "languageid": pa.array([1] * len(ATTEMPTS), pa.int64()),
                "dt": pa.array(days, pa.date32()),
            }
        ),
    )
    scored = [a for a in ATTEMPTS if a[6] is not None]
    write(
        "sim_score_log",
        pa.table(
            {
                "id": pa.array(range(1, len(scored) + 1), pa.int64()),
                "logid": pa.array([a[0] for a in scored], pa.int64()),
                "simid": pa.array([1] * len(scored), pa.int64()),
                "userid": pa.array([a[1] for a in scored], pa.int64()),
                "scoreid": pa.array([11] * len(scored), pa.int64()),
                "value": pa.array([float(a[6]) for a in scored], pa.float64()),
            }
        ),
    )
    return str(root)


def _users(df):
    return sorted({r["userid"] for r in df.select("userid").collect()})


def test_cohorts(spark, lake):
    t = Tables(spark, lake)
    assert _users(cohort.activity_cohort(t, SCOPE)) == [1, 2, 3, 5]
    assert _users(cohort.completion_cohort(t, SCOPE)) == [1, 2, 4, 5]


def test_learner_engagement(spark, lake):
    rows = engagement.learner_engagement(Tables(spark, lake), SCOPE).orderBy("stat_order").collect()
    assert [r["n"] for r in rows] == [1, 3, 1, 0, 0]
    assert {r["total"] for r in rows} == {4}
    assert rows[0]["simname"] == "Negotiation"


def test_engagement_over_time_daily(spark, lake):
    rows = engagement.engagement_over_time(Tables(spark, lake), SCOPE).collect()
    assert len(rows) == 30
    hits = sorted((r["dt"].day, r["n"]) for r in rows if r["n"])
    assert hits == [(2, 1), (4, 1), (7, 1), (30, 1)]


def test_time_spent_medians(spark, lake):
    rows = engagement.time_spent(Tables(spark, lake), SCOPE).orderBy("stat_order").collect()
    assert [r["n"] for r in rows] == [4, 4, 1, 0, 0]
    assert [r["avg_cum_duration"] for r in rows] == [35.0, 30.0, 30.0, 0.0, 0.0]


def test_overall_pass_rates(spark, lake):
    rows = outcomes.overall_pass_rates(Tables(spark, lake), SCOPE).orderBy("stat_order").collect()
    assert [r["n"] for r in rows] == [1, 0, 1, 0]
    assert {r["total"] for r in rows} == {3}


def test_skill_pass_rates(spark, lake):
    rows = outcomes.skill_pass_rates(Tables(spark, lake), SCOPE).orderBy("stat_order").collect()
    assert [r["n"] for r in rows] == [1, 0, 1, 0]
    assert {r["total"] for r in rows} == {3}


def test_skill_baseline_and_improvement(spark, lake):
    base = outcomes.skill_baseline(Tables(spark, lake), SCOPE).collect()
    assert [(r["n"], r["avg_skillscore"]) for r in base] == [(4, 60.0)]
    imp = {r["attempt"]: r for r in outcomes.skill_improvement(Tables(spark, lake), SCOPE).collect()}
    assert imp["First Attempt"]["n"] == 1 and imp["First Attempt"]["avg_skillscore"] == 50.0
    assert imp["Last Attempt"]["avg_skillscore"] == 90.0
    assert imp["Last Attempt"]["avg_chg_skillscore"] == 40.0
    assert imp["First Attempt"]["avg_chg_skillscore"] is None


@pytest.mark.parametrize(
    "span, grain",
    [(30, "d"), (31, "w"), (112, "w"), (113, "m"), (730, "m"), (731, "q"), (1460, "q"), (1461, "y")],
)
def test_calendar_grain(span, grain):
    start = dt.date(2024, 1, 1)
    assert calendar.grain(start, start + dt.timedelta(days=span - 1)) == grain


def test_flags(spark):
    df = spark.createDataFrame([(b"\x01",), (b"\x00",), (b"\x02",), (None,)], "f binary")
    assert [r[0] for r in df.select(flag01("f", df.schema["f"].dataType)).collect()] == [1, 0, 0, 0]
    df = spark.createDataFrame([("1",), ("x",), (None,)], "f string")
    assert [r[0] for r in df.select(flag01("f", df.schema["f"].dataType)).collect()] == [1, 0, 0]
