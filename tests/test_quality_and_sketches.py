"""Queries without reference SQL, checked against brute force on the small and odd lakes."""

from __future__ import annotations

import html
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from learnlytics.plans import jobs

from compare import duck


def _lakes(data_dir):
    out = [f"{data_dir}/sf0.001"]
    if os.path.isdir(f"{data_dir}/odd"):
        out.append(f"{data_dir}/odd")
    return out


def _python_clean(s: str) -> str:
    s = re.sub(r"<(?![bB][rR]\s*/?\s*>)[^>]*>", "", s)
    s = re.sub(r"(?i)<br\s*/?\s*>", "<br>", s)
    s = html.unescape(s).replace(" ", " ").replace("\r", "")
    return s.strip()


def test_clean_comment_text_matches_python(spark, data_dir):
    for lake in _lakes(data_dir):
        got = {r["answerid"]: r["answer_clean"] for r in jobs.clean_comment_text(spark, lake).collect()}
        table = pq.read_table(f"{lake}/quiz_answer.parquet", columns=["answerid", "answer"]).to_pylist()
        want = {r["answerid"]: _python_clean(r["answer"]) for r in table if r["answer"] is not None}
        assert got == want


def test_approx_distinct_learners_close_to_exact(spark, data_dir):
    for lake in _lakes(data_dir):
        got = {(r["simid"], r["month"]): r["approx_learners"] for r in jobs.approx_distinct_learners(spark, lake).collect()}
        exact = {
            (r[0], r[1]): r[2]
            for r in duck(lake)
            .sql(
                """
                WITH cur AS (SELECT * FROM user_sim_log QUALIFY row_number() OVER (PARTITION BY logid ORDER BY dt DESC) = 1)
                SELECT simid, CAST(date_trunc('month', start) AS DATE), count(DISTINCT userid)
                FROM cur WHERE userid IN (SELECT userid FROM users WHERE roleid = 1) GROUP BY 1, 2
                """
            )
            .fetchall()
        }
        assert set(got) == set(exact)
        close = sum(1 for k in exact if abs(got[k] - exact[k]) <= 0.05 * exact[k])
        assert close >= 0.95 * len(exact)


def test_approx_duration_quantiles_rank_error(spark, data_dir):
    for lake in _lakes(data_dir):
        got = {r["simid"]: r for r in jobs.approx_duration_quantiles(spark, lake).collect()}
        rows = (
            duck(lake)
            .sql(
                """
                WITH cur AS (SELECT * FROM user_sim_log QUALIFY row_number() OVER (PARTITION BY logid ORDER BY dt DESC) = 1)
                SELECT simid, list(duration / 60.0 ORDER BY duration) FROM cur
                WHERE userid IN (SELECT userid FROM users WHERE roleid = 1)
                  AND coalesce(hex(complete) = '01', false) AND duration IS NOT NULL
                GROUP BY simid
                """
            )
            .fetchall()
        )
        assert set(got) == {r[0] for r in rows}
        for simid, values in rows:
            n = len(values)
            assert got[simid]["n"] == n
            for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                v = got[simid][col]
                target = max(1, math.ceil(q * n))
                ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
                assert ranks, (simid, col, v)
                assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_profile_tables_matches_parquet_footers(spark, data_dir):
    lake = f"{data_dir}/odd" if os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/sf0.001"
    got = {(r["table_name"], r["column_name"]): r for r in jobs.profile_tables(spark, lake).collect()}
    for name in ("users", "user_sim_log", "roster", "quiz_answer"):
        table = pq.read_table(f"{lake}/{name}.parquet")
        for i, field in enumerate(table.schema):
            row = got[(name, field.name)]
            assert row["position"] == i + 1
            assert row["row_count"] == table.num_rows
            assert row["null_count"] == table.column(field.name).null_count
            assert row["has_null"] == (table.column(field.name).null_count > 0)
    assert got[("user_sim_log", "complete")]["data_type"] == "binary"
    assert got[("user_sim_log", "start")]["data_type"] == "timestamp_ntz"
    assert got[("users", "userid")]["data_type"] == "bigint"


def test_monthly_sketches_merge_to_per_sim_counts(spark, data_dir):
    from learnlytics.operators import sketches
    from learnlytics.sources.lake import Tables

    lake = f"{data_dir}/sf0.001"
    t = Tables(spark, lake)
    got = {r["simid"]: r["approx_learners"] for r in sketches.rollup_learner_sketches(sketches.monthly_learner_sketches(t), ["simid"]).collect()}
    exact = {
        r["simid"]: r["n"]
        for r in sketches.learner_attempts_all_time(t).groupBy("simid").agg(F.count_distinct("userid").alias("n")).collect()
    }
    assert set(got) == set(exact)
    close = sum(1 for k in exact if abs(got[k] - exact[k]) <= 0.05 * exact[k])
    assert close >= 0.95 * len(exact)
