"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "simulation",
    "score",
    "users",
    "roster",
    "user_sim_log",
    "sim_score_log",
    "user_dialogue_log",
    "explore_sim_log",
    "quiz_question",
    "quiz_option",
    "quiz_answer",
    "scenario_docs",
    "knowledge_question",
    "knowledge_option",
    "knowledge_answer",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty string when both sides hold the same multiset of rows, else a report."""
    cols, a = rows_of_spark(spark_df)
    rel = con.sql(sql)
    missing = [c for c in cols if c not in rel.columns]
    if missing or len(rel.columns) != len(cols):
        return f"columns differ: spark {cols} duckdb {rel.columns}"
    b = rows_of_duck(con, sql, cols)
    a_sorted, b_sorted = sorted(a, key=_key), sorted(b, key=_key)
    if a_sorted == b_sorted:
        return ""
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)][:limit]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)][:limit]
    return f"{len(a)} spark rows vs {len(b)} duckdb rows; columns {cols}\nspark only: {only_a}\nduckdb only: {only_b}"
