"""Synced lakes equal their source, also when a run breaks off at any step."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from learnlytics.sources import sync, versions
from learnlytics.sources.lake import Tables, current_attempts, read_table, table_path

TABLES = ("users", "user_sim_log")
USERS = "userid long, uid string, roleid int, groupid long"


def same(a, b):
    return a.exceptAll(b.select(*a.columns)).count() == 0 and b.select(*a.columns).exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    """Made-up changes of real tables: late, changed, repeated and vanished rows, and rows without a key."""
    log = spark.read.parquet(f"{data_dir}/sf0.001/user_sim_log.parquet")
    old = {
        "users": spark.createDataFrame([(1, "a", 1, None), (1, "a", 1, None), (2, None, 1, 5), (None, "x", 2, 1), (99, "z", 1, 1)], USERS),
        "user_sim_log": log.where(F.col("logid") % 7 != 0).where("dt < DATE'2025-01-01'"),
    }
    new = {
        "users": spark.createDataFrame([(1, "a", 1, None), (2, "b", 1, 5), (3, "c", 1, 5), (None, "x", 2, 1), (None, "x", 2, 1)], USERS),
        "user_sim_log": log.union(log.where("logid % 50 = 0")),
    }
    return old.__getitem__, new.__getitem__


def counts(report):
    return {r["table_name"]: tuple(r)[1:] for r in report.collect()}


def test_every_difference_is_carried_over(spark, sources, tmp_path):
    old, new = sources
    lake = str(tmp_path)
    assert counts(sync.sync_lake(spark, old, lake, TABLES, width=20))["users"] == (0, 5, 0, 5)
    report = counts(sync.sync_lake(spark, new, lake, TABLES, width=20))
    assert report["users"] == (5, 3, 3, 5)
    extra, gone = (a("user_sim_log").exceptAll(b("user_sim_log")).count() for a, b in ((new, old), (old, new)))
    assert report["user_sim_log"] == (old("user_sim_log").count(), extra, gone, new("user_sim_log").count())
    assert all(same(new(name), read_table(spark, lake, name)) for name in TABLES)
    assert same(current_attempts(new("user_sim_log")).drop("stored_duration"), read_table(spark, lake, "current_attempts"))
    before = {name: versions.VersionedTable(spark, table_path(lake, name)).number for name in (*TABLES, "current_attempts")}
    assert {c[1:3] for c in counts(sync.sync_lake(spark, new, lake, TABLES, width=20)).values()} == {(0, 0)}
    assert before == {name: versions.VersionedTable(spark, table_path(lake, name)).number for name in before}
    assert Tables(spark, lake).learners.count() == 3


def test_only_parts_that_differ_are_written(spark, tmp_path):
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    path = str(tmp_path / "t")
    sync.sync_table(spark, rows, path, "k", 10)
    first = versions.VersionedTable(spark, path).parts
    changed = rows.where("k <> 95").withColumn("v", F.when(F.col("k") == 33, "y").otherwise(F.col("v")))
    assert sync.sync_table(spark, changed, path, "k", 10) == (100, 1, 2, 99)
    second = versions.VersionedTable(spark, path).parts
    assert {p for p in first if first[p] != second[p]} == {3, 9}
    assert sync.sync_table(spark, changed.where("false"), path, "k", 10) == (99, 0, 99, 0)
    assert versions.VersionedTable(spark, path).read().count() == 0
    wider = rows.withColumn("w", F.lit(1))
    assert sync.sync_table(spark, wider, path, "k", 10) == (0, 100, 0, 100)
    assert same(wider, versions.VersionedTable(spark, path).read())


STEPS = [(versions.VersionedTable, "write"), (versions.VersionedTable, "switch"), (sync, "copies_apart"), (sync, "refresh_current_attempts"), (sync, "record_checkpoint")]


@pytest.mark.parametrize("late", [False, True])
@pytest.mark.parametrize("place, step", STEPS)
def test_a_run_can_break_off_anywhere(spark, sources, tmp_path, monkeypatch, place, step, late):
    """Each step fails once, before or after it has done its work; then the run is repeated."""
    old, new = sources
    lake, work = str(tmp_path), getattr(place, step)
    sync.sync_lake(spark, old, lake, ["user_sim_log"], dt.date(2025, 1, 1))

    def fail(*args, **kwargs):
        if late:
            work(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(place, step, fail)
        with pytest.raises(InterruptedError):
            sync.sync_lake(spark, new, lake, ["user_sim_log"])
    sync.sync_lake(spark, new, lake, ["user_sim_log"])
    assert same(new("user_sim_log"), read_table(spark, lake, "user_sim_log"))
    assert same(current_attempts(new("user_sim_log")).drop("stored_duration"), read_table(spark, lake, "current_attempts"))
