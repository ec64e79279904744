"""Incremental loads: after every run the lake holds exactly what the source holds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from learnlytics.sources import ingest, versions
from learnlytics.sources.lake import read_table, table_path

LAST_DAY = dt.date(2030, 1, 1)


@pytest.fixture
def log(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/user_sim_log.parquet")


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_append_continues_a_backfill(spark, log, tmp_path):
    middle = dt.date(2024, 9, 1)
    lake = str(tmp_path)
    ingest.backfill(spark, lambda name: log.where(F.col("dt") <= middle), lake, ["user_sim_log"], run_date=middle)
    assert same(log, ingest.append_by_date(spark, log, lake, "user_sim_log", LAST_DAY))


def test_days_that_left_the_source_leave_the_lake(spark, log, tmp_path):
    lake, middle = str(tmp_path), dt.date(2024, 9, 1)
    ingest.backfill(spark, lambda name: log, lake, ["user_sim_log"], run_date=middle)
    late = log.where(F.col("dt") > middle).agg(F.min("dt")).first()[0]
    without = log.where(F.col("dt") != late)
    assert without.count() < log.count()
    assert same(without, ingest.append_by_date(spark, without, lake, "user_sim_log", LAST_DAY))


def test_an_interrupted_append_by_key_repeats_nothing(spark, data_dir, tmp_path, monkeypatch):
    scores = spark.read.parquet(f"{data_dir}/sf0.001/sim_score_log.parquet")
    cut = scores.agg(F.percentile_approx("id", 0.5)).first()[0]
    path = table_path(str(tmp_path), "sim_score_log")
    scores.where(F.col("id") <= cut).write.parquet(path)

    def stop(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "record_checkpoint", stop)
        with pytest.raises(InterruptedError):
            ingest.append_by_key(spark, scores, str(tmp_path), "sim_score_log", "id")
    assert ingest.append_by_key(spark, scores, str(tmp_path), "sim_score_log", "id")[0] == 0
    assert same(scores, spark.read.parquet(path))


def test_a_key_append_keeps_the_day_of_the_table(spark, tmp_path):
    lake, day = str(tmp_path), dt.date(2024, 9, 1)
    ingest.record_checkpoint(spark, lake, "sim_score_log", checkpoint=day)
    ingest.record_checkpoint(spark, lake, "sim_score_log", max_key=7)
    assert ingest.checkpoint_date(spark, lake, "sim_score_log") == day


def test_stored_current_attempts_follow_the_log(spark, log, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "KEYS_PER_PART", 100)
    lake, middle = str(tmp_path), dt.date(2024, 9, 1)
    want = ingest.merge_current_attempts(None, log)
    newer, older = log.where(F.col("dt") > middle), log.where(F.col("dt") <= middle)
    for batch in (newer, older, newer):  # out of order, and one of them twice
        got = ingest.update_current_attempts(spark, lake, batch)
    assert same(want, got) and got.count() == want.count()
    assert ingest.checkpoint_date(spark, lake, "current_attempts") == log.agg(F.max("dt")).first()[0]

    files = lambda: set(read_table(spark, lake, "current_attempts").inputFiles())
    before = files()
    ingest.update_current_attempts(spark, lake, log.where(F.col("logid") == log.agg(F.max("logid")).first()[0]))
    assert len(before - files()) == 1 < len(before)


def test_unrecorded_durations_add_no_time(spark, log, data_dir, tmp_path):
    """Made-up change for the test: attempts that ended lose their recorded duration."""
    import os

    from learnlytics.operators.cohort import numbered_attempts
    from learnlytics.scope import Scope
    from learnlytics.sources.lake import Tables

    for name in os.listdir(f"{data_dir}/sf0.001"):
        if name != "user_sim_log.parquet":
            os.symlink(f"{data_dir}/sf0.001/{name}", tmp_path / name)
    log.withColumn("duration", F.lit(None).cast("long")).write.parquet(str(tmp_path / "user_sim_log.parquet"))
    assert numbered_attempts(Tables(spark, str(tmp_path)), Scope()).agg(F.sum("cum_seconds")).first()[0] == 0
