"""Streams over landed files: out-of-order landing, repeated files and restarts change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnlytics.sources.lake import Tables
from learnlytics.streaming import jobs as streams


def _land(spark, df, folder, parts=3):
    df.repartition(parts).write.parquet(folder)


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_attempt_streams_survive_restarts_and_disorder(spark, data_dir, tmp_path):
    lake = f"{data_dir}/sf0.001"
    usl = spark.read.parquet(f"{lake}/user_sim_log.parquet")
    cut = usl.agg(F.percentile_approx(F.datediff("dt", F.lit("1970-01-01")), 0.5)).first()[0]
    newer = usl.filter(F.datediff("dt", F.lit("1970-01-01")) > cut)
    older = usl.filter(F.datediff("dt", F.lit("1970-01-01")) <= cut)
    landing = tmp_path / "landing"
    glob = f"{landing}/*"

    # Newer snapshots land first; older ones, and a repeat of a landed file, come later.
    _land(spark, newer, f"{landing}/a")
    stored = streams.ingest_attempts(spark, glob, usl.schema, str(tmp_path / "lake"), str(tmp_path / "cp-ingest"), 1)
    first_counts = streams.run_daily_completions(spark, glob, usl.schema, str(tmp_path / "daily"), 1)
    assert _same(stored, newer.distinct())
    assert first_counts.count() > 0

    _land(spark, older, f"{landing}/b")
    repeat = spark.read.parquet(f"{landing}/a").inputFiles()[0]
    spark.read.parquet(repeat).write.parquet(f"{landing}/c")
    stored = streams.ingest_attempts(spark, glob, usl.schema, str(tmp_path / "lake"), str(tmp_path / "cp-ingest"), 1)
    daily = streams.run_daily_completions(spark, glob, usl.schema, str(tmp_path / "daily"), 1)
    assert _same(stored, usl.distinct())

    current = Tables(spark, lake).current
    done = current.filter((F.col("complete") == 1) & F.col("end_ts").isNotNull())
    want = done.groupBy("simid", F.to_date("end_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_completed"), F.count_distinct("userid").alias("n_learners")
    )
    assert _same(daily, want)

    # A rerun with nothing new landed changes nothing.
    again = streams.run_daily_completions(spark, glob, usl.schema, str(tmp_path / "daily"), 1)
    assert _same(again, want)
    assert streams.ingest_attempts(spark, glob, usl.schema, str(tmp_path / "lake"), str(tmp_path / "cp-ingest")).count() == usl.distinct().count()


def test_edge_traffic_ignores_repeated_landings(spark, data_dir, tmp_path):
    lake = f"{data_dir}/sf0.001"
    log = spark.read.parquet(f"{lake}/user_dialogue_log.parquet")
    landing = tmp_path / "landing"
    _land(spark, log, f"{landing}/a")
    _land(spark, log.limit(50), f"{landing}/b")  # a partial re-landing of rows already landed
    got = streams.run_edge_traffic(spark, f"{landing}/*", log.schema, str(tmp_path / "edges"), 2)
    want = log.groupBy("simid", "relationid").agg(
        F.count_distinct("id").alias("n_rows"), F.count_distinct("logid").alias("n_attempts"), F.max("end").alias("last_end")
    )
    assert _same(got, want)


def test_edge_traffic_stores_ids_as_lists(spark, tmp_path):
    """Few lists hold the ids seen; ids and edges may be null, repeated or shared."""
    rows = spark.range(4000).select(
        (F.col("id") % 1000).alias("id"),
        F.when(F.col("id") % 7 > 0, F.col("id") % 50 - 25).alias("logid"),
        F.when(F.col("id") % 2 > 0, 31).cast("long").alias("simid"),
        F.when(F.col("id") % 3 > 0, "1-2").alias("relationid"),
        F.timestamp_seconds("id").alias("end"),
    )
    rows = rows.withColumn("id", F.when(F.col("id") % 11 > 0, F.col("id")))
    landing, base = tmp_path / "landing", tmp_path / "edges"
    _land(spark, rows, f"{landing}/a", 4)
    got = streams.run_edge_traffic(spark, f"{landing}/*", rows.schema, str(base), 1)
    want = rows.groupBy("simid", "relationid").agg(
        F.count_distinct("id").alias("n_rows"), F.count_distinct("logid").alias("n_attempts"), F.max("end").alias("last_end")
    )
    assert _same(got, want)
    # Four edges, four batches, and two blocks at most: one for ids below zero.
    assert spark.read.parquet(f"{base}/n_rows").count() <= 4 * 4
    assert spark.read.parquet(f"{base}/n_attempts").count() <= 4 * 4 * 2
