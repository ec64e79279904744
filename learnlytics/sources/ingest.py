"""Loading the operational database's tables into the lake, in full or incrementally.

A source is anything that yields a DataFrame per table name: Parquet exports
(``parquet_source``) or the operational database over JDBC (``jdbc_source``,
read in parallel slices of a numeric key). Every loader records what it did
in an append-only checkpoint log below the lake (``_checkpoints``), one row
per table and run, so a rerun knows where the last one stopped without any
file being rewritten in place.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.sources.lake import LOG_KEYS, RAW_TABLES, path_exists, table_path
from learnlytics.sources.lake import current_attempts as _current_attempts
from learnlytics.sources.versions import VersionedTable, part_of

Source = Callable[[str], DataFrame]

#: Tables that are loaded by landing day, and so are stored with one folder per day.
DATED_TABLES = frozenset({"user_sim_log"})

CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("checkpoint", T.DateType()),
        T.StructField("max_key", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("checkpoint", T.DateType()),
    ]
)

APPEND_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_appended", T.LongType()),
        T.StructField("max_key", T.LongType()),
    ]
)

SUBSET_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_kept", T.LongType())])

# Append-only log tables and their increasing keys (the first column).
KEYED_LOG_TABLES = ("sim_score_log", "explore_sim_log", "quiz_answer", "user_dialogue_log")


def parquet_source(spark: SparkSession, root: str) -> Source:
    """Tables exported as ``<root>/<name>.parquet``."""
    return lambda name: spark.read.parquet(table_path(root, name))


def jdbc_source(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    bounds: Mapping[str, tuple[int, int]] | None = None,
    partitions: int = 64,
) -> Source:
    """Tables of a database over JDBC; tables with known key bounds are read in parallel slices.

    ``bounds`` maps a table to the (lowest, highest) value of its key; the read
    is split into ``partitions`` ranges of that key, one task each, instead of
    one task pulling the whole table through a single connection.
    """
    bounds = dict(bounds or {})

    def read(name: str) -> DataFrame:
        if name in bounds and name in LOG_KEYS:
            low, high = bounds[name]
            return spark.read.jdbc(
                url,
                name,
                column=LOG_KEYS[name],
                lowerBound=int(low),
                upperBound=int(high),
                numPartitions=partitions,
                properties=dict(properties),
            )
        return spark.read.jdbc(url, name, properties=dict(properties))

    return read


# --- checkpoint log ---------------------------------------------------------------


def checkpoint_log_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/_checkpoints"


def record_checkpoint(
    spark: SparkSession, lake: str, table: str, checkpoint: _dt.date | None = None, max_key: int | None = None
) -> None:
    """Append one checkpoint row for a table (the log is never rewritten)."""
    row = [(table, checkpoint, max_key, _dt.datetime.now())]
    spark.createDataFrame(row, CHECKPOINT_SCHEMA).coalesce(1).write.mode("append").parquet(checkpoint_log_path(lake))


def checkpoints(spark: SparkSession, lake: str) -> DataFrame:
    """The latest day and the latest key recorded for every table in the lake's log."""
    path = checkpoint_log_path(lake)
    if not path_exists(spark, path):
        return spark.createDataFrame([], CHECKPOINT_SCHEMA)
    log = spark.read.schema(CHECKPOINT_SCHEMA).parquet(path)
    return log.groupBy("table_name").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("recorded_at"))).alias(c) for c in ("checkpoint", "max_key")],
        F.max("recorded_at").alias("recorded_at"),
    )


def checkpoint_date(spark: SparkSession, lake: str, table: str) -> _dt.date | None:
    rows = checkpoints(spark, lake).filter(F.col("table_name") == table).select("checkpoint").collect()
    return rows[0][0] if rows else None


def table_loaded(spark: SparkSession, lake: str, table: str) -> bool:
    """True when a complete copy of the table is in the lake (its write committed)."""
    return path_exists(spark, f"{table_path(lake, table)}/_SUCCESS")


def write_folders(df: DataFrame, dest: str, by: str = "dt", replace: str = "static") -> None:
    """Write a table with one folder per value of ``by``; large folders are split over several tasks.

    With ``replace="dynamic"`` only the folders that ``df`` has rows for are replaced.
    """
    rows = df.hint("rebalance", F.col(by)).write.mode("overwrite")
    rows.option("partitionOverwriteMode", replace).partitionBy(by).parquet(dest)


# --- full copies --------------------------------------------------------------------


def backfill(
    spark: SparkSession,
    source: Source,
    lake: str,
    tables: Iterable[str] = RAW_TABLES,
    where: Mapping[str, str | Column] | None = None,
    run_date: _dt.date | None = None,
) -> DataFrame:
    """Copy whole tables into the lake; skip tables already there; one failure stops nothing.

    Each copy is one distributed read and write. The row count comes from the
    written copy's Parquet footers, so the source is read only once.
    """
    run_date = run_date or _dt.date.today()
    where = dict(where or {})
    report = []
    for name in tables:
        if table_loaded(spark, lake, name):
            report.append((name, "skipped", 0, None))
            continue
        try:
            df = source(name)
            if name in where:
                cond = where[name]
                df = df.filter(F.expr(cond) if isinstance(cond, str) else cond)
            dest = table_path(lake, name)
            write_folders(df, dest) if name in DATED_TABLES else df.write.mode("overwrite").parquet(dest)
            written = spark.read.parquet(dest).count()
            record_checkpoint(spark, lake, name, checkpoint=run_date)
            report.append((name, "loaded", int(written), run_date))
        except Exception:  # a failed table is reported and the others still load
            report.append((name, "failed", 0, None))
    return spark.createDataFrame(report, BACKFILL_SCHEMA)


# --- incremental copies -----------------------------------------------------------------


def append_by_date(
    spark: SparkSession,
    source: DataFrame,
    lake: str,
    table: str,
    run_date: _dt.date,
    date_col: str = "dt",
) -> DataFrame:
    """Reload landing days from the checkpoint day through ``run_date``; return the lake copy.

    The lake copy is partitioned by ``date_col``, as :func:`backfill` writes it.
    All stored days from the checkpoint day on are replaced by the source
    rows with checkpoint <= day <= run_date; older days are not touched, and
    rerunning with the same dates gives the same copy. The checkpoint day itself is
    reloaded, so rows that landed later that day are not lost. A stored day
    that the source no longer has becomes empty. Without a checkpoint nothing is done.
    """
    dest = table_path(lake, table)
    start = checkpoint_date(spark, lake, table)
    if start is None:
        return spark.read.parquet(dest)
    fresh = source.filter(F.col(date_col).between(F.lit(start), F.lit(run_date)))
    columns = source.columns
    stored = spark.read.parquet(dest)
    # One row per landing day, from folder names.
    gone = stored.filter(F.col(date_col) >= F.lit(start)).select(date_col).distinct().join(fresh.select(date_col).distinct(), date_col, "left_anti")
    vanished = [row[0] for row in gone.collect()]
    write_folders(fresh, dest, date_col, replace="dynamic")
    nothing = spark.createDataFrame([], stored.drop(date_col).schema)
    for day in vanished:
        nothing.write.mode("overwrite").parquet(f"{dest}/{date_col}={day}")
    record_checkpoint(spark, lake, table, checkpoint=run_date)
    return spark.read.parquet(dest).select(*columns)


def append_by_key(spark: SparkSession, source: DataFrame, lake: str, table: str, key: str) -> tuple[int, int | None]:
    """Append source rows whose key exceeds the stored maximum; return (rows appended, max key).

    Existing files are never rewritten. An empty or missing lake copy gets
    nothing. The largest key is taken from the stored rows every time, so a run
    that was interrupted after its write repeats nothing, and the source is
    read up to a key fixed beforehand, so it may grow meanwhile. Rows updated in place at the source keep their old key and are
    not seen again: the tables loaded this way are append-only logs.
    """
    dest = table_path(lake, table)
    if not path_exists(spark, dest):
        return 0, None
    stored = spark.read.parquet(dest)
    mark = stored.agg(F.max(key)).first()[0]
    if mark is None:
        return 0, None
    top = source.agg(F.max(key)).first()[0]
    if top is None or top <= mark:
        return 0, int(mark)
    fresh = source.filter((F.col(key) > F.lit(mark)) & (F.col(key) <= F.lit(top)))
    before = stored.count()
    fresh.select(*stored.columns).write.mode("append").parquet(dest)
    record_checkpoint(spark, lake, table, max_key=int(top))
    return spark.read.parquet(dest).count() - before, int(top)


def append_tables_by_key(
    spark: SparkSession, source: Source, lake: str, tables: Iterable[str] = KEYED_LOG_TABLES
) -> DataFrame:
    """``append_by_key`` for each append-only log table; one report row per table."""
    report = []
    for name in tables:
        n, top = append_by_key(spark, source(name), lake, name, LOG_KEYS[name])
        report.append((name, n, top))
    return spark.createDataFrame(report, APPEND_SCHEMA)


# --- current-state attempts ----------------------------------------------------------------


def merge_current_attempts(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """One row per attempt after merging a batch of snapshots into the stored current state.

    Both sides are reduced to their latest snapshot per logid, so a later dt
    always wins, an older one never replaces a newer one, and merging the
    same batch twice or batches in any order gives the same table.
    """
    incoming = _current_attempts(batch).drop("stored_duration")
    if stored is None:
        return incoming
    return _current_attempts(stored.select(*incoming.columns).unionByName(incoming)).drop("stored_duration")


def update_current_attempts(spark: SparkSession, lake: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of snapshots into the lake's stored current attempts; return the table.

    The table has one part per range of attempt numbers, and only the parts that
    the batch touches are written anew. Attempt numbers grow with time, so these are few. The
    table changes in one step: a run that breaks off changes nothing. The latest
    landing day merged so far is recorded in the checkpoint log. Merging a batch
    again changes nothing.
    """
    table = VersionedTable(spark, table_path(lake, "current_attempts"))
    touched = [row[0] for row in batch.select(part_of("logid")).distinct().collect()]  # one row per range
    merged = merge_current_attempts(table.read(touched) if table.schema else None, batch)
    if touched or table.schema is None:
        fresh = table.write(merged.withColumn("part", part_of("logid")))
        table = table.switch(merged.schema, table.parts | fresh)
    last_day = batch.agg(F.max("dt")).first()[0]
    before = checkpoint_date(spark, lake, "current_attempts")
    record_checkpoint(spark, lake, "current_attempts", checkpoint=max(filter(None, (before, last_day)), default=None))
    return table.read()


# --- referentially consistent slices ----------------------------------------------------------


def extract_subset(
    spark: SparkSession,
    source: Source,
    out: str,
    sim_ids: Iterable[int] = (),
    sim_names: Iterable[str] = (),
) -> DataFrame:
    """Write the slice of a lake that belongs to the chosen sims; one report row per table.

    Sims are chosen by id or by exact trimmed name. Users are those with an
    attempt at a chosen sim; options and answers follow their questions. All
    cuts are semi joins; the planner broadcasts the small sides (the chosen
    sims and their question ids) when it estimates them small.
    """
    ids = [int(s) for s in sim_ids]
    names = [str(n) for n in sim_names]
    sim = source("simulation")
    chosen_cond = F.lit(False)
    if ids:
        chosen_cond = chosen_cond | F.col("simid").isin(ids)
    if names:
        chosen_cond = chosen_cond | F.trim(F.col("name")).isin(names)
    chosen = sim.filter(chosen_cond).select("simid").distinct()

    def by_sim(name: str) -> DataFrame:
        return source(name).join(chosen, "simid", "left_semi")

    sliced: dict[str, DataFrame] = {"simulation": sim.filter(chosen_cond)}
    for name in ("score", "quiz_question", "scenario_docs", "user_sim_log", "explore_sim_log", "sim_score_log", "user_dialogue_log"):
        sliced[name] = by_sim(name)
    attempt_users = sliced["user_sim_log"].select("userid").distinct()
    sliced["users"] = source("users").join(attempt_users, "userid", "left_semi")
    questions = sliced["quiz_question"].select("questionid").distinct()
    sliced["quiz_option"] = source("quiz_option").join(questions, "questionid", "left_semi")
    sliced["quiz_answer"] = source("quiz_answer").join(questions, "questionid", "left_semi")
    report = []
    for name, df in sliced.items():
        dest = table_path(out, name)
        df.write.mode("overwrite").parquet(dest)
        report.append((name, int(spark.read.parquet(dest).count())))
    return spark.createDataFrame(report, SUBSET_SCHEMA)
