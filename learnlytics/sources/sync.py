"""Bringing a lake level with its source, whatever has changed there.

Appending by day or by key misses rows that changed or vanished after they were
loaded. A sync compares every part of a table with the source by a digest. It
needs one pass over the source for that and none over the lake, whose digests
are stored. Only parts that differ are compared row by row and written anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.sources.ingest import Source, record_checkpoint
from learnlytics.sources.lake import LOG_KEYS, RAW_TABLES, current_attempts, table_path
from learnlytics.sources.versions import VersionedTable, part_digests, part_of, row_digests

SYNCED_TABLES = (*RAW_TABLES, "knowledge_question", "knowledge_option", "knowledge_answer")

REPORT = "table_name string, rows_before long, rows_added long, rows_removed long, rows_after long"

#: Tables that are synced at the same time.
PARALLEL = 4


def copies_apart(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """How many rows ``new`` has beyond ``old``, and ``old`` beyond ``new``; repeated rows count each time.

    Only two hashes of each row are shuffled. Rows with different columns differ.
    """
    signed = [df.select(*[h.alias(f"h{k}") for k, h in enumerate(row_digests(sorted(df.columns)))], F.lit(sign).alias("sign")) for df, sign in ((old, -1), (new, 1))]
    extra = signed[0].unionByName(signed[1]).groupBy("h0", "h1").agg(F.sum("sign").alias("extra"))
    more, fewer = extra.agg(F.sum(F.greatest("extra", F.lit(0))), F.sum(F.greatest(-F.col("extra"), F.lit(0)))).first()
    return int(more or 0), int(fewer or 0)


def sync_table(spark: SparkSession, source: DataFrame, path: str, key: str, width: int | None = None) -> tuple[int, int, int, int]:
    """Make a stored table equal to its source; return its rows before, rows added, rows removed and rows after.

    A missing table is created. Without differences no version is added. The
    source may change during the run: what is reported is what was stored.
    """
    table = VersionedTable(spark, path)
    rows = source.withColumn("part", part_of(key, width))
    there = part_digests(rows)
    same_columns = table.schema is not None and [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in source.schema]
    equal = {p for p, part in table.parts.items() if same_columns and there.get(p) == (part.rows, part.digest)}
    if table.schema is not None and same_columns and equal == there.keys() == table.parts.keys():
        return table.rows, 0, 0, table.rows
    changed = sorted(there.keys() - equal)
    fresh = table.write(rows.where(F.col("part").isin(changed))) if changed else {}
    new = table.switch(source.schema, {p: table.parts[p] for p in equal} | fresh)
    both = sorted(fresh.keys() & table.parts.keys())
    added, removed = copies_apart(table.read(both), new.read(both)) if both else (0, 0)
    added += sum(part.rows for p, part in fresh.items() if p not in table.parts)
    removed += sum(part.rows for p, part in table.parts.items() if p not in equal and p not in fresh)
    return table.rows, added, removed, new.rows


def refresh_current_attempts(spark: SparkSession, lake: str, width: int | None = None) -> VersionedTable:
    """Bring the stored current attempts level with the lake's attempt log.

    Both tables have the same ranges of attempts as parts, so only the parts
    whose log has changed since they were computed are computed again.
    """
    log = VersionedTable(spark, table_path(lake, "user_sim_log"))
    table = VersionedTable(spark, table_path(lake, "current_attempts"))
    level = {p for p, part in table.parts.items() if p in log.parts and part.made_from == log.parts[p].folder}
    stale = sorted(log.parts.keys() - level)
    if table.schema is not None and not stale and level == table.parts.keys():
        return table
    attempts = current_attempts(log.read(stale)).drop("stored_duration")
    sources = {p: log.parts[p].folder for p in stale}
    fresh = table.write(attempts.withColumn("part", part_of("logid", width)), sources) if stale else {}
    return table.switch(attempts.schema, {p: table.parts[p] for p in level} | fresh)


def sync_lake(
    spark: SparkSession,
    source: Source,
    lake: str,
    tables: Iterable[str] = SYNCED_TABLES,
    run_date: dt.date | None = None,
    width: int | None = None,
) -> DataFrame:
    """Sync every table, record a checkpoint for each, and refresh the current attempts; one report row per table.

    Each table changes in one step, so a run that breaks off anywhere can
    simply be repeated. ``width`` is the number of keys in a part; a lake keeps its value.
    """
    run_date = run_date or dt.date.today()

    def sync(name: str) -> tuple:
        counts = sync_table(spark, source(name), table_path(lake, name), LOG_KEYS[name], width)
        if name == "user_sim_log":
            refresh_current_attempts(spark, lake, width)
        return name, *counts

    report = []
    with ThreadPoolExecutor(PARALLEL) as pool:
        for row in pool.map(sync, tables):
            record_checkpoint(spark, lake, row[0], checkpoint=run_date)  # one at a time: they share a folder
            report.append(row)
    return spark.createDataFrame(report, REPORT)
