"""The lake: one Parquet dataset per raw table, read lazily.

``Tables`` is the catalogue every operator takes. It reads ``<root>/<name>.parquet``
(a file or a folder of part files), keeps only the columns a query touches
(Catalyst prunes the scan), and offers the cleaned views most metrics share:
the current state of every attempt, and the accounts that are learners.
"""

from __future__ import annotations

import itertools
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.columns import flag01
from learnlytics.session import ship_package
from learnlytics.sources.versions import VersionedTable, has_versions

RAW_TABLES = (
    "simulation",
    "score",
    "users",
    "user_sim_log",
    "sim_score_log",
    "user_dialogue_log",
    "explore_sim_log",
    "quiz_question",
    "quiz_option",
    "quiz_answer",
    "scenario_docs",
)

# Tables whose size is fixed by the product catalogue (sims, skills, questions,
# options, documents), not by learner activity: safe to broadcast.
DIMENSION_TABLES = frozenset({"simulation", "score", "quiz_question", "quiz_option", "scenario_docs"})

# Largest stored size of a catalogue table that is broadcast into joins. Above
# it, no hint is given and the planner picks the join (a sort-merge join, or a
# broadcast that adaptive execution chooses from the sizes it measures).
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024

LOG_KEYS = {
    "simulation": "simid",
    "score": "scoreid",
    "users": "userid",
    "user_sim_log": "logid",
    "sim_score_log": "id",
    "user_dialogue_log": "id",
    "explore_sim_log": "logid",
    "quiz_question": "questionid",
    "quiz_option": "optionid",
    "quiz_answer": "answerid",
    "scenario_docs": "simid",
    "knowledge_question": "questionid",
    "knowledge_option": "optionid",
    "knowledge_answer": "answerid",
}

CURRENT_ATTEMPT_COLUMNS = (
    "logid",
    "simid",
    "userid",
    "start_ts",
    "end_ts",
    "duration",
    "complete",
    "passed",
    "assess",
    "languageid",
    "dt",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a table path (file-system metadata only, no data read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def read_table(spark: SparkSession, root: str, name: str, required: bool = True) -> DataFrame | None:
    """Read one raw table of a lake; a missing optional table gives ``None``."""
    path = table_path(root, name)
    if not required and not path_exists(spark, path):
        return None
    return VersionedTable(spark, path).read() if has_versions(spark, path) else spark.read.parquet(path)


def current_attempts(usl: DataFrame) -> DataFrame:
    """Latest snapshot of every attempt, with clean flags and durations.

    An attempt lands once when opened and again when closed (same logid, later
    ``dt``); rows equal in logid and dt are copies, so each column's value at
    the greatest ``dt`` is that snapshot's value. One ``max_by`` per column
    keeps the aggregation buffer fixed-width: it runs as a hash aggregate with
    a map-side partial step (repeated snapshots collapse before the shuffle),
    and Catalyst drops the columns a query never reads from the scan.
    """
    fields = {f.name: f.dataType for f in usl.schema.fields}
    start = "start" if "start" in fields else "start_ts"
    end = "end" if "end" in fields else "end_ts"
    passed = "pass" if "pass" in fields else "passed"
    dt = F.col("dt")
    latest = usl.groupBy("logid").agg(
        F.max_by("simid", dt).alias("simid"),
        F.max_by("userid", dt).alias("userid"),
        F.max_by(start, dt).alias("start_ts"),
        F.max_by(end, dt).alias("end_ts"),
        F.max_by("duration", dt).alias("duration"),
        F.max_by(flag01("complete", fields.get("complete")), dt).alias("complete"),
        F.max_by(flag01(passed, fields.get(passed)), dt).alias("passed"),
        F.max_by(F.col("assess") if "assess" in fields else F.lit(None).cast("int"), dt).alias("assess"),
        F.max_by("languageid", dt).alias("languageid"),
        F.max(dt).alias("dt"),
    )
    return latest.withColumn("stored_duration", F.col("duration")).withColumn(
        "duration", fill_duration(F.col("duration"), F.col("start_ts"), F.col("end_ts"))
    )


def fill_duration(duration: Column, start_ts: Column, end_ts: Column) -> Column:
    """Stored seconds, or whole seconds from start to end when missing."""
    return F.coalesce(
        duration.cast("bigint"),
        F.when(end_ts.isNotNull() & start_ts.isNotNull(), F.timestamp_diff("SECOND", start_ts, end_ts)),
    )


class Tables:
    """Lazy catalogue of a lake's raw tables and their shared clean views."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}
        self._sizes: dict[str, bool] = {}
        self._kept: dict[tuple, DataFrame] = {}
        self._shared_path: str | None = None
        self._locks: dict[tuple, threading.Lock] = {}
        self._numbers = itertools.count()
        ship_package(spark)

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def optional(self, name: str) -> DataFrame | None:
        if name not in self._cache:
            df = read_table(self.spark, self.root, name, required=False)
            if df is None:
                return None
            self._cache[name] = df
        return self._cache[name]

    def is_small(self, name: str) -> bool:
        """True when the stored table is within ``BROADCAST_LIMIT_BYTES``."""
        key = f"_small:{name}"
        if key not in self._sizes:
            path = table_path(self.root, name)
            self._sizes[key] = path_exists(self.spark, path) and stored_bytes(self.spark, path) <= BROADCAST_LIMIT_BYTES
        return self._sizes[key]

    @cached_property
    def catalogue_is_small(self) -> bool:
        """Every catalogue table present in the lake passed the size check."""
        return all(self.is_small(n) for n in DIMENSION_TABLES if path_exists(self.spark, table_path(self.root, n)))

    def dim(self, name: str) -> DataFrame:
        """A catalogue table, marked for broadcast joins when its stored size is checked to be small."""
        df = self.raw(name)
        return F.broadcast(df) if name in DIMENSION_TABLES and self.is_small(name) else df

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast hint for a frame bounded by the product catalogue.

        Such a frame has at most one row per sim, skill, question, option or
        document edge (a catalogue table, or an aggregate keyed by one). The
        hint is given only when the catalogue tables passed the size check;
        otherwise the planner chooses the join from measured sizes.
        """
        return F.broadcast(df) if self.catalogue_is_small else df

    @cached_property
    def current(self) -> DataFrame:
        """One row per attempt: its latest snapshot, flags as 0/1.

        It is always derived from the attempt log (one shuffle keyed by
        logid), so metrics never depend on how recent a stored copy is.
        """
        return current_attempts(self.raw("user_sim_log"))

    @cached_property
    def learners(self) -> DataFrame:
        """Accounts with the learner role (no group or uid filter)."""
        return self.raw("users").filter(F.col("roleid") == 1).select("userid", "uid", "groupid")

    def materialize_current(self, path: str) -> DataFrame:
        """Write the current-attempt view once and read it from ``path`` from now on.

        A report computes dozens of metrics from the same current attempts;
        storing them once (written to shared storage, so a lost executor
        costs no recomputation) spares every metric the de-duplication shuffle.
        """
        self.current.write.mode("overwrite").parquet(path)
        self.__dict__["current"] = self.spark.read.parquet(path)
        return self.current

    def keep(self, key: tuple, df: DataFrame, path: str) -> DataFrame:
        """Write a frame that several metrics share; ``kept`` returns the stored copy from now on."""
        df.write.mode("overwrite").parquet(path)
        self._kept[key] = self.spark.read.parquet(path)
        return self._kept[key]

    def kept(self, key: tuple) -> DataFrame | None:
        return self._kept.get(key)

    @contextmanager
    def sharing(self, path: str) -> Iterator[None]:
        """Meanwhile, ``share`` writes each frame below ``path`` when it is first asked for."""
        before, self._shared_path = self._shared_path, path
        try:
            yield
        finally:
            self._shared_path = before

    def share(self, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored copy of a frame, or the frame itself if there is none and nothing is being shared.

        Threads that need the same frame wait for the one that writes it.
        """
        with self._locks.setdefault(key, threading.Lock()):
            stored = self.kept(key)
            if stored is None and self._shared_path is not None:
                stored = self.keep(key, build(), f"{self._shared_path}/{key[0]}-{next(self._numbers)}")
        return build() if stored is None else stored

    def __getitem__(self, name: str) -> DataFrame:
        return self.raw(name)


def shared(metric: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a function of tables and scope whose result several metrics of a report use (see ``Tables.share``)."""

    @wraps(metric)
    def get(t: Tables, scope, *args, **kwargs) -> DataFrame:
        if args or kwargs:
            return metric(t, scope, *args, **kwargs)
        return t.share((metric.__name__, scope), lambda: metric(t, scope))

    return get


# Columns that date a table's rows, tried in this order, for scoped loading.
DATE_COLUMNS = ("start", "start_ts", "end", "end_ts", "dt")

# Log tables grow with learner activity; the lake partitions them by sim.
LOG_TABLES = frozenset({"user_sim_log", "sim_score_log", "user_dialogue_log", "explore_sim_log"})


def load_tables(
    spark: SparkSession,
    root: str,
    sim_ids=None,
    start=None,
    end=None,
    names=RAW_TABLES,
) -> dict[str, DataFrame]:
    """Raw tables restricted to the given sims and, on their first date column, to a date range.

    For extracts and exports only: metrics must read the unrestricted tables,
    because a date filter before the per-learner windows would hide a
    learner's true first start. Filters are pushed into the Parquet scans
    (and prune ``simid`` partitions of a partitioned lake).
    """
    out = {}
    for name in names:
        df = read_table(spark, root, name, required=False)
        if df is None:
            continue
        if sim_ids is not None and "simid" in df.columns:
            df = df.filter(F.col("simid").isin([int(s) for s in sim_ids]))
        date_col = next((c for c in DATE_COLUMNS if c in df.columns), None)
        if date_col is not None and (start is not None or end is not None):
            # The bare column is compared with day bounds, so the scan itself skips row groups.
            kind = df.schema[date_col].dataType
            if start is not None:
                df = df.filter(F.col(date_col) >= F.to_date(F.lit(start)).cast(kind))
            if end is not None:
                df = df.filter(F.col(date_col) < F.date_add(F.to_date(F.lit(end)), 1).cast(kind))
        out[name] = df
    return out


def write_table(df: DataFrame, root: str, name: str, layer: str = "raw", compression: str = "snappy") -> str:
    """Overwrite one table of a lake layer (``<root>/<layer>/<name>.parquet``); return its path.

    Log tables are partitioned by ``simid``, so a report on a few sims reads
    only their folders. Rows are clustered by sim before writing, giving each
    sim folder a few large files instead of one small file per task; a sim with
    many rows is split over several tasks.
    """
    path = table_path(f"{root.rstrip('/')}/{layer}", name)
    writer = df
    if name in LOG_TABLES and "simid" in df.columns:
        writer = df.hint("rebalance", F.col("simid"))
        w = writer.write.mode("overwrite").option("compression", compression).partitionBy("simid")
    else:
        w = writer.write.mode("overwrite").option("compression", compression)
    w.parquet(path)
    return path
