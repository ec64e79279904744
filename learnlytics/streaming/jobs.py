"""Structured Streaming jobs over landed log files.

Each job reads a folder where the operational database lands Parquet files and
keeps a restart checkpoint. Rows may land in any order, weeks late or twice.
No stream keeps state of its own: every micro-batch is compared with what
earlier ones stored, within the range of keys that the batch holds, so that the
scans skip most stored files. A batch repeated after a restart gives the
same stored rows.

* ``ingest_attempts``        landed attempt snapshots stored once each
* ``run_daily_completions``  completed attempts and learners per sim and end day
* ``run_edge_traffic``       decision rows and attempts per dialogue edge

The two running results are stored batch by batch, only for the days and edges
that the batch changed; reading them puts the batches together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.functions.columns import flag01
from learnlytics.sources.lake import path_exists
from learnlytics.streaming.batches import BatchTable

EDGE = ("simid", "relationid")

#: Attempt snapshots are merged in this order, so that a range of landing days lies in few files.
ATTEMPT_ORDER = ("dt", "logid")
BATCHES_PER_MERGE = 100


def landed_files(spark: SparkSession, landing: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``landing``; each file is taken once."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(landing)


def _run_to_end(stream: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything landed so far to ``store``, then stop (restartable from ``checkpoint``)."""
    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table that may not have been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _in_range(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows whose ``key`` lies within the batch's range, or is null."""
    low, high = batch.agg(F.min(key), F.max(key)).first()
    return stored.where(F.col(key).between(F.lit(low), F.lit(high)) | F.col(key).isNull())


def _unseen(rows: DataFrame, stored: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows whose keys (nulls count as equal) are not stored yet."""
    seen = stored.select(*[F.col(k).alias(f"seen_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"seen_{k}")) for k in keys]
    return rows.join(seen, same, "left_anti")


# --- landed attempt snapshots ------------------------------------------------------------


def ingest_attempts(
    spark: SparkSession, landing: str, schema: T.StructType, table: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Store every landed attempt snapshot once; rows equal in (logid, dt) are copies.

    Each batch is compared with the stored rows of the landing days it spans.
    The stream merges its small batches from time to time; ``BatchTable.merge``
    may also run beside it.
    """
    stored = BatchTable(spark, table, schema, ATTEMPT_ORDER)

    def store(batch: DataFrame, batch_id: int) -> None:
        earlier = _in_range(stored.read(batch.sparkSession), batch, "dt")
        stored.add(_unseen(batch.dropDuplicates(["logid", "dt"]), earlier, ("logid", "dt")))
        if stored.small_parts() >= BATCHES_PER_MERGE:
            stored.merge()
            stored.remove_replaced()

    _run_to_end(landed_files(spark, landing, schema, max_files), store, checkpoint)
    return stored.read()


# --- dialogue edge traffic --------------------------------------------------------------------

#: Ids are stored in blocks of consecutive values, so that no stored list grows beyond 2 ** BLOCK_BITS ids.
BLOCK_BITS = 18


def run_edge_traffic(
    spark: SparkSession, landing: str, schema: T.StructType, base: str, max_files: int | None = None
) -> DataFrame:
    """Consume what has landed; return rows, attempts and the latest end per dialogue edge.

    Ids and attempts are stored once per edge below ``base``, as lists of whole
    numbers. A batch adds those that its edges did not have yet to ``<base>/result``.
    """
    edge_fields = [schema[c] for c in EDGE]
    counted = {"n_rows": "id", "n_attempts": "logid"}
    of_batch = T.StructField("batch_id", T.LongType())
    totals = T.StructType([*edge_fields, *[T.StructField(n, T.LongType()) for n in counted], T.StructField("last_end", schema["end"].dataType)])

    def store(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changes = batch.groupBy(*EDGE).agg(*[F.lit(0).cast("long").alias(n) for n in counted], F.max("end").alias("last_end"))
        for name, key in counted.items():
            ids = T.StructField("ids", T.ArrayType(schema[key].dataType))
            kept = T.StructType([*edge_fields, T.StructField("block", T.LongType()), ids, T.StructField("n_ids", T.LongType()), of_batch])
            earlier = _stored(session, f"{base}/{name}", kept).where(F.col("batch_id") < batch_id)
            path = f"{base}/{name}/batch_id={batch_id}"
            _new_ids(batch, earlier, key).write.mode("overwrite").parquet(path)
            new = session.read.schema(kept[:-1]).parquet(path).groupBy(*EDGE).agg(F.sum("n_ids").alias(name))
            changes = changes.unionByName(new, allowMissingColumns=True)
        _edge_totals(changes).write.mode("overwrite").parquet(f"{base}/result/batch_id={batch_id}")

    _run_to_end(landed_files(spark, landing, schema, max_files), store, f"{base}/checkpoint")
    return _edge_totals(_stored(spark, f"{base}/result", totals))


def _new_ids(batch: DataFrame, earlier: DataFrame, key: str) -> DataFrame:
    """The batch's values of ``key`` that its edges did not have yet, listed per edge and block.

    Stored lists are compared whole, so earlier batches cost little however many there are.
    """
    block = F.shiftright(F.col(key).cast("long"), BLOCK_BITS).alias("block")
    landed = batch.where(F.col(key).isNotNull()).select(*EDGE, block, F.col(key).alias("id"))
    known = _in_range(earlier, landed, "block").select(*EDGE, "block", F.col("ids").alias("known"))
    rows = landed.unionByName(known, allowMissingColumns=True)
    # Groups are sorted by their first column; a hash tells most of them apart without comparing texts.
    lists = rows.groupBy(F.xxhash64(*EDGE, "block").alias("hash"), *EDGE, "block").agg(
        F.collect_set("id").alias("landed"), F.flatten(F.collect_list("known")).alias("known")
    )
    new = lists.select(*EDGE, "block", F.array_except("landed", "known").alias("ids"))
    return new.withColumn("n_ids", F.size("ids").cast("long")).where(F.col("n_ids") > 0)


def _edge_totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*EDGE).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_attempts").alias("n_attempts"), F.max("last_end").alias("last_end")
    )


# --- completed attempts per day ----------------------------------------------------------------

STATE = ("dt", "simid", "userid", "day")
MOVES = (
    "logid long, dt date, simid long, userid long, day date, "
    "was_dt date, was_simid long, was_userid long, was_day date, batch_id long"
)
DAILY = "simid long, day date, n_completed long, n_learners long, batch_id long"


def run_daily_completions(
    spark: SparkSession, landing: str, schema: T.StructType, base: str, max_files: int | None = None
) -> DataFrame:
    """Consume what has landed; return completed attempts and their learners per sim and end day.

    An attempt counts once, on the end day of its newest snapshot. Every batch
    stores the attempts that it moved, with their state before and after, and
    recounts only the days that lost or gained one.
    """
    complete = flag01("complete", schema["complete"].dataType) == 1
    snapshots = landed_files(spark, landing, schema, max_files).select(
        "logid", "dt", "simid", "userid", F.when(complete, F.to_date("end")).alias("day")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        session, moves = batch.sparkSession, f"{base}/moves"
        earlier = _stored(session, moves, MOVES).where(F.col("batch_id") < batch_id)
        known = _newest(_in_range(earlier, batch, "logid")).select(*[F.col(c).alias(f"was_{c}") for c in ("logid", *STATE)])
        moved = _newest(batch).join(known, F.col("logid").eqNullSafe(F.col("was_logid")), "left").drop("was_logid")
        moved = moved.where(F.col("was_dt").isNull() | (F.col("dt") > F.col("was_dt")))
        moved.write.mode("overwrite").parquet(f"{moves}/batch_id={batch_id}")

        history = _stored(session, moves, MOVES).where(F.col("batch_id") <= batch_id)
        touched = _entries(history.where(F.col("batch_id") == batch_id)).select("day").distinct()
        days = [row["day"] for row in touched.collect()]  # at most one row per calendar day
        learners = _entries(history).where(F.col("day").isin(days)).groupBy("simid", "day", "userid").agg(F.sum("n").alias("n"))
        counts = learners.groupBy("simid", "day").agg(
            F.sum("n").alias("n_completed"), F.count(F.when(F.col("n") > 0, F.col("userid"))).alias("n_learners")
        )
        counts.write.mode("overwrite").parquet(f"{base}/result/batch_id={batch_id}")

    _run_to_end(snapshots, store, f"{base}/checkpoint")
    latest = [F.max_by(c, "batch_id").alias(c) for c in ("n_completed", "n_learners")]
    return _stored(spark, f"{base}/result", DAILY).groupBy("simid", "day").agg(*latest).where(F.col("n_completed") > 0)


def _newest(snapshots: DataFrame) -> DataFrame:
    """Each attempt's state at its latest landing day; ``day`` is null unless it is completed."""
    return snapshots.groupBy("logid").agg(F.max("dt").alias("dt"), *[F.max_by(c, "dt").alias(c) for c in STATE[1:]])


def _entries(moves: DataFrame) -> DataFrame:
    """One entry more on the day that an attempt moved to, one less on the day that it left."""
    gained = moves.select("simid", "day", "userid", F.lit(1).alias("n"))
    lost = moves.select(F.col("was_simid").alias("simid"), F.col("was_day").alias("day"), F.col("was_userid").alias("userid"), F.lit(-1).alias("n"))
    return gained.union(lost).where(F.col("day").isNotNull())
