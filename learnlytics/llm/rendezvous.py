"""Sharding by weighted rendezvous hashing.

Every record key draws a score for every shard from a hash of the key and the
shard's number, and goes to the shard with the best score. A new shard only
wins the records for which its own draw is best, so growing from n to n + 1
equal shards moves about one record in n + 1, all of them into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from learnlytics.llm.columns import spare

#: Records that one task numbers at a time.
RUN_ROWS = 200_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of a key; shard i receives a share of the keys in proportion to ``weights[i]``.

    A shard of weight 0 gets nothing. Null keys all belong to one shard, as
    any other repeated key does.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight < 0:
            raise ValueError("shard weights can't be negative")
        if weight:
            # A uniform draw in (0, 1); -ln(u) / w is then exponential with rate w,
            # and the smallest of these belongs to shard i with probability w_i / sum(w).
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / F.lit(2.0**53)
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard")))
    if not draws:
        raise ValueError("no shard has a weight above 0")
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign(df: DataFrame, key: str, weights: Sequence[float], shard: str = "shard") -> DataFrame:
    """Add each row's shard. An existing column of that name is replaced."""
    return df.withColumn(shard, shard_of(F.col(key), weights))


def number_slots(df: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    No task sees a whole shard: its rows are dealt by a hash of all their
    columns into runs of about ``RUN_ROWS`` rows. Each run is numbered alone, and the
    counts of the runs before it are added. Rows equal in every column are
    interchangeable, so any order among them gives the same result.
    """
    run, row, of_shard, of_run, start = spare(df, "run", "row", "of_shard", "of_run", "start")
    n_runs = max(1, df.count() // RUN_ROWS)
    # A record's run depends on its whole row, so that copies of one key are split too.
    dealt = df.withColumn(run, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(n_runs)).cast("int"))
    before = Window.partitionBy(shard).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(shard, run)
        .count()
        .select(F.col(shard).alias(of_shard), F.col(run).alias(of_run), F.coalesce(F.sum("count").over(before), F.lit(0)).alias(start))
    )
    numbered = dealt.withColumn(row, F.row_number().over(Window.partitionBy(shard, run).orderBy(key)) - 1)
    joined = numbered.join(starts, (F.col(shard) == F.col(of_shard)) & (F.col(run) == F.col(of_run)))
    return joined.withColumn(slot, (F.col(start) + F.col(row)).cast("long")).drop(run, row, of_shard, of_run, start)


def shard_documents(spark: SparkSession, sf_dir: str, n_shards: int = 16) -> DataFrame:
    """Deal all documents into equal shards by their id, with each one's place once a shard is added."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = assign(docs, "doc_id", [1.0] * n_shards)
    placed = assign(placed, "doc_id", [1.0] * (n_shards + 1), "grown_shard").withColumn("law", F.lit("key"))
    return number_slots(placed, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
