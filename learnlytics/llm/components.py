"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.session import work_dir


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: ``node``, ``component``.

    ``edges`` has two long columns, ``a`` and ``b``. Every round hangs the larger
    neighbours of each node below its smallest one, then the smaller ones
    below the smallest of them, until only stars are left. The number of
    rounds grows with the logarithm of the longest path. Each round is
    checkpointed, so a lost executor never repeats earlier rounds.
    """
    work_dir(edges.sparkSession)  # names the checkpoint folder
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = edges.where("a <> b").select(larger, smaller).distinct().checkpoint()
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = found
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.where("a <> b").distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        below = hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = below.union(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
