"""A stored search index of survey comments, and how often themes come up in them.

Comments are stored by month in blocks, one folder each. Beside them, a small
table says which runs of three letters, digits or spaces occur in which block.
A search looks up there what its expression can't do without, and then reads
only the blocks that have it. The regular expressions decide on the comments
themselves, so an indexed search returns the rows of a plain one. Expressions
without three plain characters in a row read every block.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.columns import pct
from learnlytics.operators.surveys import kept_comments, matches_search, search_terms
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables

THEMES = {
    "Praise": "great|helpful|excellent",
    "Price": "price|budget",
    "Trust without team": "trust & ^team",
    "Length": "too long",
}
COMMENTS_PER_BLOCK = 50_000

#: More blocks than this are not worth naming one by one: the search then reads them all.
MAX_NAMED_BLOCKS = 1_000


def build_comment_index(t: Tables, scope: Scope, path: str, per_block: int = COMMENTS_PER_BLOCK) -> None:
    """Store the kept comments of the scope, their index, and their number per sim and month, below ``path``."""
    month = F.trunc("end_ts", "month").alias("month")
    kept = kept_comments(t, scope).select("simid", "questionid", "answerid", "answer", month)
    kept.write.parquet(f"{path}/unsorted")
    kept = t.spark.read.parquet(f"{path}/unsorted")
    n_blocks = max(1, -(-kept.count() // per_block))
    # Range bounds are found once and rows keep their range, so a repeated task writes the same block again.
    dealt = kept.repartitionByRange(n_blocks, "month", "answerid").withColumn("block", F.spark_partition_id())
    dealt.write.partitionBy("block").parquet(f"{path}/comments")

    stored = _comments(t.spark, path)
    grams = stored.select("block", F.explode(F.array_distinct(_grams(F.col("answer")))).alias("gram")).distinct()
    grams.repartitionByRange("gram").sortWithinPartitions("gram").write.parquet(f"{path}/grams")
    stored.groupBy("simid", "month").agg(F.count(F.lit(1)).alias("total")).write.parquet(f"{path}/totals")


def _comments(spark: SparkSession, path: str) -> DataFrame:
    fields = "simid long, questionid long, answerid long, answer string, month date, block int"
    return spark.read.schema(fields).parquet(f"{path}/comments")


def _grams(text: Column) -> Column:
    """Every run of three plain characters, in capitals.

    A search that ignores case also takes 'ſ' for an s, 'ı' and 'İ' for an i, and the Kelvin sign for a k.
    """
    capitals = F.upper(F.translate(text, "\u0130\u212a", "IK"))
    return F.regexp_extract_all(capitals, F.lit("(?=([A-Z0-9 ]{3}))"), F.lit(1))


def needed_grams(pattern: str) -> list[list[str]] | None:
    """For each alternative of a regular expression, runs of three characters that every match holds.

    ``None`` if some alternative has none, or if the expression uses groups, classes or escapes.
    """
    if re.search(r"[\\()\[\]{}]", pattern):
        return None
    needed = []
    for alternative in pattern.split("|"):
        certain = re.sub(r".[?*]", "\n", alternative, flags=re.DOTALL)  # these characters may be absent
        runs = re.findall(r"[A-Za-z0-9 ]{3,}", certain)
        grams = sorted({run[i : i + 3].upper() for run in runs for i in range(len(run) - 2)})
        if not grams:
            return None
        needed.append(grams)
    return needed


def blocks_to_read(spark: SparkSession, path: str, query: str) -> list[int] | None:
    """Blocks that may hold matches of a search expression; ``None`` means all. One number per block is collected."""
    terms = [needed_grams(pattern) for pattern, negated in search_terms(query) if not negated]
    terms = [alternatives for alternatives in terms if alternatives is not None]
    if not terms:
        return None
    wanted = sorted({gram for alternatives in terms for grams in alternatives for gram in grams})
    found = spark.read.parquet(f"{path}/grams").where(F.col("gram").isin(wanted)).groupBy("block").agg(F.collect_set("gram").alias("found"))

    def has_all(grams: list[str]) -> Column:
        return reduce(and_, [F.array_contains("found", gram) for gram in grams])

    fitting = found.where(reduce(and_, [reduce(or_, [has_all(grams) for grams in alternatives]) for alternatives in terms]))
    blocks = [row["block"] for row in fitting.select("block").limit(MAX_NAMED_BLOCKS + 1).collect()]
    return sorted(blocks) if len(blocks) <= MAX_NAMED_BLOCKS else None


def _narrowed(spark: SparkSession, path: str, queries: list[str]) -> DataFrame:
    """The comments of all blocks that any of the expressions needs."""
    needed = [blocks_to_read(spark, path, query) for query in queries]
    comments = _comments(spark, path)
    if any(blocks is None for blocks in needed):
        return comments
    return comments.where(F.col("block").isin(sorted({block for blocks in needed for block in blocks})))


def search_index(spark: SparkSession, path: str, query: str) -> DataFrame:
    """The comments that match a search expression, as ``search_comments`` finds them."""
    hits = _narrowed(spark, path, [query]).where(matches_search(F.col("answer"), query))
    counts = hits.groupBy("questionid").agg(F.count(F.lit(1)).alias("n_matches"))
    return hits.select("questionid", "answerid", "answer").join(counts, "questionid")


def theme_trends(spark: SparkSession, path: str, themes: Mapping[str, str] = THEMES) -> DataFrame:
    """Comments with each theme per sim and month, beside all comments of that sim and month.

    A theme is a name and a search expression. Months are those in which the
    comments' attempts ended; comments without that date form a month of their
    own, which is null. All themes are counted in one pass over the blocks that
    they need; the totals are stored with the index.
    """
    if not themes:
        raise ValueError("name at least one theme")
    having = F.array_compact(F.array(*[F.when(matches_search(F.col("answer"), query), name) for name, query in themes.items()]))
    hits = _narrowed(spark, path, list(themes.values())).select("simid", "month", F.explode(having).alias("theme"))
    names = F.explode(F.array(*[F.lit(name) for name in themes])).alias("theme")
    totals = spark.read.parquet(f"{path}/totals").select(names, "simid", "month", F.lit(0).alias("hit"), "total")
    counted = totals.unionByName(hits.select("theme", "simid", "month", F.lit(1).alias("hit"), F.lit(0).cast("long").alias("total")))
    sums = counted.groupBy("theme", "simid", "month").agg(F.sum("hit").alias("n"), F.sum("total").alias("total"))
    return sums.withColumn("pct", pct("n", "total"))
