"""Approximate aggregates for very large lakes: mergeable distinct-count sketches and quantiles.

Exact distinct counts and medians need every distinct value of a group in one
task. These keep a bounded summary per group instead, built map-side and
merged after the shuffle, so a hot sim costs no more memory than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.sources.lake import Tables

# HyperLogLog register count 2^12: about 1.6% relative standard error.
HLL_LG_K = 12
# percentile_approx accuracy: rank error at most 1/10000 of the group's rows.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def learner_attempts_all_time(t: Tables) -> DataFrame:
    return t.current.join(t.learners.select("userid"), "userid", "left_semi")


def monthly_learner_sketches(t: Tables) -> DataFrame:
    """(simid, month, sketch): an HLL sketch of distinct learners per sim and month.

    Sketches are binary and mergeable: ``hll_union_agg`` rolls months up into
    quarters, years or all sims without touching the attempt log again.
    """
    att = learner_attempts_all_time(t)
    return att.groupBy("simid", F.trunc(F.to_date("start_ts"), "month").alias("month")).agg(
        F.hll_sketch_agg("userid", HLL_LG_K).alias("sketch")
    )


def approx_distinct_learners(t: Tables) -> DataFrame:
    return monthly_learner_sketches(t).select(
        "simid", "month", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_learners")
    )


def approx_duration_quantiles(t: Tables) -> DataFrame:
    """Median, p90 and p99 of minutes per completed attempt, per sim; n is exact.

    Only attempts with a recorded duration count; none is derived from the times.
    """
    att = learner_attempts_all_time(t).filter((F.col("complete") == 1) & F.col("stored_duration").isNotNull())
    minutes = F.col("stored_duration").cast("double") / F.lit(60.0)
    q = F.percentile_approx(minutes, list(QUANTILES), QUANTILE_ACCURACY)
    return att.groupBy("simid").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "simid",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def rollup_learner_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct learners at a coarser grain (e.g. per sim, or per month for all sims) by merging sketches.

    ``sketches`` is ``monthly_learner_sketches`` output, possibly stored; the
    merge reads only the sketches, never the attempt log.
    """
    merged = sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*keys, F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_learners"))
