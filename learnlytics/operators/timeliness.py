"""When learners complete a sim, and when their completions become known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.columns import flag01
from learnlytics.sources.lake import Tables


def time_to_completion(t: Tables) -> DataFrame:
    """Share of learners who have completed a sim so many days after their first start.

    Learners who haven't completed it yet count as long as they have been watched,
    up to the latest start in the log (the product-limit estimate).
    """
    attempts = t.current.join(t.learners.select("userid"), "userid", "left_semi")
    done = F.when(F.col("complete") == 1, F.coalesce("end_ts", "start_ts"))
    pairs = attempts.groupBy("simid", "userid").agg(F.to_date(F.min("start_ts")).alias("first"), F.to_date(F.min(done)).alias("done"))
    latest = t.raw("user_sim_log").agg(F.to_date(F.max("start"))).scalar()
    day = F.greatest(F.datediff(F.coalesce("done", latest), "first"), F.lit(0)).alias("day")
    # From here on there is one row per sim and day.
    days = pairs.groupBy("simid", day).agg(F.count(F.lit(1)).alias("n"), F.count("done").alias("n_completed"))
    later = Window.partitionBy("simid").orderBy(F.col("day").desc())
    risk = days.withColumn("n_at_risk", F.sum("n").over(later)).filter(F.col("n_completed") > 0)
    upto = Window.partitionBy("simid").orderBy("day")
    stay = F.product(1 - F.col("n_completed") / F.col("n_at_risk")).over(upto)
    return risk.select("simid", F.col("day").cast("int"), "n_at_risk", "n_completed", (100 * (1 - stay)).alias("pct_completed"))


def completion_restatements(t: Tables) -> DataFrame:
    """Completions of each month as they were known when it closed, 7 and 30 days later, and now.

    A snapshot of an attempt holds from its landing day to that of the next one.
    Of rows that landed twice, the first holds for no day at all.
    """
    log = t.raw("user_sim_log")
    following = F.lead("dt").over(Window.partitionBy("logid").orderBy("dt"))
    complete = flag01("complete", log.schema["complete"].dataType)
    known = log.select("simid", "userid", "dt", following.alias("until"), complete.alias("complete"), F.coalesce("end", "start").alias("at"))
    known = known.filter(F.col("complete") == 1).join(t.learners.select("userid"), "userid", "left_semi")
    known = known.withColumn("month", F.trunc("at", "month")).withColumn("closed", F.last_day("at"))

    def held(days: int):
        day = F.date_add("closed", days)
        return F.count_if((F.col("dt") <= day) & (F.col("until").isNull() | (F.col("until") > day)))

    counts = known.groupBy("simid", "month").agg(
        held(0).alias("n_at_close"), held(7).alias("n_7_days"), held(30).alias("n_30_days"), F.count_if(F.col("until").isNull()).alias("n_final")
    ).filter(F.greatest("n_at_close", "n_7_days", "n_30_days", "n_final") > 0)
    return counts.withColumn("pct_late", F.try_divide(100.0 * (F.col("n_final") - F.col("n_at_close")), F.col("n_final")))
