"""Knowledge checks: quiz items inside a sim, answered one or more times per attempt.

Inputs are the knowledge-check tables of a lake (question: questionid, simid,
orderid, question, typeid; option: optionid, questionid, optiontext, correct;
answer: answerid, optionid, logid, attempt = the try within the sim attempt)
and the numbered completion-cohort attempts (``cohort.numbered_attempts``).
A learner's answers to an item are ordered by the sim attempt, then the try,
then answerid. The first answer and the first correct answer are one
partially aggregated ``min_by`` per (question, learner); per-item totals are
aggregates joined back, not windows over a whole item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.columns import pct
from learnlytics.operators.frames import with_spine

ATTEMPT_BUCKETS = ((1, "1"), (2, "2"), (3, "3"), (4, "4+"), (5, "Not yet correct"))


def _answers(numbered: DataFrame, question: DataFrame, option: DataFrame, answer: DataFrame) -> DataFrame:
    """Answers of cohort attempts with their item, learner, order key and correctness."""
    opts = option.select("optionid", "questionid", (F.col("correct") == 1).alias("is_correct"))
    items = question.select("questionid", "simid")
    att = numbered.select("logid", "userid", F.col("attempt").alias("sim_attempt"))
    joined = answer.select("answerid", "optionid", "logid", F.col("attempt").alias("try")).join(opts, "optionid")
    joined = joined.join(items, "questionid").join(att, "logid")
    return joined.withColumn("order_key", F.struct("sim_attempt", "try", "answerid"))


def knowledge_check(numbered: DataFrame, question: DataFrame, option: DataFrame, answer: DataFrame) -> DataFrame:
    """Each learner's first answer per item, counted per option (every option listed, even at 0)."""
    ans = _answers(numbered, question, option, answer)
    first = ans.groupBy("questionid", "userid").agg(F.min_by("optionid", "order_key").alias("optionid"))
    counts = first.groupBy("questionid", "optionid").agg(F.count(F.lit(1)).alias("n"))
    totals = first.groupBy("questionid").agg(F.count(F.lit(1)).alias("total"))
    spine = question.select("simid", "questionid", "orderid", "question", "typeid").join(
        option.select("questionid", "optionid", F.col("optiontext").alias("answer"), "correct"), "questionid"
    )
    out = spine.join(counts, ["questionid", "optionid"], "left").join(totals, "questionid", "left")
    return out.select(
        "simid",
        "questionid",
        "orderid",
        "question",
        "typeid",
        "optionid",
        "answer",
        F.when(F.col("correct") == 1, F.lit("Correct")).otherwise(F.lit("Incorrect")).alias("answer_type"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        pct(F.coalesce(F.col("n"), F.lit(0)), F.coalesce(F.col("total"), F.lit(0))).alias("pct"),
    )


def knowledge_attempts_needed(
    numbered: DataFrame, question: DataFrame, option: DataFrame, answer: DataFrame
) -> DataFrame:
    """Per item: learners by the number of answers up to their first correct one (1, 2, 3, 4+, not yet)."""
    ans = _answers(numbered, question, option, answer)
    first_correct = ans.filter(F.col("is_correct")).groupBy("questionid", "userid").agg(
        F.min("order_key").alias("first_ok")
    )
    per_learner = ans.join(first_correct, ["questionid", "userid"], "left").groupBy("questionid", "userid").agg(
        F.max(F.col("first_ok").isNotNull()).alias("ever"),
        F.count_if(F.col("first_ok").isNotNull() & (F.col("order_key") <= F.col("first_ok"))).alias("tries"),
    )
    bucket = F.when(~F.col("ever"), F.lit(5)).otherwise(F.least(F.col("tries"), F.lit(4)))
    counts = per_learner.groupBy("questionid", bucket.alias("stat_order")).agg(F.count(F.lit(1)).alias("n"))
    totals = per_learner.groupBy("questionid").agg(F.count(F.lit(1)).alias("total"))
    spine = with_spine(question.select("simid", "questionid", "orderid"), ATTEMPT_BUCKETS, ("stat_order", "attempts_needed"))
    out = spine.join(counts, ["questionid", "stat_order"], "left").join(totals, "questionid", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    total = F.coalesce(F.col("total"), F.lit(0))
    return out.select(
        "simid",
        "questionid",
        "orderid",
        F.col("stat_order").cast("int"),
        "attempts_needed",
        n.cast("bigint").alias("n"),
        total.cast("bigint").alias("total"),
        pct(n, total).alias("pct"),
    )


def knowledge_item_analysis(numbered: DataFrame, question: DataFrame, option: DataFrame, answer: DataFrame) -> DataFrame:
    """Per item: how many get it right at first, how many options nobody picks, and whether it tells learners apart.

    ``discrimination`` correlates being right on the item with the share of right
    first answers on the sim's other items. Each learner's sums over the sim give that share,
    so items are never paired. It is null with fewer than two such learners,
    or where one side is the same for all.
    """
    ans = _answers(numbered, question, option, answer)
    first = ans.groupBy("simid", "userid", "questionid").agg(
        F.min_by("optionid", "order_key").alias("optionid"), F.min_by(F.col("is_correct").cast("int"), "order_key").alias("is_right")
    )
    first = first.withColumn("is_right", F.coalesce("is_right", F.lit(0)))
    learner = Window.partitionBy("simid", "userid")
    others = F.count(F.lit(1)).over(learner) - 1
    rest = F.try_divide((F.sum("is_right").over(learner) - F.col("is_right")).cast("double"), others)
    first = first.withColumn("rest", rest).withColumn("judged", F.when(F.col("rest").isNotNull(), F.col("is_right")))
    varies = (F.min("rest") < F.max("rest")) & (F.min("judged") < F.max("judged"))
    spread = F.stddev_pop("judged") * F.stddev_pop("rest")
    facts = first.groupBy("questionid").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_right").alias("n_right"),
        F.when(varies, F.try_divide(F.covar_pop("judged", "rest"), spread)).alias("discrimination"),
    )
    used = first.select("questionid", "optionid").distinct().withColumn("used", F.lit(1))
    options = option.select("questionid", "optionid").join(used, ["questionid", "optionid"], "left")
    unused = options.groupBy("questionid").agg(F.count_if(F.col("used").isNull()).alias("n_unused"))
    out = question.join(facts, "questionid", "left").join(unused, "questionid", "left")
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return out.select(
        "simid",
        "questionid",
        "orderid",
        "question",
        n.alias("n"),
        F.try_divide(100.0 * F.col("n_right"), F.col("n")).alias("pct_correct"),
        F.coalesce("n_unused", F.lit(0)).cast("bigint").alias("n_unused"),
        "discrimination",
    )
