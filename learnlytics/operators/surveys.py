"""Survey results: yes/no and choice counts, comments, rating scales, net promoter score.

Each learner contributes their earliest answer to a question, across the
completion-cohort attempts: the attempt's end first (missing ends last), then
logid, then answerid. That pick is one partially aggregated ``min_by`` keyed by
(questionid, userid), so no group ever holds more than a learner's answers.
The question and option catalogues are fixed-size and broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.columns import pct, trim_white
from learnlytics.operators.catalog import map_simid, project_map, scope_sims, sim_catalog
from learnlytics.operators.cohort import completion_cohort
from learnlytics.operators.frames import with_spine, zero_fill
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables, shared

DEFAULT_NPS_QUESTION = "How likely are you to recommend this simulation?"
DEFAULT_SEARCH = "train|help|scenario & ^too long"

# Rating bands by the scale's largest option value: (Promoter, Passive, Detractor) ranges.
Bands = Mapping[int, Sequence[tuple[str, int, int]]]
NPS_BANDS: Bands = {
    7: (("Promoter", 5, 7), ("Passive", 3, 4), ("Detractor", 1, 2)),
    10: (("Promoter", 9, 10), ("Passive", 7, 8), ("Detractor", 0, 6)),
}

# Keyword families of rating scales, in the order they are tried, with the
# markers that put the negative end first when found in the first label.
SCALE_FAMILIES = (
    ("agree", ("AGREE", "ACUERDO"), ("NOT AGREE", "DISAGREE", "DESACUERDO")),
    ("clear", ("CLEAR",), ("NOT CLEAR", "UNCLEAR")),
    ("easy", ("EASY", "DIFFICULT", "HARD"), ("DIFFICULT", "HARD", "NOT EASY")),
    ("relevant", ("RELEVANT",), ("NOT RELEVANT", "IRRELEVANT")),
    ("valuable", ("VALUABLE",), ("NOT VALUABLE", "UNVALUABLE")),
    ("likely", ("LIKELY",), ("NOT LIKELY", "UNLIKELY")),
)


def questions(t: Tables, scope: Scope, typeid: int | None = None) -> DataFrame:
    q = t.dim("quiz_question").select(
        "questionid",
        map_simid(F.col("simid").cast("bigint"), scope).alias("simid"),
        F.col("orderid").cast("int").alias("orderid"),
        "question",
        F.col("typeid").cast("int").alias("typeid"),
    )
    if typeid is not None:
        q = q.filter(F.col("typeid") == typeid)
    return t.small(q.join(scope_sims(t, scope), "simid", "left_semi"))


def _earliest(answers: DataFrame) -> DataFrame:
    """Each learner's earliest answer per question (answers joined to their attempt)."""
    order = F.struct(F.col("end_ts").isNull().alias("no_end"), "end_ts", "logid", "answerid")
    keep = [c for c in answers.columns if c not in ("questionid", "userid")]
    picked = answers.groupBy("questionid", "userid").agg(F.min_by(F.struct(*keep), order).alias("a"))
    return picked.select("questionid", "userid", "a.*")


def cohort_answers(t: Tables, scope: Scope, qs: DataFrame, condition: Column | None = None) -> DataFrame:
    """Answers to the given questions from completion-cohort attempts, with the attempt's end."""
    att = completion_cohort(t, scope).select("logid", "userid", "end_ts")
    ans = t.raw("quiz_answer").select("answerid", "questionid", "logid", "yesno", "optionid", "answer")
    if condition is not None:
        ans = ans.filter(condition)
    ans = ans.join(qs.select("questionid"), "questionid", "left_semi")
    return ans.join(att, "logid")


@shared
def survey_yes_no(t: Tables, scope: Scope) -> DataFrame:
    qs = questions(t, scope, 1)
    ans = cohort_answers(t, scope, qs, F.col("yesno").isNotNull())
    # Only the columns the count needs travel through the earliest-answer pick.
    kept = _earliest(ans.select("answerid", "questionid", "logid", "userid", "end_ts", "yesno"))
    facts = kept.groupBy("questionid", F.when(F.col("yesno") == 1, 1).otherwise(2).alias("answerid")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = kept.groupBy("questionid").agg(F.count(F.lit(1)).alias("total"))
    spine = with_spine(qs, ((1, "Yes"), (2, "No")), ("answerid", "answer"))
    out = zero_fill(spine, facts, ("questionid", "answerid"), ("n",))
    out = zero_fill(out, totals, ("questionid",), ("total",))
    return out.select(
        "simid", "questionid", "orderid", "question", "typeid", F.col("answerid").cast("int"), "answer", "n", "total",
        pct("n", "total").alias("pct"),
    )


def options(t: Tables) -> DataFrame:
    return t.dim("quiz_option").select(
        "optionid", "questionid", F.col("orderid").cast("int").alias("opt_order"), "optiontext", F.col("value").cast("int").alias("value")
    )


def choice_answers(t: Tables, scope: Scope, qs: DataFrame) -> DataFrame:
    """Earliest choice answer per learner and question, restricted to the question's own options."""
    ans = cohort_answers(t, scope, qs, F.col("optionid").isNotNull())
    ans = ans.join(t.small(options(t).select("optionid", "questionid")), ["optionid", "questionid"], "left_semi")
    return _earliest(ans.select("answerid", "questionid", "logid", "userid", "end_ts", "optionid"))


@shared
def survey_choices(t: Tables, scope: Scope) -> DataFrame:
    qs = questions(t, scope, 2)
    kept = choice_answers(t, scope, qs)
    facts = kept.groupBy("optionid").agg(F.count(F.lit(1)).alias("n"))
    totals = kept.groupBy("questionid").agg(F.count(F.lit(1)).alias("total"))
    spine = qs.join(t.small(options(t)), "questionid")
    out = zero_fill(spine, facts, ("optionid",), ("n",))
    out = zero_fill(out, totals, ("questionid",), ("total",))
    return out.select(
        "simid",
        "questionid",
        "orderid",
        "question",
        "typeid",
        "optionid",
        F.col("opt_order").alias("answerid"),
        F.col("optiontext").alias("answer"),
        F.col("value").alias("optionvalue"),
        "n",
        "total",
        pct("n", "total").alias("pct"),
    )


def meaningful(text: Column) -> Column:
    """At least 4 UTF-8 bytes and a letter or digit of any script."""
    return (F.octet_length(text) >= 4) & text.rlike(r"[\p{L}\p{N}]")


@shared
def kept_comments(t: Tables, scope: Scope) -> DataFrame:
    """Each learner's earliest meaningful comment per free-text question (before any limit)."""
    qs = questions(t, scope, 4)
    ans = cohort_answers(t, scope, qs, F.col("answer").isNotNull()).withColumn("answer", trim_white(F.col("answer")))
    ans = ans.filter(meaningful(F.col("answer")))
    kept = _earliest(ans.select("answerid", "questionid", "logid", "userid", "end_ts", "answer"))
    return kept.join(qs, "questionid")


@shared
def survey_comments(t: Tables, scope: Scope) -> DataFrame:
    """Newest ``comment_limit`` comments per question; ``total`` counts all kept comments."""
    kept = kept_comments(t, scope)
    # Totals come from an aggregate (one row per question), so the ranking
    # window holds only row_number and Spark can cut each task to its top rows
    # before the shuffle.
    totals = kept.groupBy("questionid").agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("questionid").orderBy(F.col("end_ts").desc_nulls_last(), F.col("answerid").desc())
    top = kept.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= scope.comment_limit)
    return top.join(t.small(totals), "questionid").select(
        "simid", "questionid", "orderid", "question", "answerid", "answer", F.col("end_ts").alias("dt"), "total"
    )


def frequent_comments(t: Tables, scope: Scope, k: int = 20) -> DataFrame:
    """The ``k`` most repeated comment texts per question, ranked 1..k."""
    groups = kept_comments(t, scope).groupBy("questionid", "answer").agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("questionid").orderBy(F.col("total").desc(), F.col("answer").asc())
    return (
        groups.withColumn("optionvalue", F.row_number().over(w).cast("int"))
        .filter(F.col("optionvalue") <= k)
        .select("questionid", "answer", "optionvalue", "total")
    )


def search_terms(query: str) -> list[tuple[str, bool]]:
    """Split a search expression into (regex, negated) terms; '&' joins, '^' negates."""
    terms = []
    for raw in (query or "").split("&"):
        term = raw.strip()
        if not term:
            continue
        if term.startswith("^"):
            terms.append((term[1:], True))
        else:
            terms.append((term, False))
    return terms


def matches_search(text: Column, query: str) -> Column:
    """Whether a text matches every term of a search expression (case-insensitive regex search)."""
    matches = F.lit(True)
    for pattern, negated in search_terms(query):
        hit = text.rlike("(?iu)" + pattern)
        matches = matches & (~hit if negated else hit)
    return matches


def search_comments(t: Tables, scope: Scope, query: str = DEFAULT_SEARCH) -> DataFrame:
    """Kept comments matching a search expression, with a match count."""
    hits = kept_comments(t, scope).filter(matches_search(F.col("answer"), query)).select("questionid", "answerid", "answer")
    counts = hits.groupBy("questionid").agg(F.count(F.lit(1)).alias("n_matches"))
    return hits.join(t.small(counts), "questionid")


def _label_has(words: tuple[str, ...]):
    return lambda x: _any_word(F.upper(x), words)


def _any_word(text: Column, words: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def classify_rating_scales(t: Tables, scope: Scope | None = None) -> DataFrame:
    """Whether each choice question is a rating scale, its family and which end is negative."""
    q = t.dim("quiz_question").filter(F.col("typeid") == 2).select("questionid")
    opts = options(t).join(q, "questionid", "left_semi")
    per = opts.groupBy("questionid").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("opt_order", "optionid", "optiontext"))), lambda s: s["optiontext"]).alias("labels")
    )
    labels = F.col("labels")
    numeric = F.forall(labels, lambda x: x.rlike(r"[0-9]")) & F.exists(labels, lambda x: ~x.rlike("[a-zA-Z]"))
    firsts = F.transform(labels, lambda x: F.regexp_extract(x, r"([0-9]+)", 1).try_cast("long"))
    ascending = firsts == F.array_sort(firsts)
    first_label = F.upper(F.element_at(labels, 1))
    family = F.lit(None).cast("string")
    polarity = F.lit(0)
    for name, words, negatives in reversed(SCALE_FAMILIES):
        hit = F.exists(labels, _label_has(words))
        family = F.when(hit, F.lit(name)).otherwise(family)
        polarity = F.when(hit, F.when(_any_word(first_label, negatives), F.lit(1)).otherwise(F.lit(-1))).otherwise(polarity)
    family = F.when(numeric, F.lit("numeric")).otherwise(family)
    polarity = F.when(numeric, F.when(ascending, F.lit(1)).otherwise(F.lit(-1))).otherwise(polarity)
    return per.select(
        "questionid",
        F.when(family.isNull(), F.lit("not scale")).otherwise(F.lit("scale")).alias("scale_type"),
        family.alias("family"),
        polarity.cast("int").alias("polarity"),
    )


def _band(value: Column, top: Column, bands: Bands = NPS_BANDS) -> Column:
    """Promoter / Passive / Detractor by the bands of the longest scale that ``top`` reaches, else of the shortest."""
    pick = None
    for scale_top in sorted(bands):
        label_of = F.lit(None).cast("string")
        for label, lo, hi in reversed(bands[scale_top]):
            label_of = F.when(value.between(lo, hi), F.lit(label)).otherwise(label_of)
        pick = label_of if pick is None else F.when(top >= scale_top, label_of).otherwise(pick)
    return pick


def nps_ratings(t: Tables, scope: Scope, question: str = DEFAULT_NPS_QUESTION, bands: Bands = NPS_BANDS) -> DataFrame:
    """(simid, questionid, userid, band) for each learner's earliest rating of the NPS question."""
    qs = questions(t, scope, 2).filter(F.lower(trim_white(F.col("question"))) == question.strip().lower())
    kept = choice_answers(t, scope, qs)
    opts = t.small(options(t))
    top = opts.groupBy("questionid").agg(F.max("value").alias("top"))
    rated = kept.join(opts.select("optionid", "value"), "optionid").join(t.small(top), "questionid")
    return rated.join(qs.select("questionid", "simid"), "questionid").select(
        "simid", "questionid", "userid", _band(F.col("value"), F.col("top"), bands).alias("answer")
    )


NPS_ROWS = (("Promoter",), ("Passive",), ("Detractor",))


def _nps_shape(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add pct and the net score (promoters - detractors) / total on each key's three rows."""
    w = Window.partitionBy(*keys)
    prom = F.sum(F.when(F.col("answer") == "Promoter", F.col("n")).otherwise(0)).over(w)
    det = F.sum(F.when(F.col("answer") == "Detractor", F.col("n")).otherwise(0)).over(w)
    score = F.when(F.col("total") > 0, (prom - det).cast("double") / F.col("total"))
    return counts.withColumn("pct", pct("n", "total")).withColumn("avg_nps_score", score)


@shared
def net_promoter_score(
    t: Tables, scope: Scope, question: str = DEFAULT_NPS_QUESTION, bands: Bands = NPS_BANDS
) -> DataFrame:
    """Promoter, passive and detractor rows per sim; ``bands`` maps a scale's largest value to its rating ranges."""
    ratings = nps_ratings(t, scope, question, bands)
    facts = ratings.groupBy("simid", "answer").agg(F.count(F.lit(1)).alias("n"))
    totals = ratings.groupBy("simid").agg(F.count(F.lit(1)).alias("total"))
    has_q = questions(t, scope, 2).filter(F.lower(trim_white(F.col("question"))) == question.strip().lower())
    sims = sim_catalog(t, scope).select("simid", "simname").join(has_q.select("simid").distinct(), "simid", "left_semi")
    spine = with_spine(sims, NPS_ROWS, ("answer",))
    out = zero_fill(spine, facts, ("simid", "answer"), ("n",))
    out = zero_fill(out, totals, ("simid",), ("total",))
    return _nps_shape(out, ["simid"]).select("simid", "simname", "answer", "n", "total", "pct", "avg_nps_score")


def project_nps(t: Tables, scope: Scope, question: str = DEFAULT_NPS_QUESTION, bands: Bands = NPS_BANDS) -> DataFrame:
    """NPS rows per project and member sim, plus a pooled row set per project (simid null)."""
    per_sim = net_promoter_score(t, scope, question, bands)
    pm = t.small(project_map(t, scope).select("project", "simid"))
    rows = per_sim.join(pm, "simid").select("project", "simid", "answer", "n", "total")
    pooled = rows.groupBy("project", "answer").agg(F.sum("n").alias("n"))
    pooled_total = rows.select("project", "simid", "total").distinct().groupBy("project").agg(F.sum("total").alias("total"))
    pooled = pooled.join(pooled_total, "project").select(
        "project", F.lit(None).cast("bigint").alias("simid"), "answer", F.col("n").cast("bigint"), F.col("total").cast("bigint")
    )
    sims_part = _nps_shape(rows, ["project", "simid"])
    pooled_part = _nps_shape(pooled, ["project"])
    cols = ["project", "simid", "answer", "n", "total", "pct", "avg_nps_score"]
    return sims_part.select(*cols).unionByName(pooled_part.select(*cols))

