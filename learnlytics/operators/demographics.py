"""Demographic breakdowns: learner attributes from the client roster, joined to metrics.

Summaries here are additive: counts (``_n``) and sums (``_tot``) per finest
combination of dimension values, so any filter or re-bucketing can be summed
again exactly (``slice_summary``). Learners are matched to the roster on the
employee code, trimmed and lower-cased on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.columns import pct, uid_key
from learnlytics.operators import outcomes
from learnlytics.operators.catalog import map_simid, project_map, sim_catalog
from learnlytics.operators.cohort import activity_cohort, completion_cohort, learner_attempts
from learnlytics.operators.frames import with_spine
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables, shared

DIMENSIONS = ("region", "department", "tenure")
ROSTER_COLUMNS = ("uid_key", "uid", "region", "region_ord", "department", "tenure", "tenure_ord")

DEFAULT_SLICE_BY = "region"
DEFAULT_SLICE_BUCKETS = (("North", "South"), ("East", "West"))


def load_roster(roster: DataFrame) -> DataFrame:
    """One row per person: uid_key, original uid and the dimension columns as text.

    Literal "NA" stays a value. When several rows share a key, the first by
    region, department, tenure (nulls last, byte order) is kept.
    """
    fields = roster.columns
    dims = [c for c in fields if c != "uid" and not c.endswith("_ord")]
    ords = [c for c in fields if c.endswith("_ord")]
    r = roster.select(
        uid_key(F.col("uid").cast("string")).alias("uid_key"),
        F.col("uid").cast("string").alias("uid"),
        *[F.col(c).cast("string").alias(c) for c in dims],
        *[F.col(c).cast("int").alias(c) for c in ords],
    ).filter(F.col("uid_key").isNotNull() & (F.col("uid_key") != ""))
    order_parts = []
    for c in ("region", "department", "tenure"):
        if c in dims:
            order_parts += [F.col(c).isNull(), F.col(c)]
    order_parts += [F.col("uid")] + [F.col(c) for c in ords]
    rest = [c for c in r.columns if c != "uid_key"]
    picked = r.groupBy("uid_key").agg(F.min_by(F.struct(*rest), F.struct(*order_parts)).alias("r"))
    return picked.select("uid_key", "r.*")


def read_roster(
    spark,
    path: str,
    id_col: str = "uid",
    columns: Sequence[str] | None = None,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Read a client roster from CSV (header row) or Parquet, the id as text and "NA" kept.

    CSV is read with every column as a string, so employee codes keep their
    leading zeros and the literal "NA" is a value, not a null. ``columns``
    selects (after ``rename``); the id column becomes ``uid``; ``*_ord``
    columns become integers.
    """
    if path.lower().endswith(".csv") or path.lower().endswith(".csv/"):
        roster = spark.read.option("header", True).option("inferSchema", False).option("nullValue", None).csv(path)
    else:
        roster = spark.read.parquet(path)
    for old, new in (rename or {}).items():
        roster = roster.withColumnRenamed(old, new)
    if id_col != "uid":
        roster = roster.withColumnRenamed(id_col, "uid")
    if columns is not None:
        roster = roster.select("uid", *[c for c in columns if c != "uid"])
    return load_roster(roster)


def roster_table(t: Tables) -> DataFrame:
    return load_roster(t.raw("roster"))


@shared
def learner_demographics(t: Tables, scope: Scope) -> DataFrame:
    """Learners who completed a scoped sim: first completion's language and roster attributes."""
    done = learner_attempts(t, scope).filter(F.col("complete") == 1)
    order = F.struct(F.coalesce("end_ts", "start_ts"), "logid")
    first = done.groupBy("userid").agg(F.min_by(F.struct("languageid"), order).alias("f"))
    users = t.raw("users").select("userid", "uid", uid_key(F.col("uid")).alias("uid_key"))
    roster = roster_table(t).drop("uid")
    out = first.join(users, "userid").join(roster, "uid_key")
    cols = ["userid", "uid", F.col("f.languageid").alias("languageid")]
    cols += [c for c in roster.columns if c != "uid_key"]
    return out.select(*cols)


def _dims_present(df: DataFrame) -> list[str]:
    return [d for d in DIMENSIONS if d in df.columns]


def dimension_values(t: Tables, scope: Scope) -> DataFrame:
    """Each dimension's distinct values with a 1-based display position."""
    demo = learner_demographics(t, scope)
    dims = [c for c in demo.columns if c not in ("userid", "uid", "languageid") and not c.endswith("_ord")]
    parts = []
    for d in dims + ["languageid"]:
        o = F.col(f"{d}_ord") if f"{d}_ord" in demo.columns else F.lit(None).cast("int")
        parts.append(F.struct(F.lit(d).alias("demog_var"), F.col(d).cast("string").alias("demog_val"), o.alias("ord")))
    long = demo.select(F.explode(F.array(*parts)).alias("x")).select("x.*").filter(F.col("demog_val").isNotNull())
    vals = long.groupBy("demog_var", "demog_val").agg(F.min("ord").alias("ord"))
    w = Window.partitionBy("demog_var").orderBy(F.col("ord").asc_nulls_last(), F.col("demog_val"))
    return vals.select("demog_var", "demog_val", F.row_number().over(w).cast("int").alias("position"))


def _with_dims(learners: DataFrame, t: Tables, scope: Scope) -> DataFrame:
    demo = learner_demographics(t, scope).select("userid", *DIMENSIONS)
    out = learners.join(demo, "userid")
    for d in DIMENSIONS:
        out = out.filter(F.col(d).isNotNull())
    return out


def demographic_engagement(t: Tables, scope: Scope) -> DataFrame:
    per = activity_cohort(t, scope).groupBy("simid", "userid").agg(F.max("complete").alias("done"))
    per = _with_dims(per, t, scope)
    facts = per.groupBy("simid", *DIMENSIONS).agg(
        F.count_if(F.col("done") == 0).alias("s1"), F.count_if(F.col("done") == 1).alias("s2")
    )
    rows = with_spine(facts, ((1, "Not Completed"), (2, "Completed")), ("stat_order", "stat"))
    return rows.select(
        "simid",
        *DIMENSIONS,
        F.col("stat_order").cast("int"),
        "stat",
        F.when(F.col("stat_order") == 1, F.col("s1")).otherwise(F.col("s2")).cast("bigint").alias("_n"),
    )


def _first_scores_with_dims(t: Tables, scope: Scope) -> DataFrame:
    return _with_dims(outcomes.first_completion_scores(t, scope), t, scope)


def demographic_skill_baseline(t: Tables, scope: Scope) -> DataFrame:
    scores = _first_scores_with_dims(t, scope)
    return scores.groupBy("simid", "orderid", "skillname", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_tot")
    ).select(
        "simid", "orderid", "skillname", F.lit("First Attempt").alias("attempt"), *DIMENSIONS, "_n", "_tot"
    )


def bucket_column(value: Column, buckets: Sequence[Sequence[str]]) -> Column:
    """Bucket id of a value: the index of its listed group, else the value itself."""
    out = value
    for i, members in enumerate(buckets):
        out = F.when(value.isin(list(members)), F.lit(f"\u0000{i}")).otherwise(out)
    return out


def slice_summary(
    summary: DataFrame,
    by: str = DEFAULT_SLICE_BY,
    include: dict[str, Sequence[str]] | None = None,
    buckets: Sequence[Sequence[str]] = DEFAULT_SLICE_BUCKETS,
    keys: Sequence[str] = ("simid", "orderid", "skillname"),
    measures: Sequence[str] = ("_n", "_tot"),
) -> DataFrame:
    """Filter an additive summary, merge values of ``by`` into buckets and sum the measures."""
    df = summary
    for d in DIMENSIONS:
        if d in df.columns:
            df = df.filter(F.col(d).isNotNull())
    for d, allowed in (include or {}).items():
        df = df.filter(F.col(d).isin(list(allowed)))
    df = df.withColumn("_bucket", bucket_column(F.col(by), buckets))
    labels = df.groupBy("_bucket").agg(F.array_join(F.array_sort(F.collect_set(by)), " + ").alias("bucket"))
    agg = df.groupBy(*keys, "_bucket").agg(*[F.sum(m).alias(m) for m in measures])
    out = agg.join(labels, "_bucket").drop("_bucket")
    if "_tot" in measures and "_n" in measures:
        out = out.withColumn("_avg", F.try_divide(F.col("_tot"), F.col("_n")))
    return out.select(*keys, "bucket", *measures, *(["_avg"] if "_avg" in out.columns else []))


def slice_skill_summary(t: Tables, scope: Scope) -> DataFrame:
    return slice_summary(demographic_skill_baseline(t, scope)).select(
        "simid", "orderid", "skillname", "bucket", F.col("_n").cast("bigint"), "_tot", "_avg"
    )


def compare_sims_by_segment(t: Tables, scope: Scope, dim: str = DEFAULT_SLICE_BY) -> DataFrame:
    """Learner count and mean of learner-mean baseline scores per project, sim and segment."""
    scores = outcomes.first_completion_scores(t, scope)
    sk = outcomes.skill_rows(t, scope).filter(F.col("bench").isNotNull()).select("simid", "orderid", "skillname")
    scores = scores.join(t.small(sk), ["simid", "orderid", "skillname"], "left_semi")
    per_learner = scores.groupBy("simid", "userid").agg(F.avg("value").alias("m"))
    demo = learner_demographics(t, scope).select("userid", F.col(dim).cast("string").alias("demog_val"))
    per_learner = per_learner.join(demo.filter(F.col("demog_val").isNotNull()), "userid")
    pm = t.small(project_map(t, scope).select("project", "simid"))
    facts = per_learner.join(pm, "simid").groupBy("project", "simid", "demog_val").agg(
        F.count(F.lit(1)).alias("n"), F.avg("m").alias("avg_skillscore")
    )
    cat = t.small(sim_catalog(t, scope).select("simid", "simname"))
    return facts.join(cat, "simid").select(
        "project",
        "simid",
        "simname",
        "demog_val",
        "n",
        "avg_skillscore",
        F.max("avg_skillscore").over(Window.partitionBy("project")).alias("max_value"),
    )


def _long_dims(df: DataFrame) -> DataFrame:
    parts = [F.struct(F.lit(d).alias("demog_var"), F.col(d).cast("string").alias("demog_val")) for d in DIMENSIONS]
    return df.withColumn("_x", F.explode(F.array(*parts))).select("*", "_x.*").drop("_x").filter(
        F.col("demog_val").isNotNull()
    )


def demographic_counts(t: Tables, scope: Scope) -> DataFrame:
    learners = completion_cohort(t, scope).select("userid").distinct()
    demo = learner_demographics(t, scope).select("userid", *DIMENSIONS)
    long = _long_dims(learners.join(demo, "userid"))
    facts = long.groupBy("demog_var", "demog_val").agg(F.count(F.lit(1)).alias("n"))
    totals = long.groupBy("demog_var").agg(F.count(F.lit(1)).alias("total"))
    out = facts.join(t.small(totals), "demog_var")
    return out.select("demog_var", "demog_val", "n", "total", pct("n", "total").alias("pct"))


def demographic_skill_estimates(t: Tables, scope: Scope, shared_only: bool = False) -> DataFrame:
    scores = outcomes.first_completion_scores(t, scope)
    if shared_only:
        names = (
            outcomes.skill_rows(t, scope)
            .groupBy("skillname")
            .agg(F.countDistinct("simid").alias("k"))
            .filter(F.col("k") >= 2)
            .select("skillname")
        )
        scores = scores.join(t.small(names), "skillname", "left_semi")
    demo = learner_demographics(t, scope).select("userid", *DIMENSIONS)
    long = _long_dims(scores.join(demo, "userid"))
    agg = long.groupBy("demog_var", "demog_val", "skillname").agg(
        F.count(F.lit(1)).alias("c"), F.avg("value").alias("est"), F.stddev_samp("value").alias("sd")
    )
    half = F.lit(1.96) * F.col("sd") / F.sqrt(F.col("c").cast("double"))
    ok = F.col("c") >= 2
    return agg.select(
        "demog_var",
        "demog_val",
        "skillname",
        "c",
        "est",
        F.when(ok, F.col("est") - half).alias("ci_l"),
        F.when(ok, F.col("est") + half).alias("ci_u"),
    )



def roster_training_status(t: Tables, scope: Scope) -> DataFrame:
    """For each person on the roster: have they an account, and which required sims have they still to complete?

    All learner accounts with a person's employee code count as one. Open sims are
    the required ones without those completed, so no row per person and sim is
    ever made. The scope's dates and learner filters don't matter here.
    """
    required = sim_catalog(t, scope).select("simid")
    attempts = t.current.withColumn("simid", map_simid(F.col("simid"), scope)).join(t.small(required), "simid", "left_semi")
    done = F.col("complete") == 1
    per_account = attempts.groupBy("userid").agg(
        F.collect_set("simid").alias("started"),
        F.collect_set(F.when(done, F.col("simid"))).alias("completed"),
        F.max(F.when(done, F.col("end_ts"))).alias("last_completion"),
    )
    accounts = t.learners.select("userid", uid_key(F.col("uid")).alias("uid_key")).join(per_account, "userid", "left")
    people = accounts.groupBy("uid_key").agg(
        F.lit(True).alias("known"),
        *[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("started", "completed")],
        F.max("last_completion").alias("last_completion"),
    )
    wanted = required.agg(F.array_sort(F.collect_set("simid"))).scalar()
    none = F.array().cast("array<bigint>")
    out = roster_table(t).select("uid_key", "region", "department", "tenure").join(people, "uid_key", "left")
    out = out.withColumn("open_sims", F.array_except(wanted, F.coalesce("completed", none)))
    status = (
        F.when(F.col("known").isNull(), "No Account")
        .when(F.size("open_sims") == 0, "Completed")
        .when(F.size("started") > 0, "In Progress")
        .otherwise("Registered")
    )
    return out.select(
        "uid_key",
        "region",
        "department",
        "tenure",
        status.alias("status"),
        F.size(F.coalesce("started", none)).cast("bigint").alias("n_started"),
        F.size(F.coalesce("completed", none)).cast("bigint").alias("n_completed"),
        "open_sims",
        "last_completion",
    )
