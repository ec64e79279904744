"""Catalogues that tag every result: sims, skills, projects and eligible learners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.functions.columns import skill_label, trim_white, uid_key, usable_bench
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables

# A trailing version numeral ("II", "III", ...) marks a later edition of the same course.
VERSION_SUFFIX = r"\s+(II|III|IV|V|VI|VII|VIII|IX|X)$"

PROJECT_SCHEMA = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("project_order", T.IntegerType()),
        T.StructField("simid", T.LongType()),
        T.StructField("sim_order", T.IntegerType()),
    ]
)

# Above this many entries an explicit id list is joined instead of inlined.
INLINE_LIST_LIMIT = 1000


def merge_map(scope: Scope):
    """Column mapping an absorbed simid to its target, or ``None`` without merging."""
    if not scope.merge:
        return None
    pairs = []
    for absorbed, target in scope.merge:
        pairs += [F.lit(int(absorbed)).cast("bigint"), F.lit(int(target)).cast("bigint")]
    return F.create_map(*pairs)


def map_simid(col, scope: Scope):
    m = merge_map(scope)
    if m is None:
        return col
    return F.coalesce(F.try_element_at(m, col), col)


def absorbed_ids(scope: Scope) -> set[int]:
    return {int(a) for a, b in scope.merge if int(a) != int(b)}


def default_projects(t: Tables) -> DataFrame:
    """Courses derived from sim names: editions "X", "X II", "X III" form course "X".

    Within a course, sims are listed by simid. The sim table is a fixed-size
    catalogue, so the ranking windows here run over at most a few hundred rows.
    """
    sims = t.dim("simulation").select(
        F.col("simid").cast("bigint").alias("simid"),
        F.regexp_replace(trim_white(F.col("name")), VERSION_SUFFIX, "").alias("project"),
    )
    return sims.select(
        "project",
        (F.dense_rank().over(Window.orderBy("project")) - 1).cast("int").alias("project_order"),
        "simid",
        (F.row_number().over(Window.partitionBy("project").orderBy("simid")) - 1).cast("int").alias("sim_order"),
    )


def project_map(t: Tables, scope: Scope) -> DataFrame:
    """(project, project_order, simid, sim_order) for the scope's projects."""
    if scope.projects is None:
        return default_projects(t)
    rows = [
        (name, p_order, int(simid), s_order)
        for p_order, (name, sims) in enumerate(scope.projects)
        for s_order, simid in enumerate(sims)
    ]
    return t.small(t.spark.createDataFrame(rows, PROJECT_SCHEMA))


def sim_catalog(t: Tables, scope: Scope, projects: DataFrame | None = None) -> DataFrame:
    """simid, trimmed simname, zero-based sim_order in request order, first project."""
    sim = t.dim("simulation").select(
        F.col("simid").cast("bigint").alias("simid"), trim_white(F.col("name")).alias("simname")
    )
    gone = absorbed_ids(scope)
    if scope.sims is None:
        if gone:
            sim = sim.filter(~F.col("simid").isin(list(gone)))
        cat = sim.withColumn("sim_order", (F.row_number().over(Window.orderBy("simid")) - 1).cast("int"))
    else:
        wanted = [(int(s), i) for i, s in enumerate(dict.fromkeys(scope.sims)) if int(s) not in gone]
        order = t.spark.createDataFrame(wanted, "simid bigint, sim_order int")
        cat = sim.join(t.small(order), "simid")
    if projects is None:
        return cat.withColumn("project", F.lit(None).cast("string"))
    first = projects.groupBy("simid").agg(F.min_by("project", F.struct("project_order", "sim_order")).alias("project"))
    return cat.join(t.small(first), "simid", "left")


def scope_sims(t: Tables, scope: Scope) -> DataFrame:
    """Just the simids of the scope (a small broadcastable list)."""
    return t.small(sim_catalog(t, scope).select("simid"))


def skill_catalog(t: Tables, scope: Scope, show_hidden: bool | None = None) -> DataFrame:
    """One row per skill of a scoped sim with canonical name and usable pass mark."""
    hidden_ok = scope.show_hidden if show_hidden is None else show_hidden
    sc = t.dim("score").select(
        F.col("scoreid").cast("bigint").alias("scoreid"),
        map_simid(F.col("simid").cast("bigint"), scope).alias("simid"),
        F.col("orderid").cast("int").alias("orderid"),
        skill_label(F.col("label")).alias("skillname"),
        usable_bench(F.col("bench")).alias("bench"),
        F.col("hidden").cast("int").alias("hidden"),
    )
    if not hidden_ok:
        sc = sc.filter(F.coalesce(F.col("hidden"), F.lit(0)) != 1)
    return sc.join(scope_sims(t, scope), "simid", "left_semi")


def eligible_learners(t: Tables, scope: Scope) -> DataFrame:
    """Learner accounts the report counts: role 1, optional group, uid and roster filters."""
    users = t.learners
    if scope.groups is not None:
        users = users.filter(F.col("groupid").isin([int(g) for g in scope.groups]))
    uids = [u for u in (scope.uids or ()) if u is not None]
    if uids:
        if scope.ignore_case:
            wanted = sorted({u.strip().lower() for u in uids})
            key = uid_key(F.col("uid"))
        else:
            wanted = sorted({u.strip() for u in uids})
            key = trim_white(F.col("uid"))
        if len(wanted) <= INLINE_LIST_LIMIT:
            users = users.filter(key.isin(wanted))
        else:
            allow = t.spark.createDataFrame([(u,) for u in wanted], "k string")
            users = users.withColumn("_k", key).join(allow, F.col("_k") == F.col("k"), "left_semi").drop("_k")
    elif scope.roster_only:
        listed = t.raw("roster").select(uid_key(F.col("uid").cast("string")).alias("_k")).distinct()
        users = users.withColumn("_k", uid_key(F.col("uid"))).join(listed, "_k", "left_semi")
    return users.select("userid", "uid", "groupid")
