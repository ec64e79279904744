"""A whole report: the chosen metric catalogue over one scope, published as report tables.

Metrics are grouped like the dashboard reads them: ``sim`` (per-sim results),
``proj`` (course roll-ups), ``srv`` (surveys) and ``dmg`` (demographic
breakdowns). ``build_report`` writes each metric as its own Parquet table
below the output folder; ``export_records`` writes any set of report tables as
JSON records for the front end. Both return an index with one row per table
(group, name, path, rows), never the results themselves.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from learnlytics.operators import (
    catalog,
    cohort,
    decisions,
    demographics,
    engagement,
    outcomes,
    projects,
    scenarios,
    surveys,
    topics,
)
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables

Metric = Callable[[Tables, Scope, dict], DataFrame]

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("group", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _topics(t: Tables, scope: Scope, ctx: dict) -> DataFrame:
    """Comment topic assignments, fitted once per report and stored below its folder."""
    with ctx["topics_lock"]:
        if "topics" not in ctx:
            ctx["topics"] = topics.comment_topics(t, scope, f"{ctx['out']}/_comment_topics")
        return ctx["topics"]


def _scenario(t: Tables, ctx: dict) -> scenarios.Scenario:
    with ctx["scenario_lock"]:
        if "scenario" not in ctx:
            ctx["scenario"] = scenarios.Scenario(t)
        return ctx["scenario"]


#: The longest metric starts first; those that wait for it come last.
TOPICS, AFTER_TOPICS = ("srv", "comment_topics"), {("srv", "topic_summary"), ("srv", "survey_responses")}

# The metric catalogue: (group, name) -> metric. Every entry is lazy until written.
CATALOGUE: dict[tuple[str, str], Metric] = {
    ("sim", "sim_catalog"): lambda t, s, c: catalog.sim_catalog(t, s, catalog.project_map(t, s)),
    ("sim", "skill_catalog"): lambda t, s, c: catalog.skill_catalog(t, s),
    ("sim", "learner_engagement"): lambda t, s, c: engagement.learner_engagement(t, s),
    ("sim", "engagement_over_time"): lambda t, s, c: engagement.engagement_over_time(t, s),
    ("sim", "active_completers_over_time"): lambda t, s, c: engagement.active_completers_over_time(t, s),
    ("sim", "completions_over_time"): lambda t, s, c: engagement.completions_over_time(t, s),
    ("sim", "time_spent"): lambda t, s, c: engagement.time_spent(t, s),
    ("sim", "practice_mode"): lambda t, s, c: engagement.practice_mode(t, s),
    ("sim", "attempt_duration_summary"): lambda t, s, c: engagement.attempt_duration_summary(t, s),
    ("sim", "overall_pass_rates"): lambda t, s, c: outcomes.overall_pass_rates(t, s),
    ("sim", "skill_pass_rates"): lambda t, s, c: outcomes.skill_pass_rates(t, s),
    ("sim", "skill_baseline"): lambda t, s, c: outcomes.skill_baseline(t, s),
    ("sim", "skill_improvement"): lambda t, s, c: outcomes.skill_improvement(t, s),
    ("sim", "skill_score_histogram"): lambda t, s, c: outcomes.skill_score_histogram(t, s),
    ("sim", "decision_level_choices"): lambda t, s, c: decisions.decision_level_choices(t, s, _scenario(t, c)),
    ("sim", "decision_catalog"): lambda t, s, c: decisions.decision_catalog(_scenario(t, c)),
    ("sim", "level_skills"): lambda t, s, c: decisions.level_skills(t, s, _scenario(t, c)),
    ("sim", "behavior_counts"): lambda t, s, c: scenarios.behavior_counts(t, s, _scenario(t, c)),
    ("proj", "project_engagement"): lambda t, s, c: projects.project_engagement(t, s),
    ("proj", "project_engagement_over_time"): lambda t, s, c: projects.project_engagement_over_time(t, s),
    ("proj", "recent_engagement"): lambda t, s, c: projects.recent_engagement(t, s),
    ("proj", "project_pass_rates"): lambda t, s, c: projects.project_pass_rates(t, s),
    ("proj", "project_skill_pass_rates"): lambda t, s, c: projects.project_skill_pass_rates(t, s),
    ("proj", "project_time_spent"): lambda t, s, c: projects.project_time_spent(t, s),
    ("proj", "project_practice_mode"): lambda t, s, c: projects.project_practice_mode(t, s),
    ("proj", "shared_skills"): lambda t, s, c: projects.shared_skills(t, s),
    ("proj", "project_nps"): lambda t, s, c: surveys.project_nps(t, s),
    ("srv", "survey_yes_no"): lambda t, s, c: surveys.survey_yes_no(t, s),
    ("srv", "survey_choices"): lambda t, s, c: surveys.survey_choices(t, s),
    ("srv", "survey_comments"): lambda t, s, c: surveys.survey_comments(t, s),
    ("srv", "frequent_comments"): lambda t, s, c: surveys.frequent_comments(t, s),
    ("srv", "classify_rating_scales"): lambda t, s, c: surveys.classify_rating_scales(t, s),
    ("srv", "net_promoter_score"): lambda t, s, c: surveys.net_promoter_score(t, s),
    ("srv", "comment_topics"): lambda t, s, c: _topics(t, s, c),
    ("srv", "topic_summary"): lambda t, s, c: topics.topic_summary(_topics(t, s, c), surveys.kept_comments(t, s)),
    ("srv", "survey_responses"): lambda t, s, c: topics.survey_responses(t, s, _topics(t, s, c)),
    ("dmg", "dimension_values"): lambda t, s, c: demographics.dimension_values(t, s),
    ("dmg", "demographic_engagement"): lambda t, s, c: demographics.demographic_engagement(t, s),
    ("dmg", "demographic_skill_baseline"): lambda t, s, c: demographics.demographic_skill_baseline(t, s),
    ("dmg", "demographic_decisions"): lambda t, s, c: decisions.demographic_decisions(t, s, _scenario(t, c)),
    ("dmg", "demographic_counts"): lambda t, s, c: demographics.demographic_counts(t, s),
    ("dmg", "demographic_skill_estimates"): lambda t, s, c: demographics.demographic_skill_estimates(t, s),
    ("dmg", "compare_sims_by_segment"): lambda t, s, c: demographics.compare_sims_by_segment(t, s),
}


def build_report(
    t: Tables,
    scope: Scope,
    out: str,
    metrics: Iterable[tuple[str, str]] | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Write every chosen metric as ``<out>/<group>/<name>``; return the table index.

    The current attempts and the scope's cohorts are stored once below ``out``
    first, so no metric repeats the snapshot de-duplication of the attempt log
    or the per-learner windows. Whatever else several metrics use, such as the
    scores of first and last attempts, is stored when the first of them needs it.
    """
    spark = t.spark
    chosen = list(metrics) if metrics is not None else list(CATALOGUE)
    unknown = [m for m in chosen if m not in CATALOGUE]
    if unknown:
        raise KeyError(f"unknown metrics: {unknown}")
    t.materialize_current(f"{out}/_current_attempts")
    cohort.store_cohorts(t, scope, f"{out}/_cohorts")
    # Shared inputs are built once, each under its own lock, so a long topic
    # fit never holds up the metrics that need the scenario documents.
    ctx: dict = {"topics_lock": threading.Lock(), "scenario_lock": threading.Lock(), "out": out}

    def publish(key: tuple[str, str]) -> tuple[str, str, str, int]:
        group, name = key
        path = f"{out}/{group}/{name}"
        CATALOGUE[key](t, scope, ctx).write.mode("overwrite").parquet(path)
        return group, name, path, spark.read.parquet(path).count()

    # Metrics are independent jobs over the shared tables: a few run at once,
    # so small metrics fill the cores that a single one leaves idle.
    order = sorted(chosen, key=lambda metric: (metric in AFTER_TOPICS) - (metric == TOPICS))
    with t.sharing(f"{out}/_shared"), ThreadPoolExecutor(max_workers=parallel) as pool:
        published = dict(zip(order, pool.map(publish, order)))
    return spark.createDataFrame([published[metric] for metric in chosen], INDEX_SCHEMA)


def read_report(spark: SparkSession, index: DataFrame) -> dict[str, dict[str, DataFrame]]:
    """The report bundle: group -> name -> stored table."""
    bundle: dict[str, dict[str, DataFrame]] = {}
    for row in index.collect():
        bundle.setdefault(row["group"], {})[row["name"]] = spark.read.parquet(row["path"])
    return bundle


def export_records(spark: SparkSession, bundle: Mapping[str, Mapping[str, DataFrame]], out: str) -> DataFrame:
    """Write each report table as JSON records (nulls kept as null fields); return the index."""
    jobs = [(group, name, df) for group, tables in bundle.items() for name, df in tables.items()]

    def write(job) -> tuple[str, str, str, int]:
        group, name, df = job
        path = f"{out}/{group}/{name}.json"
        df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
        return group, name, path, df.count()  # from the footers of the stored table

    with ThreadPoolExecutor(max_workers=4) as pool:
        index = list(pool.map(write, jobs))
    return spark.createDataFrame(index, INDEX_SCHEMA)
