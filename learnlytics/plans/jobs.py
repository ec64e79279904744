"""Ready-made jobs: each takes ``(spark, lake_dir)`` and returns the metric for the default scope.

The default scope covers every sim, the window 2023-01-01 to 2026-07-31, and
courses derived from sim names. Jobs that write (ingest, quarantine, streams)
put their output in a fresh folder below the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from learnlytics.functions.text import clean_text
from learnlytics.operators import (
    adjusted_scores,
    catalog,
    cohort,
    comment_index,
    decisions,
    demographics,
    dialogue_flow,
    engagement,
    knowledge,
    outcomes,
    projects,
    quality,
    scenarios,
    sketches,
    surveys,
    timeliness,
    topics,
)
from learnlytics.plans import report
from learnlytics.scope import Scope
from learnlytics.session import fresh_dir
from learnlytics.sources import ingest
from learnlytics.sources.lake import Tables

DEFAULT_SCOPE = Scope()


def _t(spark: SparkSession, lake_dir: str) -> Tables:
    return Tables(spark, lake_dir)


# --- cohorts and catalogues -------------------------------------------------


def eligible_learners(spark: SparkSession, lake_dir: str) -> DataFrame:
    return catalog.eligible_learners(_t(spark, lake_dir), DEFAULT_SCOPE)


def sim_catalog(spark: SparkSession, lake_dir: str) -> DataFrame:
    t = _t(spark, lake_dir)
    return catalog.sim_catalog(t, DEFAULT_SCOPE, catalog.project_map(t, DEFAULT_SCOPE))


def skill_catalog(spark: SparkSession, lake_dir: str) -> DataFrame:
    return catalog.skill_catalog(_t(spark, lake_dir), DEFAULT_SCOPE)


def merge_sim_histories(spark: SparkSession, lake_dir: str) -> DataFrame:
    return cohort.merged_attempts(_t(spark, lake_dir), DEFAULT_SCOPE).select(
        "logid", "simid", "original_simid", "userid", "start_ts", "end_ts", "duration", "complete", "passed"
    )


def activity_cohort(spark: SparkSession, lake_dir: str) -> DataFrame:
    return cohort.activity_cohort(_t(spark, lake_dir), DEFAULT_SCOPE).select(
        "logid", "simid", "userid", "start_ts", "end_ts", "duration", "complete", "passed"
    )


def completion_cohort(spark: SparkSession, lake_dir: str) -> DataFrame:
    return cohort.completion_cohort(_t(spark, lake_dir), DEFAULT_SCOPE).select(
        "logid", "simid", "userid", "start_ts", "end_ts", "duration", "passed"
    )


def numbered_attempts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return cohort.numbered_attempts(_t(spark, lake_dir), DEFAULT_SCOPE).select(
        "logid", "simid", "userid", "attempt", "attempt_rev", "n_attempts", "cum_minutes"
    )


def first_last_attempts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return cohort.first_last_attempts(_t(spark, lake_dir), DEFAULT_SCOPE).select(
        "logid", "simid", "userid", cohort.F.col("label").alias("attempt"), "n_attempts"
    )


# --- engagement and time -----------------------------------------------------


def learner_engagement(spark: SparkSession, lake_dir: str) -> DataFrame:
    return engagement.learner_engagement(_t(spark, lake_dir), DEFAULT_SCOPE)


def stacked_engagement_shares(spark: SparkSession, lake_dir: str) -> DataFrame:
    return engagement.stacked_engagement_shares(_t(spark, lake_dir), DEFAULT_SCOPE)


def engagement_over_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    return engagement.engagement_over_time(_t(spark, lake_dir), DEFAULT_SCOPE)


def active_completers_over_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    return engagement.active_completers_over_time(_t(spark, lake_dir), DEFAULT_SCOPE)


def completions_over_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    return engagement.completions_over_time(_t(spark, lake_dir), DEFAULT_SCOPE)


def time_spent(spark: SparkSession, lake_dir: str) -> DataFrame:
    return engagement.time_spent(_t(spark, lake_dir), DEFAULT_SCOPE)


def practice_mode(spark: SparkSession, lake_dir: str) -> DataFrame:
    return engagement.practice_mode(_t(spark, lake_dir), DEFAULT_SCOPE)


def attempt_duration_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    return engagement.attempt_duration_summary(_t(spark, lake_dir), DEFAULT_SCOPE)


# --- outcomes and skills -----------------------------------------------------


def overall_pass_rates(spark: SparkSession, lake_dir: str) -> DataFrame:
    return outcomes.overall_pass_rates(_t(spark, lake_dir), DEFAULT_SCOPE)


def skill_pass_rates(spark: SparkSession, lake_dir: str) -> DataFrame:
    return outcomes.skill_pass_rates(_t(spark, lake_dir), DEFAULT_SCOPE)


def skill_baseline(spark: SparkSession, lake_dir: str) -> DataFrame:
    return outcomes.skill_baseline(_t(spark, lake_dir), DEFAULT_SCOPE)


def skill_improvement(spark: SparkSession, lake_dir: str) -> DataFrame:
    return outcomes.skill_improvement(_t(spark, lake_dir), DEFAULT_SCOPE)


def clean_score_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    return outcomes.clean_score_log(_t(spark, lake_dir), DEFAULT_SCOPE)


def skill_score_histogram(spark: SparkSession, lake_dir: str) -> DataFrame:
    return outcomes.skill_score_histogram(_t(spark, lake_dir), DEFAULT_SCOPE)


# --- projects ------------------------------------------------------------------


def project_engagement(spark: SparkSession, lake_dir: str) -> DataFrame:
    return projects.project_engagement(_t(spark, lake_dir), DEFAULT_SCOPE)


def project_engagement_over_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    return projects.project_engagement_over_time(_t(spark, lake_dir), DEFAULT_SCOPE)


def recent_engagement(spark: SparkSession, lake_dir: str) -> DataFrame:
    return projects.recent_engagement(_t(spark, lake_dir), DEFAULT_SCOPE)


def project_pass_rates(spark: SparkSession, lake_dir: str) -> DataFrame:
    return projects.project_pass_rates(_t(spark, lake_dir), DEFAULT_SCOPE)


def project_time_spent(spark: SparkSession, lake_dir: str) -> DataFrame:
    return projects.project_time_spent(_t(spark, lake_dir), DEFAULT_SCOPE)


def project_practice_mode(spark: SparkSession, lake_dir: str) -> DataFrame:
    return projects.project_practice_mode(_t(spark, lake_dir), DEFAULT_SCOPE)


def shared_skills(spark: SparkSession, lake_dir: str) -> DataFrame:
    return projects.shared_skills(_t(spark, lake_dir), DEFAULT_SCOPE)


# --- surveys -------------------------------------------------------------------


def survey_yes_no(spark: SparkSession, lake_dir: str) -> DataFrame:
    return surveys.survey_yes_no(_t(spark, lake_dir), DEFAULT_SCOPE)


def survey_choices(spark: SparkSession, lake_dir: str) -> DataFrame:
    return surveys.survey_choices(_t(spark, lake_dir), DEFAULT_SCOPE)


def survey_comments(spark: SparkSession, lake_dir: str) -> DataFrame:
    return surveys.survey_comments(_t(spark, lake_dir), DEFAULT_SCOPE)


def frequent_comments(spark: SparkSession, lake_dir: str) -> DataFrame:
    return surveys.frequent_comments(_t(spark, lake_dir), DEFAULT_SCOPE)


def search_comments(spark: SparkSession, lake_dir: str) -> DataFrame:
    return surveys.search_comments(_t(spark, lake_dir), DEFAULT_SCOPE)


def comment_theme_trends(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Store a search index of all comments, then follow the usual themes through it."""
    path = fresh_dir(spark, "comment-index")
    comment_index.build_comment_index(_t(spark, lake_dir), DEFAULT_SCOPE, path)
    return comment_index.theme_trends(spark, path)


def classify_rating_scales(spark: SparkSession, lake_dir: str) -> DataFrame:
    return surveys.classify_rating_scales(_t(spark, lake_dir), DEFAULT_SCOPE)


def net_promoter_score(spark: SparkSession, lake_dir: str) -> DataFrame:
    return surveys.net_promoter_score(_t(spark, lake_dir), DEFAULT_SCOPE)


def project_nps(spark: SparkSession, lake_dir: str) -> DataFrame:
    return surveys.project_nps(_t(spark, lake_dir), DEFAULT_SCOPE)


# --- demographics ------------------------------------------------------------


def load_roster(spark: SparkSession, lake_dir: str) -> DataFrame:
    return demographics.roster_table(_t(spark, lake_dir))


def learner_demographics(spark: SparkSession, lake_dir: str) -> DataFrame:
    return demographics.learner_demographics(_t(spark, lake_dir), DEFAULT_SCOPE)


def dimension_values(spark: SparkSession, lake_dir: str) -> DataFrame:
    return demographics.dimension_values(_t(spark, lake_dir), DEFAULT_SCOPE)


def demographic_engagement(spark: SparkSession, lake_dir: str) -> DataFrame:
    return demographics.demographic_engagement(_t(spark, lake_dir), DEFAULT_SCOPE)


def demographic_skill_baseline(spark: SparkSession, lake_dir: str) -> DataFrame:
    return demographics.demographic_skill_baseline(_t(spark, lake_dir), DEFAULT_SCOPE)


def slice_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    return demographics.slice_skill_summary(_t(spark, lake_dir), DEFAULT_SCOPE)


def compare_sims_by_segment(spark: SparkSession, lake_dir: str) -> DataFrame:
    return demographics.compare_sims_by_segment(_t(spark, lake_dir), DEFAULT_SCOPE)


def demographic_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return demographics.demographic_counts(_t(spark, lake_dir), DEFAULT_SCOPE)


def demographic_skill_estimates(spark: SparkSession, lake_dir: str) -> DataFrame:
    return demographics.demographic_skill_estimates(_t(spark, lake_dir), DEFAULT_SCOPE)


# --- scenario documents and decisions -------------------------------------------


def _sc(spark: SparkSession, lake_dir: str) -> tuple[Tables, scenarios.Scenario]:
    t = _t(spark, lake_dir)
    return t, scenarios.Scenario(t)


def shred_scenario_docs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Parse the documents once, write edges and quarantine, and return the stored edges."""
    t = _t(spark, lake_dir)
    out = fresh_dir(spark, "scenario-edges")
    parsed_path = f"{out}/parsed.parquet"
    scenarios.shred_documents(t.raw("scenario_docs")).write.mode("overwrite").parquet(parsed_path)
    sc = scenarios.Scenario(t, spark.read.parquet(parsed_path))
    sc.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine.parquet")
    scenarios.shred_scenario_docs(sc).write.mode("overwrite").parquet(f"{out}/edges.parquet")
    return spark.read.parquet(f"{out}/edges.parquet")


def scenario_edge_skills(spark: SparkSession, lake_dir: str) -> DataFrame:
    return scenarios.scenario_edge_skills(_sc(spark, lake_dir)[1])


def dialogue_edges(spark: SparkSession, lake_dir: str) -> DataFrame:
    return scenarios.dialogue_edges(_sc(spark, lake_dir)[1])


def clean_dialogue_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    t, sc = _sc(spark, lake_dir)
    return scenarios.clean_dialogue_log(t, sc)


def behavior_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    t, sc = _sc(spark, lake_dir)
    return scenarios.behavior_counts(t, DEFAULT_SCOPE, sc)


def decision_level_groups(spark: SparkSession, lake_dir: str) -> DataFrame:
    return decisions.decision_level_groups(_sc(spark, lake_dir)[1])


def decision_level_order(spark: SparkSession, lake_dir: str) -> DataFrame:
    return decisions.decision_level_order(_sc(spark, lake_dir)[1])


def decision_catalog(spark: SparkSession, lake_dir: str) -> DataFrame:
    return decisions.decision_catalog(_sc(spark, lake_dir)[1])


def decision_level_choices(spark: SparkSession, lake_dir: str) -> DataFrame:
    t, sc = _sc(spark, lake_dir)
    return decisions.decision_level_choices(t, DEFAULT_SCOPE, sc)


def level_skills(spark: SparkSession, lake_dir: str) -> DataFrame:
    t, sc = _sc(spark, lake_dir)
    return decisions.level_skills(t, DEFAULT_SCOPE, sc)


def demographic_decisions(spark: SparkSession, lake_dir: str) -> DataFrame:
    t, sc = _sc(spark, lake_dir)
    return decisions.demographic_decisions(t, DEFAULT_SCOPE, sc)


def slice_decision_shares(spark: SparkSession, lake_dir: str) -> DataFrame:
    t, sc = _sc(spark, lake_dir)
    return decisions.slice_decision_shares(decisions.demographic_decisions(t, DEFAULT_SCOPE, sc))


# --- data quality ----------------------------------------------------------------


def normalize_attempt_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Valid current attempts with clean flags; invalid ones are written to a quarantine partition."""
    normalized, _ = quality.write_classified_attempts(_t(spark, lake_dir), fresh_dir(spark, "attempts-normalized"))
    return normalized


def learner_sim_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    out = fresh_dir(spark, "learner-sim-status")
    quality.learner_sim_status(_t(spark, lake_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def referential_integrity_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Orphan counts per reference; orphan rows are written to one quarantine folder per reference."""
    return quality.referential_integrity(_t(spark, lake_dir), fresh_dir(spark, "orphans"))


def profile_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Column profile of every lake table, also written as one JSON schema description per table."""
    t = _t(spark, lake_dir)
    out = fresh_dir(spark, "profile")
    tables = {name: t.raw(name) for name in quality.PROFILED_TABLES}
    quality.profile_tables(tables).write.mode("overwrite").parquet(f"{out}/profile.parquet")
    profile = spark.read.parquet(f"{out}/profile.parquet")
    quality.write_schema_descriptions(profile, f"{out}/schemas")
    return profile


def approx_distinct_learners(spark: SparkSession, lake_dir: str) -> DataFrame:
    return sketches.approx_distinct_learners(_t(spark, lake_dir))


def approx_duration_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    return sketches.approx_duration_quantiles(_t(spark, lake_dir))


def clean_comment_text(spark: SparkSession, lake_dir: str) -> DataFrame:
    answers = _t(spark, lake_dir).raw("quiz_answer").filter(F.col("answer").isNotNull())
    return answers.select("answerid", clean_text(F.col("answer")).alias("answer_clean"))


# --- ingestion -------------------------------------------------------------------


def backfill_raw_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Copy every raw table of ``lake_dir`` into a new lake, with a checkpoint per table."""
    return ingest.backfill(spark, ingest.parquet_source(spark, lake_dir), fresh_dir(spark, "lake"))


def extract_sim_subset(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Slice out the most attempted sim (by id) and the least attempted one (by name) as a new lake.

    Both choices come from one aggregation over the attempt log; the slice
    itself is written table by table to a fresh folder.
    """
    t = _t(spark, lake_dir)
    per_sim = t.raw("user_sim_log").groupBy("simid").agg(F.count(F.lit(1)).alias("n"))
    ranked = per_sim.join(t.raw("simulation").select("simid", F.trim("name").alias("simname")), "simid")
    most = ranked.orderBy(F.col("n").desc(), "simid").select("simid").first()
    least = ranked.orderBy(F.col("n").asc(), "simid").select("simname").first()
    ids = [most[0]] if most else []
    names = [least[0]] if least else []
    return ingest.extract_subset(spark, ingest.parquet_source(spark, lake_dir), fresh_dir(spark, "subset"), ids, names)


# --- comment topics --------------------------------------------------------------------


def comment_topics(spark: SparkSession, lake_dir: str) -> DataFrame:
    return topics.comment_topics(_t(spark, lake_dir), DEFAULT_SCOPE, fresh_dir(spark, "comment-topics"))


def topic_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    t, out = _t(spark, lake_dir), fresh_dir(spark, "comment-topics")
    with t.sharing(f"{out}-shared"):
        assignments = topics.comment_topics(t, DEFAULT_SCOPE, out)
        return topics.topic_summary(assignments, surveys.kept_comments(t, DEFAULT_SCOPE))


def survey_responses(spark: SparkSession, lake_dir: str) -> DataFrame:
    t, out = _t(spark, lake_dir), fresh_dir(spark, "comment-topics")
    with t.sharing(f"{out}-shared"):
        assignments = topics.comment_topics(t, DEFAULT_SCOPE, out)
        return topics.survey_responses(t, DEFAULT_SCOPE, assignments)


# --- whole reports ----------------------------------------------------------------


def build_sim_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The full metric catalogue for the default scope, one Parquet table per metric."""
    return report.build_report(_t(spark, lake_dir), DEFAULT_SCOPE, fresh_dir(spark, "report"))


def export_report_records(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every table of a report, exported as JSON records."""
    t = _t(spark, lake_dir)
    index = report.build_report(t, DEFAULT_SCOPE, fresh_dir(spark, "report"))
    return report.export_records(spark, report.read_report(spark, index), fresh_dir(spark, "report-json"))


# --- knowledge checks --------------------------------------------------------


def _knowledge(spark: SparkSession, lake_dir: str) -> tuple[DataFrame, ...]:
    """Numbered attempts and the knowledge-check tables of a lake."""
    t = _t(spark, lake_dir)
    return cohort.numbered_attempts(t, DEFAULT_SCOPE), t["knowledge_question"], t["knowledge_option"], t["knowledge_answer"]


def knowledge_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    return knowledge.knowledge_check(*_knowledge(spark, lake_dir))


def knowledge_attempts_needed(spark: SparkSession, lake_dir: str) -> DataFrame:
    return knowledge.knowledge_attempts_needed(*_knowledge(spark, lake_dir))


def project_skill_pass_rates(spark: SparkSession, lake_dir: str) -> DataFrame:
    return projects.project_skill_pass_rates(_t(spark, lake_dir), DEFAULT_SCOPE)


def knowledge_item_analysis(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Items of every sim in the catalogue, with first answers as in ``knowledge_check``."""
    numbered, question, option, answer = _knowledge(spark, lake_dir)
    sims = catalog.scope_sims(_t(spark, lake_dir), DEFAULT_SCOPE)
    return knowledge.knowledge_item_analysis(numbered, question.join(sims, "simid", "left_semi"), option, answer)


# --- routes, choices and training status ---------------------------------------


def dialogue_paths(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dialogue_flow.dialogue_paths(_t(spark, lake_dir))


def abandonment_points(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dialogue_flow.abandonment_points(_t(spark, lake_dir))


def choice_outcomes(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dialogue_flow.choice_outcomes(*_sc(spark, lake_dir))


def adjusted_skill_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    return adjusted_scores.adjusted_skill_scores(_t(spark, lake_dir), DEFAULT_SCOPE)


def roster_training_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    return demographics.roster_training_status(_t(spark, lake_dir), DEFAULT_SCOPE)


def time_to_completion(spark: SparkSession, lake_dir: str) -> DataFrame:
    return timeliness.time_to_completion(_t(spark, lake_dir))


def completion_restatements(spark: SparkSession, lake_dir: str) -> DataFrame:
    return timeliness.completion_restatements(_t(spark, lake_dir))
