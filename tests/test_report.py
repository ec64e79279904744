"""A report bundle holds exactly what the operators compute, and its JSON export keeps every row."""

from __future__ import annotations

from learnlytics.operators import demographics, engagement, outcomes, surveys
from learnlytics.plans import report
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables


def test_bundle_tables_equal_direct_results(spark, data_dir, tmp_path):
    lake = f"{data_dir}/sf0.001"
    scope = Scope()
    metrics = [("sim", "learner_engagement"), ("sim", "time_spent"), ("srv", "survey_choices")]
    metrics += [("sim", "decision_catalog"), ("proj", "project_skill_pass_rates"), ("dmg", "compare_sims_by_segment")]
    index = report.build_report(Tables(spark, lake), scope, str(tmp_path / "report"), metrics)
    bundle = report.read_report(spark, index)
    direct = {
        "learner_engagement": engagement.learner_engagement(Tables(spark, lake), scope),
        "time_spent": engagement.time_spent(Tables(spark, lake), scope),
        "survey_choices": surveys.survey_choices(Tables(spark, lake), scope),
    }
    for group, name in metrics[:3]:
        stored = bundle[group][name]
        want = direct[name].select(*stored.columns)
        assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0

    exported = report.export_records(spark, bundle, str(tmp_path / "json")).collect()
    rows = {r["name"]: r["rows"] for r in index.collect()}
    assert {r["name"]: r["rows"] for r in exported} == rows


def test_unknown_metric_is_refused(spark, data_dir, tmp_path):
    import pytest

    with pytest.raises(KeyError):
        report.build_report(Tables(spark, f"{data_dir}/sf0.001"), Scope(), str(tmp_path / "r"), [("sim", "nope")])


def test_metrics_of_a_report_share_their_inputs(spark, data_dir, tmp_path, monkeypatch):
    built = []

    def counted(module, name):
        build = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args: built.append(name) or build(*args))

    counted(demographics, "learner_attempts")
    counted(outcomes, "learner_skill_scores")
    lake, scope = Tables(spark, f"{data_dir}/sf0.001"), Scope()
    metrics = [("dmg", "demographic_counts"), ("dmg", "dimension_values"), ("dmg", "demographic_skill_baseline"), ("sim", "skill_improvement")]
    index = report.build_report(lake, scope, str(tmp_path / "report"), metrics)
    assert sorted(built) == ["learner_attempts", "learner_skill_scores"]
    assert [(r["group"], r["name"]) for r in index.collect()] == metrics
    stored = report.read_report(spark, index)["sim"]["skill_improvement"]
    want = outcomes.skill_improvement(Tables(spark, f"{data_dir}/sf0.001"), scope)
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
