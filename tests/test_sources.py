"""Lake sources and sinks: scoped loading, partitioned writes and roster files round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnlytics.operators.demographics import read_roster
from learnlytics.sources.lake import load_tables, table_path, write_table


def test_write_table_partitions_logs_and_round_trips(spark, data_dir, tmp_path):
    src = spark.read.parquet(f"{data_dir}/sf0.001/user_sim_log.parquet")
    path = write_table(src, str(tmp_path), "user_sim_log")
    assert path == table_path(f"{tmp_path}/raw", "user_sim_log")
    back = spark.read.parquet(path).select(*src.columns)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert any(p.name.startswith("simid=") for p in (tmp_path / "raw" / "user_sim_log.parquet").iterdir())


def test_load_tables_filters_sims_and_dates(spark, data_dir):
    lake = f"{data_dir}/sf0.001"
    some = [r[0] for r in spark.read.parquet(f"{lake}/simulation.parquet").select("simid").orderBy("simid").limit(3).collect()]
    tables = load_tables(spark, lake, some, "2024-01-01", "2024-12-31", names=("user_sim_log", "users"))
    usl = tables["user_sim_log"]
    assert usl.filter(~F.col("simid").isin(some)).count() == 0
    assert usl.filter((F.to_date("start") < "2024-01-01") | (F.to_date("start") > "2024-12-31")).count() == 0
    assert tables["users"].count() == spark.read.parquet(f"{lake}/users.parquet").count()


def test_csv_roster_keeps_text_ids_and_na(spark, tmp_path):
    # Made-up roster rows for the test: a leading-zero code, a literal NA, and a repeated person.
    path = tmp_path / "roster.csv"
    path.write_text("Employee ID,region,region_ord,department\n007,North,1,NA\n007,South,2,Sales\n42 ,East,3,Ops\n")
    got = {r["uid_key"]: (r["uid"], r["region"], r["department"]) for r in read_roster(spark, str(path), id_col="Employee ID").collect()}
    assert got == {"007": ("007", "North", "NA"), "42": ("42 ", "East", "Ops")}


def test_a_stale_stored_copy_of_current_attempts_changes_nothing(spark, data_dir, tmp_path):
    import os

    from learnlytics.operators import engagement, outcomes
    from learnlytics.scope import Scope
    from learnlytics.sources import ingest
    from learnlytics.sources.lake import Tables

    source = f"{data_dir}/sf0.001"
    lake = tmp_path / "lake"
    lake.mkdir()
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), lake / name)
    old = spark.read.parquet(f"{source}/user_sim_log.parquet").where("dt < '2024-06-01'")
    ingest.merge_current_attempts(None, old).write.parquet(table_path(str(lake), "current_attempts"))
    for metric in (engagement.learner_engagement, engagement.time_spent, outcomes.overall_pass_rates):
        kept = metric(Tables(spark, str(lake)), Scope())
        derived = metric(Tables(spark, source), Scope())
        assert kept.exceptAll(derived).count() == 0 and derived.exceptAll(kept).count() == 0


def test_broadcast_only_after_a_size_check(spark, data_dir, monkeypatch):
    from learnlytics.sources import lake as lake_module
    from learnlytics.sources.lake import Tables

    lake = f"{data_dir}/sf0.001"
    t = Tables(spark, lake)
    assert t.is_small("simulation") and t.catalogue_is_small
    monkeypatch.setattr(lake_module, "BROADCAST_LIMIT_BYTES", 0)
    tight = Tables(spark, lake)
    assert not tight.is_small("simulation") and not tight.catalogue_is_small
    df = tight.raw("simulation")
    assert tight.small(df) is df and tight.dim("simulation") is df
