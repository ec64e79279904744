"""Merging a stream's small batches: readers see every row once, whatever breaks off or runs beside it."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from learnlytics.streaming.batches import BatchTable


def _rows(spark, dt, n=20):
    return spark.range(n).select(F.lit(dt).alias("dt"), F.col("id").alias("logid"))


def _table(spark, path, **options):
    return BatchTable(spark, str(path), _rows(spark, 0).schema, ("dt", "logid"), **options)


def _content(table):
    return sorted(tuple(row) for row in table.read().collect())


def _expected(*days, n=20):
    return sorted((dt, i) for dt in days for i in range(n))


def test_merge_leaves_one_file_and_a_second_one_changes_nothing(spark, tmp_path):
    table = _table(spark, tmp_path / "t")
    assert _content(table) == [] and not table.merge()
    days = _rows(spark, 0).union(_rows(spark, 1)).union(_rows(spark, 2))
    table.add(days, per="dt")
    table.add(_rows(spark, 3))
    table.add(_rows(spark, 4).limit(0))
    assert table.small_parts() == 4
    before = table.read()  # a reader that started before the merge
    assert table.merge()
    files = table.read().inputFiles()
    assert len(files) == 1 and not table.merge() and table.read().inputFiles() == files
    assert before.count() == 80 and _content(table) == _expected(0, 1, 2, 3)
    table.remove_replaced()
    assert before.count() == 80
    table.remove_replaced(min_age=0)
    assert _content(_table(spark, tmp_path / "t")) == _expected(0, 1, 2, 3)
    assert len(list((tmp_path / "t" / "_versions").glob("[0-9]*.json"))) == 1
    assert len(list((tmp_path / "t").glob("batch-*/**/part-*.parquet"))) <= 1  # that of the batch without rows


def test_full_files_are_left_alone(spark, tmp_path):
    table = _table(spark, tmp_path / "t", file_bytes=2_000)
    for dt in range(3):
        table.add(_rows(spark, dt, 2_000))
    assert table.small_parts() == 0 and not table.merge()


def test_batches_and_merges_side_by_side(spark, tmp_path):
    table, other = _table(spark, tmp_path / "t"), _table(spark, tmp_path / "t")
    for dt in range(3):
        table.add(_rows(spark, dt))
    with ThreadPoolExecutor(3) as pool:
        merges = [pool.submit(t.merge) for t in (table, other)]
        for dt in range(3, 7):
            table.add(_rows(spark, dt))
            assert _content(table) == _expected(*range(dt + 1))
        assert any(merge.result() for merge in merges)
    table.merge()
    assert _content(table) == _expected(*range(7)) and len(table.read().inputFiles()) == 1


@pytest.mark.parametrize("step", ["_parts", "_switch", "_outdated"])
def test_a_merge_that_breaks_off_can_be_repeated(spark, tmp_path, monkeypatch, step):
    table = _table(spark, tmp_path / "t")
    for dt in range(2):
        table.add(_rows(spark, dt))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(BatchTable, step, stop)
        table.merge()
    assert _content(table) == _expected(0, 1)
    again = _table(spark, tmp_path / "t")
    again.merge()
    assert _content(again) == _expected(0, 1) and len(again.read().inputFiles()) == 1


def test_plain_files_are_refused(spark, tmp_path):
    _rows(spark, 0).write.parquet(str(tmp_path / "t"))
    with pytest.raises(ValueError, match="plain files"):
        _table(spark, tmp_path / "t")


def test_long_paths_do_not_slow_down_a_batch_with_many_rows(spark, tmp_path):
    table = _table(spark, tmp_path / ("long-name" * 25))
    began = time.monotonic()
    table.add(_rows(spark, 0, 1_000_000).coalesce(1))
    assert time.monotonic() - began < 20
    assert table.read().count() == 1_000_000
