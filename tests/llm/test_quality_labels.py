"""Learning from the labels table."""

import numpy as np
import pyarrow as pa
import pytest

from learnlytics.llm import quality_votes


def test_no_labels_do_not_drop_every_document(spark, odd_docs, no_docs, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    with pytest.raises(ValueError, match="label"):
        quality_votes.quality_stage(spark, odd_docs, str(tmp_path))
    assert quality_votes.quality_stage(spark, no_docs, str(tmp_path)).count() == 0


def test_labelled_texts_are_counted_like_scored_ones(spark, monkeypatch):
    text = "one two 1 " * 70_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    monkeypatch.setattr(quality_votes.Voters, "fit", lambda counts, labels: counts)
    counts = quality_votes.fit(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert np.array_equal(counts, quality_votes.term_counts(pa.array([text])))
