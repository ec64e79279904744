"""The whole corpus pipeline on a small made-up corpus, where each stage has something to do."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from learnlytics.llm import byte_bpe
from learnlytics.llm.byte_bpe import tokenise_stage
from learnlytics.llm.fm_index import decontamination_stage
from learnlytics.llm.near_duplicates import near_dedup_stage
from learnlytics.llm.repeated_passages import passage_stage
from tests.llm.conftest import sentence

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, n_words string, gone string, found string, coded string, score string"
EXTRA = ("en", "web", 0, "mine", "a", "b", "c", "d")
PASSAGE = sentence(500, 30)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Prose and noise to learn from, then a copy, a near copy, a shared passage, a test item, and odd rows."""
    good = [(k, sentence(k, 40)) for k in range(100)]
    noise = [(k, sentence(k, 40).replace(" ", " ### ")) for k in range(100, 120)]
    special = [
        (300, sentence(1, 40)),
        (301, f"{sentence(2, 40)} more"),
        (302, f"{sentence(302, 40)} {PASSAGE}"),
        (303, f"{PASSAGE} {sentence(303, 40)}"),
        (304, f"{sentence(304, 20)} {sentence(900, 20)}"),
        (305, None),
        (306, ""),
        (307, f"{sentence(307, 30)} ü 漢字\n"),
    ]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(k, t, *EXTRA) for k, t in good + noise + special], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k < 100), 0) for k in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("t1", sentence(900, 20)), (None, "x"), ("t2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, corpus):
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, corpus).collect()}
    assert set(rows) == {*range(100), 302, 303, 307}
    assert rows[303]["text"].strip() == sentence(303, 40) and rows[302]["text"].endswith(PASSAGE)
    vocabulary = byte_bpe.vocabulary(byte_bpe.read_ranks())
    for row in rows.values():
        ids = np.frombuffer(row["token_ids"], np.uint32)
        assert bytes(vocabulary.decode(ids)).decode() == row["text"] and row["n_tokens"] == len(ids)
        assert (row["gone"], row["found"], row["coded"], row["score"], row["n_words"]) == ("a", "b", "c", "d", "mine")


@pytest.mark.parametrize("stage", [near_dedup_stage, passage_stage, decontamination_stage, tokenise_stage])
def test_stages_take_empty_tables_and_repeated_rows(spark, corpus, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id in (5, 305, 306)")
    assert stage(spark, docs.where("false"), corpus).count() == 0
    found = stage(spark, docs.union(docs), corpus)
    assert found.count() == 6 and found.columns[: len(docs.columns)] == docs.columns


def test_without_labels_nothing_is_dropped_silently(spark, corpus, tmp_path):
    spark.read.parquet(f"{corpus}/labels.parquet").where("false").write.parquet(f"{tmp_path}/labels.parquet")
    with pytest.raises(ValueError):
        corpus_pipeline.STAGES[0][1](spark, spark.read.parquet(f"{corpus}/documents.parquet"), str(tmp_path))
