"""Shingle sets of blocks with very many short texts."""

import numpy as np
import pyarrow as pa

from learnlytics.llm import near_duplicates, shingles


def test_a_block_may_hold_any_number_of_texts():
    notices = [f"your parcel is ready for pick up {k}" for k in range(shingles.MAX_TEXTS + 10)]
    sets = shingles.shingle_sets(pa.array(notices), 4)
    assert len(sets.first) == len(notices) + 1 and set(sets.sizes) == {5}
    last = shingles.shingle_sets(pa.array(notices[-20:]), 4)
    assert np.array_equal(sets.values[-100:], last.values)
    full = shingles.shingle_sets(pa.array(notices[: shingles.MAX_TEXTS]), 4)
    assert np.array_equal(full.first, sets.first[: len(full.first)])


def test_a_group_of_many_tiny_texts_is_dealt_into_blocks(spark, monkeypatch):
    """Made-up notices that differ in one word of thirty, so that all of them hang together."""
    linked = near_duplicates.linked

    def counted(keys, texts, *rest):
        assert len(keys) < 60
        return linked(keys, texts, *rest)

    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(near_duplicates, "linked", counted)
    notice = [f"word{k}" for k in range(30)]
    texts = [(k, " ".join([*notice, f"number{k}"])) for k in range(100)]
    rows = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in rows} == {0} and sum(r["kept"] for r in rows) == 1
