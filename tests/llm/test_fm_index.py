"""Test items that are too large for one search."""

from learnlytics.llm import fm_index
from tests.llm.conftest import sentence


def test_groups_of_items_find_what_one_search_finds(spark, odd_docs, monkeypatch):
    items = [(1, sentence(1, 20)), (2, sentence(1, 40)), (3, "漢字"), (4, sentence(7, 30)), (5, sentence(1, 60)[-150:])]
    tests = spark.createDataFrame(items, "item_id long, text string")
    search = lambda: sorted(map(repr, fm_index.find_phrases(odd_docs, tests).select("doc_id", "text", "found").collect()))
    at_once = search()
    monkeypatch.setattr(fm_index, "MAX_PHRASES", 45)
    assert len(list(fm_index.item_groups(tests.selectExpr("string(item_id) name", "text")))) > 2
    assert search() == at_once


def test_shared_phrases_are_stored_once():
    """A thousand made-up items with the same text are one set of phrases, and all of them are found."""
    import pyarrow as pa

    text = " ".join(f"word{k}" for k in range(20))
    phrases = fm_index.Phrases.of([str(k) for k in range(1000)], pa.array([text] * 1000), 13)
    assert phrases.words.shape == (8, 13)
    found = fm_index.search_shard(pa.array([f"so {text} it is", "word1 word2", None]), phrases).to_pylist()
    assert [(r["n_hit"], len(r["items"])) for r in found] == [(20, 1000), (0, 0), (0, 0)]
