"""Large groups of made-up form letters are linked as a comparison of all pairs links them."""

import numpy as np
import pytest

from learnlytics.llm import near_duplicates
from tests.llm.conftest import sentence


def letters(kind: str) -> list[str]:
    """Letters with one number of their own, with two fields, or with a number in a text too short to be linked."""
    words, rng = sentence(3, 60).split(), np.random.default_rng(8)
    if kind == "numbers":
        return [" ".join([*words[:20], f"no{k}", *words[20 + k % 3 :]]) for k in range(120)]
    if kind == "fields":
        return [" ".join([*words[:14], f"name{rng.integers(9)}", *words[14:22], f"sum{rng.integers(9)}", *words[22 : 30 + k % 5]]) for k in range(150)]
    return [" ".join([*words[:7], f"no{k}"]) for k in range(100)] + [" ".join(words[:8]), " ".join([*words[:8], "x", "y"])]


@pytest.mark.parametrize("kind", ["numbers", "fields", "short"])
@pytest.mark.parametrize("block", [4, 40])
def test_groups_equal_a_full_comparison(spark, monkeypatch, kind, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    texts = letters(kind)
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for _ in range(6):
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert [found[k] for k in range(len(texts))] == group
