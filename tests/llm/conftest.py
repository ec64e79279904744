"""Small made-up documents with the oddities that real tables have."""

import pytest

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards mix quartz jam for a big party tonight".split()
COLUMNS = "doc_id long, text string, slice string, shard string, score string, found string, lines string, key string, run int, part int, coded string"


def sentence(seed: int, n: int) -> str:
    """Made-up words that differ from seed to seed."""
    return " ".join(f"{PROSE[(seed * 7 + k * k) % len(PROSE)]}{seed}x{k}" for k in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and very long texts, copies, and columns named like the operators' own."""
    texts = [
        (1, sentence(1, 60)),
        (2, sentence(1, 60)),
        (3, sentence(3, 40) + "\n" + sentence(1, 60)),
        (4, None),
        (5, ""),
        (6, " \n\t "),
        (7, sentence(7, 30_000)),
        (8, "Ünïcode wörds 漢字 😀 don't   stop\n\n" + sentence(8, 30)),
        (None, sentence(9, 50)),
        (10, "short"),
        (10, "short"),
        (11, "\x00 nul \x00\x01"),
    ]
    extra = ("a",) * 6 + (1, 2, "b")
    return spark.createDataFrame([(*row, *extra) for row in texts], COLUMNS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
