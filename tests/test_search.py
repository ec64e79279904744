"""Comment search expressions: '&' joins terms, '^' negates one, terms are case-insensitive regexes."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnlytics.operators.surveys import search_terms


def test_terms_split_and_negate():
    assert search_terms("train|help & ^too long") == [("train|help", False), ("too long", True)]
    assert search_terms("  ") == []
    assert search_terms(r"\d+ & ^\bno\b") == [(r"\d+", False), (r"\bno\b", True)]


def test_terms_match_ignoring_case_and_keep_escapes(spark):
    # Made-up comments for the test.
    comments = spark.createDataFrame(
        [("Great TRAINING, 10/10",), ("training was too long",), ("No help at all",), ("helpful 2 times",)], "answer string"
    )
    cond = F.lit(True)
    for pattern, negated in search_terms(r"train|help & ^too long & \d"):
        hit = F.col("answer").rlike("(?i)" + pattern)
        cond = cond & (~hit if negated else hit)
    got = sorted(r["answer"] for r in comments.filter(cond).collect())
    assert got == ["Great TRAINING, 10/10", "helpful 2 times"]
