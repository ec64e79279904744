"""Indexed comment searches: the rows of a plain search, from a small part of the comments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from learnlytics.operators import comment_index
from learnlytics.operators.surveys import kept_comments, search_comments
from learnlytics.scope import Scope
from learnlytics.sources.lake import Tables

from compare import rows_of_spark


@pytest.mark.parametrize(
    "pattern, grams",
    [
        ("Price", [["ICE", "PRI", "RIC"]]),
        ("too long", [[" LO", "LON", "O L", "ONG", "OO ", "TOO"]]),
        ("great|team", [["EAT", "GRE", "REA"], ["EAM", "TEA"]]),
        ("colou?r", [["COL", "OLO"]]),
        ("go|price", None),
        ("price|", None),
        (r"\bprice", None),
        ("(un)?clear", None),
        ("", None),
    ],
)
def test_needed_grams(pattern, grams):
    assert comment_index.needed_grams(pattern) == grams


def test_grams_fold_case_as_the_search_does(spark):
    # Made-up words with letters that a search ignoring case takes for plain ones.
    rows = spark.createDataFrame([("teſt",), ("tİn",), ("ask \u212ait",), ("\U0001f600 ok!",), (None,)], "answer string")
    got = [r[0] for r in rows.select(comment_index._grams(F.col("answer"))).collect()]
    assert got[0] == ["TES", "EST"]
    assert got[1] == ["TIN"]
    assert "KIT" in got[2]
    assert got[3] == [" OK"] and got[4] is None


@pytest.fixture(scope="module")
def indexed(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    tables = Tables(spark, f"{data_dir}/sf0.001")
    comment_index.build_comment_index(tables, Scope(), path, per_block=5)
    return tables, path


@pytest.mark.parametrize("query", ["", "train|help|scenario & ^too long", "too long", "^team", r"\d", "no such words anywhere"])
def test_index_finds_what_a_plain_search_finds(spark, indexed, query):
    tables, path = indexed
    found = comment_index.search_index(spark, path, query).select("questionid", "answerid", "answer", "n_matches")
    plain = search_comments(tables, Scope(), query).select(*found.columns)
    assert sorted(rows_of_spark(found)[1]) == sorted(rows_of_spark(plain)[1])


def test_rare_text_reads_few_blocks(spark, indexed):
    tables, path = indexed
    n_blocks = comment_index._comments(spark, path).select("block").distinct().count()
    texts = kept_comments(tables, Scope()).groupBy("answer").count().where(F.col("answer").rlike("^[A-Za-z0-9 ]{12,}$"))
    rare = texts.orderBy("count", F.length("answer").desc(), "answer").first()["answer"]
    blocks = comment_index.blocks_to_read(spark, path, rare)
    assert 1 <= len(blocks) <= n_blocks / 4
    files = comment_index.search_index(spark, path, rare).inputFiles()
    assert files and comment_index.search_index(spark, path, rare).count() >= 1
    assert comment_index.blocks_to_read(spark, path, "no such words anywhere") == []


def test_themes_do_not_depend_on_each_other(spark, indexed):
    _, path = indexed
    one = comment_index.theme_trends(spark, path, {"Length": "too long"})
    more = comment_index.theme_trends(spark, path, {"Length": "too long", "All": "", "Digits": r"\d"})
    assert one.exceptAll(more.where("theme = 'Length'")).count() == 0
    everything = more.where("theme = 'All'")
    assert everything.count() == one.count() and everything.where("n <> total").count() == 0
