"""Knowledge-check metrics on small hand-built tables."""

from __future__ import annotations

from learnlytics.operators import knowledge


def _tables(spark):
    # Made-up knowledge-check items for the test: two items of one sim.
    question = spark.createDataFrame(
        [(1, 10, 1, "Capital of France?", 2), (2, 10, 2, "2 + 2?", 2)],
        "questionid bigint, simid bigint, orderid int, question string, typeid int",
    )
    option = spark.createDataFrame(
        [(11, 1, "Paris", 1), (12, 1, "Lyon", 0), (21, 2, "4", 1), (22, 2, "5", 0), (23, 2, "22", 0)],
        "optionid bigint, questionid bigint, optiontext string, correct int",
    )
    # learner 100: attempts 1000 (first) and 1001; learner 200: attempt 2000; learner 300 not in the cohort.
    numbered = spark.createDataFrame(
        [(1000, 10, 100, 1), (1001, 10, 100, 2), (2000, 10, 200, 1)],
        "logid bigint, simid bigint, userid bigint, attempt int",
    )
    answer = spark.createDataFrame(
        [
            (1, 12, 1000, 1),  # 100, item 1: Lyon, then Paris
            (2, 11, 1000, 2),
            (3, 11, 2000, 1),  # 200, item 1: Paris first
            (4, 22, 1001, 1),  # 100, item 2 in the second attempt: 5, 22, 4
            (5, 23, 1001, 2),
            (6, 21, 1001, 3),
            (7, 23, 2000, 1),  # 200, item 2: only wrong answers
            (8, 22, 2000, 2),
            (9, 21, 3000, 1),  # not a cohort attempt
        ],
        "answerid bigint, optionid bigint, logid bigint, attempt int",
    )
    return numbered, question, option, answer


def test_first_answers_per_option(spark):
    rows = knowledge.knowledge_check(*_tables(spark)).collect()
    got = {(r["questionid"], r["answer"]): (r["answer_type"], r["n"], r["total"]) for r in rows}
    assert got == {
        (1, "Paris"): ("Correct", 1, 2),
        (1, "Lyon"): ("Incorrect", 1, 2),
        (2, "4"): ("Correct", 0, 2),
        (2, "5"): ("Incorrect", 1, 2),
        (2, "22"): ("Incorrect", 1, 2),
    }


def test_attempts_needed(spark):
    rows = knowledge.knowledge_attempts_needed(*_tables(spark)).collect()
    got = {(r["questionid"], r["attempts_needed"]): r["n"] for r in rows if r["n"]}
    assert got == {(1, "2"): 1, (1, "1"): 1, (2, "3"): 1, (2, "Not yet correct"): 1}
    assert {r["total"] for r in rows} == {2}
    assert len(rows) == 10


def test_items_that_tell_learners_apart(spark):
    """Learner 100 is wrong on both items at first, learner 200 right on the first only; a third item has no answers."""
    numbered, question, option, answer = _tables(spark)
    question = question.union(spark.createDataFrame([(3, 11, 1, "Alone", 1)], question.schema))
    rows = {r["questionid"]: r for r in knowledge.knowledge_item_analysis(numbered, question, option, answer).collect()}
    assert {k: (r["n"], r["pct_correct"], r["n_unused"], r["discrimination"]) for k, r in rows.items()} == {
        1: (2, 50.0, 0, None), 2: (2, 0.0, 1, None), 3: (0, None, 0, None)
    }
    # A made-up third learner who is right on both makes the two items agree.
    numbered = numbered.union(spark.createDataFrame([(3000, 10, 300, 1)], numbered.schema))
    answer = answer.union(spark.createDataFrame([(10, 11, 3000, 1)], answer.schema))
    rows = {r["questionid"]: r for r in knowledge.knowledge_item_analysis(numbered, question, option, answer).collect()}
    assert [round(rows[k]["discrimination"], 9) for k in (1, 2)] == [0.5, 0.5]
