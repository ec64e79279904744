"""Replies find the messages they quote."""

from learnlytics.llm.quotation_links import conversations


def test_replies_are_linked_and_lose_their_quotes(spark):
    """Made-up mail: a question, two answers, a thank-you that quotes both levels, and odd rows."""
    mail = [
        (1, "Where is the report?"),
        (2, "On the shared drive.\n> Where is the   report?"),
        (3, "I have a copy.\n\n> WHERE is the report?"),
        (4, "Thanks!\n> On the shared drive.\n>> Where is the report?"),
        (5, "> never said by anyone\nHello?"),
        (6, None),
        (7, ""),
        (7, ""),
        (8, "Where is the report?"),
        (None, "no key"),
    ]
    rows = conversations(spark.createDataFrame(mail, "message_id long, text string")).collect()
    got = {r["message_id"]: (r["conversation_id"], r["parent_id"], r["depth"], r["said"]) for r in rows}
    assert got == {
        1: (1, None, 0, "Where is the report?"),
        2: (1, 1, 1, "On the shared drive."),
        3: (1, 1, 1, "I have a copy."),
        4: (1, 2, 2, "Thanks!"),
        5: (5, None, 0, "Hello?"),
        6: (6, None, 0, ""),
        7: (7, None, 0, ""),
        8: (8, None, 0, "Where is the report?"),
    }
    assert conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_long_threads_with_common_statements_stay_apart(spark):
    """Made-up threads that share most statements; every message quotes the last three."""
    threads = [["Hello A", "Yes", "Topic A", "Fine", "Thank you.", "Bye A"], ["Hello B", "Yes", "Topic B", "Fine", "Thank you.", "Bye B"]]
    mail = []
    for number, said in enumerate(threads):
        for k, text in enumerate(said):
            quotes = [">" * level + " " + said[k - level] for level in (1, 2, 3) if level <= k]
            mail.append((10 * number + k, "\n".join([text, *quotes])))
    rows = conversations(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in rows} == {key: key - 1 if key % 10 else None for key, _ in mail}


def test_replies_that_quote_a_part(spark):
    """Made-up mail: replies quote one paragraph, or answer two in turn, below a line that names the writer."""
    letter = "Hello all,\n\nThe trip is on\nFriday.\n\nWho brings the food?\n\nThanks"
    mail = [
        (1, "Hello all,\n\nThanks"),
        (2, letter),
        (3, "Me.\n\nOn Mon, 3 May, Ann <a@b.c> wrote:\n> Who brings the food?"),
        (4, "On Monday Ann wrote:\n\n> The trip is on Friday.\n\nGood.\n\n> Who brings the food?\n\nNot me."),
        (5, "Why?\nOn Monday Bob wrote:\n> On Monday Ann wrote:\n>\n>> The trip is on Friday.\n>\n> Good.\n>\n>> Who brings the food?\n>\n> Not me."),
        (6, "> Hello all,\n>\n> Who brings the food?\nI do."),
        (7, "She wrote:\nnothing."),
    ]
    rows = {r["message_id"]: r for r in conversations(spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert {k: r["parent_id"] for k, r in rows.items()} == {1: None, 2: None, 3: 2, 4: 2, 5: 4, 6: 2, 7: None}
    assert [rows[k]["said"] for k in (3, 5, 6, 7)] == ["Me.", "Why?", "I do.", "She wrote:\nnothing."]
