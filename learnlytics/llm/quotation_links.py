"""Rebuild conversations from messages that quote what they answer.

Lines that start with ``>`` quote another message, one mark for each level. With
one level taken off, a fully quoted message reads exactly like the original
with its own quotes, so a hash of this body links a reply to the right one of
several equal statements. Mail programs often quote the last few levels only:
so every message is also hashed with its deeper quotes cut off, level by level,
and a reply follows the deepest match. Many replies quote only the paragraphs
that they answer. If nothing longer matches, the quoted paragraph that the fewest
messages have tells which one is meant. Lines that introduce a quote, such as
"On Monday, Ann wrote:", belong to no message. Quotes are then dropped, and every message gets its place below the
first message of its conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.session import work_dir


#: A line that names the writer of the quote below it, in the languages of common mail programs.
INTRODUCTION = r"(?i)\b(?:wrote|writes|schrieb|a écrit|escribió|ha scritto|schreef)\b.{0,60}:\s*$"


def normal(lines: Column) -> Column:
    """Lines as one text in lower case, with single blanks and without empty lines."""
    return F.trim(F.regexp_replace(F.lower(F.array_join(lines, " ")), r"\s+", " "))


def digest(text: Column) -> Column:
    """Two hashes of a text, null for an empty one."""
    return F.when(text != "", F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b")))


def parse(df: DataFrame, text: str) -> DataFrame:
    """Split each text into what it says and what it quotes.

    ``said_parts`` and ``quoted_parts`` have digests of single paragraphs.
    ``bodies`` has digests of the text without quotes, with the first level of
    them, and so on to the whole text. ``quotes`` has the same of what is quoted.
    """
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, r"^[\s>]*", 0), r"\s", ""))
    lines = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\r?\n"), lambda line: F.struct(line.alias("line"), level(line).alias("level")))
    df = df.withColumn("lines", lines)
    # The next line, or the one after an empty line, is quoted more deeply than its introduction.
    after = lambda k, line: F.coalesce(F.try_element_at("lines", k)["level"] > line["level"], F.lit(False))
    blank = lambda k: F.coalesce(F.try_element_at("lines", k)["line"].rlike(r"^[\s>]*$"), F.lit(False))
    introduces = lambda line, k: line["line"].rlike(INTRODUCTION) & (after(k + 2, line) | (blank(k + 2) & after(k + 3, line)))
    df = df.withColumn("lines", F.filter("lines", lambda line, k: ~introduces(line, k))).withColumn("levels", F.array_sort(F.array_distinct("lines.level")))

    def cuts(top: int, read) -> Column:
        down_to = lambda n: F.filter("lines", lambda line: line["level"].between(top, n))
        texts = F.transform(F.filter("levels", lambda n: n >= top), lambda n: normal(F.transform(down_to(n), lambda line: read(line["line"]))))
        return F.transform(texts, lambda words: digest(words))

    def paragraphs(level: int) -> Column:
        """Digests of the paragraphs at one level; lines of other levels part them."""
        text = F.array_join(F.transform("lines", lambda line: F.when(line["level"] == level, F.regexp_replace(line["line"], r"^[\s>]+", "")).otherwise("")), "\n")
        return F.array_distinct(F.transform(F.split(text, r"\n\s*\n"), lambda part: digest(normal(F.array(part)))))

    own = F.transform(F.filter("lines", lambda line: line["level"] == 0), lambda line: line["line"])
    return df.select(
        "*",
        F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "").alias("said"),
        cuts(0, lambda line: line).alias("bodies"),
        cuts(1, lambda line: F.regexp_replace(line, r"^\s*> ?", "")).alias("quotes"),
        paragraphs(0).alias("said_parts"),
        paragraphs(1).alias("quoted_parts"),
    ).drop("lines", "levels")


def conversations(messages: DataFrame, key: str = "message_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Link replies to what they quote and order them.

    ``key`` is a number that grows with time. Returns one row per message: ``key``,
    ``conversation_id`` (key of its first message), ``parent_id`` (null for that one),
    ``depth`` below it, the ``keep`` columns and ``said``, the text without quotes. A
    quote links to the earliest message that shares the most levels of it, or else
    a whole paragraph, and only to an earlier one; a message whose quotes match nothing starts a conversation.
    Null and empty texts have an empty ``said``. Rows without a key are left out,
    and of rows that share a key one stays.
    """
    work_dir(messages.sparkSession)  # names the checkpoint folder
    rows = messages.where(F.col(key).isNotNull()).dropDuplicates([key])
    kept = F.struct(*[F.col(c) for c in keep]) if keep else F.lit(None).cast("string")
    parsed = parse(rows.select(F.col(key).alias("id"), F.col(text).alias("message"), kept.alias("kept")), "message").drop("message").checkpoint()

    # The earliest message with these words, and the earliest that has no more quotes below them.
    each = lambda column: parsed.select("id", F.size(column).alias("n"), F.posexplode(column).alias("at", "words")).where("words is not null")
    whole = F.col("at") == F.col("n") - 1
    originals = each("bodies").groupBy("words").agg(F.min("id").alias("any"), F.min(F.when(whole, F.col("id"))).alias("full"))
    earlier = lambda by: F.when(F.col(by) < F.col("id"), F.col(by))
    found = each("quotes").join(originals, "words").select("id", F.struct("at", F.lit(0).alias("place")).alias("at"), F.coalesce(F.when(whole, earlier("full")), earlier("any")).alias("parent_id"))
    # Below every whole match come paragraphs, the rarest one first, and then no match at all.
    sayings = each("said_parts").groupBy("words").agg(F.min("id").alias("any"), F.count("*").alias("said_by"))
    rank = F.struct((-F.col("said_by")).alias("at"), (-F.col("at")).alias("place"))
    parts = each("quoted_parts").join(sayings, "words").select("id", rank.alias("at"), earlier("any").alias("parent_id"))
    nowhere = F.struct(F.lit(-(2**62)).alias("at"), F.lit(0).alias("place"))
    alone = parsed.select("id", nowhere.alias("at"), F.lit(None).alias("parent_id"))
    parents = found.union(parts).where("parent_id is not null").union(alone).groupBy("id").agg(F.max_by("parent_id", "at").alias("parent_id"))

    # Every round doubles the distance to the ancestor that a message knows.
    # Messages that know the first one of their conversation are done and join no more.
    first = F.col("parent_id").isNull()
    known = parents.select("id", "parent_id", F.coalesce("parent_id", "id").alias("top"), (~first).cast("int").alias("depth"), first.alias("done")).checkpoint()
    while not known.where("not done").isEmpty():
        above = known.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"), F.col("done").alias("reached"))
        further = known.where("not done").join(above, "top").select("id", "parent_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("reached").alias("done"))
        known = known.where("done").union(further).checkpoint()
    extra = [F.col("kept")[c].alias(c) for c in keep]
    return known.join(parsed.select("id", "kept", "said"), "id").select(F.col("id").alias(key), F.col("top").alias("conversation_id"), "parent_id", "depth", *extra, "said")
