"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZERO_WIDTH_SPACE = "\u200b"

# Unicode white space in a form both Java and RE2 regexes read the same way.
WHITE = r"[\s\v\p{Z}\x{85}]"
TRIM_WHITE = rf"^{WHITE}+|{WHITE}+$"


def flag_true(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """True only for a stored flag equal to the single byte 0x01.

    Integers and booleans (already normalised flags) are true when 1 / true.
    Null, 0x00 or any other value is false.
    """
    col = F.col(c) if isinstance(c, str) else c
    if dtype is None or isinstance(dtype, T.BinaryType):
        test = F.hex(col) == F.lit("01")
    elif isinstance(dtype, T.BooleanType):
        test = col
    elif isinstance(dtype, T.StringType):
        test = F.trim(col) == F.lit("1")
    else:
        test = col == F.lit(1)
    return F.coalesce(test, F.lit(False))


def flag01(c: Column | str, dtype: T.DataType | None = None) -> Column:
    return flag_true(c, dtype).cast("int")


def pct(n: Column | str, total: Column | str) -> Column:
    """100 * n / total, 0 when total is 0 or null."""
    n = F.col(n) if isinstance(n, str) else n
    total = F.col(total) if isinstance(total, str) else total
    return F.coalesce(F.try_divide(n.cast("double") * F.lit(100.0), total.cast("double")), F.lit(0.0))


def ratio(n: Column | str, total: Column | str) -> Column:
    """n / total, 0 when total is 0 or null."""
    n = F.col(n) if isinstance(n, str) else n
    total = F.col(total) if isinstance(total, str) else total
    return F.coalesce(F.try_divide(n.cast("double"), total.cast("double")), F.lit(0.0))


def activity_date(complete: Column, start_ts: Column, end_ts: Column) -> Column:
    """End date of a completed attempt with an end, else the start date."""
    return F.when((complete == 1) & end_ts.isNotNull(), F.to_date(end_ts)).otherwise(F.to_date(start_ts))


def end_or_start_date(start_ts: Column, end_ts: Column) -> Column:
    return F.coalesce(F.to_date(end_ts), F.to_date(start_ts))


def skill_label(label: Column) -> Column:
    """Canonical skill name: U+200B removed, ends trimmed, overall-performance unified."""
    cleaned = trim_white(F.regexp_replace(label, ZERO_WIDTH_SPACE, ""))
    return F.when(F.lower(cleaned).contains("overall performance"), F.lit("Overall Performance")).otherwise(cleaned)


def usable_bench(bench: Column) -> Column:
    """A pass mark, or null when none is set (null, 0 or negative)."""
    return F.when(bench > 0, bench.cast("double"))


def trim_white(c: Column) -> Column:
    """Strip Unicode white space from both ends (Spark's trim only strips spaces)."""
    return F.regexp_replace(c, TRIM_WHITE, "")


def uid_key(uid: Column) -> Column:
    """Employee code as a join key: blanks trimmed on both sides, lower case."""
    return F.lower(trim_white(uid))
