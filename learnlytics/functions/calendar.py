"""Report calendar: a time grain chosen from the window length, and period labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grain by inclusive day span: up to 30 days daily, 112 weekly, 730 monthly,
# 1460 quarterly, longer spans yearly.
GRAIN_LIMITS = ((30, "d"), (112, "w"), (730, "m"), (1460, "q"))

_TRUNC = {"d": None, "w": "week", "m": "month", "q": "quarter", "y": "year"}
_STEP = {"d": "INTERVAL 1 DAY", "w": "INTERVAL 7 DAYS", "m": "INTERVAL 1 MONTH", "q": "INTERVAL 3 MONTHS", "y": "INTERVAL 1 YEAR"}


def grain(start: _dt.date, end: _dt.date) -> str:
    span = (end - start).days + 1
    for limit, g in GRAIN_LIMITS:
        if span <= limit:
            return g
    return "y"


def period_start(d: Column, g: str) -> Column:
    """First day of the period containing date ``d`` (weeks start on Monday)."""
    if g == "d":
        return d.cast("date")
    return F.trunc(d, _TRUNC[g])


def period_label(dt: Column, g: str) -> Column:
    """'Jan 05, 2024' for days and weeks, 'Jan 2024', 'Q1 2024', '2024'."""
    if g in ("d", "w"):
        return F.date_format(dt, "MMM dd, yyyy")
    if g == "m":
        return F.date_format(dt, "MMM yyyy")
    if g == "q":
        return F.concat(F.lit("Q"), F.quarter(dt).cast("string"), F.lit(" "), F.date_format(dt, "yyyy"))
    return F.date_format(dt, "yyyy")


def period_sequence(start: _dt.date, end: _dt.date, g: str) -> Column:
    """Array of every period start from the one holding ``start`` to the one holding ``end``."""
    first = period_start(F.lit(start), g)
    last = period_start(F.lit(end), g)
    return F.sequence(first, last, F.expr(_STEP[g]))
