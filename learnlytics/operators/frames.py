"""Small building blocks: literal row lists, zero-filled spines, partition totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def literal_rows(rows: Sequence[tuple], names: Sequence[str]) -> Column:
    """An array of structs built from literal rows, to ``explode`` into a spine."""
    return F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(r, names)]) for r in rows])


def with_spine(df: DataFrame, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """Repeat each row of ``df`` once per literal row (a generate, not a join)."""
    return df.withColumn("_spine", F.explode(literal_rows(rows, names))).select("*", "_spine.*").drop("_spine")


def zero_fill(spine: DataFrame, facts: DataFrame, on: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Left-join facts to the spine and turn missing counts into 0."""
    out = spine.join(facts, list(on), "left")
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out


def running_sum(col: str, partition: Sequence[str], order: Sequence[str]) -> Column:
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(col).over(w)


def partition_sum(col: str, partition: Sequence[str]) -> Column:
    return F.sum(col).over(Window.partitionBy(*partition))
