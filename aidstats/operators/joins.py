"""Joins where a missing key matches a missing key, and set membership tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` with ``<=>``, keeping the left key columns once."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on],
                     *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        test = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = test if cond is None else cond & test
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in on])


def mark_membership(df: DataFrame, keyset: DataFrame, on: Sequence[str],
                    flag: str) -> DataFrame:
    """Add a boolean column that is true where the row's keys are in ``keyset``.

    Every row is kept and the flag is never null (a left join to the
    distinct key set with a marker column).
    """
    marked = keyset.select(*on).distinct().withColumn(flag, F.lit(True))
    return (df.join(marked, list(on), "left")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
