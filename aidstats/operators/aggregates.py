"""Aggregates in which one missing value makes the result missing.

Spark's ``max``, ``sum`` and ``avg`` skip nulls.  These statistics
treat a missing month or count as unknown, so the strict forms return null
as soon as any input is null.  Each is a pair of ordinary aggregates (a
count and the value), so they keep hash aggregation with a map-side partial
step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _all_present(c: Column) -> Column:
    return F.count(c) == F.count(F.lit(1))


def strict_max(c: str | Column) -> Column:
    """Largest value, or null if any value is null."""
    c = _col(c)
    return F.when(_all_present(c), F.max(c))


def strict_sum(c: str | Column) -> Column:
    """Sum, or null if any value is null."""
    c = _col(c)
    return F.when(_all_present(c), F.sum(c))


def strict_mean(c: str | Column) -> Column:
    """Plain mean, or null if any value is null."""
    c = _col(c)
    return F.when(_all_present(c), F.avg(c))
