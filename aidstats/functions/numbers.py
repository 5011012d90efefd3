"""Arithmetic that keeps missing values missing and never divides by zero."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_total(*cols: str | Column) -> Column:
    """Sum across a row; one missing input makes the total missing."""
    return functools.reduce(operator.add, [_col(c) for c in cols])


def ratio(part: str | Column, whole: str | Column) -> Column:
    """``part / whole``; null when either is null or ``whole`` is 0."""
    return F.try_divide(_col(part), _col(whole))


def rescale(value: str | Column, factor: float) -> Column:
    """Unit change on doubles, e.g. thousands to persons (x1000) or fraction to percent."""
    return _col(value) * F.lit(float(factor))
