"""Window operators over keyed, ordered series (months or quarters).

Every window is partitioned by the series keys, so each task holds whole
series.  Series are short (months or quarters of one key), which keeps
window partitions small however many series there are.  Lags count rows,
not calendar periods: an absent period is skipped over, not filled in.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from aidstats.functions.numbers import ratio


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_window(keys: Sequence[str], order: str | Column) -> WindowSpec:
    """Rows of one series in period order, missing periods last."""
    return Window.partitionBy(*keys).orderBy(F.asc_nulls_last(_col(order)))


def _running(keys: Sequence[str], order: str | Column) -> WindowSpec:
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_total(value: str | Column, keys: Sequence[str], order: str | Column) -> Column:
    """Sum from the first row of the series; null from the first null on."""
    v = _col(value)
    run = _running(keys, order)
    return F.when(F.count(v).over(run) == F.count(F.lit(1)).over(run), F.sum(v).over(run))


def period_changes(value: str | Column, keys: Sequence[str], order: str | Column) -> tuple[Column, Column]:
    """Change from the previous row and that change relative to the previous value."""
    v = _col(value)
    prev = F.lag(v, 1).over(series_window(keys, order))
    change = v - prev
    return change, ratio(change, prev)


def growth_measures(value: str | Column, keys: Sequence[str], order: str | Column,
                    year_lag: int = 4) -> dict[str, Column]:
    """Year-over-year, period-over-period and since-start growth.

    ``yoy`` is the ratio to ``year_lag`` rows earlier, ``qoq`` the ratio to
    the previous row, ``per_increase`` the percent change since the series'
    first row (0 there).  Divisions by zero or by missing values are null.
    """
    v = _col(value)
    w = series_window(keys, order)
    first = F.first(v, ignorenulls=False).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return {
        "yoy": ratio(v, F.lag(v, year_lag).over(w)),
        "qoq": ratio(v, F.lag(v, 1).over(w)),
        "per_increase": (ratio(v, first) - F.lit(1.0)) * F.lit(100.0),
    }


def impute_neighbours(value: str | Column, keys: Sequence[str], order: str | Column,
                      at: Iterable) -> Column:
    """On the periods in ``at``, replace the value by the mean of the rows either side.

    The repair is triggered by the period, not by a missing value, and
    overwrites what is there; a missing neighbour gives null.
    """
    v = _col(value)
    w = series_window(keys, order)
    hit = _col(order).isin([F.lit(a) for a in at])
    repaired = (F.lag(v, 1).over(w) + F.lead(v, 1).over(w)) / F.lit(2.0)
    return F.when(hit, repaired).otherwise(v)
