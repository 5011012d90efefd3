"""Ranking and top-k within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidstats.functions.numbers import ratio


def rank_within(keys: Sequence[str], by: Sequence[Column]) -> Column:
    """Position 1, 2, ... within ``keys`` in the order ``by``; no shared ranks."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*by))


def top_k(df: DataFrame, keys: Sequence[str], by: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the order ``by``, with their rank.

    ``row_number() <= k`` lets Spark cut each group to ``k`` rows on the map
    side (a partial window group limit) before the shuffle.
    """
    return df.withColumn(rank_col, rank_within(keys, by)).where(F.col(rank_col) <= k)


def percent_of_total(value: str | Column, keys: Sequence[str]) -> Column:
    """Value as a percent of its group's sum; null when that sum is 0 or null."""
    v = F.col(value) if isinstance(value, str) else value
    return ratio(v, F.sum(v).over(Window.partitionBy(*keys))) * F.lit(100.0)
