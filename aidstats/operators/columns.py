"""Column selection resolved against a DataFrame's columns while the plan is built."""

from __future__ import annotations

from pyspark.sql import DataFrame


def columns_with_prefix(df: DataFrame, *prefixes: str) -> list[str]:
    """Names of the columns that start with any of ``prefixes``, ignoring case, in table order."""
    lowered = tuple(p.lower() for p in prefixes)
    return [c for c in df.columns if c.lower().startswith(lowered)]


def select_by_prefix(df: DataFrame, *prefixes: str, drop: bool = False) -> DataFrame:
    """Keep (or, with ``drop``, remove) the columns whose names start with any of ``prefixes``."""
    matched = columns_with_prefix(df, *prefixes)
    return df.drop(*matched) if drop else df.select(*matched)


def select_positional(df: DataFrame, first: int, last: int) -> DataFrame:
    """Keep columns ``first`` to ``last``, counted from 1, both included."""
    if first < 1 or last < first or last > len(df.columns):
        raise IndexError(f"columns {first}..{last} of a {len(df.columns)}-column table")
    return df.select(*df.columns[first - 1:last])
