"""Long and wide forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str):
    """A column by its exact name, even when it holds ``.`` or other special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                     name: str, value: str) -> DataFrame:
    """Wide to long: one row per input row and measure; null values are kept."""
    return df.unpivot([quoted(c) for c in ids], [quoted(c) for c in measures], name, value)


def pivot_labels(df: DataFrame, ids: Sequence[str], label: str, value: str,
                 labels: Sequence[str]) -> DataFrame:
    """Long to wide with one column per label, in the given order.

    The label list is passed in, so Spark does not scan the data to find it.
    Absent cells are null.  Each cell holds at most one value, as the long
    form has one row per id and label.
    """
    return (df.groupBy(*ids)
              .pivot(label, list(labels))
              .agg(F.first(F.col(value), ignorenulls=True)))
