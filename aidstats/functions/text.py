"""Text expressions: split report fields, and read counts published as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_piece(text: str | Column, index: int, sep: str = "-") -> Column:
    """The ``index``-th (0-based) piece of ``text`` split at ``sep``, untrimmed.

    A missing piece is null, not an empty string.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.get(F.split(_col(text), pattern), index)


def label_part(text: str | Column, sep: str = "-") -> Column:
    """The text between the first and the second ``sep`` (null without ``sep``)."""
    return split_piece(text, 1, sep)


def strip_marks(text: str | Column, first_only: bool = True) -> Column:
    """Remove the suppression mark ``*`` and thousands commas.

    ``first_only`` (the default) removes only the first of them, so
    ``1,234,567`` and ``1,234*`` stay unreadable; otherwise all are removed.
    """
    c = _col(text)
    if first_only:
        return F.regexp_replace(c, r"^([^*,]*)[*,]", "$1")
    return F.regexp_replace(c, r"[*,]", "")


def count_from_text(text: str | Column, first_only: bool = True) -> Column:
    """A count published as text (``1,031``, ``75``, ``*``) as a double, else null."""
    return strip_marks(text, first_only).try_cast("double")
