"""Date expressions: month text, month/day/year text, ISO prefixes, periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug",
                       "sep", "oct", "nov", "dec")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_lookup() -> Column:
    pairs: dict[str, int] = {}
    for number, (name, abbr) in enumerate(zip(MONTH_NAMES, MONTH_ABBREVIATIONS), start=1):
        pairs[name] = number
        pairs[abbr] = number
        pairs[str(number)] = number
        pairs[f"{number:02d}"] = number
    # One SQL map literal: a single call to the JVM instead of one per entry.
    entries = ", ".join(f"'{k}', {v}" for k, v in pairs.items())
    return F.expr(f"map({entries})")


def month_number(text: str | Column) -> Column:
    """Month as typed (``October``, ``Oct``, ``10``, `` october ``) to 1-12.

    Blanks around the text and letter case are ignored; anything else gives
    null.  The lookup is a literal map, so it runs as one generated expression.
    """
    return F.try_element_at(_month_lookup(), F.lower(F.trim(_col(text))))


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of the month from a year and a month number 1-12."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def parse_month_day_year(text: str | Column) -> Column:
    """``7/1/2023`` (month/day/year, blanks around ignored) to a date, else null."""
    return F.try_to_date(F.trim(_col(text)), "M/d/yyyy")


def iso_date_prefix(text: str | Column) -> Column:
    """The first ten characters of an ISO timestamp text as a date.

    ``2017-10-01T00:00:00Z`` and ``2017-10-01T00:00:00.000`` both give
    2017-10-01.  Text that does not start with a valid ``yyyy-MM-dd`` date
    (blank, ``N/A``, month 13, day-first dates) gives null.  Reading the
    text rather than a timestamp keeps the month free of time-zone shifts.
    Once the shape is checked, a plain cast reads the date; it is several
    times cheaper per row than a pattern-based parse and equally strict.
    """
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                  F.substring(c, 1, 10).try_cast("date"))


def reporting_year(date: str | Column, last_month: int = 10) -> Column:
    """Reporting year that ends with ``last_month`` and is named for the year it ends in.

    With the default, November and December count towards the next year.
    """
    d = _col(date)
    return F.year(d) + F.when(F.month(d) > F.lit(last_month), F.lit(1)).otherwise(F.lit(0))


def quarter_start(date: str | Column) -> Column:
    """First day of the calendar quarter, as a date."""
    return F.trunc(_col(date), "quarter")


def date_literal(value: str | dt.date) -> Column:
    """A date literal from ``yyyy-MM-dd`` text or a ``date``."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_index(date: str | Column) -> Column:
    """Calendar months since the year 0, so that neighbouring months differ by 1."""
    d = _col(date)
    return F.year(d) * F.lit(12) + F.month(d) - F.lit(1)


def month_of_index(index: str | Column) -> Column:
    """First day of the month with the given :func:`month_index`."""
    i = _col(index)
    return F.make_date(F.floor(i / F.lit(12)).cast("int"), (F.pmod(i, F.lit(12)) + F.lit(1)).cast("int"), F.lit(1))
