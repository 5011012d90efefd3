"""Monthly performance indicators, published with revisions.

The feed holds one row per published value: an indicator id, the month it
describes (``valuedate``, ISO text) and when it was published
(``retrieved_at``).  A month may be published again later with a restated
value, and some rows are exact copies.  The *current* table keeps, per id
and month, the value published last.  Every series analysis starts from it.

The feed's narrow columns are dealt out by id, to as many tasks as the feed
has rows for; sums and series windows run within an id and need no further
shuffle.  An indicator's texts, by far the widest columns,
don't travel with every row (see :func:`merge_without_texts`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidstats.functions.dates import date_literal, iso_date_prefix, quarter_start, reporting_year
from aidstats.functions.numbers import ratio, rescale
from aidstats.operators.aggregates import strict_mean, strict_sum
from aidstats.operators.series import (
    growth_measures,
    impute_neighbours,
    period_changes,
    running_total,
    series_window,
)
from aidstats.sources.tables import scan_filtered, scan_limited

# Columns carried from the winning row into the current table.
PAYLOAD = ("agency", "indicator", "description", "targetmmr")
# Those of them that describe the indicator: long, and mostly the same in all its rows.
TEXTS = ("agency", "indicator", "description")
# Feed rows that one task merges, so that a task's memory doesn't grow with the feed.
ROWS_PER_TASK = 200_000

CASELOAD_ID = 4167
APPLICATIONS_ID = 10775
ACCEPTANCE_RATE_ID = 10776
EXPORT_FROM = "2017-10-01"
ACCEPTANCE_REPAIR_DATES = ("2022-09-01",)


def with_month(ind: DataFrame) -> DataFrame:
    """Add ``_month``: the month a row describes, or null when it cannot be placed."""
    return ind.withColumn("_month", iso_date_prefix("valuedate"))


def _restrict(ind: DataFrame, ids: Iterable[int] | None) -> DataFrame:
    return ind if ids is None else scan_filtered(ind, id=[int(i) for i in ids])


def _tasks(rows: DataFrame) -> int:
    return max(2, rows.count() // ROWS_PER_TASK + 1)


def placed_values(ind: DataFrame, *columns: str) -> DataFrame:
    """Id, month, publication time, value and ``columns`` of the rows with a readable month, dealt out by id."""
    rows = with_month(ind).where(F.col("_month").isNotNull())
    return rows.select("id", "_month", "retrieved_at", "acceptedvalue", *columns).repartition(_tasks(ind), "id")


def per_publication(ind: DataFrame) -> DataFrame:
    """One row per id, month and publication time, dealt out by id: the greatest value then (null if all are).

    Copies are reduced before the first shuffle.  What is built on these rows
    within an id needs no further one.
    """
    rows = with_month(ind).where(F.col("_month").isNotNull())
    return (rows.groupBy("id", "_month", "retrieved_at")
            .agg(F.max("acceptedvalue").alias("_v"))
            .repartition(_tasks(ind), "id"))


def merge_without_texts(rows: DataFrame, merge: Callable[[DataFrame], DataFrame],
                        texts: Sequence[str] = TEXTS) -> DataFrame:
    """``merge(rows)`` with the columns ``texts`` put back after the merge instead of carried through it.

    ``merge`` gets the rows dealt out by id, with the number ``_text`` in
    place of the texts, and returns rows with ``id`` and ``_text``.  Numbers
    follow the order of an id's different texts, so the greatest row is the
    same one as with the texts themselves.  Each different text is shuffled
    once for a task that reads it, not once for every row.
    """
    tasks = _tasks(rows)
    # A checksum skips nulls, so which columns are null is part of it.
    mark = F.xxhash64(*texts, *[F.col(c).isNull() for c in texts]).alias("_mark")
    known = (rows.select("id", *texts).distinct().repartition(tasks, "id").groupBy("id")
             .agg(F.sort_array(F.collect_list(F.struct(*texts, mark))).alias("_texts")))
    numbered = (rows.select("*", mark).drop(*texts).repartition(tasks, "id")
                .join(known.select("id", F.col("_texts._mark").alias("_marks")), "id", "left")
                .withColumn("_text", F.array_position("_marks", F.col("_mark")).cast("int")).drop("_marks", "_mark"))
    found = merge(numbered).join(known, "id", "left").withColumn("_text", F.get("_texts", F.col("_text") - 1))
    return found.withColumns({c: F.col(f"_text.{c}") for c in texts}).drop("_text", "_texts")


def latest_rows(rows: DataFrame, payload: Sequence[str], versions: bool = True) -> DataFrame:
    """Per id and ``_month`` the greatest row by time, value, raw month text and ``payload``.

    ``versions`` counts the publication times.  Rows are reduced to one per
    time first, so every group's state is one row, however often a hot
    id-month was published.
    """
    pick = F.struct("retrieved_at", "acceptedvalue", "valuedate", *payload)
    if versions:
        merged = (rows.groupBy("id", "_month", "retrieved_at").agg(F.max(pick).alias("_w"))
                  .groupBy("id", "_month").agg(F.max("_w").alias("_w"), F.count(F.lit(1)).alias("versions")))
    else:
        merged = rows.groupBy("id", "_month").agg(F.max(pick).alias("_w"))
    return merged.select("id", F.col("_month").alias("valuedate"), *[F.col(f"_w.{c}").alias(c) for c in payload],
                         "_w.acceptedvalue", "_w.retrieved_at", *(["versions"] if versions else []))


def current_values(ind: DataFrame, payload: Sequence[str] = PAYLOAD,
                   ids: Iterable[int] | None = None, versions: bool = True) -> DataFrame:
    """Latest published value per id and month.

    Of an id-month's rows the one with the latest ``retrieved_at`` wins, even
    when its value is null; among rows published at the same time the
    greatest value wins (null last), then the raw month text and the payload
    break any remaining tie, so the result does not depend on row order.
    ``versions`` counts the distinct publication times of the id-month.
    Rows whose month cannot be read are left out (see :func:`indicator_quarantine`).
    Without ``payload`` and ``versions`` two narrow hash aggregates do: the
    greatest value per publication time, then the value at the latest time.
    """
    if not payload and not versions:
        latest = (per_publication(_restrict(ind, ids)).groupBy("id", "_month")
                  .agg(F.max_by("_v", "retrieved_at").alias("acceptedvalue"), F.max("retrieved_at").alias("retrieved_at")))
        return latest.select("id", F.col("_month").alias("valuedate"), "acceptedvalue", "retrieved_at")
    rows = with_month(_restrict(ind, ids)).where(F.col("_month").isNotNull())
    texts = [c for c in payload if c in TEXTS]
    if ids is not None:  # a few indicators' rows are few
        merged = latest_rows(rows, payload, versions)
    elif not texts:
        merged = latest_rows(placed_values(ind, "valuedate", *payload), payload, versions)
    else:
        others = [c for c in payload if c not in TEXTS]
        rows = rows.select("id", "_month", "retrieved_at", "acceptedvalue", "valuedate", *payload)
        merged = merge_without_texts(rows, lambda r: latest_rows(r, ["_text", *others], versions), texts)
    return merged.select("id", "valuedate", *payload, "acceptedvalue", "retrieved_at", *(["versions"] if versions else []))


def indicator_current_values(ind: DataFrame) -> DataFrame:
    """The current indicator table in its published column order."""
    return current_values(ind).select("id", "valuedate", "agency", "indicator", "description",
                                      "acceptedvalue", "targetmmr", "retrieved_at", "versions")


def indicator_quarantine(ind: DataFrame) -> DataFrame:
    """Feed rows that cannot be placed in a month, unchanged (copies stay copies)."""
    return with_month(ind).where(F.col("_month").isNull()).drop("_month")


def indicator_revision_report(ind: DataFrame) -> DataFrame:
    """Id-months published at two or more times, with the first and the current value.

    Two hash aggregates within each id: the value per publication
    time (greatest, nulls last), then per id-month the count of times and
    the values at the earliest and latest time (``min_by`` / ``max_by``).
    """
    out = (per_publication(ind)
           .groupBy("id", "_month")
           .agg(F.count(F.lit(1)).alias("versions"),
                F.min("retrieved_at").alias("first_retrieved"),
                F.max("retrieved_at").alias("last_retrieved"),
                F.min_by("_v", "retrieved_at").alias("first_value"),
                F.max_by("_v", "retrieved_at").alias("current_value"))
           .where(F.col("versions") >= 2))
    days = F.floor((F.unix_micros("last_retrieved") - F.unix_micros("first_retrieved"))
                   / F.lit(86_400_000_000)).cast("int")
    return out.select("id", F.col("_month").alias("valuedate"), "versions", "first_retrieved",
                      "last_retrieved", "first_value", "current_value", days.alias("days_late"))


def indicator_value_history(ind: DataFrame) -> DataFrame:
    """Every published version of each id-month with the time from and to which it was current.

    The rows with ``valid_from <= t`` whose ``valid_to`` is later than ``t`` or
    null are the figures known at time ``t``.  A version that repeats the
    earlier value keeps its own row.
    """
    versions = per_publication(ind)
    w = series_window(["id", "_month"], "retrieved_at")
    return versions.select(
        "id", F.col("_month").alias("valuedate"), F.row_number().over(w).alias("version"),
        F.col("_v").alias("acceptedvalue"), (F.col("_v") - F.lag("_v").over(w)).alias("change"),
        F.col("retrieved_at").alias("valid_from"), F.lead("retrieved_at").over(w).alias("valid_to"))


def indicator_catalog(ind: DataFrame) -> DataFrame:
    """One row per indicator: agency, trimmed name, unit, description and months covered.

    The spans and the latest publication time are narrow hash aggregates;
    only rows published at an indicator's latest time are then read for its
    name and description (a semi join on id and time), so the wide text
    columns are never sorted or shuffled in full.
    """
    rows = with_month(ind)
    spans = (rows.groupBy("id")
             .agg(F.max("retrieved_at").alias("_t"), F.min("_month").alias("first_month"),
                  F.max("_month").alias("last_month")))
    months = (rows.where(F.col("_month").isNotNull()).select("id", "_month").distinct()
              .groupBy("id").agg(F.count(F.lit(1)).alias("months")))
    latest_time = spans.select("id", F.col("_t").alias("retrieved_at"))
    newest = (rows.join(latest_time, ["id", "retrieved_at"], "left_semi")
              .groupBy("id")
              .agg(F.max(F.struct("agency", "indicator", "description")).alias("_w")))
    out = (spans.join(newest, "id").join(months, "id", "left")
           .withColumn("months", F.coalesce(F.col("months"), F.lit(0)).cast("long")))
    name = F.trim(F.col("_w.indicator"))
    unit_pattern = r"\(([^()]*)\)$"
    unit = F.when(name.rlike(unit_pattern), F.regexp_extract(name, unit_pattern, 1))
    return out.select("id", F.col("_w.agency").alias("agency"), name.alias("name"),
                      unit.alias("unit"), F.col("_w.description").alias("description"),
                      "first_month", "last_month", "months")


def indicator_target_gap(ind: DataFrame) -> DataFrame:
    """Current value of every id-month that has a target, against that target.

    ``gap`` is the value minus the target and ``gap_percent`` that gap in
    percent of the target (null for a zero or missing value).  Value and
    target come from the same winning row as in the current table.
    """
    cur = current_values(ind, payload=("indicator", "targetmmr"), versions=False).where(F.col("targetmmr").isNotNull())
    gap = F.col("acceptedvalue") - F.col("targetmmr")
    return cur.select("id", "valuedate", "indicator", "acceptedvalue", "targetmmr",
                      gap.alias("gap"),
                      (ratio(gap, F.col("targetmmr")) * F.lit(100.0)).alias("gap_percent"))


def agency_indicator_scan(ind: DataFrame, agency: str = "HRA") -> DataFrame:
    """Every published row of one agency as stored (the agency-wide extract)."""
    return scan_filtered(ind, agency=agency)


def indicator_rows_limited(ind: DataFrame, indicator_id: int = APPLICATIONS_ID,
                           limit: int = 1_000_000) -> DataFrame:
    """One indicator's rows, capped at ``limit`` rows in publication order."""
    rows = scan_filtered(ind, id=int(indicator_id))
    return scan_limited(rows, limit, [F.col("retrieved_at"), F.asc_nulls_last("valuedate"),
                                       F.asc_nulls_last("acceptedvalue")])


def _scaled_current(ind: DataFrame, ids: Iterable[int], factor: float | None) -> DataFrame:
    cur = current_values(ind, payload=("indicator",), ids=ids, versions=False)
    if factor is not None:
        cur = cur.withColumn("acceptedvalue", rescale("acceptedvalue", factor))
    return cur


def caseload_monthly(ind: DataFrame, ids: Iterable[int] = (CASELOAD_ID,),
                     since: str | dt.date = EXPORT_FROM, factor: float = 1000.0) -> DataFrame:
    """Current values scaled from thousands to persons, from ``since`` on."""
    cur = _scaled_current(ind, ids, factor)
    return (cur.where(F.col("valuedate") >= date_literal(since))
            .select("indicator", "id", "valuedate", "acceptedvalue"))


def caseload_yearly_mean(ind: DataFrame, ids: Iterable[int] = (CASELOAD_ID,),
                         factor: float = 1000.0) -> DataFrame:
    """Mean monthly value per November-October reporting year, part years kept."""
    return (_scaled_current(ind, ids, factor)
            .groupBy("id", reporting_year("valuedate").alias("staggered_year"))
            .agg(strict_mean("acceptedvalue").alias("mean")))


def applications_monthly(ind: DataFrame, ids: Iterable[int] = (APPLICATIONS_ID,),
                         since: str | dt.date = EXPORT_FROM, factor: float = 1000.0) -> DataFrame:
    """Current values with a running total over the whole history, exported from ``since``.

    The date filter sits above the window, so the first exported total
    carries every earlier month.
    """
    cur = _scaled_current(ind, ids, factor)
    cur = cur.withColumn("cumulative_apps", running_total("acceptedvalue", ["id"], "valuedate"))
    return (cur.where(F.col("valuedate") >= date_literal(since))
            .select("indicator", "id", "valuedate", "acceptedvalue", "cumulative_apps"))


def acceptance_rate_monthly(ind: DataFrame, ids: Iterable[int] = (ACCEPTANCE_RATE_ID,),
                            repair_dates: Iterable[str | dt.date] = ACCEPTANCE_REPAIR_DATES,
                            since: str | dt.date | None = EXPORT_FROM) -> DataFrame:
    """Current values in percent, known bad months replaced by the mean of their neighbours.

    Without ``since`` the whole history is returned.
    """
    dates = [dt.date.fromisoformat(d) if isinstance(d, str) else d for d in repair_dates]
    cur = _scaled_current(ind, ids, None)
    cur = cur.withColumn("acceptedvalue",
                         impute_neighbours("acceptedvalue", ["id"], "valuedate", dates))
    if since is not None:
        cur = cur.where(F.col("valuedate") >= date_literal(since))
    return cur.select("indicator", "id", "valuedate", "acceptedvalue")


def plain_current(ind: DataFrame) -> DataFrame:
    """(id, valuedate, acceptedvalue): the current value of every indicator month."""
    return current_values(ind, payload=(), versions=False).select("id", "valuedate", "acceptedvalue")


def indicator_running_total(ind: DataFrame) -> DataFrame:
    """Running total of every indicator's current values over its whole history."""
    return plain_current(ind).withColumn(
        "running_total", running_total("acceptedvalue", ["id"], "valuedate"))


def indicator_reporting_year_mean(ind: DataFrame) -> DataFrame:
    """Mean of every indicator's current values per November-October reporting year."""
    return (plain_current(ind)
            .groupBy("id", reporting_year("valuedate").alias("staggered_year"))
            .agg(F.count(F.lit(1)).alias("months"), strict_mean("acceptedvalue").alias("mean")))


def indicator_quarterly_sum(ind: DataFrame) -> DataFrame:
    """Every indicator's current values summed into calendar quarters."""
    return (plain_current(ind)
            .groupBy("id", quarter_start("valuedate").alias("quarter"))
            .agg(F.count(F.lit(1)).alias("months"), strict_sum("acceptedvalue").alias("value")))


def indicator_quarterly_growth(ind: DataFrame) -> DataFrame:
    """Year-over-year, quarter-over-quarter and since-start growth of quarterly sums."""
    q = indicator_quarterly_sum(ind).select("id", "quarter", "value")
    return q.withColumns(growth_measures("value", ["id"], "quarter"))


def indicator_monthly_change(ind: DataFrame) -> DataFrame:
    """Change of every indicator's current value from its previous published month."""
    cur = plain_current(ind)
    change, relative = period_changes("acceptedvalue", ["id"], "valuedate")
    return cur.withColumns({"change": change, "relative_change": relative})
