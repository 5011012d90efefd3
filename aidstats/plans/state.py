"""Monthly case statistics per district from the state extracts.

The extracts hold one row per district and month, typed as published:
month text in several spellings, some district-months published twice with
a restated value, some copied exactly, some absent.  Every analysis first
reduces a table to one value per district-month (the largest, or null when
any row is null) and then joins, reshapes or accumulates those values.
The reduction is a hash aggregate with a map-side partial step, so the
shuffle carries at most one row per district-month and task.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidstats.functions.dates import month_number, month_start, quarter_start
from aidstats.functions.numbers import ratio, row_total
from aidstats.operators.aggregates import strict_max, strict_sum
from aidstats.operators.columns import columns_with_prefix
from aidstats.operators.series import running_total, series_window
from aidstats.sources.tables import TA_COLUMNS

MONTH_KEYS = ("district", "year", "month")
#: Assistance programmes, as they begin the names of the denial extract's columns.
PROGRAMMES = ("ta", "fa", "sna")


def with_month_number(df: DataFrame) -> DataFrame:
    """Replace the month text by its number and drop rows whose month does not parse."""
    return (df.withColumn("month", month_number("month"))
              .where(F.col("month").isNotNull()))


def denial_row_total(df: DataFrame) -> DataFrame:
    """Add ``total_denials``: the six temporary-assistance categories of a row added up."""
    return df.withColumn("total_denials", row_total(*TA_COLUMNS))


def reduce_monthly(df: DataFrame, measure: str) -> DataFrame:
    """One row per district-month: the strict maximum of ``measure`` and the row count."""
    return (with_month_number(df)
            .groupBy(*MONTH_KEYS)
            .agg(strict_max(measure).alias(measure), F.count(F.lit(1)).alias("rows"))
            .withColumn("date", month_start("year", "month")))


def case_openings_monthly(openings: DataFrame) -> DataFrame:
    """Cases opened per district-month, repeated and restated rows reduced to one value."""
    return (reduce_monthly(openings.select(*MONTH_KEYS, "total_openings"), "total_openings")
            .select(*MONTH_KEYS, "date", "total_openings", "rows"))


def case_closings_monthly(closings: DataFrame) -> DataFrame:
    """Cases closed per district-month, reduced like the openings."""
    return (reduce_monthly(closings.select(*MONTH_KEYS, "total_closings"), "total_closings")
            .select(*MONTH_KEYS, "date", "total_closings", "rows"))


def denials_monthly(denials: DataFrame) -> DataFrame:
    """Denials per district-month: the strict maximum of the row totals."""
    return (reduce_monthly(denial_row_total(denials.select(*MONTH_KEYS, *TA_COLUMNS))
                           .select(*MONTH_KEYS, "total_denials"), "total_denials")
            .select(*MONTH_KEYS, "total_denials"))


def monthly_approval_rate(openings: DataFrame, denials: DataFrame) -> DataFrame:
    """Approval rate per district-month: openings over openings plus denials.

    Only district-months present in both extracts are kept.  Both sides are
    aggregated on the join keys, so the join reuses their partitioning.
    """
    opened = case_openings_monthly(openings).drop("rows")
    denied = denials_monthly(denials)
    return (opened.join(denied, list(MONTH_KEYS), "inner")
            .withColumn("total_processed", F.col("total_openings") + F.col("total_denials"))
            .withColumn("approval_rate", ratio("total_openings", "total_processed"))
            .select(*MONTH_KEYS, "date", "total_openings", "total_denials",
                    "total_processed", "approval_rate"))


def approval_rate_yoy(rates: DataFrame) -> DataFrame:
    """Each district-month's approval rate against the same month a year earlier.

    The earlier month is matched by calendar, not by row position: a range
    window over the month number (``year * 12 + month``) reads the row
    exactly twelve months back, so a missing month gives a null comparison
    rather than a shifted one.  The window holds one district's months and
    the rates are computed once.  ``change`` is the difference of the rates.
    """
    months = F.col("year") * F.lit(12) + F.col("month")
    year_back = Window.partitionBy("district").orderBy(months).rangeBetween(-12, -12)
    prior = F.first("approval_rate").over(year_back)
    return rates.select("district", "date", "approval_rate", prior.alias("prior_year_rate"),
                        (F.col("approval_rate") - prior).alias("change"))


def denial_change_drivers(rates: DataFrame) -> DataFrame:
    """Each district's yearly change in denials, split into its two causes.

    ``volume_effect`` comes from more or fewer applications processed and
    ``rate_effect`` from a higher or lower share denied; they add up to the
    change.  Only months that the district has in both years are compared,
    matched by a range window over the years of one district and month.
    """
    rows = rates.where(F.col("total_openings").isNotNull() & F.col("total_denials").isNotNull())
    year_back = Window.partitionBy("district", "month").orderBy("year").rangeBetween(-1, -1)
    rows = rows.withColumns({"_denials": F.first("total_denials").over(year_back),
                             "_processed": F.first("total_processed").over(year_back)})
    sums = (rows.where(F.col("_denials").isNotNull())
            .groupBy("district", "year")
            .agg(F.count(F.lit(1)).alias("months"),
                 F.sum("_denials").alias("denials_before"), F.sum("total_denials").alias("denials"),
                 F.sum("_processed").alias("processed_before"), F.sum("total_processed").alias("processed")))
    rate, before = ratio("denials", "processed"), ratio("denials_before", "processed_before")
    more, both = F.col("processed") - F.col("processed_before"), F.col("processed") + F.col("processed_before")
    return sums.withColumns({"volume_effect": more * (rate + before) / 2, "rate_effect": (rate - before) * both / 2})


def outcome_mix(rates: DataFrame) -> DataFrame:
    """Openings and denials of each district-month in long form, with shares of the month."""
    processed = F.col("total_openings") + F.col("total_denials")
    return (rates.select("district", "date", "total_openings", "total_denials",
                         processed.alias("_processed"))
            .unpivot(["district", "date", "_processed"], ["total_openings", "total_denials"],
                     "type", "count")
            .withColumn("share", ratio("count", "_processed"))
            .select("district", "date", "type", "count", "share"))


def denial_category_shares(denials: DataFrame) -> DataFrame:
    """Each denial row's six categories as fractions of their sum, one row per category.

    Rows are not merged, so restated and copied rows each appear.  No shuffle.
    """
    rows = with_month_number(denials.select(*MONTH_KEYS, *TA_COLUMNS))
    rows = rows.withColumns({"date": month_start("year", "month"), "total": row_total(*TA_COLUMNS)})
    shares = rows.withColumns({c: ratio(c, "total") for c in TA_COLUMNS})
    return (shares.unpivot(["district", "date", "total"], list(TA_COLUMNS), "reason", "denials")
            .select("district", "date", "total", "reason", "denials"))


def state_total_approval_rate(rates: DataFrame) -> DataFrame:
    """Approval rate of all districts together per month."""
    out = (rates.groupBy("date")
           .agg(F.count(F.lit(1)).alias("districts"),
                strict_sum("total_openings").alias("total_openings"),
                strict_sum("total_denials").alias("total_denials")))
    out = out.withColumn("total_processed", F.col("total_openings") + F.col("total_denials"))
    return (out.withColumn("approval_rate", ratio("total_openings", "total_processed"))
            .select("date", "districts", "total_openings", "total_denials",
                    "total_processed", "approval_rate"))


def _duplicates(df: DataFrame, source: str, measure: str) -> DataFrame:
    # Rows are first counted per district-month and value, so the distinct
    # values are counted as rows of that reduced table rather than collected.
    m = F.col(measure)
    per_value = (with_month_number(df).groupBy(*MONTH_KEYS, measure)
                 .agg(F.count(F.lit(1)).alias("_rows")))
    return (per_value.groupBy(*MONTH_KEYS)
            .agg(F.sum("_rows").alias("rows"),
                 F.count(m).alias("distinct_values"),
                 F.min(m).alias("min_value"), F.max(m).alias("max_value"),
                 (F.count(m) < F.count(F.lit(1))).alias("has_null"))
            .where(F.col("rows") >= 2)
            .select(F.lit(source).alias("source"), *MONTH_KEYS, "rows", "distinct_values",
                    "min_value", "max_value", "has_null"))


def state_duplicate_months(openings: DataFrame, closings: DataFrame,
                           denials: DataFrame) -> DataFrame:
    """District-months published more than once, with the spread of their values."""
    den = denial_row_total(denials.select(*MONTH_KEYS, *TA_COLUMNS)).select(*MONTH_KEYS, "total_denials")
    return (_duplicates(openings.select(*MONTH_KEYS, "total_openings"), "case_openings", "total_openings")
            .unionByName(_duplicates(closings.select(*MONTH_KEYS, "total_closings"),
                                     "case_closings", "total_closings"))
            .unionByName(_duplicates(den, "case_denials", "total_denials")))


def approval_rate_quantiles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of district approval rates per month.

    ``percentile_approx`` keeps a bounded sketch per month and task, merged
    after the shuffle; its rank error is at most 1/``accuracy`` of the set.
    """
    q = F.percentile_approx("approval_rate", [0.1, 0.5, 0.9], accuracy)
    return (rates.where(F.col("approval_rate").isNotNull())
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("districts"), q.alias("_q"))
            .select("date", "districts", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def denial_categories_monthly(denials: DataFrame) -> DataFrame:
    """Each denial category reduced to one value per district-month, with its share."""
    reduced = (with_month_number(denials.select(*MONTH_KEYS, *TA_COLUMNS))
               .groupBy(*MONTH_KEYS)
               .agg(*[strict_max(c).alias(c) for c in TA_COLUMNS]))
    reduced = reduced.withColumns({"date": month_start("year", "month"),
                                   "total": row_total(*TA_COLUMNS)})
    return (reduced.unpivot([*MONTH_KEYS, "date", "total"], list(TA_COLUMNS), "category", "denials")
            .withColumn("share", ratio("denials", "total"))
            .select(*MONTH_KEYS, "category", "date", "denials", "total", "share"))


def denial_subtotals(denials: DataFrame) -> DataFrame:
    """Denials of each programme at every level of district, year and category, in one table.

    Each column ``<programme>_<category>`` is reduced to one value per
    district-month as in :func:`denial_categories_monthly`.  A dimension that
    a row adds up over is null.  ``cells`` counts the district-months and
    columns behind a row and ``unknown`` those without a value; ``denials``
    adds up the others.  The finest level is built first, so the eight levels
    are made from its few rows and not from the cells.
    """
    columns = columns_with_prefix(denials, *(f"{p}_" for p in PROGRAMMES))
    cells = (with_month_number(denials.select(*MONTH_KEYS, *columns))
             .groupBy(*MONTH_KEYS).agg(*[strict_max(c).alias(c) for c in columns])
             .unpivot(["district", "year"], columns, "_column", "denials"))
    finest = cells.groupBy(F.substring_index("_column", "_", 1).alias("programme"), "district", "year",
                           F.expr("substring(_column, instr(_column, '_') + 1)").alias("category")).agg(
        F.count(F.lit(1)).alias("cells"), F.count("denials").alias("known"), F.sum("denials").alias("denials"))
    kept = [[k for k, keep in zip(("district", "year", "category"), choice) if keep] for choice in product((True, False), repeat=3)]
    totals = finest.groupingSets([["programme", *level] for level in kept], "programme", "district", "year", "category").agg(
        F.sum("cells").alias("cells"), F.sum("known").alias("known"), F.sum("denials").alias("denials"))
    return totals.select("programme", "district", "year", "category", "cells", (F.col("cells") - F.col("known")).alias("unknown"), "denials")


def district_cumulative_denials(rates: DataFrame) -> DataFrame:
    """Running totals of openings and denials per district over its whole history."""
    return (rates.select("district", "date", "total_openings", "total_denials")
            .withColumns({
                "cumulative_openings": running_total("total_openings", ["district"], "date"),
                "cumulative_denials": running_total("total_denials", ["district"], "date")}))


def district_outcomes_quarterly(rates: DataFrame) -> DataFrame:
    """Openings, denials and approval rate per district and quarter, with denials' yearly growth."""
    q = (rates.withColumn("quarter", quarter_start("date"))
         .groupBy("district", "quarter")
         .agg(F.count(F.lit(1)).alias("months"),
              strict_sum("total_openings").alias("total_openings"),
              strict_sum("total_denials").alias("total_denials")))
    q = q.withColumn("approval_rate",
                     ratio("total_openings", F.col("total_openings") + F.col("total_denials")))
    w = series_window(["district"], "quarter")
    return (q.withColumn("denials_yoy", ratio("total_denials", F.lag("total_denials", 4).over(w)))
            .select("district", "quarter", "months", "total_openings", "total_denials",
                    "approval_rate", "denials_yoy"))


def district_case_flow(openings: DataFrame, closings: DataFrame) -> DataFrame:
    """Cases opened against cases closed per district-month, with the net change."""
    opened = case_openings_monthly(openings).drop("rows")
    closed = case_closings_monthly(closings).drop("rows", "date")
    return (opened.join(closed, list(MONTH_KEYS), "inner")
            .withColumn("net_change", F.col("total_openings") - F.col("total_closings"))
            .select(*MONTH_KEYS, "date", "total_openings", "total_closings", "net_change"))
