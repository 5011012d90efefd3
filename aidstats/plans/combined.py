"""Analyses that set the indicator feed against the other extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidstats.functions.dates import date_literal, quarter_start
from aidstats.functions.numbers import ratio, rescale
from aidstats.operators.aggregates import strict_sum
from aidstats.operators.series import growth_measures
from aidstats.plans.indicators import ACCEPTANCE_RATE_ID, APPLICATIONS_ID, acceptance_rate_monthly, current_values
from aidstats.plans.rejections import CASH_ASSISTANCE, PROGRAMME, citywide_denial_totals

APPLICATIONS_FROM = "2019-07-01"
APPLICATIONS_TO = "2023-07-01"
QUARTER_START_MONTHS = (1, 4, 7, 10)


def applications_vs_denials(ind: DataFrame, parsed: DataFrame, app_id: int = APPLICATIONS_ID,
                            programme: str = CASH_ASSISTANCE,
                            apps_from: str | dt.date = APPLICATIONS_FROM,
                            apps_to: str | dt.date = APPLICATIONS_TO,
                            factor: float = 1000.0) -> DataFrame:
    """Quarterly applications and citywide denials, each with its growth measures, stacked.

    Applications are bounded to ``apps_from``..``apps_to`` before their
    growth is taken, so their first year has no year-over-year value;
    denials keep every quarter.  The growth window is partitioned by
    series.
    """
    apps = (current_values(ind, payload=(), ids=[app_id], versions=False)
            .withColumn("acceptedvalue", rescale("acceptedvalue", factor))
            .groupBy(quarter_start("valuedate").alias("date"))
            .agg(strict_sum("acceptedvalue").alias("value"))
            .where(F.col("date").between(date_literal(apps_from), date_literal(apps_to)))
            .withColumn("series", F.lit("Applications")))
    denials = (citywide_denial_totals(parsed)
               .where(F.col(PROGRAMME) == F.lit(programme))
               .select(F.col("quarter_start_date").alias("date"), F.col("total").alias("value"))
               .withColumn("series", F.lit("Denials")))
    both = apps.unionByName(denials)
    return (both.withColumns(growth_measures("value", ["series"], "date"))
            .where(F.month("date").isin(list(QUARTER_START_MONTHS)))
            .select("series", "date", "value", "yoy", "qoq", "per_increase"))


def approval_rate_comparison(rates: DataFrame, ind: DataFrame, rate_id: int = ACCEPTANCE_RATE_ID,
                             district: str | None = None) -> DataFrame:
    """The approval rate derived from the state extracts beside the published acceptance rate.

    One row per month that either side has, both rates as fractions.  The
    state side takes all districts, or one, whose openings and denials are
    both known in the month.
    """
    known = rates.where(F.col("total_openings").isNotNull() & F.col("total_denials").isNotNull())
    if district is not None:
        known = known.where(F.col("district") == F.lit(district))
    opened, denied = F.sum("total_openings"), F.sum("total_denials")
    derived = known.groupBy("date").agg(F.count(F.lit(1)).alias("districts"), ratio(opened, opened + denied).alias("state_rate"))
    published = (acceptance_rate_monthly(ind, [rate_id], since=None)
                 .select(F.col("valuedate").alias("date"), (F.col("acceptedvalue") / 100).alias("published_rate")))
    return (derived.join(published, "date", "full")
            .select("date", F.coalesce("districts", F.lit(0)).cast("long").alias("districts"), "state_rate", "published_rate",
                    (F.col("state_rate") - F.col("published_rate")).alias("difference")))
