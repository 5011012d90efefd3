"""Published figures that later revisions of the indicator feed have changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidstats.functions.dates import quarter_start, reporting_year
from aidstats.operators.aggregates import strict_sum
from aidstats.plans.indicators import per_publication

REPORT_DAY = "2024-01-29"


def figures_restated_since(ind: DataFrame, day: str | dt.date = REPORT_DAY) -> DataFrame:
    """Monthly values, quarterly sums and reporting-year means that differ from those known on ``day``.

    Both states of an indicator month come from one pass over its
    publications: the value of the latest one, and of the latest one up to the
    end of that day (UTC).  Each month then counts towards its own figure, its
    quarter's and its reporting year's.  A figure is compared only if it
    covers as many months as it did then, so new months alone restate nothing.
    """
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    midnight = F.timestamp_seconds(F.lit(((day - dt.date(1970, 1, 1)).days + 1) * 86400))
    known = F.when(F.col("retrieved_at") < midnight, F.col("retrieved_at"))
    months = per_publication(ind).groupBy("id", "_month").agg(
        F.count(known).alias("_known"), F.max_by("_v", known).alias("_then"), F.max_by("_v", "retrieved_at").alias("_now"))
    year = F.make_date(reporting_year("_month") - 1, F.lit(11), F.lit(1))
    figures = F.array(*[F.struct(F.lit(figure).alias("figure"), period.alias("period")) for figure, period in
                        (("month", F.col("_month")), ("quarter", quarter_start("_month")), ("year", year))])
    # A month unknown then leaves the two numbers of months apart, whatever its value.
    sums = months.withColumn("_f", F.explode(figures)).groupBy("id", "_f.figure", "_f.period").agg(
        F.count_if(F.col("_known") > 0).alias("_known"), F.count(F.lit(1)).alias("_months"),
        strict_sum("_then").alias("value_then"), strict_sum("_now").alias("value_now")).where("_known = _months")
    part = F.when(F.col("figure") == "year", F.col("_months")).otherwise(1)
    then, now = F.col("value_then"), F.col("value_now")
    change = (F.when(then.isNull() & now.isNotNull(), "filled").when(then.isNotNull() & now.isNull(), "withdrawn")
              .when(F.abs(then - now) > F.greatest(F.abs(then), F.abs(now)) * 1e-6, "restated"))
    return (sums.withColumns({"value_then": then / part, "value_now": now / part}).withColumn("change", change)
            .where("change is not null").select("id", "figure", "period", "value_then", "value_now", "change"))
