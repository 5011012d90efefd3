"""Months that a monthly series lacks or that look wrong: what a report has to repair.

Both reports work on whole months counted as ``year * 12 + month - 1``, so the
neighbours of a month are those of the calendar and not those of the table.
Every window covers one series, which is as long as its history of months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidstats.functions.dates import month_index, month_of_index
from aidstats.plans import indicators, state


def _series(df: DataFrame, source: str, series: str, date: str, value: str) -> DataFrame:
    return df.where(F.col(value).isNotNull()).select(
        F.lit(source).alias("source"), F.col(series).cast("string").alias("series"),
        month_index(date).alias("_month"), F.col(value).alias("_value"))


def series_gap_report(openings: DataFrame, closings: DataFrame, denials: DataFrame, ind: DataFrame) -> DataFrame:
    """Unbroken runs of months without a value inside each district's or indicator's series.

    A month lacks its value if its row is absent or holds null, so only months
    with values are compared: wherever the next one is more than a month away,
    the months between are a gap.  No calendar of months is built.  Months
    before a series' first value and after its last are no gap.
    """
    series = reduce(DataFrame.unionByName, [
        _series(state.case_openings_monthly(openings), "case_openings", "district", "date", "total_openings"),
        _series(state.case_closings_monthly(closings), "case_closings", "district", "date", "total_closings"),
        _series(state.denials_monthly(denials).withColumn("date", F.make_date("year", "month", F.lit(1))),
                "case_denials", "district", "date", "total_denials"),
        _series(indicators.plain_current(ind), "indicator_values", "id", "valuedate", "acceptedvalue")])
    in_order = Window.partitionBy("source", "series").orderBy("_month")
    gaps = series.withColumns({"_next": F.lead("_month").over(in_order), "value_after": F.lead("_value").over(in_order)})
    return gaps.where(F.col("_next") - F.col("_month") > 1).select(
        "source", "series", month_of_index(F.col("_month") + 1).alias("first_month"),
        month_of_index(F.col("_next") - 1).alias("last_month"),
        (F.col("_next") - F.col("_month") - 1).cast("long").alias("months"),
        F.col("_value").alias("value_before"), "value_after")


def suspect_indicator_months(ind: DataFrame, k: float = 8.0) -> DataFrame:
    """Months that lie further than ``k`` times the usual distance from the mean of their two neighbours.

    ``expected`` is that mean, the value a repair would put in, and ``spread``
    the median distance of the indicator's months.  A month is judged only if
    it and the calendar months beside it have values.  A bad month also pulls
    its neighbours' means away, so of adjacent months only the worst is
    reported (both, where they are equally far).
    """
    months = indicators.plain_current(ind).where(F.col("acceptedvalue").isNotNull()).withColumn("_month", month_index("valuedate"))
    by_month = Window.partitionBy("id").orderBy("_month")

    def beside(column: str, step: int) -> Column:
        return F.max(column).over(by_month.rangeBetween(step, step))

    value = F.col("acceptedvalue")
    judged = months.withColumn("expected", (beside("acceptedvalue", -1) + beside("acceptedvalue", 1)) / 2).where("expected is not null")
    deviation = value - F.col("expected")
    judged = judged.withColumn("deviation", F.when(F.abs(deviation) < F.abs(value) * 1e-9, F.lit(0.0)).otherwise(deviation))
    judged = judged.withColumn("_far", F.abs("deviation")).withColumns({
        "spread": F.median("_far").over(Window.partitionBy("id")),
        "_worst": F.greatest(beside("_far", -1), beside("_far", 1))})
    return judged.where((F.col("_far") > F.lit(float(k)) * F.col("spread")) & (F.col("_far") >= F.coalesce("_worst", F.lit(0.0)))).select(
        "id", "valuedate", "acceptedvalue", "expected", "deviation", "spread")
