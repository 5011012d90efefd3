"""Indicators against their targets and the direction in which they should move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidstats.functions.dates import reporting_year
from aidstats.functions.numbers import ratio
from aidstats.plans.indicators import current_values


def desired_direction(directions: DataFrame) -> DataFrame:
    """(id, direction): ``Up`` or ``Down``; null for neutral or unset indicators."""
    word = F.initcap(F.trim("desired_direction"))
    return directions.select("id", F.when(word.isin("Up", "Down"), word).alias("direction"))


def indicator_target_attainment(ind: DataFrame, directions: DataFrame) -> DataFrame:
    """Per indicator and November-October reporting year, how many months with a target met it.

    At or above the target counts as met for an indicator that should rise, at
    or below it for one that should fall.  A month without a value doesn't
    meet its target.  Without a direction ``met`` and ``share`` are null.
    """
    months = current_values(ind, payload=("targetmmr",), versions=False).where(F.col("targetmmr").isNotNull())
    value, target = F.col("acceptedvalue"), F.col("targetmmr")
    years = months.groupBy("id", reporting_year("valuedate").alias("staggered_year")).agg(
        F.count(F.lit(1)).alias("months"), F.count(value).alias("reported"),
        F.count_if(value >= target).alias("_above"), F.count_if(value <= target).alias("_below"))
    years = years.join(desired_direction(directions), "id", "left")
    met = F.when(F.col("direction") == "Up", F.col("_above")).when(F.col("direction") == "Down", F.col("_below"))
    return years.withColumn("met", met).select("id", "staggered_year", "direction", "months", "reported", "met",
                                               ratio("met", "months").alias("share"))
