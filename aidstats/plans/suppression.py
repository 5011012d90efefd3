"""Estimates of rejection counts that were published as an asterisk only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidstats.plans.rejections import PROGRAMME, QUARTER_KEYS, typed_copies_once

#: A hidden count stands for a number in this range; before it is estimated it counts as the middle.
LEAST, MOST, MIDDLE = 1.0, 9.0, 5.0


def suppressed_count_estimates(raw: DataFrame) -> DataFrame:
    """Estimate every hidden count so that a quarter's reasons add up to its published Total.

    Within a centre, programme and quarter each hidden count is its reason's
    usual count times a common factor, kept within 1 to 9.  The sum of those
    is a rising line with a bend wherever one of the counts reaches 1 or 9.
    Its value at every bend is a running sum over the bends in order, so the
    factor that gives the missing rest lies between two of them and needs no
    search.  ``estimate`` is null if the rest isn't known or can't be reached.

    A quarter has two bends for each hidden reason, so the window that orders
    them is bounded by the number of reason codes.
    """
    quarter = Window.partitionBy(*QUARTER_KEYS)
    rows = typed_copies_once(raw).withColumn("_hidden", F.coalesce(F.col("total") == "*", F.lit(False)) & ~F.col("is_total"))
    usual = rows.where(~F.col("is_total")).groupBy(PROGRAMME, "code").agg(
        F.avg(F.when(F.col("_hidden"), MIDDLE).otherwise(F.col("count"))).alias("_usual"))
    total = F.max(F.when(F.col("is_total"), F.col("count"))).over(quarter)
    readable = F.sum(F.when(F.col("is_total"), 0.0).otherwise(F.coalesce("count", F.lit(0.0)))).over(quarter)
    unknown = F.count_if(F.col("count").isNull() & ~F.col("is_total") & ~F.col("_hidden")).over(quarter)
    hidden = rows.withColumns({"gap": total - readable, "_unknown": unknown}).where("_hidden").select(*QUARTER_KEYS, "code", "gap", "_unknown")

    # A bend adds ``rise * factor - less`` to the sum from there on, which is 0 at the bend itself.
    weight = F.col("_usual")
    bends = hidden.join(usual, [PROGRAMME, "code"]).withColumn("_bend", F.explode(F.array(
        F.struct((LEAST / weight).alias("at"), weight.alias("rise"), F.lit(LEAST).alias("less")),
        F.struct((MOST / weight).alias("at"), (-weight).alias("rise"), F.lit(-MOST).alias("less")))))
    at, in_order = F.col("_bend.at"), quarter.orderBy("_bend.at", "code")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bends = bends.withColumn("_number", F.count(F.lit(1)).over(quarter) / 2)
    bends = bends.withColumn("_sum", F.col("_number") * LEAST + at * F.sum("_bend.rise").over(so_far) - F.sum("_bend.less").over(so_far))
    part = F.try_divide(F.col("gap") - F.col("_sum"), F.lead("_sum").over(in_order) - F.col("_sum"))
    part = F.least(F.greatest(F.coalesce(part, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    bends = bends.withColumn("_factor", at + part * F.coalesce(F.lead(at).over(in_order) - at, F.lit(0.0)))
    factor = F.coalesce(F.max(F.when(F.col("_sum") <= F.col("gap"), F.col("_factor"))).over(quarter), F.min(at).over(quarter))
    reached = (F.col("_unknown") == 0) & F.col("gap").between(F.col("_number") * LEAST, F.col("_number") * MOST)
    estimate = F.when(reached, F.least(F.greatest(factor * weight, F.lit(LEAST)), F.lit(MOST)))
    return bends.withColumn("estimate", estimate).where(F.col("_bend.less") == LEAST).select(*QUARTER_KEYS, "code", "gap", "estimate")
