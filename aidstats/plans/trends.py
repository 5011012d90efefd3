"""Trend, season, level shifts and forecasts of monthly series.

Each series is short (the months of one indicator or district), so it is
worked on whole: by windows over its months or as one sorted array.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidstats.functions.dates import month_index, month_of_index
from aidstats.functions.numbers import ratio
from aidstats.plans import indicators
from aidstats.plans.targets import desired_direction

#: Weights of the newest value that a forecast may choose from; 1 repeats the latest value.
SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.5, 0.7, 1.0)
#: |z| above which a trend is taken for real (a two-sided test at 5 %).
TREND_LIMIT = 1.96


# Season -----------------------------------------------------------------------

def indicator_seasonal_parts(ind: DataFrame) -> DataFrame:
    """Every indicator month as trend + season + remainder, with the value free of its season.

    The trend is the centred mean over thirteen calendar months whose outer
    two count half.  A calendar month's effect is its mean distance from the
    trend, and the season that effect less the mean of all twelve, so an
    indicator's twelve seasons add up to 0.  Where one of the thirteen months
    or one of the twelve effects lacks, the parts built on it are null.  All
    steps are windows within an indicator and need one shuffle.
    """
    rows = indicators.plain_current(ind).withColumn("_month", month_index("valuedate"))
    by_month = Window.partitionBy("id").orderBy("_month")
    value = F.col("acceptedvalue")
    year = by_month.rangeBetween(-6, 6)
    outer = F.max(value).over(by_month.rangeBetween(-6, -6)) + F.max(value).over(by_month.rangeBetween(6, 6))
    inner = F.sum(value).over(by_month.rangeBetween(-5, 5))
    rows = rows.withColumn("trend", F.when(F.count(value).over(year) == 13, (outer / 2 + inner) / 12))
    calendar_month = Window.partitionBy("id", F.col("_month") % 12)
    rows = rows.withColumns({"_effect": F.avg(value - F.col("trend")).over(calendar_month),
                             "_nth": F.row_number().over(calendar_month.orderBy("_month"))})
    once = F.when(F.col("_nth") == 1, F.col("_effect"))
    whole = Window.partitionBy("id")
    rows = rows.withColumn("season", F.when(F.count(once).over(whole) == 12, F.col("_effect") - F.avg(once).over(whole)))
    return rows.select("id", "valuedate", "acceptedvalue", "trend", "season",
                       (value - F.col("trend") - F.col("season")).alias("remainder"), (value - F.col("season")).alias("adjusted"))


# Trend ------------------------------------------------------------------------

def indicator_trend_report(ind: DataFrame, directions: DataFrame, months: int = 60) -> DataFrame:
    """Whether each indicator rose or fell over its latest ``months`` months, and whether it should.

    Only values of the same calendar month are compared, so the season plays
    no part: ``slope`` is the median yearly change over all such pairs, and
    ``z`` tests rising against falling pairs, with ties in the values taken
    into account.  A calendar month has one value a year, so its pairs are few.
    """
    rows = indicators.plain_current(ind).where(F.col("acceptedvalue").isNotNull()).withColumn("_month", month_index("valuedate"))
    rows = rows.withColumn("_last", F.max("_month").over(Window.partitionBy("id"))).where(F.col("_month") > F.col("_last") - months)
    values = F.sort_array(F.collect_list(F.struct(F.floor(F.col("_month") / 12).alias("y"), F.col("acceptedvalue").alias("v"))))
    calendar = rows.groupBy("id", (F.col("_month") % 12).alias("_calendar")).agg(values.alias("a"))
    calendar = calendar.withColumns({
        "n": F.size("a").cast("long"),
        "slopes": F.expr("flatten(transform(a, (x, i) -> transform(slice(a, 1, i), e -> (x.v - e.v) / (x.y - e.y))))"),
        # A set of t equal values stands here t times, with (t - 1)(2t + 5) each.
        "ties": F.expr("aggregate(transform(a, x -> cast(size(filter(a, e -> e.v = x.v)) as long)), 0L, (s, t) -> s + (t - 1) * (2 * t + 5))")})
    n = F.col("n")
    found = calendar.groupBy("id").agg(
        F.sum("n").alias("months"), F.sort_array(F.flatten(F.collect_list("slopes"))).alias("slopes"),
        (F.sum(n * (n - 1) * (2 * n + 5) - F.col("ties")) / 18).alias("variance"))
    middle = "(get(slopes, cast((size(slopes) - 1) div 2 as int)) + get(slopes, cast(size(slopes) div 2 as int))) / 2"
    found = found.withColumns({"slope": F.expr(f"if(size(slopes) > 0, {middle}, null)"),
                               "s": F.expr("size(filter(slopes, x -> x > 0)) - size(filter(slopes, x -> x < 0))")})
    z = F.when(F.col("s") != 0, (F.col("s") - F.signum("s")) / F.sqrt("variance")).otherwise(0.0)
    trend = F.when(F.col("z") > TREND_LIMIT, "Up").when(F.col("z") < -TREND_LIMIT, "Down").otherwise("Neutral")
    found = found.withColumn("z", z).withColumn("trend", trend).join(desired_direction(directions), "id", "left")
    return found.select("id", "months", "slope", "z", "trend", F.col("direction").alias("desired"),
                        F.when(F.col("trend") != "Neutral", F.col("trend") == F.col("direction")).alias("favourable"))


# Forecast ---------------------------------------------------------------------

def smoothed_level(values: str, weights: Sequence[float] = SMOOTHING_WEIGHTS) -> Column:
    """Level at the end of an array of values by exponential smoothing; null for an empty one.

    The level moves towards each new value by a part of the distance.  Of the
    given parts the one is taken that would have forecast the array's own
    values best, each from those before it (the first such part if several do).
    """
    parts = ", ".join(f"{w}D" for w in weights)
    fold = (f"aggregate({values}, named_struct('miss', 0D, 'level', cast(null as double)), (s, x) -> named_struct("
            "'miss', s.miss + coalesce(abs(x - s.level), 0D), 'level', coalesce(s.level + w * (x - s.level), x)))")
    tried = f"transform(array({parts}), (w, i) -> struct({fold} as fold, i as i))"
    best = f"array_min(transform({tried}, t -> struct(t.fold.miss as miss, t.i as i, t.fold.level as level)))"
    return F.expr(f"{best}.level")


def indicator_forecast(ind: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast each indicator's coming months, and its latest ones as if they weren't known yet.

    Rows of kind ``future`` are the ``horizon`` months after the latest value,
    forecast from all values; those of kind ``test`` are the latest
    ``horizon`` months, forecast from the values before them.  ``naive``
    repeats the latest value that the forecast may use.
    """
    rows = indicators.plain_current(ind).where(F.col("acceptedvalue").isNotNull())
    months = F.sort_array(F.collect_list(F.struct(month_index("valuedate").alias("m"), F.col("acceptedvalue").alias("v"))))
    series = rows.groupBy("id").agg(months.alias("a")).withColumn("last", F.expr("element_at(a, -1).m"))
    series = series.withColumns({"all": F.expr("a.v"), "known": F.expr(f"filter(a, x -> x.m <= last - {int(horizon)}).v"),
                                 "actuals": F.expr(f"map_from_entries(filter(a, x -> x.m > last - {int(horizon)}))")})
    series = series.withColumns({"to_come": smoothed_level("all"), "tested": smoothed_level("known")})
    made = series.select("id", "last", "actuals", F.explode(F.array(
        F.struct(F.lit("test").alias("kind"), F.lit(-int(horizon)).alias("shift"), F.expr("try_element_at(known, -1)").alias("naive"), F.col("tested").alias("forecast")),
        F.struct(F.lit("future").alias("kind"), F.lit(0).alias("shift"), F.expr("try_element_at(all, -1)").alias("naive"), F.col("to_come").alias("forecast")))).alias("f"))
    made = made.withColumn("_month", F.explode(F.expr(f"transform(sequence(1, {int(horizon)}), i -> last + f.shift + i)")))
    return made.select("id", month_of_index("_month").alias("valuedate"), "f.kind",
                       F.expr("try_element_at(actuals, _month)").alias("actual"), "f.naive", "f.forecast")


def indicator_forecast_errors(ind: DataFrame, horizon: int = 12) -> DataFrame:
    """How far each indicator's forecasts of its latest months missed, beside repeating the latest value.

    Both errors are the mean absolute distance over the held-out months with a
    value, as a part of the mean absolute value before them; indicators for
    which that can't be stated have no row.
    """
    tested = indicator_forecast(ind, horizon).where("kind = 'test' and forecast is not null").groupBy("id").agg(
        F.min("valuedate").alias("_from"), F.count("actual").alias("months"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("_error"), F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("_naive"))
    size = indicators.plain_current(ind).join(tested.select("id", "_from"), "id").where("valuedate < _from").groupBy("id").agg(
        F.avg(F.abs("acceptedvalue")).alias("_size"))
    errors = tested.join(size, "id").select("id", "months", ratio("_error", "_size").alias("error"), ratio("_naive", "_size").alias("naive_error"))
    return errors.where("error is not null")


# Level shifts -----------------------------------------------------------------

def stretches(values: np.ndarray, least: int = 6, undivided_below: int = 12, penalty: float = 3.0) -> np.ndarray:
    """Where each stretch of a series starts, in the division with the smallest cost.

    The cost is the squared distances from each stretch's mean plus, for each
    stretch, ``penalty`` times the noise times the logarithm of the length.
    The noise is half the mean squared step between neighbours.  The best
    division of every beginning of the series is built from those of shorter
    beginnings.  Equal costs are settled by fewer stretches, then by the
    earlier first difference of their boundaries.
    """
    n = len(values)
    if n < undivided_below:
        return np.zeros(1, int)
    x = values - values[0]
    price = penalty * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    total, squares = (np.concatenate(([0.0], np.cumsum(part))) for part in (x, x * x))
    # Sums differ in their last digits; costs this close count as equal.
    same = 1e-12 * max(squares[-1], 1e-300)
    reached = np.full(n + 1, np.inf)
    reached[0] = 0.0
    divisions: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(least, n + 1):
        starts = np.flatnonzero(np.isfinite(reached[:end - least + 1]))
        spread = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        costs = reached[starts] + np.maximum(spread, 0.0) + price
        reached[end] = costs.min()
        tied = starts[costs <= reached[end] + same]
        divisions[end] = min((divisions[s] + (int(s),) for s in tied), key=lambda d: (len(d), d))
    return np.array(divisions[n])


def approval_rate_shifts(rates: DataFrame) -> DataFrame:
    """Stretches of months over which a district's approval rate kept its level, with the change between them.

    Months without a rate are skipped.  The best division isn't a window or
    an aggregate, so each district's months (at most its whole history) are
    divided by :func:`stretches` in one grouped pandas call.
    """
    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        rate, dates = rows["approval_rate"].to_numpy(), rows["date"].to_numpy()
        starts = stretches(rate)
        ends = np.append(starts[1:], len(rate))
        means = np.array([rate[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({"district": rows["district"].iloc[0], "first_month": dates[starts], "last_month": dates[ends - 1],
                             "months": ends - starts, "mean_rate": means, "change": [None, *np.diff(means)]})

    return rates.where(F.col("approval_rate").isNotNull()).select("district", "date", "approval_rate").groupBy("district").applyInPandas(
        divide, "district string, first_month date, last_month date, months long, mean_rate double, change double")
