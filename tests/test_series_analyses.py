"""Gaps, suspect months, trends, forecasts, level shifts and hidden counts against plain versions and worked values."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from aidstats.plans import repairs, restatements, state, suppression, targets, trends
from aidstats.sources.tables import TABLE_SCHEMAS


def feed(spark, *rows):
    """Rows of (id, month, value, target or None, day of publication)."""
    return spark.createDataFrame(
        [("HRA", i, "Rate (%)", "", f"{month}-01T00:00:00Z", value, target, dt.datetime(2024, 1, day)) for i, month, value, target, day in rows],
        TABLE_SCHEMAS["indicator_values"])


def months_from(year, values, i=1):
    return [(i, f"{year + n // 12}-{n % 12 + 1:02d}", v, None, 1) for n, v in enumerate(values)]


def directions(spark, *rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["indicator_directions"])


def empty(spark, name):
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def test_gaps_join_absent_and_null_months(spark):
    opened = spark.createDataFrame([
        ("a", 2020, "Nov", 5.0), ("a", 2020, "12", None), ("a", 2021, "february", None), ("a", 2021, "3", 7.0),
        ("a", 2021, "April", 8.0), ("a", 2021, "April", None), ("b", 2020, "1", None), ("b", 2020, "2", 1.0)], TABLE_SCHEMAS["case_openings"])
    ind = feed(spark, (7, "2020-01", 1.0, None, 1), (7, "2020-03", 2.0, None, 1), (7, "2020-03", 3.0, None, 2))
    found = repairs.series_gap_report(opened, empty(spark, "case_closings"), empty(spark, "case_denials"), ind).orderBy("source").collect()
    assert [tuple(r) for r in found] == [
        ("case_openings", "a", dt.date(2020, 12, 1), dt.date(2021, 2, 1), 3, 5.0, 7.0),
        ("indicator_values", "7", dt.date(2020, 2, 1), dt.date(2020, 2, 1), 1, 1.0, 3.0)]


def test_only_the_worst_of_adjacent_months_is_suspect(spark):
    values = [10.0, 11.0, 10.0, 11.0, 10.0, 100.0, 10.0, 11.0, 10.0, 11.0, 10.0]
    found = repairs.suspect_indicator_months(feed(spark, *months_from(2020, values))).collect()
    assert [(r.valuedate, r.expected, r.deviation, r.spread) for r in found] == [(dt.date(2020, 6, 1), 10.0, 90.0, 1.0)]


def test_months_on_target_by_direction(spark):
    rows = [(i, "2020-11", 5.0, 5.0, 1) for i in (1, 2, 3)] + [(i, "2021-01", 6.0, 5.0, 1) for i in (1, 2, 3)]
    rows += [(1, "2021-02", None, 5.0, 1), (1, "2021-03", 9.0, None, 1)]
    found = targets.indicator_target_attainment(feed(spark, *rows), directions(spark, (1, " up"), (2, "DOWN "), (3, "Neutral")))
    assert sorted(map(tuple, found.collect())) == [
        (1, 2021, "Up", 3, 2, 2, approx(2 / 3)), (2, 2021, "Down", 2, 2, 1, 0.5), (3, 2021, None, 2, 2, None, None)]


def test_planted_season_is_found(spark):
    season = [5.0, 3.0, 1.0, 0.0, -1.0, -3.0, -5.0, -3.0, -1.0, 0.0, 1.0, 3.0]
    rows = trends.indicator_seasonal_parts(feed(spark, *months_from(2018, [100 + n + season[n % 12] for n in range(48)]))).orderBy("valuedate").collect()
    assert [r.season for r in rows] == approx(season * 4)
    assert [r.trend for r in rows[6:42]] == approx([100 + n for n in range(6, 42)])
    assert rows[0].trend is None and rows[0].remainder is None and rows[0].adjusted == approx(100)
    short = trends.indicator_seasonal_parts(feed(spark, *months_from(2018, [1.0] * 20))).collect()
    assert all(r.season is None for r in short)


def test_trend_of_planted_rise_and_ties(spark):
    up = months_from(2018, [n % 12 * 10 + n // 12 for n in map(float, range(60))], 1)
    flat = months_from(2018, [4.0] * 30, 2)
    one = months_from(2018, [4.0], 3)
    found = {r.id: r for r in trends.indicator_trend_report(feed(spark, *up, *flat, *one), directions(spark, (1, "Down"), (2, "Up"))).collect()}
    # Twelve calendar months of five rising values: 120 rising pairs, variance 12 * 5 * 4 * 15 / 18.
    assert (found[1].months, found[1].slope, found[1].trend, found[1].favourable) == (60, 1.0, "Up", False)
    assert found[1].z == approx(119 / math.sqrt(200))
    assert (found[2].slope, found[2].z, found[2].trend, found[2].favourable) == (0.0, 0.0, "Neutral", None)
    assert (found[3].months, found[3].slope, found[3].z, found[3].desired) == (1, None, 0.0, None)


def plain_level(values):
    def run(weight):
        level, miss = None, 0.0
        for x in values:
            miss += abs(x - level) if level is not None else 0.0
            level = x if level is None else level + weight * (x - level)
        return miss, level
    return min((run(w)[0], i, run(w)[1]) for i, w in enumerate(trends.SMOOTHING_WEIGHTS))[2]


def test_forecast_follows_the_recursion_and_ignores_held_out_months(spark):
    values = [float(v) for v in (8, 6, 7, 9, 4, 6, 8, 7, 5, 9, 8, 7, 6, 5, 9, 7)]
    changed = values[:4] + [v * 3 for v in values[4:]]
    found = trends.indicator_forecast(feed(spark, *months_from(2020, values, 1), *months_from(2020, changed, 2), *months_from(2020, [1.0], 3)))
    rows = {(r.id, r.kind, r.valuedate): r for r in found.collect()}
    assert len(rows) == 3 * 24
    for i in (1, 2):
        test = rows[i, "test", dt.date(2020, 5, 1)]
        assert (test.naive, test.forecast) == (9.0, approx(plain_level(values[:4])))
    assert rows[1, "test", dt.date(2021, 4, 1)].actual == 7.0
    future = rows[1, "future", dt.date(2021, 5, 1)]
    assert (future.actual, future.naive, future.forecast) == (None, 7.0, approx(plain_level(values)))
    lone = rows[3, "test", dt.date(2020, 1, 1)]
    assert (lone.actual, lone.naive, lone.forecast) == (1.0, None, None)


def test_forecasts_miss_by_less_than_the_latest_value(spark, data_root):
    ind = spark.read.parquet(f"{data_root}/sf0.01/indicator_values.parquet")
    error, naive = trends.indicator_forecast_errors(ind).agg(F.avg("error"), F.avg("naive_error")).first()
    assert error < naive


def exhaustive(values, least=6):
    n, x = len(values), np.array(values)
    price = 3 * np.mean(np.diff(x) ** 2) / 2 * math.log(n)
    divisions = (cut for k in range(n // least) for cut in itertools.combinations(range(least, n - least + 1), k))
    best = []
    for cut in divisions:
        edges = (0, *cut, n)
        if all(b - a >= least for a, b in itertools.pairwise(edges)):
            cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + price for a, b in itertools.pairwise(edges))
            best.append((round(cost, 9), len(cut), cut))
    return [0, *min(best)[2]]


def test_stretches_equal_exhaustive_search():
    rng = random.Random(5)
    for length in range(12, 27):
        level = 0.5
        values = []
        for i in range(length):
            level = rng.random() if rng.random() < 0.15 else level
            values.append(level + rng.gauss(0, 0.03))
        assert trends.stretches(np.array(values)).tolist() == exhaustive(values)
    assert trends.stretches(np.full(40, 0.1)).tolist() == [0]
    assert trends.stretches(np.array([0.0] * 5 + [1.0] * 6)).tolist() == [0]


def test_rate_shift_per_district(spark):
    rows = [(d, dt.date(2020 + n // 12, n % 12 + 1, 1), (0.3 if n < 10 else 0.6) + n % 2 / 100 if d == "a" else None)
            for d in "ab" for n in range(20)] + [("c", dt.date(2020, 1, 1), 0.5)]
    found = trends.approval_rate_shifts(spark.createDataFrame(rows, "district string, date date, approval_rate double")).orderBy("district", "first_month").collect()
    assert [(r.district, r.first_month, r.last_month, r.months) for r in found] == [
        ("a", dt.date(2020, 1, 1), dt.date(2020, 10, 1), 10), ("a", dt.date(2020, 11, 1), dt.date(2021, 8, 1), 10), ("c", dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1)]
    assert found[0].change is None and found[1].change == approx(0.3) and found[2].mean_rate == 0.5


def test_restated_filled_and_withdrawn_figures(spark):
    rows = feed(spark, (1, "2023-01", 5.0, None, 1), (1, "2023-01", 6.0, None, 30), (2, "2023-01", None, None, 1), (2, "2023-01", 6.0, None, 30),
                (3, "2023-01", 1.0, None, 1), (3, "2023-01", None, None, 30), (4, "2023-01", 1.0, None, 1), (4, "2023-02", 1.0, None, 30),
                (5, "2023-01", 1.0, None, 29), (5, "2023-01", 1.0, None, 30))
    found = restatements.figures_restated_since(rows).collect()
    assert {(r.id, r.change) for r in found} == {(1, "restated"), (2, "filled"), (3, "withdrawn")}
    assert {(r.figure, r.period) for r in found if r.id == 1} == {
        ("month", dt.date(2023, 1, 1)), ("quarter", dt.date(2023, 1, 1)), ("year", dt.date(2022, 11, 1))}


def test_subtotals_add_up(spark):
    rows = [("a", "D1", 2020, "1", "2020-01", *[1.0] * 6, 2.0, None, 3.0, 4.0, 4.0, 4.0), ("a", "D1", 2020, "Jan", "2020-01", *[2.0] * 6, 2.0, 1.0, 3.0, 4.0, 4.0, 4.0),
            ("b", "D2", 2021, "2", "2021-02", *[5.0] * 6, 1.0, 1.0, 1.0, None, None, None)]
    found = {(r.programme, r.district, r.year, r.category): (r.cells, r.unknown, r.denials)
             for r in state.denial_subtotals(spark.createDataFrame(rows, TABLE_SCHEMAS["case_denials"])).collect()}
    assert found["ta", None, None, None] == (12, 0, 42.0) and found["fa", "a", None, None] == (3, 1, 5.0)
    assert found["sna", "b", 2021, "other"] == (1, 1, None) and found["ta", None, 2020, "comp_other"] == (1, 0, 2.0)


def report(spark, *rows):
    return spark.createDataFrame([("7/1/2023-9/30/2023", center, "Cash Assistance", code, total) for center, code, total in rows],
                                 TABLE_SCHEMAS["rejection_report"])


def test_hidden_counts_share_the_gap(spark):
    rows = [("a", "Total", "120"), ("a", "K1-x", "100"), ("a", "K2-x", "*"), ("a", "K3-x", "*"), ("a", "K4-x", "*"),
            ("b", "Total", "41"), ("b", "K2-x", "21"), ("b", "K3-x", "2"), ("b", "K4-x", "*"), ("b", "K5-x", "*"),
            ("c", "Total", "9"), ("c", "K2-x", "*"), ("d", "K2-x", "*"), ("e", "Total", "50"), ("e", "K2-x", "*"), ("e", "K3-x", "1,2*"),
            ("f", "Total", "2"), ("f", "K2-x", "*"), ("f", "K3-x", "*"), ("g", "Total", "1"), ("g", "K2-x", "*"), ("g", "K3-x", "*")]
    found = {(r.center, r.code): (r.gap, r.estimate) for r in suppression.suppressed_count_estimates(report(spark, *rows)).collect()}
    # K2 usually has (21 + 5 * 6) / 7, K3 (2 + 5 * 3) / 4 (its unreadable one aside) and K4 5, so K2 is at its most in a.
    k3, k4 = (2 + 5 * 3) / 4, 5.0
    assert found["a", "K2"] == (20.0, approx(20 / (51 / 7 + k3 + k4) * 51 / 7) if 20 / (51 / 7 + k3 + k4) * 51 / 7 < 9 else 9.0)
    assert sum(e for (c, _), (_, e) in found.items() if c == "a") == approx(20)
    assert found["b", "K4"] == (18.0, approx(9.0)) and found["b", "K5"] == (18.0, approx(9.0)) and found["c", "K2"] == (9.0, approx(9.0))
    assert found["d", "K2"] == (None, None) and found["e", "K2"][1] is None and found["g", "K2"] == (1.0, None)
    assert found["f", "K2"] == (2.0, approx(1.0)) and found["f", "K3"] == (2.0, approx(1.0))


def test_estimates_of_a_whole_report_add_up(spark, data_root):
    found = suppression.suppressed_count_estimates(spark.read.parquet(f"{data_root}/sf0.01/rejection_report.parquet")).toPandas()
    groups = found.groupby(["center", "type_of_government_assistance", "quarter_start_date"])
    known = groups.filter(lambda g: g["estimate"].notna().all()).groupby(["center", "type_of_government_assistance", "quarter_start_date"])
    assert len(known) > 50 and (known["estimate"].sum() - known["gap"].first()).abs().max() < 1e-6
    assert found["estimate"].dropna().between(1, 9).all()


@pytest.mark.parametrize("job", [repairs.suspect_indicator_months, trends.indicator_seasonal_parts, trends.indicator_forecast,
                                 trends.indicator_forecast_errors, restatements.figures_restated_since])
def test_no_rows_from_an_empty_feed(spark, job):
    assert job(empty(spark, "indicator_values")).count() == 0
