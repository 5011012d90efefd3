"""Indicator-feed analyses on a small invented feed with revisions, copies and bad months."""

import datetime as dt

import pytest

from aidstats.plans import indicators, restatements, trends
from aidstats.sources.tables import TABLE_SCHEMAS


def ts(day, hour=0):
    return dt.datetime(2023, 1, 1) + dt.timedelta(days=day, hours=hour)


def feed(spark, rows):
    full = [("HRA", i, "Applications (000)", "Made-up description", v, a, None, t) for i, v, a, t in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["indicator_values"])


@pytest.fixture()
def series(spark):
    # One indicator, 2022-08..2022-12; November is published as null and never restated.
    return feed(spark, [
        (7, "2022-08-01T00:00:00Z", 1.0, ts(0)),
        (7, "2022-09-01T00:00:00.000", 9.0, ts(0)),
        (7, "2022-10-01T00:00:00Z", 2.0, ts(0)),
        (7, "2022-11-01T00:00:00Z", None, ts(0)),
        (7, "2022-12-01T00:00:00Z", 4.0, ts(0)),
        (7, "N/A", 5.0, ts(0)),
        (7, "2022-13-01T00:00:00Z", 5.0, ts(0)),
    ])


def by_date(df, col="acceptedvalue"):
    return {r["valuedate"]: r[col] for r in df.collect()}


def d(y, m):
    return dt.date(y, m, 1)


def test_running_total_and_export_bound(series):
    out = by_date(indicators.applications_monthly(series, ids=[7], since="2022-10-01"), "cumulative_apps")
    assert out == {d(2022, 10): 12000.0, d(2022, 11): None, d(2022, 12): None}


def test_repair_replaces_by_date(series):
    out = by_date(indicators.acceptance_rate_monthly(series, ids=[7], repair_dates=["2022-09-01"],
                                                     since="2022-01-01"))
    assert out == {d(2022, 8): 1.0, d(2022, 9): 1.5, d(2022, 10): 2.0, d(2022, 11): None, d(2022, 12): 4.0}


def test_reporting_year_mean(series):
    out = {r["staggered_year"]: r["mean"] for r in indicators.caseload_yearly_mean(series, ids=[7]).collect()}
    assert out == {2022: 4000.0, 2023: None}


def test_quarantine_and_current_cover_every_row(series):
    assert indicators.indicator_quarantine(series).count() == 2
    assert indicators.indicator_current_values(series).count() == 5


def test_latest_publication_wins(spark):
    rows = feed(spark, [
        (1, "2020-01-01T00:00:00Z", 10.0, ts(0)),
        (1, "2020-01-01T00:00:00Z", 10.0, ts(0)),          # exact copy
        (1, "2020-01-01T00:00:00.000", 12.0, ts(30)),       # restated later
        (1, "2020-01-01T00:00:00Z", None, ts(95, 5)),       # restated again, as missing
        (2, "2020-01-01T00:00:00Z", None, ts(1)),
        (2, "2020-01-01T00:00:00Z", 3.0, ts(1)),            # same time: greatest value wins
        (2, "2020-01-01T00:00:00Z", 2.0, ts(1)),
    ])
    cur = {r["id"]: r for r in indicators.indicator_current_values(rows).collect()}
    assert cur[1]["acceptedvalue"] is None and cur[1]["versions"] == 3
    assert cur[2]["acceptedvalue"] == 3.0 and cur[2]["versions"] == 1
    (rev,) = indicators.indicator_revision_report(rows).collect()
    assert (rev["id"], rev["versions"], rev["first_value"], rev["current_value"], rev["days_late"]) == \
        (1, 3, 10.0, None, 95)


def test_catalog_unit_and_span(spark):
    rows = spark.createDataFrame([
        ("HRA", 5, "Caseload (point in time) (000) ", "x", "2020-02-01T00:00:00Z", 1.0, None, ts(0)),
        ("HRA", 5, "Caseload (point in time) (000) ", "x", "2020-05-01T00:00:00Z", 1.0, None, ts(1)),
        ("HRA", 5, "Caseload (point in time) (000) ", "x", "bad", 1.0, None, ts(2)),
        ("DOT", 6, "Potholes filled", "y", "", 1.0, None, ts(0)),
    ], TABLE_SCHEMAS["indicator_values"])
    cat = {r["id"]: r for r in indicators.indicator_catalog(rows).collect()}
    assert (cat[5]["name"], cat[5]["unit"], cat[5]["months"]) == ("Caseload (point in time) (000)", "000", 2)
    assert (cat[5]["first_month"], cat[5]["last_month"]) == (d(2020, 2), d(2020, 5))
    assert (cat[6]["unit"], cat[6]["first_month"], cat[6]["months"]) == (None, None, 0)


def test_quarterly_growth_counts_rows(spark):
    months = [(9, f"20{y:02d}-{m:02d}-01T00:00:00Z", float(y), ts(0))
              for y in (20, 21) for m in (1, 4, 7, 10)]
    growth = {r["quarter"]: r for r in indicators.indicator_quarterly_growth(feed(spark, months)).collect()}
    last = growth[d(2021, 10)]
    assert last["yoy"] == 21.0 / 20.0 and last["qoq"] == 1.0
    assert abs(last["per_increase"] - 5.0) < 1e-9
    assert growth[d(2020, 1)]["per_increase"] == 0.0 and growth[d(2020, 1)]["qoq"] is None


def test_target_gap_uses_the_current_row(spark):
    def row(month, value, target, t):
        return ("HRA", 3, "Made-up indicator", "Made-up description", month, value, target, t)
    ind = spark.createDataFrame([
        row("2023-01-01T00:00:00Z", 80.0, 100.0, ts(0)),
        row("2023-01-01T00:00:00Z", 90.0, 100.0, ts(30)),      # restated later
        row("2023-02-01T00:00:00Z", 5.0, 0.0, ts(30)),
        row("2023-03-01T00:00:00Z", 7.0, None, ts(60)),        # no target: left out
        row("2023-04-01T00:00:00Z", None, 50.0, ts(90)),
        row("not a month", 1.0, 1.0, ts(90)),
    ], TABLE_SCHEMAS["indicator_values"])
    out = {r["valuedate"]: r for r in indicators.indicator_target_gap(ind).collect()}
    assert set(out) == {d(2023, 1), d(2023, 2), d(2023, 4)}
    assert out[d(2023, 1)]["gap"] == -10.0 and out[d(2023, 1)]["gap_percent"] == -10.0
    assert out[d(2023, 2)]["gap"] == 5.0 and out[d(2023, 2)]["gap_percent"] is None
    assert out[d(2023, 4)]["gap"] is None and out[d(2023, 4)]["gap_percent"] is None


def dealt(df):
    """How many shuffles a plan has, and into how many tasks the last one deals the rows."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange "), df.rdd.getNumPartitions()


@pytest.fixture()
def long_feed(spark, monkeypatch):
    monkeypatch.setattr(indicators, "ROWS_PER_TASK", 100)
    return feed(spark, [(i, f"20{y}-{m:02d}-01T00:00:00Z", float(i + m), ts(r)) for i in range(20) for y in (20, 21) for m in range(1, 13) for r in (0, 500)])


def test_texts_are_not_carried_through_the_merge(spark):
    when = ts(0)
    rows = spark.createDataFrame([("HRA", 1, name, text, "2020-01-01", 1.0, None, when) for name, text in
                                  (("b", None), ("a", "z"), ("b", "c"), ("b", "B"))] + [("HRA", 2, "b", None, "2020-01-01", None, 3.0, when)],
                                 TABLE_SCHEMAS["indicator_values"])
    seen = []

    def merge(r):
        seen.extend(r.columns)
        return indicators.latest_rows(indicators.with_month(r), ["_text", "targetmmr"])

    found = {r["id"]: (r["agency"], r["indicator"], r["description"], r["targetmmr"]) for r in indicators.merge_without_texts(rows, merge).collect()}
    assert found == {1: ("HRA", "b", "c", None), 2: ("HRA", "b", None, 3.0)}  # of tied rows the one with the greatest texts
    assert not set(indicators.TEXTS) & set(seen)


def test_seasonal_parts_deal_rows_once_to_tasks_of_bounded_size(long_feed):
    assert dealt(trends.indicator_seasonal_parts(long_feed)) == (2, 10)  # copies reduced, then dealt out by id


def test_restated_figures_deal_rows_once_to_tasks_of_bounded_size(long_feed):
    assert dealt(restatements.figures_restated_since(long_feed)) == (2, 10)  # copies reduced, then dealt out by id


def test_revision_report_deals_rows_once_to_tasks_of_bounded_size(long_feed):
    assert dealt(indicators.indicator_revision_report(long_feed)) == (2, 10)  # copies reduced, then dealt out by id
