"""Analyses on small invented extracts, with results worked out by hand."""

import datetime as dt

import pytest

from aidstats.plans import combined, indicators, rejections, state
from aidstats.sources.tables import TABLE_SCHEMAS

CASH, FOOD = "Cash Assistance", "Food Assistance"
PROGRAMME = "type_of_government_assistance"
APRIL, JULY = dt.date(2023, 4, 1), dt.date(2023, 7, 1)


def results(df, *columns):
    """The rows of these columns in order, floats rounded to six places."""
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.select(*columns).collect()]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def openings(spark):
    return spark.createDataFrame([("Alder", 2023, "January", 30.0), ("Alder", 2023, "Feb", 10.0), ("Birch", 2023, "1", 20.0), ("Birch", 2023, "February", 5.0)],
                                 TABLE_SCHEMAS["case_openings"])


@pytest.fixture(scope="module")
def closings(spark):
    # January of Alder was restated; March of Birch has no value.
    return spark.createDataFrame([("Alder", 2023, "January", 25.0), ("Alder", 2023, "JANUARY", 28.0), ("Birch", 2023, "March", None), ("Birch", 2023, "1", 21.0)],
                                 TABLE_SCHEMAS["case_closings"])


@pytest.fixture(scope="module")
def denials(spark):
    rest = (1.0,) * 6
    return spark.createDataFrame([("Alder", "D1", 2023, "January", "2023-01", 10.0, 0.0, 0.0, 0.0, 0.0, 0.0, *rest),
                                  ("Birch", "D2", 2023, "January", "2023-01", 0.0, 20.0, 10.0, 5.0, 5.0, 0.0, *rest),
                                  ("Alder", "D1", 2023, "February", "2023-02", None, 1.0, 1.0, 1.0, 1.0, 1.0, *rest)], TABLE_SCHEMAS["case_denials"])


def test_closings_and_case_flow(openings, closings):
    assert results(state.case_closings_monthly(closings), "district", "month", "total_closings", "rows") == [
        ("Alder", 1, 28.0, 2), ("Birch", 1, 21.0, 1), ("Birch", 3, None, 1)]
    assert results(state.district_case_flow(openings, closings), "district", "month", "total_openings", "total_closings", "net_change") == [
        ("Alder", 1, 30.0, 28.0, 2.0), ("Birch", 1, 20.0, 21.0, -1.0)]


def test_rate_of_all_districts(openings, denials):
    rates = state.state_total_approval_rate(state.monthly_approval_rate(openings, denials))
    assert results(rates, "date", "districts", "total_openings", "total_denials", "total_processed", "approval_rate") == [
        (dt.date(2023, 1, 1), 2, 50.0, 50.0, 100.0, 0.5), (dt.date(2023, 2, 1), 1, 10.0, None, None, None)]


def test_denial_categories(denials):
    found = state.denial_categories_monthly(denials)
    assert results(found.where("district = 'Birch'"), "category", "denials", "total", "share") == [
        ("ta_client_req", 0.0, 40.0, 0.0), ("ta_comp_employ", 5.0, 40.0, 0.125), ("ta_comp_other", 5.0, 40.0, 0.125),
        ("ta_finance", 20.0, 40.0, 0.5), ("ta_other", 0.0, 40.0, 0.0), ("ta_residence", 10.0, 40.0, 0.25)]
    assert {row[0] for row in results(found.where("month = 2"), "share")} == {None}


@pytest.fixture(scope="module")
def feed(spark):
    def row(agency, series, month, value):
        return agency, series, "Made-up indicator", "Made-up description", f"{month}-01T00:00:00Z", value, None, dt.datetime(2024, 1, 1)
    months = [("2022-09", 9.0), ("2022-10", 2.0), ("2022-11", None), ("2022-12", 4.0)]
    applications = [("2023-04", 1.0), ("2023-05", 1.0), ("2023-06", 1.0), ("2023-07", 1.0), ("2023-08", 2.0), ("2023-09", 3.0), ("2023-10", 9.0)]
    return spark.createDataFrame([*(row("DOT", 7, *m) for m in months), *(row("HRA", 10775, *m) for m in applications)], TABLE_SCHEMAS["indicator_values"])


def test_series_of_an_indicator(feed):
    assert results(indicators.agency_indicator_scan(feed, "DOT"), "id", "acceptedvalue") == [(7, 2.0), (7, 4.0), (7, 9.0), (7, None)]
    dot = feed.where("id = 7")
    september, october, november, december = (dt.date(2022, month, 1) for month in (9, 10, 11, 12))
    # From the missing November on, no total is known.
    totals = dict(results(indicators.indicator_running_total(dot), "valuedate", "running_total"))
    assert totals == {september: 9.0, october: 11.0, november: None, december: None}
    assert results(indicators.indicator_reporting_year_mean(dot), "staggered_year", "months", "mean") == [(2022, 2, 5.5), (2023, 2, None)]
    assert results(indicators.indicator_quarterly_sum(dot), "quarter", "months", "value") == [(october, 3, None), (dt.date(2022, 7, 1), 1, 9.0)]
    changes = {row[0]: row[1:] for row in results(indicators.indicator_monthly_change(dot), "valuedate", "change", "relative_change")}
    assert changes == {september: (None, None), october: (-7.0, -0.777778), november: (None, None), december: (None, None)}


@pytest.fixture(scope="module")
def report(spark):
    april, july = "4/1/2023-6/30/2023", "7/1/2023-9/30/2023"
    rows = [(april, "Alder", CASH, "Total", "100"), (april, "Alder", CASH, "K1-Late", "60"), (april, "Alder", CASH, "K2-No show", "30"), (april, "Alder", CASH, "K3-Moved", "10"),
            (july, "Alder", CASH, "Total", "200"), (july, "Alder", CASH, "K1-Late", "100"), (july, "Alder", CASH, "K2-No show", "80"), (july, "Alder", CASH, "K3-Moved", "20"),
            (july, "Birch", CASH, "Total", "50"), (july, "Birch", CASH, "K1-Late", "10"), (july, "Birch", CASH, "K2-No show", "40"),
            (july, "Alder", FOOD, "Total", "50")]
    return rejections.parse_rejections(spark.createDataFrame(rows, TABLE_SCHEMAS["rejection_report"]))


def test_leading_reasons_of_each_centre(report):
    panel, labels = rejections.denial_reason_panel(report), rejections.reason_labels(report)
    ranking = rejections.reason_ranking(panel, labels, since="2023-07-01")
    history = rejections.top_reason_history(panel, ranking, k=1, after="2023-04-01")
    assert results(history, "center", "code", "count", "total", "proportion_rejections", "change_denials", "per_change_denials", "pp_change_denials") == [
        ("Alder", "K1", 100.0, 200.0, 0.5, 40.0, 0.666667, -0.1), ("Birch", "K2", 40.0, 50.0, 0.8, None, None, None)]
    trends = rejections.top_reason_trends(panel, ranking, labels, k=1, since="2023-01-01")
    assert results(trends, "center", "quarter_start_date", "description", "proportion_rejections") == [
        ("Alder", APRIL, "Late", 0.6), ("Alder", JULY, "Late", 0.5), ("Birch", JULY, "No show", 0.8)]
    marked = rejections.reason_highlight(panel, labels, code="K2", since="2023-07-01")
    assert results(marked, "center", "code", "color") == [
        ("Alder", "K1", "gray"), ("Alder", "K2", "blue"), ("Alder", "K3", "gray"), ("Birch", "K1", "gray"), ("Birch", "K2", "blue")]
    top = rejections.quarterly_top_reasons(panel, labels, k=1)
    assert results(top, "center", "quarter_start_date", "code", "count") == [("Alder", APRIL, "K1", 60.0), ("Alder", JULY, "K1", 100.0), ("Birch", JULY, "K2", 40.0)]


def test_reasons_of_all_centres(report):
    panel, labels = rejections.citywide_reason_panel(report), rejections.reason_labels(report)
    assert results(panel.where("quarter_start_date = '2023-07-01'"), "code", "count", "total", "proportion_rejections", "change_denials", "per_change_denials", "pp_change_denials") == [
        ("K1", 110.0, 250.0, 0.44, 50.0, 0.833333, -0.16), ("K2", 120.0, 250.0, 0.48, 90.0, 3.0, 0.18), ("K3", 20.0, 250.0, 0.08, 10.0, 1.0, -0.02)]
    ranking = rejections.citywide_reason_ranking(panel, labels, since="2023-07-01", k=2)
    assert results(ranking, "rank", "code", "total", "top_percent") == [(1, "K2", 120.0, 52.173913), (2, "K1", 110.0, 47.826087), (3, "K3", 20.0, None)]
    # The pooled share is the largest of the pooled ones, that of K1.
    matrix = rejections.citywide_reason_matrix(panel, labels, k=1, rank_from="2023-07-01", since="2023-01-01", export_from="2023-07-01")
    assert results(matrix, "label", "percent", "count") == [("All Other Reasons", 44.0, 110.0), ("K2 - No show", 48.0, 120.0)]


def test_published_totals(report):
    growth = rejections.center_denial_growth(report).where(f"{PROGRAMME} = '{CASH}'")
    assert results(growth, "center", "quarter_start_date", "yoy", "qoq", "per_increase") == [
        ("Alder", APRIL, None, None, 0.0), ("Alder", JULY, None, 2.0, 100.0), ("Birch", JULY, None, None, 0.0)]
    assert results(rejections.citywide_denial_totals(report), PROGRAMME, "quarter_start_date", "total") == [(CASH, APRIL, 100.0), (CASH, JULY, 250.0), (FOOD, JULY, 50.0)]
    mix = rejections.programme_rejection_mix(report).where("center = 'Alder' and quarter_start_date = '2023-07-01'")
    assert results(mix, PROGRAMME, "share") == [(CASH, 0.8), (FOOD, 0.2)]


def test_applications_beside_denials(feed, report):
    found = combined.applications_vs_denials(feed, report)
    # Applications are published in thousands; those from October 2023 on are out of the period.
    assert results(found, "series", "date", "value", "yoy", "qoq", "per_increase") == [
        ("Applications", APRIL, 3000.0, None, None, 0.0), ("Applications", JULY, 6000.0, None, 2.0, 100.0),
        ("Denials", APRIL, 100.0, None, None, 0.0), ("Denials", JULY, 250.0, None, 2.5, 150.0)]
