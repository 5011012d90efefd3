"""Behaviours the published exports show, rebuilt from small invented inputs.

Each test builds the few rows a behaviour needs and checks the exact value
or layout the exports carry: unrounded scaling, a running total that
starts before the export window, the neighbour repair, shares divided
before scaling to percent, and Totals written newest first.
"""

import datetime as dt
import glob
import os
import re

from aidstats.plans import indicators, rejections
from aidstats.sources.sinks import write_csv_export
from aidstats.sources.tables import TABLE_SCHEMAS


def feed(spark, indicator_id, values):
    """One publication of an invented monthly series: ``values`` is [(yyyy-mm, value)]."""
    published = dt.datetime(2024, 1, 1)
    rows = [("HRA", indicator_id, "Made-up indicator", "Made-up description",
             f"{month}-01T00:00:00.000", value, None, published) for month, value in values]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["indicator_values"])


def report(spark, rows):
    """An invented rejection report for one centre: rows are (quarter text, reason, count text)."""
    return spark.createDataFrame(
        [(date, "Made-up Job Center", "Cash Assistance", code, total) for date, code, total in rows],
        TABLE_SCHEMAS["rejection_report"])


def exported_text(df, folder):
    write_csv_export(df, folder)
    return "".join(open(f).read() for f in sorted(glob.glob(os.path.join(folder, "part-*.csv"))))


def by_month(df, col):
    return {r["valuedate"]: r[col] for r in df.collect()}


def test_scaling_is_unrounded(spark, scratch):
    out = indicators.caseload_monthly(feed(spark, indicators.CASELOAD_ID, [("2023-04", 258.6)]))
    assert by_month(out, "acceptedvalue") == {dt.date(2023, 4, 1): 258.6 * 1000}
    assert "258600.00000000003" in exported_text(out, os.path.join(scratch, "caseload"))


def test_running_total_starts_before_the_export_and_stops_at_a_gap(spark):
    out = indicators.applications_monthly(feed(spark, indicators.APPLICATIONS_ID, [
        ("2017-08", 1.0), ("2017-09", 2.0), ("2017-10", 3.0), ("2017-11", None), ("2017-12", 4.0)]))
    totals = by_month(out, "cumulative_apps")
    assert min(totals) == dt.date(2017, 10, 1)
    assert totals[dt.date(2017, 10, 1)] == 6000.0
    assert totals[dt.date(2017, 11, 1)] is None and totals[dt.date(2017, 12, 1)] is None


def test_repair_is_the_mean_of_the_neighbours_and_other_gaps_stay(spark):
    out = indicators.acceptance_rate_monthly(feed(spark, indicators.ACCEPTANCE_RATE_ID, [
        ("2022-08", 43.1), ("2022-09", 12.0), ("2022-10", 42.9), ("2023-01", None)]))
    rates = by_month(out, "acceptedvalue")
    assert rates[dt.date(2022, 9, 1)] == (43.1 + 42.9) / 2
    assert rates[dt.date(2022, 8, 1)] == 43.1 and rates[dt.date(2023, 1, 1)] is None


def test_matrix_shares_divide_before_scaling(spark):
    parsed = rejections.parse_rejections(report(spark, [
        ("7/1/2023-9/30/2023", "Total", "3"), ("7/1/2023-9/30/2023", "E10-Made up reason", "1")]))
    panel, labels = rejections.denial_reason_panel(parsed), rejections.reason_labels(parsed)
    matrix = rejections.denial_reason_matrix(panel, rejections.reason_ranking(panel, labels), labels)
    [row] = matrix.collect()
    # The two orders of operations give different doubles; the export uses the first.
    assert (1.0 / 3.0) * 100.0 != 1.0 * 100.0 / 3.0
    assert row["label"] == "E10 - Made up reason" and row["percent"] == (1.0 / 3.0) * 100.0


def test_totals_are_written_newest_first(spark, scratch):
    parsed = rejections.parse_rejections(report(spark, [
        ("4/1/2023-6/30/2023", "Total", "200"), ("1/1/2023-3/31/2023", "Total", "100"),
        ("7/1/2023-9/30/2023", "Total", "1,300")]))
    out = rejections.quarterly_denial_totals(parsed, programme="Cash Assistance")
    text = exported_text(out, os.path.join(scratch, "totals"))
    assert re.findall(r"\d{4}-\d{2}-\d{2}", text) == ["2023-07-01", "2023-04-01", "2023-01-01"]
    assert "1300.0" in text
