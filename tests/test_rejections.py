"""Rejection-report analyses on a small invented report (two quarters, one centre)."""

import math

import pytest
from pyspark.sql import functions as F

from aidstats.plans import rejections as R
from aidstats.sources.tables import TABLE_SCHEMAS

APRIL, JULY = "4/1/2023-6/30/2023", "7/1/2023-9/30/2023 "


def report(spark, rows, center="Alder Job Center", programme="Cash Assistance"):
    return spark.createDataFrame([(date, center, programme, code, total) for date, code, total in rows],
                                 TABLE_SCHEMAS["rejection_report"])


@pytest.fixture()
def raw(spark):
    return report(spark, [
        (APRIL, "Total", "2,000"), (JULY, "Total", "4,000"),
        (APRIL, "K1-Old label", "1,000"), (JULY, "K1-New label", "2,400"),
        (APRIL, "K2-Non-compliance", "*"), (JULY, "K2-Non-compliance", "800"),
        (APRIL, "K3-Gamma", "400"), (JULY, "K3-Gamma", "400"),
        (APRIL, "K4-Delta", "200"), (JULY, "K4-Delta", "200"),
        (JULY, "K4-Delta", "200"),                                    # exact copy
    ])


@pytest.fixture()
def parts(raw):
    parsed = R.parse_rejections(raw)
    panel = R.denial_reason_panel(parsed)
    labels = R.reason_labels(parsed)
    return parsed, panel, labels, R.reason_ranking(panel, labels, since="2023-07-01")


def test_parse_reads_copies_once(parts):
    parsed = parts[0]
    assert parsed.count() == 10
    k2 = {r["quarter_start_date"].month: r for r in parsed.where("code = 'K2'").collect()}
    assert k2[4]["count"] is None and k2[4]["suppressed"] is True and k2[7]["count"] == 800.0


def test_panel_shares_and_changes(parts):
    panel = {(r["code"], r["quarter_start_date"].month): r for r in parts[1].collect()}
    k1, k2 = panel[("K1", 7)], panel[("K2", 7)]
    assert k1["proportion_rejections"] == 0.6 and k1["change_denials"] == 1400.0
    assert math.isclose(k1["per_change_denials"], 1.4) and math.isclose(k1["pp_change_denials"], 0.1)
    assert k2["proportion_rejections"] == 0.2 and k2["change_denials"] == 800.0
    assert k2["per_change_denials"] is None and math.isclose(k2["pp_change_denials"], 0.2)
    assert panel[("K2", 4)]["count"] == 0.0


def test_newest_labels(parts):
    labels = {r["code"]: r["description"] for r in parts[2].collect()}
    assert labels["K1"] == "New label" and labels["K2"] == "Non"


def test_top_shares_use_the_top_k_only(parts):
    shares = {r["code"]: r["percent"] for r in R.top_reason_shares(parts[3], k=2).collect()}
    assert shares == {"K1": 75.0, "K2": 25.0}


@pytest.mark.parametrize("pooled,april,july", [("max", 20.0, 10.0), ("sum", 30.0, 15.0)])
def test_reason_matrix_pooling(parts, pooled, april, july):
    _, panel, labels, ranking = parts
    m = R.denial_reason_matrix(panel, ranking, labels, k=2, since="2023-01-01",
                               export_from="2023-01-01", pooled=pooled).collect()
    cell = {(r["label"], r["quarter_start_date"].month): r["percent"] for r in m}
    assert cell[("K1 - New label", 4)] == 50.0 and cell[("K1 - New label", 7)] == 60.0
    assert ("K2 - Non", 4) not in cell and math.isclose(cell[("K2 - Non", 7)], 20.0)
    assert math.isclose(cell[("All Other Reasons", 4)], april)
    assert math.isclose(cell[("All Other Reasons", 7)], july)


def test_wide_matrix_columns(spark, parts):
    _, panel, labels, ranking = parts
    long = R.denial_reason_matrix(panel, ranking, labels, k=2, since="2023-01-01", export_from="2023-01-01")
    wide = R.matrix_wide(long.drop("center", R.PROGRAMME))
    assert wide.columns == ["quarter_start_date", "All Other Reasons", "K1 - New label", "K2 - Non"]
    assert wide.count() == 2


def test_rank_ties_fall_in_code_order(spark):
    raw = report(spark, [(JULY, "Total", "30"), (JULY, "B-x", "10"), (JULY, "A-y", "10"), (JULY, "C-z", "10")])
    parsed = R.parse_rejections(raw)
    ranking = R.reason_ranking(R.denial_reason_panel(parsed), R.reason_labels(parsed))
    assert [r["code"] for r in ranking.orderBy("rank").collect()] == ["A", "B", "C"]


def test_reconciliation_and_label_history(spark):
    raw = report(spark, [
        ("1/1/2023-3/31/2023", "Total", "50"), ("1/1/2023-3/31/2023", "A1-One", "30"),
        ("1/1/2023-3/31/2023", "A2-Two", "*"),
        ("4/1/2023-6/30/2023", "Total", "20"), ("4/1/2023-6/30/2023", "A1-One", "30"),
        ("7/1/2023-9/30/2023", "A1-Uno", "5"), ("10/1/2023-12/31/2023", "A1-One", "5"),
    ])
    parsed = R.parse_rejections(raw)
    rec = {r["quarter_start_date"].month: r for r in R.rejection_total_reconciliation(parsed).collect()}
    assert (rec[1]["detail_sum"], rec[1]["details"], rec[1]["unreadable"], rec[1]["gap"], rec[1]["consistent"]) \
        == (30.0, 2, 1, 20.0, True)
    assert rec[4]["consistent"] is False and rec[7]["total"] is None and rec[7]["consistent"] is None
    runs = [(r["description"], r["valid_from"].month, r["valid_to"].month, r["current"])
            for r in R.reason_label_history(parsed).where("code = 'A1'").orderBy("valid_from").collect()]
    assert runs == [("One", 1, 4, False), ("Uno", 7, 7, False), ("One", 10, 10, True)]


def test_reason_concentration(spark, raw):
    out = {r["quarter_start_date"].month: r for r in R.reason_concentration(R.parse_rejections(raw)).collect()}
    april, july = out[4], out[7]
    # April: 1000, suppressed (0), 400, 200; July: 2400, 800, 400, 200 (its copy read once).
    assert april["reasons"] == 3 and april["detail_total"] == 1600.0
    assert math.isclose(april["hhi"], (1000**2 + 400**2 + 200**2) / 1600**2)
    assert math.isclose(april["effective_reasons"], 1600**2 / (1000**2 + 400**2 + 200**2))
    assert math.isclose(april["top_share"], 0.625)
    assert july["reasons"] == 4 and july["detail_total"] == 3800.0
    assert math.isclose(july["hhi"], (2400**2 + 800**2 + 400**2 + 200**2) / 3800**2)


def test_reason_concentration_merges_codes_and_empty_quarters(spark):
    parsed = R.parse_rejections(report(spark, [
        (APRIL, "Total", "300"),
        (APRIL, "K5-First wording", "100"), (APRIL, "K5-Second wording", "100"),
        (APRIL, "K6-Other", "100"),
        (JULY, "Total", "*"), (JULY, "K5-First wording", "*"), (JULY, "K6-Other", "0"),
    ]))
    out = {r["quarter_start_date"].month: r for r in R.reason_concentration(parsed).collect()}
    assert out[4]["reasons"] == 2 and math.isclose(out[4]["hhi"], (200**2 + 100**2) / 300**2)
    assert out[7]["reasons"] == 0 and out[7]["detail_total"] == 0.0
    assert out[7]["hhi"] is None and out[7]["effective_reasons"] is None and out[7]["top_share"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wide_matrix_job_equals_full_matrix_of_its_centre(spark, data_root, folder):
    import os
    from aidstats import jobs
    from aidstats.sources.tables import read_table
    data_dir = os.path.join(data_root, folder)
    parsed = R.parse_rejections(read_table(spark, data_dir, "rejection_report"))
    panel, labels = R.denial_reason_panel(parsed), R.reason_labels(parsed)
    full = R.denial_reason_matrix(panel, R.reason_ranking(panel, labels), labels)
    [centre] = [r["center"] for r in R.largest_centre(parsed, R.CASH_ASSISTANCE).collect()]
    expected = R.matrix_wide(full.where((F.col("center") == centre)
                                        & (F.col(R.PROGRAMME) == R.CASH_ASSISTANCE))
                             .drop("center", R.PROGRAMME))
    got = jobs.denial_reason_matrix_wide(spark, data_dir)
    assert got.columns == expected.columns
    assert got.count() == expected.count() and not got.exceptAll(expected).count()
