"""Operators on small invented tables: column selection, joins, reshaping, ranking, sources."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aidstats import jobs
from aidstats.operators import (
    join_null_safe,
    mark_membership,
    pivot_labels,
    select_by_prefix,
    select_positional,
    top_k,
    unpivot_measures,
)
from aidstats.plans import rejections, state
from aidstats.sources.tables import TABLE_SCHEMAS, read_table, scan_limited


def test_column_selection(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "district string, TA_a int, ta_b int, fa_c int, sna_d int")
    assert select_by_prefix(df, "ta_").columns == ["TA_a", "ta_b"]
    assert select_by_prefix(df, "fa", "sna", drop=True).columns == ["district", "TA_a", "ta_b"]
    assert select_positional(df, 2, 3).columns == ["TA_a", "ta_b"]
    with pytest.raises(IndexError):
        select_positional(df, 4, 9)


def test_null_keys_match_in_null_safe_join(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("b", 20)], "k string, y int")
    rows = join_null_safe(left, right, ["k"], "left").orderBy("x").collect()
    assert [(r["k"], r["x"], r["y"]) for r in rows] == [(None, 1, 10), ("a", 2, None)]


def test_membership_keeps_every_row(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",)], "code string")
    top = spark.createDataFrame([("b",), ("b",)], "code string")
    flags = sorted((r["code"], r["_in"]) for r in mark_membership(df, top, ["code"], "_in").collect())
    assert flags == [("a", False), ("b", True), ("b", True)]


def test_unpivot_keeps_nulls_and_pivot_takes_labels(spark):
    df = spark.createDataFrame([("q1", 1.0, None)], "q string, `A.b - c` double, other double")
    long = unpivot_measures(df, ["q"], ["A.b - c", "other"], "label", "v")
    assert long.count() == 2
    wide = pivot_labels(long, ["q"], "label", "v", ["A.b - c", "other", "absent"])
    row = wide.select(F.col("`A.b - c`"), "other", "absent").collect()[0]
    assert (row[0], row[1], row[2]) == (1.0, None, None)


def test_top_k_cuts_ties_in_order(spark):
    df = spark.createDataFrame([("g", "B", 5.0), ("g", "A", 5.0), ("g", "C", 9.0), ("h", "Z", 1.0)],
                               "g string, code string, total double")
    top = top_k(df, ["g"], [F.desc("total"), F.asc("code")], 2).orderBy("g", "rank").collect()
    assert [(r["g"], r["code"], r["rank"]) for r in top] == [("g", "C", 1), ("g", "A", 2), ("h", "Z", 1)]


def test_row_cap_keeps_whole_reads_below_it(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    ind = read_table(spark, data_dir, "indicator_values")
    all_rows = ind.where("id = 10775").count()
    assert jobs.indicator_rows_limited(spark, data_dir).count() == all_rows
    assert jobs.indicator_rows_limited(spark, data_dir, limit=5).count() == min(5, all_rows)
    assert scan_limited(ind, None, ["id"]).count() == ind.count()


def test_quantiles_are_values_within_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rates = jobs.monthly_approval_rate(spark, data_dir)
    got = {r["date"]: r for r in state.approval_rate_quantiles(rates).collect()}
    by_month = {}
    for r in rates.where("approval_rate is not null").collect():
        by_month.setdefault(r["date"], []).append(r["approval_rate"])
    assert set(got) == set(by_month)
    for date, values in by_month.items():
        values.sort()
        n, row = len(values), got[date]
        assert row["districts"] == n and row["p10"] <= row["p50"] <= row["p90"]
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert row[col] in values
            ranks = [i for i, v in enumerate(values) if v == row[col]]
            assert min(abs(i + 1 - q * n) for i in ranks) <= 0.01 * n + 1


def test_rejection_quarantine_holds_unreadable_quarters(spark):
    raw = spark.createDataFrame([
        ("7/1/2023-9/30/2023", "Alder Job Center", "Cash Assistance", "Total", "5"),
        ("Q3 2023", "Alder Job Center", "Cash Assistance", "Total", "5"),
        ("Q3 2023", "Alder Job Center", "Cash Assistance", "Total", "5"),
        ("", "Alder Job Center", "Cash Assistance", "A1-x", "1"),
    ], TABLE_SCHEMAS["rejection_report"])
    assert rejections.rejection_quarantine(raw).count() == 2
    (typed,) = rejections.parse_rejections(raw).collect()
    assert typed["quarter_start_date"] == dt.date(2023, 7, 1)
