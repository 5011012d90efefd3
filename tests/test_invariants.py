"""Invariants: keyed runs equal separate runs, and hot groups of copies change nothing."""

import os

from pyspark.sql import functions as F

from aidstats.plans import indicators, rejections, state
from aidstats.sources.tables import read_table


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_keyed_run_equals_separate_runs(spark, data_root):
    ind = read_table(spark, os.path.join(data_root, "sf0.01"), "indicator_values")
    both = indicators.applications_monthly(ind, ids=[10775, 4167])
    apart = indicators.applications_monthly(ind, ids=[10775]).unionByName(
        indicators.applications_monthly(ind, ids=[4167]))
    assert rows_of(both) == rows_of(apart)


def test_hot_group_of_copies_changes_nothing(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    ind = read_table(spark, data_dir, "indicator_values")
    report = read_table(spark, data_dir, "rejection_report")
    openings = read_table(spark, data_dir, "case_openings")
    # One row of each table repeated until it makes up about a third of the table.
    def with_hot_copies(df):
        n = df.count()
        hot = df.limit(1).withColumn("_k", F.explode(F.array_repeat(F.lit(1), n // 2))).drop("_k")
        return df.unionByName(hot).repartition(7)
    assert rows_of(indicators.indicator_current_values(with_hot_copies(ind))) == \
        rows_of(indicators.indicator_current_values(ind))
    assert rows_of(rejections.rejection_report_parse(with_hot_copies(report))) == \
        rows_of(rejections.rejection_report_parse(report))
    hot_open = with_hot_copies(openings)
    got = {(r["district"], r["year"], r["month"]): r["total_openings"]
           for r in state.case_openings_monthly(hot_open).collect()}
    want = {(r["district"], r["year"], r["month"]): r["total_openings"]
            for r in state.case_openings_monthly(openings).collect()}
    assert got == want
