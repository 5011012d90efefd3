"""Physical plans: no Python evaluation, filters pushed to the scan, unused columns pruned."""

import inspect
import os

import pytest

from aidstats import jobs
from aidstats.plans import exports, indicators, rejections
from aidstats.sources.tables import Tables

SKIP = {"export_reports", "indicator_incremental_upsert", "rejection_report_incremental",
        "state_cases_incremental", "publication_arrivals"}
#: Divides whole series by dynamic programming, which no built-in expresses.
GROUPED_PYTHON = {"approval_rate_shifts"}
NAMES = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
         if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in SKIP]
EXPORTS = {"caseload_monthly", "applications_monthly", "acceptance_rate_monthly",
           "quarterly_denial_totals", "denial_reason_matrix"}


def planned(spark, name, data_dir):
    """The lazy plan of a job; jobs that write their result are planned without writing."""
    t = Tables(spark, data_dir)
    if name in EXPORTS:
        return exports.published_exports(t.indicator_values, t.rejection_report)[name]
    if name == "indicator_current_values":
        return indicators.indicator_current_values(t.indicator_values)
    if name == "rejection_report_parse":
        return rejections.rejection_report_parse(t.rejection_report)
    return getattr(jobs, name)(spark, data_dir)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(NAMES) - GROUPED_PYTHON))
def test_no_python_evaluation(spark, data_root, name):
    text = plan_text(planned(spark, name, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_series_filter_reaches_the_scan(spark, data_root):
    text = plan_text(planned(spark, "caseload_monthly", os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,4167)]" in text
    assert "description" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_agency_filter_reaches_the_scan(spark, data_root):
    text = plan_text(jobs.agency_indicator_scan(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(agency,HRA)" in text


def test_state_join_reuses_aggregate_partitioning(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.monthly_approval_rate(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One shuffle per side (for its aggregate); the join adds none.
    assert text.count("Exchange hashpartitioning") == 2


def test_panel_shuffles(spark, data_root):
    text = plan_text(jobs.denial_reason_panel(spark, os.path.join(data_root, "sf0.001")))
    # Copies dropped (after a map-side partial step), the quarter's Total, then changes per reason.
    assert text.count("Exchange hashpartitioning") == 3


def test_merges_reduce_before_the_shuffle(spark, data_root):
    for name in ("indicator_current_values", "indicator_running_total", "indicator_revision_report",
                 "rejection_report_parse", "monthly_approval_rate"):
        text = plan_text(planned(spark, name, os.path.join(data_root, "sf0.001")))
        below_first_shuffle = text[text.rfind("Exchange hashpartitioning"):]
        assert "Aggregate" in below_first_shuffle, name


@pytest.mark.parametrize("name", NAMES)
def test_no_single_partition_step(spark, data_root, name):
    # No global window or sort funnels all rows into one task; row caps and
    # top-k picks are per-task top-n steps merged at the end.
    text = plan_text(planned(spark, name, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in text
    assert not [line for line in text.splitlines() if "Window [" in line and "], []," in line]
