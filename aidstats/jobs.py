"""Every analysis as a job over stored tables: ``job(spark, data_dir, **parameters)``.

``data_dir`` holds one Parquet dataset per table (``case_openings``,
``case_closings``, ``case_denials``, ``indicator_values``,
``rejection_report``).  Each job scans what it needs.  Most return a lazy
DataFrame; the exports, the table jobs and the incremental loads write their
output when called and return what they wrote.  Parameters default to
the settings of the regular monthly and quarterly reports.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidstats.plans import combined, exports, indicators, rejections, repairs, restatements, state, suppression, targets, trends
from aidstats.session import new_work_dir
from aidstats.sources.sinks import write_csv_export
from aidstats.sources.tables import Tables, table_path
from aidstats.streaming import arrivals, state_cases
from aidstats.streaming import indicators as indicator_stream
from aidstats.streaming import rejections as rejection_stream


# Written outputs ------------------------------------------------------------

def _written_export(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None,
                    order: list[Column] | None = None) -> DataFrame:
    """Write ``df`` as the CSV export ``name`` and return its typed rows.

    Without ``out_dir`` the export goes to a new folder below the session's
    checkpoint folder.  The result is stored once as Parquet; the CSV and the
    returned rows both come from there, as CSV can't tell an empty text or the
    text ``NA`` from a missing value.
    """
    path = os.path.join(out_dir or new_work_dir(spark, "exports"), name)
    rows = new_work_dir(spark, "export-rows")
    df.write.parquet(rows)
    back = spark.read.schema(df.schema).parquet(rows)
    write_csv_export(back.orderBy(*(order or back.columns)), path)
    return back.orderBy(*order) if order else back


def _written_table(spark: SparkSession, table: DataFrame, quarantine: DataFrame,
                   out_dir: str) -> DataFrame:
    """Write a table and its quarantine as Parquet under ``out_dir``; return the table as written.

    The two writes are independent jobs over the same source and are
    submitted together, so they share the task slots.
    """
    outputs = {"table": table, "quarantine": quarantine}
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        list(pool.map(lambda name: outputs[name].write.mode("overwrite").parquet(
            os.path.join(out_dir, name)), outputs))
    return spark.read.parquet(os.path.join(out_dir, "table"))


# State extracts -------------------------------------------------------------

def _rates(t: Tables) -> DataFrame:
    return state.monthly_approval_rate(t.case_openings, t.case_denials)


def case_openings_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.case_openings_monthly(Tables(spark, data_dir).case_openings)


def case_closings_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.case_closings_monthly(Tables(spark, data_dir).case_closings)


def monthly_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(Tables(spark, data_dir))


def outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.outcome_mix(_rates(Tables(spark, data_dir)))


def denial_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.denial_category_shares(Tables(spark, data_dir).case_denials)


def approval_rate_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.approval_rate_yoy(_rates(Tables(spark, data_dir)))


def denial_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.denial_change_drivers(_rates(Tables(spark, data_dir)))


def state_total_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.state_total_approval_rate(_rates(Tables(spark, data_dir)))


def state_duplicate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return state.state_duplicate_months(t.case_openings, t.case_closings, t.case_denials)


def approval_rate_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    return state.approval_rate_quantiles(_rates(Tables(spark, data_dir)), accuracy)


def denial_categories_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.denial_categories_monthly(Tables(spark, data_dir).case_denials)


def district_cumulative_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.district_cumulative_denials(_rates(Tables(spark, data_dir)))


def district_outcomes_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.district_outcomes_quarterly(_rates(Tables(spark, data_dir)))


def district_case_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return state.district_case_flow(t.case_openings, t.case_closings)


def denial_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    # Read with the columns that the extract has, as a new category is a new column.
    return state.denial_subtotals(spark.read.parquet(table_path(data_dir, "case_denials")))


def approval_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approval_rate_shifts(_rates(Tables(spark, data_dir)))


def state_cases_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored extracts loaded as streams into a new table (see ``aidstats.streaming``)."""
    return state_cases.state_cases_incremental(spark, data_dir)


# Indicator feed -------------------------------------------------------------

def _ind(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).indicator_values


def indicator_current_values(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write the merged current table and the quarantined rows; return the written table."""
    ind = _ind(spark, data_dir)
    return _written_table(spark, indicators.indicator_current_values(ind),
                          indicators.indicator_quarantine(ind),
                          out_dir or new_work_dir(spark, "indicator_current_values"))


def indicator_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicator_quarantine(_ind(spark, data_dir))


def indicator_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feed loaded as a stream into a new current table (see ``aidstats.streaming``)."""
    return indicator_stream.indicator_incremental_upsert(spark, data_dir)


def indicator_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicator_revision_report(_ind(spark, data_dir))


def indicator_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicator_value_history(_ind(spark, data_dir))


def indicator_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicator_catalog(_ind(spark, data_dir))


def indicator_target_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicator_target_gap(_ind(spark, data_dir))


def agency_indicator_scan(spark: SparkSession, data_dir: str, agency: str = "HRA") -> DataFrame:
    return indicators.agency_indicator_scan(_ind(spark, data_dir), agency)


def indicator_rows_limited(spark: SparkSession, data_dir: str,
                           indicator_id: int = indicators.APPLICATIONS_ID,
                           limit: int = 1_000_000) -> DataFrame:
    return indicators.indicator_rows_limited(_ind(spark, data_dir), indicator_id, limit)


def caseload_monthly(spark: SparkSession, data_dir: str, ids=(indicators.CASELOAD_ID,),
                     out_dir: str | None = None) -> DataFrame:
    """Write the caseload export and return it as written."""
    return _written_export(spark, indicators.caseload_monthly(_ind(spark, data_dir), ids),
                           "caseload_monthly", out_dir)


def caseload_yearly_mean(spark: SparkSession, data_dir: str, ids=(indicators.CASELOAD_ID,)) -> DataFrame:
    return indicators.caseload_yearly_mean(_ind(spark, data_dir), ids)


def applications_monthly(spark: SparkSession, data_dir: str,
                         ids=(indicators.APPLICATIONS_ID,), out_dir: str | None = None) -> DataFrame:
    """Write the applications export and return it as written."""
    return _written_export(spark, indicators.applications_monthly(_ind(spark, data_dir), ids),
                           "applications_monthly", out_dir)


def acceptance_rate_monthly(spark: SparkSession, data_dir: str,
                            ids=(indicators.ACCEPTANCE_RATE_ID,),
                            repair_dates=indicators.ACCEPTANCE_REPAIR_DATES,
                            out_dir: str | None = None) -> DataFrame:
    """Write the acceptance-rate export and return it as written."""
    return _written_export(
        spark, indicators.acceptance_rate_monthly(_ind(spark, data_dir), ids, repair_dates),
        "acceptance_rate_monthly", out_dir)


def indicator_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicator_running_total(_ind(spark, data_dir))


def indicator_reporting_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicator_reporting_year_mean(_ind(spark, data_dir))


def indicator_quarterly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicator_quarterly_sum(_ind(spark, data_dir))


def indicator_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicator_quarterly_growth(_ind(spark, data_dir))


def indicator_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.indicator_monthly_change(_ind(spark, data_dir))


def indicator_target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return targets.indicator_target_attainment(t.indicator_values, t.indicator_directions)


def indicator_trend_report(spark: SparkSession, data_dir: str, months: int = 60) -> DataFrame:
    t = Tables(spark, data_dir)
    return trends.indicator_trend_report(t.indicator_values, t.indicator_directions, months)


def indicator_seasonal_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.indicator_seasonal_parts(_ind(spark, data_dir))


def indicator_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.indicator_forecast(_ind(spark, data_dir))


def indicator_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.indicator_forecast_errors(_ind(spark, data_dir))


def figures_restated_since(spark: SparkSession, data_dir: str, day: str = restatements.REPORT_DAY) -> DataFrame:
    return restatements.figures_restated_since(_ind(spark, data_dir), day)


def suspect_indicator_months(spark: SparkSession, data_dir: str, k: float = 8.0) -> DataFrame:
    return repairs.suspect_indicator_months(_ind(spark, data_dir), k)


def publication_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feed watched as a stream (see ``aidstats.streaming``)."""
    return arrivals.publication_arrivals(spark, data_dir)


# Rejection report -----------------------------------------------------------

def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejections.parse_rejections(Tables(spark, data_dir).rejection_report)


def _panel_parts(spark: SparkSession, data_dir: str):
    parsed = _parsed(spark, data_dir)
    return rejections.denial_reason_panel(parsed), rejections.reason_labels(parsed)


def rejection_report_parse(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the typed table and the quarantined rows; return the written table."""
    raw = Tables(spark, data_dir).rejection_report
    return _written_table(spark, rejections.rejection_report_parse(raw),
                          rejections.rejection_quarantine(raw),
                          out_dir or new_work_dir(spark, "rejection_report_parse"))


def rejection_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored report loaded as a stream into a new typed table (see ``aidstats.streaming``)."""
    return rejection_stream.rejection_report_incremental(spark, data_dir)


def rejection_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejections.rejection_quarantine(Tables(spark, data_dir).rejection_report)


def rejection_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejections.rejection_total_reconciliation(_parsed(spark, data_dir))


def quarterly_denial_totals(spark: SparkSession, data_dir: str,
                            since: str = rejections.TOTALS_EXPORT_FROM,
                            programme: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the Totals export, newest quarter first, and return it as written."""
    totals = rejections.quarterly_denial_totals(_parsed(spark, data_dir), since, programme)
    return _written_export(spark, totals, "quarterly_denial_totals", out_dir, exports.file_order("quarterly_denial_totals", totals.columns))


def denial_reason_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejections.denial_reason_panel(_parsed(spark, data_dir))


def reason_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejections.reason_labels(_parsed(spark, data_dir))


def reason_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejections.reason_concentration(_parsed(spark, data_dir))


def reason_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejections.reason_label_history(_parsed(spark, data_dir))


def reason_ranking(spark: SparkSession, data_dir: str,
                   since: str = rejections.RANK_FROM) -> DataFrame:
    panel, labels = _panel_parts(spark, data_dir)
    return rejections.reason_ranking(panel, labels, since)


def top_reason_shares(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    panel, labels = _panel_parts(spark, data_dir)
    return rejections.top_reason_shares(rejections.reason_ranking(panel, labels), k)


def top_reason_history(spark: SparkSession, data_dir: str, k: int = 10,
                       after: str = rejections.HISTORY_AFTER) -> DataFrame:
    panel, labels = _panel_parts(spark, data_dir)
    return rejections.top_reason_history(panel, rejections.reason_ranking(panel, labels), k, after)


def top_reason_trends(spark: SparkSession, data_dir: str, k: int = 8,
                      since: str = rejections.TRENDS_FROM) -> DataFrame:
    panel, labels = _panel_parts(spark, data_dir)
    return rejections.top_reason_trends(panel, rejections.reason_ranking(panel, labels),
                                        labels, k, since)


def reason_highlight(spark: SparkSession, data_dir: str, code: str = rejections.HIGHLIGHT_CODE,
                     since: str = rejections.TRENDS_FROM) -> DataFrame:
    panel, labels = _panel_parts(spark, data_dir)
    return rejections.reason_highlight(panel, labels, code, since)


def _reason_matrix(spark: SparkSession, data_dir: str, k: int, pooled: str) -> DataFrame:
    panel, labels = _panel_parts(spark, data_dir)
    ranking = rejections.reason_ranking(panel, labels)
    return rejections.denial_reason_matrix(panel, ranking, labels, k, pooled=pooled)


def denial_reason_matrix(spark: SparkSession, data_dir: str, k: int = 8,
                         pooled: str = "max", out_dir: str | None = None) -> DataFrame:
    """Write the reason-matrix export and return it as written."""
    return _written_export(spark, _reason_matrix(spark, data_dir, k, pooled),
                           "denial_reason_matrix", out_dir)


def denial_reason_matrix_pooled_sum(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return _reason_matrix(spark, data_dir, k, pooled="sum")


def denial_reason_matrix_wide(spark: SparkSession, data_dir: str, center: str | None = None,
                              programme: str = rejections.CASH_ASSISTANCE,
                              k: int = 8, work_dir: str | None = None) -> DataFrame:
    """The matrix of one centre and programme, one column per label.

    Without ``center`` the centre with the most published rejections in
    ``programme`` is taken (chosen inside the plan).  Only that centre's
    rows build the panel and ranking, which are per centre and programme
    anyway.  The long matrix (quarters by labels of one centre) is written
    once below ``work_dir`` (default: a new folder below the session's
    checkpoint folder), so reading its label list and pivoting it do not
    run the plan over the report twice.
    """
    parsed = _parsed(spark, data_dir)
    labels = rejections.reason_labels(parsed)
    rows = parsed.where(F.col(rejections.PROGRAMME) == F.lit(programme))
    if center is None:
        rows = rows.join(rejections.largest_centre(parsed, programme), "center", "left_semi")
    else:
        rows = rows.where(F.col("center") == F.lit(center))
    panel = rejections.denial_reason_panel(rows)
    long = rejections.denial_reason_matrix(panel, rejections.reason_ranking(panel, labels), labels, k)
    path = os.path.join(work_dir or new_work_dir(spark, "reason_matrix_wide"), "long")
    long.drop("center", rejections.PROGRAMME).write.mode("overwrite").parquet(path)
    return rejections.matrix_wide(spark.read.parquet(path))


def citywide_reason_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejections.citywide_reason_panel(_parsed(spark, data_dir))


def citywide_reason_ranking(spark: SparkSession, data_dir: str,
                            since: str = rejections.RANK_FROM, k: int = 10) -> DataFrame:
    parsed = _parsed(spark, data_dir)
    return rejections.citywide_reason_ranking(rejections.citywide_reason_panel(parsed),
                                              rejections.reason_labels(parsed), since, k)


def citywide_reason_matrix(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    parsed = _parsed(spark, data_dir)
    return rejections.citywide_reason_matrix(rejections.citywide_reason_panel(parsed),
                                             rejections.reason_labels(parsed), k)


def center_denial_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejections.center_denial_growth(_parsed(spark, data_dir))


def citywide_denial_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejections.citywide_denial_totals(_parsed(spark, data_dir))


def programme_rejection_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejections.programme_rejection_mix(_parsed(spark, data_dir))


def quarterly_top_reasons(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    panel, labels = _panel_parts(spark, data_dir)
    return rejections.quarterly_top_reasons(panel, labels, k)


def suppressed_count_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppression.suppressed_count_estimates(Tables(spark, data_dir).rejection_report)


# Several sources ---------------------------------------------------------------

def applications_vs_denials(spark: SparkSession, data_dir: str,
                            app_id: int = indicators.APPLICATIONS_ID) -> DataFrame:
    return combined.applications_vs_denials(_ind(spark, data_dir), _parsed(spark, data_dir), app_id)


def approval_rate_comparison(spark: SparkSession, data_dir: str, rate_id: int = indicators.ACCEPTANCE_RATE_ID,
                             district: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return combined.approval_rate_comparison(_rates(t), t.indicator_values, rate_id, district)


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return repairs.series_gap_report(t.case_openings, t.case_closings, t.case_denials, t.indicator_values)


def export_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five published exports and return one row per export with its row count.

    Without ``out_dir`` the exports go to a new folder below the session's
    checkpoint folder.
    """
    t = Tables(spark, data_dir)
    out_dir = out_dir or new_work_dir(spark, "exports")
    return exports.write_exports(spark, exports.published_exports(t.indicator_values,
                                                                  t.rejection_report), out_dir)
