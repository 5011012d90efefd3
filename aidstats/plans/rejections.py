"""Quarterly rejection report by intake centre, programme and reason.

The report is published as text: the quarter as ``M/d/yyyy-M/d/yyyy``, the
reason as ``CODE-description`` (or ``Total``), the count with thousands
commas and ``*`` for a suppressed small count.  :func:`parse_rejections`
types it once; every other analysis starts from the typed rows.

Partitioning: copies are dropped on the raw text columns by a hash
aggregate that first reduces them on the map side, so a row repeated many
times never reaches one task whole.  Totals, rankings and label lookups are aggregates with map-side
partial steps; the small results (Totals per quarter, labels per code,
top-k key sets) are joined without hints, and adaptive execution
broadcasts them when their measured size allows.  Per-reason changes are
windows over one code's quarters of one centre and programme.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidstats.functions.dates import date_literal, parse_month_day_year
from aidstats.functions.numbers import ratio
from aidstats.functions.text import count_from_text, label_part, split_piece
from aidstats.operators.aggregates import strict_sum
from aidstats.operators.joins import mark_membership
from aidstats.operators.ranking import percent_of_total, rank_within, top_k
from aidstats.operators.reshape import pivot_labels
from aidstats.operators.series import growth_measures, series_window

PROGRAMME = "type_of_government_assistance"
CENTRE_KEYS = ("center", PROGRAMME)
QUARTER_KEYS = ("center", PROGRAMME, "quarter_start_date")
RAW_COLUMNS = ("date", "center", PROGRAMME, "nys_wms_rejection_code", "total")
TOTAL_CODE = "Total"
POOLED_LABEL = "All Other Reasons"
CASH_ASSISTANCE = "Cash Assistance"

RANK_FROM = "2023-07-01"
HISTORY_AFTER = "2022-01-01"
TRENDS_FROM = "2020-01-01"
MATRIX_FROM = "2019-07-01"
MATRIX_EXPORT_FROM = "2019-10-01"
TOTALS_EXPORT_FROM = "2017-10-01"
HIGHLIGHT_CODE = "E10"

# Published reason descriptions and the short names the reason matrix shows
# for them, tested in this order before the code rules below.
DESCRIPTION_RELABELS = (
    ("Case Closed/Rejected For Emergency Assistance", "Ineligible for Emergency Assistance"),
    ("Failure to Keep/Complete Interview: No Schedule Appointment", "Failure to Complete Interview"),
    ("Excess Unearned Income Ineligible Budget Required", "Excess Unearned Income"),
    ("Excess Earned income", "Excess Earned Income"),
)
# Reason codes that the reason matrix always names, with their labels.
CODE_RELABELS = (
    ("M66", "M66 - Receiving Assistance on Another Case"),
    ("M67", "M67 - Part of Another Pending Application"),
)

PARSED_COLUMNS = ("center", PROGRAMME, "quarter_start_date", "quarter_end_date", "code",
                  "description", "is_total", "count", "suppressed")
PANEL_COLUMNS = ("center", PROGRAMME, "quarter_start_date", "code", "description", "count",
                 "total", "proportion_rejections", "change_denials", "per_change_denials",
                 "pp_change_denials")


def _typed(raw: DataFrame) -> DataFrame:
    code_text = F.col("nys_wms_rejection_code")
    code = split_piece(code_text, 0)
    return raw.select(
        *RAW_COLUMNS,
        parse_month_day_year(split_piece("date", 0)).alias("quarter_start_date"),
        parse_month_day_year(split_piece("date", 1)).alias("quarter_end_date"),
        code.alias("code"),
        label_part(code_text).alias("description"),
        (code == F.lit(TOTAL_CODE)).alias("is_total"),
        count_from_text("total").alias("count"),
        F.col("total").contains("*").alias("suppressed"))


def typed_copies_once(raw: DataFrame) -> DataFrame:
    """The typed rows of :func:`parse_rejections` beside the published texts they were read from."""
    return _typed(raw.select(*RAW_COLUMNS).distinct()).where(F.col("quarter_start_date").isNotNull())


def parse_rejections(raw: DataFrame) -> DataFrame:
    """Typed report rows, exact copies read once, rows with an unreadable quarter set aside.

    The date is split at its first ``-`` and each part read as ``M/d/yyyy``;
    the code is the text before the first ``-`` of the reason, the
    description the text up to the next one.  The count drops only its
    first ``*`` or ``,``, so ``1,031`` reads as 1031 while ``*`` and
    ``1,234*`` are unreadable (null).
    """
    return typed_copies_once(raw).select(*PARSED_COLUMNS)


def rejection_quarantine(raw: DataFrame) -> DataFrame:
    """Report rows whose quarter start cannot be read, as published (copies once)."""
    return (_typed(raw).where(F.col("quarter_start_date").isNull())
            .select(*RAW_COLUMNS).dropDuplicates())


def rejection_report_parse(raw: DataFrame) -> DataFrame:
    """The typed rejection table."""
    return parse_rejections(raw)


def quarter_totals(parsed: DataFrame) -> DataFrame:
    """The published Total of each centre, programme and quarter (null when unreadable)."""
    return (parsed.where(F.col("is_total"))
            .groupBy(*QUARTER_KEYS)
            .agg(F.max("count").alias("total")))


def denial_reason_panel(parsed: DataFrame) -> DataFrame:
    """Per centre, programme, quarter and reason: count, share of the Total, changes.

    The quarter's Total is attached with a window over the rows of one
    centre, programme and quarter (copies are already gone, and a quarter
    holds at most one row per reason code); changes compare with the
    reason's previous present quarter of the same centre and programme.
    """
    in_quarter = Window.partitionBy(*QUARTER_KEYS)
    rows = parsed.withColumn("total", F.max(F.when(F.col("is_total"), F.col("count"))).over(in_quarter))
    detail = (rows.where(~F.col("is_total"))
              .withColumn("count", F.coalesce(F.col("count"), F.lit(0.0)))
              .withColumn("proportion_rejections", ratio("count", "total")))
    return _with_changes(detail, [*CENTRE_KEYS, "code"]).select(*PANEL_COLUMNS)


def reason_concentration(parsed: DataFrame) -> DataFrame:
    """How concentrated each centre's rejections are on few reasons, per programme and quarter.

    Detail counts (unreadable ones as 0) are first summed per reason code,
    then per quarter: ``reasons`` with a positive count, their sum
    ``detail_total``, the Herfindahl index ``hhi`` (sum of squared shares of
    that sum, 1 when one reason holds all), ``effective_reasons`` (1 / hhi)
    and the leading reason's share ``top_share``.  The ratios are null for a
    quarter whose detail sums to 0.  Both steps are aggregates with map-side
    partial steps, so no quarter's reasons are collected in one place.
    """
    per_code = (parsed.where(~F.col("is_total"))
                .groupBy(*QUARTER_KEYS, "code")
                .agg(F.sum(F.coalesce(F.col("count"), F.lit(0.0))).alias("count")))
    c = F.col("count")
    out = (per_code.groupBy(*QUARTER_KEYS)
           .agg(F.count(F.when(c > 0, F.lit(1))).alias("reasons"),
                F.sum(c).alias("detail_total"),
                F.sum(c * c).alias("_sq"),
                F.max(c).alias("_top")))
    hhi = ratio(F.col("_sq"), F.col("detail_total") * F.col("detail_total"))
    return out.select(*QUARTER_KEYS, "reasons", "detail_total", hhi.alias("hhi"),
                      ratio(F.lit(1.0), hhi).alias("effective_reasons"),
                      ratio("_top", "detail_total").alias("top_share"))


def _with_changes(detail: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("quarter_start_date"),
        *([F.asc_nulls_first("description")] if "description" in detail.columns else []),
        F.asc_nulls_first("count"))
    prev_count = F.lag("count", 1).over(w)
    prev_share = F.lag("proportion_rejections", 1).over(w)
    change = F.col("count") - prev_count
    return detail.withColumns({
        "change_denials": change,
        "per_change_denials": ratio(change, prev_count),
        "pp_change_denials": F.col("proportion_rejections") - prev_share})


def reason_labels(parsed: DataFrame) -> DataFrame:
    """Newest description of every reason code over all centres and programmes.

    The description of the code's latest quarter; where that quarter shows
    several, the greatest non-null one.  One aggregate of a (quarter,
    description) pair, reduced on the map side before the shuffle.
    """
    return (parsed.where(~F.col("is_total"))
            .groupBy("code")
            .agg(F.max(F.struct("quarter_start_date", "description")).alias("_n"))
            .select("code", F.col("_n.description").alias("description")))


def reason_label_history(parsed: DataFrame) -> DataFrame:
    """Runs of each code's description over its present quarters."""
    per_quarter = (parsed.where(~F.col("is_total"))
                   .groupBy("code", "quarter_start_date")
                   .agg(F.max("description").alias("description")))
    w = series_window(["code"], "quarter_start_date")
    prev = F.lag("description", 1).over(w)
    starts = F.when(F.row_number().over(w) == 1, F.lit(1)) \
              .when(~prev.eqNullSafe(F.col("description")), F.lit(1)).otherwise(F.lit(0))
    runs = (per_quarter.withColumn("_start", starts)
            .withColumn("_run", F.sum("_start").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    out = (runs.groupBy("code", "_run")
           .agg(F.max("description").alias("description"),
                F.min("quarter_start_date").alias("valid_from"),
                F.max("quarter_start_date").alias("valid_to")))
    latest = F.max("valid_to").over(Window.partitionBy("code"))
    return out.select("code", "description", "valid_from", "valid_to",
                      (F.col("valid_to") == latest).alias("current"))


def _relabel(top_flag: str) -> Column:
    code, d = F.col("code"), F.col("description")
    label = None
    for description, short in DESCRIPTION_RELABELS:
        test, value = d == F.lit(description), F.concat(code, F.lit(" - " + short))
        label = F.when(test, value) if label is None else label.when(test, value)
    for code_value, full in CODE_RELABELS:
        label = label.when(code == F.lit(code_value), F.lit(full))
    label = label.when(F.col(top_flag), F.concat(code, F.lit(" - "), F.coalesce(d, F.lit("NA"))))
    return label.otherwise(F.lit(POOLED_LABEL))


def _ranked(totals: DataFrame, labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (totals.join(labels, "code", "left")
            .withColumn("rank", rank_within(keys, [F.desc_nulls_last("total"), F.asc("code")])))


def reason_ranking(panel: DataFrame, labels: DataFrame, since: str | dt.date = RANK_FROM) -> DataFrame:
    """Codes ranked by their summed count since ``since``, per centre and programme."""
    totals = (panel.where(F.col("quarter_start_date") >= date_literal(since))
              .groupBy(*CENTRE_KEYS, "code").agg(F.sum("count").alias("total")))
    return (_ranked(totals, labels, CENTRE_KEYS)
            .select(*CENTRE_KEYS, "code", "total", "description", "rank"))


def top_reason_shares(ranking: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading codes per centre and programme, each as a percent of those ``k``."""
    top = ranking.where(F.col("rank") <= k)
    return (top.withColumn("percent", percent_of_total("total", CENTRE_KEYS))
            .select(*CENTRE_KEYS, "rank", "code", "total", "description", "percent"))


def _top_codes(ranking: DataFrame, k: int, keys: Sequence[str]) -> DataFrame:
    return ranking.where(F.col("rank") <= k).select(*keys, "code")


def top_reason_history(panel: DataFrame, ranking: DataFrame, k: int = 10,
                       after: str | dt.date = HISTORY_AFTER) -> DataFrame:
    """Panel rows of each centre's ``k`` leading codes, strictly after ``after``."""
    return (panel.where(F.col("quarter_start_date") > date_literal(after))
            .join(_top_codes(ranking, k, CENTRE_KEYS), [*CENTRE_KEYS, "code"], "left_semi")
            .select(*PANEL_COLUMNS))


def top_reason_trends(panel: DataFrame, ranking: DataFrame, labels: DataFrame, k: int = 8,
                      since: str | dt.date = TRENDS_FROM) -> DataFrame:
    """Quarterly shares of each centre's ``k`` leading codes under their newest labels."""
    rows = (panel.where(F.col("quarter_start_date") >= date_literal(since))
            .join(_top_codes(ranking, k, CENTRE_KEYS), [*CENTRE_KEYS, "code"], "left_semi")
            .drop("description").join(labels, "code", "left"))
    return rows.select(*CENTRE_KEYS, "quarter_start_date", "code", "description",
                       "proportion_rejections")


def reason_highlight(panel: DataFrame, labels: DataFrame, code: str = HIGHLIGHT_CODE,
                     since: str | dt.date = TRENDS_FROM) -> DataFrame:
    """Every code's quarterly share since ``since``, with ``code`` marked blue and the rest gray."""
    rows = (panel.where(F.col("quarter_start_date") >= date_literal(since))
            .drop("description").join(labels, "code", "left"))
    color = F.when(F.col("code") == F.lit(code), F.lit("blue")).otherwise(F.lit("gray"))
    return rows.select(*CENTRE_KEYS, "quarter_start_date", "code", "description", "count",
                       "proportion_rejections", color.alias("color"))


def _matrix(panel: DataFrame, top: DataFrame, labels: DataFrame, keys: Sequence[str],
            since: str | dt.date, export_from: str | dt.date, pooled: str) -> DataFrame:
    rows = (panel.where(F.col("quarter_start_date") >= date_literal(since))
            .select(*keys, "quarter_start_date", "code", "proportion_rejections", "count")
            .join(labels, "code", "left"))
    rows = mark_membership(rows, top, [*keys, "code"], "_top")
    rows = (rows.withColumn("label", _relabel("_top"))
            .where(F.col("proportion_rejections") != F.lit(0.0)))
    p, c = F.col("proportion_rejections"), F.col("count")
    if pooled == "max":
        share, count = F.max(p), F.max(c)
    elif pooled == "sum":
        pooled_row = F.col("label") == F.lit(POOLED_LABEL)
        share = F.when(pooled_row, F.sum(p)).otherwise(F.max(p))
        count = F.when(pooled_row, F.sum(c)).otherwise(F.max(c))
    else:
        raise ValueError(f"pooled must be 'max' or 'sum', not {pooled!r}")
    return (rows.where(F.col("quarter_start_date") >= date_literal(export_from))
            .groupBy(*keys, "quarter_start_date", "label")
            .agg((share * F.lit(100.0)).alias("percent"), count.alias("count")))


def denial_reason_matrix(panel: DataFrame, ranking: DataFrame, labels: DataFrame, k: int = 8,
                         since: str | dt.date = MATRIX_FROM,
                         export_from: str | dt.date = MATRIX_EXPORT_FROM,
                         pooled: str = "max") -> DataFrame:
    """Quarter-by-reason shares in percent per centre and programme, in long form.

    The ``k`` leading codes and a few always-named reasons keep their own
    label; the rest are pooled as 'All Other Reasons', whose share is the
    largest of the pooled shares (``pooled='max'``, the default) or their
    sum (``pooled='sum'``).
    """
    top = _top_codes(ranking, k, CENTRE_KEYS)
    return (_matrix(panel, top, labels, CENTRE_KEYS, since, export_from, pooled)
            .select(*CENTRE_KEYS, "quarter_start_date", "label", "percent", "count"))


def matrix_wide(matrix: DataFrame, labels: Sequence[str] | None = None) -> DataFrame:
    """One centre and programme's matrix with one column per label, quarters as rows.

    Without ``labels`` the distinct labels are read from ``matrix`` (they
    are bounded by the leading codes plus the named reasons) and sorted.
    """
    if labels is None:
        labels = sorted(r[0] for r in matrix.select("label").distinct().collect())
    return (pivot_labels(matrix, ["quarter_start_date"], "label", "percent", labels)
            .orderBy("quarter_start_date"))


def largest_centre(parsed: DataFrame, programme: str) -> DataFrame:
    """One-row DataFrame naming the centre with the largest summed Total in ``programme``.

    Ties go to the first centre name.  It stays a DataFrame so the choice is
    made inside the plan rather than on the driver.
    """
    return (quarter_totals(parsed).where(F.col(PROGRAMME) == F.lit(programme))
            .groupBy("center").agg(F.sum("total").alias("_t"))
            .orderBy(F.desc_nulls_last("_t"), F.asc("center")).limit(1).select("center"))


def citywide_reason_panel(parsed: DataFrame) -> DataFrame:
    """All centres together per programme: each code's count, share of the summed Totals, changes."""
    detail = (parsed.where(~F.col("is_total"))
              .groupBy(PROGRAMME, "quarter_start_date", "code")
              .agg(F.sum(F.coalesce(F.col("count"), F.lit(0.0))).alias("count")))
    totals = (parsed.where(F.col("is_total"))
              .groupBy(PROGRAMME, "quarter_start_date")
              .agg(strict_sum("count").alias("total")))
    rows = (detail.join(totals, [PROGRAMME, "quarter_start_date"], "left")
            .withColumn("proportion_rejections", ratio("count", "total")))
    return (_with_changes(rows, [PROGRAMME, "code"])
            .select(PROGRAMME, "quarter_start_date", "code", "count", "total",
                    "proportion_rejections", "change_denials", "per_change_denials",
                    "pp_change_denials"))


def _citywide_totals_since(city_panel: DataFrame, since: str | dt.date) -> DataFrame:
    return (city_panel.where(F.col("quarter_start_date") >= date_literal(since))
            .groupBy(PROGRAMME, "code").agg(F.sum("count").alias("total")))


def citywide_reason_ranking(city_panel: DataFrame, labels: DataFrame,
                            since: str | dt.date = RANK_FROM, k: int = 10) -> DataFrame:
    """Codes ranked by citywide count since ``since`` per programme, with top-``k`` shares."""
    ranked = _ranked(_citywide_totals_since(city_panel, since), labels, [PROGRAMME])
    in_top = F.col("rank") <= k
    top_sum = F.sum(F.when(in_top, F.col("total"))).over(Window.partitionBy(PROGRAMME))
    top_percent = F.when(in_top, ratio("total", top_sum) * F.lit(100.0))
    return ranked.select(PROGRAMME, "code", "total", "description", "rank",
                         top_percent.alias("top_percent"))


def citywide_reason_matrix(city_panel: DataFrame, labels: DataFrame, k: int = 8,
                           rank_from: str | dt.date = RANK_FROM,
                           since: str | dt.date = MATRIX_FROM,
                           export_from: str | dt.date = MATRIX_EXPORT_FROM,
                           pooled: str = "max") -> DataFrame:
    """The reason matrix of all centres together, per programme."""
    ranked = _ranked(_citywide_totals_since(city_panel, rank_from), labels, [PROGRAMME])
    top = _top_codes(ranked, k, [PROGRAMME])
    return (_matrix(city_panel, top, labels, [PROGRAMME], since, export_from, pooled)
            .select(PROGRAMME, "quarter_start_date", "label", "percent", "count"))


def rejection_total_reconciliation(parsed: DataFrame) -> DataFrame:
    """Each published Total against the readable detail counts of its quarter."""
    is_total, count = F.col("is_total"), F.col("count")
    out = (parsed.groupBy(*QUARTER_KEYS)
           .agg(F.max(F.when(is_total, count)).alias("total"),
                F.coalesce(F.sum(F.when(~is_total, count)), F.lit(0.0)).alias("detail_sum"),
                F.count(F.when(~is_total, F.lit(1))).alias("details"),
                F.count(F.when(~is_total & count.isNull(), F.lit(1))).alias("unreadable")))
    gap = F.col("total") - F.col("detail_sum")
    return out.withColumn("gap", gap).withColumn("consistent", F.col("gap") >= F.lit(0.0))


def quarterly_denial_totals(parsed: DataFrame, since: str | dt.date = TOTALS_EXPORT_FROM,
                            programme: str | None = None) -> DataFrame:
    """Published Totals from ``since``, by centre and programme, newest quarter first."""
    totals = quarter_totals(parsed)
    if programme is not None:
        totals = totals.where(F.col(PROGRAMME) == F.lit(programme))
    return (totals.where(F.col("quarter_start_date") >= date_literal(since))
            .orderBy("center", PROGRAMME, F.desc("quarter_start_date"))
            .select(*QUARTER_KEYS, "total"))


def center_denial_growth(parsed: DataFrame) -> DataFrame:
    """Yearly, quarterly and since-start growth of each centre and programme's Totals."""
    v = quarter_totals(parsed).withColumnRenamed("total", "value")
    return (v.withColumns(growth_measures("value", CENTRE_KEYS, "quarter_start_date"))
            .select(*QUARTER_KEYS, "value", "yoy", "qoq", "per_increase"))


def citywide_denial_totals(parsed: DataFrame) -> DataFrame:
    """Totals of all centres together per programme and quarter."""
    return (quarter_totals(parsed)
            .groupBy(PROGRAMME, "quarter_start_date")
            .agg(F.count(F.lit(1)).alias("centers"), strict_sum("total").alias("total")))


def programme_rejection_mix(parsed: DataFrame) -> DataFrame:
    """Each programme's share of its centre's Totals per quarter."""
    totals = quarter_totals(parsed)
    w = Window.partitionBy("center", "quarter_start_date")
    whole = F.when(F.count("total").over(w) == F.count(F.lit(1)).over(w), F.sum("total").over(w))
    return totals.select("center", "quarter_start_date", PROGRAMME, "total",
                         ratio("total", whole).alias("share"))


def quarterly_top_reasons(panel: DataFrame, labels: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest codes of every centre, programme and quarter."""
    top = top_k(panel.select(*QUARTER_KEYS, "code", "count", "proportion_rejections"),
                QUARTER_KEYS, [F.desc_nulls_last("count"), F.asc("code")], k)
    return (top.join(labels, "code", "left")
            .select(*QUARTER_KEYS, "rank", "code", "description", "count",
                    F.col("proportion_rejections").alias("share")))
