"""State-extract analyses on a small invented district (one year of months)."""

import math

import pytest

from aidstats.plans import state
from aidstats.sources.tables import TABLE_SCHEMAS


def openings(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["case_openings"])


def denials(spark, rows):
    full = [(d, "D1", y, m, f"{y}-01", *ta, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for d, y, m, ta in rows]
    return spark.createDataFrame(full, TABLE_SCHEMAS["case_denials"])


@pytest.fixture()
def district(spark):
    op = openings(spark, [
        ("Alder County", 2023, "January", 60.0), ("Alder County", 2023, "January", 50.0),
        ("Alder County", 2023, "feb", 30.0), ("Alder County", 2023, " 3 ", 0.0),
        ("Alder County", 2023, "April", 10.0), ("Alder County", 2023, "Smarch", 5.0)])
    de = denials(spark, [
        ("Alder County", 2023, "1", (5.0, 10.0, 0.0, 5.0, 15.0, 5.0)),
        ("Alder County", 2023, "February", (1.0,) * 6),
        ("Alder County", 2023, "FEBRUARY", (1.0, 1.0, 1.0, None, 1.0, 1.0)),
        ("Alder County", 2023, "March", (0.0,) * 6)])
    return op, de


def by_month(df):
    return {r["month"]: r.asDict() for r in df.collect()}


def test_approval_rate_rules(district):
    rates = by_month(state.monthly_approval_rate(*district))
    assert sorted(rates) == [1, 2, 3]                      # April has no denials row
    jan, feb, mar = rates[1], rates[2], rates[3]
    assert (jan["total_openings"], jan["total_denials"], jan["approval_rate"]) == (60.0, 40.0, 0.6)
    assert feb["total_openings"] == 30.0 and feb["total_denials"] is None
    assert feb["approval_rate"] is None and feb["total_processed"] is None
    assert (mar["total_openings"], mar["total_denials"], mar["approval_rate"]) == (0.0, 0.0, None)


def test_openings_reduced_per_month(district):
    months = by_month(state.case_openings_monthly(district[0]))
    assert months[1]["total_openings"] == 60.0 and months[1]["rows"] == 2
    assert sorted(months) == [1, 2, 3, 4]                  # 'Smarch' is dropped


def test_outcome_mix_shares_add_up(district):
    mix = state.outcome_mix(state.monthly_approval_rate(*district)).collect()
    jan = {r["type"]: r["share"] for r in mix if r["date"].month == 1}
    assert math.isclose(jan["total_openings"] + jan["total_denials"], 1.0)
    assert all(r["share"] is None for r in mix if r["date"].month in (2, 3))


def test_category_shares_keep_every_row(district):
    shares = state.denial_category_shares(district[1]).collect()
    assert len(shares) == 4 * 6                            # repeated February rows both count
    jan = [r["denials"] for r in shares if r["date"].month == 1]
    assert math.isclose(sum(jan), 1.0)


def test_duplicate_report(spark, district):
    op, de = district
    closings = spark.createDataFrame([("Alder County", 2023, "May", 4.0)], TABLE_SCHEMAS["case_closings"])
    dups = {(r["source"], r["month"]): r for r in state.state_duplicate_months(op, closings, de).collect()}
    assert set(dups) == {("case_openings", 1), ("case_denials", 2)}
    jan = dups[("case_openings", 1)]
    assert (jan["rows"], jan["distinct_values"], jan["min_value"], jan["max_value"], jan["has_null"]) == \
        (2, 2, 50.0, 60.0, False)
    assert dups[("case_denials", 2)]["has_null"] is True


def test_running_totals_stop_at_first_missing(district):
    rows = sorted(state.district_cumulative_denials(state.monthly_approval_rate(*district)).collect(),
                  key=lambda r: r["date"])
    assert [r["cumulative_openings"] for r in rows] == [60.0, 90.0, 90.0]
    assert [r["cumulative_denials"] for r in rows] == [40.0, None, None]


def test_quarterly_outcomes(district):
    (q,) = state.district_outcomes_quarterly(state.monthly_approval_rate(*district)).collect()
    assert (q["months"], q["total_openings"], q["total_denials"]) == (3, 90.0, None)


def test_result_does_not_depend_on_partitioning(district):
    op, de = district
    one = state.monthly_approval_rate(op.coalesce(1), de.coalesce(1)).collect()
    many = state.monthly_approval_rate(op.repartition(7), de.repartition(5)).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_approval_rate_yoy_matches_by_calendar(spark):
    op = openings(spark, [
        ("Alder County", 2022, "January", 50.0), ("Alder County", 2022, "March", 10.0),
        ("Alder County", 2023, "January", 30.0), ("Alder County", 2023, "February", 20.0),
        ("Alder County", 2023, "March", 10.0)])
    de = denials(spark, [
        ("Alder County", 2022, "January", (50.0, 0.0, 0.0, 0.0, 0.0, 0.0)),
        ("Alder County", 2022, "March", (0.0,) * 6),
        ("Alder County", 2023, "January", (10.0, 0.0, 0.0, 0.0, 0.0, 0.0)),
        ("Alder County", 2023, "February", (20.0, 0.0, 0.0, 0.0, 0.0, 0.0)),
        ("Alder County", 2023, "March", (None, 0.0, 0.0, 0.0, 0.0, 0.0))])
    out = {(r["date"].year, r["date"].month): r
           for r in state.approval_rate_yoy(state.monthly_approval_rate(op, de)).collect()}
    assert out[(2023, 1)]["prior_year_rate"] == 0.5 and out[(2023, 1)]["change"] == 0.25
    # No February 2022: no comparison, even though January 2023 is the row before.
    assert out[(2023, 2)]["prior_year_rate"] is None and out[(2023, 2)]["change"] is None
    # March 2023 has a missing denial count, so its rate and change are missing.
    assert out[(2023, 3)]["approval_rate"] is None and out[(2023, 3)]["prior_year_rate"] == 1.0
    assert out[(2022, 1)]["prior_year_rate"] is None
