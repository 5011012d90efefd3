"""Rate comparison, causes of change and value history on small rows, with results worked out by hand."""

import datetime as dt

from pytest import approx

from aidstats.plans import combined, indicators, state
from aidstats.sources.tables import TABLE_SCHEMAS

RATES = "district string, year int, month int, date date, total_openings double, total_denials double, total_processed double, approval_rate double"


def rates(spark, *rows):
    full = [(d, y, m, dt.date(y, m, 1), o, n, None if o is None or n is None else o + n, None) for d, y, m, o, n in rows]
    return spark.createDataFrame(full, RATES)


def feed(spark, *rows):
    return spark.createDataFrame([("HRA", i, "Rate (%)", "", month, value, None, dt.datetime(2024, 1, day)) for i, month, value, day in rows],
                                 TABLE_SCHEMAS["indicator_values"])


def test_months_of_either_side_are_compared(spark):
    derived = rates(spark, ("a", 2015, 1, 30.0, 10.0), ("b", 2015, 1, 30.0, 30.0), ("c", 2015, 1, None, 5.0), ("a", 2015, 2, 0.0, 0.0))
    published = feed(spark, (10776, "2015-01-01", 50.0, 1), (10776, "2015-03-01", 40.0, 1), (1, "2015-02-01", 9.0, 1))
    found = [tuple(r) for r in combined.approval_rate_comparison(derived, published).orderBy("date").collect()]
    assert found == [(dt.date(2015, 1, 1), 2, approx(0.6), 0.5, approx(0.1)), (dt.date(2015, 2, 1), 1, None, None, None),
                     (dt.date(2015, 3, 1), 0, None, 0.4, None)]
    one = combined.approval_rate_comparison(derived, published, district="a").where("districts > 0").orderBy("date").first()
    assert one.state_rate == 0.75


def test_causes_add_up_to_the_change_in_denials(spark):
    rows = rates(spark, ("a", 2020, 1, 90.0, 10.0), ("a", 2021, 1, 150.0, 50.0), ("a", 2021, 2, 1.0, 1.0), ("a", 2020, 3, 5.0, None),
                 ("a", 2021, 3, 5.0, 5.0), ("b", 2019, 1, 1.0, 1.0), ("b", 2021, 1, 1.0, 1.0), ("c", 2020, 1, 0.0, 0.0), ("c", 2021, 1, 1.0, 1.0))
    found = {r.district: r for r in state.denial_change_drivers(rows).collect()}
    assert set(found) == {"a", "c"} and found["a"].year == 2021 and found["a"].months == 1
    assert (found["a"].volume_effect, found["a"].rate_effect) == (approx(17.5), approx(22.5))
    assert found["c"].volume_effect is None and found["c"].rate_effect is None


def test_versions_follow_one_another(spark):
    rows = feed(spark, (1, "2020-01-01", 5.0, 3), (1, "2020-01-01", 4.0, 1), (1, "2020-01-01", 4.0, 1), (1, "2020-01-01", None, 2),
                (1, "2020-01-01", 6.0, 3), (1, "N/A", 1.0, 1))
    day = [None, *(dt.datetime(2024, 1, d) for d in (1, 2, 3))]
    month = dt.date(2020, 1, 1)
    assert [tuple(r) for r in indicators.indicator_value_history(rows).orderBy("version").collect()] == [
        (1, month, 1, 4.0, None, day[1], day[2]), (1, month, 2, None, None, day[2], day[3]), (1, month, 3, 6.0, None, day[3], None)]
