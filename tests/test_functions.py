"""Column expressions on small invented values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aidstats.functions import (
    count_from_text,
    iso_date_prefix,
    label_part,
    month_number,
    parse_month_day_year,
    quarter_start,
    reporting_year,
    split_piece,
)
from aidstats.functions.numbers import ratio, row_total


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def values_of(df, expr):
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_month_number_spellings(spark):
    df = one_column(spark, ["October", "10", "Oct", "OCTOBER", " october ", "01", "Sept",
                            "13", "0", "", None, "may", "MAY "])
    assert values_of(df, month_number("v")) == [10, 10, 10, 10, 10, 1, None, None, None, None,
                                                None, 5, 5]


@pytest.mark.parametrize("first_only,expected", [
    (True, [1234.0, None, None, None, 1031.0, 75.0, 0.0, 2.0, None]),
    (False, [1234.0, 1234567.0, 1234.0, None, 1031.0, 75.0, 0.0, 2.0, None]),
])
def test_counts_published_as_text(spark, first_only, expected):
    df = one_column(spark, ["1,234", "1,234,567", "1,234*", "*", "1,031", "75", "0", "2*", None])
    assert values_of(df, count_from_text("v", first_only)) == expected


def test_split_pieces(spark):
    df = one_column(spark, ["E10-Failure to Keep-Interview", "Total", "K2-Non-compliance", "A-"])
    assert values_of(df, split_piece("v", 0)) == ["E10", "Total", "K2", "A"]
    assert values_of(df, label_part("v")) == ["Failure to Keep", None, "Non", ""]


def test_quarter_dates(spark):
    df = one_column(spark, ["7/1/2023-9/30/2023", "7/1/2023-9/30/2023 ", "10/1/2016-12/31/2016",
                            "13/1/2023-3/31/2024", "junk"])
    assert values_of(df, parse_month_day_year(split_piece("v", 0))) == [
        dt.date(2023, 7, 1), dt.date(2023, 7, 1), dt.date(2016, 10, 1), None, None]
    assert values_of(df, parse_month_day_year(split_piece("v", 1))) == [
        dt.date(2023, 9, 30), dt.date(2023, 9, 30), dt.date(2016, 12, 31), dt.date(2024, 3, 31), None]


def test_iso_month_of_value(spark):
    df = one_column(spark, ["2017-10-01T00:00:00Z", "2017-10-01T00:00:00.000", "", "N/A",
                            "2019-13-01T00:00:00Z", "01/07/2020", None, "2017-1-01"])
    assert values_of(df, iso_date_prefix("v")) == [
        dt.date(2017, 10, 1), dt.date(2017, 10, 1), None, None, None, None, None, None]


def test_reporting_year_and_quarter(spark):
    df = one_column(spark, [dt.date(2022, 10, 1), dt.date(2022, 11, 1), dt.date(2022, 12, 31),
                            dt.date(2023, 5, 17)], "date")
    assert values_of(df, reporting_year("v")) == [2022, 2023, 2023, 2023]
    assert values_of(df, quarter_start("v")) == [dt.date(2022, 10, 1)] * 3 + [dt.date(2023, 4, 1)]


def test_missing_and_zero_arithmetic(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (0.0, 0.0), (3.0, 0.0)], "a double, b double")
    assert values_of(df, row_total("a", "b")) == [3.0, None, 0.0, 3.0]
    assert values_of(df, ratio("a", "b")) == [0.5, None, None, None]


def test_null_sorts_lowest_in_a_struct_maximum(spark):
    # The merge rules rely on this: among tied times the greatest value wins, null last.
    df = spark.createDataFrame([(1, 5, None), (1, 5, 2.0), (1, 3, 9.0)], "k int, t int, v double")
    got = df.groupBy("k").agg(F.max(F.struct("t", "v")).alias("m")).collect()[0]["m"]
    assert (got["t"], got["v"]) == (5, 2.0)
