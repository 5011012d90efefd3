"""CSV exports: round trip of dates, large doubles and missing values; reruns give the same files."""

import datetime as dt
import glob
import os

from pyspark.sql import types as T

from aidstats import jobs
from aidstats.sources.sinks import write_csv_export
from aidstats.sources.tables import scan_csv


def test_csv_round_trip(spark, scratch):
    schema = T.StructType([T.StructField("d", T.DateType()), T.StructField("v", T.DoubleType()),
                           T.StructField("s", T.StringType())])
    rows = [(dt.date(2023, 7, 1), 10000000.0, "A.b - c"), (None, None, None), (dt.date(2017, 10, 1), 0.5, "x,y")]
    path = os.path.join(scratch, "out")
    write_csv_export(spark.createDataFrame(rows, schema), path)
    text = "".join(open(f).read() for f in sorted(glob.glob(os.path.join(path, "part-*.csv"))))
    assert "2023-07-01" in text and "NA" in text
    back = scan_csv(spark, path, schema)
    assert sorted(back.collect(), key=str) == sorted(spark.createDataFrame(rows, schema).collect(), key=str)


def test_export_reports_rows_and_rerun(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "exports")
    first = {r["report"]: r["rows"] for r in jobs.export_reports(spark, data_dir, out).collect()}
    assert set(first) == {"caseload_monthly", "applications_monthly", "acceptance_rate_monthly",
                          "quarterly_denial_totals", "denial_reason_matrix"}
    assert first["caseload_monthly"] == jobs.caseload_monthly(spark, data_dir).count()
    assert first["quarterly_denial_totals"] == jobs.quarterly_denial_totals(
        spark, data_dir, programme="Cash Assistance").count()

    def contents():
        return {os.path.relpath(f, out): open(f).read()
                for f in sorted(glob.glob(os.path.join(out, "*", "part-*.csv")))}
    before = contents()
    second = {r["report"]: r["rows"] for r in jobs.export_reports(spark, data_dir, out).collect()}
    assert second == first
    assert sorted(before.values()) == sorted(contents().values())


def test_export_jobs_write_what_they_return(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    for name in ("caseload_monthly", "applications_monthly", "acceptance_rate_monthly",
                 "quarterly_denial_totals", "denial_reason_matrix"):
        out = os.path.join(scratch, name)
        returned = getattr(jobs, name)(spark, data_dir, out_dir=out)
        written = scan_csv(spark, os.path.join(out, name), returned.schema)
        assert returned.count() == written.count() and not returned.exceptAll(written).count(), name


def test_table_jobs_write_table_and_quarantine(spark, data_root, scratch):
    from aidstats.plans import indicators, rejections
    from aidstats.sources.tables import read_table
    data_dir = os.path.join(data_root, "odd")
    ind, raw = read_table(spark, data_dir, "indicator_values"), read_table(spark, data_dir, "rejection_report")
    for job, plan, quarantine, source in (
            (jobs.indicator_current_values, indicators.indicator_current_values(ind),
             indicators.indicator_quarantine(ind), ind),
            (jobs.rejection_report_parse, rejections.rejection_report_parse(raw),
             rejections.rejection_quarantine(raw), raw)):
        out = os.path.join(scratch, job.__name__)
        table = job(spark, data_dir, out_dir=out)
        assert table.count() == plan.count() and not table.exceptAll(plan).count()
        kept = spark.read.parquet(os.path.join(out, "quarantine"))
        assert kept.count() == quarantine.count() and not kept.exceptAll(quarantine.select(*kept.columns)).count()


def test_csv_keeps_blanks_and_line_breaks(spark, scratch):
    rows = spark.createDataFrame([("name ", "first\nsecond"), (" x", 'a "quoted" text')], "a string, b string")
    path = os.path.join(scratch, "texts")
    write_csv_export(rows, path)
    assert sorted(scan_csv(spark, path, rows.schema).collect()) == sorted(rows.collect())


def test_totals_file_is_ordered_like_the_single_export(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")

    def lines(folder):
        return [line for f in sorted(glob.glob(os.path.join(folder, "quarterly_denial_totals", "part-*.csv"))) for line in open(f)]
    jobs.export_reports(spark, data_dir, os.path.join(scratch, "all"))
    jobs.quarterly_denial_totals(spark, data_dir, programme="Cash Assistance", out_dir=os.path.join(scratch, "one"))
    written = lines(os.path.join(scratch, "all"))
    assert written == lines(os.path.join(scratch, "one")) and len(written) > 10
    first = [line.split(",") for line in written if line.startswith(written[1].split(",")[0])]
    assert [row[2] for row in first] == sorted((row[2] for row in first), reverse=True)
