"""State extracts and the publication watch read as streams, and CSV extracts with damaged lines."""

import datetime as dt
import os

from pyspark.sql import functions as F

from aidstats import jobs
from aidstats.sources.extracts import import_extract, profile_columns
from aidstats.sources.tables import TABLE_SCHEMAS, read_table
from aidstats.streaming import arrivals, state_cases
from test_streaming import same_rows, small_dir, write_parts


def test_state_load_in_any_order_with_restarts(spark, small_dir, scratch):
    sources = {extract: os.path.join(scratch, extract) for extract in state_cases.MEASURES}
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    whole = {extract: read_table(spark, small_dir, extract) for extract in sources}
    halves = {extract: rows.randomSplit([0.5, 0.5], seed=3) for extract, rows in whole.items()}
    globs = {extract: os.path.join(path, "*") for extract, path in sources.items()}
    for extract, path in sources.items():
        write_parts(halves[extract][1], path, 0, 2)
    state_cases.run_state_load(spark, globs, table, ckpt, max_files_per_trigger=1)
    state_cases.compact_state_table(spark, table)
    for extract, path in sources.items():
        write_parts(halves[extract][0], path, 10, 2)
        write_parts(halves[extract][1].limit(40), path, 20, 1)  # sent again
    state_cases.run_state_load(spark, globs, table, ckpt, max_files_per_trigger=2)
    found = state_cases.read_state_table(spark, table)
    assert same_rows(found, jobs.state_cases_incremental(spark, small_dir))
    assert found.count() == found.select("district", "year", "month").distinct().count() > 0


def test_unreadable_months_are_set_aside(spark, scratch):
    rows = [("a", 2020, "Jan", 1.0), ("a", 2020, "Smarch", 2.0), ("a", 2020, "1", None)]
    for extract in state_cases.MEASURES:
        some = rows if extract == "case_openings" else []
        fields = TABLE_SCHEMAS[extract]
        spark.createDataFrame([r for r in some], fields).coalesce(1).write.parquet(os.path.join(scratch, extract))
    table = os.path.join(scratch, "table")
    state_cases.run_state_load(spark, {e: os.path.join(scratch, e) for e in state_cases.MEASURES}, table, os.path.join(scratch, "checkpoint"))
    assert [tuple(r) for r in state_cases.read_state_table(spark, table).collect()] == [("a", 2020, 1, dt.date(2020, 1, 1), None, None, None)]
    assert [r.month for r in state_cases.read_unread_rows(spark, table, "case_openings").collect()] == ["Smarch"]


def publication(i, month, day):
    return ("HRA", i, "n", "", month, 1.0, None, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc))


def test_weeks_are_reported_once_over_and_corrected(spark, scratch):
    source, table, ckpt = (os.path.join(scratch, x) for x in ("source", "table", "checkpoint"))

    def arrive(name, *rows):
        spark.createDataFrame(rows, TABLE_SCHEMAS["indicator_values"]).coalesce(1).write.parquet(os.path.join(source, name))
        arrivals.start_arrivals(spark, os.path.join(source, "*"), table, ckpt).awaitTermination()

    def reports():
        return sorted((r.batch_id, r.week.day, r.published, r.unreadable, r.mean_delay) for r in arrivals.read_reports(spark, table).collect())

    first = publication(1, "2024-01-01", 2)
    arrive("a", first, first)                                              # the week of 1 January isn't over yet
    assert reports() == []
    arrive("b", publication(2, "2023-12-31T00", 3), publication(1, "2024-01-01", 9))
    assert reports() == [(1, 1, 2, 0, 2.0)]
    arrive("c", first, publication(3, "N/A", 7), publication(1, "2024-01-01", 16))  # one sent again, one late
    assert reports() == [(1, 1, 2, 0, 2.0), (2, 1, 3, 1, 2.0), (2, 8, 1, 0, 8.0)]
    assert [r.id for r in arrivals.read_late_rows(spark, table).collect()] == [3]
    final = {r.week.day: r.published for r in arrivals.read_arrivals(spark, table).collect()}
    assert final == {1: 3, 8: 1, 15: 1}


def test_publication_watch_across_restart(spark, small_dir, scratch):
    rows = read_table(spark, small_dir, "indicator_values")
    newer, older = rows.randomSplit([0.5, 0.5], seed=7)
    source, table, ckpt = (os.path.join(scratch, x) for x in ("source", "table", "checkpoint"))
    write_parts(newer, source, 0, 2)
    arrivals.start_arrivals(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=1).awaitTermination()
    write_parts(older, source, 10, 2)
    arrivals.start_arrivals(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=1).awaitTermination()
    whole = arrivals.read_arrivals(spark, table)
    assert same_rows(whole, jobs.publication_arrivals(spark, small_dir))
    # The report in force of every week that is over has the same figures.
    latest = arrivals.read_reports(spark, table).groupBy("agency", "week").agg(F.max(F.struct("batch_id", "published", "unreadable", "mean_delay")).alias("r"))
    latest = latest.select("agency", "week", "r.published", "r.unreadable", "r.mean_delay")
    newest = whole.agg(F.max("week")).first()[0]
    assert same_rows(latest, whole.where(F.col("week") < newest))


def test_damaged_lines_are_set_aside(spark, scratch):
    # Made up for the test: quoted commas, quotes, line breaks and outer blanks beside damaged lines.
    text = ('district,year,month,total_openings\n"Alder, ""North""\n County ",2020, Jan ,5.25\nBirch,2020,Feb\nBirch,2020,Feb,1,2\n'
            'Birch,twenty,Feb,1\nNA,2020,"",\nBirch,2020,Mar,many\nBirch,2020,\\,1e3\n')
    path = os.path.join(scratch, "openings.csv")
    with open(path, "w") as file:
        file.write(text)
    for _ in range(2):
        table = import_extract(spark, path, TABLE_SCHEMAS["case_openings"], "case_openings", os.path.join(scratch, "out"))
        assert {tuple(r) for r in table.collect()} == {('Alder, "North"\n County ', 2020, " Jan ", 5.25), (None, 2020, None, None), ("Birch", 2020, "\\", 1000.0)}
        damaged = spark.read.parquet(os.path.join(scratch, "out", "damaged", "case_openings")).collect()
        assert sorted(r.line.strip() for r in damaged) == ["Birch,2020,Feb", "Birch,2020,Feb,1,2", "Birch,2020,Mar,many", "Birch,twenty,Feb,1"]
        assert {r.source for r in damaged} == {"case_openings"}
    found = [tuple(r) for r in profile_columns(table, "case_openings").orderBy("position").collect()]
    assert found == [("case_openings", 1, "district", 3, 2, 2, 23), ("case_openings", 2, "year", 3, 3, 1, None),
                     ("case_openings", 3, "month", 3, 2, 2, 5), ("case_openings", 4, "total_openings", 3, 2, 2, None)]
    assert [r.rows for r in profile_columns(table.limit(0), "x").collect()] == [0] * 4


def test_recurring_long_texts_are_stored_once(spark, scratch):
    # Made up for the test: 6,000 different texts of 320 characters, each in ten rows 1,500 apart.
    text = "concat_ws('', transform(sequence(1, 5), i -> sha2(concat(i, ':', id % 1500 + id div 15000 * 1500), 256)))"
    path = os.path.join(scratch, "texts")
    rows = spark.range(0, 60_000, 1, 1).selectExpr(f"{text} as text")
    rows.write.option("header", True).csv(path)
    table = import_extract(spark, path, rows.schema, "texts", os.path.join(scratch, "out"))
    assert table.distinct().count() == 6000 and table.count() == 60_000
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in table.inputFiles())
    assert size < 2 * 6000 * 320
