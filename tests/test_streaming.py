"""Incremental loads: any batch split and order, re-sent rows, and a stop and restart in between."""

import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from aidstats.plans import indicators, rejections
from aidstats.sources.tables import read_table
from aidstats.streaming import indicators as SI
from aidstats.streaming import rejections as SR


def write_parts(df, folder, start, parts):
    """Split ``df`` into ``parts`` files of mixed order, numbered from ``start``; each row is in exactly one."""
    mixed = df.withColumn("_r", F.xxhash64(F.lit(start), F.monotonically_increasing_id()))
    for i in range(parts):
        piece = mixed.where(F.pmod("_r", F.lit(parts)) == i).orderBy("_r").drop("_r")
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{start + i:03d}"))


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def small_dir(data_root):
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")


def test_indicator_upsert_matches_batch_across_restart(spark, small_dir, scratch):
    feed = read_table(spark, small_dir, "indicator_values")
    newer, older = feed.randomSplit([0.5, 0.5], seed=7)
    source, table, ckpt = (os.path.join(scratch, x) for x in ("source", "table", "checkpoint"))
    # The later half of the feed arrives first, then the load stops.
    write_parts(newer, source, 0, 3)
    SI.run_indicator_upsert(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=1)
    # After a restart the rest arrives, with part of the first half sent again.
    write_parts(older, source, 10, 3)
    write_parts(newer.sample(fraction=0.2, seed=3), source, 20, 1)
    SI.run_indicator_upsert(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=2)
    assert same_rows(SI.read_current_table(spark, table), indicators.indicator_current_values(feed))
    quarantined = SI.read_quarantine(spark, table)
    expected = indicators.indicator_quarantine(feed)
    assert quarantined.count() >= expected.count()
    assert quarantined.distinct().count() == expected.distinct().count()


def test_current_table_is_read_without_shuffling_every_text(spark, scratch):
    # Made up for the test: 400 months of one indicator with a text that can't be compressed.
    rows = spark.range(400).selectExpr(
        "'HRA' as agency", "1L as id", "'n' as indicator", "concat_ws('', transform(sequence(1, 50), i -> sha2(string(i), 256))) as description",
        "string(add_months(date'1990-01-01', int(id))) as valuedate", "1D as acceptedvalue", "2D as targetmmr", "timestamp'2024-01-01' as retrieved_at")
    source, table = os.path.join(scratch, "source"), os.path.join(scratch, "table")
    rows.coalesce(1).write.parquet(source)
    SI.run_indicator_upsert(spark, os.path.join(source, "*"), table, os.path.join(scratch, "checkpoint"))
    current = SI.read_current_table(spark, table)
    assert same_rows(current, indicators.indicator_current_values(rows))
    merges = [line for line in current._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line and "max(" in line]
    assert merges and not any("description" in line for line in merges)


def test_rejection_load_matches_batch_across_restart(spark, small_dir, scratch):
    report = read_table(spark, small_dir, "rejection_report")
    first, second = report.randomSplit([0.6, 0.4], seed=11)
    source, table, ckpt = (os.path.join(scratch, x) for x in ("source", "table", "checkpoint"))
    write_parts(second, source, 0, 2)
    SR.run_rejection_load(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=1)
    write_parts(first, source, 10, 3)
    write_parts(second.limit(50), source, 20, 1)                      # re-sent rows
    SR.run_rejection_load(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=1)
    assert same_rows(SR.read_typed_table(spark, table), rejections.rejection_report_parse(report))


def without_last_commit(checkpoint, copy):
    """Copy a checkpoint as it was before its streams noted their last batch as done."""
    def last_commit(folder, names):
        done = [int(n) for n in names if n.isdigit()]
        return {str(max(done)), f".{max(done)}.crc"} if os.path.basename(folder) == "commits" else set()
    return shutil.copytree(checkpoint, copy, ignore=last_commit)


@pytest.mark.parametrize("name, load, read, whole", [
    ("rejection_report", SR.run_rejection_load, SR.read_typed_table, rejections.rejection_report_parse),
    ("indicator_values", SI.run_indicator_upsert, SI.read_current_table, indicators.indicator_current_values)])
def test_replayed_batch_leaves_table_unchanged(spark, small_dir, scratch, name, load, read, whole):
    rows = read_table(spark, small_dir, name)
    source, table, ckpt = (os.path.join(scratch, x) for x in ("source", "table", "checkpoint"))
    write_parts(rows, source, 0, 2)
    load(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=1)
    changes = os.path.join(table, "changes", "batch_id=1")
    before = set(os.listdir(changes))
    load(spark, os.path.join(source, "*"), table, without_last_commit(ckpt, ckpt + "-earlier"), max_files_per_trigger=1)
    assert not before & {f for f in os.listdir(changes) if f.startswith("part-")}, "the last batch did not run again"
    assert same_rows(read(spark, table), whole(rows))


def test_indicator_upsert_keeps_no_streaming_state(spark, small_dir, scratch):
    source, table, ckpt = (os.path.join(scratch, x) for x in ("source", "table", "checkpoint"))
    write_parts(read_table(spark, small_dir, "indicator_values").limit(100), source, 0, 1)
    SI.run_indicator_upsert(spark, os.path.join(source, "*"), table, ckpt)
    assert "commits" in os.listdir(os.path.join(ckpt, "merge")) and "state" not in os.listdir(os.path.join(ckpt, "merge"))


def test_unfinished_snapshot_is_not_read(spark, small_dir, scratch):
    report = read_table(spark, small_dir, "rejection_report")
    source, table, ckpt = (os.path.join(scratch, x) for x in ("source", "table", "checkpoint"))
    write_parts(report, source, 0, 2)
    SR.run_rejection_load(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=1)
    # The first file of a snapshot whose writing goes on, made up for the test.
    part = spark.read.parquet(os.path.join(table, "changes", "batch_id=0")).limit(3).withColumn("batch_id", F.lit(0).cast("long"))
    part.write.parquet(os.path.join(table, "snapshots", "upto=0"))
    assert same_rows(SR.read_typed_table(spark, table), rejections.rejection_report_parse(report))


def test_compaction_between_loads_keeps_the_tables(spark, small_dir, scratch):
    feed = read_table(spark, small_dir, "indicator_values")
    report = read_table(spark, small_dir, "rejection_report")
    a, b = feed.randomSplit([0.5, 0.5], seed=5)
    r1, r2 = report.randomSplit([0.5, 0.5], seed=6)
    isrc, itab, ick = (os.path.join(scratch, "ind", x) for x in ("source", "table", "checkpoint"))
    rsrc, rtab, rck = (os.path.join(scratch, "rej", x) for x in ("source", "table", "checkpoint"))
    write_parts(b, isrc, 0, 2)
    write_parts(r2, rsrc, 0, 2)
    SI.run_indicator_upsert(spark, os.path.join(isrc, "*"), itab, ick, max_files_per_trigger=1)
    SR.run_rejection_load(spark, os.path.join(rsrc, "*"), rtab, rck, max_files_per_trigger=1)
    first_i = SI.compact_current_table(spark, itab)
    first_r = SR.compact_typed_table(spark, rtab)
    assert first_i is not None and first_r is not None
    write_parts(a, isrc, 10, 2)
    write_parts(b.sample(fraction=0.3, seed=2), isrc, 20, 1)           # re-sent rows
    write_parts(r1, rsrc, 10, 2)
    SI.run_indicator_upsert(spark, os.path.join(isrc, "*"), itab, ick, max_files_per_trigger=1)
    SR.run_rejection_load(spark, os.path.join(rsrc, "*"), rtab, rck, max_files_per_trigger=1)
    # Reads before the second compaction combine the snapshot with the newer batches.
    assert same_rows(SI.read_current_table(spark, itab), indicators.indicator_current_values(feed))
    assert same_rows(SR.read_typed_table(spark, rtab), rejections.rejection_report_parse(report))
    second_i = SI.compact_current_table(spark, itab)
    assert second_i > first_i and SI.compact_current_table(spark, itab) == second_i
    assert same_rows(SI.read_current_table(spark, itab), indicators.indicator_current_values(feed))


def test_snapshot_covers_its_batches(spark, small_dir, scratch):
    report = read_table(spark, small_dir, "rejection_report")
    source, table, ckpt = (os.path.join(scratch, x) for x in ("source", "table", "checkpoint"))
    write_parts(report, source, 0, 2)
    SR.run_rejection_load(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=1)
    upto = SR.compact_typed_table(spark, table)
    before = SR.read_typed_table(spark, table)
    # A folder for an already covered batch (made up for the test) is not read
    # once the snapshot exists.
    # Its rows would win every tie, so reading them would change the table.
    stray = before.limit(5).withColumn("quarter_end_date", F.to_date(F.lit("2999-12-31")))
    stray.write.mode("append").parquet(os.path.join(table, "changes", f"batch_id={upto}"))
    assert SR.read_typed_table(spark, table).where("year(quarter_end_date) = 2999").count() == 0


def test_compaction_leaves_out_a_batch_that_is_still_written(spark, small_dir, scratch):
    report = read_table(spark, small_dir, "rejection_report")
    source, table, ckpt = (os.path.join(scratch, x) for x in ("source", "table", "checkpoint"))
    write_parts(report, source, 0, 2)
    SR.run_rejection_load(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=1)
    # A newest batch of which only a part is in place yet, made up for the test.
    late = SR.read_typed_table(spark, table).limit(40).withColumn("center", F.concat(F.lit("late "), F.monotonically_increasing_id()))
    late = spark.createDataFrame(late.collect(), late.schema)
    newest = os.path.join(table, "changes", "batch_id=2")
    late.limit(10).write.parquet(newest)
    SR.compact_typed_table(spark, table)
    late.subtract(late.limit(10)).write.mode("append").parquet(newest)
    assert SR.read_typed_table(spark, table).where("center like 'late %'").count() == 40


def test_a_wrong_table_path_raises(spark, scratch):
    with pytest.raises(AnalysisException):
        SR.read_typed_table(spark, os.path.join(scratch, "missing"))
