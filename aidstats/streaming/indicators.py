"""Keep the current indicator table up to date from the feed read as a stream.

The merge rule is the batch one (:func:`aidstats.plans.indicators.current_values`):
per id and month the row published last wins, and ``versions`` counts the
distinct publication times.  The stream itself keeps no state.  Each
micro-batch is reduced to the greatest row per id, month and publication
time and appended to a changelog.  Reading the table first takes the greatest
row of every publication over all batches, so a copy that arrives again
counts once, and then folds per id-month: the row of the latest publication
wins (a late revision replaces the stored row, an older row never does) and
``versions`` counts the publications.  :func:`compact_current_table`
snapshots the changelog so reads start from the snapshot and fold only the
batches after it.

Rows whose month cannot be read go to a quarantine folder through a
second stream with Spark's exactly-once file sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidstats.plans.indicators import latest_rows, merge_without_texts, with_month
from aidstats.session import new_work_dir
from aidstats.sources.tables import TABLE_SCHEMAS, table_path
from aidstats.streaming._changelog import CHANGES, await_all, batch_writer, changed_rows, compact, stream_path

KEYS = ("id", "valuedate", "retrieved_at")
COLUMNS = ("id", "valuedate", "agency", "indicator", "description", "acceptedvalue",
           "targetmmr", "retrieved_at", "versions")
CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("valuedate", T.DateType()),
    T.StructField("retrieved_at", T.TimestampType()),
    T.StructField("acceptedvalue", T.DoubleType()), T.StructField("raw_valuedate", T.StringType()),
    T.StructField("agency", T.StringType()), T.StructField("indicator", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("targetmmr", T.DoubleType())])


def _publications(feed: DataFrame) -> DataFrame:
    """Greatest row per id, month and publication time (the batch merge's order)."""
    rows = with_month(feed).where(F.col("_month").isNotNull()).withColumnRenamed("valuedate", "raw_valuedate")

    def greatest(rows: DataFrame) -> DataFrame:
        pick = F.struct("acceptedvalue", "raw_valuedate", "_text", "targetmmr")
        return (rows.groupBy("id", F.col("_month").alias("valuedate"), "retrieved_at").agg(F.max(pick).alias("_w"))
                .select("id", "valuedate", "retrieved_at", "_w.*"))
    return merge_without_texts(rows, greatest).select(*CHANGE_SCHEMA.names)


def start_indicator_upsert(spark: SparkSession, source: str, table_dir: str,
                           checkpoint_dir: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Start the two streams (merge and quarantine); returns both ``StreamingQuery`` handles.

    ``source`` is a folder of Parquet feed files (or a glob); new files are
    picked up as they arrive.  With ``available_now`` the streams process
    everything present and stop.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS["indicator_values"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    feed = reader.parquet(source)

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")

    merge = trig(feed.writeStream
                 .option("checkpointLocation", os.path.join(checkpoint_dir, "merge"))
                 .foreachBatch(batch_writer(os.path.join(table_dir, CHANGES), _publications))).start()
    quarantine = trig(with_month(feed).where(F.col("_month").isNull()).drop("_month")
                      .writeStream.format("parquet").outputMode("append")
                      .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))
                      .option("path", os.path.join(table_dir, "quarantine"))).start()
    return merge, quarantine


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained current table: one row per id and month."""
    rows = (changed_rows(spark, table_dir, CHANGE_SCHEMA)
            .withColumnsRenamed({"valuedate": "_month", "raw_valuedate": "valuedate"}))
    return merge_without_texts(rows, lambda r: latest_rows(r, ["_text", "targetmmr"])).select(*COLUMNS)


def compact_current_table(spark: SparkSession, table_dir: str) -> int | None:
    """Snapshot the publication changelog so later reads skip the batches it covers."""
    return compact(spark, table_dir, KEYS, CHANGE_SCHEMA, greatest=True)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feed rows set aside because their month cannot be read."""
    return spark.read.schema(TABLE_SCHEMAS["indicator_values"]).parquet(
        os.path.join(table_dir, "quarantine"))


def run_indicator_upsert(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Process everything available in ``source`` and wait until both streams finish."""
    await_all(start_indicator_upsert(spark, source, table_dir, checkpoint_dir,
                                    max_files_per_trigger, available_now=True))


def indicator_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored feed as a stream into a new table and return that table."""
    work = new_work_dir(spark, "indicator_upsert")
    run_indicator_upsert(spark, stream_path(table_path(data_dir, "indicator_values")),
                         os.path.join(work, "table"), os.path.join(work, "checkpoint"))
    return read_current_table(spark, os.path.join(work, "table"))
