"""Watch the indicator feed as it arrives: values published per agency and week, and their delay.

A week (from Monday 00:00 UTC) is reported once a row from a later week has
arrived.  Rows of a reported week that arrive afterwards are recorded as late,
and the week is reported again with them.  Every micro-batch writes, under its
own number, so that a batch that runs again replaces what it wrote:

* ``changes/``  - each publication once, a publication being an id, a month text and a time;
* ``progress/`` - the latest week seen;
* ``late/``     - publications that came after their week's first report;
* ``reports/``  - the figures of the weeks that the batch ended or corrected.

Only the weeks that a report is about are read back from the earlier batches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aidstats.functions.dates import iso_date_prefix
from aidstats.session import new_work_dir
from aidstats.sources.tables import TABLE_SCHEMAS, table_path
from aidstats.streaming._changelog import CHANGES, await_all, read_or_empty, stream_path

PROGRESS, LATE, REPORTS = "progress", "late", "reports"
PUBLICATION = ("agency", "id", "valuedate", "retrieved_at")
_BATCH = T.StructField("batch_id", T.LongType())
CHANGE_SCHEMA = T.StructType([
    T.StructField("agency", T.StringType()), T.StructField("id", T.LongType()), T.StructField("valuedate", T.StringType()),
    T.StructField("retrieved_at", T.TimestampType()), T.StructField("week", T.DateType()), T.StructField("delay", T.IntegerType()), _BATCH])
PROGRESS_SCHEMA = T.StructType([T.StructField("week", T.DateType()), _BATCH])
FIGURES_SCHEMA = T.StructType([
    T.StructField("agency", T.StringType()), T.StructField("week", T.DateType()), T.StructField("published", T.LongType()),
    T.StructField("unreadable", T.LongType()), T.StructField("mean_delay", T.DoubleType())])
REPORT_SCHEMA = T.StructType([*FIGURES_SCHEMA.fields, _BATCH])


def _utc_date(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def _publications(feed: DataFrame) -> DataFrame:
    day = _utc_date("retrieved_at")
    return feed.select(*PUBLICATION).distinct().select(
        *PUBLICATION, F.trunc(day, "week").alias("week"), F.datediff(day, iso_date_prefix("valuedate")).alias("delay"))


def weekly_figures(publications: DataFrame) -> DataFrame:
    """Values published per agency and week, those without a readable month, and the mean delay of the others in days."""
    once = publications.select(*PUBLICATION, "week", "delay").distinct()
    return once.groupBy("agency", "week").agg(
        F.count(F.lit(1)).alias("published"), F.count_if(F.col("delay").isNull()).alias("unreadable"), F.avg("delay").alias("mean_delay"))


def start_arrivals(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``source``, a folder (or glob) of Parquet feed files."""
    def at(kind: str) -> str:
        return os.path.join(table_dir, kind)

    def write(batch: DataFrame, batch_id: int) -> None:
        def put(rows: DataFrame, kind: str) -> None:
            rows.write.mode("overwrite").parquet(os.path.join(at(kind), f"batch_id={batch_id}"))

        earlier = F.col("batch_id") < batch_id
        put(_publications(batch), CHANGES)
        changes = read_or_empty(spark, at(CHANGES), CHANGE_SCHEMA)
        arrived = changes.where(F.col("batch_id") == batch_id)
        before = read_or_empty(spark, at(PROGRESS), PROGRESS_SCHEMA).where(earlier).agg(F.max("week")).first()[0]
        now = max((w for w in (before, arrived.agg(F.max("week")).first()[0]) if w), default=None)
        put(spark.createDataFrame([(now,)], "week date"), PROGRESS)

        over = F.coalesce(F.col("week") < F.lit(before), F.lit(False))
        known = changes.where(earlier & over)
        same = [arrived[c].eqNullSafe(known[c]) for c in PUBLICATION]
        put(arrived.where(over).join(known, same, "left_anti").drop("batch_id"), LATE)
        late_weeks = read_or_empty(spark, at(LATE), CHANGE_SCHEMA).where(F.col("batch_id") == batch_id).select("week").distinct()
        ended = changes.where(~over & (F.col("week") < F.lit(now)))
        corrected = changes.where(over).join(late_weeks, "week", "left_semi")
        put(weekly_figures(ended.unionByName(corrected).where(F.col("batch_id") <= batch_id)), REPORTS)

    reader = spark.readStream.schema(TABLE_SCHEMAS["indicator_values"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = reader.parquet(source).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every report of a week with the batch that made it; the one with the greatest ``batch_id`` is in force."""
    return read_or_empty(spark, os.path.join(table_dir, REPORTS), REPORT_SCHEMA)


def read_late_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Publications that arrived after their week had been reported."""
    return read_or_empty(spark, os.path.join(table_dir, LATE), CHANGE_SCHEMA)


def read_arrivals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The figures of all weeks from everything read so far, those not yet over included."""
    return weekly_figures(read_or_empty(spark, os.path.join(table_dir, CHANGES), CHANGE_SCHEMA))


def publication_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored feed as a stream and return the figures of all its weeks."""
    work = new_work_dir(spark, "arrivals")
    table = os.path.join(work, "table")
    await_all([start_arrivals(spark, stream_path(table_path(data_dir, "indicator_values")), table, os.path.join(work, "checkpoint"))])
    return read_arrivals(spark, table)
