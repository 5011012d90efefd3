"""Load the monthly state extracts into one table of openings, closings and denials as they arrive.

Three streams, one for each extract, maintain the table.  Each keeps a
changelog of its own with one row per district-month and micro-batch: the
largest value, or the mark that a value is missing.  Both keep their meaning
when batches are merged in any order or a row arrives again, so the table read
from the changelogs doesn't depend on how the extracts were delivered.  Rows
whose month can't be read go to a quarantine folder, batch by batch.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aidstats.functions.dates import month_number, month_start
from aidstats.functions.numbers import row_total
from aidstats.plans.state import MONTH_KEYS, with_month_number
from aidstats.session import new_work_dir
from aidstats.sources.tables import TA_COLUMNS, TABLE_SCHEMAS, table_path
from aidstats.streaming._changelog import CHANGES, await_all, batch_writer, compact, newest_rows, stream_path

#: The measure that each extract brings into the table.
MEASURES = {"case_openings": "total_openings", "case_closings": "total_closings", "case_denials": "total_denials"}
#: The greatest row of a district-month is one without a value, if there is any, else the one with the largest.
CHANGE_SCHEMA = T.StructType([
    T.StructField("district", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("missing", T.BooleanType()), T.StructField("value", T.DoubleType())])
QUARANTINE = "quarantine"


def _value(extract: str) -> Column:
    return row_total(*TA_COLUMNS) if extract == "case_denials" else F.col(MEASURES[extract])


def start_state_load(spark: SparkSession, sources: dict[str, str], table_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start one stream for each extract in ``sources`` (its name to the folder or glob of its files)."""
    def start(extract: str, source: str) -> StreamingQuery:
        folder = os.path.join(table_dir, extract)
        reader = spark.readStream.schema(TABLE_SCHEMAS[extract])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))

        def reduced(batch: DataFrame) -> DataFrame:
            rows = with_month_number(batch.withColumn("value", _value(extract)))
            greatest = F.max(F.struct(F.col("value").isNull().alias("missing"), "value"))
            return rows.groupBy(*MONTH_KEYS).agg(greatest.alias("_g")).select(*MONTH_KEYS, "_g.missing", "_g.value")

        write_changes = batch_writer(os.path.join(folder, CHANGES), reduced)
        write_unread = batch_writer(os.path.join(folder, QUARANTINE), lambda batch: batch.where(month_number("month").isNull()))

        def write(batch: DataFrame, batch_id: int) -> None:
            write_unread(batch, batch_id)
            write_changes(batch, batch_id)

        writer = reader.parquet(source).writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(checkpoint_dir, extract))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    return [start(extract, source) for extract, source in sources.items()]


def read_state_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained table: one row per district-month found in any extract.

    A measure is null if its extract has no row for the month or any of them lacks the value.
    """
    parts = []
    for extract, measure in MEASURES.items():
        newest = newest_rows(spark, os.path.join(table_dir, extract), MONTH_KEYS, CHANGE_SCHEMA, greatest=True)
        parts.append(newest.select(*MONTH_KEYS, *[(F.when(~F.col("missing"), F.col("value")) if m == measure else F.lit(None).cast("double")).alias(m)
                                                  for m in MEASURES.values()]))
    months = reduce(DataFrame.unionByName, parts).groupBy(*MONTH_KEYS).agg(*[F.max(m).alias(m) for m in MEASURES.values()])
    return months.select(*MONTH_KEYS, month_start("year", "month").alias("date"), *MEASURES.values())


def compact_state_table(spark: SparkSession, table_dir: str) -> None:
    """Snapshot each extract's changelog so later reads skip the batches it covers."""
    for extract in MEASURES:
        compact(spark, os.path.join(table_dir, extract), MONTH_KEYS, CHANGE_SCHEMA, greatest=True)


def read_unread_rows(spark: SparkSession, table_dir: str, extract: str) -> DataFrame:
    """Rows of one extract that were set aside because their month can't be read."""
    return spark.read.schema(TABLE_SCHEMAS[extract]).parquet(os.path.join(table_dir, extract, QUARANTINE))


def run_state_load(spark: SparkSession, sources: dict[str, str], table_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Process everything available in the sources and wait until all streams finish."""
    await_all(start_state_load(spark, sources, table_dir, checkpoint_dir, max_files_per_trigger))


def state_cases_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored extracts as streams into a new table and return that table."""
    work = new_work_dir(spark, "state_load")
    table = os.path.join(work, "table")
    run_state_load(spark, {extract: stream_path(table_path(data_dir, extract)) for extract in MEASURES}, table, os.path.join(work, "checkpoint"))
    return read_state_table(spark, table)
