"""Load quarterly rejection reports into the typed table as they arrive.

Each micro-batch is typed like :func:`aidstats.plans.rejections.parse_rejections`,
reduced to one row per centre, programme, quarter start and code, and
written to the changelog; the table is the newest row per key, so a re-sent
row changes nothing and a corrected one replaces the old.  A periodic
:func:`compact_typed_table` keeps reads from folding the whole changelog.  Rows whose
quarter cannot be read go to a quarantine folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidstats.plans.rejections import PARSED_COLUMNS, PROGRAMME, RAW_COLUMNS, _typed
from aidstats.session import new_work_dir
from aidstats.sources.tables import TABLE_SCHEMAS, table_path
from aidstats.streaming._changelog import CHANGES, await_all, batch_writer, compact, newest_rows, stream_path

KEYS = ("center", PROGRAMME, "quarter_start_date", "code")
TABLE_SCHEMA = T.StructType([
    T.StructField("center", T.StringType()), T.StructField(PROGRAMME, T.StringType()),
    T.StructField("quarter_start_date", T.DateType()),
    T.StructField("quarter_end_date", T.DateType()), T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("is_total", T.BooleanType()),
    T.StructField("count", T.DoubleType()), T.StructField("suppressed", T.BooleanType())])


def _upsert_batch(changes_dir: str):
    write = batch_writer(changes_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        typed = batch.where(F.col("quarter_start_date").isNotNull()).select(*PARSED_COLUMNS)
        values = [c for c in PARSED_COLUMNS if c not in KEYS]
        newest = F.max(F.struct(*[F.col(c) for c in values]))
        one_per_key = (typed.groupBy(*KEYS).agg(newest.alias("_n"))
                       .select(*KEYS, *[F.col(f"_n.{c}").alias(c) for c in values])
                       .select(*PARSED_COLUMNS))
        write(one_per_key, batch_id)
    return run


def start_rejection_load(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the load and quarantine streams; returns both ``StreamingQuery`` handles."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["rejection_report"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    typed = _typed(reader.parquet(source))

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")

    load = trig(typed.writeStream
                .option("checkpointLocation", os.path.join(checkpoint_dir, "load"))
                .foreachBatch(_upsert_batch(os.path.join(table_dir, CHANGES)))).start()
    quarantine = trig(typed.where(F.col("quarter_start_date").isNull()).select(*RAW_COLUMNS)
                      .writeStream.format("parquet").outputMode("append")
                      .option("checkpointLocation", os.path.join(checkpoint_dir, "quarantine"))
                      .option("path", os.path.join(table_dir, "quarantine"))).start()
    return load, quarantine


def read_typed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained typed table: newest row per centre, programme, quarter and code."""
    return newest_rows(spark, table_dir, KEYS, TABLE_SCHEMA).select(*PARSED_COLUMNS)


def compact_typed_table(spark: SparkSession, table_dir: str) -> int | None:
    """Snapshot the typed table so later reads skip the batches it covers."""
    return compact(spark, table_dir, KEYS, TABLE_SCHEMA)


def run_rejection_load(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Process everything available in ``source`` and wait until both streams finish."""
    await_all(start_rejection_load(spark, source, table_dir, checkpoint_dir,
                                  max_files_per_trigger, available_now=True))


def rejection_report_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored report as a stream into a new typed table and return it."""
    work = new_work_dir(spark, "rejection_load")
    run_rejection_load(spark, stream_path(table_path(data_dir, "rejection_report")),
                       os.path.join(work, "table"), os.path.join(work, "checkpoint"))
    return read_typed_table(spark, os.path.join(work, "table"))
