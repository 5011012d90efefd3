"""Micro-batch changelog shared by the incremental loads.

A maintained table lives in one folder:

* ``changes/batch_id=N/`` - the rows micro-batch ``N`` changed;
* ``snapshots/upto=N/``   - one row per key over batches up to ``N``,
  written by :func:`compact`;
* ``finished/``           - the numbers of the snapshots that are complete.

Reading takes the newest finished snapshot and only the batches after it, so
a long-running load does not fold its whole history on every read.  Older
batches and snapshots stay where they are.  A snapshot is entered as finished
only after its last file is in place, so one that is still being written, or
whose writing failed, is never read.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

CHANGES = "changes"
SNAPSHOTS = "snapshots"
FINISHED = "finished"


def stream_path(path: str) -> str:
    """``path`` as a glob that matches exactly itself.

    A file stream source takes a folder or a glob; this lets one stored
    Parquet file (or a dataset folder) serve as the stream's source too.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait until all streams of a load finish; when one fails, stop the others and raise."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def batch_writer(changes_dir: str, reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """``foreachBatch`` function that writes a reduced micro-batch to its own changelog folder.

    A batch that runs again after a failure gets the same ``batch_id`` and
    the same rows, and replaces its folder, so the changelog stays exact.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(os.path.join(changes_dir, f"batch_id={batch_id}"))
    return write


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows below ``path``; none if it doesn't exist yet in a table folder that does."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # Raises in turn if the table folder itself is missing, as after a mistyped path.
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(os.path.dirname(path))
        return spark.createDataFrame([], schema)


def _latest_snapshot(spark: SparkSession, table_dir: str,
                     schema: T.StructType) -> tuple[DataFrame | None, int | None]:
    finished = read_or_empty(spark, os.path.join(table_dir, FINISHED),
                              T.StructType([T.StructField("upto", T.LongType())]))
    upto = finished.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, None
    path = os.path.join(table_dir, SNAPSHOTS, f"upto={upto}")
    return spark.read.schema(_with_batch(schema)).parquet(path), int(upto)


def _with_snapshot(changes: DataFrame, snapshot: tuple[DataFrame | None, int | None]) -> DataFrame:
    snap, snap_upto = snapshot
    return changes if snap is None else snap.unionByName(changes.where(F.col("batch_id") > F.lit(snap_upto)))


def _fold(changes: DataFrame, snapshot: tuple[DataFrame | None, int | None],
          keys: Sequence[str], schema: T.StructType, upto: int | None, greatest: bool) -> DataFrame:
    changes = _with_snapshot(changes, snapshot)
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= F.lit(upto))
    values = [c for c in schema.names if c not in keys]
    order = [*values, "batch_id"] if greatest else ["batch_id", *values]
    return (changes.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_n"))
            .select(*keys, F.col("_n.batch_id").alias("batch_id"),
                    *[F.col(f"_n.{c}").alias(c) for c in values]))


def changed_rows(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows of the newest snapshot and the changelog batches after it, several for a key that changed."""
    changes = read_or_empty(spark, os.path.join(table_dir, CHANGES), _with_batch(schema))
    return _with_snapshot(changes, _latest_snapshot(spark, table_dir, schema)).drop("batch_id")


def newest_rows(spark: SparkSession, table_dir: str, keys: Sequence[str],
                schema: T.StructType, upto: int | None = None, greatest: bool = False) -> DataFrame:
    """Newest row per key (greatest ``batch_id``, then greatest row), with its ``batch_id``.

    With ``greatest`` the greatest row over all batches is taken instead, for
    tables whose result must not depend on the order of arrival.  Reads the newest snapshot and the changelog batches after it (the
    ``batch_id`` filter prunes whole batch folders); ``upto`` leaves out
    batches after it.
    """
    changes = read_or_empty(spark, os.path.join(table_dir, CHANGES), _with_batch(schema))
    return _fold(changes, _latest_snapshot(spark, table_dir, schema), keys, schema, upto, greatest)


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str],
            schema: T.StructType, greatest: bool = False) -> int | None:
    """Write one row per key over all finished batches as a snapshot, chosen as in :func:`newest_rows`.

    Batches run in order, so all but the newest are finished; that one may
    still be being written and is left to the next compaction.  Returns the
    last batch the snapshot covers (None when there is none).  Batches a
    running stream adds meanwhile stay for the next read or compaction.
    Running it again with no new batch leaves the newest snapshot as it is.
    """
    changes = read_or_empty(spark, os.path.join(table_dir, CHANGES), _with_batch(schema))
    upto = changes.agg(F.max("batch_id")).first()[0]
    upto = changes.where(F.col("batch_id") < F.lit(upto)).agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    snapshot = _latest_snapshot(spark, table_dir, schema)
    if snapshot[1] == int(upto):
        return int(upto)
    rows = _fold(changes, snapshot, keys, schema, int(upto), greatest)
    rows.write.mode("overwrite").parquet(os.path.join(table_dir, SNAPSHOTS, f"upto={int(upto)}"))
    entry = spark.range(1).select(F.lit(int(upto)).cast("long").alias("upto")).coalesce(1)
    entry.write.mode("append").parquet(os.path.join(table_dir, FINISHED))
    return int(upto)
