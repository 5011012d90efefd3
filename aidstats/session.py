"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "aidstats", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster the master and resources come from ``spark-submit``; the
    arguments here only matter for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for tables written to cut lineage or to hold streaming state.

    This is the checkpoint folder the session names in ``spark.checkpoint.dir``
    (a shared file system on a cluster).  Only a local session without one
    gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="aidstats-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, one per call."""
    base = shared_dir(spark)
    return os.path.join(base, "aidstats", purpose, uuid.uuid4().hex)
