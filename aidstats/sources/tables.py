"""Declared schemas and scans of the published extracts.

The extracts are stored as Parquet (one dataset per table).  Every scan
declares its schema, so nothing is inferred at run time, and Catalyst prunes
columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()

# Temporary-assistance denial categories of the state denial extract, in the
# order the extract publishes them.
TA_COLUMNS = ("ta_client_req", "ta_finance", "ta_residence", "ta_comp_employ",
              "ta_comp_other", "ta_other")

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "case_openings": T.StructType([
        T.StructField("district", _S), T.StructField("year", _I),
        T.StructField("month", _S), T.StructField("total_openings", _D)]),
    "case_closings": T.StructType([
        T.StructField("district", _S), T.StructField("year", _I),
        T.StructField("month", _S), T.StructField("total_closings", _D)]),
    "case_denials": T.StructType(
        [T.StructField("district", _S), T.StructField("district_code", _S),
         T.StructField("year", _I), T.StructField("month", _S),
         T.StructField("report_period", _S)]
        + [T.StructField(c, _D) for c in TA_COLUMNS]
        + [T.StructField(c, _D) for c in ("fa_client_req", "fa_finance", "fa_other",
                                            "sna_client_req", "sna_finance", "sna_other")]),
    "indicator_values": T.StructType([
        T.StructField("agency", _S), T.StructField("id", _L),
        T.StructField("indicator", _S), T.StructField("description", _S),
        T.StructField("valuedate", _S), T.StructField("acceptedvalue", _D),
        T.StructField("targetmmr", _D), T.StructField("retrieved_at", T.TimestampType())]),
    "indicator_directions": T.StructType([
        T.StructField("id", _L), T.StructField("desired_direction", _S)]),
    "rejection_report": T.StructType([
        T.StructField("date", _S), T.StructField("center", _S),
        T.StructField("type_of_government_assistance", _S),
        T.StructField("nys_wms_rejection_code", _S), T.StructField("total", _S)]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema (when it has one)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


class Tables:
    """Lazily scanned tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_value: str = "NA", multi_line: bool = True) -> DataFrame:
    """Read a CSV extract with a header row.

    Empty cells and ``NA`` are missing.  Without a schema the types are
    inferred, which costs an extra pass; pass one for large inputs.  Quoted
    empty strings stay ``''`` in Spark, so text columns are blanked to null.
    Quoted texts may hold line breaks; that keeps Spark from splitting a file,
    so turn ``multi_line`` off for large files known to have none.
    """
    reader = spark.read.option("header", True).option("nullValue", null_value) \
        .option("escape", '"').option("mode", "PERMISSIVE").option("multiLine", multi_line)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text}) if text else df


def scan_filtered(df: DataFrame, **equals) -> DataFrame:
    """Keep rows whose columns equal the given values (or lie in given lists).

    The test sits directly on the scan, so Parquet sees it as a pushed filter.
    """
    cond: Column | None = None
    for col, value in equals.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            test = F.col(col).isin(list(value))
        else:
            test = F.col(col) == F.lit(value)
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)


def scan_limited(df: DataFrame, limit: int | None, order_by: Iterable[str | Column]) -> DataFrame:
    """Cap a read at ``limit`` rows, taken in a fixed order so reruns agree.

    Spark plans an ordered limit as a per-partition top-n followed by one
    merge, so only ``limit`` rows per task cross the network.
    """
    if limit is None:
        return df
    return df.orderBy(*order_by).limit(int(limit))
