"""Import CSV extracts into typed tables, with damaged lines set aside, and profile the tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidstats.session import new_work_dir

#: Name of the column that holds a damaged line while an extract is read.
DAMAGED = "_damaged_line"
#: How tables are stored.  Long texts that recur are kept once for each file part, also if there are many of them.
STORAGE = {"compression": "zstd", "parquet.dictionary.page.size": 8 << 20}


def read_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV extract with a header line as typed rows, and the text of each damaged line in ``_damaged_line``.

    A line is damaged if it has too few or too many fields or a value that
    doesn't fit its column's type.  An empty field and ``NA`` are missing
    values; all other text stays as it is.  The header must name the schema's
    columns in their order.  Quoted texts may hold line breaks, so each file is
    read by one task; large extracts should come as several files.
    """
    full = T.StructType([*schema.fields, T.StructField(DAMAGED, T.StringType())])
    return (spark.read.schema(full).option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("escape", '"').option("nullValue", "NA").option("emptyValue", "NA")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", DAMAGED).csv(path))


def import_extract(spark: SparkSession, path: str, schema: T.StructType, name: str, out_dir: str) -> DataFrame:
    """Write an extract as the table ``out_dir/<name>`` and its damaged lines to ``out_dir/damaged/<name>``.

    Earlier output is replaced, so importing the same extract again gives the
    same tables.  The lines keep their text beside the extract's name.  Returns
    the written table.
    """
    # Stored once with all columns: a CSV scan that needs only some of them checks no others.
    staged = new_work_dir(spark, "extract-rows")
    rows = read_extract(spark, path, schema)
    rows.write.options(**STORAGE).parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    table, damaged = os.path.join(out_dir, name), os.path.join(out_dir, "damaged", name)
    rows.where(F.col(DAMAGED).isNull()).drop(DAMAGED).write.mode("overwrite").options(**STORAGE).parquet(table)
    rows.where(F.col(DAMAGED).isNotNull()).select(F.lit(name).alias("source"), F.col(DAMAGED).alias("line")).write.mode("overwrite").parquet(damaged)
    return spark.read.schema(schema).parquet(table)


def _comparable(field: T.StructField) -> Column:
    """A value as text that is the same for equal values only."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)
    elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0)  # both zeros are one value
    return value.cast("string")


def profile_columns(df: DataFrame, source: str) -> DataFrame:
    """One row per column: its place and name, filled and different values, and its longest text.

    All columns are turned into rows of (place, value) and counted per value
    first, so a value that fills most of a column is added up before the
    shuffle, and the exact number of different values is a count of rows.
    """
    fields = df.schema.fields
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), _comparable(f).alias("value")) for i, f in enumerate(fields, 1)]))
    per_value = df.select(cells.alias("c")).groupBy("c.position", "c.value").agg(F.count(F.lit(1)).alias("n"))
    found = per_value.groupBy("position").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("distinct_values"), F.max(F.char_length("value")).alias("longest"))
    # The places come from the schema, so an empty table has its rows too.
    places = reduce(DataFrame.unionByName, [df.sparkSession.range(1).select(
        F.lit(i).alias("position"), F.lit(f.name).alias("name"), F.lit(isinstance(f.dataType, T.StringType)).alias("_text")) for i, f in enumerate(fields, 1)])
    number = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "filled", "distinct_values")]
    return places.join(found, "position", "left").select(
        F.lit(source).alias("source"), "position", "name", *number, F.when(F.col("_text"), F.col("longest")).alias("longest"))


def import_extracts(spark: SparkSession, paths: dict[str, str], schemas: dict[str, T.StructType], out_dir: str) -> DataFrame:
    """Import each extract in ``paths`` (name to location) and profile the written tables."""
    return reduce(DataFrame.unionByName, [profile_columns(import_extract(spark, path, schemas[name], name, out_dir), name)
                                          for name, path in paths.items()])
