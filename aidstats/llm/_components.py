"""Connected components of an edge list, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidstats.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write to the session's shared folder and read back, so that lost executors cost no earlier step."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, stored with a unique number in ``_row``, as keys may be null or repeated."""
    return stored(df.withColumn("_row", F.monotonically_increasing_id()), purpose)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's greater neighbours to the smallest node among its neighbours and itself.

    The minimum is a map-side aggregate, and the join back is one row against
    many, which adaptive execution can split.
    """
    links = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    links = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = links.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return links.join(least, "node").where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
    return moved.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node each node of ``edges`` (a, b) is connected to.

    Large-star and small-star steps alternate until the edges stay the same;
    every component is then a star around its smallest node.  The number of
    steps grows with the logarithm of the largest component.  Nodes without
    an edge to another node have no row.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
