"""Mix sources to target weights by Pareto order sampling.

Each source has a target size in words.  Every document gets an expected
number of copies; its whole part is certain, and the rest is an inclusion
probability.  Documents are ranked by random odds divided by their inclusion
odds, and the first of them that fill the source's remaining words are taken
once more.  The random numbers depend on the key and a seed only; rows
without a key draw by their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidstats.llm._components import stored, with_row_key

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
#: Expected copies grow with the size of a document to this power, so that long documents are somewhat preferred.
TILT = 0.25
#: Ranks are counted in bins before the one bin at the limit is sorted.
BINS_PER_OCTAVE = 256


def share_level(total: Column, weight: str, cap: str, *partition: str) -> Column:
    """The level at which ``sum(least(cap, level * weight))`` is ``total``, over each partition.

    Rows are filled in the order in which they reach their caps.  What full
    rows can't take is shared among the others by weight, until none is above
    its cap.
    """
    order = Window.partitionBy(*partition).orderBy(F.col(cap) / F.col(weight), cap)
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum(weight).over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (total - full) / rest


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, target): all words shared among the sources by weight.

    Sources in the order of their names, null last, have the given weights in
    turn.  No target is above three times its source's words; the excess goes
    to the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    sources = sources.withColumn("cap", F.col("source_size") * float(MOST_COPIES))
    total = F.sum("source_size").over(Window.partitionBy()).cast("double")
    sources = sources.withColumn("total", total)
    sources = sources.withColumn("level", share_level(F.col("total"), "weight", "cap"))
    level = F.max("level").over(Window.partitionBy())
    return sources.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def copies_to_take(sizes: DataFrame, targets: DataFrame, key: str = "doc_id", seed: int = 0, tilt: float = TILT,
                   row: str | None = None) -> DataFrame:
    """Add source_size, target and copies (how often to take each document, 0 to 3) to (key, source, size).

    The copies of a source's documents add up to its target, but for half a
    document at most.  Documents without words are not taken.  ``row`` names
    a unique column that tells rows with a null or repeated key apart.
    """
    same = lambda other: F.col("source").eqNullSafe(F.col(other))
    classes = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")).withColumnRenamed("source", "of")
    classes = classes.join(targets, F.col("of").eqNullSafe(F.col("source"))).withColumns({
        "cap": F.col("n") * F.col("size") * float(MOST_COPIES), "weight": F.col("n") * F.pow("size", F.lit(1 + tilt))})
    scales = classes.withColumn("level", share_level(F.col("target"), "weight", "cap", "of")).groupBy("of").agg(F.max("level").alias("scale"))
    plans = stored(targets.join(scales, same("of"), "left").select(F.col("source").alias("of"), "source_size", "target", "scale"), "mixing")

    expected = F.least(F.lit(float(MOST_COPIES)), F.col("scale") * F.pow("size", F.lit(tilt)))
    docs = sizes.join(plans, same("of"), "left").drop("of").withColumn("expected", F.when(F.col("size") > 0, expected).otherwise(0.0))
    docs = docs.withColumn("whole", F.floor(F.col("expected") + 1e-9))
    chance = F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0))
    # A null leaves the hash as it is, so the row only counts where there is no key.
    drawn_by = [key, *([F.when(F.col(key).isNull(), F.col(row))] if row else [])]
    draw = (F.pmod(F.xxhash64(F.lit(seed), *drawn_by), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # The logarithm keeps the order; documents without a chance come last.
    rank = F.when(chance > 1e-9, F.log2(draw / (1 - draw)) - F.log2(chance / (1 - chance)))
    docs = docs.withColumn("rank", rank).withColumn("bin", F.floor(F.col("rank") * BINS_PER_OCTAVE))

    left = F.max("target").over(Window.partitionBy("source")) - F.sum("certain").over(Window.partitionBy("source"))
    bins = docs.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.sum(F.col("size") * F.col("whole")).alias("certain"),
                                             F.max("target").alias("target"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    bins = bins.withColumn("left", left).where("bin is not null").withColumn("before", so_far - F.col("words"))
    last = bins.where("before < left").groupBy(F.col("source").alias("of")).agg(
        F.max("bin").alias("last_bin"), F.max("left").alias("left"), F.max("before").alias("before"))
    docs = docs.join(last, same("of"), "left").drop("of")
    at_limit = F.coalesce(F.col("bin") == F.col("last_bin"), F.lit(False))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("rank", key, *([row] if row else [])).rowsBetween(Window.unboundedPreceding, 0))
    limit = docs.where(at_limit).withColumn("extra", (F.col("before") + running - F.col("size") / 2 <= F.col("left")).cast("int"))
    others = docs.where(~at_limit).withColumn("extra", F.coalesce((F.col("bin") < F.col("last_bin")).cast("int"), F.lit(0)))
    return others.union(limit).withColumn("copies", (F.col("whole") + F.col("extra")).cast("int")).select(
        *sizes.columns, "source_size", "target", "copies")


def document_sizes(df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", row: str | None = None) -> DataFrame:
    """(key, source, size): the number of words of each whole text, 0 for null; with ``row``, that column too."""
    return df.select(key, *([row] if row else []), F.col(source).alias("source"),
                     F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def plan_mix(df: DataFrame, key: str = "doc_id", seed: int = 0, row: str | None = None) -> DataFrame:
    """(key, source, size, source_size, target, copies) for every document; with ``row``, that column too."""
    sizes = stored(document_sizes(df, key, row=row), "mixing")
    return copies_to_take(sizes, stored(source_targets(sizes), "mixing"), key, seed, row=row)


def mix(df: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mixed corpus: every row as many times as the mix takes it, also without a key."""
    rows = with_row_key(df, "mixing")
    copies = plan_mix(rows, key, seed, "_row").where("copies > 0").select("_row", F.sequence(F.lit(1), "copies").alias("_copies"))
    return rows.join(copies, "_row").withColumn("_copy", F.explode("_copies")).select(*df.columns)
