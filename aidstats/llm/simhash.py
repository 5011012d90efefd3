"""Near duplicates by SimHash: fingerprints, pigeonhole blocks and connected components.

A text's words (ASCII letters in lower case, split at ASCII white space) form
overlapping shingles; each bit of the 64-bit fingerprint is set if it is set
in more than half of the shingles' hashes.  Texts whose fingerprints differ
in few bits are near duplicates.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aidstats.llm._components import connected_components, stored, with_row_key
from aidstats.llm._text import in_chunks, split_words, starts_of

SEED = 42
#: Above this many fingerprints in one block, close pairs are found by their shared neighbours.
CROWDED = 64


def bit_majorities(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of 64-bit hashes, the bits set in more than half of them; zero for an empty run."""
    ones = np.zeros((len(counts), 64), np.int64)
    # Eight byte-wide counters fit in a number, so hashes are added up in groups of at most 255.
    groups = -(-counts // 255)
    sizes = np.full(int(groups.sum()), 255)
    last = np.cumsum(groups) - 1
    full = counts > 0
    sizes[last[full]] = (counts - 255 * (groups - 1))[full]
    if len(sizes):
        begin, owner = starts_of(sizes), np.repeat(np.arange(len(counts)), groups)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        for shift in range(8):
            lanes = np.add.reduceat((hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101), begin)
            per_byte = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
            ones[owner[first], shift::8] = np.add.reduceat(per_byte, first)
    majority = (2 * ones > counts[:, None]).astype(np.uint8)
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def simhash_of(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Fingerprint of each text; null and texts without words have zero."""
    counts, words = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_py() or ""
    data = joined.encode()
    ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    width = np.repeat(np.minimum(counts, shingle_words), shingles)
    first = np.arange(int(shingles.sum())) + np.repeat(starts_of(counts) - starts_of(shingles), shingles)
    digest = xxhash.xxh64_intdigest
    spans = zip(begins[first].tolist(), ends[first + width - 1].tolist())
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in spans), np.uint64, len(first))
    return bit_majorities(hashes, shingles)


def add_simhash(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """(key, simhash) for every row; the 64 bits are kept in a signed long."""
    schema = StructType([df.schema[key], StructField("simhash", LongType())])

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = simhash_of(batch.column(text), shingle_words).view(np.int64)
        return pa.RecordBatch.from_arrays([batch.column(key), pa.array(found)], [key, "simhash"])

    return df.select(key, text).mapInArrow(in_chunks(transform, text, 4 << 20), schema)


def _block_masks(max_bits: int) -> list[int]:
    """Masks of two blocks each, out of max_bits + 2 blocks of the 64 bits.

    Differing bits touch at most max_bits blocks, so two fingerprints that
    close agree in at least one pair of blocks.
    """
    blocks = np.array_split(np.arange(64), max_bits + 2)
    return [sum(1 << int(bit) for block in pair for bit in block) for pair in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _neighbours(value: Column, mask: Column) -> Column:
    """The value itself, and with each one bit outside the mask flipped."""
    bits = F.array(*(F.lit(_signed(1 << bit)) for bit in range(64)))
    free = F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0)
    return F.concat(F.array(value), F.transform(free, lambda bit: value.bitwiseXOR(bit)))


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has (node, simhash), each simhash once.  Fingerprints are
    joined on blocks of bits and verified by their Hamming distance.  A block
    shared by many is not joined pair by pair: with max_bits = 2, two of its
    members are close exactly if one flip in each can make them equal, so
    they are grouped by those neighbours and linked to the least member of
    each group.  That finds the same components from far fewer rows.
    """
    masks = F.array(*(F.lit(_signed(mask)) for mask in _block_masks(max_bits)))
    blocks = prints.select("node", "simhash", F.explode(masks).alias("mask"))
    blocks = blocks.withColumn("block", F.col("simhash").bitwiseAND(F.col("mask")))
    sizes = blocks.groupBy("mask", "block").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(blocks.join(sizes, ["mask", "block"]), "simhash-blocks")
    crowded = F.col("size") > (CROWDED if max_bits == 2 else (1 << 62))
    few = shared.where(~crowded).drop("size")
    other = few.select("mask", "block", F.col("node").alias("other"), F.col("simhash").alias("other_simhash"))
    pairs = (few.join(other, ["mask", "block"]).where("node > other")
             .where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("other_simhash"))) <= max_bits)
             .select(F.col("node").alias("a"), F.col("other").alias("b")))
    near = shared.where(crowded).select("mask", "node", F.explode(_neighbours(F.col("simhash"), F.col("mask"))).alias("neighbour"))
    groups = near.groupBy("mask", "neighbour").agg(F.min("node").alias("b"), F.collect_set("node").alias("members"))
    stars = groups.where("size(members) > 1").select(F.explode("members").alias("a"), "b").where("a != b")
    return pairs.union(stars).distinct()


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(key, simhash, component_id): component_id is the smallest key reachable over close fingerprints.

    Rows with null, empty or white-space texts all have the fingerprint zero
    and are linked like any other.  Equal fingerprints are merged before any
    comparison, so groups of copies cost one row.  An empty table gives an
    empty result.
    """
    hashed = stored(add_simhash(df, key, text, shingle_words), "simhash")
    prints = hashed.groupBy("simhash").agg(F.min(key).alias("node"))
    found = connected_components(close_pairs(prints, max_bits))
    joined = prints.join(found, "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(joined, "simhash").select(key, "simhash", "component_id")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest key, null being the greatest.

    Rows are told apart by a number of their own, so those without a key are
    kept like any other, and of rows that repeat a key and a text one stays.
    """
    rows = with_row_key(df, "near-duplicates")
    groups = near_duplicate_groups(rows, "_row", **options).select("_row", "component_id")
    order = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), "_row")
    kept = groups.join(rows.select("_row", key), "_row").groupBy("component_id").agg(F.min(order)["_row"].alias("_row"))
    return rows.join(kept.select("_row"), "_row", "left_semi").select(*df.columns)
