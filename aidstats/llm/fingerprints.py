"""Document fingerprints from prefix polynomial hashes.

A text of code points c0, c1, ... has the prefix hashes
``H[i] = c0 * B^0 + ... + c(i-1) * B^(i-1)`` modulo a prime.  With that array
any two spans, of one text or of two, are compared in constant time, and the
longest common extension of two positions is found by binary search.

A fingerprint keeps the text's length, the hash of the whole text under two
bases, the hashes of its prefixes and suffixes at lengths that grow by a fixed
ratio, and the smallest hashes of all its short spans.  Two fingerprints
therefore tell, without the texts, how much of these agrees from either end,
and how many spans they share wherever those stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aidstats.llm._text import code_points, filled, in_chunks, ragged, starts_of

PRIME = np.uint64((1 << 31) - 1)
BASES = (1_000_003, 754_974_721)
#: Prefix and suffix lengths kept in a fingerprint: four for each doubling.
SHORTEST, STEPS = 8, 4
#: Code points of a short span, and how many spans' hashes are kept.
SPAN, KEPT = 24, 64


def _mod(x: np.ndarray) -> np.ndarray:
    """x modulo the Mersenne prime, by folding its high bits."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    """base^0 .. base^(size-1), by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate((out, _mod(out * np.uint64(pow(base, len(out), int(PRIME))))))
    return out


def _table(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(10, int(size).bit_length()))


class PrefixHashes:
    """Prefix hashes of one text, for span comparisons."""

    def __init__(self, points: np.ndarray):
        self.length = len(points)
        self.powers = [_table(b, self.length + 1) for b in BASES]
        self.sums = []
        for powers in self.powers:
            terms = _mod((points.astype(np.uint64) + np.uint64(1)) * powers[: self.length])
            self.sums.append(_mod(np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))))

    def same(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether both spans of this length are equal (up to a hash collision)."""
        for powers, mine, theirs in zip(self.powers, self.sums, other.sums):
            a = (int(mine[start + length]) - int(mine[start])) % int(PRIME)
            b = (int(theirs[other_start + length]) - int(theirs[other_start])) % int(PRIME)
            low = min(start, other_start)
            if (a * int(powers[other_start - low]) - b * int(powers[start - low])) % int(PRIME):
                return False
        return True

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal span from the two positions on, by binary search."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start + low, other, other_start + low, middle - low):
                low = middle
            else:
                high = middle - 1
        return low


def _grid(longest: int) -> np.ndarray:
    """The lengths at which prefixes and suffixes are kept, up to ``longest``."""
    octaves = max(0, int(longest / SHORTEST).bit_length())
    lengths = np.unique((SHORTEST * 2.0 ** (np.arange(octaves * STEPS + 1) / STEPS)).astype(np.int64))
    return lengths[lengths <= longest]


def _least_spans(running: np.ndarray, starts: np.ndarray, counts: np.ndarray, inverse: np.ndarray) -> list[np.ndarray]:
    """The smallest distinct hashes of each text's spans; none for a text shorter than a span.

    Which spans these are depends on their content alone, so texts that share
    a passage tend to keep the same spans of it.
    """
    sizes = np.maximum(counts - SPAN + 1, 0)
    places = ragged(starts, sizes)
    hashes = _mod(_mod(running[places + SPAN] - running[places]) * inverse[places - np.repeat(starts, sizes)]).astype(np.uint32)
    # Four times as many hashes as needed lie below this limit on average; only those are sorted.
    limits = int(PRIME) * np.minimum(1.0, 4 * KEPT / np.maximum(sizes, 1))
    low = hashes < np.repeat(limits, sizes)
    ends = np.concatenate(([0], np.cumsum(low)))
    begins, few = starts_of(sizes), hashes[low]
    found = []
    for begin, size in zip(begins.tolist(), sizes.tolist()):
        least = np.unique(few[ends[begin]:ends[begin + size]])
        if len(least) < KEPT < size:
            least = np.unique(hashes[begin:begin + size])
        found.append(least[:KEPT].astype(">u4"))
    return found


def fingerprints_of(texts: pa.Array) -> list[str]:
    """Fingerprint of each text: length, whole hash, prefix and suffix hashes, then span hashes, in hexadecimal."""
    points, counts = code_points(filled(texts))
    starts = starts_of(counts)
    longest = int(counts.max(initial=0))
    grid = _grid(longest)
    within = np.arange(len(points)) - np.repeat(starts, counts)
    whole, ends = [], None
    for base in BASES:
        powers = _table(base, longest + 1)
        running = np.cumsum(_mod((points.astype(np.uint64) + np.uint64(1)) * powers[within]))
        running = np.concatenate((np.zeros(1, np.uint64), running))
        total = _mod(running[starts + counts] - running[starts])
        whole.append(total)
        if ends is None:
            # Suffixes start at different positions, so their hashes are brought
            # to the exponent zero with the inverse powers of the base.
            inverse = _table(pow(base, -1, int(PRIME)), longest + 1)
            kept = np.minimum(grid[None, :], counts[:, None])
            prefix = _mod(running[starts[:, None] + kept] - running[starts][:, None])
            cut = counts[:, None] - kept
            suffix = _mod(_mod(running[(starts + counts)][:, None] - running[starts[:, None] + cut]) * inverse[cut])
            ends = np.stack((prefix, suffix), axis=2).astype(">u4")
            spans = _least_spans(running, starts, counts, inverse)
    head = np.stack([counts.astype(np.uint64), *whole], axis=1).astype(">u4")
    used = np.searchsorted(grid, counts, "right")
    return [head[i].tobytes().hex() + ends[i, : used[i]].tobytes().hex() + spans[i].tobytes().hex() for i in range(len(counts))]


def _equal_ends(x: np.ndarray, y: np.ndarray, lengths: np.ndarray) -> int:
    """Code points that agree from the start and from the end, each rounded down to a kept length."""
    same = 0
    for side in (0, 1):
        low, high = 0, len(lengths)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if x[middle - 1, side] == y[middle - 1, side] else (low, middle - 1)
        same += int(lengths[low - 1]) if low else 0
    return same


def likeness(a: str, b: str) -> float:
    """Share of the longer text that the other one has too, told from two fingerprints.

    1 for equal texts only.  Otherwise the greater of two estimates: what
    agrees from the start and from the end, which is a lower bound, and what
    the texts share in short spans anywhere, told from the smallest span
    hashes of both together.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f), ">u4") for f in (a, b))
    shorter, longer = sorted((int(x[0]), int(y[0])))
    (x, p), (y, q) = ((f[3:3 + 2 * n].reshape(-1, 2), f[3 + 2 * n:]) for f in (x, y) for n in [len(_grid(int(f[0])))])
    same = min(_equal_ends(x, y, _grid(shorter)), shorter)
    if len(p) and len(q):
        hashes, times = np.unique(np.concatenate((p, q)), return_counts=True)
        common = float((times[:KEPT] == 2).mean())
        same = max(same, min(common / (1 + common) * (shorter + longer), shorter))
    return min(same, longer - 1) / longer


def add_fingerprints(df: DataFrame, columns: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Add a fingerprint column for each text column (``{text column: new column}``).

    Null is fingerprinted as the empty text; equal texts, repeated rows
    included, get equal fingerprints.  ``keep`` names the other columns to
    return (all by default); a new column replaces one of the same name.
    """
    kept = [f for f in df.schema.fields if f.name not in columns.values() and (keep is None or f.name in keep)]
    names = [f.name for f in kept]
    schema = StructType([*kept, *(StructField(name, StringType()) for name in columns.values())])

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        arrays = [batch.column(name) for name in names]
        arrays += [pa.array(fingerprints_of(batch.column(text)), pa.string()) for text in columns]
        return pa.RecordBatch.from_arrays(arrays, [*names, *columns.values()])

    return df.mapInArrow(in_chunks(transform, next(iter(columns)), 4 << 20), schema)


def likeness_column(a: str, b: str) -> Column:
    """``likeness`` of two fingerprint columns, 0 to 1; null where either is null."""
    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(left, right)], dtype="float64")

    return compare(F.col(a), F.col(b))
