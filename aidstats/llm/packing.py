"""Pack documents into training sequences of a fixed length without padding.

A document is cut into full sequences, and what remains of it is packed with
other remainders.  Which lengths go together is a cutting-stock problem over
the histogram of the remainders' lengths, solved on the driver by column
generation: a linear program weighs patterns of lengths, and a knapsack
program looks for a pattern that is worth more than a sequence.  The weights
are rounded down to whole sequences, and each full pattern takes the next
documents of its lengths, which are ranked for that over the whole table.  The
documents left over are laid end to end and cut wherever a sequence is full.
The last sequence is cut into parts whose lengths are powers of two, as those
need no padding.

The driver sees one number for each length, so its work doesn't grow with the
table.  Null and empty texts are documents of the end id alone.  Keys may be
null or repeated: each row is packed for itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidstats.llm._components import stored
from aidstats.llm._text import ragged, starts_of
from aidstats.llm.token_files import encode_texts

SEQUENCE = 2048
#: The linear program stops when no weights can need this part fewer sequences, or after so many rounds.
TOLERANCE, ROUNDS = 1e-3, 100


# Patterns ---------------------------------------------------------------------

def _times(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """A matrix-vector product without the threads of a linear algebra library, which can hang beside Spark's."""
    return np.einsum("ij,j->i", matrix, vector)


def _first_patterns(lengths: np.ndarray, demand: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A first solution: patterns as columns (one for each length), how often to use them, and the columns' inverse.

    The longest remainder that fits is added until none does, and the pattern
    is used until one of its lengths is exhausted.  That length is in no later
    pattern, so the columns are triangular in the order of exhaustion.
    """
    left, columns, uses, order = demand.astype(float), [], [], []
    open_ = list(range(len(lengths)))
    while open_:
        column, room, here = np.zeros(len(lengths)), size, lengths[open_]
        while (at := int(np.searchsorted(here, room, "right")) - 1) >= 0:
            times = room // here[at] if at == 0 else 1
            column[open_[at]] += times
            room -= times * here[at]
        used = np.flatnonzero(column)
        times = (left[used] / column[used]).min()
        gone = used[left[used] / column[used] <= times * (1 + 1e-12)].tolist()
        left[used] -= times * column[used]
        order += gone
        columns.append(column)
        uses.append(times)
        for other in gone[1:]:  # exhausted at the same time: a pattern of its own, not used
            columns.append(np.eye(1, len(lengths), other)[0])
            uses.append(0.0)
        open_ = [i for i in open_ if i not in gone]
    patterns, inverse = np.array(columns).T, np.zeros((len(order), len(order)))
    for nth, length in enumerate(order):
        for earlier in np.flatnonzero(patterns[length, :nth]):
            inverse[nth] -= patterns[length, earlier] * inverse[earlier]
        inverse[nth, length] += 1
        inverse[nth] /= patterns[length, nth]
    return patterns, np.array(uses), inverse


def _most_valuable(lengths: np.ndarray, values: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The pattern with the greatest total value that fits, each length as often as wanted, by dynamic programming."""
    best, last = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(1, size + 1):
        fitting = int(np.searchsorted(lengths, room, "right"))
        best[room] = best[room - 1]
        if fitting:
            totals = best[room - lengths[:fitting]] + values[:fitting]
            at = int(totals.argmax())
            if totals[at] > best[room]:
                best[room], last[room] = totals[at], at
    column, room = np.zeros(len(lengths)), size
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            column[last[room]] += 1
            room -= int(lengths[last[room]])
    return float(best[size]), column


def cut_patterns(lengths: np.ndarray, demand: np.ndarray, size: int = SEQUENCE, tolerance: float = TOLERANCE,
                 rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) of ascending ``lengths`` and whole numbers of uses within the demand, by column generation."""
    if not len(lengths):
        return np.zeros((0, 0)), np.zeros(0, np.int64)
    columns, uses, inverse = _first_patterns(lengths, demand, size)
    for _ in range(rounds):
        value, column = _most_valuable(lengths, inverse.sum(axis=0), size)
        # No solution needs fewer sequences than the present one divided by this value.
        if value <= 1 + tolerance:
            break
        change = _times(inverse, column)
        rising = change > 1e-9
        steps = np.full(len(uses), np.inf)
        steps[rising] = uses[rising] / change[rising]
        out = int(steps.argmin())
        uses = np.maximum(uses - steps[out] * change, 0.0)
        uses[out] = steps[out]
        columns[:, out] = column
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    uses = np.floor(uses + 1e-6).astype(np.int64)
    while (over := _times(columns, uses) > demand).any():  # rounding errors only
        uses[np.flatnonzero((columns[over] > 0).any(axis=0) & (uses > 0))] -= 1
    return columns, uses


# Places -----------------------------------------------------------------------

@dataclass
class Plan:
    """Where the remainder of every ranked document goes; all arrays are bounded by the number of lengths and patterns."""

    size: int
    #: By length: the rank of its first document, how many are in patterns, and where the others start in the line of leftovers.
    first: np.ndarray
    packed: np.ndarray
    line: np.ndarray
    #: By runs of documents in the same place of the same pattern: first rank, copies in a sequence, length, first sequence, offset.
    runs: np.ndarray
    #: Sequences before the leftovers, and where in the line each sequence of its last part starts.
    sequences: int
    last: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, sequences: int, size: int = SEQUENCE) -> Plan:
        """From the number of documents by length of remainder (0 to size - 1) and that of the full sequences."""
        first = starts_of(counts)
        lengths = np.flatnonzero(counts[1:]) + 1
        columns, uses = cut_patterns(lengths, counts[lengths], size)
        packed, runs = np.zeros(size, np.int64), []
        for column, times in zip(columns.T.astype(np.int64), uses.tolist()):
            if times and int(column @ lengths) == size:
                offset = 0
                for length, copies in zip(lengths[column > 0].tolist(), column[column > 0].tolist()):
                    runs.append((int(first[length] + packed[length]), copies, length, sequences, offset))
                    packed[length] += copies * times
                    offset += copies * length
                sequences += times
        left = (counts - packed) * np.arange(size)
        total = int(left.sum())
        powers = [1 << bit for bit in reversed(range(size.bit_length())) if total % size >> bit & 1]
        last = total // size * size + np.concatenate(([0], np.cumsum(powers))).astype(np.int64)
        return cls(size, first, packed, starts_of(left), np.array(sorted(runs), np.int64).reshape(-1, 5), sequences, last)

    def _sequence_at(self, position: np.ndarray) -> np.ndarray:
        """Number of the leftover sequence that a place in the line belongs to."""
        return np.where(position < self.last[0], position // self.size, self.last[0] // self.size + np.searchsorted(self.last, position, "right") - 1)

    def _start_of(self, sequence: np.ndarray) -> np.ndarray:
        full = self.last[0] // self.size
        return np.where(sequence < full, sequence * self.size, self.last[np.clip(sequence - full, 0, len(self.last) - 1)])

    def pieces(self, tokens: np.ndarray, rank: np.ndarray, sequence: np.ndarray) -> tuple[np.ndarray, ...]:
        """How many pieces each document has, and the length, sequence and offset of all pieces in order.

        ``sequence`` is the first of the full sequences that the document has to itself.
        """
        full, rest = np.divmod(tokens, self.size)
        nth = rank - self.first[rest]
        left = (rest > 0) & (nth >= self.packed[rest])
        position = self.line[rest] + (nth - self.packed[rest]) * rest
        low = np.where(left, self._sequence_at(position), 0)
        ends = np.where(left, self._sequence_at(position + rest - 1) - low + 1, rest > 0)
        counts = full + ends
        owner = np.repeat(np.arange(len(tokens)), counts)
        place = ragged(np.zeros(len(tokens), np.int64), counts)
        length, to, offset = np.full(len(owner), self.size), sequence[owner] + place, np.zeros(len(owner), np.int64)
        in_run = (place >= full[owner]) & ~left[owner]
        one = owner[in_run]
        if len(one):
            start, copies, size, base, shift = self.runs[np.searchsorted(self.runs[:, 0], rank[one], "right") - 1].T
            turn, copy = np.divmod(rank[one] - start, copies)
            length[in_run], to[in_run], offset[in_run] = rest[one], base + turn, shift + copy * size
        in_line = (place >= full[owner]) & left[owner]
        one = owner[in_line]
        number = low[one] + place[in_line] - full[one]
        start = np.maximum(position[one], self._start_of(number))
        length[in_line] = np.minimum(position[one] + rest[one], self._start_of(number + 1)) - start
        to[in_line], offset[in_line] = self.sequences + number, start - self._start_of(number)
        return counts, length, to, offset


# Documents --------------------------------------------------------------------

def _ranked(documents: DataFrame, size: int) -> DataFrame:
    """(_row, rank, sequence): each document's place in the order of its remainder's length, and its first full sequence.

    Rows are dealt to tasks by ranges of the order and numbered there; the
    sizes of the ranges before are added afterwards.
    """
    def number(batches):
        part, rank, sequence = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            full = batch.column("n").to_numpy() // size
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(np.full(len(full), part)), pa.array(rank + np.arange(len(full))),
                                              pa.array(sequence + np.cumsum(full) - full), pa.array(full)], ["_row", "part", "rank", "sequence", "full"])
            rank, sequence = rank + len(full), sequence + int(full.sum())

    order = [F.col("n") % size, F.col("_row")]
    placed = stored(documents.select("_row", "n").repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(number, "_row long, part long, rank long, sequence long, full long"), "packing")
    # One row for each range, so always small.
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum("full").alias("fulls"))
    before = Window.orderBy("part")
    parts = parts.select("part", (F.sum("rows").over(before) - F.col("rows")).alias("_rows"), (F.sum("fulls").over(before) - F.col("fulls")).alias("_fulls"))
    return placed.join(F.broadcast(parts), "part").select("_row", (F.col("rank") + F.col("_rows")).alias("rank"), (F.col("sequence") + F.col("_fulls")).alias("sequence"))


def pack(df: DataFrame, definition: str, end_id: int, size: int = SEQUENCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, start, doc_tokens, sequence_id, offset, ids): every piece of every document with its place in a sequence.

    ``ids`` holds little-endian 32-bit numbers, ``start`` counts the document's
    ids before the piece, ``doc_tokens`` all of them with the end id.
    ``sequence_id`` is unique to a sequence, and its pieces follow one another
    from offset 0.
    """
    encoded = encode_texts(df, definition, end_id, key, text)
    documents = stored(encoded.withColumns({"_row": F.monotonically_increasing_id(), "n": (F.octet_length("ids") / 4).cast("long")}), "packing")
    counts, sequences = np.zeros(size, np.int64), 0
    for row in documents.groupBy((F.col("n") % size).alias("rest")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.floor(F.col("n") / size)).alias("full")).collect():
        counts[row.rest] = row.n
        sequences += row.full
    plan = Plan.of(counts, sequences, size)

    def cut(batches):
        for batch in batches:
            tokens = batch.column("n").to_numpy()
            pieces, length, sequence, offset = plan.pieces(tokens, batch.column("rank").to_numpy(), batch.column("sequence").to_numpy())
            owner = pa.array(np.repeat(np.arange(len(tokens)), pieces))
            ids = batch.column("ids")
            first = int(np.frombuffer(ids.buffers()[1], np.int32)[ids.offset]) if len(ids) else 0
            ends = first + np.concatenate(([0], np.cumsum(length) * 4)).astype(np.int32)
            found = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), ids.buffers()[2]])
            before = np.cumsum(length) - length
            start = before - np.repeat(before[starts_of(pieces)], pieces)
            yield pa.RecordBatch.from_arrays([batch.column(key).take(owner), pa.array(start), batch.column("n").take(owner), pa.array(sequence), pa.array(offset), found],
                                             [key, "start", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = df.schema[key].dataType.simpleString()
    return documents.join(_ranked(documents, size), "_row").select(key, "n", "rank", "sequence", "ids").mapInArrow(
        cut, f"`{key}` {kind}, start long, doc_tokens long, sequence_id long, offset long, ids binary")
