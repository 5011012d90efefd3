"""Draw the documents that look most like a target collection, by importance resampling.

Documents and targets are compared by their runs of one to three words, each
counted in the bucket that its checksum falls in.  A bucket that is more usual
in the target adds to a document's weight, a less usual one takes from it.
The weight plus Gumbel noise ranks the documents, so taking the first ones is
a random draw without replacement in proportion to their importance.

A run's checksum goes on from that of the run without its last word.  The
frequent words and pairs of the corpus are looked up in a small table that
every task gets; all other runs are computed from their bytes.  Both give the
same buckets, so the totals are exact whatever the table holds.

Null texts have no runs.  Weight and score don't depend on other columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidstats.llm._components import stored
from aidstats.llm._text import filled, in_chunks, split_words, starts_of, sums

BUCKETS = 10_000
#: Entries of the table of frequent runs, at most.
HEAD_WORDS, HEAD_PAIRS = 4096, 65_536
#: A run is a candidate for the table if it makes up this part of some chunk's runs.
HEAD_SHARE = 1 / 20_000
#: Words up to this length, with the blank before them, are appended to checksums by table.
_TABLED = 64


def _word_bytes() -> np.ndarray:
    """What each byte of a text becomes: A-Z lower case, other ASCII but letters and digits a blank."""
    table = np.full(256, ord(" "), np.uint8)
    for first, last in ("09", "az"):
        table[ord(first):ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[128:] = np.arange(128, 256)
    return table


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case: how many each text has, and all in order."""
    texts = filled(texts).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    made = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_word_bytes()[data])])
    return split_words(made)


def place_in_text(counts: np.ndarray) -> np.ndarray:
    """Each word's place in its text, from 0, for texts of the given numbers of words."""
    return np.arange(int(counts.sum())) - np.repeat(starts_of(counts), counts)


@lru_cache(maxsize=1)
def _appending() -> np.ndarray:
    """[n, k, b]: what byte ``k`` of a checksum, if it is ``b``, becomes once ``n`` more bytes are appended."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    tables = np.empty((_TABLED + 1, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    for n in range(1, _TABLED + 1):
        tables[n] = step[tables[n - 1] & 255] ^ tables[n - 1] >> 8
    return tables


@dataclass
class FrequentRuns:
    """Checksums of the corpus's frequent words, and those of its frequent pairs with their buckets."""

    words: pa.Array
    states: np.ndarray
    #: Slots of pairs (first word's number * number of words + second's); -1 is free.
    pairs: np.ndarray
    pair_states: np.ndarray
    pair_buckets: np.ndarray

    @classmethod
    def of(cls, words: list[str], pairs: list[str], slots: int = 1 << 18) -> FrequentRuns:
        """Build the table; the pairs come in descending order, and of two that share a slot the first stays."""
        number = {w: i for i, w in enumerate(words)}
        made = cls(pa.array(words, pa.string()), np.array([crc32(w.encode()) for w in words], np.uint32),
                   np.full(slots, -1), np.zeros(slots, np.uint32), np.zeros(slots, np.int64))
        for pair in pairs:
            first, second = (number.get(w, -1) for w in pair.split(" "))
            code = first * len(words) + second
            if first >= 0 and second >= 0 and made.pairs[cls.slot(code, slots)] < 0:
                at, state = cls.slot(code, slots), crc32(pair.encode())
                made.pairs[at], made.pair_states[at], made.pair_buckets[at] = code, state, state % BUCKETS
        return made

    @staticmethod
    def slot(code, slots: int):
        return code * 40503 % slots


def run_buckets(texts: pa.Array, head: FrequentRuns) -> tuple[np.ndarray, list[np.ndarray]]:
    """How many words each text has, and for runs of 1, 2 and 3 words the bucket of the run that each word ends.

    A word with too few words before it in its text ends no such run and has -1.
    """
    counts, words = words_of(texts)
    coded = words.dictionary_encode()
    index, distinct = coded.indices.to_numpy(), coded.dictionary
    places = pc.fill_null(pc.index_in(distinct, head.words.cast(distinct.type)), -1).to_numpy(zero_copy_only=False)
    raw = distinct.cast(pa.large_binary())
    sizes = pc.binary_length(raw).to_numpy(zero_copy_only=False) + 1
    states = np.zeros(len(distinct), np.uint32)
    states[places >= 0] = head.states[places[places >= 0]]
    states[places < 0] = [crc32(w) for w in raw.filter(pa.array(places < 0)).to_pylist()]
    appended = _appending()

    def extend(before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Checksums of runs that go on with a blank and the given words."""
        size = sizes[word]
        short = np.minimum(size, _TABLED)
        out = spaced[word]
        for k in range(4):
            out = out ^ appended[short, k, before >> np.uint32(8 * k) & np.uint32(255)]
        for at in np.flatnonzero(size > _TABLED):
            out[at] = crc32(b" " + raw[int(word[at])].as_py(), int(before[at]))
        return out

    # A blank before the word: the checksum of one blank, with the word appended to it.
    blank = np.uint32(crc32(b" "))
    spaced = states.copy()
    for k in range(4):
        spaced ^= appended[np.minimum(sizes - 1, _TABLED), k, blank >> np.uint32(8 * k) & np.uint32(255)]

    nth = place_in_text(counts)
    one = (states % np.uint32(BUCKETS)).astype(np.int64)[index]
    second = np.flatnonzero(nth >= 1)
    first_word, word = index[second - 1], index[second]
    code = np.where((places[first_word] >= 0) & (places[word] >= 0), places[first_word].astype(np.int64) * len(head.words) + places[word], -2)
    slot = head.slot(code, len(head.pairs))
    tail = head.pairs[slot] != code
    pair_states, pair_buckets = head.pair_states[slot], head.pair_buckets[slot]
    pair_states[tail] = extend(states[first_word[tail]], word[tail])
    pair_buckets[tail] = pair_states[tail] % np.uint32(BUCKETS)
    two, three = np.full(len(index), -1), np.full(len(index), -1)
    two[second] = pair_buckets
    state_at = np.zeros(len(index), np.uint32)
    state_at[second] = pair_states
    third = np.flatnonzero(nth >= 2)
    three[third] = extend(state_at[third - 1], index[third]) % np.uint32(BUCKETS)
    return counts, [one, two, three]


def frequent_runs(df: DataFrame, text: str = "text", words: int = HEAD_WORDS, pairs: int = HEAD_PAIRS) -> FrequentRuns:
    """The most frequent words and pairs of all texts.

    A run that makes up a given part of the corpus makes up that part of some
    chunk, so each chunk passes on only the runs that do, which bounds what is
    shuffled.  The driver gets no more rows than the table may have.
    """
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, found = words_of(batch.column(text))
        coded = found.dictionary_encode()
        index, least = coded.indices.to_numpy().astype(np.int64), max(len(found) * HEAD_SHARE, 1)
        number = np.bincount(index, minlength=len(coded.dictionary))
        often = np.flatnonzero(number > least)
        second = np.flatnonzero(place_in_text(counts) >= 1)
        codes, repeats = np.unique(index[second - 1] * len(number) + index[second], return_counts=True)
        codes, repeats = codes[repeats > least], repeats[repeats > least]
        first, last = (coded.dictionary.take(pa.array(part)) for part in np.divmod(codes, max(len(number), 1)))
        runs = pa.concat_arrays([coded.dictionary.take(pa.array(often)), pc.binary_join_element_wise(first, last, pa.scalar(" ", first.type))])
        size = np.repeat([1, 2], [len(often), len(codes)])
        return pa.RecordBatch.from_arrays([runs.cast(pa.string()), pa.array(size), pa.array(np.concatenate((number[often], repeats)))], ["run", "words", "n"])

    found = stored(df.select(text).mapInArrow(in_chunks(count, text), "run string, words long, n long")
                   .groupBy("run", "words").agg(F.sum("n").alias("n")), "frequent-runs")
    top = [[r.run for r in found.where(F.col("words") == size).orderBy(F.desc("n"), "run").limit(most).collect()] for size, most in ((1, words), (2, pairs))]
    return FrequentRuns.of(*top)


def bucket_totals(df: DataFrame, head: FrequentRuns, text: str = "text") -> np.ndarray:
    """How many runs of all texts fall in each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)

        def add(batch: pa.RecordBatch) -> None:
            for found in run_buckets(batch.column(text), head)[1]:
                total[:] += np.bincount(found[found >= 0], minlength=BUCKETS)

        for _ in in_chunks(add, text)(batches):
            pass
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in df.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more usual each bucket is in the target, rounded down.

    One more run in every bucket keeps unseen ones finite.
    """
    everything, wanted = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * everything / ((s + 1) * wanted))) for s, t in zip(documents.tolist(), target.tolist())])


def importance(df: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", seed: int = 42) -> DataFrame:
    """(key, n_words, n_features, weight, score) of every document; the score is the weight plus noise that depends on seed and key."""
    head = frequent_runs(df, text)
    gains = bucket_gains(bucket_totals(df, head, text), bucket_totals(target, head, target_text))
    gains = np.append(gains, 0)  # what -1 looks up

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, found = run_buckets(batch.column(text), head)
        weights = sums(sum(gains[f] for f in found), counts)
        runs = counts + np.maximum(counts - 1, 0) + np.maximum(counts - 2, 0)
        return pa.RecordBatch.from_arrays([batch.column(key), *map(pa.array, (counts, runs, weights))], [key, "n_words", "n_features", "weight"])

    weighed = df.select(key, text).mapInArrow(in_chunks(weigh, text), f"`{key}` {df.schema[key].dataType.simpleString()}, n_words long, n_features long, weight long")
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((number + 0.5) / 4294967296.0)))
    return weighed.withColumn("score", F.col("weight") + noise)


def draw(scored: DataFrame, percent: int = 5, least_words: int = 20, key: str = "doc_id") -> DataFrame:
    """Add ``rank``: 1, 2, ... for the drawn documents by falling score, ties by key; null for the others.

    ``percent`` of the documents with enough words are drawn.  The rows are
    dealt to tasks by ranges of the order and numbered there, so a document's
    rank is its place in its range after the sizes of the ranges before.
    """
    scored = stored(scored, "importance").withColumn("_enough", F.col("n_words") >= least_words)
    order = [F.desc("_enough"), F.desc("score"), F.asc(key)]
    placed = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "importance")
    placed = placed.withColumns({"_range": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND((1 << 33) - 1)})
    ranges = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("n"), F.count_if("_enough").alias("enough"))
    wanted = F.floor(F.sum("enough").over(Window.partitionBy()) * percent / 100)
    # One row for each range, so always small.
    ranges = ranges.select("_range", (F.sum("n").over(Window.orderBy("_range")) - F.col("n")).alias("_before"), wanted.alias("_wanted"))
    rank = F.col("_before") + F.col("_at") + 1
    return placed.join(F.broadcast(ranges), "_range").select(*[c for c in scored.columns if c != "_enough"], F.when(rank <= F.col("_wanted"), rank).alias("rank"))


def resample(df: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The drawn documents with all their columns.

    Keys are expected to be unique; rows that share a key are drawn together.
    """
    drawn = draw(importance(df, target, key, text), percent, least_words, key).where("rank is not null").select(F.col(key).alias("_drawn")).distinct()
    return df.join(drawn, F.col(key).eqNullSafe(F.col("_drawn")), "left_semi")
