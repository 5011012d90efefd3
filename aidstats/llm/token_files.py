"""Token ids in compact files: canonical Huffman codes in independent blocks.

Codes come from the counts of all ids and have a limited length, so a table
decodes an id with one look-up.  A file set is a folder with two Parquet
tables: the code lengths, and the blocks.  A row of the latter is a block of
consecutive documents; it can be decoded by itself, from any of its
checkpoints, which keep the bit offset of every 256th id of a document.
Blocks are in ascending order of the key.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aidstats.llm._components import stored
from aidstats.llm._text import in_chunks, ragged, split_words, starts_of, sums

LONGEST_CODE = 20
CHECKPOINT = 256
BLOCK_BYTES = 1 << 20
#: Parts of words whose ids a worker remembers, at most.
REMEMBERED = 500_000
#: Text that is encoded at a time.
CHUNK_BYTES = 4 << 20
#: Words of these characters are cut into parts: printable ASCII, and Latin letters with one lower-case letter each.
_SIMPLE = "^[!-~À-ÖØ-öø-įı-ſ]+$"
_PARTS = "('s|'t|'re|'ve|'m|'ll|'d|[a-zß-ſ]+|[0-9]|[^a-z0-9ß-ſ]+)"


def _byte_characters() -> dict[int, int]:
    """The vocabulary writes bytes that don't print as the characters from 256 on, in order."""
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in printing)}


class WordEncoder:
    """Ids of single words, put together from the ids of their parts.

    The tokenizer drops white space and never joins words, so a text's ids
    are those of its words.  Simple words are cut as the tokenizer cuts them
    and their parts given to its model directly, which saves normalising
    them.  Other words are one part, which the whole tokenizer encodes.  Each
    part is encoded once as long as it is remembered.  Ids are kept in arrays,
    as Python would search hundreds of thousands of lists for garbage again
    and again.
    """

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        self.model = self.full.model
        self.byte_characters = _byte_characters()
        self._forget()

    def _forget(self) -> None:
        # The ids of the nth known part lie between two neighbouring ends.
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _learn(self, part: str, simple: bool) -> int:
        """Encode a new part; returns its place among the known ones."""
        if simple:
            written = part if part.isascii() else part.encode().decode("latin-1").translate(self.byte_characters)
            self.ids.extend([token.id for token in self.model.tokenize(written)])
        else:
            self.ids.extend(self.full.encode(part, add_special_tokens=False).ids)
        self.ends.append(len(self.ids))
        place = self.known[part] = len(self.known)
        return place

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all words in order."""
        if len(self.known) > REMEMBERED:
            self._forget()
        simple = pc.and_(pc.match_substring_regex(words, _SIMPLE), pc.invert(pc.match_substring(words, "<|")))
        words = pc.if_else(simple, pc.utf8_lower(words), words)
        mixed = pc.and_(simple, pc.match_substring_regex(words, "[^a-zß-ſ]"))
        cut = pc.replace_substring_regex(words.filter(mixed), _PARTS, r"\1 ")
        lists = pc.split_pattern(pc.replace_with_mask(words, mixed, cut), " ")
        parts = lists.flatten().dictionary_encode()
        others = set(words.filter(pc.invert(simple)).to_pylist())
        known, learn = self.known.get, self._learn
        places = np.array([learn(part, part not in others) if (place := known(part)) is None else place for part in parts.dictionary.to_pylist()], np.int64)
        ends = np.array(self.ends, np.int64)
        index = places[parts.indices.to_numpy()]
        starts, sizes = ends[index], ends[index + 1] - ends[index]
        return sums(sizes, pc.list_value_length(lists).to_numpy().astype(np.int64)), np.array(self.ids, np.uint32)[ragged(starts, sizes)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def encode_texts(df: DataFrame, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids): the ids of every whole text and the end id, as little-endian 32-bit numbers."""
    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, words = split_words(batch.column(text))
        coded = words.dictionary_encode()
        sizes, table = _encoder(definition)(coded.dictionary)
        index = coded.indices.to_numpy()
        ids = table[ragged(starts_of(sizes)[index], sizes[index])]
        ends = np.cumsum(sums(sizes[index], counts))
        ids = np.insert(ids, ends, end_id).astype("<u4")
        offsets = np.concatenate(([0], (ends + np.arange(1, len(ends) + 1)) * 4)).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.tobytes())])
        return pa.RecordBatch.from_arrays([batch.column(key), found], [key, "ids"])

    return df.select(key, text).mapInArrow(in_chunks(transform, text, CHUNK_BYTES), f"`{key}` {df.schema[key].dataType.simpleString()}, ids binary")


def _numbers_in(column: pa.BinaryArray) -> np.ndarray:
    """The ids of all documents of a column, one after another."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2][int(ends[0]):int(ends[-1])], "<u4")


def id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; the driver gets one row for each id."""
    def count(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            if len(batch):
                found = np.bincount(_numbers_in(batch.column("ids")))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(rows["id"].astype(np.int64), rows["n"].astype(np.float64)).astype(np.int64)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of the best prefix code with no code above ``longest`` bits, by package-merge; 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit codes of {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves, packages, levels = counts[used], np.zeros(0, np.int64), []
    for _ in range(longest):
        weights = np.concatenate((leaves, packages))
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        weights = weights[order]
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for is_leaf in reversed(levels):
        leaf_count = int(is_leaf[:taken].sum())
        lengths[used[:leaf_count]] += 1
        taken = 2 * (taken - leaf_count)
    return lengths


class Codebook:
    """Canonical codes: in the order of their lengths, then ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = max(int(lengths.max(initial=1)), 1)
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        spans = 1 << (self.width - lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts_of(spans) >> (self.width - lengths[order])
        self.symbols = np.zeros(1 << self.width, np.uint32)
        self.symbols[: int(spans.sum())] = np.repeat(order, spans)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the code length of each used id."""
        used = np.flatnonzero(self.lengths)
        rows = pa.table({"id": pa.array(used, pa.int64()), "length": pa.array(self.lengths[used], pa.int64())})
        spark.createDataFrame(rows, "id long, length long").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebook:
        """Read a stored codebook, which has at most one row for each id of the vocabulary."""
        rows = spark.read.parquet(path).toPandas()
        lengths = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
        lengths[rows["id"]] = rows["length"]
        return cls(lengths)

    def pack(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, bytes, np.ndarray]:
        """The codes of many documents, each from a new byte on.

        Returns how many bytes each document has, the bytes of all, and the
        bit offsets within its document of every 256th id.
        """
        lengths = self.lengths[ids]
        bits = sums(lengths, counts)
        sizes = -(-bits // 8)
        origins = starts_of(sizes) * 8
        at = starts_of(lengths) + np.repeat(origins - starts_of(bits), counts)
        # A code lies in at most two neighbouring 32-bit words, whose parts don't overlap and can be added.
        placed = self.codes[ids] << (64 - (at & 31) - lengths).astype(np.uint64)
        total = int(sizes.sum())
        room = total // 4 + 2
        words = np.bincount(at >> 5, placed >> np.uint64(32), room) + np.bincount((at >> 5) + 1, placed & np.uint64(0xFFFFFFFF), room)
        stretches = -(-counts // CHECKPOINT)
        marked = ragged(np.zeros(len(counts), np.int64), stretches) * CHECKPOINT + np.repeat(starts_of(counts), stretches)
        return sizes, words.astype(">u4").tobytes()[:total], at[marked] - np.repeat(origins, stretches)

    def unpack(self, data: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of many stretches at once, from their bit offsets and numbers of ids."""
        raw = np.frombuffer(data + bytes(4), np.uint8).astype(np.uint32)
        windows = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        out = np.empty(int(counts.sum()), np.uint32)
        order = np.argsort(-counts, kind="stable")
        at, to, left = offsets[order], starts_of(counts)[order], counts[order]
        for step in range(int(counts.max(initial=0))):
            active = int(np.searchsorted(-left, -step, "left"))
            at, to = at[:active], to[:active]
            look = (windows[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            symbols = self.symbols[look]
            out[to + step] = symbols
            at = at + self.lengths[symbols]
        return out


def write_token_files(encoded: DataFrame, codebook: Codebook, path: str, key: str = "doc_id") -> None:
    """Write the codebook, and the ids of all documents as blocks in ascending order of the key, to a new folder."""
    codebook.save(encoded.sparkSession, f"{path}/codes")
    kind = encoded.schema[key].dataType.simpleString()

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column("ids")
        counts = pc.binary_length(column).to_numpy().astype(np.int64) // 4
        sizes, data, marks = codebook.pack(_numbers_in(column), counts)
        ends, stretches = (np.concatenate(([0], np.cumsum(n))).astype(np.int32) for n in (sizes, -(-counts // CHECKPOINT)))
        return pa.RecordBatch.from_arrays([
            batch.column(key), pa.array(counts), pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(data)]),
            pa.ListArray.from_arrays(stretches, pa.array(marks, pa.int64()))], [key, "n", "data", "marks"])

    def block(part: int, start: int, rows: list[tuple]) -> pa.RecordBatch:
        names, counts, data, marks = zip(*rows)
        sizes = starts_of(np.array([len(d) for d in data])) * 8
        marks = np.concatenate([np.array(m) + size for m, size in zip(marks, sizes)])
        return pa.RecordBatch.from_pylist([{"part": part, "start": start, "keys": names, "counts": counts, "marks": marks, "data": b"".join(data)}], schema)

    def gather(batches):
        part, start, rows, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and size + len(row[2]) > BLOCK_BYTES:
                    yield block(part, start, rows)
                    start, rows, size = start + sum(r[1] for r in rows), [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield block(part, start, rows)

    packed = encoded.mapInArrow(in_chunks(pack, "ids", CHUNK_BYTES), f"`{key}` {kind}, n long, data binary, marks array<long>")
    arrow_key = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("keys", pa.list_(arrow_key)), ("counts", pa.list_(pa.int64())),
                        ("marks", pa.list_(pa.int64())), ("data", pa.binary())])
    blocks = packed.repartitionByRange(key).sortWithinPartitions(key).mapInArrow(
        gather, f"part int, start long, keys array<{kind}>, counts array<long>, marks array<long>, data binary")
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids) of every document in a file set; start counts the ids of all documents before it."""
    codebook, blocks = Codebook.load(spark, f"{path}/codes"), spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.max(F.col("start") + F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def unpack(batches):
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                counts = one["counts"].values.to_numpy()
                stretches = -(-counts // CHECKPOINT)
                sizes = np.full(int(stretches.sum()), CHECKPOINT)
                sizes[np.cumsum(stretches) - 1] = counts - CHECKPOINT * (stretches - 1)
                ids = codebook.unpack(one["data"].as_py(), one["marks"].values.to_numpy(), sizes)
                starts = starts_of(counts)
                offsets = np.concatenate((starts, [len(ids)])).astype(np.int32) * 4
                found = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4").tobytes())])
                first = one["before"].as_py() + one["start"].as_py()
                yield pa.RecordBatch.from_arrays([one["keys"].values, pa.array(starts + first), found], [key, "start", "ids"])

    # One row for each file that was written, so always small; otherwise the blocks would be shuffled for this join.
    return blocks.join(F.broadcast(before), "part").mapInArrow(unpack, f"`{key}` {kind}, start long, ids binary")


def checksums(decoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Replace the ids by their number and the checksum of their bytes."""
    return decoded.select(key, "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encode_to_files(df: DataFrame, definition: str, end_id: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode all whole texts, null as empty, and write them to a new folder."""
    encoded = stored(encode_texts(df, definition, end_id, key, text), "token-ids")
    write_token_files(encoded, Codebook(code_lengths(id_counts(encoded))), path, key)
