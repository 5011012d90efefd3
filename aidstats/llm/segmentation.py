"""Sampled SentencePiece segmentations and their lossless decoding.

A text is cut at its spaces; each word, with a mark for the space before it,
has a lattice of pieces.  Forward filtering sums the probabilities of all
segmentations up to every character, and backward sampling draws the pieces
from the end on.  The draws depend only on the row's key, the word's place
and a seed, so reruns give the same pieces wherever a row is processed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from aidstats.llm._pieces import SPACE, Lattice, Vocabulary, vocabulary
from aidstats.llm._text import code_points, in_chunks, ragged, starts_of, sums

#: Stands for a word mark that is part of the text itself, which is written as bytes.
HIDDEN = 0x10FFFF + 1


def _uniform(state: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) from 64-bit states, by the SplitMix finalizer."""
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def sample_pieces(vocab: Vocabulary, texts: pa.Array, seeds: np.ndarray, temperature: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts one after another, and how many each text has.

    Each text has one segmentation, drawn with probability proportional to
    the product of its pieces' probabilities to the power ``temperature``.
    """
    lists = pc.split_pattern(texts, " ")
    units = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    if empty.any():
        owner = np.repeat(empty, counts)
        units, counts = units.filter(pa.array(~owner)), np.where(empty, 0, counts)
    coded = units.dictionary_encode()
    words = coded.dictionary
    points, sizes = code_points(words)
    points = np.where(points == ord(SPACE), HIDDEN, points).astype(np.uint32)
    points = np.insert(points, starts_of(sizes), ord(SPACE))
    lattice = Lattice(vocab, points, sizes + 1)
    prob = vocab.zipf() ** temperature
    chance = lattice.chances(prob)

    # One state for each word in the texts.
    word = coded.indices.to_numpy()
    place = np.arange(len(word)) - np.repeat(starts_of(counts), counts)
    state = np.repeat(seeds, counts) + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    at = lattice.last[word]
    who = np.arange(len(word))
    drawn: list[tuple[np.ndarray, np.ndarray]] = []
    while len(who):
        state = state + np.uint64(0x9E3779B97F4A7C15)
        left = _uniform(state)
        edge, stop = lattice.first[at], lattice.first[at + 1] - 1
        left = left - chance[edge]
        more = np.flatnonzero((left >= 0) & (edge < stop))
        while len(more):
            edge[more] += 1
            left[more] -= chance[edge[more]]
            more = more[(left[more] >= 0) & (edge[more] < stop[more])]
        drawn.append((who, edge))
        at = lattice.source[edge]
        on = at < len(points)
        who, at, state = who[on], at[on], state[on]
    lengths = np.zeros(len(word), np.int64)
    for who, _ in drawn:
        lengths[who] += 1
    ends = np.cumsum(lengths) - 1
    edges = np.empty(int(lengths.sum()), np.int64)
    for step, (who, edge) in enumerate(drawn):
        edges[ends[who] - step] = edge
    ids = lattice.piece[edges]
    per_text = sums(lengths, counts)

    fallback = np.flatnonzero(ids == vocab.size)
    if len(fallback):
        letters = points[lattice.end[edges[fallback]]]
        spelled = [(SPACE if c == HIDDEN else chr(c)).encode() for c in letters.tolist()]
        width = np.ones(len(ids), np.int64)
        width[fallback] = [len(s) for s in spelled]
        per_text = sums(width, per_text)
        ids = np.repeat(ids, width)
        ids[ids == vocab.size] = vocab.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
    return ids, per_text


def decode_pieces(vocab: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The texts of runs of piece ids: marks become spaces, byte pieces their bytes."""
    spelled = [text.replace(SPACE, " ").encode() for text in vocab.texts]
    for byte, piece in enumerate(vocab.bytes):
        spelled[piece] = bytes([byte])
    table = np.frombuffer(b"".join(spelled), np.uint8)
    sizes = np.array([len(s) for s in spelled])
    data = table[ragged(starts_of(sizes)[ids], sizes[ids])]
    total = sums(sizes[ids], counts)
    # The first piece of a text carries a mark that stands for no space.
    starts = starts_of(total)
    full = total > 0
    kept = np.ones(len(data), bool)
    kept[starts[full]] = False
    offsets = np.concatenate(([0], np.cumsum(total - full))).astype(np.int32)
    return pa.StringArray.from_buffers(len(counts), pa.py_buffer(offsets), pa.py_buffer(data[kept].tobytes()))


def encode(df: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", seed: int = 0, temperature: float = 1.0,
           verify: bool = False) -> DataFrame:
    """(key, pieces): a sampled segmentation of every whole text as piece ids.

    Null has null pieces and the empty text an empty list.  Rows that repeat
    a key and a text get the same pieces.  Characters without a piece are
    written as the pieces of their bytes, so every text can be decoded.  With
    ``verify`` the pieces are decoded at once, and the column ``unchanged``
    tells whether that gives the text again.
    """
    schema = StructType([df.schema[key], StructField("pieces", ArrayType(IntegerType(), False)), *([StructField("unchanged", BooleanType())] if verify else [])])
    hashed = df.select(key, text, F.xxhash64(F.lit(seed), key).alias("_seed"))

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(text)
        seeds = batch.column("_seed").to_numpy().view(np.uint64)
        ids, counts = sample_pieces(vocabulary(model), pc.fill_null(texts, ""), seeds, temperature)
        offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32(), mask=np.append(pc.is_null(texts).to_numpy(zero_copy_only=False), False))
        pieces = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
        same = [pc.equal(decode_pieces(vocabulary(model), ids, counts), pc.fill_null(texts, ""))] if verify else []
        return pa.RecordBatch.from_arrays([batch.column(key), pieces, *same], schema.names)

    return hashed.mapInArrow(in_chunks(transform, text, 2 << 20), schema)


def decode(df: DataFrame, model: bytes, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """Replace the column of piece ids by the text that they spell; null stays null."""
    kept = [f for f in df.schema.fields if f.name not in (pieces, text)]
    schema = StructType([*kept, StructField(text, StringType())])

    def run(batches):
        for batch in batches:
            lists = batch.column(pieces)
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            texts = decode_pieces(vocabulary(model), lists.flatten().to_numpy(), counts)
            texts = pc.if_else(pc.is_valid(lists), texts, pa.scalar(None, pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), texts], schema.names)

    return df.mapInArrow(run, schema)
