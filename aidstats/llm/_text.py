"""Helpers shared by the text operators: bounded batches and word splitting in Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 8 << 20


def in_chunks(transform: Callable[[pa.RecordBatch], pa.RecordBatch | None],
              text: str = "text", chunk_bytes: int = CHUNK_BYTES):
    """A ``mapInArrow`` function that hands ``transform`` about ``chunk_bytes`` of text at a time.

    Arrow batches are sized by rows, so long texts could make them very large;
    slicing by bytes keeps the working memory of a task bounded by the chunk
    or by one single text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes.astype(np.int64))
            start = 0
            while start < len(ends):
                done = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + chunk_bytes, "right")))
                made = transform(batch.slice(start, stop - start))
                if made is not None:
                    yield made
                start = stop
    return run


def filled(texts: pa.Array) -> pa.Array:
    """The texts with null as the empty text."""
    return pc.fill_null(texts, "")


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Runs of characters between ASCII white space: how many each text has, and all of them in order."""
    lists = pc.ascii_split_whitespace(filled(texts))
    words = lists.flatten()
    owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    full = pc.greater(pc.binary_length(words), 0)
    counts = np.bincount(owner[full.to_numpy(zero_copy_only=False)], minlength=len(texts))
    return counts, words.filter(full)


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Where each of several runs of the given lengths starts."""
    return np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int64) if len(counts) else np.zeros(0, np.int64)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of the runs ``starts[i] .. starts[i] + counts[i]``, one run after another."""
    total = int(counts.sum())
    return np.arange(total) + np.repeat(starts - starts_of(counts), counts)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values`` (first axis); zero for an empty run."""
    out = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, starts_of(counts)[full], axis=0)
    return out


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts as numbers, and how many each text has."""
    counts = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    start, stop = texts.offset, texts.offset + len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    first, last = int(offsets[start]), int(offsets[stop])
    data = memoryview(texts.buffers()[2])[first:last] if last > first else b""
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return points, counts
