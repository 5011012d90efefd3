"""Lattices of word pieces: every way to cut words into pieces of a fixed public vocabulary."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import sentencepiece

from aidstats.llm._text import starts_of

SPACE = "▁"
#: After so many characters of a word its probabilities are scaled anew, so that their products stay in range.
RESCALE = 32
MIX = np.uint64(0x9E3779B97F4A7C15)


def read_model(path: str) -> bytes:
    """A SentencePiece model file, as bytes that travel to the executors with the task."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of a model, built once in each worker."""
    return Vocabulary(model)


class Vocabulary:
    """Ordinary pieces of a SentencePiece model and its pieces for single bytes.

    Index ``size`` stands for a character that is no piece and falls back to
    its bytes.  The word mark is never a match for a character of the text
    itself: callers hide such characters as ``hidden``.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = processor.vocab_size()
        self.bytes = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = {*self.bytes.tolist(), *(i for i in range(self.size) if processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))}
        self.texts = ["" if i in special else processor.id_to_piece(i) for i in range(self.size)]
        ids = np.array([i for i in range(self.size) if self.texts[i]])
        self.longest = max(map(len, self.texts))
        hashes = np.array([self._hash(self.texts[i]) for i in ids], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for letter in text:
            value = (value + ord(letter) + 1) * int(MIX) % (1 << 64)
        return value

    def zipf(self) -> np.ndarray:
        """Piece probabilities by rank in the vocabulary, with a small one for the byte fallback."""
        ordinary = np.array([bool(text) for text in self.texts])
        rank = np.cumsum(ordinary)
        prob = np.where(ordinary, 1.0 / (rank + 10), 0.0)
        return np.append(prob / prob.sum(), 1e-8)


class Lattice:
    """Every segmentation of many words at once.

    ``points`` are the words' code points one after another and ``counts``
    their lengths.  An edge is a piece that ends at a character; edges are
    kept in the order of their ends.
    """

    def __init__(self, vocab: Vocabulary, points: np.ndarray, counts: np.ndarray):
        self.sizes = sizes = counts
        total = len(points)
        self.starts = starts_of(sizes)
        self.last = self.starts + sizes - 1
        within = np.arange(total) - np.repeat(self.starts, sizes)
        self.longest = longest = vocab.longest
        found = np.zeros((total, longest), np.uint16 if vocab.size < 65535 else np.uint32)
        running, letters = np.zeros(total, np.uint64), points.astype(np.uint64) + np.uint64(1)
        for length in range(1, longest + 1):
            if length > total:
                break
            running = (running[: total - length + 1] + letters[length - 1:]) * MIX
            ends = np.flatnonzero(vocab.seen[running >> np.uint64(44)] & (within[length - 1:] >= length - 1))
            spot = np.minimum(np.searchsorted(vocab.hashes, running[ends]), len(vocab.hashes) - 1)
            hit = vocab.hashes[spot] == running[ends]
            found[ends[hit] + length - 1, length - 1] = vocab.ids[spot[hit]] + 1
        found[found[:, 0] == 0, 0] = vocab.size + 1
        self.end, length = np.nonzero(found)
        self.piece = found[self.end, length].astype(np.int64) - 1
        self.length = length + 1
        begin = self.end - length
        self.source = np.where(within[begin] == 0, total, begin - 1)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(self.end, minlength=total))))
        # Small numbers are sorted much faster.
        offset = within[self.end].astype(np.min_scalar_type(int(sizes.max(initial=1))))
        self.order = np.argsort(offset, kind="stable")
        self.steps = np.concatenate(([0], np.cumsum(np.bincount(offset, minlength=1))))

    def forward(self, prob: np.ndarray, chance: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word, summed over all its segmentations.

        ``prob`` has a row for each piece and may have a column for each
        model.  ``chance``, a number for each edge, is filled with the
        probability that the edge is the piece that ends at its character,
        given that one ends there.
        """
        # For every character the probability of the word up to there; the last row is the start of a word.
        alpha = np.ones((len(self.first), *prob.shape[1:]))
        logs = np.zeros((len(self.sizes), *prob.shape[1:]))
        period = max(RESCALE, self.longest)
        for step, (begin, stop) in enumerate(zip(self.steps[:-1], self.steps[1:])):
            if step and step % period == 0:
                # No piece reaches back further than the longest, so only those rows are needed again.
                going = np.flatnonzero(self.sizes > step)
                latest = self.starts[going] + step - 1
                scale = alpha[latest]
                logs[going] += np.log(scale)
                alpha[latest[:, None] - np.arange(self.longest)] /= scale[:, None]
            edges = self.order[begin:stop]
            ends = self.end[edges]
            first = np.flatnonzero(np.diff(ends, prepend=-1))
            ways = alpha[self.source[edges]] * prob[self.piece[edges]]
            alpha[ends[first]] = np.add.reduceat(ways, first, axis=0)
            if chance is not None:
                chance[edges] = ways / alpha[ends]
        return logs + np.log(alpha[self.last])

    def chances(self, prob: np.ndarray) -> np.ndarray:
        """For each edge, the probability that it is the piece that ends at its character, given that one ends there."""
        chance = np.empty(len(self.end))
        self.forward(prob, chance)
        return chance

    def expected_counts(self, prob: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each counted ``weights`` times."""
        chance = self.chances(prob)
        # How often a piece is expected to end at each character, from the words' ends backwards.
        flow = np.zeros(len(self.first))
        flow[self.last] = weights
        for begin, stop in zip(self.steps[-2::-1], self.steps[:0:-1]):
            edges = self.order[begin:stop]
            # Edges that end at the same offset have different words or lengths, so no source comes twice but the start.
            flow[self.source[edges]] += flow[self.end[edges]] * chance[edges]
        return np.bincount(self.piece, flow[self.end] * chance, minlength=len(prob))
