"""The piece lattice against a plain forward pass over words of all lengths."""

import math
import random

import numpy as np

from aidstats.llm._pieces import SPACE, Lattice, read_model, vocabulary
from aidstats.llm.jobs import piece_model
from aidstats.llm.segmentation import encode


def plain_logs(vocab, word, prob):
    """Log probability of a word, and how often each piece is expected in it."""
    pieces = {text: i for i, text in enumerate(vocab.texts) if text}
    edges = [[(start, pieces.get(word[start:end], vocab.size)) for start in range(max(0, end - vocab.longest), end)
              if word[start:end] in pieces or (start == end - 1)] for end in range(1, len(word) + 1)]
    forward = [0.0]
    for ways in edges:
        logs = [forward[s] + math.log(prob[p]) for s, p in ways]
        forward.append(max(logs) + math.log(sum(math.exp(x - max(logs)) for x in logs)))
    flow, counts = [0.0] * len(word) + [1.0], np.zeros(vocab.size + 1)
    for end in range(len(word), 0, -1):
        for s, p in edges[end - 1]:
            share = flow[end] * math.exp(forward[s] + math.log(prob[p]) - forward[end])
            flow[s] += share
            counts[p] += share
    return forward[-1], counts


def test_lattice_equals_plain_forward_pass():
    vocab = vocabulary(read_model(piece_model()))
    prob, rng = vocab.zipf(), random.Random(1)
    words = [SPACE + "".join(rng.choice(["the", "in", "g", "e", "ß", "語", "x", "tion"]) for _ in range(n))[:n] for n in (1, 2, 15, 31, 32, 33, 63, 64, 65, 100, 200, 1000)]
    points = np.array([ord(c) for w in words for c in w], np.uint32)
    lattice = Lattice(vocab, points, np.array([len(w) for w in words]))
    expected = [plain_logs(vocab, w, prob) for w in words]
    assert np.allclose(lattice.forward(prob), [e[0] for e in expected], rtol=1e-10)
    two = np.stack([prob, prob ** 2], axis=1)
    assert np.allclose(lattice.forward(two), [[e[0], plain_logs(vocab, w, prob ** 2)[0]] for e, w in zip(expected, words)], rtol=1e-10)
    weights = np.arange(1, len(words) + 1)
    assert np.allclose(lattice.expected_counts(prob, weights), sum(w * e[1] for w, e in zip(weights, expected)), atol=1e-9)


def test_whole_texts_decode_unchanged(spark):
    texts = [None, "", " ", "  two  blanks ", "▁mark \n\t", "語" * 300, "a" * 5000, "x y " * 30000, "\x00\u0085é👍🏽"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = encode(df, read_model(piece_model()), verify=True).collect()
    assert len(found) == len(texts) and all(r.unchanged for r in found)
    assert [r.pieces for r in found if r.doc_id < 2] == [None, []]
