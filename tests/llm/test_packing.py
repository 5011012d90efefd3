"""Packing: every id lies in exactly one piece, and the sequences are full."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from aidstats.llm.jobs import word_tokenizer
from aidstats.llm.packing import Plan, cut_patterns, pack


def test_patterns_reach_the_fewest_sequences():
    # Lengths that pair up: 7 + 3 and 5 + 5 and 4 + 4 + 2 fill ten exactly.
    lengths, demand = np.array([2, 3, 4, 5, 7]), np.array([50, 100, 100, 200, 100])
    columns, uses = cut_patterns(lengths, demand, 10)
    assert uses.sum() == (lengths @ demand) // 10 and (columns @ uses == demand).all()
    assert (lengths @ columns <= 10).all()
    rng = random.Random(1)
    for _ in range(20):
        lengths = np.array([1, *sorted(rng.sample(range(2, 30), 6))])
        demand = np.array([20_000, *(rng.randint(1, 500) for _ in range(6))])
        columns, uses = cut_patterns(lengths, demand, 30, tolerance=1e-9)
        assert (columns @ uses <= demand).all() and (lengths @ columns <= 30).all()
        # Ones fill every gap, so only rounding keeps sequences from being full: less than one for each pattern.
        assert uses.sum() >= lengths @ demand / 30 - len(lengths)


def check(rows, size):
    """Each document whole, each sequence without gaps and full or a power of two."""
    docs, sequences = {}, {}
    for key, start, length, doc, sequence, offset in rows:
        docs.setdefault((key, doc), []).append((start, length))
        sequences.setdefault(sequence, []).append((offset, length))
    for (_, tokens), pieces in docs.items():
        assert contiguous(pieces) == tokens
    for pieces in sequences.values():
        total = contiguous(pieces)
        assert total == size or total & (total - 1) == 0 and total < size
    assert sum(contiguous(p) == size for p in sequences.values()) >= len(sequences) - size.bit_length()


def contiguous(pieces):
    at = 0
    for start, length in sorted(pieces):
        assert start == at and length > 0
        at += length
    return at


def test_plan_covers_all_documents():
    rng = random.Random(3)
    for size, number in ((16, 0), (16, 1), (16, 7), (64, 500), (64, 5000), (2048, 3000)):
        tokens = np.array(sorted((int(rng.lognormvariate(np.log(size) / 1.4, 1)) + 1 for _ in range(number)), key=lambda n: n % size), np.int64)
        full = tokens // size
        counts = np.bincount(tokens % size, minlength=size)
        plan = Plan.of(counts, int(full.sum()), size)
        pieces, length, sequence, offset = plan.pieces(tokens, np.arange(number), np.cumsum(full) - full)
        owner = np.repeat(np.arange(number), pieces)
        start = np.cumsum(length) - length
        start -= np.repeat((np.cumsum(tokens) - tokens), pieces)
        check(zip(owner.tolist(), start.tolist(), length.tolist(), tokens[owner].tolist(), sequence.tolist(), offset.tolist()), size)
        if number == 5000:
            assert plan.packed.sum() > 0.8 * (tokens % size > 0).sum()


def test_packed_ids_are_the_tokenizer_s(spark):
    rng = random.Random(5)
    # Null, empty and long texts, repeated rows, null and repeated keys.
    rows = [(None, "a b"), (None, None), (1, ""), (1, ""), (2, "Héllo wörld, " * 400)] + [(i, "word " * rng.randint(1, 300)) for i in range(3, 120)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "n").repartition(4)
    definition = word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = pack(df.withColumnRenamed("n", "doc_id"), definition, end_id=1, size=256).collect()
    plain = Tokenizer.from_str(definition)
    expected = sorted((*plain.encode(text or "", add_special_tokens=False).ids, 1) for _, text in rows)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.ids))
    assert all(contiguous([(o, len(i) // 4) for o, i in pieces]) in (256, 128, 64, 32, 16, 8, 4, 2, 1) for pieces in sequences.values())
    # Put the pieces of each document together again; documents of the same key and length are alike here.
    once = {}
    for r in found:
        once.setdefault((r.doc_id, r.doc_tokens, r.start), []).append(r.ids)
    documents = {}
    for (key, tokens, start), parts in sorted(once.items(), key=lambda kv: (str(kv[0][0]), kv[0][1:])):
        documents.setdefault((key, tokens), []).append(parts)
    whole = [tuple(np.frombuffer(b"".join(one), "<u4").tolist()) for parts in documents.values() for one in zip(*parts)]
    assert sorted(whole) == expected
    assert pack(df.withColumnRenamed("n", "doc_id").limit(0), definition, end_id=1).count() == 0
