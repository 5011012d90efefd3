"""Importance resampling against a plain version on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from aidstats.llm.importance import FrequentRuns, draw, importance, resample, run_buckets, words_of

import pyarrow as pa

TEXTS = ["The cat sat on the mat.", None, "", "  ..;  ", "ÉCOLE école Straße STRASSE 日本 語", "a", "a b", "x" * 300 + " y " + "é" * 90 + " z",
         "one-two_three four/five 6 7 8", "İstanbul  non breaking\u0085space", "\x00nul\x7fdel tab\tnew\nline"]


def plain_runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_result(docs, targets):
    buckets = lambda texts: Counter(crc32(r.encode()) % 10000 for t in texts for r in plain_runs(t)[1])
    s, t = buckets(docs.values()), buckets(targets)
    total_s, total_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t)))
    found = {}
    for key, text in docs.items():
        n, runs = plain_runs(text)
        weight = sum(gain(crc32(r.encode()) % 10000) for r in runs)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        found[key] = (n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    enough = sorted((k for k in docs if found[k][0] >= 20), key=lambda k: (-found[k][3], k))
    rank = {k: i for i, k in enumerate(enough[:5 * len(enough) // 100], 1)}
    return {k: (*v, rank.get(k)) for k, v in found.items()}


@pytest.mark.parametrize("head", [([], []), (["the", "a", "cat", "x" * 300], ["the cat", "a b", "the mat"])])
def test_buckets_don_t_depend_on_the_table(head):
    counts, (one, two, three) = run_buckets(pa.array(TEXTS)[1:], FrequentRuns.of(*head))
    at = 0
    for text, n in zip(TEXTS[1:], counts):
        size, runs = plain_runs(text)
        assert n == size
        found = [b for part in (one, two, three) for b in part[at:at + n] if b >= 0]
        assert found == [crc32(r.encode()) % 10000 for r in runs]
        at += n


def test_draw_equals_plain_version(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Übung", "THE", "the"]
    docs = dict(enumerate(TEXTS)) | {100 + i: " ".join(rng.choices(words, weights=range(1, 64), k=rng.randint(15, 60))) for i in range(300)}
    docs |= {1000 + i: docs[100] for i in range(40)}
    targets = [" ".join(rng.choices(words[:20], k=30)) for _ in range(10)] + [None, ""]
    # Columns named like the operator's own are left alone.
    df = spark.createDataFrame([(k, t, k % 3, "r") for k, t in docs.items()], "doc_id long, text string, score long, rank string").repartition(5)
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    found = {r.doc_id: tuple(r)[1:] for r in draw(importance(df, target)).collect()}
    expected = plain_result(docs, targets)
    assert found == expected
    drawn = resample(df, target)
    assert drawn.columns == df.columns and {r.doc_id for r in drawn.collect()} == {k for k, v in expected.items() if v[4]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert draw(importance(none, some)).count() == 0
    assert [r.rank for r in draw(importance(some, none)).collect()] == [None]
    assert words_of(pa.array([], pa.string()))[0].tolist() == []
