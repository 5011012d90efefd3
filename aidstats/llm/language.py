"""Language identification by unigram piece models, summed over all segmentations.

Each language has a probability for every piece of one fixed public
vocabulary.  A word's probability in a language is the sum over all ways to
cut it into pieces, found by the forward algorithm, and a text's is the
product over its words.  The piece probabilities are learned by expectation
maximisation from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from aidstats.llm._pieces import SPACE, Lattice, vocabulary
from aidstats.llm._text import code_points, in_chunks, split_words, starts_of, sums

UNKNOWN = "und"
#: Labelled texts used to fit each language, at most about so many, and passes over them.
SAMPLE, ROUNDS = 1000, 3
#: Characters of different words whose lattices are built at once; each takes some hundred bytes.
BLOCK = 1 << 18


def _lattice(model: bytes, words: pa.Array) -> Lattice:
    points, counts = code_points(pc.binary_join_element_wise(SPACE, words, ""))
    return Lattice(vocabulary(model), points, counts)


def _blocks(words: pa.Array) -> Iterator[slice]:
    """Slices of the words with at most ``BLOCK`` characters each, or with one longer word."""
    ends = np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + BLOCK, "right")))
        yield slice(start, stop)
        start = stop


def _plain(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(texts)


def labelled_sample(df: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of the key; all rows of rarer labels."""
    sizes = df.groupBy(label).agg(F.count("*").alias("size"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / (1 << 30)
    return df.join(F.broadcast(sizes), label).where(draw * F.col("size") < per_label).drop("size")


def fit_languages(labelled: DataFrame, model: bytes, lang: str = "lang", text: str = "text", key: str = "doc_id",
                  sample: int = SAMPLE, rounds: int = ROUNDS) -> tuple[list[str], np.ndarray]:
    """The languages and their piece probabilities (a row for each piece, a column for each language).

    Fitted on a sample of about ``sample`` texts of each language.  Word
    counts and expected piece counts are taken on the executors; the driver
    gets a row for each language and piece.  Rows without a label or a text
    are left out; without any labelled row the result has no language.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, lang, text)
    rows = labelled_sample(rows, lang, key, sample).select(lang, text)
    size = vocabulary(model).size + 1
    start = vocabulary(model).zipf()
    known: dict[str, np.ndarray] = {}

    def pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, words = split_words(_plain(batch.column(text)))
        names = np.array(batch.column(lang).to_pylist(), object)
        owner = np.repeat(names, counts)
        found = []
        for name in sorted(set(names)):
            tally = pc.value_counts(words.filter(pa.array(owner == name)))
            if len(tally):
                values, times = tally.field("values"), tally.field("counts").to_numpy()
                expected = sum(_lattice(model, values[part]).expected_counts(known.get(name, start), times[part]) for part in _blocks(values))
                kept = np.flatnonzero(expected > 1e-6)
                found.append(pd.DataFrame({"lang": name, "piece": kept, "n": expected[kept]}))
        frame = pd.concat(found) if found else pd.DataFrame({"lang": [], "piece": [], "n": []})
        return pa.RecordBatch.from_pandas(frame, pa.schema([("lang", pa.string()), ("piece", pa.int64()), ("n", pa.float64())]), preserve_index=False)

    for _ in range(rounds):
        counted = rows.mapInArrow(in_chunks(pieces, text), "lang string, piece long, n double")
        totals = counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        for name, group in totals.groupby("lang"):
            prob = np.bincount(group["piece"], group["n"], minlength=size)
            # Unseen pieces keep a small share by their rank in the vocabulary.
            known[name] = 0.999 * prob / prob.sum() + 0.001 * start
            known[name][-1] = max(known[name][-1], 1e-8)
    names = sorted(known)
    return names, np.stack([known[name] for name in names], axis=1) if names else np.zeros((size, 0))


def add_language(df: DataFrame, languages: tuple[list[str], np.ndarray], model: bytes,
                 text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred and lang_score (0 to 1), predicted from the whole text alone.

    The score is the posterior probability of the language with the evidence
    of a text counted per word, so that long texts don't all score 1.  Texts
    that are null or hold no letter get ``und`` with the score 0.  ``keep``
    names the columns to return besides (all by default); existing columns
    named lang_pred or lang_score are replaced.
    """
    names, prob = languages
    kept = [f for f in df.schema.fields if f.name not in ("lang_pred", "lang_score") and (keep is None or f.name in keep)]
    schema = StructType([*kept, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(text)
        counts, words = split_words(_plain(texts))
        coded = words.dictionary_encode()
        best, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if len(words) and names:
            each = np.concatenate([_lattice(model, coded.dictionary[part]).forward(prob) for part in _blocks(coded.dictionary)])
            total = sums(each[coded.indices.to_numpy()], counts)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            margin = (total - total.max(axis=1, keepdims=True)) / np.sqrt(np.maximum(counts, 1))[:, None]
            share = 1 / np.exp(margin).sum(axis=1)
            best = np.where(letters, np.array(names, object)[total.argmax(axis=1)], UNKNOWN)
            score = np.where(letters, share, 0.0)
        arrays = [batch.column(f.name) for f in kept]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(best, pa.string()), pa.array(score)], schema.names)

    return df.mapInArrow(in_chunks(transform, text, 4 << 20), schema)


def held_out(key: Column) -> Column:
    """Whether a document is kept out of the fit: a quarter of them, by the checksum of the key."""
    return F.crc32(key.cast("string")) % 4 == 2
