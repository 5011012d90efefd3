"""Quality scores by co-training two classifiers on separate views of a document.

One view is the words of the text, the other what is known about the page:
its source, language and length.  Each is a naive Bayes classifier.  In every
round each labels the documents that it is sure of for the other, and both
are fitted again.  Their calibrated scores are then combined.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from aidstats.llm._components import stored
from aidstats.llm._text import filled, in_chunks, split_words, sums

BUCKETS = 1 << 18
#: Labelled and unlabelled documents that the classifiers are fitted on, each at most about so many; rounds; and how sure a label must be to be passed on.
SAMPLE, ROUNDS, SURE = 20_000, 2, 0.98
#: Features whose log odds are not below 0 by so many standard errors don't count.
SIGNIFICANT = 4.0


@dataclass
class View:
    """A fitted view: the log odds of each feature, and slope and offset that calibrate their sum."""
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def log_odds(self, sizes: np.ndarray, features: np.ndarray) -> np.ndarray:
        return self.slope * np.clip(sums(self.weights[features], sizes), -10, 10) + self.offset


def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's distinct words, and how many each text has.

    A word counts without the marks around it; words with symbols also give
    a feature for those.
    """
    counts, words = split_words(pc.utf8_lower(filled(texts)))
    coded = words.dictionary_encode()
    plain = pc.utf8_trim(coded.dictionary, ".,;:!?()\"'#*$%&|<>").to_pylist()
    marks = pc.match_substring_regex(coded.dictionary, r"[#*$%&|<>!]{2}").to_numpy(zero_copy_only=False)
    buckets = np.where(marks, _bucket("<marks>"), np.fromiter(map(_bucket, plain), np.int64, len(plain)))
    owner = np.repeat(np.arange(len(counts)), counts)
    pairs = np.unique(owner * BUCKETS + buckets[coded.indices.to_numpy()]) if len(words) else np.zeros(0, np.int64)
    return np.bincount(pairs // BUCKETS, minlength=len(counts)), pairs % BUCKETS


def page_features(sources: pa.Array, langs: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each page's source, language and length in doublings."""
    lengths = pc.utf8_length(filled(texts)).to_pylist()
    found = [[_bucket(f"source {s}"), _bucket(f"lang {g}"), _bucket(f"length {n.bit_length()}")]
             for s, g, n in zip(sources.to_pylist(), langs.to_pylist(), lengths)]
    return np.full(len(found), 3), np.array(found, np.int64).ravel()


def _features(batch: pa.RecordBatch) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    text = batch.column("text")
    return word_features(text), page_features(batch.column("source"), batch.column("lang"), text)


def _fit(sizes: np.ndarray, features: np.ndarray, good: np.ndarray, given: np.ndarray) -> View:
    """Naive Bayes on all these documents, calibrated by logistic regression on those whose labels were given."""
    owner = np.repeat(good, sizes)
    yes, no = (np.bincount(features[owner == side], minlength=BUCKETS) + 0.5 for side in (True, False))
    n_yes, n_no = good.sum() + 1, (~good).sum() + 1
    odds = np.log(yes / n_yes) - np.log(no / n_no)
    # Only features that speak against a document count: ordinary words in a long text must not outweigh an insult.
    view = View(np.where(odds < -SIGNIFICANT * np.sqrt(1 / yes + 1 / no), odds, 0.0))
    raw, good = np.clip(view.log_odds(sizes, features), -10, 10)[given], good[given]
    design, step = np.stack((raw, np.ones(len(raw))), axis=1), np.array([0.5, 0.0])
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(design @ step, -30, 30)))
        slope = design.T @ (good - share) - step
        curve = (design * (share * (1 - share))[:, None]).T @ design + np.eye(2)
        # Short moves: full ones can diverge where the labels are almost separable.
        step = step + np.clip(np.linalg.solve(curve, slope), -0.2, 0.2)
    view.slope, view.offset = map(float, step)
    return view


def _chosen(side: tuple[np.ndarray, np.ndarray], use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of some of the documents."""
    sizes, features = side
    return sizes[use], features[np.repeat(use, sizes)]


def co_train(df: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = SAMPLE, rounds: int = ROUNDS) -> tuple[View, View, float]:
    """Fit both views; returns them and the log odds of a good document.

    ``labels`` has (key, good).  About ``sample`` labelled and as many
    unlabelled keys are chosen by their hash, with one document each; the
    driver gets their features.  Without labels every document scores one half.
    """
    def share(n: int):
        return F.pmod(F.xxhash64(F.lit("quality"), key), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample / max(n, 1)))

    labels = labels.where("good is not null").groupBy(key).agg(F.min("good").alias("good"))
    keys = df.select(key).distinct().join(labels, key, "left")
    total, known = keys.agg(F.count("*"), F.count("good")).first()
    picked = keys.where(F.when(F.col("good").isNotNull(), share(known)).otherwise(share(total - known)))
    # The sample bounds the keys, so they go to the texts and no text is shuffled but those chosen.
    chosen = df.select(key, "text", "source", "lang").join(F.broadcast(picked), key).groupBy(key).agg(
        F.min(F.struct("text", "source", "lang", "good")).alias("row")).select("row.*")

    def collect(batch: pa.RecordBatch) -> pa.RecordBatch:
        arrays = []
        for sizes, features in _features(batch):
            arrays.append(pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), pa.array(features, pa.int32())))
        return pa.RecordBatch.from_arrays([batch.column("good"), *arrays], ["good", "words", "page"])

    rows = stored(chosen.select("text", "source", "lang", "good").mapInArrow(in_chunks(collect), "good boolean, words array<int>, page array<int>"), "quality").toArrow().combine_chunks()
    good = rows["good"].to_pandas()
    labelled = good.notna().to_numpy()
    truth = good.fillna(False).to_numpy(bool)
    data = []
    for name in ("words", "page"):
        lists = rows[name].combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int32()))
        data.append((pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64), lists.flatten().to_numpy().astype(np.int64)))
    if not labelled.any():
        return View(np.zeros(BUCKETS)), View(np.zeros(BUCKETS)), 0.0
    prior = float(np.log((truth[labelled].sum() + 1) / ((~truth[labelled]).sum() + 1)))
    taught = [(labelled, truth), (labelled, truth)]
    for turn in range(rounds + 1):
        views = [_fit(*_chosen(side, use), answers[use], labelled[use]) for side, (use, answers) in zip(data, taught)]
        if turn < rounds:
            scores = [view.log_odds(*side) for view, side in zip(views, data)]
            sure = np.log(SURE / (1 - SURE))
            taught = [(labelled | (np.abs(other) > sure), np.where(labelled, truth, other > 0)) for other in reversed(scores)]
    return views[0], views[1], prior


def add_quality(df: DataFrame, fitted: tuple[View, View, float], key: str = "doc_id") -> DataFrame:
    """(key, quality_score, kept) for every row; kept where the score is one half or more.

    Null texts have no words and are scored by their page alone.
    """
    words, page, prior = fitted
    schema = StructType([df.schema[key], StructField("quality_score", DoubleType()), StructField("kept", BooleanType())])

    def transform(batch: pa.RecordBatch) -> pa.RecordBatch:
        text_side, page_side = _features(batch)
        odds = words.log_odds(*text_side) + page.log_odds(*page_side) - prior
        score = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        return pa.RecordBatch.from_arrays([batch.column(key), pa.array(score), pa.array(score >= 0.5)], schema.names)

    return df.select(key, "text", "source", "lang").mapInArrow(in_chunks(transform), schema)
