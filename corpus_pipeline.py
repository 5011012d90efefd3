"""Prepare a corpus in stages: keep known languages, one of each near-duplicate group, mask personal data, mix, tokenise.

Run it with ``run(spark, data_dir)``; each stage's rows are written to the
session's shared folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidstats.llm._components import stored
from aidstats.llm._pieces import read_model
from aidstats.llm.jobs import piece_model, read_documents
from aidstats.llm.language import UNKNOWN, add_language, fit_languages
from aidstats.llm.mixing import mix
from aidstats.llm.personal_data import fit_potentials, mask_personal_data
from aidstats.llm.segmentation import encode
from aidstats.llm.simhash import drop_near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: null texts and texts without letters.

    The languages are learned from the labelled documents.  If none could be
    learned, as when no document has a label, the same documents are dropped.
    """
    model = read_model(piece_model())
    languages = fit_languages(docs, model)
    if not languages[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = add_language(docs, languages, model)
    return found.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest key of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring n_chars up to date."""
    masked = mask_personal_data(docs, fit_potentials(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents, some more than once, so that sources have their target shares."""
    return mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encode(docs, read_model(piece_model()))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_duplicates),
    ("personal data", mask_private),
    ("source mix", mix_sources),
    ("segmentation", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
