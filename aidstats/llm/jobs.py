"""Each corpus operator applied to a stored ``documents`` table, as job(spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidstats.llm._pieces import read_model
from aidstats.llm.importance import draw, importance
from aidstats.llm.language import add_language, fit_languages, held_out
from aidstats.llm.licenses import find_licenses
from aidstats.llm.mixing import plan_mix
from aidstats.llm.outliers import judge
from aidstats.llm.packing import pack
from aidstats.llm.personal_data import KINDS, find_personal_data, fit_potentials
from aidstats.llm.quality import add_quality, co_train
from aidstats.llm.segmentation import encode
from aidstats.llm.simhash import near_duplicate_groups
from aidstats.llm.token_files import checksums, encode_to_files, read_token_files
from aidstats.session import new_work_dir


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates: three-word shingles, fingerprints at most two bits apart."""
    groups = near_duplicate_groups(read_documents(spark, data_dir), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Predict every document's language with models fitted on three quarters of the labelled ones."""
    docs = read_documents(spark, data_dir)
    model = read_model(model_file or piece_model())
    languages = fit_languages(docs.where(~held_out(F.col("doc_id"))), model)
    found = add_language(docs.select("doc_id", "text"), languages, model, keep=["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def sampled_segmentations(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode every document as a reproducible random segmentation into pieces, and tell whether it decodes unchanged."""
    pieces = encode(read_documents(spark, data_dir), read_model(model_file or piece_model()), verify=True)
    return pieces.withColumn("n_pieces", F.when(F.col("pieces").isNotNull(), F.size("pieces").cast("long")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    planned = plan_mix(read_documents(spark, data_dir))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document, with a digest of the patterns' finds."""
    docs = read_documents(spark, data_dir)
    found = find_personal_data(docs, fit_potentials(docs))
    number = lambda kind: F.size(F.filter("base", lambda span: span.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS), F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return find_licenses(read_documents(spark, data_dir))


def word_tokenizer(file: str | None = None) -> str:
    """The definition of a tokenizer from its file, by default the word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as opened:
        return opened.read()


def token_file_checksums(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's token ids to compact files and check what is read back from them."""
    path = new_work_dir(spark, "token-files")
    encode_to_files(read_documents(spark, data_dir), word_tokenizer(tokenizer_file), 1, path)
    return checksums(read_token_files(spark, path))


def statistic_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its text statistics within its language and source."""
    return judge(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; good documents are labelled as such and not toxic."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))
    return add_quality(docs, co_train(docs, labels))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark texts and draw one in twenty."""
    scored = importance(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return draw(scored).select("doc_id", "n_features", "weight", "score", "rank")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and report every piece with its checksum."""
    pieces = pack(read_documents(spark, data_dir), word_tokenizer(tokenizer_file), end_id=1)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
