"""Corpus jobs: each applies one operator to the whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and reads ``documents``, ``labels``,
``pages`` or ``benchmark`` from Parquet under ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowmart.llm import (
    credentials,
    decontamination,
    html_text,
    importance,
    language_model,
    mixing,
    near_duplicates,
    packing,
    quality,
    source_terms,
    syncmers,
    token_counts,
    toxicity,
)
from windowmart.llm.samples import fold

SOURCE_WEIGHTS = [5, 2, 1]


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(folds: int, held_out: int):
    return F.coalesce(fold(folds) == held_out, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside fold 2 of 4.

    ``predicted`` marks scores from 0.3; ``rejected`` those above the
    threshold of the document's language.
    """
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = toxicity.learn_toxicity(docs, _read(spark, data_dir, "labels"), folds=4, held_out=2)
    score = F.col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        _held_out(4, 2).alias("held_out"),
        score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"),
        (score >= toxicity.threshold_of(model, F.col("lang"))).alias("rejected"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by weight takes from every document."""
    return mixing.words_taken(*mixing.mix(_read(spark, data_dir, "documents"), SOURCE_WEIGHTS))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, by pattern and by inferred format."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return credentials.secret_digests(docs, credentials.learn_formats(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_read(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), percent=85, shingle_words=3)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside fold 1 of 3."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, _read(spark, data_dir, "labels"), folds=3, held_out=1)
    return quality.score_quality(docs, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return token_counts.count_tokens(_read(spark, data_dir, "documents"), token_counts.vocabulary_text())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from those outside fold 2 of 7."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return language_model.score_texts(docs.withColumn("held_out", _held_out(7, 2)))


def syncmer_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they are."""
    return syncmers.fingerprints(_read(spark, data_dir, "documents"))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents in proportion to their likeness to the benchmark."""
    return importance.resample(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def source_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and by which words."""
    return source_terms.source_divergence(_read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences; each piece carries the CRC-32 of its token ids."""
    pieces = packing.pack(_read(spark, data_dir, "documents"), token_counts.vocabulary_text())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
