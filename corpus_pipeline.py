"""Prepare a training corpus: filter, deduplicate, clean and mix documents.

``STAGES`` are (name, function) pairs; each function takes
``(spark, docs, data_dir)`` and works on all that the stage before it kept.
``run`` applies them to the ``documents`` table of a data folder and stores
every stage's result, so a lost executor costs at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowmart.llm import credentials, decontamination, mixing, near_duplicates, toxicity
from windowmart.llm.arrow import stored
from windowmart.llm.jobs import SOURCE_WEIGHTS


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score above the toxicity threshold of their language.

    A text without words, null or empty, has the score of none and stays
    unless that is above the threshold. Repeated rows share their fate.
    """
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.where(F.col("toxicity") < toxicity.threshold_of(model, F.col("lang"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; null and empty texts hold none."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every row stays, null and empty texts as they are."""
    return credentials.mask_secrets(docs, credentials.learn_formats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in a mix of the sources by weight.

    Null and empty texts have no words to take and leave the corpus here. A
    null source is one of its own.
    """
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
