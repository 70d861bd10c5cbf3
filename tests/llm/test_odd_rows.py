"""Every operator and pipeline stage on nulls, empty and long texts, repeats and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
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

# Made up for the tests.
TEXTS = [
    None,
    "",
    "  \n\t ",
    "one",
    "the same words in both of these rows",
    "the same words in both of these rows",
    "ÉCOLE été 東京 \U0001f600 á",
    "long " * 30_000 + 'password = "abcdef123456"',
    "x" * 70_000,
]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string, matches int, rank int, toxicity int"


def documents(spark):
    """Odd rows, two of them without an id and one repeated, with clashing further columns."""
    rows = [(k, t, "en" if k % 2 else None, f"s{k % 3}" if k % 4 else None, None, "x", "y", 1, 2, 3) for k, t in enumerate(TEXTS)]
    rows += [(None, "no id here", None, None, 3, None, None, None, None, None)] * 2 + [rows[4]]
    return spark.createDataFrame(rows, SCHEMA)


def labels(spark):
    return spark.createDataFrame(
        [(k, k % 2, (k // 2) % 2) for k in range(9)] + [(None, 1, 1), (3, None, None), (3, 1, 1)],
        "doc_id bigint, quality int, toxic int",
    )


def benchmark(spark):
    return spark.createDataFrame(
        [(1, "same words"), (1, "same words"), (2, None), (None, "in both of"), (3, "")], "item_id bigint, text string"
    )


OPERATORS = {
    "toxicity": lambda s, d: toxicity.score_toxicity(d, toxicity.learn_toxicity(d, labels(s), held_out=None)),
    "mixing": lambda s, d: mixing.words_taken(*mixing.mix(d, [5, 2, 1], block_words=64)),
    "credentials": lambda s, d: credentials.secret_digests(d, credentials.learn_formats(d)),
    "decontamination": lambda s, d: decontamination.contamination(d, benchmark(s)),
    "html_text": lambda s, d: html_text.extract_text(
        d.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"), "size")
    ),
    "near_duplicates": lambda s, d: near_duplicates.near_duplicates(d),
    "quality": lambda s, d: quality.score_quality(d, quality.learn_quality(d, labels(s), held_out=5, folds=7)),
    "token_counts": lambda s, d: token_counts.count_tokens(d, token_counts.vocabulary_text(), chunk_chars=5_000, overlap_chars=64),
    "language_model": lambda s, d: language_model.score_texts(d.withColumn("held_out", F.col("doc_id") == 3)),
    "importance": lambda s, d: importance.resample(d, benchmark(s), min_words=5),
    "packing": lambda s, d: packing.pack(d, token_counts.vocabulary_text()).where("start = 0"),
    "syncmers": lambda s, d: syncmers.fingerprints(d, rows_per_part=3),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_odd_row(spark, name):
    docs = documents(spark)
    got = OPERATORS[name](spark, docs).toPandas()
    key = "page_id" if name == "html_text" else "doc_id"
    expected = sorted(r[0] if r[0] is not None else -1 for r in docs.select("doc_id").collect())
    assert sorted(got[key].fillna(-1).astype(int)) == expected


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark, documents(spark).limit(0)).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
@pytest.mark.parametrize("empty", [False, True])
def test_stage_on_odd_rows(spark, tmp_path, name, stage, empty):
    labels(spark).write.parquet(f"{tmp_path}/labels.parquet")
    benchmark(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark).limit(0) if empty else documents(spark)
    got = stage(spark, docs, str(tmp_path))
    rows = got.collect()
    assert not empty or not rows
    if name != corpus_pipeline.STAGES[-1][0]:
        assert got.columns == docs.columns
    if name == "near_duplicates" and not empty:
        # One of the equal texts stays; what has no words or no id is kept.
        assert sorted(r["doc_id"] for r in rows if r["doc_id"] is not None) == [0, 1, 2, 3, 4, 6, 7, 8]
    if name == "secrets" and not empty:
        assert [r["doc_id"] for r in rows if r["text"] and "[secret]" in r["text"]] == [7]


def test_pipeline_runs_on_all_documents(spark):
    mix = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert mix.count() > 0
    assert mix.where("taken <= 0 or size(places) = 0").isEmpty()


def test_source_audit_of_odd_rows(spark):
    got = source_terms.source_divergence(documents(spark), min_docs=1).collect()
    groups = {(r["lang"] or "", r["source"] or "") for r in documents(spark).collect()}
    assert {(r["lang"], r["source"]) for r in got} == groups
    assert sum(r["part"] == "pair" for r in got) == sum(a[0] == b[0] and a != b for a in groups for b in groups)
    assert source_terms.source_divergence(documents(spark).limit(0)).isEmpty()


def test_equal_labelled_rows_one_without_language(spark):
    texts = [(k % 20, f"good words {k % 20}" if k % 2 else f"bad words {k % 20}", None if k < 20 else "en") for k in range(40)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    marks = spark.createDataFrame([(k, 1 - k % 2) for k in range(20)], "doc_id bigint, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, marks, held_out=None)).count() == 40


def test_different_texts_of_one_id_all_stay(spark):
    texts = ["a b c d e f g", "a b c d e f g", "h i j k l m n", "a b c d e f g"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[2]), (2, texts[3])], "doc_id bigint, text string")
    assert sorted(r["text"] for r in near_duplicates.keep_one(docs).collect()) == [texts[0], texts[2]]


def test_rows_without_id_keep_their_own_places(spark):
    rows = [(None, "one two three", "a"), (None, "four five", "a"), (7, "six", "a"), (7, "seven eight", "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r["text"]: r["taken"] for r in mixing.mixed_documents(docs, [1]).collect()}
    assert got == {text: len(text.split()) for _, text, _ in rows}


def test_counts_above_32_bits(spark):
    codes = language_model._squeezed(language_model.np.array([5, 9], "uint64"))
    counts = language_model.planes(language_model.np.array([2**32 - 1, 3], "uint32"))
    rows = [(0, 0, shard, codes, counts) for shard in range(3)]
    requests = spark.createDataFrame(rows, "bucket bigint, kind int, shard bigint, codes binary, counts binary")
    for row in language_model._totals(requests).collect():
        assert language_model._counts(row["totals"]).tolist() == [3 * (2**32 - 1), 9]


def test_small_difference_of_long_texts_shows():
    text = " ".join(f"w{k * 7919 % 100_003}" for k in range(20_000))
    passage = " quite another passage that is long enough to hold some anchors " * 12
    changed = text[:60_000] + passage + text[60_000 + len(passage) :]
    assert syncmers.fingerprint(text) != syncmers.fingerprint(changed)
    assert 0.9 < syncmers.likeness(syncmers.fingerprint(text), syncmers.fingerprint(changed)) < 1
