"""Token counts against the library's own encoding of whole texts."""

from __future__ import annotations

import os
import random

import pytest

from windowmart.llm import token_counts


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    return token_counts.vocabulary_text(name=request.param)


def made_up_texts() -> list[str]:
    rng = random.Random(4)
    parts = ["Hello", "l'été", "I'll", "ÀÉ", "á", "42nd", "...", "<|endoftext|>", "東京", "don't", "x" * 90, " ", "\U0001f600!", "--"]
    gaps = [" ", "  ", "\n", "\t", "", " 　"]
    return ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(n)) for n in (0, 1, 5, 40, 400, 3000)] + ["y" * 9000]


def test_counts_equal_the_library(spark, vocabulary):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = token_counts.count_tokens(docs, vocabulary, limit=100, chunk_chars=2_000, overlap_chars=16).collect()
    tokenizer = token_counts.load_tokenizer(vocabulary)
    for row in got:
        text = texts[row.doc_id]
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 100)


def test_documents_equal_the_library(spark, vocabulary):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    tokenizer = token_counts.load_tokenizer(vocabulary)
    expected = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    got = token_counts.count_tokens(docs, vocabulary, chunk_chars=1_000, overlap_chars=32).collect()
    assert {r.doc_id: r.n_tokens for r in got} == expected
