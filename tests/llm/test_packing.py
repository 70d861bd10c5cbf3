"""Packed sequences hold every token once, within all limits. All examples are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from windowmart.llm import packing, token_counts
from windowmart.llm.packing import Limits


def made_up_examples() -> list[tuple[int, str | None, str | None]]:
    rng = random.Random(6)
    words = ["Hello", "l'été", "don't", "42nd", "<|endoftext|>", "東京", "...", "x" * 40, "a\x1cb", "c\u00a0d", "e\u2003"]
    rows = [(k, " ".join(rng.choices(words, k=rng.randrange(40))), " ".join(rng.choices(words, k=rng.randrange(90)))) for k in range(250)]
    return rows + [(250, None, None), (251, "", ""), (252, "ask", None), (253, None, " ".join(words * 300))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("limits", [Limits(256, 1_000, 256), Limits(512, 4, 200), Limits(64, 64, 9)])
def test_every_token_is_packed_once_within_limits(spark, name, limits):
    rows = made_up_examples()
    vocabulary = token_counts.vocabulary_text(name=name)
    table = spark.createDataFrame(rows, "doc_id bigint, question string, text string").repartition(3)
    got = packing.pack(table, vocabulary, limits, end=2, prompt="question").collect()
    tokenizer = token_counts.load_tokenizer(vocabulary)

    def ids(text: str | None) -> list[int]:
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    examples, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert len(piece) == r.length > 0
        examples[r.doc_id].append((r.start, piece))
        sequences[r.sequence_id].append(r)
        assert r.doc_tokens == len(ids(rows[r.doc_id][1]) + ids(rows[r.doc_id][2])) + 1
    for doc_id, question, text in rows:
        assert [t for start, piece in sorted(examples[doc_id]) for t in piece] == ids(question) + ids(text) + [2]
        starts = [start for start, _ in sorted(examples[doc_id])]
        assert starts == [sum(len(p) for s, p in examples[doc_id] if s < start) for start in starts]
    prompt = {r[0]: len(ids(r[1])) for r in rows}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        used = sum(r.length for r in pieces)
        assert used == limits.tokens or used & (used - 1) == 0 and used < limits.tokens
        assert len(pieces) <= limits.segments
        assert sum(max(0, r.start + r.length - max(r.start, prompt[r.doc_id])) for r in pieces) <= limits.loss_tokens


def test_most_sequences_are_full():
    rng = np.random.default_rng(4)
    tokens = rng.integers(1, 3_000, 2_000)
    filled = list(packing.fill_sequences(tokens, np.zeros(2_000, np.int64), Limits()))
    used = [sum(n for _, _, n in pieces) for pieces in filled]
    assert sum(used) == tokens.sum()
    assert all(u == 4096 for u in used[:-1])


def test_dot_product_balances_prompts_and_answers():
    # Half of the examples are almost all prompt, half almost all answer.
    tokens = np.full(80, 100)
    prompt = np.tile([90, 10], 40)
    filled = list(packing.fill_sequences(tokens, prompt, Limits(400, 10, 200)))
    assert len(filled) == 20


def test_tasks_of_a_worker_share_what_is_encoded():
    kept = {"vocabulary": token_counts.vocabulary_text()}
    first = packing.worker_encoder(kept, 2)
    ids = first.encode([b""], [b"one two"])[0]
    second = packing.worker_encoder(kept, 2)
    assert {b"one", b"two"} <= second.numbers.keys()
    assert second.encode([b""], [b"one two"])[0].tolist() == ids.tolist()
