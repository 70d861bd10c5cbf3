"""Importance resampling against a plain Python version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from windowmart.llm import importance


def runs_of(text: str | None, longest: int) -> tuple[int, list[int]]:
    """Number of words, and the CRC-32 of every run of up to ``longest`` words."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) for r in runs]


def expected_draw(docs, target, percent, min_words, longest, buckets, seed):
    corpus = Counter(c % buckets for _, t in docs for c in runs_of(t, longest)[1])
    wanted = Counter(c % buckets for t in target for c in runs_of(t, longest)[1])
    s, t = corpus.total(), wanted.total()

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))

    rows = {}
    for doc_id, text in docs:
        n_words, found = runs_of(text, longest)
        weight = sum(gain(c % buckets) for c in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None, n_words]
    drawn = sorted((-r[2], d) for d, r in rows.items() if r[4] >= min_words)
    for rank, (_, d) in enumerate(drawn[: percent * len(drawn) // 100], 1):
        rows[d][3] = rank
    return {d: tuple(r[:4]) for d, r in rows.items()}


@pytest.mark.parametrize("longest,buckets", [(2, 10_000), (3, 97), (1, 10_000)])
def test_draw_equals_plain_version(spark, longest, buckets):
    rng = random.Random(5)
    words = ["The", "a", "ÉCOLE", "été", "東京", "x1", "42", "b" * 300, "c" * 700, "Z"] + [f"w{k}" for k in range(200)]
    gaps = [" ", "  ", "-", "\n", "\t.", "\x00", " "]
    texts = [None, "", " . ", "one", "one two"] + [
        "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(300)
    ]
    target = [None, "", "the school of w7 and w8"] + [" ".join(rng.choices(words[:40], k=30)) for _ in range(9)]
    docs = list(enumerate(texts))
    got = importance.resample(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5),
        spark.createDataFrame([(t,) for t in target], "text string"),
        longest=longest,
        buckets=buckets,
    )
    rows = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()}
    assert rows == expected_draw(docs, target, 25, 20, longest, buckets, 7)


def test_composed_checksums_of_long_words():
    rng = random.Random(1)
    appended = importance.Appended()
    left = [rng.randbytes(rng.randrange(50)) for _ in range(40)]
    right = [rng.randbytes(rng.choice([0, 1, 7, 254, 255, 256, 257, 1_000, 70_000])) for _ in range(40)]
    crc = np.array([zlib.crc32(x) for x in left], np.uint32)
    moved = appended.after(crc, np.array([len(y) for y in right]))
    assert [int(m) ^ zlib.crc32(y) for m, y in zip(moved, right)] == [zlib.crc32(x + y) for x, y in zip(left, right)]


def test_draw_prefers_texts_like_the_target(spark):
    rng = random.Random(2)
    kinds = {0: [f"sea{k}" for k in range(80)], 1: [f"law{k}" for k in range(80)]}
    docs = [(k, " ".join(rng.choices(kinds[k % 2], k=40))) for k in range(400)]
    target = [(" ".join(rng.choices(kinds[1], k=40)),) for _ in range(20)]
    docs, target = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(target, "text string")
    # Single words only: most pairs of made-up words occur once and tell nothing.
    got = importance.resample(docs, target, percent=40, longest=1).where("rank is not null")
    drawn = [r.doc_id for r in got.collect()]
    assert len(drawn) == 160
    assert sum(d % 2 for d in drawn) > 0.8 * len(drawn)
