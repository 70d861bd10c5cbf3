"""Formats inferred from labelled credentials find others like them. All credentials are made up for the tests."""

from __future__ import annotations

import math
import random
import string

import pytest

from windowmart.llm import credentials

WORD = string.ascii_letters + string.digits


def made_up(rng: random.Random, kind: str) -> str:
    if kind == "prefixed":
        return "tok_" + "".join(rng.choices(WORD, k=24))
    if kind == "dashed":
        return "-".join("".join(rng.choices(string.ascii_uppercase + string.digits, k=5)) for _ in range(4))
    return "".join(rng.choices("0123456789abcdef", k=20))


def ordinary(rng: random.Random, n: int) -> str:
    syllables = ["an", "der", "ti", "on", "re", "sta", "li", "ment", "ou", "per", "gra", "ph"]
    words = ["".join(rng.choices(syllables, k=rng.randrange(1, 6))) for _ in range(n)]
    for k in range(0, n, 9):
        words[k] = rng.choice(
            [f"{rng.randrange(10**8)}", f"order-{rng.randrange(10**6)}", f"{rng.randrange(10**15, 10**16)}", "2026-01-07T10", "Anderman", "NATIONAL"]
        )
    return " ".join(words)


@pytest.mark.parametrize("kind", ["prefixed", "dashed", "short_hex"])
def test_credentials_without_keyword_are_found(spark, kind):
    rng = random.Random(12)
    texts = [f'{ordinary(rng, 40)} token = "{made_up(rng, kind)}" {ordinary(rng, 20)}' for _ in range(150)]
    planted = {}
    for _ in range(100):
        value = made_up(rng, kind)
        planted[len(texts)] = value
        texts.append(f"{ordinary(rng, 30)} {value} {ordinary(rng, 30)}")
    clean = range(len(texts), len(texts) + 400)
    texts += [ordinary(rng, 60) for _ in clean]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    spans = {r.doc_id: r.spans for r in credentials.find_secrets(docs, credentials.learn_formats(docs)).collect()}
    found = sum(any(texts[d][s["start"] : s["end"]] == value for s in spans[d]) for d, value in planted.items())
    assert found >= 90
    assert sum(len(spans[d]) for d in clean) <= 2
    assert all(sum(not s["by_pattern"] for s in spans[d]) <= 1 for d in planted)


def test_grammar_prefers_whole_strings_of_the_format():
    rng = random.Random(3)
    grammar = credentials.PrefixTree([made_up(rng, "prefixed") for _ in range(200)]).grammar()
    good = made_up(rng, "prefixed")
    strings = [good, good[:-5], good + "x", good[4:] + "tok_", "z" * 28]
    # How much likelier than any characters of that number.
    scores = grammar.likelihood(strings) + [math.log2(len(credentials.CHARS)) * len(x) for x in strings]
    assert (scores[0] > scores[1:] + 4).all()
