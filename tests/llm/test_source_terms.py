"""The source audit against a plain Python version in whole numbers. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from windowmart.llm import source_terms


def expected_audit(docs, min_docs: int, top: int):
    found = defaultdict(Counter)
    in_docs = defaultdict(Counter)
    for lang, source, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        found[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    rows = set()
    for lang in {g[0] for g in found}:
        kept = {w for w, n in in_docs[lang].items() if n >= min_docs}
        groups = {s: Counter({w: n for w, n in c.items() if w in kept}) for (g, s), c in found.items() if g == lang}
        whole = sum(groups.values(), Counter())

        def share(counts: Counter, word: str) -> int:
            return 1 + 1_000_000_000 * (counts[word] + 1) // (counts.total() + len(kept))

        def distance(p: int, q: int) -> int:
            return (p - q) * (p - q) // q

        for source, counts in groups.items():
            pairs = [
                (-sum(distance(share(counts, w), share(groups[o], w)) for w in kept), o.encode(), o) for o in groups if o != source
            ]
            terms = [
                (-distance(share(counts, w), share(whole, w)), w.encode(), w)
                for w in kept
                if counts[w] and share(counts, w) > share(whole, w)
            ]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows.update((lang, source, part, item, -v, rank) for rank, (v, _, item) in enumerate(values, 1))
    return rows


@pytest.mark.parametrize("min_docs,slice_rows", [(3, 500_000), (1, 50)])
def test_audit_equals_plain_version(spark, monkeypatch, min_docs, slice_rows):
    monkeypatch.setattr(source_terms, "BUCKET_BYTES", 50 * slice_rows)
    rng = random.Random(3)
    words = ["The", "abcdefgh", "abcdefghi", "abcdefg", "abcdefghabcdefgh", "abcdefghabcdefgi", "ÉCOLE", "été", "東京"]
    words += ["".join(rng.choices("abcd", k=rng.randrange(1, 22))) for _ in range(120)]
    gaps = [" ", "  ", "1", "-", "\n", " "]
    docs = [("xx", "only", None), ("xx", None, "..."), (None, None, "the the"), ("yy", "s", "once")]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(25)))
        docs.append((rng.choice(["en", "en", "fr", None]), rng.choice(["a", "b", "é", "Z", None]), text.strip()))
    table = spark.createDataFrame(docs, "lang string, source string, text string").repartition(4)
    got = source_terms.source_divergence(table, min_docs, 15, slice_rows).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == expected_audit(docs, min_docs, 15)


def test_sorted_pointers_are_in_word_order():
    rng = random.Random(8)
    rows = ["".join(rng.choice(["a", "b", " ", "é"]) for _ in range(rng.randrange(90))) for _ in range(50)] + ["", "x" * 5_000]
    words = source_terms.Words(pa.array(["skipped", *rows])[1:])
    text = [words.text[a : a + n].tobytes() for a, n in zip(words.start, words.length)]
    assert text == [w.encode() for r in rows for w in r.split()]
    assert words.row.tolist() == [k for k, r in enumerate(rows) for _ in r.split()]
    order, fresh = words.sort()
    found = [text[k] for k in order]
    assert found == sorted(text)
    assert fresh.tolist() == [k == 0 or found[k] != found[k - 1] for k in range(len(found))]
    same = np.flatnonzero(~fresh)
    assert (order[same] > order[same - 1]).all()
