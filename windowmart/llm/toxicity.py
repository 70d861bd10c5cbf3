"""Score texts for toxicity with a small convolutional network.

Each word is the sum of two hashed embeddings, one of the word and one of its
beginning, so inflected forms share what is learned. Filters of several
widths slide over the words, the largest answer of each filter over the whole
text is kept, and a logistic layer sums them up. The network is trained in
numpy on a bounded labelled sample; thresholds are then set for each language
on a part of it that training did not see.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowmart.llm.arrow import WordCodes, map_batches, texts
from windowmart.llm.samples import labelled

BITS = 16
BUCKETS = 1 << BITS
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 8
BEGINNING = 5
GAP = max(WIDTHS) - 1
# ASCII other than letters separates words.
_LETTERS = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def word_codes() -> WordCodes:
    """Memo of each word's two buckets in one number; 0 is for no word."""

    def code(word: bytes) -> int:
        a = xxhash.xxh32_intdigest(word) % (BUCKETS - 1) + 1
        b = xxhash.xxh32_intdigest(word[:BEGINNING], 1) % (BUCKETS - 1) + 1
        return a << BITS | b

    return WordCodes(code)


def coded(text: str, codes: WordCodes) -> np.ndarray:
    return codes.array(text.lower().encode("utf-8", "replace").translate(_LETTERS).split(), np.uint32)


def joined(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All documents in one row with gaps of zeros, and where each begins."""
    size = np.array([len(d) + GAP for d in docs])
    begin = np.cumsum(size) - size
    out = np.zeros(int(size.sum()) + GAP, np.uint32)
    for b, d in zip(begin, docs, strict=True):
        out[b : b + len(d)] = d
    return out, begin


@dataclass
class ToxicityModel:
    """Weights of the network, and the thresholds of languages ("" for the others)."""

    words: np.ndarray
    beginnings: np.ndarray
    filters: list[np.ndarray]  # For each width: (width, SIZE, FILTERS).
    biases: np.ndarray
    output: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def embedded(self, codes: np.ndarray) -> np.ndarray:
        return self.words[codes >> BITS] + self.beginnings[codes & (BUCKETS - 1)]

    def answers(self, codes: np.ndarray) -> np.ndarray:
        """Answer of every filter at each place that has ``GAP`` words behind it."""
        e = self.embedded(codes)
        n = len(codes) - GAP
        return np.hstack([sum(e[j : j + n] @ f[j] for j in range(len(f))) for f in self.filters]) + self.biases

    def pooled(self, docs: list[np.ndarray], block: int = 100_000) -> np.ndarray:
        """The largest answer of each filter over each whole document."""
        codes, begin = joined(docs)
        out = np.full((len(docs), len(self.biases)), -np.inf, np.float32)
        for a in range(0, len(codes) - GAP, block):
            got = self.answers(codes[a : a + block + GAP])
            first = np.searchsorted(begin, a, "right") - 1
            last = np.searchsorted(begin, a + len(got), "left")
            cuts = np.maximum(begin[first:last] - a, 0)
            out[first:last] = np.maximum(out[first:last], np.maximum.reduceat(got, cuts, axis=0))
        return np.maximum(out, 0)

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        if not docs:
            return np.zeros(0)
        return 1 / (1 + np.exp(-(self.pooled(docs) @ self.output + self.intercept).astype(float)))


def _start(docs: list[np.ndarray], y: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Random weights, but for one part of the embeddings: how much a word's presence tells."""
    seen = np.ones((2, 2, BUCKETS)) * 0.5
    for d, label in zip(docs, y, strict=True):
        distinct = np.unique(d)
        seen[0, int(label), np.unique(distinct >> BITS)] += 1
        seen[1, int(label), np.unique(distinct & (BUCKETS - 1))] += 1
    n = np.array([np.sum(y == 0) + 1, np.sum(y == 1) + 1])
    odds = np.log(seen[:, 1] / n[1]) - np.log(seen[:, 0] / n[0])
    tables = rng.normal(0, 0.02, (2, BUCKETS, SIZE)).astype(np.float32)
    # Rare words tell little, whatever their odds.
    tables[:, :, 0] = np.clip(odds, -3, 3) * (seen.sum(1) > 4) / 4
    tables[:, 0] = 0
    filters = [rng.normal(0, 0.2, (w, SIZE, FILTERS)).astype(np.float32) / w for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + 0.5 / len(f)
    n_filters = FILTERS * len(WIDTHS)
    return ToxicityModel(
        tables[0], tables[1], filters, np.full(n_filters, -0.2, np.float32), np.full(n_filters, 0.3, np.float32), -2.0
    )


def train(docs: list[np.ndarray], y: np.ndarray, weight: np.ndarray, epochs: int = 10, seed: int = 3) -> ToxicityModel:
    """Fit the network by AdaGrad on the logistic loss.

    Only the place of a filter's largest answer in a text receives its gradient.
    """
    rng = np.random.default_rng(seed)
    model = _start(docs, y, rng)
    params = [model.words, model.beginnings, *model.filters, model.biases, model.output]
    past = [np.full(p.shape, 1e-3, np.float32) for p in params]
    past_intercept = 1e-3

    def update(k: int, at, gradient: np.ndarray, rate: float) -> None:
        past[k][at] += gradient**2
        params[k][at] -= rate * gradient / np.sqrt(past[k][at])

    weight = weight / weight.mean()
    for epoch in range(epochs):
        rate = 0.05 / (1 + epoch / 3)
        for rows in np.array_split(rng.permutation(len(docs)), max(1, len(docs) // 32)):
            codes, begin = joined([docs[r] for r in rows])
            got = model.answers(codes)
            end = np.append(begin[1:], len(got))
            top = np.array([b + got[b:e].argmax(0) for b, e in zip(begin, end, strict=True)])
            best = np.take_along_axis(got, top, 0)
            pooled = np.maximum(best, 0)
            p = 1 / (1 + np.exp(-(pooled @ model.output + model.intercept)))
            loss = (weight[rows] * (p - y[rows]) / len(rows)).astype(np.float32)
            back = loss[:, None] * model.output * (best > 0)
            grad_words = np.zeros((len(codes), SIZE), np.float32)
            for k, (width, f) in enumerate(zip(WIDTHS, model.filters, strict=True)):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                grad = np.zeros_like(f)
                for j in range(width):
                    at = top[:, part] + j
                    grad[j] = np.einsum("rfs,rf->sf", model.embedded(codes[at]), back[:, part])
                    np.add.at(grad_words, at, back[:, part, None] * f[j].T)
                update(2 + k, slice(None), grad, rate)
            touched = np.flatnonzero(grad_words.any(1) & (codes > 0))
            for k, bucket in ((0, codes[touched] >> BITS), (1, codes[touched] & (BUCKETS - 1))):
                which, inverse = np.unique(bucket, return_inverse=True)
                total = np.zeros((len(which), SIZE), np.float32)
                np.add.at(total, inverse, grad_words[touched])
                update(k, which, total, rate)
            update(5, slice(None), back.sum(0), rate)
            update(6, slice(None), loss @ pooled, rate)
            past_intercept += float(loss.sum()) ** 2
            model.intercept -= rate * float(loss.sum()) / past_intercept**0.5
    return model


def _threshold(score: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """The score that parts the classes with the best F1, half way to the next one."""
    order = np.argsort(-score, kind="stable")
    s, w, hit = score[order], weight[order], (weight * y)[order]
    f1 = 2 * np.cumsum(hit) / (np.cumsum(w) + hit.sum())
    f1[:-1][s[:-1] == s[1:]] = -1
    k = int(np.argmax(f1))
    return float((s[k] + (s[k + 1] if k + 1 < len(s) else 0)) / 2)


def calibrate(model: ToxicityModel, score: np.ndarray, y: np.ndarray, weight: np.ndarray, lang: list, least: int = 15) -> None:
    """Set the model's thresholds; a language with fewer than ``least`` rows of a class takes the common one."""
    if 0 < y.sum() < len(y):
        model.thresholds[""] = _threshold(score, y, weight)
    for name in sorted({x for x in lang if x}):
        own = np.array([x == name for x in lang])
        if min(y[own].sum(), (1 - y[own]).sum()) >= least:
            model.thresholds[name] = _threshold(score[own], y[own], weight[own])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, most: int = 2_000, folds: int = 4, held_out: int | None = 2
) -> ToxicityModel:
    """Learn ``labels.toxic`` from at most ``most`` documents of each class outside the held-out fold.

    A fifth of them sets the thresholds. Languages and sources take no part
    in a score. Without labels of both classes the model is a constant.
    """
    codes = word_codes()

    def transform(batch: pa.RecordBatch):
        found = [coded(t, codes).tobytes() for t in texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, pa.binary()), *batch.columns[2:]], ["doc_id", "codes", "lang", "y", "weight"]
        )

    picked = labelled(docs.select("doc_id", "text", "lang"), labels, "toxic", most, folds, -1 if held_out is None else held_out)
    picked = picked.select("doc_id", "text", F.col("lang").cast("string"), F.col("y").cast("int"), "weight")
    name = docs.schema["doc_id"].dataType.simpleString()
    coded_rows = map_batches(picked, transform, f"doc_id {name}, codes binary, lang string, y int, weight double").collect()
    # Rows that agree in id and codes may differ in a missing language.
    rows = sorted(coded_rows, key=lambda r: (r["doc_id"], r["codes"], r["lang"] or ""))
    words = [np.frombuffer(r["codes"], np.uint32) for r in rows]
    y = np.array([r["y"] for r in rows], float)
    weight = np.array([r["weight"] for r in rows], float)
    if not 0 < y.sum() < len(y):
        model = _start([], np.zeros(0), np.random.default_rng(0))
        model.output[:] = 0
        model.intercept = 4.0 if len(y) and y.all() else -4.0
        return model
    apart = np.arange(len(rows)) % 5 == 4
    model = train([w for w, a in zip(words, apart, strict=True) if not a], y[~apart], weight[~apart])
    test = [w for w, a in zip(words, apart, strict=True) if a]
    calibrate(model, model.scores(test), y[apart], weight[apart], [r["lang"] for r, a in zip(rows, apart, strict=True) if a])
    return model


def threshold_of(model: ToxicityModel, lang: Column) -> Column:
    """The threshold of each row's language."""
    out = F.lit(model.thresholds.get("", 0.5))
    for name, value in model.thresholds.items():
        if name:
            out = F.when(lang == name, F.lit(value)).otherwise(out)
    return out


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of each whole ``text``, from its words alone.

    Rows and their other columns stay; a column ``toxicity`` is replaced.
    Null and empty texts get the score of no words; equal texts score alike.
    """
    docs = docs.drop("toxicity")
    at = docs.columns.index("text")
    codes = word_codes()

    def transform(batch: pa.RecordBatch):
        score = model.scores([coded(t, codes) for t in texts(batch.column(at))])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score, pa.float64())], [*batch.schema.names, "toxicity"])

    return map_batches(docs, transform, docs.withColumn("toxicity", F.lit(0.0)).schema)
