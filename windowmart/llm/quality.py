"""Score text quality with a sparse ensemble of readable rules.

Each text is described by a few statistics, as Spark expressions. On a
bounded sample of labelled texts, boosted trees propose rules: the path to
each of their nodes is a conjunction of thresholds. Logistic regression with
an L1 penalty then keeps few of them, and the kept rules become one Spark
column expression that scores any number of texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowmart.llm.samples import labelled

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, above, threshold) of each condition


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at; all are 0 for texts without words."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n_words = F.size(words)
    n_chars = F.length(text)

    def share(pattern: str) -> Column:
        return F.coalesce(F.regexp_count(text, F.lit(pattern)) / F.nullif(n_chars, F.lit(0)), F.lit(0.0))

    return {
        "n_words": n_words.cast("double"),
        "distinct_words": F.coalesce(F.size(F.array_distinct(words)) / F.nullif(n_words, F.lit(0)), F.lit(0.0)),
        "word_length": F.coalesce(n_chars / F.nullif(n_words, F.lit(0)), F.lit(0.0)),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"[0-9]"),
        "sentence_marks": share(r"[.,]"),
        "symbols": share(r"[!-+/:-@\[-`{-~]"),
        "lines": share(r"\n"),
    }


@dataclass
class RuleModel:
    """Weights of the kept rules, and the intercept."""

    names: list[str]
    rules: list[Rule]
    weights: list[float]
    intercept: float

    def column(self, values: dict[str, Column]) -> Column:
        """The probability of label 1 as one expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            holds = reduce(and_, [values[self.names[k]] > t if above else values[self.names[k]] <= t for k, above, t in rule])
            total = total + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([x[:, k] > t if above else x[:, k] <= t for k, above, t in rule])


def _grow(x: np.ndarray, g: np.ndarray, h: np.ndarray, rows: np.ndarray, path: Rule, depth: int, out: dict) -> None:
    """Split ``rows`` where the gradients part best; note each node's path and its step."""
    if path:
        out[path] = g[rows].sum() / (h[rows].sum() + 1)
    if depth == 0 or len(rows) < 20:
        return
    base = g[rows].sum() ** 2 / (h[rows].sum() + 1)
    best = (1e-6, None)
    for k in range(x.shape[1]):
        order = rows[np.argsort(x[rows, k], kind="stable")]
        v, a, b = x[order, k], np.cumsum(g[order]), np.cumsum(h[order])
        cut = np.flatnonzero(v[1:] > v[:-1])
        cut = cut[(cut >= 4) & (cut < len(order) - 5)]
        if not len(cut):
            continue
        gain = a[cut] ** 2 / (b[cut] + 1) + (a[-1] - a[cut]) ** 2 / (b[-1] - b[cut] + 1) - base
        top = int(np.argmax(gain))
        if gain[top] > best[0]:
            best = (gain[top], (k, float((v[cut[top]] + v[cut[top] + 1]) / 2)))
    if best[1] is None:
        return
    k, t = best[1]
    for above in (False, True):
        side = rows[(x[rows, k] > t) == above]
        _grow(x, g, h, side, (*path, (k, above, t)), depth - 1, out)


def propose_rules(x: np.ndarray, y: np.ndarray, w: np.ndarray, trees: int, depth: int, seed: int) -> list[Rule]:
    """Paths of all nodes of ``trees`` boosted trees, each grown on half of the rows."""
    rng = np.random.default_rng(seed)
    score = np.zeros(len(y))
    rules: dict[Rule, None] = {}
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        nodes: dict[Rule, float] = {}
        _grow(x, w * (y - p), w * p * (1 - p), rng.permutation(len(y))[: max(1, len(y) // 2)], (), depth, nodes)
        for path, step in nodes.items():
            rules.setdefault(path)
            if len(path) == depth:
                score += 0.3 * np.clip(step, -2, 2) * _holds(path, x)
    return list(rules)


def fit_lasso(z: np.ndarray, y: np.ndarray, w: np.ndarray, penalty: float, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression with an L1 penalty, by accelerated proximal gradient steps."""
    w = w / w.sum()
    beta = np.zeros(z.shape[1] + 1)
    z = np.column_stack([z, np.ones(len(z))])
    speed = 4 / max(np.linalg.eigvalsh((z * w[:, None]).T @ z)[-1], 1e-9)
    ahead, t = beta, 1.0
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ ahead, -30, 30)))
        step = ahead + speed * (z.T @ (w * (y - p)))
        new = np.sign(step) * np.maximum(np.abs(step) - speed * penalty, 0)
        new[-1] = step[-1]  # The intercept bears no penalty.
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead = new + (t - 1) / t_new * (new - beta)
        beta, t = new, t_new
    return beta[:-1], float(beta[-1])


def fit_rules(
    names: list[str], x: np.ndarray, y: np.ndarray, w: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 0.001
) -> RuleModel:
    """Fit the rule ensemble; without two classes or any split it is a constant."""
    rules = propose_rules(x, y, w, trees, depth, seed=5) if len(set(y.tolist())) > 1 else []
    if not rules:
        share = (np.sum(w * y) + 1) / (np.sum(w) + 2)
        return RuleModel(names, [], [], float(np.log(share / (1 - share))))
    holds = np.array([_holds(r, x) for r in rules], float).T
    _, first = np.unique(holds, axis=1, return_index=True)  # Rules that agree on all rows are one.
    first = np.sort(first)
    beta, intercept = fit_lasso(holds[:, first], y, w, penalty)
    kept = np.flatnonzero(np.abs(beta) > 1e-6)
    return RuleModel(names, [rules[first[k]] for k in kept], [float(beta[k]) for k in kept], intercept)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 4_000, folds: int = 3, held_out: int = 1) -> RuleModel:
    """Learn ``labels.quality`` from at most ``most`` documents of each class outside the held-out fold."""
    rows = labelled(docs.select("doc_id", "text"), labels, "quality", most, folds, held_out)
    values = statistics(F.col("text"))
    table = rows.select("doc_id", "y", "weight", *[c.alias(n) for n, c in values.items()]).toPandas().sort_values("doc_id")
    return fit_rules(
        list(values), table[list(values)].to_numpy(float), table["y"].to_numpy(float), table["weight"].to_numpy(float)
    )


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Probability that each text of ``docs`` (``doc_id, text``) is of good quality.

    Returns ``doc_id, score``, one row for each input row. Null and empty texts
    have all statistics 0 and are scored by them; equal texts score alike, and
    other columns are ignored.
    """
    described = docs.select("doc_id", F.struct(*[c.alias(n) for n, c in statistics(F.col("text")).items()]).alias("s"))
    return described.select("doc_id", model.column({n: F.col(f"s.{n}") for n in model.names}).alias("score"))
