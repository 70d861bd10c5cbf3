"""Find credentials in texts by patterns and by inferred formats.

Three patterns find credentials outright. What they find also serves as
labelled examples: for each kind a probabilistic automaton is inferred by
merging the states of the examples' prefix tree that are statistically
compatible. Another one learns what ordinary words and ids look like. Every
string of credential characters is then scored as a whole, and reported when
a format explains it far better, also where no keyword stands before it.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowmart.llm.arrow import map_batches, stored, texts

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Every string of six or more credential characters is scored.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,}")
CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
CODE = np.zeros(128, np.int64)
CODE[[ord(c) for c in CHARS]] = np.arange(len(CHARS))
KIND = np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in CHARS])
LONGEST = 500

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of what the patterns find; kinds are indexes of ``KINDS``."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


@dataclass
class Grammar:
    """A probabilistic automaton over ``CHARS`` as tables, for many strings at once.

    From state ``q`` a character ``c`` leads to ``to[q, c]`` and has the log2
    probability ``step[q, c]``; ``stop[q]`` is that of ending there.
    """

    to: np.ndarray
    step: np.ndarray
    stop: np.ndarray
    longest: int

    def likelihood(self, strings: list[str]) -> np.ndarray:
        """Log2 probability of each whole string; longer ones than the grammar has seen are impossible."""
        size = np.array([len(x) for x in strings], np.int64)
        order = np.argsort(-size, kind="stable")
        order = order[size[order] <= self.longest]
        size, total = size[order], np.full(len(strings), -np.inf)
        code = CODE[np.frombuffer("".join(strings[k] for k in order).encode("ascii"), np.uint8)]
        begin = np.cumsum(size) - size
        state, value = np.zeros(len(order), np.int64), np.zeros(len(order))
        for place in range(int(size.max(initial=0))):
            on = int(np.searchsorted(-size, -place, "left"))
            c = code[begin[:on] + place]
            value[:on] += self.step[state[:on], c]
            state[:on] = self.to[state[:on], c]
        total[order] = value + self.stop[state]
        return total


def usual_grammar(examples: list[str]) -> Grammar:
    """What other strings are like: each character by the one before, with one added to every count."""
    n = len(CHARS)
    count = np.full((n + 1, n + 1), 1.0)
    for text in examples:
        code = CODE[np.frombuffer(text.encode("ascii"), np.uint8)] + 1
        np.add.at(count, (np.append(0, code), np.append(code - 1, n)), 1)
    share = np.log2(count / count.sum(1, keepdims=True))
    return Grammar(np.tile(np.arange(1, n + 1), (n + 1, 1)), share[:, :n], share[:, n], LONGEST)


class PrefixTree:
    """Counts of examples by prefix, with the statistically compatible states merged.

    State ``q`` was passed ``total[q]`` times and ended ``end[q]`` strings;
    ``step[q]`` maps a character to the next state and the count of that step.
    Merging goes down the tree by depth, so that a state keeps its distance from
    the start and the grammar knows how long a credential is.
    """

    def __init__(self, examples: list[str], doubt: float = 0.05):
        self.total, self.end, self.step = [0], [0], [{}]
        self.spread = math.sqrt(0.5 * math.log(2 / doubt))
        for text in examples:
            self._add(text)
        level = [0]
        while level:
            level = self._merged_below(level)

    def _add(self, text: str) -> None:
        q = 0
        self.total[0] += 1
        for c in text:
            if c not in self.step[q]:
                self.step[q][c] = [len(self.total), 0]
                self.total.append(0)
                self.end.append(0)
                self.step.append({})
            edge = self.step[q][c]
            edge[1] += 1
            q = edge[0]
            self.total[q] += 1
        self.end[q] += 1

    def _differ(self, f: int, n: int, g: int, m: int) -> bool:
        """Hoeffding's bound: the shares f/n and g/m are unlikely to be one share."""
        return abs(f / n - g / m) > self.spread * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.total[a], self.total[b]
            if self._differ(self.end[a], n, self.end[b], m):
                return False
            for c in self.step[a].keys() | self.step[b].keys():
                x, y = self.step[a].get(c), self.step[b].get(c)
                if self._differ(x[1] if x else 0, n, y[1] if y else 0, m):
                    return False
                if x and y:
                    todo.append((x[0], y[0]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the counts of state ``b`` and all below it to ``a``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.total[a] += self.total[b]
            self.end[a] += self.end[b]
            for c, (below, n) in self.step[b].items():
                if c in self.step[a]:
                    self.step[a][c][1] += n
                    todo.append((self.step[a][c][0], below))
                else:
                    self.step[a][c] = [below, n]

    def _merged_below(self, level: list[int]) -> list[int]:
        """Merge the states one step below ``level``, the frequent first; return what is left of them."""
        edges = sorted((-self.total[edge[0]], edge[0], q, c) for q in level for c, edge in self.step[q].items())
        settled: list[int] = []
        for _, q, parent, c in edges:
            for known in settled:
                if self._compatible(known, q):
                    self._fold(known, q)
                    self.step[parent][c][0] = known
                    break
            else:
                settled.append(q)
        return settled

    def grammar(self, doubt: float = 10.0) -> Grammar:
        """Tables of the merged states.

        A character that a state has not seen shares the weight ``doubt`` with
        others of its kind (digits, small, capital letters, marks), as far as the
        state has seen that kind, and goes on where most go.
        """
        number, states = {0: 0}, [0]
        for q in states:
            for below, _ in self.step[q].values():
                if below not in number:
                    number[below] = len(states)
                    states.append(below)
        kinds = np.eye(4)[KIND]
        to = np.zeros((len(states), len(CHARS)), np.int64)
        step, stop = np.zeros(to.shape), np.zeros(len(states))
        depth = np.zeros(len(states), np.int64)
        for k, q in enumerate(states):
            count = np.zeros(len(CHARS))
            # A state without steps only ends; what goes on there is next to impossible.
            usual = max(self.step[q].values(), key=lambda e: e[1])[0] if self.step[q] else q
            to[k] = number[usual]
            for c, (below, n) in self.step[q].items():
                code = CODE[ord(c)]
                count[code], to[k, code] = n, number[below]
                depth[number[below]] = depth[k] + 1
            shares = (count @ kinds + 0.1) / (count.sum() + 0.4) / kinds.sum(0)
            ends = (self.end[q] + 0.1) / (self.total[q] + 0.2)
            step[k] = np.log2((count + doubt * shares[KIND]) / (count.sum() + doubt) * (1 - ends))
            stop[k] = math.log2(ends)
        return Grammar(to, step, stop, int(depth.max()))


@dataclass
class Formats:
    """A grammar and its bar for each of ``KINDS`` (or none), and the grammar of other strings."""

    known: list[tuple[Grammar, float] | None]
    usual: Grammar

    def kinds(self, strings: list[str]) -> np.ndarray:
        """The kind whose grammar explains each string best, -1 where none passes its bar.

        A string's margin is how many bits likelier a format makes it than
        other strings are.
        """
        best, kind = np.zeros(len(strings)), np.full(len(strings), -1)
        usual = self.usual.likelihood(strings) if strings else best
        for k, one in enumerate(self.known):
            if one:
                above = one[0].likelihood(strings) - usual - one[1]
                better = above > best
                best[better], kind[better] = above[better], k
        return kind


def learn_format(examples: list[str], usual: Grammar, others: list[str]) -> tuple[Grammar, float] | None:
    """Infer one format; every fifth example and the ``others`` set its bar, half way between the two.

    At least 95 % of the examples held back pass, unless they look like other
    strings: then the bar stays above those.
    """
    if len(examples) < 20:
        return None
    apart = examples[::5]
    grammar = PrefixTree([x for k, x in enumerate(examples) if k % 5]).grammar()
    inside = np.quantile(grammar.likelihood(apart) - usual.likelihood(apart), 0.05, method="lower")
    # Credentials without a keyword hide among the others: the likeliest fiftieth does not count.
    outside = np.quantile(grammar.likelihood(others) - usual.likelihood(others), 0.98, method="lower") if others else 0.0
    outside = max(outside, 0.0)
    return grammar, float(max((inside + outside) / 2, outside + 4))


def learn_formats(docs: DataFrame, examples: int = 400, others: int = 10_000) -> Formats:
    """Infer the format of each of ``KINDS`` from what the patterns find in ``docs`` (``text``).

    Each learns from at most ``examples`` distinct strings, and ``others`` strings
    of the same characters show what is usual. They are the first in a random
    order that is the same in every run. A kind with fewer than 20 examples
    gets no format; null and empty texts and repeated rows add nothing.
    """

    def transform(batch: pa.RecordBatch):
        found, usual = set(), set()
        for text in texts(batch.column(0)):
            usual.update(CANDIDATE.findall(text))
            for start, kind, end in pattern_spans(text):
                found.add((kind, ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]))
        usual.difference_update([value for _, value in found])
        marked = sorted((xxhash.xxh32_intdigest(v), v) for v in usual)[: others // 4]
        rows = [(kind, v) for kind, v in found] + [(len(KINDS), v) for _, v in marked]
        rows = [(kind, v) for kind, v in rows if len(v) <= LONGEST]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in rows], pa.int32()), pa.array([v for _, v in rows], pa.string())], ["kind", "value"]
        )

    found = stored(map_batches(docs.select("text"), transform, "kind int, value string").distinct(), "strings")
    picked = None
    for kind in range(len(KINDS) + 1):
        most = examples if kind < len(KINDS) else others
        part = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(most)
        picked = part if picked is None else picked.unionByName(part)
    rows = picked.collect()
    strings = [sorted((r["value"] for r in rows if r["kind"] == k), key=xxhash.xxh32_intdigest) for k in range(len(KINDS) + 1)]
    usual = usual_grammar([x for k, x in enumerate(strings[-1]) if k % 5])
    return Formats([learn_format(own, usual, strings[-1][::5]) for own in strings[:-1]], usual)


class Scanner:
    """Finds credentials in texts; remembers which strings are none."""

    def __init__(self, formats: Formats, limit: int = 1_000_000):
        self.formats, self.limit = formats, limit
        self.plain: set[str] = set()
        self.secret: dict[str, int] = {}

    def spans(self, rows: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """For each text, what the patterns find, and that with all strings that a format explains."""
        strings = [CANDIDATE.findall(t) for t in rows] if any(self.formats.known) else [[]] * len(rows)
        if len(self.plain) > self.limit:
            self.plain.clear()
        new = list(set().union(*strings) - self.plain - self.secret.keys())
        for value, kind in zip(new, self.formats.kinds(new).tolist(), strict=True):
            if kind < 0:
                self.plain.add(value)
            else:
                self.secret[value] = kind
        out = []
        for text, own in zip(rows, strings, strict=True):
            base = pattern_spans(text)
            added = []
            if not self.secret.keys().isdisjoint(own):
                for m in CANDIDATE.finditer(text):
                    kind = self.secret.get(m[0])
                    if kind is not None and not any(a < m.end() and m.start() < b for a, _, b in base):
                        added.append((m.start(), kind, m.end()))
            out.append((base, sorted(base + added)))
        return out


def find_secrets(docs: DataFrame, formats: Formats) -> DataFrame:
    """Spans of credentials in each text of ``docs`` (``doc_id, text``).

    Returns ``doc_id, spans`` for each input row: an array of ``kind, start, end,
    by_pattern`` by start and kind, in code points, the end exclusive. Null
    and empty texts hold none; other columns are ignored.
    """
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
    )

    scanner = Scanner(formats)

    def transform(batch: pa.RecordBatch):
        rows = []
        for base, every in scanner.spans(list(texts(batch.column(1)))):
            known = set(base)
            rows.append(
                [{"kind": KINDS[s[1]], "start": s[0], "end": s[2], "by_pattern": s in known} for s in every]
            )
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    name = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        docs.select("doc_id", "text"),
        transform,
        f"doc_id {name}, spans array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>",
    )


def masked(text: str, spans: list[Span], mask: str) -> str:
    """``text`` with each stretch of overlapping spans replaced by ``mask``."""
    out, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_secrets(docs: DataFrame, formats: Formats, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mask``.

    All columns and rows stay; texts without credentials, and null ones, are
    unchanged. ``n_chars``, if there is such a column, is set anew for
    changed texts.
    """
    names = docs.columns
    at = names.index("text")
    scanner = Scanner(formats)

    def transform(batch: pa.RecordBatch):
        old = batch.column(at)
        new = list(texts(old))
        found = scanner.spans(new)
        changed = {k: masked(text, spans, mask) for k, (text, (_, spans)) in enumerate(zip(new, found, strict=True)) if spans}
        if changed:
            rows = [changed.get(k, t) for k, t in enumerate(old.to_pylist())]
            columns = list(batch.columns)
            columns[at] = pa.array(rows, old.type)
            if "n_chars" in names:
                n = names.index("n_chars")
                lengths = columns[n].to_pylist()
                columns[n] = pa.array(
                    [len(changed[k]) if k in changed else v for k, v in enumerate(lengths)], columns[n].type
                )
            batch = pa.RecordBatch.from_arrays(columns, names)
        yield batch

    return map_batches(docs, transform, docs.schema)


def secret_digests(docs: DataFrame, formats: Formats) -> DataFrame:
    """Sum up ``find_secrets``: pattern finds by kind, a digest of them, and all spans as text.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``. A span is
    written ``kind:start:end``; spans are joined by commas.
    """
    found = find_secrets(docs, formats)
    base = F.filter("spans", lambda s: s["by_pattern"])

    def written(spans):
        one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(one, ",")

    kinds = F.transform(base, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))
