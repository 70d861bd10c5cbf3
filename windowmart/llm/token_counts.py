"""Exact token counts of texts of any length, with bounded encoder calls.

A text up to ``chunk_chars`` is encoded whole. A longer one is encoded in
overlapping chunks. Two neighbouring chunks are spliced inside their
overlap, at a point where both encodings agree: a run of ``AGREE``
consecutive tokens with equal ids and equal offsets, whose middle lies on
white space. A cut chunk only disturbs the tokens near its edge, so behind
such a run the later chunk encodes the text as the whole text would be. When
an overlap holds no such run it is doubled and the chunks are encoded again,
up to the whole rest of the text.

Where white space always parts tokens, every space is such a boundary by
itself. Each distinct stretch between spaces is then encoded once, and a
short text is the sum of its stretches.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windowmart.llm.arrow import map_batches, raw_texts

AGREE = 8


def load_tokenizer(vocabulary: str):
    """The tokenizer of a vocabulary's JSON, neither truncating nor padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def space_parts_tokens(tokenizer) -> bool:
    """Whether texts joined by ASCII white space always have the tokens of each.

    Pre-tokenizers tell characters apart by class, so one of each class on
    either side of each kind of space shows it. Special tokens must neither
    hold nor swallow space.
    """
    sides = ["a", "Z", "é", "ß", "7", "٣", "東", "'", "'s", ".", "-", "\u0301", "\u00a0", "\U0001f600", "a1.", "<|"]

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    special = json.loads(tokenizer.to_str())["added_tokens"]
    if any(t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]] for t in special):
        return False
    sides += [t["content"] for t in special[:4]]
    alone = {x: ids(x) for x in sides}
    return all(
        ids(f"{x}{space}{y}") == alone[x] + alone[y] for x in sides for y in sides for space in (" ", "\n", "\t\r", "\x0b", "\x0c ")
    )


class StretchCounts(dict):
    """A bounded memo from a stretch without white space to its number of tokens."""

    def __init__(self, tokenizer, limit: int = 600_000):
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit

    def totals(self, rows: list[bytes]) -> list[int]:
        if len(self) > self.limit:
            self.clear()
        split = [t.split() for t in rows]
        new = list(set().union(*split) - self.keys())
        for k in range(0, len(new), 20_000):
            part = new[k : k + 20_000]
            encoded = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in part], add_special_tokens=False)
            self.update(zip(part, map(len, encoded), strict=True))
        return [sum(map(self.__getitem__, words)) for words in split]


class WholeCounts:
    """Counts of whole texts, for tokenizers that look across white space."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def totals(self, rows: list[bytes]) -> list[int]:
        encoded = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in rows], add_special_tokens=False)
        return list(map(len, encoded))


Tokens = list[tuple[int, int, int]]


def _encode(tokenizer, text: str, start: int, end: int) -> Tokens:
    """(start, end, id) of each token of ``text[start:end]``, offsets in the whole text."""
    found = tokenizer.encode(text[start:end], add_special_tokens=False)
    return [(a + start, b + start, i) for (a, b), i in zip(found.offsets, found.ids, strict=True)]


def _meeting_point(left: Tokens, right: Tokens, text: str) -> tuple[int, int] | None:
    """Indexes in ``left`` and ``right`` from which the two encodings are interchangeable."""
    where = {token: k for k, token in enumerate(left)}
    run = 0
    for k, token in enumerate(right):
        at = where.get(token)
        follows = run and at is not None and at == where.get(right[k - 1], -2) + 1
        run = run + 1 if follows else int(at is not None)
        if run >= AGREE:
            for back in range(run // 2, 0, -1):
                begin = right[k - back + 1][0]
                if begin and text[begin - 1].isspace():
                    return at - back + 1, k - back + 1
    return None


def count_long_text(tokenizer, text: str, chunk_chars: int, overlap_chars: int) -> int:
    """Number of tokens of ``text``, encoded in overlapping chunks."""
    total, start = 0, 0
    end = min(len(text), chunk_chars)
    left = _encode(tokenizer, text, start, end)
    while end < len(text):
        overlap = overlap_chars
        while True:
            begin = max(start, end - overlap)
            if begin <= start:
                end = min(len(text), end + max(end - start, chunk_chars))
                left = _encode(tokenizer, text, start, end)
                break
            following = min(len(text), begin + max(chunk_chars, 2 * overlap))
            right = _encode(tokenizer, text, begin, following)
            inside = [t for t in left if t[0] >= begin]
            met = _meeting_point(inside, right, text)
            if met:
                total += len(left) - len(inside) + met[0]
                left, start, end = right[met[1] :], right[met[1]][0], following
                break
            overlap *= 2
    return total + len(left)


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    limit: int = 2048,
    chunk_chars: int = 65_536,
    overlap_chars: int = 1_024,
) -> DataFrame:
    """Count the tokens of every whole text of ``docs`` (``doc_id, text``).

    ``vocabulary`` is the JSON of a tokenizer (a few MB); it travels with the
    tasks. Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row for
    each input row. Null and empty texts have no tokens; repeated rows are
    counted each; other columns are ignored.
    """
    loaded: list = []

    def transform(batch: pa.RecordBatch):
        if not loaded:
            tokenizer = load_tokenizer(vocabulary)
            loaded.extend((tokenizer, (StretchCounts if space_parts_tokens(tokenizer) else WholeCounts)(tokenizer)))
        tokenizer, counts = loaded
        rows = raw_texts(batch.column(1))
        n = np.zeros(len(rows), np.int64)
        short = [k for k, t in enumerate(rows) if len(t) <= chunk_chars]
        for k in range(0, len(short), 256):
            n[short[k : k + 256]] = counts.totals([rows[r] for r in short[k : k + 256]])
        for k in set(range(len(rows))).difference(short):
            n[k] = count_long_text(tokenizer, rows[k].decode("utf-8", "replace"), chunk_chars, overlap_chars)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(t) for t in rows], pa.int64()),
                pa.array(n),
                pa.array(n > limit),
            ],
            ["doc_id", "n_bytes", "n_tokens", "over_limit"],
        )

    return map_batches(
        docs.select("doc_id", "text"),
        transform,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint, over_limit boolean",
    )


def vocabulary_text(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Read a vocabulary file on the driver; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
