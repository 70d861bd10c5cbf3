"""Document fingerprints from closed syncmers.

A run of ``K`` characters is a closed syncmer when the smallest of its inner
runs of ``S`` characters (in a random order) is its first or its last one.
That depends on the run alone, so an edit only disturbs syncmers that touch
it, and the others stay as anchors with their places. A fingerprint keeps the
syncmers with codes below ``BOUND``, and at least the ``ANCHORS`` smallest, with
places, so long texts have more anchors. Two fingerprints are alike as far as
they hold the same anchors at a common distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowmart.llm.arrow import mixed, texts

K, S, ANCHORS = 16, 8, 48
# One in 64 codes lies below.
BOUND = 2**26
# Places may shift by so many characters and still count as the same distance.
SLACK = 64
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _runs(codes: np.ndarray, size: int) -> np.ndarray:
    """Code of each run of ``size`` characters; ``size`` is a power of two."""
    width = 1
    while width < size:
        codes = mixed(codes[:-width] * _ODD + codes[width:])
        width *= 2
    return codes


def syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and 64-bit codes of all closed syncmers of ``text``, in order."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(letters) < K:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inner = _runs(letters + np.uint64(1), S)
    inside = K - S + 1
    least, width = inner, 1
    while 2 * width <= inside:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < inside:
        least = np.minimum(least[: len(least) - (inside - width)], least[inside - width :])
    n = len(letters) - K + 1
    place = np.flatnonzero((least == inner[:n]) | (least == inner[K - S : K - S + n]))
    return place, mixed(inner[place] * _ODD + inner[place + K - S])


def fingerprint(text: str) -> bytes:
    """The anchors of ``text``: pairs of a 32-bit code and its first place, by code.

    An empty text has none. A text too short for a syncmer is one anchor.
    """
    place, code = syncmers(text)
    if not len(code):
        return np.array([[xxhash.xxh32_intdigest(text.encode("utf-8", "replace")), 0]] if text else [], np.uint32).tobytes()
    code = (code >> np.uint64(32)).astype(np.uint32)
    if len(code) > 8 * ANCHORS:
        # Enough for the smallest distinct ones, unless many repeat.
        least = max(np.partition(code, 4 * ANCHORS)[4 * ANCHORS], BOUND)
        few = code <= least
        if len(np.unique(code[few])) >= ANCHORS:
            place, code = place[few], code[few]
    code, first = np.unique(code, return_index=True)
    kept = max(ANCHORS, int(np.searchsorted(code, BOUND)))
    return np.stack([code, place[first].astype(np.uint32)], 1)[:kept].tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of anchors that both texts have at a common distance (0 to 1)."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(v, np.uint32).reshape(-1, 2) for v in (a, b))
    if not len(x) or not len(y):
        return 0.0
    # Up to here both show all of their anchors; a text with few shows every one.
    end = min((int(v[-1, 0]) for v in (x, y) if len(v) >= ANCHORS), default=2**32)
    union = np.union1d(x[:, 0], y[:, 0])
    union = union[union <= end]
    common, i, j = np.intersect1d(x[:, 0], y[:, 0], assume_unique=True, return_indices=True)
    known = common <= end
    if not known.any():
        return 0.0
    shift = np.sort(x[i[known], 1].astype(np.int64) - y[j[known], 1])
    agree = np.searchsorted(shift, shift + SLACK, "right") - np.arange(len(shift))
    return float(agree.max() / len(union))


def _ordered(docs: DataFrame, rows_per_part: int) -> DataFrame:
    """Deal ``docs`` by ranges of falling ``doc_id``, each followed by a guest: the next range's first row.

    The last range is followed by the first row of all. Only cut points and
    the largest id of each range pass through the driver.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(2**63)))
    docs = docs.select("doc_id", "text", key.alias("key"))
    n = docs.count()
    parts = min(n // rows_per_part + 1, 20_000)
    shares = [k / parts for k in range(1, parts)] or [0.5]
    cuts = np.unique(docs.agg(F.percentile_approx("key", shares, 100 * parts)).first()[0] or [0])

    @F.pandas_udf("int")
    def part(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy()).astype(np.int32))

    largest = sorted(docs.select("key").withColumn("part", part("key")).groupBy("part").agg(F.max("key")).collect())
    receiver = {top: largest[(k + 1) % len(largest)][0] for k, (_, top) in enumerate(largest)}

    @F.pandas_udf("array<int>")
    def parts_of(key: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, key.to_numpy())
        return pd.Series([[p, receiver[k]] if k in receiver else [p] for p, k in zip(own, key, strict=True)])

    dealt = docs.select("*", F.posexplode(parts_of("key")).alias("guest", "part"))
    return dealt.repartition("part").sortWithinPartitions("part", "guest", F.desc("key"), F.xxhash64("text"))


def fingerprints(docs: DataFrame, rows_per_part: int = 5_000) -> DataFrame:
    """Fingerprint each text of ``docs`` (``doc_id, text``) and an edited copy of it.

    The copy's last third is replaced by the beginning of the next document's
    text, in falling order of ``doc_id``; the first follows the last. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next`` for each input row; fingerprints are hexadecimal.

    A null text is empty; empty texts have an empty fingerprint and are alike.
    Rows without ``doc_id`` come last, and rows that share one are ordered by
    their text. A single row follows itself. Other columns are ignored.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def described(doc_id, text: str, own: bytes, following: str, next_own: bytes) -> tuple:
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        changed = fingerprint(edited)
        digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
        return (doc_id, len(text), digest, own.hex(), changed.hex(), likeness(own, changed), likeness(own, next_own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            out = []
            for doc_id, text, guest, part in zip(
                batch.column(0).to_pylist(), texts(batch.column(1)), batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True
            ):
                if waiting is None and guest:
                    continue
                own = fingerprint(text)
                if waiting is not None:
                    out.append(described(*waiting, text, own))
                waiting = None if guest else (doc_id, text, own)
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, k) for v, k in zip(zip(*out, strict=True), kinds, strict=True)], names
                )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return (
        _ordered(rows, rows_per_part)
        .select("doc_id", "text", "guest", "part")
        .mapInArrow(
            run,
            "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double",
        )
    )
