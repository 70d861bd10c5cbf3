"""Draw the documents that look most like a target corpus, by importance resampling.

Texts are described by hashed features: every run of up to ``longest``
consecutive words, put into a bucket by its CRC-32. A bucket gains the
logarithm of how much more often the target uses it; a document weighs the
mean gain of its features, and random noise on the weights makes the highest
scores a draw in proportion to importance.

No run of words is ever built. The distinct words of a shard go into an
Aho-Corasick automaton between delimiters, each with its CRC-32 and its
length as payload. One scan of the shard emits the payloads in order, and
those of neighbouring words compose to the CRC-32 of their run, since
appending bytes to a text changes its CRC-32 by a linear map.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowmart.llm.arrow import raw_texts, shards, stored, word_table

WORDS = word_table(b"0123456789abcdefghijklmnopqrstuvwxyz")
END = -1  # Payload of the mark behind each text.
REACH = 256


class Appended:
    """What appending bytes does to the CRC-32 of a text, as tables for up to ``REACH`` - 1 bytes."""

    def __init__(self) -> None:
        byte = np.arange(256, dtype=np.uint32)
        step = byte.copy()
        for _ in range(8):
            step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
        tables = [np.stack([byte << np.uint32(8 * k) for k in range(4)])]
        for _ in range(1, REACH):
            tables.append(step[tables[-1] & 255] ^ (tables[-1] >> np.uint32(8)))
        self.tables = np.stack(tables)

    def _near(self, crc: np.ndarray, length: np.ndarray) -> np.ndarray:
        out = np.zeros_like(crc)
        for k in range(4):
            out ^= self.tables[length, k, (crc >> np.uint32(8 * k)) & 255]
        return out

    def after(self, crc: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Each ``crc`` moved past ``length`` bytes; combine it with the CRC-32 of those bytes by exclusive or."""
        most = REACH - 1
        out = self._near(crc, np.minimum(length, most))
        far = np.flatnonzero(length > most)
        rest = length[far] - most
        while len(far):
            out[far] = self._near(out[far], np.minimum(rest, most))
            far, rest = far[rest > most], rest[rest > most] - most
        return out


def scan(texts: list[bytes]) -> np.ndarray:
    """Payloads of all words of ``texts`` in order, with ``END`` behind each text.

    A payload is a word's length times 2^32 plus its CRC-32.
    """
    import ahocorasick

    joined = b"".join(b" %b \n" % t.translate(WORDS) for t in texts)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
    automaton.add_word("\n", END)
    for word in set(joined.split()):
        automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    automaton.make_automaton()
    # Delimiters are shared by neighbours, so each word is one match.
    return np.fromiter(map(itemgetter(1), automaton.iter(joined.decode("latin-1"))), np.int64)


def features(texts: list[bytes], appended: Appended, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of ``texts``: the text each belongs to, its bucket, and the number of words of each text."""
    payload = scan(texts)
    end = payload == END
    owner = np.cumsum(end) - end
    length = np.where(end, 0, payload >> 32)
    own = (payload & 0xFFFFFFFF).astype(np.uint32)
    blank = np.full(len(own), zlib.crc32(b" "), np.uint32)
    spaced = appended.after(blank, length) ^ own
    run, whole = own, ~end
    found = [(owner[whole], run[whole] % np.uint32(buckets))]
    for _ in range(1, longest):
        # Extend the runs that end at the word before by this word.
        run = appended.after(np.roll(run, 1), length + 1) ^ spaced
        whole = whole & np.roll(whole, 1) & ~end
        found.append((owner[whole], run[whole] % np.uint32(buckets)))
    return (
        np.concatenate([f[0] for f in found]),
        np.concatenate([f[1] for f in found]).astype(np.int64),
        np.bincount(found[0][0], minlength=len(texts)),
    )


def count_buckets(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts of ``docs`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        appended, total = Appended(), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in shards(batch, 0):
                total += np.bincount(features(raw_texts(part.column(0)), appended, longest, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    # One row for each bucket.
    for row in docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often the target uses each bucket, one added to every count."""
    size = len(corpus)
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each document, the weight being the mean gain of its features, rounded down."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        appended = Appended()
        for batch in batches:
            for part in shards(batch, 1):
                owner, bucket, words = features(raw_texts(part.column(1)), appended, longest, len(gains))
                n = np.bincount(owner, minlength=part.num_rows)
                # Sums stay far below 2^53, where doubles are exact.
                total = np.bincount(owner, gains[bucket], part.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint"
    )


def ranked(rows: DataFrame, *order) -> DataFrame:
    """Add ``rank``, from 1 in the given order over all rows, without bringing them into one task.

    Rows are dealt to tasks by ranges of the order; a row's rank is its place in
    its range plus the sizes of the ranges before.
    """
    place = F.monotonically_increasing_id()  # The range in the upper bits, the place in it in the lower 33.
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place)
    rows = stored(rows.withColumn("range", F.shiftright("place", 33)), "ranges")
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("ahead"))
    rank = F.col("ahead") + F.col("place").bitwiseAND(F.lit(2**33 - 1)) + 1
    # One row of sizes for each task.
    return rows.join(F.broadcast(sizes), "range").withColumn("rank", rank).drop("range", "place", "ahead")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, in proportion to their likeness to ``target``.

    ``docs`` has ``doc_id, text`` and ``target`` has ``text``. Words are runs of
    ASCII letters and digits, A-Z in lower case, and of other characters.
    Returns for each input row ``doc_id, n_features, weight, score, rank``; ``rank``
    counts from 1 by falling score, smaller ids first among equals, and is
    null for rows that are not drawn.

    Null and blank texts have no features and weight 0. Repeated rows count
    each and share their score; a null id takes the noise of an empty one.
    Other columns are ignored. With an empty target all is scored alike, by
    how rare its features are.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = stored(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise), "importance")
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    order = (F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("weight"), F.asc("n_features"))
    placed = ranked(scored.where(long_enough), *order)
    placed = placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    short = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("bigint"))
    return placed.unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")
