"""Find benchmark passages in training texts with suffix arrays.

The documents are searched shard by shard: a shard is a slice of a
Spark partition, so nothing is shuffled and memory stays bounded. For each
shard a suffix array over its words is built, and every suffix of every
benchmark item is looked up in it by binary search. Neighbouring hits of one
item join up to its longest verbatim matches, with their places.

Only suffixes that can match enter the array: those that begin with enough
consecutive words known to the benchmark. That leaves out no match.

The benchmark is read in blocks of about ``block_chars`` characters, so what
travels to the executors is bounded; each further block is another pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowmart.llm.arrow import map_batches, raw_texts, stored

WINDOW = 10
BLOCK_CHARS = 16_000_000

# Letters and digits of ASCII and every byte of other characters stay; A-Z
# becomes a-z; all other ASCII separates words.
_SEPARATED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
    for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_SEPARATED).split()


@dataclass
class Block:
    """A bounded part of the benchmark: its words as numbers, and its windows.

    Items with the same words share a class. ``starts`` are the places of all
    windows in the joined words, ``length`` and ``owner`` their number of
    words and their class. ``keys`` are the windows as fixed-size byte strings.
    """

    vocabulary: dict[bytes, int]
    items: list[list[str]]
    starts: np.ndarray
    length: np.ndarray
    owner: np.ndarray
    keys: np.ndarray


def _keys(words: np.ndarray, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The up to ``WINDOW`` words from each start as one comparable byte string."""
    padded = np.concatenate([words, np.zeros(WINDOW, words.dtype)])
    out = padded[starts[:, None] + np.arange(WINDOW)]
    out[np.arange(WINDOW) >= length[:, None]] = 0
    return np.ascontiguousarray(out.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


def make_block(rows: list[tuple[str | None, bytes]]) -> Block:
    """Index items given as (id, text); items without words are left out."""
    classes: dict[tuple[bytes, ...], list[str]] = {}
    for item, text in rows:
        if found := tuple(words_of(text)):
            classes.setdefault(found, []).extend([item] if item is not None else [])
    vocabulary: dict[bytes, int] = {}
    joined, starts, length, owner = [], [], [], []
    for k, found in enumerate(classes):
        size = min(WINDOW, len(found))
        for i in range(len(found) - size + 1):
            starts.append(len(joined) + i)
            length.append(size)
            owner.append(k)
        joined += [vocabulary.setdefault(w, len(vocabulary) + 1) for w in found]
    at = np.array(starts, np.int64)
    n = np.array(length, np.int64)
    return Block(
        vocabulary, list(classes.values()), at, n, np.array(owner, np.int64), _keys(np.array(joined, np.uint32), at, n)
    )


def _known_run(known: np.ndarray) -> np.ndarray:
    """How many consecutive known words begin at each place."""
    place = np.arange(len(known))
    end = np.where(known, len(known), place)
    return np.minimum.accumulate(end[::-1])[::-1] - place


def search(words: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in ``words``, window of the block) that agree.

    ``words`` are the shard's words as the block's numbers, 0 for words that
    the block lacks and between documents.
    """
    none = np.zeros(0, np.int64)
    if not len(words) or not len(block.starts):
        return none, none
    run = _known_run(words > 0)
    suffixes = np.flatnonzero(run >= block.length.min())
    if not len(suffixes):
        return none, none
    keys = _keys(words, suffixes, np.minimum(run[suffixes], WINDOW))
    order = np.argsort(keys, kind="stable")
    array = keys[order]
    first = np.searchsorted(array, block.keys, "left")
    last = np.searchsorted(array, block.keys, "right")
    # A window shorter than the key also matches every suffix it begins.
    for k in np.flatnonzero(block.length < WINDOW):
        above = bytes(block.keys[k]).ljust(4 * WINDOW, b"\0")[: 4 * block.length[k]].ljust(4 * WINDOW, b"\xff")
        last[k] = np.searchsorted(array, np.array(above, array.dtype), "right")
    count = last - first
    window = np.repeat(np.arange(len(count)), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return suffixes[order[np.repeat(first, count) + step]], window


def longest_matches(
    place: np.ndarray, window: np.ndarray, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join hits that continue each other: (place, number of words, class) of each match."""
    at = block.starts[window]
    order = np.lexsort((place, place - at))
    place, at, window = place[order], at[order], window[order]
    fresh = np.ones(len(place), bool)
    fresh[1:] = (np.diff(place) != 1) | (np.diff(at) != 1) | (np.diff(block.owner[window]) != 0)
    begin = np.flatnonzero(fresh)
    end = np.append(begin[1:], len(place))[: len(begin)] - 1
    return place[begin], place[end] - place[begin] + block.length[window[end]], block.owner[window[begin]]


def _shard(column: pa.Array, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as one row of the block's numbers: the numbers, where each text begins, and its size."""
    number = block.vocabulary.get
    coded = [np.array([number(w, 0) for w in words_of(t)], np.uint32) for t in raw_texts(column)]
    size = np.array([len(w) for w in coded], np.int64)
    begin = np.cumsum(size + 1) - size - 1
    words = np.zeros(int((size + 1).sum()), np.uint32)
    for b, found in zip(begin, coded, strict=True):
        words[b : b + len(found)] = found
    return words, begin, size


MATCHES = "array<struct<start:bigint,n_words:bigint,item_ids:array<string>>>"


def _pass(docs: DataFrame, block: Block) -> DataFrame:
    kind = pa.list_(
        pa.struct([("start", pa.int64()), ("n_words", pa.int64()), ("item_ids", pa.list_(pa.string()))])
    )

    def transform(batch: pa.RecordBatch):
        words, begin, size = _shard(batch.column(1), block)
        start, length, owner = longest_matches(*search(words, block), block)
        row = np.searchsorted(begin, start, "right") - 1
        matches: list[list[dict]] = [[] for _ in size]
        for k in np.lexsort((owner, start)):
            r = int(row[k])
            matches[r].append(
                {"start": int(start[k] - begin[r]), "n_words": int(length[k]), "item_ids": block.items[owner[k]]}
            )
        kept = [batch.column(k) for k in range(2, batch.num_columns)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(size), pa.array(matches, kind), *kept],
            ["doc_id", "n_words", "matches", *batch.schema.names[2:]],
        )

    kept = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[2:])
    return map_batches(
        docs, transform, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, matches {MATCHES}{kept}"
    )


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> tuple[int, Iterator[Block]]:
    """Index the benchmark (``item_id, text``) in blocks of about ``block_chars`` characters.

    Returns their number and the blocks, each built when it is asked for, so
    that the driver holds one at a time.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = total // block_chars + 1
    parts = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(n)))

    def block(k: int) -> Block:
        return make_block([(r[0], r[1].encode()) for r in parts.where(F.col("part") == k).select("item_id", "text").collect()])

    return n, map(block, range(n))


def find_matches(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The longest verbatim matches of benchmark items in each document.

    Words are runs of ASCII letters and digits (case ignored) and other
    characters. An item matches where ``WINDOW`` of its consecutive words
    occur, or all of them if it has fewer. Returns ``doc_id, n_words,
    matches`` for each row of ``docs``; a match has its first word's place,
    its number of words and the items it comes from. Null texts and items
    have no words, repeated items are all named, an item without id matches
    but has no name to list, and a benchmark without words matches nothing.
    """
    n, blocks = benchmark_blocks(benchmark, block_chars)
    if n == 1:
        return _pass(docs.select("doc_id", "text"), next(blocks))
    # Each block looks at the same rows again; equal rows have equal matches.
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found, *others = [stored(_pass(keyed, block), "matches") for block in blocks]
    rest = others[0]
    for other in others[1:]:
        rest = rest.unionByName(other)
    more = rest.where(F.size("matches") > 0).groupBy("row_key").agg(
        F.array_distinct(F.flatten(F.collect_list("matches"))).alias("more")
    )
    every = F.concat("matches", F.coalesce("more", F.expr(f"cast(array() as {MATCHES})")))
    return found.join(more, "row_key", "left").select("doc_id", "n_words", every.alias("matches"))


def contamination(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Sum up each document's matches: words hit, items found, and the longest match.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated,
    longest_match``, one row for each input row.
    """
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["item_ids"]))))
    # Matches sorted by start: each adds the words behind the furthest end so far.
    covered = F.aggregate(
        F.array_sort("matches"),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda s, m: F.struct(
            (s["n"] + F.greatest(F.lit(0).cast("bigint"), m["start"] + m["n_words"] - F.greatest(s["end"], m["start"]))).alias("n"),
            F.greatest(s["end"], m["start"] + m["n_words"]).alias("end"),
        ),
        lambda s: s["n"],
    )
    return (
        find_matches(docs, benchmark, block_chars)
        .withColumn("items", items)
        .select(
            "doc_id",
            "n_words",
            covered.alias("n_hit"),
            F.size("items").cast("bigint").alias("n_items"),
            F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
            (F.size("matches") > 0).alias("contaminated"),
            F.coalesce(F.array_max(F.transform("matches", lambda m: m["n_words"])), F.lit(0).cast("bigint")).alias("longest_match"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a passage of ``benchmark``; all columns stay.

    Null, empty and blank texts hold none and stay; repeated rows are judged
    each, and a benchmark without words drops nothing.
    """
    at = docs.columns.index("text")

    def without(docs: DataFrame, block: Block) -> DataFrame:
        def transform(batch: pa.RecordBatch):
            words, begin, size = _shard(batch.column(at), block)
            keep = np.ones(len(size), bool)
            keep[np.searchsorted(begin, search(words, block)[0], "right") - 1] = False
            yield batch.filter(pa.array(keep))

        return map_batches(docs, transform, docs.schema)

    n, blocks = benchmark_blocks(benchmark)
    for block in blocks:
        docs = without(docs, block)
        if n > 1:
            docs = stored(docs, "documents")
    return docs
