"""Audit how the sources of each language differ in the words they use.

Each shard of documents counts its words by a sort of word pointers over the
Arrow text buffer: a pointer stands at the start of every word, and a
multikey quicksort puts them in the order of the words, reading eight bytes
at a time and sorting on only where slices are still equal. A run of equal
words then tells how often, and in how many documents, each source uses the
word. No word is copied before its run is counted.

Shards send their counted words in blocks, one for each bucket of words; a
bucket sorts the pointers into its blocks in the same way and sums up runs.
Word shares of sources are then compared with those of their language and of
one another in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windowmart.llm.arrow import from_planes, mixed, planes, shards, stored, word_table

LETTERS = np.frombuffer(word_table(b"abcdefghijklmnopqrstuvwxyz"), np.uint8)
SPACE = 32
SHARE = 1_000_000_000
BUCKET_BYTES = 24_000_000
BLOCK = pa.schema(
    [("bucket", pa.int64()), ("langs", pa.list_(pa.string())), ("sources", pa.list_(pa.string())), ("words", pa.binary())]
    + [(k, pa.binary()) for k in ("groups", "n", "n_docs")]
)


class Words:
    """Pointers to every word of a text column without nulls.

    ``start`` and ``length`` place a word in ``text``, the bytes of all rows with
    spaces for what is no letter; ``row`` is the row it belongs to.
    """

    def __init__(self, column: pa.Array):
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        first, last = int(offsets[0]), int(offsets[-1])
        text = LETTERS[np.frombuffer(column.buffers()[2] or b"", np.uint8)[first:last]]
        inside = text != SPACE
        # A word begins behind a space or at the edge of a row, and ends likewise.
        edge = np.zeros(len(text) + 1, bool)
        edge[offsets - first] = True
        begins, ends = edge[:-1].copy(), edge[1:].copy()
        begins[1:] |= ~inside[:-1]
        ends[:-1] |= ~inside[1:]
        self.start = np.flatnonzero(inside & begins)
        self.length = np.flatnonzero(inside & ends) + 1 - self.start
        self.row = np.searchsorted(offsets - first, self.start, "right") - 1
        self.text = text
        # The eight bytes from every place, as a number.
        self.eight = np.ndarray(len(text) + 1, ">u8", np.concatenate([text, np.zeros(8, np.uint8)]), strides=(1,))

    def symbol(self, words: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes of each word from ``depth``, as a number; zeros behind its end."""
        left = np.clip(self.length[words] - depth, 0, 8)
        unused = (64 - 8 * np.maximum(left, 1)).astype(np.uint64)
        key = self.eight[np.where(left > 0, self.start[words] + depth, 0)].astype(np.uint64)
        return np.where(left > 0, key >> unused << unused, np.uint64(0))

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Multikey quicksort: the order of the words, and at which places of it a new word begins.

        Equal words keep the order of their pointers.
        """
        places, depth = np.arange(len(self.start)), 8
        key = self.symbol(places, 0)
        order = np.argsort(key, kind="stable")
        fresh = np.ones(len(order), bool)
        fresh[1:] = key[order[1:]] != key[order[:-1]]
        while len(places):
            # Slices of equal words so far in which at least one word goes on.
            part = np.cumsum(fresh[places]) - 1
            longer = np.zeros(part[-1] + 1, bool)
            longer[part[self.length[order[places]] > depth]] = True
            places, part = places[longer[part]], part[longer[part]]
            words = order[places]
            key = self.symbol(words, depth)
            again = np.lexsort((key, part))
            order[places] = words[again]
            fresh[places[1:]] |= np.diff(key[again]) != 0
            depth += 8
        return order, fresh

    def spread(self, words: np.ndarray) -> np.ndarray:
        """A number for each word, the same wherever it occurs, from its first and last bytes and its length."""
        length = self.length[words]
        ends = self.symbol(words, 0) ^ mixed(self.symbol(words, np.maximum(length - 8, 0)) + length.astype(np.uint64))
        return mixed(ends)

    def joined(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the given words, each with a space behind it, and where each ends."""
        size = self.length[words]
        ends = np.cumsum(size + 1)
        out = np.full(ends[-1] if len(ends) else 0, SPACE, np.uint8)
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(ends - size - 1, size) + step] = self.text[np.repeat(self.start[words], size) + step]
        return out, ends


def count_words(group: np.ndarray, column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """One pointer for each word of each group of texts, and its number of occurrences and of texts.

    ``group`` must not fall from one text to the next.
    """
    words = Words(column)
    order, fresh = words.sort()
    row = words.row[order]
    # Within a run of equal words the texts, and so their groups, are in order.
    new_row, new_group = fresh.copy(), fresh.copy()
    new_row[1:] |= np.diff(row) != 0
    new_group[1:] |= np.diff(group[row]) != 0
    at = np.flatnonzero(new_group)
    n_docs = np.add.reduceat(new_row.astype(np.int64), at) if len(at) else at
    return words, order[at], np.diff(np.append(at, len(order))), n_docs


def blocks_of(part: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    """Count the words of a shard (``lang, source, text``) and cut them up by bucket."""
    table = pa.table(part).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
    lang, source, text = (table[k].chunk(0).cast(pa.string()) for k in range(3))
    new = np.ones(len(text), bool)
    new[1:] = np.diff(lang.dictionary_encode().indices.to_numpy()) != 0
    new[1:] |= np.diff(source.dictionary_encode().indices.to_numpy()) != 0
    group, first = np.cumsum(new) - 1, pa.array(np.flatnonzero(new))
    names = {"langs": lang.take(first).to_pylist(), "sources": source.take(first).to_pylist()}
    words, found, n, n_docs = count_words(group, text)
    bucket = (words.spread(found) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for k in np.flatnonzero(np.diff(cuts)):
        some = order[cuts[k] : cuts[k + 1]]
        own = {"groups": planes(group[words.row[found[some]]]), "n": planes(n[some]), "n_docs": planes(n_docs[some])}
        rows.append({"bucket": int(k), "words": words.joined(found[some])[0].tobytes(), **names, **own})
    return pa.RecordBatch.from_pylist(rows, BLOCK)


def sum_blocks(blocks: pa.Table, min_docs: int) -> pa.Table:
    """Sum up the blocks of a bucket, and keep the words of at least ``min_docs`` documents of a language."""
    words = Words(blocks["words"].combine_chunks())
    groups, n, n_docs = (np.concatenate([from_planes(v, np.int64) for v in blocks[k].to_pylist()]) for k in ("groups", "n", "n_docs"))
    names, code = [], []
    for column in ("langs", "sources"):
        lists = blocks[column].combine_chunks()
        coded = lists.flatten().dictionary_encode()
        names.append(coded.dictionary)
        place = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        code.append(coded.indices.to_numpy().astype(np.int64)[place[words.row] + groups])
    order, fresh = words.sort()
    in_lang = (np.cumsum(fresh) - 1) * len(names[0]) + code[0][order]
    key, first, place = np.unique(in_lang * len(names[1]) + code[1][order], return_index=True, return_inverse=True)
    # Sums stay far below 2^53, where doubles are exact.
    each = np.bincount(place, n[order]).astype(np.int64)
    _, once, whole = np.unique(key // len(names[1]), return_index=True, return_inverse=True)
    docs = np.bincount(whole[place], n_docs[order])
    kept = np.flatnonzero(docs[whole] >= min_docs)
    joined, ends = words.joined(order[first[kept]])
    spaced = pa.Array.from_buffers(pa.string(), len(kept), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(joined)])
    new = np.zeros(len(key), np.int64)
    new[once] = 1
    return pa.table(
        {
            "lang": names[0].take(pa.array(key[kept] // len(names[1]) % len(names[0]))),
            "source": names[1].take(pa.array(key[kept] % len(names[1]))),
            "term": pc.ascii_rtrim(spaced, " "),
            "n": each[kept],
            "in_lang": np.bincount(whole, each).astype(np.int64)[whole[kept]],
            "new_term": new[kept],
        }
    )


def count_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """How often each source uses each word that occurs in at least ``min_docs`` documents of its language.

    Returns ``lang, source, term, n, in_lang, new_term``: ``in_lang`` is the count in
    the whole language, and ``new_term`` is 1 in one row of each word of a language.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in shards(batch, 2, size=8_000_000, rows=10_000):
                yield blocks_of(part, buckets)

    blocks = docs.select("lang", "source", "text").mapInArrow(
        count, "bucket bigint, langs array<string>, sources array<string>, words binary, groups binary, n binary, n_docs binary"
    )
    return blocks.groupBy("bucket").applyInArrow(
        lambda rows: sum_blocks(rows, min_docs), "lang string, source string, term string, n bigint, in_lang bigint, new_term bigint"
    )


def share(n: Column, total: Column, terms: Column) -> Column:
    """Billionths that ``n`` of ``total`` occurrences make up, one added for each term, and one more so that none is 0."""
    wide = "decimal(20,0)"
    return F.call_function("div", (n + 1).cast(wide) * F.lit(SHARE), (total + terms).cast(wide)) + 1


def compare_sources(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """Distances between all sources of a language over some of its terms.

    ``shares`` has the terms' shares where a source uses them; ``sources`` names
    every source of the language, with the share of a term it never uses.
    """
    names = sources["source"].combine_chunks()
    never = sources["never"].to_numpy()
    term = shares["term"].combine_chunks().dictionary_encode()
    column = pc.index_in(shares["source"].combine_chunks(), names).to_numpy()
    row, p = term.indices.to_numpy(), shares["p"].to_numpy()
    order = np.argsort(row, kind="stable")
    row, column, p = row[order], column[order], p[order]
    total = np.zeros((len(names), len(names)), np.int64)
    step = max(1, 500_000 // len(names))
    for k in range(0, len(term.dictionary), step):
        some = slice(*np.searchsorted(row, [k, k + step]))
        grid = np.tile(never, (min(step, len(term.dictionary) - k), 1))
        grid[row[some] - k, column[some]] = p[some]
        for i in range(len(names)):
            gap = grid[:, i : i + 1] - grid
            total[i] += (gap * gap // grid).sum(0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([sources["lang"][0].as_py()] * len(one), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": total[one, other]})


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, slice_rows: int = 100_000) -> DataFrame:
    """How far each source of ``docs`` (``lang, source, text``) is from the others, and by which words.

    Words are runs of letters (A-Z in lower case) and non-ASCII characters.
    Each language keeps the words of at least ``min_docs`` of its documents. A
    word's share ``p`` in a source is set against its share ``q`` elsewhere by
    ``(p - q)^2 / q``, rounded down. Returns ``lang, source, part, item, value,
    rank``:

    * part ``pair``: the sum over all kept words against each other source of
      the language;
    * part ``term``: the ``top_terms`` words that the source uses more than its
      language does.

    Ranks go by falling value, then by item. A null text, language or source
    counts as an empty one. Repeated rows count each, a source without words
    is compared like any other, and other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(count_terms(docs, min_docs), "terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("new_term").alias("new_terms"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0)
    whole = Window.partitionBy("lang")
    sources = sources.withColumns({"lang_total": F.sum("total").over(whole), "terms": F.sum("new_terms").over(whole)})
    sources = stored(sources.drop("new_terms"), "sources")
    shares = kept.join(sources, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    by_value = (F.desc("value"), F.asc("item"))
    gap = F.col("p") - F.col("q")
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value))
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("q")).alias("value"))
    terms = terms.withColumn("rank", ranks).where(F.col("rank") <= top_terms)
    # The terms of a language are dealt to slices, each of which meets all of its sources.
    slices = kept.count() // slice_rows + 1
    never = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    everywhere = sources.select("lang", "source", never.alias("never"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    dealt = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int").alias("slice"))
    pairs = (
        dealt.groupBy("lang", "slice")
        .cogroup(everywhere.groupBy("lang", "slice"))
        .applyInArrow(compare_sources, "lang string, source string, item string, value bigint")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", ranks)
    )
    out = [t.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, t in (("pair", pairs), ("term", terms))]
    return out[0].unionByName(out[1])
