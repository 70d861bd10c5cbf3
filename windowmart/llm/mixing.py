"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled, laid end to end and cut into blocks of
equal words. The schedule is a row of slots, one block each. Slot ``i`` looks
at the ``i``-th van der Corput point (``i`` with its bits mirrored, read as a
binary fraction) and takes the source in whose share of the cumulative
weights the point falls, so every stretch of the schedule holds the sources
close to their weights. A source's slots, ranked in order, read its blocks
in order and start over when they run out.

The points of a schedule are a grid, so a source with room for ``n`` blocks
gets ``n`` slots exactly; its last one is cut to meet the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windowmart.llm.arrow import stored

WORD = r"[^\x20\x09-\x0D]+"


def running_totals(rows: DataFrame, group: str, place: str, value: str, parts: int) -> DataFrame:
    """Add ``rank`` and ``before``: the rows and the sum of ``value`` ahead of each row.

    Rows of a ``group`` are ordered by ``place``, a number in [0, 1), which is
    unique within it and evenly spread. Each group is cut into ``parts`` ranges
    that are ranked alone, so that a group of any size stays distributed.
    """
    cut = rows.withColumn("part", F.floor(F.col(place) * parts))
    totals = cut.groupBy(group, "part").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    ahead = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    totals = totals.select(
        group,
        "part",
        F.coalesce(F.sum("n").over(ahead), zero).alias("n_ahead"),
        F.coalesce(F.sum("total").over(ahead), zero).alias("total_ahead"),
    )
    inside = Window.partitionBy(group, "part").orderBy(place)
    ranked = cut.withColumns(
        {"rank": F.row_number().over(inside) - 1, "before": F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0))}
    )
    return ranked.join(totals, [group, "part"]).select(
        *rows.columns,
        (F.col("rank") + F.col("n_ahead")).alias("rank"),
        (F.col("before") - F.col(value) + F.col("total_ahead")).alias("before"),
    )


def source_targets(docs: DataFrame, weights: list[int], repeats: int) -> DataFrame:
    """Share all words among the sources by weight, none above ``repeats`` times its own.

    ``docs`` has ``source`` and ``size``. Sources in code point order, null
    last, take the ``weights`` in turn. What a source cannot take is shared
    again among the others. Returns ``sid, source, source_size, n_docs,
    target``; the table has one row for each source.
    """
    sized = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("sid", F.lit(len(weights))) + 1).cast("int"))
    sized = sized.withColumn("sid", number).withColumn("weight", turn)
    sized = sized.withColumn("most", F.col("source_size") * repeats)
    # Sources fill up in the order of most / weight. One is full if the share
    # left by those before it would exceed what it can take.
    every = Window.partitionBy()
    order = every.orderBy(F.col("most") / F.col("weight"), "sid").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(order), F.lit(0))
    share = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(order), F.lit(0.0)))
    sized = sized.withColumn("share", share)
    full = F.col("share") * F.col("weight") > F.col("most")
    # The first source with room sees the share that holds for all after it.
    level = F.max(F.when(~full, F.col("share"))).over(every)
    target = F.when(full, F.col("most").cast("double")).otherwise(F.least(level * F.col("weight"), F.col("most").cast("double")))
    return sized.select("sid", "source", "source_size", "n_docs", target.alias("target"))


def _mirrored(number, bits: int):
    """The number whose ``bits`` binary digits are those of ``number`` backwards."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("bigint")


def schedule(sources: DataFrame, block_words: int, rows_per_part: int = 100_000) -> DataFrame:
    """The slots of a mix: ``slot, sid, block, upto``.

    ``sources`` has ``sid, source_size, target``. A slot takes the first
    ``upto`` words of a block. ``slot`` gives the order; some numbers are free.
    """
    quota, size = F.floor("target"), F.col("source_size")
    blocks = F.ceil(size / block_words)
    rest = F.pmod(quota, size)
    sized = sources.where("source_size > 0 and target >= 1").select(
        "sid", blocks.alias("blocks"), rest.alias("rest"), (F.floor(quota / size) * blocks + F.ceil(rest / block_words)).alias("slots")
    )
    ahead = Window.orderBy("sid").rowsBetween(Window.unboundedPreceding, -1)
    sized = sized.withColumn("first", F.coalesce(F.sum("slots").over(ahead), F.lit(0)))
    total = sized.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, (total - 1).bit_length())
    # The map from points to sources, read backwards: a source's share is a
    # range of grid points, and their mirrored numbers are its slots.
    stretch = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("slots") - 1) / 4096)))
    point = F.explode(F.sequence(F.col("stretch") * 4096, F.least(F.col("stretch") * 4096 + 4095, F.col("slots") - 1)))
    slots = (
        sized.withColumn("stretch", stretch)
        .repartition("sid", "stretch")
        .withColumn("point", point)
        .withColumn("slot", _mirrored(F.col("first") + F.col("point"), bits))
        .select("sid", "blocks", "rest", "slots", "slot", F.lit(1).alias("one"), (F.col("slot") / float(2**bits)).alias("place"))
    )
    ranked = running_totals(slots, "sid", "place", "one", total // rows_per_part + 1)
    block = F.pmod("rank", "blocks")
    last = (F.col("rank") == F.col("slots") - 1) & (F.col("rest") > 0)
    upto = F.when(last, F.col("rest") - block * block_words).otherwise(F.lit(block_words))
    return ranked.select("slot", "sid", block.alias("block"), upto.cast("bigint").alias("upto"))


def _text_key():
    """Tells the texts of rows apart that share a ``doc_id`` or have none."""
    return F.xxhash64("text")


def mix(
    docs: DataFrame,
    weights: list[int],
    repeats: int = 3,
    block_words: int = 1024,
    seed: int = 17,
    rows_per_part: int = 100_000,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (``doc_id, text, source``) to the weights of their sources.

    Returns two tables. ``documents`` has one row for each input row:
    ``sid, rank, doc_id, text_key, size, source_size, target``. ``pieces`` is the mix:
    ``slot, sid, rank, first_word, n_words``, to be read by ``slot`` and, within a
    slot, by ``rank``; ``first_word`` counts from 0 within the document.

    Size is the number of words, 0 for null and blank texts, which appear in
    no piece. A null source is a source of its own. Repeated rows count each.
    The same input gives the same mix; other columns are ignored.
    """
    sized = docs.select(
        "doc_id",
        "source",
        _text_key().alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", _text_key()).alias("mark"),
    )
    sized = stored(sized, "sizes")
    sources = stored(source_targets(sized, weights, repeats), "sources")
    n_docs = sources.agg(F.sum("n_docs")).first()[0] or 0
    # Rows that agree in all of this are copies, so their order has no effect.
    place = (F.shiftrightunsigned("mark", 11)) / float(2**53)
    known = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    placed = running_totals(
        known.select("sid", "doc_id", "text_key", "size", "source_size", "target", place.alias("place")),
        "sid",
        "place",
        "size",
        n_docs // rows_per_part + 1,
    )
    placed = stored(placed.drop("place"), "placed")
    end = F.col("before") + F.col("size")
    spread = placed.where("size > 0").select(
        "sid",
        "rank",
        F.col("before").alias("begin"),
        end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("before") / block_words), F.floor((end - 1) / block_words))).alias("block"),
    )
    start = F.greatest("begin", F.col("block") * block_words)
    stop = F.least("end", F.col("block") * block_words + F.col("upto"))
    pieces = (
        schedule(sources, block_words, rows_per_part)
        .join(spread, ["sid", "block"])
        .select("slot", "sid", "rank", (start - F.col("begin")).alias("first_word"), (stop - start).alias("n_words"))
        .where("n_words > 0")
    )
    return placed.drop("before"), pieces


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add to each document of a mix the words taken from it, repeats counted."""
    taken = pieces.groupBy("sid", "rank").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, ["sid", "rank"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("bigint")).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: list[int], repeats: int = 3) -> DataFrame:
    """The documents of a mix of ``docs``, each with its places in it.

    Adds ``taken``, the words taken with repeats, and ``places``, an array of
    ``slot, first_word, n_words``. Documents that the mix leaves out, also those
    without words, are absent. A row keeps its own places if it shares its
    ``doc_id`` or has none; rows equal in id and text each get those of all of them.
    """
    documents, pieces = mix(docs, weights, repeats)
    place = F.struct("slot", "first_word", "n_words")
    placed = (
        pieces.join(documents.select("sid", "rank", F.col("doc_id").alias("id"), "text_key"), ["sid", "rank"])
        .groupBy("id", "text_key")
        .agg(F.sum("n_words").alias("taken"), F.array_sort(F.collect_list(place)).alias("places"))
    )
    docs = docs.drop("taken", "places")
    same = docs["doc_id"].eqNullSafe(placed["id"]) & (F.xxhash64(docs["text"]) == placed["text_key"])
    return docs.join(placed, same).drop("id", "text_key")
