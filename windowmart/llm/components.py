"""Connected components of a table of links, as iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowmart.llm.arrow import stored


def _state(edges: DataFrame) -> tuple:
    """The number of edges and a checksum of them, to see when nothing changes."""
    mark = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), mark).first())


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among it and them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    near = edges.join(smallest, "u")
    if larger_only:
        return near.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(own)


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node of its component.

    ``links`` has ``a`` and ``b``; direction, repeats, self-links and nulls
    do not matter. Returns ``node, component`` for each node with a link to
    another. Rounds alternate between hanging all larger neighbours of a
    node on its smallest one and hanging the smaller ones there, until every
    component is a star; their number grows with the logarithm of its size.
    Each round is stored, and no group of neighbours is ever gathered.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and u != v")
        .distinct(),
        "links",
    )
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, True).where("u != v").distinct()
        edges = stored(_to_smallest(large, False).where("u > v").distinct(), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
