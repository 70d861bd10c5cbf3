"""Bounded samples of labelled documents to fit classifiers on, and their folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Fold of a row: the CRC-32 of its ``doc_id`` as text, modulo ``folds``; null without id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int, folds: int, held_out: int) -> DataFrame:
    """Up to ``most`` labelled documents of each class outside the held-out fold.

    Returns ``doc_id, y, weight`` and the other columns of ``docs``. The rows
    are the first in a random order that is the same in every run; ``weight``
    is how many labelled rows of its class each stands for. Repeated labels
    of a document count once, by their largest value; null labels are skipped.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("y"))
    known = known.where(fold(folds) != held_out).withColumn("order", F.xxhash64("doc_id"))
    counts = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    picked = None
    for y in (0, 1):
        part = known.where(F.col("y") == y).orderBy("order", "doc_id").limit(most)
        part = part.select("doc_id", "y", F.lit(counts.get(y, 0) / max(1, min(most, counts.get(y, 0)))).alias("weight"))
        picked = part if picked is None else picked.unionByName(part)
    # At most 2 * most short rows.
    return docs.join(F.broadcast(picked), "doc_id")
