"""Late corrections to events: one decision per event id.

Each event id in the fixes is decided by its latest fix (largest
``fixed_at``, ties broken by the larger ``fix_id``). A delete removes every
raw row of the id; an upsert replaces them all by one row carrying the
fix's values, inserting it if the id was never seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["event_id", "event_at", "device_id", "event_type"]
# Rows of the sketch of an id set, each with 64 bits: at most a few MB.
SLOTS = 1 << 19


def sift(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose event id is surely not in ``ids`` and those that may be.

    The ids are broadcast as a sketch of bounded size, two bits for each id, so
    no row is shuffled. Of few ids, hardly any other row passes for one of them;
    the second part still needs an exact join.
    """
    sketch = ids.select(_slot(), _bits()).groupBy("_slot").agg(F.bit_or("_bits").alias("_set"))
    marked = rows.withColumns({"_slot": _slot(), "_bits": _bits()}).join(F.broadcast(sketch), "_slot", "left")
    maybe = F.coalesce(F.col("_set").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    return marked.where(~maybe).select(*rows.columns), marked.where(maybe).select(*rows.columns)


def _slot() -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(SLOTS)).alias("_slot")


def _bits() -> Column:
    """Two of 64 bits, chosen by parts of the hash that the slot does not use."""
    one, two = (f"shiftleft(1L, CAST(shiftrightunsigned(xxhash64(event_id), {k}) & 63 AS INT))" for k in (32, 48))
    return F.expr(f"{one} | {two}").alias("_bits")


def latest_fixes(fixes: DataFrame) -> DataFrame:
    """One row per fixed event id: its latest fix.

    ``max_by`` over a (fixed_at, fix_id) struct is a single partial
    aggregate, so an id fixed many times never needs a sort or a window.
    """
    order = F.struct("fixed_at", "fix_id")
    payload = F.struct("op", "event_at", "device_id", "event_type", "fix_id")
    return (
        fixes.groupBy("event_id")
        .agg(F.max_by(payload, order).alias("f"))
        .select("event_id", "f.op", "f.event_at", "f.device_id", "f.event_type", "f.fix_id")
    )


def corrected_events(raw: DataFrame, fixes: DataFrame) -> DataFrame:
    """Raw events with the latest fix of each id applied.

    Unfixed ids keep their raw rows as given, repeats included. These rows
    stay in the partitions they are read in; only rows that may have a fix
    are shuffled, and come with the fixes' own rows by day.
    """
    latest = latest_fixes(fixes)
    unfixed, maybe = sift(raw.select(*EVENT_COLUMNS), fixes)
    kept = maybe.join(latest.select("event_id"), "event_id", "left_anti")
    upserts = latest.where(F.col("op") == "upsert").select(*EVENT_COLUMNS)
    decided = kept.unionByName(upserts).withColumn("_day", F.to_date("event_at")).hint("rebalance", "_day")
    return unfixed.unionByName(decided.drop("_day"))


def touched_days(raw: DataFrame, fixes: DataFrame, begin: dt.date | None) -> DataFrame:
    """Days that corrections touch, with the number of fixed ids on each.

    A fixed id touches the days of its raw rows and, for an upsert with a
    time, the day of the corrected time, so a row that moves touches both
    its old and its new day.
    """
    latest = latest_fixes(fixes)
    old = (
        raw.where(F.col("event_at").isNotNull())
        .join(latest.select("event_id"), "event_id", "left_semi")
        .select("event_id", F.to_date("event_at").alias("day"))
    )
    new = latest.where((F.col("op") == "upsert") & F.col("event_at").isNotNull()).select(
        "event_id", F.to_date("event_at").alias("day")
    )
    both = old.unionByName(new).distinct()
    if begin is not None:
        both = both.where(F.col("day") >= F.lit(begin))
    return both.groupBy("day").agg(F.count(F.lit(1)).alias("fixed_events"))
