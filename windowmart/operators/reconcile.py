"""Compare two builds of one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    measure: str,
    left_name: str = "left_value",
    right_name: str = "right_value",
) -> DataFrame:
    """Keys whose measure differs null-safely or that exist on one side only.

    A full outer join on the keys; ``side`` says where a key exists and
    ``gap`` is left minus right, null when either is null.
    """
    l = left.select(*keys, F.col(measure).alias(left_name), F.lit(True).alias("_l"))
    r = right.select(*keys, F.col(measure).alias(right_name), F.lit(True).alias("_r"))
    cond = [l[k].eqNullSafe(r[k]) for k in keys]
    joined = l.join(r, cond, "full")
    key_cols = [F.coalesce(l[k], r[k]).alias(k) for k in keys]
    side = (
        F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), "both")
        .when(F.col("_l").isNotNull(), "left_only")
        .otherwise("right_only")
    )
    differs = ~F.col(left_name).eqNullSafe(F.col(right_name)) | F.col("_l").isNull() | F.col("_r").isNull()
    return joined.where(differs).select(
        *key_cols,
        F.col(left_name),
        F.col(right_name),
        (F.col(left_name) - F.col(right_name)).alias("gap"),
        side.alias("side"),
    )


def daily_drift(stored: DataFrame, recount: DataFrame, key: str, day: str, measure: str) -> DataFrame:
    """Days on which stored counts per ``key`` differ from a recount.

    Both sides are stacked and summed, so a row missing on one side counts as
    0 there, and a null key is one key. Differences that cancel out in a day's
    sum still show. Returns ``day, stored_events, recounted_events, devices_off``.
    """
    none = F.lit(0).cast("bigint")
    both = stored.select(key, day, F.col(measure).alias("s"), none.alias("r")).unionByName(
        recount.select(key, day, none.alias("s"), F.col(measure).alias("r"))
    )
    per_key = both.groupBy(key, day).agg(F.sum("s").alias("s"), F.sum("r").alias("r"))
    per_day = per_key.groupBy(day).agg(
        F.sum("s").alias("stored_events"), F.sum("r").alias("recounted_events"), F.count_if(F.col("s") != F.col("r")).alias("devices_off")
    )
    return per_day.where("devices_off > 0")
