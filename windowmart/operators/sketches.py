"""Approximate metrics from mergeable sketches.

Sketches are built per day with partial aggregation and merged per
window, so a rolling distinct count costs one small sketch per day
instead of a distinct over every (device, day) pair of the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL precision: 2^14 registers, about 0.8% standard error; exact below a
# few thousand distinct values.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def trailing_distinct(
    df: DataFrame, day: str, value: str, back: int, out: str = "active_devices_7d"
) -> DataFrame:
    """Approximate distinct ``value`` over ``[d - back, d]`` for each day with rows.

    One HLL sketch per day is copied to the ``back + 1`` days it covers and
    the copies are unioned per target day.
    """
    daily = (
        df.where(F.col(value).isNotNull() & F.col(day).isNotNull())
        .groupBy(day)
        .agg(F.hll_sketch_agg(value, HLL_LG_K).alias("_sk"))
    )
    fanned = daily.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(back))).alias("_offset")
    ).select(
        F.date_add(F.col(day), F.col("_offset")).alias(day),
        (F.col("_offset") == 0).alias("_own"),
        "_sk",
    )
    merged = fanned.groupBy(day).agg(
        F.max("_own").alias("_own"), F.hll_union_agg("_sk", True).alias("_sk")
    )
    return merged.where(F.col("_own")).select(
        day, F.hll_sketch_estimate("_sk").cast("bigint").alias(out)
    )


def daily_quantiles(df: DataFrame, day: str, value: str) -> DataFrame:
    """Approximate median and 95th percentile of ``value`` per day."""
    q = F.percentile_approx(value, [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        df.groupBy(day)
        .agg(q.alias("_q"))
        .select(
            day,
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p95"),
        )
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows with a non-null key.

    Counts are exact: a grouped count with map-side combining is already
    one pass and one small shuffle, and the total is one scalar. Keys
    compare exactly.
    """
    rows = df.where(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("events"))
    total = rows.agg(F.count(F.lit(1))).first()[0] or 0
    return counts.where(F.col("events") >= F.lit(min_share * total)).select(
        key,
        "events",
        (F.col("events") / F.lit(float(total) if total else 1.0)).alias("share"),
    )
