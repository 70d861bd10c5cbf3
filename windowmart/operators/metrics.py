"""Daily aggregates and rolling metrics over day tables.

Rolling metrics always reduce raw rows to one row per key and day first
(with map-side partial aggregation), so a window partition holds at most
one row per calendar day of one key. A key that carries a third of all
raw rows therefore costs no more than any other key in the window stage.

``extra_keys`` lets a caller add grouping keys to every partition; the
batch runner uses it to evaluate many independent day batches in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = "activity_date"


def _keys(keys: Sequence[str], extra_keys: Sequence[str]) -> list[str]:
    return [*extra_keys, *keys]


def daily_count(
    df: DataFrame,
    keys: Sequence[str],
    event_time: str,
    out: str = "event_count",
    day: str = DAY,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Rows per key and calendar date of ``event_time``; nulls form groups."""
    by = [*[F.col(k) for k in _keys(keys, extra_keys)], F.to_date(event_time).alias(day)]
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(out))


def _day_frame(
    keys: Sequence[str], day: str, back: int, forward: int, extra_keys: Sequence[str]
):
    return (
        Window.partitionBy(*_keys(keys, extra_keys))
        .orderBy(F.unix_date(F.col(day)))
        .rangeBetween(-back, forward)
    )


def trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    back: int,
    forward: int = 0,
    day: str = DAY,
    out: str | None = None,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Sum of ``value`` over a key's rows dated ``[d - back, d + forward]``.

    ``df`` holds one row per key and day. Days without a row contribute
    nothing and get no row of their own.
    """
    w = _day_frame(keys, day, back, forward, extra_keys)
    return df.select(
        *_keys(keys, extra_keys), day, F.sum(value).over(w).alias(out or value)
    )


def trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    back: int,
    forward: int = 0,
    day: str = DAY,
    out: str = "event_count_7d_avg",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Unweighted mean of ``value`` over a key's rows dated ``[d - back, d + forward]``."""
    w = _day_frame(keys, day, back, forward, extra_keys)
    return df.select(
        *_keys(keys, extra_keys), day, F.avg(F.col(value).cast("double")).over(w).alias(out)
    )


def moving_rows_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    preceding: int,
    day: str = DAY,
    out: str = "event_count_7d_avg",
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Mean of ``value`` over the current row and up to ``preceding`` rows before.

    Rows are ordered by day whatever the calendar gap between them.
    """
    w = Window.partitionBy(*_keys(keys, extra_keys)).orderBy(day).rowsBetween(-preceding, 0)
    return df.select(
        *_keys(keys, extra_keys), day, F.avg(F.col(value).cast("double")).over(w).alias(out)
    )


def rows_and_days_mean(df: DataFrame, keys: Sequence[str], value: str, back: int, day: str = DAY) -> DataFrame:
    """Two means beside each other: ``rows_avg`` over the last ``back + 1`` rows, ``days_avg`` over as many days.

    Both are window columns over one input, sorted once.
    """
    number = F.col(value).cast("double")
    by_row = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(day))).rowsBetween(-back, 0)
    return df.select(
        *keys,
        day,
        F.avg(number).over(by_row).alias("rows_avg"),
        F.avg(number).over(_day_frame(keys, day, back, 0, ())).alias("days_avg"),
    )


def daily_sum(
    df: DataFrame,
    day: str,
    value: str,
    out: str = "revenue_7d",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sum of non-null ``value`` per day (and keys); null when all are null."""
    return df.groupBy(*keys, day).agg(F.sum(value).cast("decimal(18,2)").alias(out))


def fanned_trailing_sum(
    df: DataFrame,
    day: str,
    value: str,
    back: int,
    out: str = "revenue_7d",
    keys: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Trailing sum over ``[d - back, d]`` for every day that has a row.

    Each day's partial sum is copied to the ``back + 1`` days it
    contributes to and summed again: two small aggregates instead of a
    window, so a metric with no key is not forced into one partition. A
    target day is kept only when it has rows of its own.
    """
    parts = [F.sum(value).alias("_part")]
    if count_as:
        parts.append(F.count(F.lit(1)).alias("_n"))
    daily = df.where(F.col(day).isNotNull()).groupBy(*keys, day).agg(*parts)
    fanned = daily.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(back))).alias("_offset")
    ).select(
        *keys,
        F.date_add(F.col(day), F.col("_offset")).alias(day),
        (F.col("_offset") == 0).alias("_own"),
        "_part",
        *(["_n"] if count_as else []),
    )
    aggs: list[Column] = [
        F.max("_own").alias("_own"),
        F.sum("_part").cast("decimal(18,2)").alias(out),
    ]
    if count_as:
        aggs.append(F.sum("_n").alias(count_as))
    result = fanned.groupBy(*keys, day).agg(*aggs).where(F.col("_own"))
    cols = [*keys, day]
    if count_as:
        cols.append(count_as)
    cols.append(out)
    return result.select(*cols)


def trailing_side_by_side(
    parts: Sequence[tuple[DataFrame, str, int]], day: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Trailing sums of several daily tables in one table, each over its own number of days.

    A part is ``(df, value, back)``, where ``df`` has one row per ``day``; its
    ``value`` is summed over ``[d - back, d]``. A day is kept if any part has a
    row on it. The parts are stacked, not joined, so none can multiply or hide
    the rows of another; a part without rows in a day's window gives null.
    """
    stacked = None
    for df, value, back in parts:
        fanned = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(back))).alias("_offset")).select(
            *keys, F.date_add(day, F.col("_offset")).alias(day), (F.col("_offset") == 0).alias("_own"), value
        )
        stacked = fanned if stacked is None else stacked.unionByName(fanned, allowMissingColumns=True)
    sums = [F.sum(value).alias(value) for _, value, _ in parts]
    return stacked.groupBy(*keys, day).agg(F.max("_own").alias("_own"), *sums).where("_own").drop("_own")


def activity_streaks(
    df: DataFrame,
    keys: Sequence[str],
    day: str = DAY,
) -> DataFrame:
    """Runs of consecutive calendar days on which a key has rows.

    Rows are first reduced to one per key and day, so a window partition
    holds at most one row per calendar day of one key however many raw rows
    that key carries. Within a key, a day minus its rank among the key's
    days is constant along a run of consecutive days; grouping on that
    difference yields each run with its first day, last day and length.
    """
    active = df.where(F.col(day).isNotNull()).select(*keys, day).distinct()
    w = Window.partitionBy(*keys).orderBy(day)
    islands = active.select(
        *keys,
        day,
        F.date_sub(F.col(day), F.row_number().over(w)).alias("_run"),
    )
    return (
        islands.groupBy(*keys, "_run")
        .agg(F.min(day).alias("streak_start"), F.max(day).alias("streak_end"))
        .select(
            *keys,
            "streak_start",
            "streak_end",
            (F.datediff("streak_end", "streak_start") + 1).alias("streak_days"),
        )
    )
