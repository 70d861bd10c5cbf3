"""Landing raw rows as day tables, and reads scoped to a batch window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowmart.functions.windows import Window, bound_literals, in_window

DAY = "batch_date"


def daily_events(raw: DataFrame, start: dt.date, end: dt.date, begin: dt.date | None) -> DataFrame:
    """Raw events of ``[max(start, begin), end)`` with their partition day.

    The event time is the timestamp ``event_at``; null times fall in no
    batch. Repeated and conflicting rows are kept as given.
    """
    lo = max(start, begin) if begin else start
    return raw.where(in_window(raw, "event_at", lo, end)).select(
        "event_id",
        "event_at",
        "device_id",
        "event_type",
        F.to_date("event_at").alias(DAY),
    )


def daily_orders(raw: DataFrame, start: dt.date, end: dt.date, begin: dt.date | None) -> DataFrame:
    """Raw orders of ``[max(start, begin), end)`` on the date ``order_date``."""
    lo = max(start, begin) if begin else start
    return raw.where(in_window(raw, "order_date", lo, end)).select(
        F.col("id").alias("order_id"),
        "order_date",
        "customer_id",
        "amount",
        F.col("order_date").alias(DAY),
    )


def window_bounds(batch_days: DataFrame, back_days: int, forward_days: int) -> DataFrame:
    """Bounds of each one-day batch of a ``day`` column, as midnight timestamps."""
    start = F.col("day").cast("timestamp_ntz")
    return batch_days.select(
        start.alias("batch_start"),
        (start + F.make_dt_interval(F.lit(1))).alias("batch_end"),
        (start - F.make_dt_interval(F.lit(back_days))).alias("window_start"),
        (start + F.make_dt_interval(F.lit(1 + forward_days))).alias("window_end"),
    )


def rows_in_windows(
    windows: DataFrame, rows: DataFrame, event_time: str, back_days: int, forward_days: int
) -> DataFrame:
    """Count ``rows`` inside each one-day batch's widened window.

    Rather than a range join, rows are reduced to one count per day and
    each day's count is fanned out to the batches whose window covers it
    (batches from ``day - forward`` to ``day + back``). The work is one
    aggregate and an equi-join against the small list of batches, however
    many rows a window holds.
    """
    per_day = (
        rows.where(F.col(event_time).isNotNull())
        .groupBy(F.to_date(event_time).alias("d"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_batch = (
        per_day.select(
            F.explode(
                F.sequence(F.date_sub("d", forward_days), F.date_add("d", back_days))
            ).alias("batch_day"),
            "n",
        )
        .groupBy("batch_day")
        .agg(F.sum("n").alias("rows_in_window"))
    )
    keyed = windows.withColumn("batch_day", F.to_date("batch_start"))
    return keyed.join(per_batch, "batch_day", "left").select(
        "batch_start",
        "batch_end",
        "window_start",
        "window_end",
        F.coalesce("rows_in_window", F.lit(0)).cast("bigint").alias("rows_in_window"),
    )


def join_in_window(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    event_time: str,
    window: Window,
    how: str = "left",
) -> DataFrame:
    """Join with the widened bounds inside the join condition.

    Putting the bounds in ``ON`` rather than ``WHERE`` keeps left rows that
    have no right row in the window. The bounds are constants, so Spark
    pushes them into the right side's scan and the join stays an equi-join.
    """
    lo, hi = bound_literals(window)
    r = right.alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys]
    t = F.col(f"r.{event_time}")
    cond.append(t >= lo)
    cond.append(t < hi)
    return left.alias("l").join(r, cond, how)
