"""Row-level checks of raw inputs: rows that fall in no batch, repeat or conflict.

Every check is a flag computed by a grouped aggregate or a join, emitted
as ``(id, reason)`` rows; the marts keep the flagged rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowmart.functions.rows import replicate

EVENT_TUPLE = ["event_id", "event_at", "device_id", "event_type"]


def _reasons(df: DataFrame, id_col: str, flags: dict[str, object]) -> DataFrame:
    """One row per (row, reason) whose flag holds."""
    tagged = df.select(
        F.col(id_col).alias(id_col),
        F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]).alias("_r"),
    )
    return tagged.select(id_col, F.explode("_r").alias("reason")).where(
        F.col("reason").isNotNull()
    )


def event_problems(raw: DataFrame, begin: dt.date) -> DataFrame:
    """Raw events that fall in no batch, repeat, conflict or lack a device.

    ``repeated_row`` marks every copy beyond the first of an identical
    (event_id, event_at, device_id, event_type) tuple, nulls equal.
    ``conflicting_event_id`` marks every row whose id carries two or more
    distinct tuples. Both come from aggregates keyed by the tuple and the
    id; a hot id is pre-aggregated map-side before its shuffle.
    """
    tuples = raw.select(*EVENT_TUPLE)
    copies = tuples.groupBy(*EVENT_TUPLE).agg(F.count(F.lit(1)).alias("copies"))
    per_id = copies.groupBy("event_id").agg(F.count(F.lit(1)).alias("variants"))
    decorated = copies.join(per_id, "event_id")
    flagged_tuples = decorated.select(
        *EVENT_TUPLE,
        F.col("copies"),
        (F.col("variants") >= 2).alias("conflict"),
    )
    ts_begin = F.lit(begin).cast("timestamp_ntz")
    suspect = (F.col("copies") > 1) | F.col("conflict") | F.col("device_id").isNull()
    suspect = suspect | F.col("event_at").isNull() | (F.col("event_at") < ts_begin)
    # Rebuild one row per raw row from the tuple counts, of tuples with a
    # problem only: the first copy carries the per-row reasons, the later
    # copies add repeated_row.
    expanded = replicate(flagged_tuples.where(suspect), "copies")
    return _reasons(
        expanded,
        "event_id",
        {
            "null_event_at": F.col("event_at").isNull(),
            "before_begin": F.col("event_at") < ts_begin,
            "repeated_row": F.col("_copy") > 1,
            "conflicting_event_id": F.col("conflict"),
            "null_device_id": F.col("device_id").isNull(),
        },
    )


def order_problems(raw_orders: DataFrame, raw_customers: DataFrame, begin: dt.date) -> DataFrame:
    """Raw orders that fall in no day batch or find no customer.

    The customer check is a left join against the distinct customer ids,
    so a customer with many versions matches once.
    """
    ids = raw_customers.select(F.col("id").alias("_cid"), F.lit(True).alias("_known")).distinct()
    joined = raw_orders.join(ids, raw_orders.customer_id == ids._cid, "left")
    return _reasons(
        joined.withColumnRenamed("id", "order_id"),
        "order_id",
        {
            "null_order_date": F.col("order_date").isNull(),
            "before_begin": F.col("order_date") < F.lit(begin),
            "unmatched_customer": F.col("_known").isNull(),
        },
    )


def arrival_lag_profile(raw: DataFrame) -> DataFrame:
    """Per event day: rows, rows that arrived after the day ended, and the largest lag."""
    day = F.to_date("event_at")
    next_midnight = F.date_add(day, 1).cast("timestamp_ntz")
    return (
        raw.where(F.col("event_at").isNotNull())
        .select(
            day.alias("activity_date"),
            (F.col("ingested_at") >= next_midnight).alias("late"),
            F.datediff(F.to_date("ingested_at"), day).alias("lag"),
        )
        .groupBy("activity_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if("late").alias("late_events"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )



def late_rows_by_ingest_day(raw: DataFrame) -> DataFrame:
    """Per arrival day and earlier event day: how many rows landed late.

    A row is late when it arrived on a calendar day after the day of its
    event time. ``days_late`` is the distance between the two days, so the
    widest value per arrival day is how far back a repair of that day's
    arrivals must reach. One grouped aggregate with map-side combine.
    """
    event_day = F.to_date("event_at")
    ingest_day = F.to_date("ingested_at")
    return (
        raw.where(F.col("event_at").isNotNull() & (ingest_day > event_day))
        .groupBy(ingest_day.alias("ingest_date"), event_day.alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("late_rows"))
        .select(
            "ingest_date",
            "activity_date",
            F.datediff("ingest_date", "activity_date").alias("days_late"),
            "late_rows",
        )
    )
