"""Device activity by day: landing, daily counts, rolling metrics and profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowmart.operators import metrics, quality, sketches
from windowmart.operators.reads import daily_events
from windowmart.operators.reconcile import daily_drift
from windowmart.sources.sinks import Warehouse, day_span
from windowmart.sources.tables import read_table

BEGIN = dt.date(2026, 1, 1)
SPAN = (dt.date(2026, 1, 1), dt.date(2026, 4, 1))
EVENT_COLUMNS = ["event_id", "event_at", "device_id", "event_type"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event that lands in some day batch (event time on or after begin)."""
    return daily_events(_events(spark, data_dir), BEGIN, dt.date.max, BEGIN)


def events_daily(
    spark: SparkSession, data_dir: str, start: dt.date = SPAN[0], end: dt.date = SPAN[1]
) -> DataFrame:
    """Land raw events as the day table ``events_daily`` and read it back."""
    wh = Warehouse.fresh(spark, "events")
    wh.replace_days("events_daily", daily_events(_events(spark, data_dir), start, end, BEGIN), day_span(start, end))
    return wh.read("events_daily").select(*EVENT_COLUMNS)


LANDED_EVENTS_SQL = """
SELECT event_id, event_at, device_id, event_type FROM raw_events
WHERE event_at >= TIMESTAMP '2026-01-01'
"""

EVENTS_DAILY_SQL = LANDED_EVENTS_SQL + " AND event_at < TIMESTAMP '2026-04-01'"


def daily_device_counts(events: DataFrame) -> DataFrame:
    """Events per device and day: the tier-two model as written."""
    return metrics.daily_count(events, ["device_id"], "event_at")


def trailing_3d_counts(events: DataFrame) -> DataFrame:
    """Events of a device over the day and the two before: tier two as described."""
    daily = daily_device_counts(events)
    return metrics.trailing_sum(daily, ["device_id"], "event_count", back=2)


def smoothed_lookahead(trailing: DataFrame) -> DataFrame:
    """Mean of the trailing count from six days back to one ahead: tier three as described."""
    return metrics.trailing_mean(trailing, ["device_id"], "event_count", back=6, forward=1)


def moving_avg_rows(daily: DataFrame) -> DataFrame:
    """Mean of a device's last seven rows of daily counts: tier three as written."""
    return metrics.moving_rows_mean(daily, ["device_id"], "event_count", preceding=6)


def device_daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per device and day over the whole span."""
    return daily_device_counts(landed_events(spark, data_dir))


DEVICE_DAILY_COUNT_SQL = f"""
SELECT device_id, CAST(event_at AS DATE) AS activity_date, count(*) AS event_count
FROM ({LANDED_EVENTS_SQL}) e GROUP BY 1, 2
"""


def device_event_type_daily_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per device, day and event type."""
    return metrics.daily_count(landed_events(spark, data_dir), ["device_id", "event_type"], "event_at").select(
        "device_id", "activity_date", "event_type", "event_count"
    )


DEVICE_EVENT_TYPE_DAILY_COUNT_SQL = f"""
SELECT device_id, CAST(event_at AS DATE) AS activity_date, event_type, count(*) AS event_count
FROM ({LANDED_EVENTS_SQL}) e GROUP BY 1, 2, 3
"""


def device_trailing_3d_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-day event count per device and active day."""
    return trailing_3d_counts(landed_events(spark, data_dir))


DEVICE_TRAILING_3D_COUNT_SQL = f"""
WITH d AS ({DEVICE_DAILY_COUNT_SQL})
SELECT a.device_id, a.activity_date, CAST(sum(b.event_count) AS BIGINT) AS event_count
FROM d a JOIN d b ON a.device_id IS NOT DISTINCT FROM b.device_id
 AND b.activity_date BETWEEN a.activity_date - 2 AND a.activity_date
GROUP BY 1, 2
"""


def device_moving_avg_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving average of daily counts over the whole input."""
    return moving_avg_rows(device_daily_count(spark, data_dir))


DEVICE_MOVING_AVG_ROWS_SQL = f"""
SELECT device_id, activity_date,
       avg(event_count) OVER (PARTITION BY device_id ORDER BY activity_date
                              ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS event_count_7d_avg
FROM ({DEVICE_DAILY_COUNT_SQL}) d
"""


def device_smoothed_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed trailing count with one day of lookahead."""
    return smoothed_lookahead(device_trailing_3d_count(spark, data_dir))


DEVICE_SMOOTHED_LOOKAHEAD_SQL = f"""
WITH t AS ({DEVICE_TRAILING_3D_COUNT_SQL})
SELECT a.device_id, a.activity_date, avg(b.event_count) AS event_count_7d_avg
FROM t a JOIN t b ON a.device_id IS NOT DISTINCT FROM b.device_id
 AND b.activity_date BETWEEN a.activity_date - 6 AND a.activity_date + 1
GROUP BY 1, 2
"""


def stored_count_drift(spark: SparkSession, data_dir: str, stored: DataFrame) -> DataFrame:
    """Days on which ``stored`` daily counts differ from a fresh recount of the landed events."""
    return daily_drift(stored, device_daily_count(spark, data_dir), "device_id", "activity_date", "event_count")


def rows_vs_days_frame_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-days where a seven-row and a seven-day average disagree."""
    both = metrics.rows_and_days_mean(device_daily_count(spark, data_dir), ["device_id"], "event_count", 6)
    tol = F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs("days_avg"))
    return both.where(F.abs(F.col("rows_avg") - F.col("days_avg")) > tol)


ROWS_VS_DAYS_FRAME_GAP_SQL = f"""
WITH d AS ({DEVICE_DAILY_COUNT_SQL}),
r AS (SELECT device_id, activity_date,
             avg(event_count) OVER (PARTITION BY device_id ORDER BY activity_date
                                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rows_avg FROM d),
w AS (SELECT a.device_id, a.activity_date, avg(b.event_count) AS days_avg
      FROM d a JOIN d b ON a.device_id IS NOT DISTINCT FROM b.device_id
       AND b.activity_date BETWEEN a.activity_date - 6 AND a.activity_date GROUP BY 1, 2)
SELECT r.device_id, r.activity_date, rows_avg, days_avg
FROM r JOIN w ON r.device_id IS NOT DISTINCT FROM w.device_id AND r.activity_date = w.activity_date
WHERE abs(rows_avg - days_avg) > 1e-9 * greatest(1.0, abs(days_avg))
"""


def raw_events_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events that fall in no batch, repeat, conflict on id or lack a device."""
    return quality.event_problems(_events(spark, data_dir), BEGIN)


RAW_EVENTS_VALIDATION_SQL = """
WITH t AS (SELECT event_id, event_at, device_id, event_type,
                  row_number() OVER (PARTITION BY event_id, event_at, device_id, event_type) AS copy_no
           FROM raw_events),
v AS (SELECT event_id FROM (SELECT DISTINCT event_id, event_at, device_id, event_type FROM raw_events)
      GROUP BY 1 HAVING count(*) >= 2)
SELECT event_id, 'null_event_at' AS reason FROM t WHERE event_at IS NULL
UNION ALL SELECT event_id, 'before_begin' FROM t WHERE event_at < TIMESTAMP '2026-01-01'
UNION ALL SELECT event_id, 'repeated_row' FROM t WHERE copy_no > 1
UNION ALL SELECT event_id, 'conflicting_event_id' FROM t WHERE event_id IN (SELECT event_id FROM v)
UNION ALL SELECT event_id, 'null_device_id' FROM t WHERE device_id IS NULL
"""


def late_arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: events, events that arrived after the day ended, largest lag."""
    return quality.arrival_lag_profile(_events(spark, data_dir))


LATE_ARRIVAL_LAG_PROFILE_SQL = """
SELECT CAST(event_at AS DATE) AS activity_date, count(*) AS events,
       count(*) FILTER (WHERE ingested_at >= CAST(CAST(event_at AS DATE) + 1 AS TIMESTAMP)) AS late_events,
       CAST(max(CAST(ingested_at AS DATE) - CAST(event_at AS DATE)) AS INTEGER) AS max_lag_days
FROM raw_events WHERE event_at IS NOT NULL GROUP BY 1
"""


def late_rows_by_ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, the rows that landed for each earlier event day.

    Sizes repair ranges: the rows that arrive on one day can change every
    event day they name, and ``days_late`` shows how far back that goes.
    """
    return quality.late_rows_by_ingest_day(_events(spark, data_dir))


LATE_ROWS_BY_INGEST_DAY_SQL = """
SELECT CAST(ingested_at AS DATE) AS ingest_date, CAST(event_at AS DATE) AS activity_date,
       CAST(CAST(ingested_at AS DATE) - CAST(event_at AS DATE) AS INTEGER) AS days_late,
       count(*) AS late_rows
FROM raw_events
WHERE event_at IS NOT NULL AND CAST(ingested_at AS DATE) > CAST(event_at AS DATE)
GROUP BY 1, 2
"""


def device_streak_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, each run of consecutive days with landed events and its length."""
    events = landed_events(spark, data_dir).select("device_id", F.col("batch_date").alias("activity_date"))
    return metrics.activity_streaks(events, ["device_id"])


DEVICE_STREAK_LENGTHS_SQL = f"""
WITH d AS (SELECT DISTINCT device_id, CAST(event_at AS DATE) AS activity_date FROM ({LANDED_EVENTS_SQL}) e),
r AS (SELECT device_id, activity_date,
             activity_date - CAST(row_number() OVER (PARTITION BY device_id ORDER BY activity_date) AS INTEGER)
               AS run_key
      FROM d)
SELECT device_id, min(activity_date) AS streak_start, max(activity_date) AS streak_end,
       CAST(max(activity_date) - min(activity_date) + 1 AS INTEGER) AS streak_days
FROM r GROUP BY device_id, run_key
"""


def approx_trailing_7d_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices active over each day and the six before."""
    events = landed_events(spark, data_dir).select(
        F.col("batch_date").alias("activity_date"), "device_id"
    )
    return sketches.trailing_distinct(events, "activity_date", "device_id", back=6)


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of per-device daily counts, per day."""
    return sketches.daily_quantiles(device_daily_count(spark, data_dir), "activity_date", "event_count")


def approx_top_devices(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Devices carrying at least one percent of all events with a device."""
    return sketches.heavy_hitters(_events(spark, data_dir), "device_id", min_share)
