"""Whole chain builds, range runs, backfills, cascades and late-data repairs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowmart.jobs import devices
from windowmart.operators.corrections import corrected_events, touched_days
from windowmart.operators.reconcile import reconcile
from windowmart.plans import runner
from windowmart.plans.chains import (
    AVG_COLUMNS,
    BEGIN,
    COUNT_COLUMNS,
    DAY,
    EVENT_COLUMNS,
    TRAILING_COLUMNS,
    Chain,
    activity_and_revenue_chain,
    device_chain_as_described,
    device_chain_as_written,
    revenue_chain,
    weekly_device_chain,
)
from windowmart.plans.graph import store
from windowmart.sources.sinks import Warehouse
from windowmart.sources.tables import read_table

SPAN = (dt.date(2026, 1, 1), dt.date(2026, 4, 1))
D = dt.date


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def _fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_fixes")


def _days(wh: Warehouse, table: str, start: dt.date, end: dt.date, columns) -> DataFrame:
    return wh.read_days(table, start, end).select(*columns)


def device_activity_build_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chain as written over the span in day batches; return tier three."""
    chain = device_chain_as_written(_events(spark, data_dir))
    wh = Warehouse.fresh(spark, "written")
    runner.build_all(chain, wh, *SPAN)
    return wh.read("device_moving_avg_rows").select(*AVG_COLUMNS)


DEVICE_ACTIVITY_BUILD_AS_WRITTEN_SQL = f"""
SELECT device_id, activity_date, CAST(event_count AS DOUBLE) AS event_count_7d_avg
FROM ({devices.DEVICE_DAILY_COUNT_SQL}) d WHERE activity_date < DATE '2026-04-01'
"""


def device_activity_build_as_described(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chain as described over the span, tier by tier."""
    chain = device_chain_as_described(_events(spark, data_dir))
    wh = Warehouse.fresh(spark, "described")
    runner.build_all(chain, wh, *SPAN)
    return wh.read("device_smoothed_lookahead").select(*AVG_COLUMNS)


_BOUNDED_EVENTS = "(SELECT * FROM raw_events WHERE event_at < TIMESTAMP '2026-04-01')"
DEVICE_ACTIVITY_BUILD_AS_DESCRIBED_SQL = devices.DEVICE_SMOOTHED_LOOKAHEAD_SQL.replace(
    "FROM raw_events", f"FROM {_BOUNDED_EVENTS} raw_events"
)


def microbatch_range_run(
    spark: SparkSession, data_dir: str, start: dt.date = D(2026, 1, 8), end: dt.date = D(2026, 1, 15)
) -> DataFrame:
    """Rebuild the seven-row tier over a range after a full build; return those days."""
    chain = device_chain_as_written(_events(spark, data_dir))
    wh = Warehouse.fresh(spark, "range")
    runner.build_all(chain, wh, *SPAN)
    runner.run_range(chain, wh, "device_moving_avg_rows", start, end)
    return _days(wh, "device_moving_avg_rows", start, end, AVG_COLUMNS)


MICROBATCH_RANGE_RUN_SQL = f"""
SELECT device_id, activity_date, CAST(event_count AS DOUBLE) AS event_count_7d_avg
FROM ({devices.DEVICE_DAILY_COUNT_SQL}) d
WHERE activity_date >= DATE '2026-01-08' AND activity_date < DATE '2026-01-15'
"""


def anchored_backfill(
    spark: SparkSession, data_dir: str, start: dt.date = D(2026, 1, 10), end: dt.date = D(2026, 1, 11)
) -> DataFrame:
    """Backfill tier three for a range from empty tables; return the anchor's days."""
    chain = device_chain_as_described(_events(spark, data_dir))
    wh = Warehouse.fresh(spark, "anchored")
    runner.backfill(chain, wh, "device_smoothed_lookahead", start, end)
    return _days(wh, "device_smoothed_lookahead", start, end, AVG_COLUMNS)


ANCHORED_BACKFILL_SQL = (
    f"SELECT * FROM ({devices.DEVICE_SMOOTHED_LOOKAHEAD_SQL}) s WHERE activity_date = DATE '2026-01-10'"
)


def mid_chain_anchored_backfill(
    spark: SparkSession, data_dir: str, start: dt.date = D(2026, 1, 10), end: dt.date = D(2026, 1, 11)
) -> DataFrame:
    """Backfill tier two and its ancestors only; return tier two's anchored days."""
    chain = device_chain_as_described(_events(spark, data_dir))
    wh = Warehouse.fresh(spark, "midchain")
    runner.backfill(chain, wh, "device_trailing_3d_count", start, end)
    if wh.exists("device_smoothed_lookahead"):
        raise RuntimeError("a mid-chain backfill must not touch tier three")
    return _days(wh, "device_trailing_3d_count", start, end, COUNT_COLUMNS)


MID_CHAIN_ANCHORED_BACKFILL_SQL = (
    f"SELECT * FROM ({devices.DEVICE_TRAILING_3D_COUNT_SQL}) s WHERE activity_date = DATE '2026-01-10'"
)


def forward_cascade_run(
    spark: SparkSession, data_dir: str, start: dt.date = D(2026, 1, 10), end: dt.date = D(2026, 1, 11)
) -> DataFrame:
    """Full build, then the forward cascade from tier one; return tier three's range."""
    chain = device_chain_as_described(_events(spark, data_dir))
    wh = Warehouse.fresh(spark, "cascade")
    runner.build_all(chain, wh, *SPAN)
    log = runner.refresh_forward(chain, wh, "events_daily", start, end)
    last = log[-1]
    return _days(wh, "device_smoothed_lookahead", last.event_time_start, last.event_time_end, AVG_COLUMNS)


FORWARD_CASCADE_RUN_SQL = (
    f"SELECT * FROM ({devices.DEVICE_SMOOTHED_LOOKAHEAD_SQL}) s "
    "WHERE activity_date >= DATE '2026-01-02' AND activity_date < DATE '2026-01-12'"
)


def rolling_revenue_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land orders by day, then seven-day revenue from the landed table."""
    chain = revenue_chain(read_table(spark, data_dir, "raw_orders"))
    wh = Warehouse.fresh(spark, "revenue")
    runner.build_all(chain, wh, *SPAN)
    return wh.read("rolling_7d_revenue").select("order_date", "revenue_7d")


ROLLING_REVENUE_BUILD_SQL = """
WITH d AS (SELECT order_date, sum(amount) AS s FROM raw_orders
           WHERE order_date >= DATE '2026-01-01' AND order_date < DATE '2026-04-01' GROUP BY 1)
SELECT a.order_date, CAST(sum(b.s) AS DECIMAL(18,2)) AS revenue_7d
FROM d a JOIN d b ON b.order_date BETWEEN a.order_date - 6 AND a.order_date
GROUP BY 1
"""


def weekly_batch_run(
    spark: SparkSession, data_dir: str, start: dt.date = D(2025, 12, 29), end: dt.date = D(2026, 4, 6)
) -> DataFrame:
    """Build the seven-row average in week batches over a range of whole weeks.

    The upstream is built up to the last day that the last week reads.
    """
    chain = weekly_device_chain(_events(spark, data_dir))
    weekly = chain.models[-1]
    wh = Warehouse.fresh(spark, "weekly")
    read_to = end + dt.timedelta(days=weekly.ahead(weekly.inputs[0]))
    for upstream in chain.models[:-1]:
        runner.run_range(chain, wh, upstream.name, BEGIN, read_to)
    runner.run_range(chain, wh, weekly.name, start, end)
    return wh.read(weekly.name).select(*AVG_COLUMNS)


WEEKLY_BATCH_RUN_SQL = f"""
WITH d AS ({devices.DEVICE_DAILY_COUNT_SQL}),
w AS (SELECT CAST(m AS DATE) AS monday FROM range(DATE '2025-12-29', DATE '2026-04-06', INTERVAL 7 DAY) r(m)),
a AS (SELECT monday, device_id, activity_date,
             avg(CAST(event_count AS DOUBLE)) OVER (PARTITION BY monday, device_id ORDER BY activity_date
                                                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS event_count_7d_avg
      FROM w JOIN d ON activity_date >= monday - 6 AND activity_date < monday + 8)
SELECT device_id, activity_date, event_count_7d_avg FROM a
WHERE activity_date >= monday AND activity_date < monday + 7
"""


def activity_and_revenue_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land events and orders by day, then build trailing activity and revenue side by side."""
    chain = activity_and_revenue_chain(_events(spark, data_dir), read_table(spark, data_dir, "raw_orders"))
    wh = Warehouse.fresh(spark, "activity")
    runner.build_all(chain, wh, *SPAN)
    return wh.read("activity_and_revenue").select(*TRAILING_COLUMNS)


ACTIVITY_AND_REVENUE_BUILD_SQL = """
WITH e AS (SELECT CAST(event_at AS DATE) AS day, count(*) AS n FROM raw_events
           WHERE event_at >= TIMESTAMP '2026-01-01' AND event_at < TIMESTAMP '2026-04-01' GROUP BY 1),
o AS (SELECT order_date AS day, sum(amount) AS s FROM raw_orders
      WHERE order_date >= DATE '2026-01-01' AND order_date < DATE '2026-04-01' GROUP BY 1),
d AS (SELECT day FROM e UNION SELECT day FROM o)
SELECT day AS activity_date,
       CAST(coalesce((SELECT sum(n) FROM e WHERE e.day BETWEEN d.day - 2 AND d.day), 0) AS BIGINT) AS events_3d,
       CAST((SELECT sum(s) FROM o WHERE o.day BETWEEN d.day - 6 AND d.day) AS DECIMAL(18,2)) AS revenue_7d
FROM d
"""


# -- late corrections --------------------------------------------------------

CORRECTED_EVENTS_SQL = """
WITH lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                                     ORDER BY fixed_at DESC, fix_id DESC) AS rn
                           FROM event_fixes) WHERE rn = 1)
SELECT event_id, event_at, device_id, event_type FROM raw_events
WHERE event_id NOT IN (SELECT event_id FROM lf)
UNION ALL
SELECT event_id, event_at, device_id, event_type FROM lf WHERE op = 'upsert'
"""


def merge_fixes(spark: SparkSession, data_dir: str, chain: Chain, wh: Warehouse) -> list[dt.date]:
    """Apply the latest corrections to the landed ``events_daily``; return the days they touch.

    Only the ids and times of landed rows are read to find the touched days,
    and only these days are read whole and rewritten. The raw files are not
    read again.
    """
    landed, fixes = wh.read("events_daily"), _fixes(spark, data_dir)
    # At most one row for each calendar day.
    touched = sorted(r["day"] for r in touched_days(landed, fixes, BEGIN).select("day").collect())
    corrected = corrected_events(landed.where(F.col(DAY).isin(touched)), fixes)
    runner.build_days(chain.with_source("raw_events", corrected), wh, "events_daily", touched)
    return touched


def event_fixes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all events, then apply the latest fix of every event id; twice."""
    chain = device_chain_as_described(_events(spark, data_dir))
    wh = Warehouse.fresh(spark, "fixes")
    runner.run_range(chain, wh, "events_daily", BEGIN, SPAN[1])
    merge_fixes(spark, data_dir, chain, wh)
    merge_fixes(spark, data_dir, chain, wh)
    return wh.read("events_daily").select(*EVENT_COLUMNS)


EVENT_FIXES_MERGE_SQL = f"""
SELECT * FROM ({CORRECTED_EVENTS_SQL}) c
WHERE event_at >= TIMESTAMP '2026-01-01' AND event_at < TIMESTAMP '2026-04-01'
"""


def incremental_range_replace(
    spark: SparkSession, data_dir: str, start: dt.date = D(2026, 1, 8), end: dt.date = D(2026, 1, 15)
) -> DataFrame:
    """Replace one range of ``events_daily`` with corrected rows, twice."""
    chain = device_chain_as_described(_events(spark, data_dir))
    wh = Warehouse.fresh(spark, "replace")
    runner.run_range(chain, wh, "events_daily", *SPAN)
    fixed = chain.with_source("raw_events", corrected_events(_events(spark, data_dir), _fixes(spark, data_dir)))
    runner.run_range(fixed, wh, "events_daily", start, end)
    runner.run_range(fixed, wh, "events_daily", start, end)
    return wh.read("events_daily").select(*EVENT_COLUMNS)


INCREMENTAL_RANGE_REPLACE_SQL = f"""
SELECT * FROM ({CORRECTED_EVENTS_SQL}) c
WHERE event_at >= TIMESTAMP '2026-01-08' AND event_at < TIMESTAMP '2026-01-15'
UNION ALL
SELECT event_id, event_at, device_id, event_type FROM raw_events
WHERE event_at >= TIMESTAMP '2026-01-01' AND event_at < TIMESTAMP '2026-04-01'
  AND NOT (event_at >= TIMESTAMP '2026-01-08' AND event_at < TIMESTAMP '2026-01-15')
"""


def touched_days_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that the latest corrections touch, with the fixed ids on each."""
    return touched_days(_events(spark, data_dir), _fixes(spark, data_dir), BEGIN)


TOUCHED_DAYS_DETECTION_SQL = """
WITH lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                                     ORDER BY fixed_at DESC, fix_id DESC) AS rn
                           FROM event_fixes) WHERE rn = 1),
t AS (SELECT r.event_id, CAST(r.event_at AS DATE) AS day FROM raw_events r
      WHERE r.event_at IS NOT NULL AND r.event_id IN (SELECT event_id FROM lf)
      UNION
      SELECT event_id, CAST(event_at AS DATE) FROM lf WHERE op = 'upsert' AND event_at IS NOT NULL)
SELECT day, count(DISTINCT event_id) AS fixed_events FROM t
WHERE day >= DATE '2026-01-01' GROUP BY 1
"""


def repair_range_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each tier of the described chain rebuilds after the corrections."""
    # Stored once: every tier starts from these days.
    touched = store(touched_days(_events(spark, data_dir), _fixes(spark, data_dir), BEGIN).select("day"))
    chain = device_chain_as_described(_events(spark, data_dir))
    frames = []
    current = touched
    for m in chain.models:
        if m.inputs[0] in chain.sources:
            days = current
        else:
            p = m.inputs[0]
            days = current.select(
                F.explode(F.sequence(F.date_sub("day", m.ahead(p)), F.date_add("day", m.back(p)))).alias("day")
            ).distinct()
        days = days.where(F.col("day") >= F.lit(m.begin))
        frames.append(days.select(F.lit(m.name).alias("table_name"), "day", F.lit(chain.layer(m.name)).alias("layer")))
        current = days
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


REPAIR_RANGE_PLAN_SQL = f"""
WITH t AS (SELECT day FROM ({TOUCHED_DAYS_DETECTION_SQL}) x),
u AS (SELECT DISTINCT CAST(day + CAST(k AS INTEGER) AS DATE) AS day FROM t, range(0, 3) r(k)),
v AS (SELECT DISTINCT CAST(day + CAST(k AS INTEGER) AS DATE) AS day FROM u, range(-1, 7) r(k))
SELECT 'events_daily' AS table_name, day, 1 AS layer FROM t
UNION ALL SELECT 'device_trailing_3d_count', day, 2 FROM u WHERE day >= DATE '2026-01-01'
UNION ALL SELECT 'device_smoothed_lookahead', day, 3 FROM v WHERE day >= DATE '2026-01-01'
"""


def _repaired(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build the described chain, then merge fixes and rebuild every planned day."""
    chain = device_chain_as_described(_events(spark, data_dir))
    wh = Warehouse.fresh(spark, "repair")
    runner.build_all(chain, wh, *SPAN)
    touched = merge_fixes(spark, data_dir, chain, wh)
    runner.repair_downstream(chain, wh, "events_daily", touched)
    return wh


def late_data_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections and rebuild only the affected days; return tier three."""
    return _repaired(spark, data_dir).read("device_smoothed_lookahead").select(*AVG_COLUMNS)


_CORRECTED_BOUNDED = f"(SELECT * FROM ({CORRECTED_EVENTS_SQL}) c WHERE event_at < TIMESTAMP '2026-04-01')"
LATE_DATA_REPAIR_SQL = devices.DEVICE_SMOOTHED_LOOKAHEAD_SQL.replace(
    "FROM raw_events", f"FROM {_CORRECTED_BOUNDED} raw_events"
)


def incremental_vs_full_rebuild_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the repaired tiers and a rebuild from corrected events."""
    repaired = _repaired(spark, data_dir)
    fixed = device_chain_as_described(corrected_events(_events(spark, data_dir), _fixes(spark, data_dir)))
    rebuilt = Warehouse.fresh(spark, "rebuild")
    runner.build_all(fixed, rebuilt, *SPAN)
    keys = ["device_id", "activity_date"]
    parts = []
    for table, measure in (
        ("device_trailing_3d_count", "event_count"),
        ("device_smoothed_lookahead", "event_count_7d_avg"),
    ):
        left = repaired.read(table).select(*keys, F.col(measure).cast("double").alias("v"))
        right = rebuilt.read(table).select(*keys, F.col(measure).cast("double").alias("v"))
        diff = reconcile(left, right, keys, "v", "repaired", "rebuilt")
        parts.append(diff.select(F.lit(table).alias("table_name"), *keys, "repaired", "rebuilt"))
    return parts[0].unionByName(parts[1])


INCREMENTAL_VS_FULL_REBUILD_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS device_id,
       CAST(NULL AS DATE) AS activity_date, CAST(NULL AS DOUBLE) AS repaired,
       CAST(NULL AS DOUBLE) AS rebuilt
WHERE false
"""
