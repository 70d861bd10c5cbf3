"""Order revenue by day: landing, batch-scoped and widened reads, rolling sums."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowmart.functions.windows import (
    BACK,
    FORWARD,
    NO_WIDEN,
    Override,
    Widen,
    batch_window,
    read_window,
    resolve,
)
from windowmart.operators import metrics
from windowmart.operators.reads import daily_orders, rows_in_windows, window_bounds
from windowmart.operators.reconcile import reconcile
from windowmart.sources.sinks import Warehouse, day_span
from windowmart.sources.tables import read_table

BEGIN = dt.date(2026, 1, 1)
SPAN = (dt.date(2026, 1, 1), dt.date(2026, 4, 1))
BATCH = (dt.date(2026, 1, 10), dt.date(2026, 1, 11))
ORDER_COLUMNS = ["order_id", "order_date", "customer_id", "amount"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_orders")


def orders_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders in the shape of the landed day table, without the begin clamp."""
    raw = _orders(spark, data_dir)
    return raw.select(
        F.col("id").alias("order_id"), "order_date", "customer_id", "amount"
    )


def orders_daily(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = SPAN[0],
    end: dt.date = SPAN[1],
    begin: dt.date = BEGIN,
) -> DataFrame:
    """Land raw orders as the day table ``orders_daily`` and read it back."""
    wh = Warehouse.fresh(spark, "orders")
    landed = daily_orders(_orders(spark, data_dir), start, end, begin)
    wh.replace_days("orders_daily", landed, day_span(start, end))
    return wh.read("orders_daily").select(*ORDER_COLUMNS)


ORDERS_DAILY_SQL = """
SELECT id AS order_id, order_date, customer_id, amount FROM raw_orders
WHERE order_date >= DATE '2026-01-01' AND order_date < DATE '2026-04-01'
"""


def batch_scoped_read(
    spark: SparkSession, data_dir: str, start: dt.date = BATCH[0], end: dt.date = BATCH[1]
) -> DataFrame:
    """Only the batch's own days of ``orders_daily``, whatever lookback is declared."""
    return read_window(orders_upstream(spark, data_dir), "order_date", batch_window(start, end))


BATCH_SCOPED_READ_SQL = """
SELECT id AS order_id, order_date, customer_id, amount FROM raw_orders
WHERE order_date >= DATE '2026-01-10' AND order_date < DATE '2026-01-11'
"""


def widened_read(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = BATCH[0],
    end: dt.date = BATCH[1],
    lookback: int = 6,
    lookahead: int = 0,
    lookback_unit: str | None = "day",
    lookahead_unit: str | None = "day",
) -> DataFrame:
    """``orders_daily`` over the batch widened by a declared lookback and lookahead."""
    widen = Widen(lookback, lookahead, lookback_unit, lookahead_unit)
    window = batch_window(start, end, widen, upstream="orders_daily")
    return read_window(orders_upstream(spark, data_dir), "order_date", window)


WIDENED_READ_SQL = """
SELECT id AS order_id, order_date, customer_id, amount FROM raw_orders
WHERE order_date >= DATE '2026-01-04' AND order_date < DATE '2026-01-11'
"""


def per_upstream_read(
    spark: SparkSession, data_dir: str, start: dt.date = BATCH[0], end: dt.date = BATCH[1]
) -> DataFrame:
    """Two upstreams of one model, each read over its own widened window.

    The model declares 6 days back and none ahead; its override gives the
    events upstream 2 days back and 1 ahead.
    """
    widen = Widen(lookback=6, lookahead=0, overrides=(Override("events_daily", 2, 1),))
    orders = read_window(
        orders_upstream(spark, data_dir),
        "order_date",
        batch_window(start, end, widen, upstream="orders_daily"),
    ).select(
        F.lit("orders_daily").alias("upstream"),
        F.col("order_id").alias("row_id"),
        F.col("order_date").cast("timestamp_ntz").alias("event_time"),
    )
    events = read_window(
        read_table(spark, data_dir, "raw_events"),
        "event_at",
        batch_window(start, end, widen, upstream="events_daily"),
    ).select(
        F.lit("events_daily").alias("upstream"),
        F.col("event_id").alias("row_id"),
        F.col("event_at").alias("event_time"),
    )
    return orders.unionByName(events)


PER_UPSTREAM_READ_SQL = """
SELECT 'orders_daily' AS upstream, id AS row_id, CAST(order_date AS TIMESTAMP) AS event_time
FROM raw_orders WHERE order_date >= DATE '2026-01-04' AND order_date < DATE '2026-01-11'
UNION ALL
SELECT 'events_daily', event_id, event_at FROM raw_events
WHERE event_at >= TIMESTAMP '2026-01-08' AND event_at < TIMESTAMP '2026-01-12'
"""


def call_site_widened_read(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = BATCH[0],
    end: dt.date = BATCH[1],
    declared: Widen = Widen(lookback=6),
    back: int | None = 6,
    forward: int | None = None,
    back_unit: str | None = None,
    forward_unit: str | None = None,
) -> DataFrame:
    """Widen by call-site amounts, checked against the model's declared block."""
    window = batch_window(
        start, end, declared, "orders_daily", back, forward, back_unit, forward_unit
    )
    return read_window(orders_upstream(spark, data_dir), "order_date", window)


CALL_SITE_WIDENED_READ_SQL = WIDENED_READ_SQL


def window_bounds_filter(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = SPAN[0],
    end: dt.date = SPAN[1],
    lookback: int = 6,
    lookahead: int = 0,
) -> DataFrame:
    """Bounds of every one-day batch and the upstream rows inside each."""
    batches = spark.sql(
        f"SELECT explode(sequence(DATE'{start}', DATE'{end - dt.timedelta(days=1)}')) AS day"
    )
    windows = window_bounds(batches, lookback, lookahead)
    return rows_in_windows(windows, _orders(spark, data_dir), "order_date", lookback, lookahead)


WINDOW_BOUNDS_FILTER_SQL = """
WITH b AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY))
SELECT CAST(b.d AS TIMESTAMP) AS batch_start, CAST(b.d + 1 AS TIMESTAMP) AS batch_end,
       CAST(b.d - 6 AS TIMESTAMP) AS window_start, CAST(b.d + 1 AS TIMESTAMP) AS window_end,
       (SELECT count(*) FROM raw_orders o WHERE o.order_date >= b.d - 6 AND o.order_date < b.d + 1)
         AS rows_in_window
FROM b
"""


def widened_read_forms_check(
    spark: SparkSession, data_dir: str, start: dt.date = SPAN[0], end: dt.date = SPAN[1], lookback: int = 6
) -> DataFrame:
    """Revenue that every day batch reads, in the three forms of a widened read side by side.

    ``declared`` takes the lookback that the model declares, ``call_site`` the
    same amount given at the call, and ``bounds`` filters the whole upstream by
    the two bounds of the window. One row for each batch and order date that a
    form returns; the three sums agree if the forms do.
    """
    batches = spark.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{end - dt.timedelta(days=1)}')) AS day")

    def per_day() -> DataFrame:
        return metrics.daily_sum(orders_upstream(spark, data_dir).where("order_date IS NOT NULL"), "order_date", "amount", "amount")

    def by_batch(back: int, ahead: int) -> DataFrame:
        readers = F.explode(F.sequence(F.date_sub("order_date", ahead), F.date_add("order_date", back)))
        read = per_day().select(readers.alias("batch_day"), "order_date", "amount")
        return read.where((F.col("batch_day") >= F.lit(start)) & (F.col("batch_day") < F.lit(end)))

    declared = [resolve(Widen(lookback=lookback, lookahead=0), "orders_daily", side) for side in (BACK, FORWARD)]
    call_site = [resolve(NO_WIDEN, "orders_daily", side, amount) for side, amount in ((BACK, lookback), (FORWARD, None))]
    # The days between the bounds of each batch meet the upstream by an equality.
    bounds = window_bounds(batches, lookback, 0).select(
        F.to_date("batch_start").alias("batch_day"),
        F.explode(F.sequence(F.to_date("window_start"), F.date_sub(F.to_date("window_end"), 1))).alias("order_date"),
    )
    forms = {"declared": by_batch(*declared), "call_site": by_batch(*call_site), "bounds": per_day().join(bounds, "order_date")}
    stacked = None
    for name, read in forms.items():
        one = read.select("batch_day", "order_date", F.col("amount").alias(name))
        stacked = one if stacked is None else stacked.unionByName(one, allowMissingColumns=True)
    # Each form has one row for a batch and date.
    return stacked.groupBy("batch_day", "order_date").agg(*[F.max(name).alias(name) for name in forms])


WIDENED_READ_FORMS_CHECK_SQL = """
WITH b AS (SELECT CAST(range AS DATE) AS batch_day FROM range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY)),
o AS (SELECT order_date, CAST(sum(amount) AS DECIMAL(18,2)) AS s FROM raw_orders WHERE order_date IS NOT NULL GROUP BY 1)
SELECT batch_day, order_date, s AS declared, s AS call_site, s AS bounds
FROM b JOIN o ON order_date >= batch_day - 6 AND order_date < batch_day + 1
"""


def revenue_batch_scoped(
    spark: SparkSession, data_dir: str, start: dt.date = BATCH[0], end: dt.date = BATCH[1]
) -> DataFrame:
    """Per-date revenue where each batch reads only its own day: the under-count."""
    scoped = read_window(orders_upstream(spark, data_dir), "order_date", batch_window(start, end))
    return metrics.daily_sum(scoped, "order_date", "amount")


REVENUE_BATCH_SCOPED_SQL = """
SELECT order_date, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue_7d FROM raw_orders
WHERE order_date >= DATE '2026-01-10' AND order_date < DATE '2026-01-11'
GROUP BY 1
"""


def revenue_widened(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = BATCH[0],
    end: dt.date = BATCH[1],
    lookback: int = 6,
) -> DataFrame:
    """Per-date revenue over one batch's read widened by ``lookback`` days."""
    window = batch_window(start, end, Widen(lookback=lookback, lookahead=0), "orders_daily")
    widened = read_window(orders_upstream(spark, data_dir), "order_date", window)
    return metrics.daily_sum(widened, "order_date", "amount")


REVENUE_WIDENED_SQL = """
SELECT order_date, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue_7d FROM raw_orders
WHERE order_date >= DATE '2026-01-04' AND order_date < DATE '2026-01-11'
GROUP BY 1
"""


def trailing_revenue(orders: DataFrame, start: dt.date, end: dt.date, back: int = 6) -> DataFrame:
    """Revenue over each day with orders in ``[start, end)`` and the ``back`` days before.

    Rows are read from ``start - back`` so the first days of the range
    see their full window.
    """
    window = batch_window(start, end, Widen(lookback=back, lookahead=0), "orders_daily")
    widened = read_window(orders, "order_date", window)
    rolled = metrics.fanned_trailing_sum(widened, "order_date", "amount", back)
    return rolled.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))


def trailing_7d_revenue(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2025, 12, 29),
    end: dt.date = SPAN[1],
) -> DataFrame:
    """Seven-day trailing revenue for every day with an order in the range."""
    return trailing_revenue(orders_upstream(spark, data_dir), start, end)


_TRAILING_SQL = """
WITH d AS (SELECT order_date, sum(amount) AS s FROM raw_orders
           WHERE order_date IS NOT NULL GROUP BY 1)
SELECT a.order_date, CAST(sum(b.s) AS DECIMAL(18,2)) AS revenue_7d
FROM d a JOIN d b ON b.order_date BETWEEN a.order_date - 6 AND a.order_date
WHERE a.order_date >= DATE '{start}' AND a.order_date < DATE '{end}'
GROUP BY 1
"""

TRAILING_7D_REVENUE_SQL = _TRAILING_SQL.format(start="2025-12-29", end="2026-04-01")


def trailing_revenue_month_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing revenue for each January 2026 day with an order, as double."""
    rolled = trailing_7d_revenue(spark, data_dir, dt.date(2026, 1, 1), dt.date(2026, 2, 1))
    return rolled.select("order_date", F.col("revenue_7d").cast("double").alias("revenue_7d"))


TRAILING_REVENUE_MONTH_ENTRY_SQL = (
    "SELECT order_date, CAST(revenue_7d AS DOUBLE) AS revenue_7d FROM ("
    + _TRAILING_SQL.format(start="2026-01-01", end="2026-02-01")
    + ")"
)


def customer_trailing_7d_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and order day: orders and revenue of that day and the six before."""
    orders = orders_upstream(spark, data_dir).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    return metrics.fanned_trailing_sum(
        orders, "order_date", "amount", 6, keys=["customer_id"], count_as="orders"
    )


CUSTOMER_TRAILING_7D_REVENUE_SQL = """
WITH d AS (SELECT customer_id, order_date, count(*) AS n, sum(amount) AS s FROM raw_orders
           WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2)
SELECT a.customer_id, a.order_date, CAST(sum(b.n) AS BIGINT) AS orders,
       CAST(sum(b.s) AS DECIMAL(18,2)) AS revenue_7d
FROM d a JOIN d b ON b.customer_id = a.customer_id
 AND b.order_date BETWEEN a.order_date - 6 AND a.order_date
GROUP BY 1, 2
"""


def plain_vs_widened_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where the plain one-day read under-counts seven-day revenue."""
    orders = orders_upstream(spark, data_dir).where(F.col("order_date").isNotNull())
    plain = metrics.daily_sum(orders, "order_date", "amount", out="plain")
    widened = metrics.fanned_trailing_sum(orders, "order_date", "amount", 6, out="widened")
    both = plain.join(widened, "order_date")
    return both.where(~F.col("plain").eqNullSafe(F.col("widened"))).select(
        "order_date",
        "plain",
        "widened",
        (F.col("widened") - F.col("plain")).cast("decimal(18,2)").alias("gap"),
    )


PLAIN_VS_WIDENED_REVENUE_GAP_SQL = """
WITH d AS (SELECT order_date, sum(amount) AS s FROM raw_orders
           WHERE order_date IS NOT NULL GROUP BY 1),
w AS (SELECT a.order_date, CAST(a.s AS DECIMAL(18,2)) AS plain,
             CAST(sum(b.s) AS DECIMAL(18,2)) AS widened
      FROM d a JOIN d b ON b.order_date BETWEEN a.order_date - 6 AND a.order_date
      GROUP BY a.order_date, a.s)
SELECT order_date, plain, widened, CAST(widened - plain AS DECIMAL(18,2)) AS gap
FROM w WHERE plain IS DISTINCT FROM widened
"""


def output_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day revenue over raw orders against the same over de-duplicated orders."""
    raw = _orders(spark, data_dir)
    shape = [F.col("id").alias("order_id"), "order_date", "customer_id", "amount"]
    start, end = dt.date(2025, 12, 29), SPAN[1]
    left = trailing_revenue(raw.select(*shape), start, end)
    right = trailing_revenue(raw.distinct().select(*shape), start, end)
    out = reconcile(left, right, ["order_date"], "revenue_7d")
    return out.select(
        "order_date", "left_value", "right_value", F.col("gap").cast("decimal(18,2)").alias("gap"), "side"
    )


OUTPUT_RECONCILIATION_SQL = """
WITH l AS (
  SELECT a.order_date, CAST(sum(b.s) AS DECIMAL(18,2)) AS v
  FROM (SELECT order_date, sum(amount) s FROM raw_orders WHERE order_date IS NOT NULL GROUP BY 1) a
  JOIN (SELECT order_date, sum(amount) s FROM raw_orders WHERE order_date IS NOT NULL GROUP BY 1) b
    ON b.order_date BETWEEN a.order_date - 6 AND a.order_date
  WHERE a.order_date >= DATE '2025-12-29' AND a.order_date < DATE '2026-04-01' GROUP BY 1),
u AS (SELECT DISTINCT * FROM raw_orders),
r AS (
  SELECT a.order_date, CAST(sum(b.s) AS DECIMAL(18,2)) AS v
  FROM (SELECT order_date, sum(amount) s FROM u WHERE order_date IS NOT NULL GROUP BY 1) a
  JOIN (SELECT order_date, sum(amount) s FROM u WHERE order_date IS NOT NULL GROUP BY 1) b
    ON b.order_date BETWEEN a.order_date - 6 AND a.order_date
  WHERE a.order_date >= DATE '2025-12-29' AND a.order_date < DATE '2026-04-01' GROUP BY 1)
SELECT coalesce(l.order_date, r.order_date) AS order_date, l.v AS left_value, r.v AS right_value,
       CAST(l.v - r.v AS DECIMAL(18,2)) AS gap,
       CASE WHEN l.order_date IS NOT NULL AND r.order_date IS NOT NULL THEN 'both'
            WHEN l.order_date IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side
FROM l FULL OUTER JOIN r ON l.order_date = r.order_date
WHERE l.v IS DISTINCT FROM r.v OR l.order_date IS NULL OR r.order_date IS NULL
"""
