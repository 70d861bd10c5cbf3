"""Chains of day-batched models.

A :class:`Model` names its inputs, how to build its rows from them, the
event-time column it reads on each input, its declared widening and the
first day it may hold (``begin``). A :class:`Chain` is a list of models in
dependency order plus the raw sources its entry model reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowmart.functions.windows import BACK, FORWARD, NO_WIDEN, Override, Widen, resolve
from windowmart.operators import metrics

DAY = "batch_date"

Build = Callable[[Mapping[str, DataFrame], Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Model:
    """One day-partitioned table of a chain.

    ``build`` receives each input already cut to the rows it may read, and
    a list of extra grouping keys to carry through every aggregate and
    window; it returns the stored columns plus ``batch_date``.

    ``range_exact`` says that an output day depends only on input days
    inside its declared window, so a whole range can be computed at once
    and clipped. Models whose result depends on how rows are batched (a
    row-count frame) set it to False and are evaluated per batch.

    ``batch_days`` is the length of a batch: 1, or 7 for weeks that start on
    Monday. All days of a batch share one widened window.
    """

    name: str
    inputs: tuple[str, ...]
    build: Build
    columns: tuple[str, ...]
    event_time: Mapping[str, str]
    widen: Widen = NO_WIDEN
    begin: dt.date | None = None
    range_exact: bool = True
    batch_days: int = 1

    def back(self, upstream: str) -> int:
        return resolve(self.widen, upstream, BACK)

    def ahead(self, upstream: str) -> int:
        return resolve(self.widen, upstream, FORWARD)


@dataclass(frozen=True)
class Chain:
    models: tuple[Model, ...]
    sources: Mapping[str, DataFrame] = field(default_factory=dict)

    def model(self, name: str) -> Model:
        for m in self.models:
            if m.name == name:
                return m
        raise KeyError(f"no model {name!r} in the chain")

    def layer(self, name: str) -> int:
        """One for a model that reads raw sources only, else one more than its highest input."""
        return 1 + max((self.layer(i) for i in self.model(name).inputs if i not in self.sources), default=0)

    def with_source(self, name: str, df: DataFrame) -> Chain:
        return replace(self, sources={**self.sources, name: df})

    def ancestors(self, name: str) -> list[str]:
        """The model and every model it reads, directly or not, in build order."""
        needed = {name}
        for m in reversed(self.models):
            if m.name in needed:
                needed.update(i for i in m.inputs if i not in self.sources)
        return [m.name for m in self.models if m.name in needed]

    def downstream(self, name: str) -> list[str]:
        """The model and every model that reads it, in build order."""
        reached = {name}
        for m in self.models:
            if any(i in reached for i in m.inputs):
                reached.add(m.name)
        return [m.name for m in self.models if m.name in reached]


BEGIN = dt.date(2026, 1, 1)
EVENT_COLUMNS = ("event_id", "event_at", "device_id", "event_type")
COUNT_COLUMNS = ("device_id", "activity_date", "event_count")
AVG_COLUMNS = ("device_id", "activity_date", "event_count_7d_avg")


def _land_events(inputs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    raw = inputs["raw_events"]
    return raw.select(*keys, *EVENT_COLUMNS, F.to_date("event_at").alias(DAY))


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.col("activity_date"))


def _daily_count(inputs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    return _with_day(metrics.daily_count(inputs["events_daily"], ["device_id"], "event_at", extra_keys=keys))


def _trailing_3d(inputs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    daily = metrics.daily_count(inputs["events_daily"], ["device_id"], "event_at", extra_keys=keys)
    return _with_day(metrics.trailing_sum(daily, ["device_id"], "event_count", 2, extra_keys=keys))


def _seven_rows(inputs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    daily = inputs["device_daily_count"]
    return _with_day(metrics.moving_rows_mean(daily, ["device_id"], "event_count", 6, extra_keys=keys))


def _smoothed(inputs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    trailing = inputs["device_trailing_3d_count"]
    return _with_day(metrics.trailing_mean(trailing, ["device_id"], "event_count", 6, 1, extra_keys=keys))


EVENTS_DAILY = Model(
    "events_daily",
    ("raw_events",),
    _land_events,
    EVENT_COLUMNS,
    {"raw_events": "event_at"},
    begin=BEGIN,
)


def device_chain_as_written(raw_events: DataFrame) -> Chain:
    """Land events, count per device and day, then the seven-row average.

    Both downstream reads are plain, so every batch sees only its own day.
    """
    return Chain(
        (
            EVENTS_DAILY,
            Model(
                "device_daily_count",
                ("events_daily",),
                _daily_count,
                COUNT_COLUMNS,
                {"events_daily": "event_at"},
                begin=BEGIN,
            ),
            Model(
                "device_moving_avg_rows",
                ("device_daily_count",),
                _seven_rows,
                AVG_COLUMNS,
                {"device_daily_count": "activity_date"},
                begin=BEGIN,
                range_exact=False,
            ),
        ),
        {"raw_events": raw_events},
    )


def device_chain_as_described(raw_events: DataFrame) -> Chain:
    """Land events, trailing three-day count, then the smoothed average one day ahead."""
    return Chain(
        (
            EVENTS_DAILY,
            Model(
                "device_trailing_3d_count",
                ("events_daily",),
                _trailing_3d,
                COUNT_COLUMNS,
                {"events_daily": "event_at"},
                Widen(lookback=2, lookahead=0),
                begin=BEGIN,
            ),
            Model(
                "device_smoothed_lookahead",
                ("device_trailing_3d_count",),
                _smoothed,
                AVG_COLUMNS,
                {"device_trailing_3d_count": "activity_date"},
                Widen(lookback=6, lookahead=1),
                begin=BEGIN,
            ),
        ),
        {"raw_events": raw_events},
    )


def weekly_device_chain(raw_events: DataFrame) -> Chain:
    """Land events, count per device and day, then the seven-row average in week batches.

    A week reads its upstream from six days before to one day behind it, so
    an average never counts rows outside that window, even if fewer than
    seven are left.
    """
    upstream = device_chain_as_written(raw_events)
    weekly = Model(
        "device_weekly_avg",
        ("device_daily_count",),
        _seven_rows,
        AVG_COLUMNS,
        {"device_daily_count": "activity_date"},
        Widen(lookback=6, lookahead=1),
        range_exact=False,
        batch_days=7,
    )
    return Chain((*upstream.models[:2], weekly), upstream.sources)


ORDER_COLUMNS = ("order_id", "order_date", "customer_id", "amount")


def _land_orders(inputs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    raw = inputs["raw_orders"]
    return raw.select(
        *keys,
        F.col("id").alias("order_id"),
        "order_date",
        "customer_id",
        "amount",
        F.col("order_date").alias(DAY),
    )


def _rolling_revenue(inputs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    landed = inputs["orders_daily"]
    rolled = metrics.fanned_trailing_sum(landed, "order_date", "amount", 6, keys=list(keys))
    return rolled.withColumn(DAY, F.col("order_date"))


ORDERS_DAILY = Model(
    "orders_daily",
    ("raw_orders",),
    _land_orders,
    ORDER_COLUMNS,
    {"raw_orders": "order_date"},
    begin=BEGIN,
)


def revenue_chain(raw_orders: DataFrame) -> Chain:
    """Land orders by day, then seven-day trailing revenue read six days back."""
    return Chain(
        (
            ORDERS_DAILY,
            Model(
                "rolling_7d_revenue",
                ("orders_daily",),
                _rolling_revenue,
                ("order_date", "revenue_7d"),
                {"orders_daily": "order_date"},
                Widen(lookback=6, lookahead=0),
                begin=BEGIN,
            ),
        ),
        {"raw_orders": raw_orders},
    )


TRAILING_COLUMNS = ("activity_date", "events_3d", "revenue_7d")


def _trailing_activity_and_revenue(inputs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    events = inputs["events_daily"].groupBy(*keys, DAY).agg(F.count(F.lit(1)).alias("events_3d"))
    revenue = inputs["orders_daily"].groupBy(*keys, DAY).agg(F.sum("amount").alias("revenue_7d"))
    both = metrics.trailing_side_by_side([(events, "events_3d", 2), (revenue, "revenue_7d", 6)], DAY, keys)
    return both.select(
        *keys,
        F.col(DAY).alias("activity_date"),
        F.coalesce("events_3d", F.lit(0)).alias("events_3d"),
        F.col("revenue_7d").cast("decimal(18,2)").alias("revenue_7d"),
        DAY,
    )


def activity_and_revenue_chain(raw_events: DataFrame, raw_orders: DataFrame) -> Chain:
    """Land events and orders, then one daily table that reads both.

    It reads orders six days back and, by an override, events only two.
    """
    both = Model(
        "activity_and_revenue",
        ("events_daily", "orders_daily"),
        _trailing_activity_and_revenue,
        TRAILING_COLUMNS,
        {"events_daily": "event_at", "orders_daily": "order_date"},
        Widen(lookback=6, lookahead=0, overrides=(Override("events_daily", lookback=2),)),
        begin=BEGIN,
    )
    return Chain((EVENTS_DAILY, ORDERS_DAILY, both), {"raw_events": raw_events, "raw_orders": raw_orders})
