"""Batch windows and how a read of an upstream widens beyond them.

A batch covers the half-open range ``[start, end)`` of whole days. A model
may declare a lookback and a lookahead, each with a unit, and per-upstream
overrides of the amounts; a call site may also name amounts. The rules
below decide the effective number of days in each direction, and the
bounds become two typed literals in a filter so that Catalyst pushes them
into the Parquet scan and prunes day partitions.
"""

from __future__ import annotations

import datetime as dt
import warnings
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted widening units and their length in days.
UNIT_DAYS = {"day": 1, "week": 7}

BACK = "lookback"
FORWARD = "lookahead"


class WideningError(ValueError):
    """A widened read that the declared and call-site amounts do not allow."""


@dataclass(frozen=True)
class Override:
    """Amounts that replace the model's for one upstream, by its short name."""

    upstream: str
    lookback: int | None = None
    lookahead: int | None = None


@dataclass(frozen=True)
class Widen:
    """A model's declared windowing block."""

    lookback: int | None = None
    lookahead: int | None = None
    lookback_unit: str | None = None
    lookahead_unit: str | None = None
    overrides: tuple[Override, ...] = field(default_factory=tuple)

    @property
    def declared(self) -> bool:
        return any(
            v is not None
            for v in (self.lookback, self.lookahead, self.lookback_unit, self.lookahead_unit)
        ) or bool(self.overrides)

    def amount(self, upstream: str | None, direction: str) -> int | None:
        """The upstream's override, else the model's amount; None if neither."""
        for o in self.overrides:
            if o.upstream == short_name(upstream) and getattr(o, direction) is not None:
                return getattr(o, direction)
        return getattr(self, direction)

    def unit(self, direction: str) -> str | None:
        return getattr(self, f"{direction}_unit")


NO_WIDEN = Widen()


def short_name(node: str | None) -> str | None:
    """Last dotted part of a node id: ``model.shop.orders`` gives ``orders``."""
    return None if node is None else node.rsplit(".", 1)[-1]


def unit_days(unit: str | None) -> int:
    """Length of a unit in days; a missing unit means days."""
    key = "day" if unit is None else unit
    if key not in UNIT_DAYS:
        raise WideningError(f"unit {unit!r} is not one of {sorted(UNIT_DAYS)}")
    return UNIT_DAYS[key]


def resolve(
    widen: Widen,
    upstream: str | None,
    direction: str,
    amount: int | None = None,
    unit: str | None = None,
) -> int:
    """Effective days one read widens in one direction.

    Each direction resolves on its own:

    * a call-site unit without an amount is an error;
    * with no declared block, a call-site amount is used (unit default
      ``day``) with a warning, and no amount means 0;
    * with a declared block and no call-site amount, the upstream's
      override applies, else the model's amount, else 0, in the model's unit;
    * with a declared block and a call-site amount, the block must set that
      direction, the amounts must be equal before unit conversion and a
      given unit must equal the declared one.

    Negative amounts and units other than ``day`` and ``week`` are errors.
    """
    if direction not in (BACK, FORWARD):
        raise ValueError(f"direction must be {BACK!r} or {FORWARD!r}")
    if unit is not None and amount is None:
        raise WideningError(f"{direction}: a unit was given without an amount")
    if not widen.declared:
        if amount is None:
            return 0
        warnings.warn(
            f"{direction} of {amount} given at the call site, but the model declares none",
            stacklevel=2,
        )
        return _days(amount, unit, direction)
    effective = widen.amount(upstream, direction)
    declared_unit = widen.unit(direction)
    if amount is None:
        return _days(effective or 0, declared_unit, direction)
    if effective is None:
        raise WideningError(f"{direction}: the declared block does not set this direction")
    if amount != effective:
        raise WideningError(
            f"{direction}: call-site amount {amount} differs from the declared {effective}"
        )
    if unit is not None and unit != (declared_unit or "day"):
        raise WideningError(
            f"{direction}: call-site unit {unit!r} differs from the declared {declared_unit!r}"
        )
    return _days(effective, declared_unit, direction)


def _days(amount: int, unit: str | None, direction: str) -> int:
    if amount < 0:
        raise WideningError(f"{direction}: negative amount {amount}")
    return amount * unit_days(unit)


@dataclass(frozen=True)
class Window:
    """A batch ``[start, end)`` widened to ``[lo, hi)``."""

    start: dt.date
    end: dt.date
    back_days: int = 0
    forward_days: int = 0

    @property
    def lo(self) -> dt.date:
        return self.start - dt.timedelta(days=self.back_days)

    @property
    def hi(self) -> dt.date:
        return self.end + dt.timedelta(days=self.forward_days)


def batch_window(
    start: dt.date,
    end: dt.date,
    widen: Widen = NO_WIDEN,
    upstream: str | None = None,
    back: int | None = None,
    forward: int | None = None,
    back_unit: str | None = None,
    forward_unit: str | None = None,
) -> Window:
    """Resolve both directions and return the widened window of one batch."""
    check_midnight_range(start, end)
    return Window(
        start,
        end,
        resolve(widen, upstream, BACK, back, back_unit),
        resolve(widen, upstream, FORWARD, forward, forward_unit),
    )


def check_midnight_range(start: dt.date, end: dt.date) -> None:
    """Ranges are whole days: plain dates (midnight) with start <= end."""
    for bound in (start, end):
        if isinstance(bound, dt.datetime) or not isinstance(bound, dt.date):
            raise ValueError(f"range bounds must be dates at midnight, got {bound!r}")
    if end < start:
        raise ValueError(f"range end {end} is before its start {start}")


def bound_literals(window: Window) -> tuple[Column, Column]:
    """The widened bounds as ``TIMESTAMP_NTZ`` columns at midnight.

    These are the two expressions a hand-written predicate or join
    condition uses; they are constant-folded before the scan. They are cast
    from dates, so no time zone of the machine or the session shifts them.
    """
    start = F.lit(window.start).cast(T.TimestampNTZType())
    end = F.lit(window.end).cast(T.TimestampNTZType())
    lo = start - F.make_dt_interval(F.lit(window.back_days))
    hi = end + F.make_dt_interval(F.lit(window.forward_days))
    return lo, hi


def in_window(df: DataFrame, event_time: str, lo: dt.date, hi: dt.date, day: str | None = None) -> Column:
    """Predicate ``lo <= event_time < hi`` typed for the column.

    For a timestamp column the bounds are midnight ``TIMESTAMP_NTZ``
    literals, so 00:00:00 belongs to its day and the last microsecond
    before midnight to the day before. When the input carries a day
    partition column the same range on it is added, which prunes whole
    partitions before any file is opened.
    """
    if event_time not in df.columns:
        raise WideningError(f"upstream has no event-time column {event_time!r}")
    kind = df.schema[event_time].dataType
    if isinstance(kind, T.DateType):
        cond = (F.col(event_time) >= F.lit(lo)) & (F.col(event_time) < F.lit(hi))
    elif isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        lo_ts = F.lit(lo).cast(kind)
        hi_ts = F.lit(hi).cast(kind)
        cond = (F.col(event_time) >= lo_ts) & (F.col(event_time) < hi_ts)
    else:
        raise WideningError(f"event-time column {event_time!r} is {kind}, not a date or timestamp")
    if day is not None and day in df.columns and day != event_time:
        cond = cond & (F.col(day) >= F.lit(lo)) & (F.col(day) < F.lit(hi))
    return cond


def read_window(
    df: DataFrame,
    event_time: str,
    window: Window | None,
    day: str | None = "batch_date",
) -> DataFrame:
    """Rows of an upstream inside a (possibly widened) batch window.

    With no window (no batch is running) the read is unfiltered.
    """
    if window is None:
        return df
    return df.where(in_window(df, event_time, window.lo, window.hi, day))
