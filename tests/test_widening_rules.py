"""How far a widened read reaches, every rule that rejects one, and a worked revenue example."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from windowmart.functions.windows import BACK, FORWARD, Override, Widen, WideningError, batch_window, resolve
from windowmart.jobs import catalog, revenue
from windowmart.sources.sinks import Warehouse

DECLARED = Widen(lookback=6, lookback_unit="day", overrides=(Override("orders", lookback=2),))


@pytest.mark.parametrize(
    "widen,upstream,amount,unit,days",
    [
        (Widen(), None, None, None, 0),
        (DECLARED, None, None, None, 6),
        (DECLARED, "model.shop.orders", None, None, 2),
        (DECLARED, None, 6, None, 6),
        (DECLARED, None, 6, "day", 6),
        (DECLARED, "orders", 2, None, 2),
        (Widen(lookback=1, lookback_unit="week"), None, None, None, 7),
        (Widen(lookahead=1), None, None, None, 0),
    ],
)
def test_days_back(widen, upstream, amount, unit, days):
    assert resolve(widen, upstream, BACK, amount, unit) == days


def test_undeclared_amount_warns():
    with pytest.warns(UserWarning, match="declares none"):
        assert resolve(Widen(), None, FORWARD, 2, "week") == 14


@pytest.mark.parametrize(
    "widen,amount,unit,message",
    [
        (DECLARED, None, "day", "without an amount"),
        (Widen(lookahead=1), 3, None, "does not set this direction"),
        (DECLARED, 5, None, "differs from the declared"),
        (DECLARED, 6, "week", "differs from the declared"),
        (Widen(lookback=1, lookback_unit="week"), 7, None, "differs from the declared"),
        (Widen(lookback=-1), None, None, "negative"),
        (Widen(lookback=1, lookback_unit="month"), None, None, "not one of"),
    ],
)
def test_rejected_reads(widen, amount, unit, message):
    with pytest.raises(WideningError, match=message):
        resolve(widen, None, BACK, amount, unit)


def test_trailing_revenue_of_single_orders(spark):
    amounts = {1: "10.00", 3: "20.00", 5: "15.00", 7: "30.00", 9: "12.50", 10: "18.00"}
    orders = spark.createDataFrame(
        [(dt.date(2026, 1, day), Decimal(amount)) for day, amount in amounts.items()],
        "order_date date, amount decimal(18,2)",
    )
    start, end = dt.date(2026, 1, 10), dt.date(2026, 1, 11)
    window = batch_window(start, end, Widen(lookback=6, lookahead=0))
    assert (window.lo, window.hi) == (dt.date(2026, 1, 4), end)
    assert [tuple(r) for r in revenue.trailing_revenue(orders, start, end).collect()] == [(start, Decimal("75.50"))]
    every = revenue.trailing_revenue(orders, dt.date(2026, 1, 1), end).orderBy("order_date").collect()
    assert [str(r[1]) for r in every] == ["10.00", "30.00", "45.00", "75.00", "77.50", "75.50"]


def test_change_gate_fails_in_check_mode_and_leaves_its_report(spark, sf_small):
    wh = Warehouse.fresh(spark, "gate")
    with pytest.raises(catalog.GateFailed):
        catalog.change_gate(spark, sf_small, wh, "check")
    assert wh.read("findings").where("severity = 'error'").count() > 0
    assert not wh.read("change_summary").first()["passes"]
