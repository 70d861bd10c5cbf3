"""Batches of any length and any order leave the same tables, and the run log says what ran."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import multiset
from windowmart.jobs import chains
from windowmart.plans import runner
from windowmart.plans.chains import activity_and_revenue_chain, device_chain_as_described, weekly_device_chain
from windowmart.sources.sinks import Warehouse, day_span
from windowmart.sources.tables import read_table

D = dt.date
WEEK = dt.timedelta(days=7)


def _rows(df):
    return multiset(tuple(r) for r in df.collect())


def _log(wh):
    return [
        (r["name"], r["layer"], r["event_time_start"], r["event_time_end"], r["batches"])
        for r in runner.read_log(wh).orderBy("logged_at").collect()
    ]


def test_weeks_in_any_order_and_twice_equal_one_run(spark, odd):
    raw = read_table(spark, odd, "raw_events")
    chain = weekly_device_chain(raw)
    wh = Warehouse.fresh(spark, "weeks")
    for upstream in chain.models[:-1]:
        runner.run_range(chain, wh, upstream.name, D(2026, 1, 1), D(2026, 4, 7))
    mondays = [D(2025, 12, 29) + k * WEEK for k in range(14)]
    for monday in [*mondays[::-2], *mondays[::-1][1::2], mondays[3]]:
        entry = runner.run_range(chain, wh, "device_weekly_avg", monday, monday + WEEK)
        assert (entry.batches, entry.event_time_end - entry.event_time_start) == (1, WEEK)
    assert _rows(wh.read("device_weekly_avg").drop("batch_date")) == _rows(chains.weekly_batch_run(spark, odd))


def test_one_day_of_a_week_rebuilds_the_whole_week(spark, odd):
    chain = weekly_device_chain(read_table(spark, odd, "raw_events"))
    wh = Warehouse.fresh(spark, "weeks")
    for upstream in chain.models[:-1]:
        runner.run_range(chain, wh, upstream.name, D(2026, 1, 1), D(2026, 2, 1))
    entry = runner.build_days(chain, wh, "device_weekly_avg", [D(2026, 1, 14), D(2026, 1, 25)])
    assert (entry.event_time_start, entry.event_time_end, entry.batches) == (D(2026, 1, 12), D(2026, 1, 26), 2)


def test_two_upstreams_day_by_day_equal_one_run(spark, odd):
    chain = activity_and_revenue_chain(read_table(spark, odd, "raw_events"), read_table(spark, odd, "raw_orders"))
    span = (D(2026, 1, 1), D(2026, 1, 21))
    at_once, by_day = Warehouse.fresh(spark, "once"), Warehouse.fresh(spark, "days")
    runner.build_all(chain, at_once, *span)
    runner.build_all(chain, at_once, *span)
    for upstream in ("orders_daily", "events_daily"):
        runner.run_range(chain, by_day, upstream, *span)
    for day in day_span(*span)[::-1]:
        runner.run_range(chain, by_day, "activity_and_revenue", day, day + dt.timedelta(days=1))
    stored = _rows(at_once.read("activity_and_revenue"))
    assert stored and stored == _rows(by_day.read("activity_and_revenue"))
    assert [entry[:2] for entry in _log(at_once)[:3]] == [("events_daily", 1), ("orders_daily", 1), ("activity_and_revenue", 2)]


@pytest.mark.parametrize(
    "run,expected",
    [
        (
            lambda c, w: runner.backfill(c, w, "device_smoothed_lookahead", D(2026, 1, 10), D(2026, 1, 11)),
            [(D(2026, 1, 2), D(2026, 1, 12), 10), (D(2026, 1, 4), D(2026, 1, 12), 8), (D(2026, 1, 10), D(2026, 1, 11), 1)],
        ),
        (
            lambda c, w: runner.refresh_forward(c, w, "events_daily", D(2026, 1, 10), D(2026, 1, 11)),
            [(D(2026, 1, 10), D(2026, 1, 11), 1), (D(2026, 1, 8), D(2026, 1, 11), 3), (D(2026, 1, 2), D(2026, 1, 12), 10)],
        ),
    ],
    ids=["backfill", "cascade"],
)
def test_ranges_and_batches_of_each_tier(spark, odd, run, expected):
    chain = device_chain_as_described(read_table(spark, odd, "raw_events"))
    wh = Warehouse.fresh(spark, "tiers")
    runner.build_all(chain, wh, D(2026, 1, 1), D(2026, 1, 21))
    run(chain, wh)
    assert [(start, end, batches) for _, _, start, end, batches in _log(wh)[-3:]] == expected


def test_repair_reads_no_raw_file_after_the_first_build(spark, odd, monkeypatch):
    read = []
    whole = chains._events

    def counted(spark, data_dir):
        read.append(data_dir)
        return whole(spark, data_dir)

    monkeypatch.setattr(chains, "_events", counted)
    chains.late_data_repair(spark, odd)
    assert len(read) == 1


def test_resume_builds_failed_days_and_their_readers_only(spark, odd):
    chain = device_chain_as_described(read_table(spark, odd, "raw_events"))
    whole, wh = Warehouse.fresh(spark, "whole"), Warehouse.fresh(spark, "resumed")
    span = (D(2026, 1, 1), D(2026, 1, 21))
    runner.build_all(chain, whole, *span)

    def lost_once(chain, wh, name, days):
        if name == "events_daily" and D(2026, 1, 9) in days:
            raise OSError("made-up loss of a worker")
        return runner.build_days(chain, wh, name, days)

    for model in chain.models:
        runner.run_batches(chain, wh, model.name, day_span(*span), 1, lost_once)
    failed = wh.read(runner.BATCH_LOG).where("status = 'error'").collect()
    assert [(r["name"], r["day"]) for r in failed] == [("events_daily", D(2026, 1, 9))]
    built = runner.resume(chain, wh, 2)
    assert {name: (min(days), max(days), len(days)) for name, days in built.items()} == {
        "events_daily": (D(2026, 1, 9), D(2026, 1, 9), 1),
        "device_trailing_3d_count": (D(2026, 1, 9), D(2026, 1, 11), 3),
        "device_smoothed_lookahead": (D(2026, 1, 8), D(2026, 1, 17), 10),
    }
    for model in chain.models:
        assert _rows(wh.read(model.name)) == _rows(whole.read(model.name))
    assert not any(runner.resume(chain, wh, 3).values())


def test_second_build_leaves_the_same_tables(spark, odd):
    chain = device_chain_as_described(read_table(spark, odd, "raw_events"))
    wh = Warehouse.fresh(spark, "again")
    stored = []
    for _ in range(2):
        runner.build_all(chain, wh, D(2026, 1, 1), D(2026, 2, 1))
        stored.append([_rows(wh.read(m.name)) for m in chain.models])
    assert stored[0] == stored[1]
