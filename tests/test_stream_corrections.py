"""Events and their fixes as two streams: the tables follow from what has arrived, in whatever order."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from windowmart.operators.corrections import corrected_events
from windowmart.plans import runner
from windowmart.plans.chains import device_chain_as_described
from windowmart.session import session_conf
from windowmart.sources.sinks import Warehouse
from windowmart.sources.tables import EVENT_FIXES, RAW_EVENTS
from windowmart.streaming import refresh
from windowmart.streaming.corrections import CorrectedRefresh


def _at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 1, 1, hour) + dt.timedelta(days=day - 1)


# Micro-batches made up for this test.
EVENTS = [
    # Ids 1 and 2 repeat; 3 has no time; 4 lies before the first day; 9 has no device.
    [(1, 1, "a"), (1, 1, "a"), (2, 2, "a"), (2, 3, "a"), (3, None, "a"), (4, 0, "b"), (9, 2, None)],
    # Some of these arrive after their fix.
    [(2, 2, "a"), (5, 3, "b"), (6, 3, "b"), (7, 4, "a")],
]
FIXES = [
    # Id 2 moves to day 4; 5 goes; 8 was never seen; 4 moves behind the first day.
    [(1, 2, "upsert", 4, "b", 5), (2, 5, "delete", None, None, 5), (3, 8, "upsert", 1, "c", 5), (4, 4, "upsert", 2, "b", 5)],
    # An older fix of 2 changes nothing; of two equal times the larger id decides; 7 loses its time.
    [(5, 2, "upsert", 1, "a", 4), (6, 6, "delete", None, None, 6), (7, 6, "upsert", 3, "a", 6), (8, 7, "upsert", None, "a", 6)],
]


def _events(spark, rows):
    found = [(i, None if d is None else _at(d), dev, "view", None, _at(9)) for i, d, dev in rows]
    return spark.createDataFrame(found, RAW_EVENTS).coalesce(1)


def _fixes(spark, rows):
    found = [(f, i, op, None if d is None else _at(d), dev, None if op == "delete" else "view", _at(at)) for f, i, op, d, dev, at in rows]
    return spark.createDataFrame(found, EVENT_FIXES).coalesce(1)


def _expected(events: list, fixes: list) -> tuple[Counter, dict]:
    """The corrected events of each day, and the smoothed count of each device and day, in plain Python."""
    latest: dict = {}
    for fix in sorted(fixes, key=lambda f: (f[5], f[0])):
        latest[fix[1]] = fix
    rows = [(i, d, dev) for i, d, dev in events if i not in latest]
    rows += [(i, d, dev) for _, i, op, d, dev, _ in latest.values() if op == "upsert"]
    rows = [r for r in rows if r[1] is not None and r[1] >= 1]
    daily = Counter((dev, d) for _, d, dev in rows)
    trailing = {(dev, d): sum(daily[dev, d - k] for k in range(3)) for dev, d in daily}
    smooth = {}
    for dev, d in trailing:
        near = [trailing[dev, k] for k in range(d - 6, d + 2) if (dev, k) in trailing]
        smooth[dev, d] = sum(near) / len(near)
    return Counter(rows), smooth


def _assert_right(wh, events: list, fixes: list) -> None:
    landed, smooth = _expected(events, fixes)
    first = dt.date(2025, 12, 31)
    stored = wh.read("events_daily").select("event_id", "batch_date", "device_id").collect()
    assert Counter((i, (d - first).days, dev) for i, d, dev in stored) == landed
    average = wh.read("device_smoothed_lookahead").select("device_id", "activity_date", "event_count_7d_avg").collect()
    assert {(dev, (d - first).days): v for dev, d, v in average} == pytest.approx(smooth)
    assert len(average) == len(smooth)


@pytest.mark.parametrize("order", ["e0 f0 e1 f1 f0", "f1 f0 e1 e0 e1"])
def test_any_order_and_replays_give_the_same_tables(spark, order):
    wh = Warehouse.fresh(spark, "fixed")
    refreshed = CorrectedRefresh(device_chain_as_described(_events(spark, [])), wh)
    seen: dict[str, list] = {}
    for step in order.split():
        k = int(step[1])
        if step[0] == "e":
            refreshed.take_events(_events(spark, EVENTS[k]), "events", k)
        else:
            refreshed.take_fixes(_fixes(spark, FIXES[k]), "fixes", k)
        seen[step] = EVENTS[k] if step[0] == "e" else FIXES[k]
    _assert_right(wh, [r for s in seen if s[0] == "e" for r in seen[s]], [r for s in seen if s[0] == "f" for r in seen[s]])


def test_both_streams_at_once(spark, tmp_path):
    _events(spark, EVENTS[0] + EVENTS[1]).write.parquet(f"{tmp_path}/events")
    _fixes(spark, FIXES[0] + FIXES[1]).write.parquet(f"{tmp_path}/fixes")
    events = refresh.parquet_stream(spark, f"{tmp_path}/events", RAW_EVENTS)
    fixes = refresh.parquet_stream(spark, f"{tmp_path}/fixes", EVENT_FIXES)
    wh = Warehouse.fresh(spark, "fixed")
    refreshed = CorrectedRefresh(device_chain_as_described(events), wh)
    queries = [
        refreshed.start_events(events, f"{tmp_path}/checkpoint_events"),
        refreshed.start_fixes(fixes, f"{tmp_path}/checkpoint_fixes"),
    ]
    for query in queries:
        query.awaitTermination()
        assert query.exception() is None
    _assert_right(wh, EVENTS[0] + EVENTS[1], FIXES[0] + FIXES[1])


def test_a_batch_cut_short_is_done_again_and_a_finished_one_is_not(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "fixed")
    refreshed = CorrectedRefresh(device_chain_as_described(_events(spark, [])), wh)
    refreshed.take_events(_events(spark, EVENTS[0]), "events", 0)
    with monkeypatch.context() as broken:
        broken.setattr(runner, "repair_downstream", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refreshed.take_fixes(_fixes(spark, FIXES[0]), "fixes", 0)
    assert refreshed.take_fixes(_fixes(spark, FIXES[0]), "fixes", 0)
    _assert_right(wh, EVENTS[0], FIXES[0])
    assert refreshed.take_fixes(_fixes(spark, FIXES[0]), "fixes", 0) == []


def test_events_without_a_fix_are_not_shuffled(spark):
    day = F.timestamp_seconds(F.lit(1_767_268_800))
    events = spark.range(0, 8_000, 1, 8).select(
        F.col("id").alias("event_id"), day.alias("event_at"), F.lit("a").alias("device_id"), F.lit("view").alias("event_type")
    )
    fixes = _fixes(spark, [(k, 100 * k, "delete", None, None, 5) for k in range(80)])
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = corrected_events(events, fixes).select("event_id", F.spark_partition_id()).collect()
    assert sorted(i for i, _ in rows) == [i for i in range(8_000) if i % 100]
    moved = [i for i, part in rows if part != i // 1_000]
    assert len(moved) < 80
