"""Merging the parts that a stream lands: readers see every row once, at any moment."""

from __future__ import annotations

import pytest

from windowmart.plans.chains import Chain, device_chain_as_written
from windowmart.sources.sinks import Warehouse
from windowmart.sources.tables import read_table
from windowmart.streaming import parts, refresh

TABLE = "events_daily"


@pytest.fixture
def landing(spark, odd):
    """Land slices of the events as micro-batches of two streams; return a landing step and the expected rows."""
    raw = read_table(spark, odd, "raw_events")
    whole = device_chain_as_written(raw)
    chain = Chain(whole.models[:1], whole.sources)
    wh = Warehouse.fresh(spark, "parts")

    def land(stream: str, batch: int) -> None:
        place = batch * 2 + (stream == "b")
        refresh.land_batch(chain, wh, raw.where(f"pmod(event_id, 8) = {place}"), stream, batch)

    def expected(places: int) -> int:
        return raw.where(f"event_at >= '2026-01-01' and pmod(event_id, 8) < {places}").count()

    return wh, land, expected


def _parts(wh) -> tuple[int, int]:
    """Days with rows, and the parts that readers see."""
    seen = wh.read(TABLE).select("batch_date", parts.PART).distinct()
    return seen.select("batch_date").distinct().count(), seen.count()


def test_merges_leave_one_part_per_day_and_ignore_replays(landing):
    wh, land, expected = landing
    for batch in (0, 1):
        for stream in "ab":
            land(stream, batch)
    assert _parts(wh)[0] < _parts(wh)[1]
    # The last batch of stream b is not finished and keeps its parts.
    assert parts.merge_parts(wh, TABLE, {"a": 1, "b": 0})
    assert wh.read(TABLE).count() == expected(4) > 0
    land("a", 1)
    land("b", 1)
    assert wh.read(TABLE).count() == expected(4)
    land("a", 2)
    land("b", 2)
    parts.merge_parts(wh, TABLE, {"a": 2, "b": 2})
    days, seen = _parts(wh)
    assert days == seen
    assert wh.read(TABLE).count() == expected(6)
    # Nothing new: nothing is rewritten, and the parts replaced before are gone.
    assert parts.merge_parts(wh, TABLE, {}) == []
    assert wh.read(parts.stored_name(TABLE)).count() == wh.read(TABLE).count() == expected(6)


def test_merge_cut_short_before_the_switch_changes_nothing(landing, monkeypatch):
    wh, land, expected = landing
    land("a", 0)
    land("b", 0)
    parts.merge_parts(wh, TABLE, {"a": 0})
    land("a", 1)
    before = _parts(wh)

    def lost(*_):
        raise RuntimeError("the driver is lost")

    with monkeypatch.context() as patch:
        patch.setattr(parts, "_show", lost)
        with pytest.raises(RuntimeError):
            parts.merge_parts(wh, TABLE, {"a": 1, "b": 0})
    assert wh.read(parts.stored_name(TABLE)).count() > expected(3) == wh.read(TABLE).count()
    assert _parts(wh) == before
    parts.merge_parts(wh, TABLE, {"a": 1, "b": 0})
    assert wh.read(TABLE).count() == expected(3)
    assert len(set(_parts(wh))) == 1
