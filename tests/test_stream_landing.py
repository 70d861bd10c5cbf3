"""Streams that land rows in one table, with checkpoints of their own."""

from __future__ import annotations

from windowmart.plans.chains import Chain, device_chain_as_written
from windowmart.sources.sinks import Warehouse
from windowmart.sources.tables import RAW_EVENTS, read_table
from windowmart.streaming import refresh


def test_new_checkpoint_keeps_rows_that_another_stream_landed(spark, sf_small, tmp_path):
    raw = read_table(spark, sf_small, "raw_events")
    wh = Warehouse.fresh(spark, "stream")
    for k in range(2):
        raw.where(f"event_id % 2 = {k}").coalesce(1).write.parquet(f"{tmp_path}/in{k}")
        stream = refresh.parquet_stream(spark, f"{tmp_path}/in{k}", RAW_EVENTS)
        whole = device_chain_as_written(stream)
        chain = Chain(whole.models[:1], whole.sources)
        refresh.start_refresh(chain, wh, stream, f"{tmp_path}/checkpoint{k}").awaitTermination()
    landed = refresh.landed_rows(chain, wh)
    expected = raw.where("event_at >= '2026-01-01' and event_id is not null").select(*landed.columns)
    assert expected.count() > 0
    assert landed.exceptAll(expected).isEmpty() and expected.exceptAll(landed).isEmpty()


def test_replayed_batch_replaces_its_own_rows(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_events")
    whole = device_chain_as_written(raw)
    chain = Chain(whole.models[:1], whole.sources)
    wh = Warehouse.fresh(spark, "stream")
    counts = []
    for stream_id, batch_id in (("a", 0), ("a", 0), ("a", 1), ("b", 0)):
        assert refresh.land_batch(chain, wh, raw, stream_id, batch_id)
        counts.append(refresh.landed_rows(chain, wh).count())
    assert counts == [counts[0], counts[0], 2 * counts[0], 3 * counts[0]]
