"""Keep a chain of day tables right while events and their corrections both arrive as streams.

Each micro-batch of either stream is landed as it came, in parts of its own
(see ``parts``): events in ``events_landed`` by event day, fixes in
``fixes_landed`` by the day they were made. The chain's entry table is then
rebuilt for the days that the batch touches, from the landed rows of these days
and the latest fix of every event id, and after it each later day that reads one
of them.

A day of the entry table thus depends only on what has landed, not on the order
in which it came. An event that arrives after its fix is decided by it, a fix
that arrives after a later one changes nothing. A micro-batch that Spark replays
after it was cut short lands in its own parts again and leaves the same tables;
one whose days were all rebuilt is known by its number and changes nothing. Past
input of the streams is never read again.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowmart.operators.corrections import corrected_events, sift
from windowmart.plans import runner
from windowmart.plans.chains import DAY, Chain
from windowmart.session import fresh_name
from windowmart.sources.sinks import Warehouse
from windowmart.sources.tables import EVENT_FIXES, RAW_EVENTS
from windowmart.streaming import parts, refresh

EVENTS = "events_landed"
FIXES = "fixes_landed"


def _fix_rows(rows: DataFrame, part: str) -> DataFrame:
    made = F.coalesce(F.to_date("fixed_at"), F.lit(dt.date(1970, 1, 1)))
    return rows.select(*EVENT_FIXES.names, made.alias(DAY), F.lit(part).alias(parts.PART))


class CorrectedRefresh:
    """The refresh of one chain from a stream of events and a stream of fixes.

    ``chain`` starts with a model that lands ``raw_events``. Both streams must be
    started from the same object: their micro-batches rebuild the same tables,
    so they take turns.
    """

    def __init__(self, chain: Chain, wh: Warehouse):
        self.chain, self.wh = chain, wh
        self.entry = refresh.entry_model(chain)
        self._landing = Chain((replace(self.entry, name=EVENTS),), chain.sources)
        self._turn = threading.Lock()
        # Either stream may come first, and reads what the other has landed.
        for table, shape in (
            (EVENTS, refresh.entry_rows(self._landing, wh.spark.createDataFrame([], RAW_EVENTS), "")),
            (FIXES, _fix_rows(wh.spark.createDataFrame([], EVENT_FIXES), "")),
        ):
            parts.create_if_absent(wh, table, shape.schema)

    def start_events(self, stream: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        """Start the query that takes up events; ``trigger`` is as for ``refresh.start_query``."""
        return refresh.start_query(stream, checkpoint, self.take_events, **trigger)

    def start_fixes(self, stream: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        """Start the query that takes up fixes, with a checkpoint of its own."""
        return refresh.start_query(stream, checkpoint, self.take_fixes, **trigger)

    def take_events(self, rows: DataFrame, stream_id: str, batch_id: int) -> list[runner.RunLogEntry]:
        """Land one micro-batch of events and rebuild the days it touches."""
        return self._take(EVENTS, stream_id, batch_id, lambda: refresh.land_batch(self._landing, self.wh, rows, stream_id, batch_id))

    def take_fixes(self, rows: DataFrame, stream_id: str, batch_id: int) -> list[runner.RunLogEntry]:
        """Land one micro-batch of fixes and rebuild the days it touches."""

        def land() -> list[dt.date]:
            ids = self._land_fixes(rows, stream_id, batch_id)
            return self._fixed_days(parts.part_name(stream_id, batch_id), *ids)

        return self._take(FIXES, stream_id, batch_id, land)

    def _take(self, table: str, stream_id: str, batch_id: int, land: Callable[[], list[dt.date]]) -> list[runner.RunLogEntry]:
        """Land a micro-batch and rebuild the days that ``land`` returns, unless that was done to the end before."""
        with self._turn:
            if parts.is_taken_up(self.wh, table, stream_id, batch_id):
                return []
            log = self._rebuild(land())
            parts.note_taken_up(self.wh, table, stream_id, batch_id)
            return log

    def _land_fixes(self, rows: DataFrame, stream_id: str, batch_id: int) -> tuple[int | None, int | None]:
        """Store the fixes; return the smallest and the largest event id among them."""
        out = _fix_rows(rows, parts.part_name(stream_id, batch_id))
        seen = Observation(fresh_name("fixes"))
        ends = F.min("event_id").alias("least"), F.max("event_id").alias("most")
        parts.write(self.wh, FIXES, out.hint("rebalance", DAY).observe(seen, *ends))
        return seen.get.get("least"), seen.get.get("most")

    def _fixed_days(self, part: str, least: int | None, most: int | None) -> list[dt.date]:
        """Every day on which an event of the fixes in ``part`` is, was or would have been.

        These are the days of its landed rows and of all its fixes so far. Ids
        rise with time, so the range of ids spares most of the landed files.
        """
        if least is None:
            return []
        near = F.col("event_id").between(least, most)
        events, fixes = self.wh.read(EVENTS).where(near), self.wh.read(FIXES).where(near)
        ids = fixes.where(F.col(parts.PART) == part).select("event_id").distinct()
        _, maybe = sift(events.select("event_id", F.col(DAY).alias("day")), ids)
        places = maybe.unionByName(
            fixes.where("op = 'upsert'").select("event_id", F.to_date("event_at").alias("day"))
        )
        days = places.join(ids, "event_id", "left_semi").where("day is not null").select("day").distinct()
        # At most one row for each calendar day.
        return sorted(r["day"] for r in days.collect())

    def _rebuild(self, touched: list[dt.date]) -> list[runner.RunLogEntry]:
        if self.entry.begin is not None:
            touched = [d for d in touched if d >= self.entry.begin]
        if not touched:
            return []
        landed = self.wh.read(EVENTS).where(F.col(DAY).isin(touched))
        source = corrected_events(landed, self.wh.read(FIXES))
        corrected = self.chain.with_source("raw_events", source)
        # The landed rows lie by day already.
        first = runner.build_days(corrected, self.wh, self.entry.name, touched, gathered=True)
        return [first, *runner.repair_downstream(self.chain, self.wh, self.entry.name, touched)]
