"""The parts of a table that a stream lands, and their merge into one part per day.

Every micro-batch stores its rows in partitions of their own, one for each
day it touches, so a table grows by many small parts. Readers do not read
the stored parts directly: they read a view that says which of them count.
A merge writes the finished parts of a day together as one new part, which
no reader sees yet, and then replaces the view. That is one change of the
catalog, so readers switch to all merged days at once, and a merge that is
cut short before it changes nothing for them.

The view remembers up to which micro-batch each stream has been merged. A
merged micro-batch that Spark replays lands behind that line, unseen.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from windowmart.session import fresh_name, session_conf
from windowmart.sources.sinks import DAY, Warehouse

PART = "stream_batch"
MERGED = "merged"
MERGED_TO = "merged_to."
TAKEN_UP = "taken_up."


def part_name(stream_id: str, batch_id: int) -> str:
    return f"{stream_id}_{batch_id}"


def stored_name(table: str) -> str:
    """The table that stores the parts behind the view ``table``."""
    return f"{table}_parts"


def create_if_absent(wh: Warehouse, table: str, schema: StructType) -> None:
    """Create the parts table and the view on it that shows all parts."""
    if wh.exists(table):
        return
    wh.create_table(stored_name(table), schema, DAY, PART)
    wh.create_view(table, f"SELECT * FROM {wh.name(stored_name(table))}")


def write(wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Store ``rows``, replacing only the partitions of their own days and parts."""
    stored = wh.name(stored_name(table))
    # A micro-batch belongs to the stream's own session, so the overwrite mode
    # must be set there, not on the session that started the query.
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic", "spark.sql.parquet.compression.codec": "zstd"}
    with session_conf(rows.sparkSession, settings):
        rows.write.insertInto(stored, overwrite=True)
    # The starting session caches the table's file listing.
    wh.spark.catalog.refreshTable(stored)


def is_taken_up(wh: Warehouse, table: str, stream_id: str, batch_id: int) -> bool:
    """Whether the micro-batch is the last of its stream that was noted by :func:`note_taken_up`."""
    rows = wh.spark.sql(f"SHOW TBLPROPERTIES {wh.name(stored_name(table))}").collect()
    return (f"{TAKEN_UP}{stream_id}", str(batch_id)) in {(r["key"], r["value"]) for r in rows}


def note_taken_up(wh: Warehouse, table: str, stream_id: str, batch_id: int) -> None:
    """Note with the parts table that all that follows from the micro-batch is stored."""
    wh.spark.sql(f"ALTER TABLE {wh.name(stored_name(table))} SET TBLPROPERTIES ('{TAKEN_UP}{stream_id}' = '{batch_id}')")


def finished_batches(query: StreamingQuery) -> dict[str, int]:
    """The last micro-batch with rows that ``query`` has completed, by the stream's id."""
    done = [p["batchId"] for p in query.recentProgress if p["numInputRows"] > 0]
    return {str(query.id): max(done)} if done else {}


def _merged_to(wh: Warehouse, table: str) -> dict[str, int]:
    rows = wh.spark.sql(f"SHOW TBLPROPERTIES {wh.name(table)}").collect()
    return {r["key"].removeprefix(MERGED_TO): int(r["value"]) for r in rows if r["key"].startswith(MERGED_TO)}


def _place(day: dt.date, part: str) -> str:
    return f"{day.isoformat()}/{part}"


def _is_at(places: list[str]) -> Column:
    return F.concat(F.col(DAY).cast("string"), F.lit("/"), F.col(PART)).isin(places)


def _show(wh: Warehouse, table: str, merged_to: Mapping[str, int], places: list[str]) -> None:
    """Let readers see ``places``, one part of each merged day, and all parts behind ``merged_to``."""
    stream, number = f"substring_index({PART}, '_', 1)", f"TRY_CAST(substring_index({PART}, '_', -1) AS BIGINT)"
    done = [f"{stream} = '{MERGED}'", *(f"({stream} = '{s}' AND {number} <= {n})" for s, n in merged_to.items())]
    listed = ", ".join(f"'{p}'" for p in places) or "''"
    shown = f"NOT ({' OR '.join(done)}) OR concat(CAST({DAY} AS STRING), '/', {PART}) IN ({listed})"
    properties = {f"{MERGED_TO}{s}": str(n) for s, n in merged_to.items()}
    wh.create_view(table, f"SELECT * FROM {wh.name(stored_name(table))} WHERE {shown}", properties)


def _partitions(df: DataFrame) -> set[tuple[dt.date, str]]:
    """Days and parts with rows; only partition values are read, one row for each."""
    return {(r[DAY], r[PART]) for r in df.select(DAY, PART).distinct().collect()}


def merge_parts(wh: Warehouse, table: str, finished: Mapping[str, int]) -> list[dt.date]:
    """Merge the finished parts of each day of ``table`` into one; return the days rewritten.

    ``finished`` names the last completed micro-batch of each stream that landed
    rows since the last merge. Days with a single finished part stay as they
    are. Replaced parts stay stored until the next merge, so that queries which
    still read them can end; it then drops them if this ``Warehouse`` object
    made the database, and else leaves them to whoever keeps the storage.
    """
    stored = wh.read(stored_name(table))
    every = _partitions(stored)
    seen = _partitions(wh.read(table))
    if wh.made_here:
        hidden = [f"PARTITION ({DAY} = DATE'{d.isoformat()}', {PART} = '{p}')" for d, p in sorted(every - seen)]
        for k in range(0, len(hidden), 500):
            wh.spark.sql(f"ALTER TABLE {wh.name(stored_name(table))} DROP IF EXISTS {', '.join(hidden[k : k + 500])}")
    merged_to = _merged_to(wh, table)
    for stream, batch in finished.items():
        merged_to[stream] = max(batch, merged_to.get(stream, batch))
    parts: dict[dt.date, list[str]] = defaultdict(list)
    for day, part in seen:
        stream, number = part.rsplit("_", 1)
        if stream == MERGED or int(number) <= merged_to.get(stream, -1):
            parts[day].append(part)
    several = sorted(d for d, own in parts.items() if len(own) > 1)
    new = f"{MERGED}_{fresh_name('').strip('_')}"
    if several:
        rows = stored.where(_is_at([_place(d, p) for d in several for p in parts[d]])).withColumn(PART, F.lit(new))
        write(wh, table, rows.select(*stored.columns).hint("rebalance", DAY))
    _show(wh, table, merged_to, [_place(d, new if len(own) > 1 else own[0]) for d, own in sorted(parts.items())])
    return several
