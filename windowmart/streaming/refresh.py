"""Keep a chain of day tables current from a stream of raw rows.

Each micro-batch is handled in ``foreachBatch`` and does three things:

1. It lands its rows in the chain's entry table through the entry model's
   own landing step. The entry table is stored in parts, one for each day and
   micro-batch (see ``parts``), and each batch's rows replace only the parts of
   their own. A stream keeps its
   id as long as its checkpoint, so one with a new checkpoint, which counts
   its batches from 0 again, replaces nothing that others landed. A batch that Spark replays after a
   failure or restart therefore overwrites its earlier landing instead of
   adding to it, which makes the sink idempotent and, with the source
   offsets in the checkpoint, exactly once per source row.
2. It gathers the days it touched. The set is collected while the rows are
   written (one observed aggregate, at most one value per calendar day), so
   the batch is read once.
3. Every downstream model rebuilds exactly the days whose windows read a
   touched day, using the same runner as batch repairs. Late rows are
   never dropped: a row for an old day simply touches that day again.

No watermark is needed because no state is kept in the stream itself; the
stored tables are the state, and they survive any stop of the query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windowmart.plans import runner
from windowmart.plans.chains import DAY, Chain
from windowmart.session import fresh_name
from windowmart.sources.sinks import Warehouse
from windowmart.streaming import parts


def entry_model(chain: Chain):
    """The model that reads the chain's raw source."""
    for m in chain.models:
        if any(i in chain.sources for i in m.inputs):
            return m
    raise ValueError("the chain has no model that reads a raw source")


def entry_rows(chain: Chain, rows: DataFrame, part: str) -> DataFrame:
    """What the entry table stores of the raw ``rows`` of one micro-batch.

    Rows dated before the entry model's ``begin`` or with no event time are
    not landed, as in a batch build.
    """
    model = entry_model(chain)
    source = next(i for i in model.inputs if i in chain.sources)
    landed = model.build({source: rows}, ())
    landed = landed.where(F.col(DAY).isNotNull())
    if model.begin is not None:
        landed = landed.where(F.col(DAY) >= F.lit(model.begin))
    return landed.select(*model.columns, DAY, F.lit(part).alias(parts.PART))


def land_batch(chain: Chain, wh: Warehouse, rows: DataFrame, stream_id: str, batch_id: int) -> list[dt.date]:
    """Land one micro-batch in the entry table under the ids of its stream and itself; return its days."""
    table = entry_model(chain).name
    out = entry_rows(chain, rows, parts.part_name(stream_id, batch_id))
    parts.create_if_absent(wh, table, out.schema)
    observation = Observation(fresh_name("landed"))
    parts.write(wh, table, out.hint("rebalance", DAY).observe(observation, F.collect_set(F.col(DAY)).alias("days")))
    return sorted(observation.get.get("days") or ())


def refresh_batch(
    chain: Chain, wh: Warehouse, rows: DataFrame, stream_id: str, batch_id: int
) -> list[runner.RunLogEntry]:
    """Land one micro-batch and rebuild every downstream day it affects."""
    touched = land_batch(chain, wh, rows, stream_id, batch_id)
    if not touched:
        return []
    return runner.repair_downstream(chain, wh, entry_model(chain).name, touched)


def start_query(
    stream: DataFrame,
    checkpoint: str,
    take: Callable[[DataFrame, str, int], object],
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``take`` with the ids of its stream and itself.

    ``checkpoint`` must be on storage shared by the cluster; restarting
    with the same folder resumes after the last committed micro-batch.
    ``available_now`` drains what has arrived and stops; otherwise the
    query runs on ``processing_time`` until stopped.
    """
    writer = stream.writeStream.queryName(fresh_name("refresh")).option("checkpointLocation", checkpoint)
    # Known once the query has started; the first batch waits for it.
    stream_id: Future[str] = Future()
    writer = writer.foreachBatch(lambda rows, batch_id: take(rows, stream_id.result(), batch_id))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    stream_id.set_result(query.id)
    return query


def start_refresh(chain: Chain, wh: Warehouse, stream: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
    """Start the query that keeps ``chain`` current from ``stream``; ``trigger`` is as for :func:`start_query`."""
    return start_query(
        stream, checkpoint, lambda rows, stream_id, batch_id: refresh_batch(chain, wh, rows, stream_id, batch_id), **trigger
    )


def landed_rows(chain: Chain, wh: Warehouse) -> DataFrame:
    """The entry table's rows without the micro-batch id."""
    model = entry_model(chain)
    return wh.read(model.name).select(*model.columns)


def parquet_stream(spark, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``, oldest first.

    A declared schema is required: a stream must not infer types from
    whichever files happen to be present when it starts. Files that arrive
    after a restart are picked up from where the checkpoint left off.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)
