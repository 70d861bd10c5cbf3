"""Rebuild days of chain models: ranges, backfills, forward runs and repairs.

Every rebuild of one model is one Spark job and one write, however many
day batches it covers:

* a model whose output day depends only on its declared window reads the
  widened range once, computes, and keeps the days it owns;
* a model whose result depends on the batching (a row-count frame) tags
  each input row with every batch that reads it, adds the batch to every
  grouping and window key, and keeps each output row of its own batch.
  That equals running the batches one by one without a loop.

Writes replace exactly the rebuilt days and drop those that became empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowmart.plans.chains import DAY, Chain, Model
from windowmart.plans.ranges import anchored_ranges, cascade_ranges, repair_days
from windowmart.sources.sinks import Warehouse, day_span

BATCH = "_batch"
RUN_LOG = "run_log"
BATCH_LOG = "batch_log"
MONDAY = dt.date(1970, 1, 5)


@dataclass(frozen=True)
class RunLogEntry:
    name: str
    layer: int
    event_time_start: dt.date | None
    event_time_end: dt.date | None
    batches: int
    rows_written: int


def _contiguous(days: list[dt.date]) -> bool:
    return bool(days) and (days[-1] - days[0]).days + 1 == len(days)


def _day_filter(col, days: list[dt.date]):
    cond = (col >= F.lit(days[0])) & (col <= F.lit(days[-1]))
    if not _contiguous(days):
        cond = cond & col.isin(days)
    return cond


def _batch_start(model: Model, day: dt.date) -> dt.date:
    """First day of the batch that owns ``day``; weeks start on Monday."""
    return day - dt.timedelta(days=(day - MONDAY).days % model.batch_days)


def _reading_batches(model: Model, back: int, ahead: int):
    """Starts of all batches whose widened window holds the day of a row."""
    size = model.batch_days
    starts = F.sequence(F.date_sub("_in_day", ahead + size - 1), F.date_add("_in_day", back))
    if size == 1:
        return starts
    return F.filter(starts, lambda day: F.pmod(F.date_diff(day, F.lit(MONDAY)), F.lit(size)) == 0)


def _read_input(chain: Chain, wh: Warehouse, model: Model, upstream: str, out_days: list[dt.date]) -> DataFrame:
    """Rows of one input on the days the rebuilt days read, with their day."""
    back, ahead = model.back(upstream), model.ahead(upstream)
    needed = sorted(
        {d + dt.timedelta(days=k) for d in out_days for k in range(-back, ahead + 1)}
    )
    if upstream in chain.sources:
        raw = chain.sources[upstream]
        event_time = model.event_time[upstream]
        day = F.to_date(F.col(event_time))
        lo = needed[0]
        hi = needed[-1] + dt.timedelta(days=1)
        kind = raw.schema[event_time].dataType.simpleString()
        coarse = (F.col(event_time) >= F.lit(lo).cast(kind)) & (F.col(event_time) < F.lit(hi).cast(kind))
        rows = raw.where(coarse)
        if not _contiguous(needed):
            rows = rows.where(day.isin(needed))
        return rows.withColumn("_in_day", day)
    table = wh.read(upstream)
    return table.where(_day_filter(F.col(DAY), needed)).withColumn("_in_day", F.col(DAY))


def build_days(
    chain: Chain, wh: Warehouse, name: str, days: Iterable[dt.date], gathered: bool = False
) -> RunLogEntry:
    """Rebuild exactly ``days`` of one model from its stored or raw inputs.

    Of a model with batches of several days, all days of each batch are
    rebuilt that owns one of ``days``. ``gathered`` is as for
    ``Warehouse.replace_days``.
    """
    model = chain.model(name)
    starts = sorted({_batch_start(model, d) for d in days if model.begin is None or d >= model.begin})
    days = [d for s in starts for d in day_span(s, s + dt.timedelta(days=model.batch_days))]
    days = [d for d in days if model.begin is None or d >= model.begin]
    layer = chain.layer(name)
    if not days:
        return RunLogEntry(name, layer, None, None, 0, 0)
    inputs: dict[str, DataFrame] = {}
    keys: tuple[str, ...] = ()
    for upstream in model.inputs:
        rows = _read_input(chain, wh, model, upstream, days)
        if not model.range_exact:
            back, ahead = model.back(upstream), model.ahead(upstream)
            tagged = rows.select("*", F.explode(_reading_batches(model, back, ahead)).alias(BATCH))
            rows = tagged.where(_day_filter(F.col(BATCH), starts))
            keys = (BATCH,)
        inputs[upstream] = rows.drop("_in_day")
    out = model.build(inputs, keys)
    if keys:
        own = F.col(DAY).between(F.col(BATCH), F.date_add(BATCH, model.batch_days - 1))
        out = out.where(own).drop(BATCH)
    out = out.where(_day_filter(F.col(DAY), days)).select(*model.columns, DAY)
    result = wh.replace_days(name, out, days, gathered=gathered)
    entry = RunLogEntry(name, layer, days[0], days[-1] + dt.timedelta(days=1), len(starts), result.rows)
    _log(wh, [entry])
    return entry


def _log(wh: Warehouse, entries: list[RunLogEntry]) -> None:
    df = wh.spark.createDataFrame(
        pa.Table.from_pylist([e.__dict__ for e in entries]),
        "name string, layer int, event_time_start date, event_time_end date, batches int, rows_written bigint",
    ).withColumn("logged_at", F.current_timestamp())
    df.write.mode("append").format("parquet").saveAsTable(wh.name(RUN_LOG))


def run_range(chain: Chain, wh: Warehouse, name: str, start: dt.date, end: dt.date) -> RunLogEntry:
    """Build one model over ``[start, end)`` as independent batches."""
    return build_days(chain, wh, name, day_span(start, end))


def build_all(chain: Chain, wh: Warehouse, start: dt.date, end: dt.date) -> list[RunLogEntry]:
    """Build every model of the chain over ``[start, end)``, upstream first."""
    return [run_range(chain, wh, m.name, start, end) for m in chain.models]


def backfill(chain: Chain, wh: Warehouse, anchor: str, start: dt.date, end: dt.date) -> list[RunLogEntry]:
    """Rebuild ``anchor`` over ``[start, end)`` after each ancestor over the range it needs."""
    ranges = anchored_ranges(chain, anchor, start, end)
    return [run_range(chain, wh, n, *ranges[n]) for n in chain.ancestors(anchor)]


def refresh_forward(chain: Chain, wh: Warehouse, entry: str, start: dt.date, end: dt.date) -> list[RunLogEntry]:
    """Rebuild ``entry`` over ``[start, end)``, then each downstream over its widened range."""
    ranges = cascade_ranges(chain, entry, start, end)
    return [run_range(chain, wh, n, *ranges[n]) for n in chain.downstream(entry)]


def repair_downstream(chain: Chain, wh: Warehouse, entry: str, touched: Iterable[dt.date]) -> list[RunLogEntry]:
    """Rebuild every day below ``entry`` that reads one of its ``touched`` days."""
    plan = repair_days(chain, entry, set(touched))
    return [build_days(chain, wh, n, plan[n]) for n in chain.downstream(entry) if n != entry]


def read_log(wh: Warehouse) -> DataFrame:
    return wh.read(RUN_LOG)


BuildDays = Callable[[Chain, Warehouse, str, list[dt.date]], object]


def run_batches(
    chain: Chain, wh: Warehouse, name: str, days: Iterable[dt.date], run: int, build: BuildDays = build_days
) -> set[dt.date]:
    """Build ``days`` of one model, carry on where single ones fail, and log every day's outcome.

    All days are tried in one job. If it fails, its halves are tried alone, and
    so on, until the failing days stand alone; a failed job stores nothing.
    Returns the days built.
    """
    built: set[dt.date] = set()
    failed: dict[dt.date, str] = {}
    todo = [sorted(set(days))]
    while todo:
        part = todo.pop()
        if not part:
            continue
        try:
            build(chain, wh, name, part)
        except Exception as error:  # Whatever ends one batch must not stop the others.
            if len(part) == 1:
                failed[part[0]] = f"{type(error).__name__}: {error}"[:500]
            else:
                half = len(part) // 2
                todo += [part[half:], part[:half]]
        else:
            built.update(part)
    rows = [(run, name, chain.layer(name), d, "error" if d in failed else "success", failed.get(d)) for d in sorted(built | failed.keys())]
    if rows:
        log = wh.spark.createDataFrame(rows, "run int, name string, layer int, day date, status string, message string")
        log.write.mode("append").format("parquet").saveAsTable(wh.name(BATCH_LOG))
    return built


def resume(chain: Chain, wh: Warehouse, run: int, build: BuildDays = build_days) -> dict[str, set[dt.date]]:
    """Build the days whose last batch failed, and every day that reads one built here a tier before.

    The failed days come from the log that :func:`run_batches` writes; days that
    were never tried stay so. Returns the days built for each model.
    """
    # One row for each model, day and run.
    last = {(r["name"], r["day"]): r["status"] for r in wh.read(BATCH_LOG).orderBy("run").collect()}
    built: dict[str, set[dt.date]] = {}
    for model in chain.models:
        tried = {day for name, day in last if name == model.name}
        due = {day for day in tried if last[model.name, day] == "error"}
        for upstream in model.inputs:
            around = range(-model.ahead(upstream), model.back(upstream) + 1)
            due |= tried & {day + dt.timedelta(days=k) for day in built.get(upstream, ()) for k in around}
        built[model.name] = run_batches(chain, wh, model.name, due, run, build)
    return built
