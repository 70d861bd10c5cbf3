"""Catalog planning and change-impact jobs over the model catalog tables."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowmart.plans import catalog, impact
from windowmart.plans.graph import store
from windowmart.sources.sinks import Warehouse
from windowmart.sources.tables import read_table

BEFORE, AFTER = 40000000001, 40000000002
ENTRY = (dt.date(2026, 1, 10), dt.date(2026, 1, 11))


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def widening_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective widening in days, or the blocking error, per edge into an incremental model."""
    return catalog.widening_resolution(_t(spark, data_dir, "node_configs"), _t(spark, data_dir, "node_edges"))


WIDENING_RESOLUTION_SQL = """
WITH e AS (SELECT DISTINCT parent, child FROM node_edges),
j AS (
  SELECT e.child, e.parent, c.lookback, c.lookahead, c.lookback_unit, c.lookahead_unit, c.overrides,
         p.node IS NOT NULL AS p_known, p.event_time AS p_event_time,
         (c.lookback IS NOT NULL OR c.lookahead IS NOT NULL OR c.lookback_unit IS NOT NULL
          OR c.lookahead_unit IS NOT NULL OR c.overrides IS NOT NULL) AS has_block,
         coalesce(list_filter(c.overrides, lambda o: o.upstream = split_part(e.parent, '.', -1)
                                                 AND o.lookback IS NOT NULL)[1].lookback,
                  c.lookback, 0) AS back,
         coalesce(list_filter(c.overrides, lambda o: o.upstream = split_part(e.parent, '.', -1)
                                                 AND o.lookahead IS NOT NULL)[1].lookahead,
                  c.lookahead, 0) AS ahead
  FROM e JOIN node_configs c ON c.node = e.child AND c.materialized = 'incremental'
  LEFT JOIN node_configs p ON p.node = e.parent),
r AS (
  SELECT *, CASE WHEN NOT has_block THEN NULL
                 WHEN NOT p_known THEN 'unknown_upstream'
                 WHEN p_event_time IS NULL THEN 'no_upstream_event_time'
                 WHEN (lookback_unit IS NOT NULL AND lookback_unit NOT IN ('day', 'week'))
                   OR (lookahead_unit IS NOT NULL AND lookahead_unit NOT IN ('day', 'week')) THEN 'bad_unit'
                 WHEN back < 0 OR ahead < 0 THEN 'negative_amount' END AS reason
  FROM j)
SELECT child, parent,
       CAST(CASE WHEN NOT has_block THEN 0 WHEN reason IS NULL
                 THEN back * CASE WHEN lookback_unit = 'week' THEN 7 ELSE 1 END END AS INTEGER) AS lookback_days,
       CAST(CASE WHEN NOT has_block THEN 0 WHEN reason IS NULL
                 THEN ahead * CASE WHEN lookahead_unit = 'week' THEN 7 ELSE 1 END END AS INTEGER) AS lookahead_days,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'error' END AS status, reason
FROM r
"""


def node_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest-path build layer of every catalog node, flagging cycles."""
    return catalog.node_layers(_t(spark, data_dir, "node_configs"), _t(spark, data_dir, "node_edges"))


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upstream and downstream closure of every incremental model."""
    configs = _t(spark, data_dir, "node_configs")
    return catalog.lineage(configs, _t(spark, data_dir, "node_edges"), catalog.incremental_targets(configs))


def lineage_cycle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog nodes on dependency cycles, grouped by component."""
    return catalog.cycles(_t(spark, data_dir, "node_edges"))


def cascade_range_plan(
    spark: SparkSession, data_dir: str, start: dt.date = ENTRY[0], end: dt.date = ENTRY[1]
) -> DataFrame:
    """Forward-cascade range and layer of every incremental model."""
    return catalog.cascade_plan(_t(spark, data_dir, "node_configs"), _t(spark, data_dir, "node_edges"), start, end)


def anchored_range_plan(
    spark: SparkSession, data_dir: str, start: dt.date = ENTRY[0], end: dt.date = ENTRY[1]
) -> DataFrame:
    """Anchored-backfill ranges of every incremental ancestor, for every anchor."""
    return catalog.anchored_plan(_t(spark, data_dir, "node_configs"), _t(spark, data_dir, "node_edges"), start, end)


def _end_of_events(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The day after the newest raw event; none without events."""
    newest = _t(spark, data_dir, "raw_events").agg(F.max("event_at")).first()[0]
    return None if newest is None else newest.date() + dt.timedelta(days=1)


def unbuilt_range_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch-up backfill of the whole catalog: every range of due days that no successful run has built."""
    tables = [_t(spark, data_dir, name) for name in ("node_configs", "node_edges", "run_log")]
    return catalog.unbuilt_ranges(*tables, _end_of_events(spark, data_dir))


def outdated_range_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored days of the whole catalog to rebuild because an upstream day they read was built again."""
    return catalog.outdated_ranges(*[_t(spark, data_dir, name) for name in ("node_configs", "node_edges", "run_log")])


def blast_radius_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much depends on every catalog node, and how many seeds feed it."""
    return catalog.blast_radius(_t(spark, data_dir, "node_configs"), _t(spark, data_dir, "node_edges"))


def table_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest landed day of every day table and its lag behind the newest raw event."""
    return catalog.table_freshness(*[_t(spark, data_dir, name) for name in ("node_configs", "run_log", "raw_events")])


TABLE_FRESHNESS_REPORT_SQL = """
WITH r AS (SELECT node, max(event_time_end) - 1 AS newest_day FROM run_log
           WHERE status = 'success' AND event_time_start < event_time_end GROUP BY 1),
e AS (SELECT max(event_at) AS newest_event_at FROM raw_events)
SELECT c.node, CAST(r.newest_day AS DATE) AS newest_day, e.newest_event_at,
       date_diff('day', CAST(r.newest_day AS DATE), CAST(e.newest_event_at AS DATE)) AS lag_days
FROM node_configs c LEFT JOIN r USING (node), e
WHERE c.materialized = 'incremental' AND c.batch_size = 'day'
"""


def event_time_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental models whose event-time column is missing from their latest snapshot."""
    return catalog.event_time_problems(_t(spark, data_dir, "node_configs"), _t(spark, data_dir, "column_snapshots"))


EVENT_TIME_COLUMN_CHECK_SQL = """
WITH inc AS (SELECT node, event_time FROM node_configs WHERE materialized = 'incremental'),
latest AS (SELECT node, max(snapshot_id) AS snapshot_id FROM column_snapshots GROUP BY 1),
f AS (
  SELECT i.node, i.event_time, l.snapshot_id,
         CASE WHEN i.event_time IS NULL THEN 'no_event_time'
              WHEN l.snapshot_id IS NULL THEN 'node_not_in_snapshot'
              WHEN NOT EXISTS (SELECT 1 FROM column_snapshots s WHERE s.node = i.node
                               AND s.snapshot_id = l.snapshot_id AND s.column_name = i.event_time)
              THEN 'missing_column' END AS problem
  FROM inc i LEFT JOIN latest l ON l.node = i.node)
SELECT node, event_time, CASE WHEN problem = 'missing_column' THEN snapshot_id END AS snapshot_id, problem
FROM f WHERE problem IS NOT NULL
"""


# -- change impact -------------------------------------------------------------


def _changes(spark: SparkSession, data_dir: str, before: int = BEFORE, after: int = AFTER) -> DataFrame:
    snaps = _t(spark, data_dir, "column_snapshots")
    return impact.schema_diff(impact.snapshot(snaps, before), impact.snapshot(snaps, after))


def _findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.breaking_references(_changes(spark, data_dir), _t(spark, data_dir, "column_edges"))


def schema_snapshot_diff(
    spark: SparkSession, data_dir: str, before: int = BEFORE, after: int = AFTER
) -> DataFrame:
    """Columns added, removed or retyped between two snapshots."""
    return _changes(spark, data_dir, before, after)


_DIFF_SQL = """
WITH b AS (SELECT DISTINCT node, column_name, lower(trim(data_type)) AS t FROM column_snapshots
           WHERE snapshot_id = {before}),
a AS (SELECT DISTINCT node, column_name, lower(trim(data_type)) AS t FROM column_snapshots
      WHERE snapshot_id = {after})
SELECT coalesce(a.node, b.node) AS node, coalesce(a.column_name, b.column_name) AS column_name,
       CASE WHEN b.node IS NULL THEN 'added' WHEN a.node IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       b.t AS old_type, a.t AS new_type
FROM b FULL OUTER JOIN a ON a.node = b.node AND a.column_name = b.column_name
WHERE b.node IS NULL OR a.node IS NULL OR a.t <> b.t
"""

SCHEMA_SNAPSHOT_DIFF_SQL = _DIFF_SQL.format(before=BEFORE, after=AFTER)


def schema_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot diffed against its predecessor."""
    return impact.change_history(_t(spark, data_dir, "column_snapshots"))


SCHEMA_CHANGE_HISTORY_SQL = """
WITH ids AS (SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev_snapshot_id
             FROM (SELECT DISTINCT snapshot_id FROM column_snapshots)),
p AS (SELECT * FROM ids WHERE prev_snapshot_id IS NOT NULL),
c AS (SELECT DISTINCT snapshot_id, node, column_name, lower(trim(data_type)) AS t FROM column_snapshots),
a AS (SELECT p.snapshot_id, p.prev_snapshot_id, c.node, c.column_name, c.t FROM p JOIN c USING (snapshot_id)),
b AS (SELECT p.snapshot_id, p.prev_snapshot_id, c.node, c.column_name, c.t FROM p JOIN c
      ON c.snapshot_id = p.prev_snapshot_id)
SELECT coalesce(a.snapshot_id, b.snapshot_id) AS snapshot_id,
       coalesce(a.prev_snapshot_id, b.prev_snapshot_id) AS prev_snapshot_id,
       coalesce(a.node, b.node) AS node, coalesce(a.column_name, b.column_name) AS column_name,
       CASE WHEN b.node IS NULL THEN 'added' WHEN a.node IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       b.t AS old_type, a.t AS new_type
FROM b FULL OUTER JOIN a ON a.snapshot_id = b.snapshot_id AND a.node = b.node AND a.column_name = b.column_name
WHERE b.node IS NULL OR a.node IS NULL OR a.t <> b.t
"""


def breaking_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings for every baseline reference to a removed or retyped column."""
    return _findings(spark, data_dir)


_NARROWS_SQL = """(
  (d.old_type = 'bigint' AND d.new_type = 'integer')
  OR (d.old_type = 'double' AND (d.new_type IN ('integer', 'bigint') OR d.new_type LIKE 'decimal%'))
  OR (d.old_type LIKE 'decimal%' AND (d.new_type IN ('integer', 'bigint') OR (d.new_type LIKE 'decimal%' AND (
        TRY_CAST(regexp_extract(d.new_type, '^decimal\\((\\d+),\\s*(\\d+)\\)$', 1) AS INTEGER)
          < TRY_CAST(regexp_extract(d.old_type, '^decimal\\((\\d+),\\s*(\\d+)\\)$', 1) AS INTEGER)
        OR TRY_CAST(regexp_extract(d.new_type, '^decimal\\((\\d+),\\s*(\\d+)\\)$', 2) AS INTEGER)
          < TRY_CAST(regexp_extract(d.old_type, '^decimal\\((\\d+),\\s*(\\d+)\\)$', 2) AS INTEGER))))))"""

BREAKING_REFERENCES_SQL = f"""
WITH d AS ({SCHEMA_SNAPSHOT_DIFF_SQL}),
r AS (SELECT DISTINCT parent, parent_column, child, child_column FROM column_edges)
SELECT r.parent, r.parent_column, r.child, r.child_column,
       CASE WHEN d.change = 'removed' THEN 'column-removed-with-active-references'
            WHEN {_NARROWS_SQL} THEN 'column-narrowed-with-active-references'
            ELSE 'column-retyped-with-active-references' END AS rule,
       CASE WHEN d.change = 'removed' OR {_NARROWS_SQL} THEN 'error' ELSE 'warning' END AS severity
FROM r JOIN d ON d.node = r.parent AND d.column_name = r.parent_column
WHERE d.change IN ('removed', 'retyped')
"""


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of changes and findings, and whether the change passes."""
    return impact.change_summary(_changes(spark, data_dir), _findings(spark, data_dir))


CHANGE_SUMMARY_SQL = f"""
WITH d AS ({SCHEMA_SNAPSHOT_DIFF_SQL}), f AS ({BREAKING_REFERENCES_SQL})
SELECT (SELECT count(DISTINCT node) FROM d) AS changed_models, (SELECT count(*) FROM d) AS changed_columns,
       (SELECT count(*) FROM f WHERE severity = 'error') AS breaking,
       (SELECT count(*) FROM f WHERE severity = 'warning') AS warnings,
       (SELECT count(*) FROM f WHERE severity = 'error') = 0 AS passes
"""


class GateFailed(RuntimeError):
    """The change gate found a breaking reference."""


def change_gate(spark: SparkSession, data_dir: str, wh: Warehouse, mode: str = "check") -> DataFrame:
    """Diff, classify and summarise into ``wh``; in check mode fail on an error finding.

    The changes, findings and summary tables are written before the
    verdict, so a failing gate still leaves its report. Diff mode never
    fails.
    """
    if mode not in ("check", "diff"):
        raise ValueError("mode must be 'check' or 'diff'")
    wh.replace_table("changes", _changes(spark, data_dir))
    wh.replace_table("findings", impact.breaking_references(wh.read("changes"), _t(spark, data_dir, "column_edges")))
    wh.replace_table("change_summary", impact.change_summary(wh.read("changes"), wh.read("findings")))
    summary = wh.read("change_summary")
    if mode == "check" and not summary.first()["passes"]:
        raise GateFailed("a finding of severity error blocks this change")
    return summary


def change_gate_check(spark: SparkSession, data_dir: str, mode: str = "diff") -> DataFrame:
    """The whole change gate as one job; returns the summary row."""
    return change_gate(spark, data_dir, Warehouse.fresh(spark, "gate"), mode)


CHANGE_GATE_CHECK_SQL = CHANGE_SUMMARY_SQL


def _rebuild_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed or impacted models with their layers; empty behind an error."""
    configs = _t(spark, data_dir, "node_configs")
    layers = catalog.node_layers(configs, _t(spark, data_dir, "node_edges"))
    return impact.rebuild_set(_changes(spark, data_dir), _findings(spark, data_dir), configs, layers)


Build = Callable[[Warehouse], DataFrame]

# Names of column types in the catalog that Spark spells otherwise.
SPARK_TYPES = {"varchar": "string", "text": "string"}


def table_name(node: str) -> str:
    """Name of a node's table in a schema of its own: its id with "_" for dots and the like."""
    return re.sub(r"\W", "_", node)


def build_selected(selected: DataFrame, columns: DataFrame, wh: Warehouse, models: dict[str, Build] | None = None) -> list[str]:
    """Build a rebuild set (``node, layer``) into ``wh``, lowest layer first; return the nodes built.

    ``models`` gives the rows of a node from the tables built before it. A node
    that it lacks becomes an empty table with the ``columns`` (``node,
    column_name, data_type, ordinal``) that the node now declares, so that all
    that reads it can still be resolved. One that declares none is gone and is
    not built.
    """
    models = models or {}
    declared = columns.select("node", F.struct("ordinal", "column_name", F.lower(F.trim("data_type"))).alias("c"))
    declared = declared.groupBy("node").agg(F.array_sort(F.collect_set("c")).alias("columns"))
    # One short row for each model to build; every one of them is a job of its own.
    rows = selected.join(declared, "node", "left").orderBy(F.asc_nulls_last("layer"), "node").collect()
    built = []
    for row in rows:
        if row["node"] in models:
            df = models[row["node"]](wh)
        elif row["columns"]:
            ddl = ", ".join(f"`{name}` {SPARK_TYPES.get(kind, kind)}" for _, name, kind in row["columns"])
            df = wh.spark.createDataFrame([], ddl)
        else:
            continue
        wh.replace_table(table_name(row["node"]), df)
        built.append(row["node"])
    return built


def selective_rebuild(
    spark: SparkSession, data_dir: str, schema: str = "selective_rebuild", models: dict[str, Build] | None = None
) -> DataFrame:
    """Rebuild only changed or impacted models, into a schema of their own; return them with their layers.

    Behind a finding of severity error the set is empty and the schema stays so.
    """
    wh = Warehouse.isolated(spark, schema)
    selected = store(_rebuild_set(spark, data_dir))
    columns = _t(spark, data_dir, "column_snapshots").where(F.col("snapshot_id") == AFTER)
    build_selected(selected, columns, wh, models)
    return selected


def rebuild_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selective rebuild count against the changed models' downstream cone."""
    configs = _t(spark, data_dir, "node_configs")
    cone = impact.downstream_cone(_changes(spark, data_dir), configs, _t(spark, data_dir, "node_edges"))
    return impact.rebuild_savings(_rebuild_set(spark, data_dir), cone)


def column_impact_cone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downstream columns and nodes reached from removed or retyped columns."""
    return impact.column_cone(_changes(spark, data_dir), _t(spark, data_dir, "column_edges"))

