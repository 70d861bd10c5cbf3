"""Planning over the model catalog: widening per edge, layers, lineage, cycles.

The catalog is three tables: ``node_configs`` (one row per model or seed
with its materialisation and windowing block), ``node_edges`` (which node
feeds which) and column snapshots. Every planner here is a Spark job over
those tables, so a catalog of any size is planned without collecting it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windowmart.functions.windows import UNIT_DAYS
from windowmart.plans.graph import cycle_components, kahn_layers, layered_ranges, reach, store

INCREMENTAL = "incremental"


def _short(col: str) -> Column:
    return F.substring_index(F.col(col), ".", -1)


def _override(direction: str) -> Column:
    """Amount of the first override naming the parent that sets this direction."""
    hits = F.filter(
        F.col("c_overrides"),
        lambda o: (o["upstream"] == F.col("_parent_short")) & o[direction].isNotNull(),
    )
    return F.get(hits, 0)[direction]


def _unit_ok(col: str) -> Column:
    return F.col(col).isNull() | F.col(col).isin(*UNIT_DAYS)


def _unit_days(col: str) -> Column:
    return F.when(F.col(col) == "week", F.lit(UNIT_DAYS["week"])).otherwise(F.lit(UNIT_DAYS["day"]))


def widening_resolution(configs: DataFrame, edges: DataFrame) -> DataFrame:
    """Effective lookback and lookahead in days for every edge into an incremental model.

    A child without a windowing block reads plainly (0 and 0). With one,
    each direction takes the parent's override, else the model amount,
    else 0, in the model's unit. The first failing check names the error:
    unknown parent, parent without event time, bad unit, negative amount.
    """
    c = configs.where(F.col("materialized") == INCREMENTAL).select(
        F.col("node").alias("child"),
        F.col("lookback").alias("c_lookback"),
        F.col("lookahead").alias("c_lookahead"),
        F.col("lookback_unit").alias("c_lookback_unit"),
        F.col("lookahead_unit").alias("c_lookahead_unit"),
        F.col("overrides").alias("c_overrides"),
    )
    p = configs.select(
        F.col("node").alias("parent"), F.col("event_time").alias("p_event_time"), F.lit(True).alias("p_known")
    )
    e = edges.select("parent", "child").distinct().join(c, "child").join(p, "parent", "left")
    e = e.withColumn("_parent_short", _short("parent"))
    block = (
        F.col("c_lookback").isNotNull()
        | F.col("c_lookahead").isNotNull()
        | F.col("c_lookback_unit").isNotNull()
        | F.col("c_lookahead_unit").isNotNull()
        | F.col("c_overrides").isNotNull()
    )
    back = F.coalesce(_override("lookback"), F.col("c_lookback"), F.lit(0))
    ahead = F.coalesce(_override("lookahead"), F.col("c_lookahead"), F.lit(0))
    e = e.withColumn("_block", block).withColumn("_back", back).withColumn("_ahead", ahead)
    reason = (
        F.when(~F.col("_block"), F.lit(None))
        .when(F.col("p_known").isNull(), "unknown_upstream")
        .when(F.col("p_event_time").isNull(), "no_upstream_event_time")
        .when(~(_unit_ok("c_lookback_unit") & _unit_ok("c_lookahead_unit")), "bad_unit")
        .when((F.col("_back") < 0) | (F.col("_ahead") < 0), "negative_amount")
    )
    e = e.withColumn("reason", reason.cast("string"))
    ok = F.col("reason").isNull()
    return e.select(
        "child",
        "parent",
        F.when(~F.col("_block"), 0)
        .when(ok, F.col("_back") * _unit_days("c_lookback_unit"))
        .cast("int")
        .alias("lookback_days"),
        F.when(~F.col("_block"), 0)
        .when(ok, F.col("_ahead") * _unit_days("c_lookahead_unit"))
        .cast("int")
        .alias("lookahead_days"),
        F.when(ok, "ok").otherwise("error").alias("status"),
        "reason",
    )


def node_layers(configs: DataFrame, edges: DataFrame) -> DataFrame:
    """Build layer of every catalog node; null and flagged when on or below a cycle."""
    nodes = configs.select("node").distinct()
    known = nodes.select(F.col("node").alias("n"))
    e = (
        edges.select(F.col("parent").alias("src"), F.col("child").alias("dst"))
        .distinct()
        .join(known.withColumnRenamed("n", "src"), "src", "left_semi")
        .join(known.withColumnRenamed("n", "dst"), "dst", "left_semi")
    )
    layers = kahn_layers(nodes, e)
    return layers.select(
        "node", F.col("layer").cast("int"), F.col("layer").isNull().alias("on_cycle_path")
    )


def lineage(configs: DataFrame, edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Everything upstream and downstream of many targets at once, with depth and kind.

    ``targets`` has ``target``. Parents missing from the catalog are
    traversed and listed with a null kind.
    """
    e = edges.select("parent", "child").distinct()
    # Both directions walk in one traversal: the direction is part of the
    # node key, and each edge appears once per direction, so the rounds
    # are the deeper of the two walks rather than their sum.
    both = e.select(F.lit("downstream").alias("direction"), F.col("parent").alias("src"), F.col("child").alias("dst"))
    both = both.unionByName(
        e.select(F.lit("upstream").alias("direction"), F.col("child").alias("src"), F.col("parent").alias("dst"))
    )
    directions = F.explode(F.array(F.lit("downstream"), F.lit("upstream"))).alias("direction")
    seeds = targets.select("target", directions, F.col("target").alias("node"))
    found = reach(seeds, both, ["target"], ["direction", "node"], ["direction", "src"], ["direction", "dst"])
    kinds = configs.select("node", "kind")
    return (
        found.join(kinds, "node", "left")
        .select("target", "node", "direction", F.col("depth").cast("int"), "kind")
    )


def incremental_targets(configs: DataFrame) -> DataFrame:
    return configs.where(F.col("materialized") == INCREMENTAL).select(F.col("node").alias("target"))


def cycles(edges: DataFrame) -> DataFrame:
    """Nodes on a dependency cycle with their component's smallest name and size."""
    return cycle_components(edges.select(F.col("parent").alias("src"), F.col("child").alias("dst")))


def _incremental_graph(configs: DataFrame, edges: DataFrame):
    inc = configs.where(F.col("materialized") == INCREMENTAL).select("node", "begin")
    names = inc.select("node")
    res = widening_resolution(configs, edges)
    e = (
        res.join(names.withColumnRenamed("node", "parent"), "parent", "left_semi")
        .join(names.withColumnRenamed("node", "child"), "child", "left_semi")
    )
    return inc, e


def cascade_plan(configs: DataFrame, edges: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Range and layer each incremental model rebuilds in a forward cascade.

    Entries (no incremental parent) take ``[start, end)``; each edge pushes
    ``[start - lookback, end + lookahead)`` to its child, which keeps the
    earliest start (clamped to its begin) and the latest end. Models behind
    an error edge, on a cycle or downstream of either are blocked.
    """
    inc, e = _incremental_graph(configs, edges)
    nodes = inc.select(F.lit(0).alias("g"), "node", "begin")
    flow = e.select(
        F.lit(0).alias("g"),
        F.col("parent").alias("src"),
        F.col("child").alias("dst"),
        F.col("lookback_days").alias("lb"),
        F.col("lookahead_days").alias("la"),
    )
    ranges = layered_ranges(nodes, flow, start, end)
    bad = e.where(F.col("status") == "error").select(F.col("child").alias("node")).distinct()
    # One group for all error nodes: what lies below any of them is found once.
    below = reach(
        bad.select(F.lit(0).alias("g"), "node"),
        e.select("parent", "child"),
        ["g"],
        ["node"],
        ["parent"],
        ["child"],
    ).select("node")
    blocked = bad.unionByName(below).distinct().withColumn("_blocked", F.lit(True))
    out = inc.select("node").join(ranges.select("node", "layer", "start", "end"), "node", "left").join(
        blocked, "node", "left"
    )
    is_blocked = F.col("_blocked").isNotNull() | F.col("layer").isNull()
    return out.select(
        "node",
        F.when(~is_blocked, F.col("layer")).cast("int").alias("layer"),
        F.when(~is_blocked, F.col("start")).alias("event_time_start"),
        F.when(~is_blocked, F.col("end")).alias("event_time_end"),
        F.when(is_blocked, "blocked").otherwise("ok").alias("status"),
    )


def anchored_plan(configs: DataFrame, edges: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """For every incremental model as anchor, the range each incremental ancestor rebuilds.

    A parent must cover ``[child.start - lookback, child.end + lookahead)``
    for every path to the anchor, clamped to its begin. An error edge or a
    cycle among the anchor's ancestors blocks all of that anchor's rows.
    """
    inc, e = _incremental_graph(configs, edges)
    anchors = inc.select(F.col("node").alias("anchor"))
    seeds = anchors.select("anchor", F.col("anchor").alias("node"))
    ancestors = reach(seeds, e.select("parent", "child"), ["anchor"], ["node"], ["child"], ["parent"])
    members = seeds.unionByName(ancestors.select("anchor", "node"))
    # Edges of each anchor's sub-graph, walked from the anchor up.
    sub = e.join(members.select("anchor", F.col("node").alias("child")), "child")
    nodes = members.join(inc, "node").select(F.col("anchor").alias("g"), "node", "begin")
    flow = sub.select(
        F.col("anchor").alias("g"),
        F.col("child").alias("src"),
        F.col("parent").alias("dst"),
        F.col("lookback_days").alias("lb"),
        F.col("lookahead_days").alias("la"),
    )
    ranges = layered_ranges(nodes, flow, start, end)
    errors = sub.where(F.col("status") == "error").select("anchor").distinct()
    done = ranges.groupBy(F.col("g").alias("anchor")).agg(F.count(F.lit(1)).alias("_done"))
    sizes = members.groupBy("anchor").agg(F.count(F.lit(1)).alias("_size"))
    cyclic = sizes.join(done, "anchor", "left").where(
        F.coalesce(F.col("_done"), F.lit(0)) < F.col("_size")
    ).select("anchor")
    blocked = errors.unionByName(cyclic).distinct().withColumn("_blocked", F.lit(True))
    out = members.join(
        ranges.select(F.col("g").alias("anchor"), "node", "layer", "start", "end"), ["anchor", "node"], "left"
    ).join(blocked, "anchor", "left")
    is_blocked = F.col("_blocked").isNotNull()
    return out.select(
        "anchor",
        "node",
        F.col("layer").cast("int").alias("layer"),
        F.when(~is_blocked, F.col("start")).alias("event_time_start"),
        F.when(~is_blocked, F.col("end")).alias("event_time_end"),
        F.when(is_blocked, "blocked").otherwise("ok").alias("status"),
    )


def event_time_problems(configs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Incremental models whose event-time column their latest snapshot lacks."""
    inc = configs.where(F.col("materialized") == INCREMENTAL).select("node", "event_time")
    latest = snapshots.groupBy("node").agg(F.max("snapshot_id").alias("snapshot_id"))
    cols = snapshots.join(latest, ["node", "snapshot_id"]).select(
        "node", F.col("column_name").alias("event_time"), F.lit(True).alias("_has")
    ).distinct()
    out = inc.join(latest, "node", "left").join(cols, ["node", "event_time"], "left")
    problem = (
        F.when(F.col("event_time").isNull(), "no_event_time")
        .when(F.col("snapshot_id").isNull(), "node_not_in_snapshot")
        .when(F.col("_has").isNull(), "missing_column")
    )
    flagged = out.withColumn("problem", problem).where(F.col("problem").isNotNull())
    return flagged.select(
        "node",
        "event_time",
        F.when(F.col("problem") == "missing_column", F.col("snapshot_id")).alias("snapshot_id"),
        "problem",
    )


def _covered(runs: DataFrame, status: str) -> DataFrame:
    """Day ranges ``[start, stop)`` of a node's runs with ``status``; a run without both bounds covers none."""
    ranges = runs.where(F.col("status") == status).select(
        "node", F.col("event_time_start").alias("start"), F.col("event_time_end").alias("stop")
    )
    return ranges.where(F.col("start") < F.col("stop"))


def unbuilt_ranges(configs: DataFrame, edges: DataFrame, runs: DataFrame, end: dt.date | None) -> DataFrame:
    """Stretches of due days that no successful run has built, with the layer to build them in.

    An incremental model is due from its ``begin`` up to ``end`` (exclusive). Its
    successful runs are put in order of their start; wherever one begins
    behind the furthest end so far, the days between are missing. No range is
    split into days, so a run over years is one row. ``failed_runs`` counts the
    failed runs that meant to build a day of the stretch.
    """
    end_day = F.lit(end).cast("date")
    due = configs.where((F.col("materialized") == INCREMENTAL) & (F.col("begin") < end_day)).select("node", "begin")
    built = _covered(runs, "success").where(F.col("start") < end_day).join(due, "node")
    # The end of the due days closes the last stretch, also of a model that never ran.
    marks = built.unionByName(due.select("node", end_day.alias("start"), end_day.alias("stop"), "begin"))
    before = Window.partitionBy("node").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (
        marks.withColumn("range_start", F.greatest("begin", F.max("stop").over(before)))
        .where(F.col("range_start") < F.col("start"))
        .select("node", "range_start", F.col("start").alias("range_end"))
    )
    failed = _covered(runs, "error")
    meets = (gaps["node"] == failed["node"]) & (failed["start"] < gaps["range_end"]) & (failed["stop"] > gaps["range_start"])
    counted = (
        gaps.join(failed, meets, "left")
        .groupBy(gaps["node"], "range_start", "range_end")
        .agg(F.count("stop").alias("failed_runs"))
    )
    return counted.join(node_layers(configs, edges), "node", "left").select(
        "node",
        "range_start",
        "range_end",
        F.date_diff("range_end", "range_start").alias("days"),
        "failed_runs",
        "layer",
    )


def _stored_days(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """``node, day, built_at`` of every day that an incremental model has stored."""
    done = runs.where((F.col("status") == "success") & (F.col("event_time_start") < F.col("event_time_end")))
    done = done.join(configs.where(F.col("materialized") == INCREMENTAL).select("node"), "node", "left_semi")
    day = F.explode(F.sequence("event_time_start", F.date_sub("event_time_end", 1)))
    return done.select("node", day.alias("day"), "finished_at").groupBy("node", "day").agg(F.max("finished_at").alias("built_at"))


def outdated_ranges(configs: DataFrame, edges: DataFrame, runs: DataFrame) -> DataFrame:
    """Stretches of stored days to rebuild because an upstream day they read was built after them.

    A day is outdated if it reads a stored day with a later build time, or a
    day that is outdated itself. The first kind is found by one join; the
    others are followed down the lineage round by round, each round looking
    only at what the one before found new, so cycles end.
    """
    stored = store(_stored_days(configs, runs))
    known = stored.select("node").distinct()
    reads = widening_resolution(configs, edges).where(F.col("status") == "ok")
    for side in ("parent", "child"):
        reads = reads.join(known.withColumnRenamed("node", side), side, "left_semi")
    reads = store(reads.select("parent", "child", "lookback_days", "lookahead_days"))

    def readers(days: DataFrame) -> DataFrame:
        """Stored days of the children that read the given days of their parents."""
        reading = F.explode(F.sequence(F.date_sub("day", F.col("lookahead_days")), F.date_add("day", F.col("lookback_days"))))
        found = days.withColumnRenamed("node", "parent").join(reads, "parent")
        found = found.withColumn("day", reading).withColumnRenamed("child", "node").drop("parent", "lookback_days", "lookahead_days")
        return found.join(stored.withColumnRenamed("built_at", "own"), ["node", "day"])

    direct = readers(stored).where(F.col("built_at") > F.col("own")).select("node", "day").distinct()
    outdated = fresh = store(direct.withColumn("direct", F.lit(1)))
    while not fresh.isEmpty():
        found = readers(fresh.select("node", "day")).select("node", "day").distinct()
        fresh = store(found.join(outdated, ["node", "day"], "left_anti").withColumn("direct", F.lit(0)))
        outdated = outdated.unionByName(fresh)
    stretch = F.date_sub("day", F.row_number().over(Window.partitionBy("node").orderBy("day")))
    ranges = (
        outdated.withColumn("stretch", stretch)
        .groupBy("node", "stretch")
        .agg(F.min("day").alias("range_start"), F.date_add(F.max("day"), 1).alias("range_end"), F.sum("direct").cast("int").alias("direct_days"))
    )
    return ranges.join(node_layers(configs, edges), "node", "left").select(
        "node", "range_start", "range_end", F.date_diff("range_end", "range_start").alias("days"), "direct_days", "layer"
    )


def blast_radius(configs: DataFrame, edges: DataFrame) -> DataFrame:
    """For every catalog node, how much depends on it and how many seeds feed it.

    One walk downstream from all nodes at once gives both: what a node reaches
    depends on it, and the seeds that reach a node feed it. A walk keeps its
    direction, counts a node once however many paths lead there, and never
    counts its own start.
    """
    nodes = configs.select("node", "kind")
    links = edges.select("parent", "child").where(F.col("parent") != F.col("child")).distinct()
    starts = nodes.select(F.col("node").alias("source"), "node")
    below = reach(starts, links, ["source"], ["node"], ["parent"], ["child"])
    kinds = below.join(nodes, "node", "left").join(
        nodes.select(F.col("node").alias("source"), F.col("kind").alias("source_kind")), "source"
    )
    down = kinds.groupBy(F.col("source").alias("node")).agg(
        F.count_if(F.col("kind") == "model").alias("models"), F.max("depth").alias("depth")
    )
    up = kinds.where(F.col("source_kind") == "seed").groupBy("node").agg(F.count(F.lit(1)).alias("seeds"))
    direct = links.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))
    out = nodes.join(direct, "node", "left").join(down, "node", "left").join(up, "node", "left")
    return out.select(
        "node",
        *[
            F.coalesce(found, F.lit(0)).cast(kind).alias(name)
            for found, kind, name in (
                ("children", "bigint", "direct_consumers"),
                ("models", "bigint", "downstream_models"),
                ("depth", "int", "downstream_depth"),
                ("seeds", "bigint", "source_seeds"),
            )
        ],
    )


def table_freshness(configs: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Newest landed day of every day table and its lag behind the newest raw event, in days."""
    tables = configs.where((F.col("materialized") == INCREMENTAL) & (F.col("batch_size") == "day")).select("node")
    landed = _covered(runs, "success").groupBy("node").agg(F.date_sub(F.max("stop"), 1).alias("newest_day"))
    # A single value, the same for every table.
    newest = F.lit(events.agg(F.max("event_at")).first()[0]).cast("timestamp_ntz")
    return tables.join(landed, "node", "left").select(
        "node",
        "newest_day",
        newest.alias("newest_event_at"),
        F.date_diff(newest.cast("date"), "newest_day").alias("lag_days"),
    )
