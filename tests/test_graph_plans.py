"""Catalog graph plans equal plain Python walks over the same small tables.

Layers, cycles, lineage, impact cones, cascade and anchored plans and the
selective rebuild have no compact SQL form, so each is recomputed here by
direct graph search over the rows and compared with the Spark job.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque

import pytest

from tests.oracle import duckdb_rows, multiset
from windowmart.jobs import catalog
from windowmart.plans import catalog as plan

START, END = dt.date(2026, 1, 10), dt.date(2026, 1, 11)


def _rows(data_dir: str, sql: str) -> list[dict]:
    cols, rows = duckdb_rows(data_dir, sql)
    return [dict(zip(cols, r)) for r in rows]


def _configs(data_dir: str) -> dict[str, dict]:
    return {r["node"]: r for r in _rows(data_dir, "SELECT * FROM node_configs")}


def _edges(data_dir: str) -> set[tuple[str, str]]:
    return {(r["parent"], r["child"]) for r in _rows(data_dir, "SELECT parent, child FROM node_edges")}


def _widening(data_dir: str) -> dict[tuple[str, str], dict]:
    return {(r["parent"], r["child"]): r for r in _rows(data_dir, catalog.WIDENING_RESOLUTION_SQL)}


def _reach(adj: dict, start) -> dict:
    """Fewest-edge distance from ``start`` to every other reachable node."""
    dist = {start: 0}
    queue = deque([start])
    while queue:
        n = queue.popleft()
        for m in adj.get(n, ()):
            if m not in dist:
                dist[m] = dist[n] + 1
                queue.append(m)
    dist.pop(start)
    return dist


def _on_cycle(nodes, edges) -> set:
    adj = defaultdict(set)
    for p, c in edges:
        adj[p].add(c)
    return {n for n in nodes if n in _reach_with_self(adj, n)}


def _reach_with_self(adj, start) -> set:
    seen, queue = set(), deque(adj.get(start, ()))
    while queue:
        n = queue.popleft()
        if n in seen:
            continue
        seen.add(n)
        queue.extend(adj.get(n, ()))
    return seen


def _downstream_of(seeds, edges) -> set:
    adj = defaultdict(set)
    for p, c in edges:
        adj[p].add(c)
    out = set(seeds)
    for s in seeds:
        out |= _reach_with_self(adj, s)
    return out


def _longest_from_roots(nodes, edges) -> dict:
    """Longest edge path to each node from a node with no parent; acyclic part only."""
    parents = defaultdict(set)
    for p, c in edges:
        parents[c].add(p)
    memo: dict = {}

    def layer(n):
        if n not in memo:
            memo[n] = 0 if not parents[n] else 1 + max(layer(p) for p in parents[n])
        return memo[n]

    return {n: layer(n) for n in nodes}


def _compare(df, cols, expected_rows):
    got = multiset(tuple(r) for r in df.select(*cols).collect())
    want = multiset(expected_rows)
    assert got == want, f"missing {list((want - got).items())[:5]}; extra {list((got - want).items())[:5]}"


@pytest.fixture(params=["sf_small", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_node_layers(spark, data_dir):
    configs = _configs(data_dir)
    edges = {(p, c) for p, c in _edges(data_dir) if p in configs and c in configs}
    bad = _downstream_of(_on_cycle(configs, edges), edges)
    good = [n for n in configs if n not in bad]
    layers = _longest_from_roots(good, {(p, c) for p, c in edges if c in good})
    expected = [(n, layers.get(n), n in bad) for n in configs]
    _compare(catalog.node_layers(spark, data_dir), ["node", "layer", "on_cycle_path"], expected)


def test_lineage_cycle_check(spark, data_dir):
    edges = _edges(data_dir)
    nodes = {n for e in edges for n in e}
    cyclic = _on_cycle(nodes, edges)
    adj = defaultdict(set)
    for p, c in edges:
        adj[p].add(c)
    expected = []
    for n in cyclic:
        component = {m for m in cyclic if m == n or (n in _reach_with_self(adj, m) and m in _reach_with_self(adj, n))}
        expected.append((n, min(component), len(component)))
    _compare(catalog.lineage_cycle_check(spark, data_dir), ["node", "component", "size"], expected)


def test_lineage_closure(spark, data_dir):
    configs = _configs(data_dir)
    edges = _edges(data_dir)
    down, up = defaultdict(set), defaultdict(set)
    for p, c in edges:
        down[p].add(c)
        up[c].add(p)
    expected = []
    for t, cfg in configs.items():
        if cfg["materialized"] != "incremental":
            continue
        for direction, adj in (("downstream", down), ("upstream", up)):
            for n, d in _reach(adj, t).items():
                if n == t:
                    continue
                kind = configs[n]["kind"] if n in configs else None
                expected.append((t, n, direction, d, kind))
    _compare(catalog.lineage_closure(spark, data_dir), ["target", "node", "direction", "depth", "kind"], expected)


def test_column_impact_cone(spark, data_dir):
    changes = _rows(data_dir, catalog.SCHEMA_SNAPSHOT_DIFF_SQL)
    adj = defaultdict(set)
    for r in _rows(data_dir, "SELECT DISTINCT * FROM column_edges"):
        adj[(r["parent"], r["parent_column"])].add((r["child"], r["child_column"]))
    expected = []
    for ch in changes:
        if ch["change"] not in ("removed", "retyped"):
            continue
        start = (ch["node"], ch["column_name"])
        dist = {start: 0}
        queue = deque([start])
        while queue:
            n = queue.popleft()
            # A reference with no child column reaches the child node and stops.
            if n[1] is None:
                continue
            for m in adj.get(n, ()):
                if m not in dist:
                    dist[m] = dist[n] + 1
                    queue.append(m)
        for (node, col), d in dist.items():
            if (node, col) != start:
                expected.append((start[0], start[1], node, col, d))
    _compare(
        catalog.column_impact_cone(spark, data_dir),
        ["changed_node", "changed_column", "node", "column_name", "depth"],
        expected,
    )


def _incremental_graph(data_dir):
    configs = _configs(data_dir)
    inc = {n for n, c in configs.items() if c["materialized"] == "incremental"}
    widen = _widening(data_dir)
    edges = {e: widen[e] for e in _edges(data_dir) if e[0] in inc and e[1] in inc}
    return configs, inc, edges


def test_cascade_range_plan(spark, data_dir):
    configs, inc, edges = _incremental_graph(data_dir)
    errors = {c for (p, c), w in edges.items() if w["status"] == "error"}
    blocked = _downstream_of(errors | _on_cycle(inc, edges), edges)
    ok = [n for n in inc if n not in blocked]
    layers = _longest_from_roots(ok, {e for e in edges if e[1] in ok})
    ranges: dict = {}

    def rng(n):
        if n not in ranges:
            incoming = [(p, w) for (p, c), w in edges.items() if c == n]
            if not incoming:
                ranges[n] = (START, END)
            else:
                start = min(rng(p)[0] - dt.timedelta(days=w["lookback_days"]) for p, w in incoming)
                end = max(rng(p)[1] + dt.timedelta(days=w["lookahead_days"]) for p, w in incoming)
                begin = configs[n]["begin"]
                if begin is not None:
                    start = max(start, begin)
                ranges[n] = (start, end)
        return ranges[n]

    expected = [
        (n, None, None, None, "blocked") if n in blocked else (n, layers[n], *rng(n), "ok") for n in inc
    ]
    _compare(
        catalog.cascade_range_plan(spark, data_dir),
        ["node", "layer", "event_time_start", "event_time_end", "status"],
        expected,
    )


def test_anchored_range_plan(spark, data_dir):
    configs, inc, edges = _incremental_graph(data_dir)
    up = defaultdict(set)
    for p, c in edges:
        up[c].add(p)
    expected = []
    for anchor in inc:
        members = {anchor} | set(_reach(up, anchor))
        sub = {e: w for e, w in edges.items() if e[1] in members}
        blocked = any(w["status"] == "error" for w in sub.values()) or bool(_on_cycle(members, sub))
        if blocked:
            for n in members:
                expected.append((anchor, n, None, None, None, "blocked"))
            continue
        layer: dict = {}
        ranges: dict = {}

        def walk(n):
            if n not in ranges:
                outgoing = [(c, w) for (p, c), w in sub.items() if p == n]
                if n == anchor:
                    ranges[n], layer[n] = (START, END), 0
                else:
                    start = min(walk(c)[0] - dt.timedelta(days=w["lookback_days"]) for c, w in outgoing)
                    end = max(walk(c)[1] + dt.timedelta(days=w["lookahead_days"]) for c, w in outgoing)
                    begin = configs[n]["begin"]
                    if begin is not None:
                        start = max(start, begin)
                    ranges[n] = (start, end)
                    layer[n] = 1 + max(layer[c] for c, _ in outgoing)
            return ranges[n]

        for n in members:
            walk(n)
            expected.append((anchor, n, layer[n], *ranges[n], "ok"))
    rows = []
    for r in catalog.anchored_range_plan(spark, data_dir).collect():
        # The layer of a blocked anchor's rows is left open.
        layer_seen = r.layer if r.status == "ok" else None
        rows.append((r.anchor, r.node, layer_seen, r.event_time_start, r.event_time_end, r.status))
    want = multiset(expected)
    got = multiset(rows)
    assert got == want, f"missing {list((want - got).items())[:5]}; extra {list((got - want).items())[:5]}"


def test_selective_rebuild_and_savings(spark, data_dir):
    configs = _configs(data_dir)
    changes = _rows(data_dir, catalog.SCHEMA_SNAPSHOT_DIFF_SQL)
    findings = _rows(data_dir, catalog.BREAKING_REFERENCES_SQL)
    edges = _edges(data_dir)
    cfg_edges = {(p, c) for p, c in edges if p in configs and c in configs}
    bad = _downstream_of(_on_cycle(configs, cfg_edges), cfg_edges)
    layers = _longest_from_roots(
        [n for n in configs if n not in bad], {(p, c) for p, c in cfg_edges if c not in bad}
    )

    def is_model(n):
        return n in configs and configs[n]["kind"] == "model"

    changed = {c["node"] for c in changes}
    if any(f["severity"] == "error" for f in findings):
        selected = {}
    else:
        selected = {f["child"]: "impacted" for f in findings}
        selected.update({n: "changed" for n in changed})
        selected = {n: r for n, r in selected.items() if is_model(n)}
    expected = [(n, r, layers.get(n)) for n, r in selected.items()]
    _compare(catalog.selective_rebuild(spark, data_dir), ["node", "reason", "layer"], expected)

    cone = {n for n in _downstream_of({n for n in changed if is_model(n)}, edges) if is_model(n)}
    saved = len(cone) - len(selected)
    pct = saved * 100 // len(cone) if cone else 0
    _compare(
        catalog.rebuild_savings(spark, data_dir),
        ["selected", "cone", "saved", "saved_pct"],
        [(len(selected), len(cone), saved, pct)],
    )


def _run_days(run: dict) -> set[dt.date]:
    start, end = run["event_time_start"], run["event_time_end"]
    if start is None or end is None:
        return set()
    return {start + dt.timedelta(days=k) for k in range((end - start).days)}


def _stretches(days: set[dt.date]) -> list[tuple[dt.date, dt.date]]:
    starts = sorted(d for d in days if d - dt.timedelta(days=1) not in days)
    ends = sorted(d + dt.timedelta(days=1) for d in days if d + dt.timedelta(days=1) not in days)
    return list(zip(starts, ends))


def _expected_unbuilt(configs: dict, layers: dict, runs: list[dict], end: dt.date) -> list[tuple]:
    expected = []
    for node, config in configs.items():
        if config["materialized"] != "incremental" or config["begin"] is None:
            continue
        due = {config["begin"] + dt.timedelta(days=k) for k in range(max(0, (end - config["begin"]).days))}
        own = [r for r in runs if r["node"] == node]
        for r in own:
            if r["status"] == "success":
                due -= _run_days(r)
        for start, stop in _stretches(due):
            failed = sum(r["status"] == "error" and any(start <= d < stop for d in _run_days(r)) for r in own)
            expected.append((node, start, stop, (stop - start).days, failed, layers.get(node)))
    return expected


UNBUILT = ["node", "range_start", "range_end", "days", "failed_runs", "layer"]


def test_unbuilt_range_plan(spark, data_dir):
    newest = _rows(data_dir, "SELECT max(event_at) AS m FROM raw_events")[0]["m"]
    layers = {r["node"]: r["layer"] for r in catalog.node_layers(spark, data_dir).collect()}
    runs = _rows(data_dir, "SELECT * FROM run_log")
    expected = _expected_unbuilt(_configs(data_dir), layers, runs, newest.date() + dt.timedelta(days=1))
    assert expected
    _compare(catalog.unbuilt_range_plan(spark, data_dir), UNBUILT, expected)


def test_unbuilt_ranges_between_overlapping_runs(spark):
    # Made-up runs: overlapping, nested, before begin, behind the end, without bounds, inverted, and none at all.
    begin, end = dt.date(2026, 1, 5), dt.date(2026, 1, 31)
    spans = [(1, 3), (4, 8), (6, 7), (7, 10), (10, 11), (14, 20), (15, 16), (18, 21), (24, 24), (26, 25), (29, 40), (31, 33)]
    runs = [("a", dt.date(2026, 1, 1) + dt.timedelta(s - 1), dt.date(2026, 1, 1) + dt.timedelta(e - 1), "success") for s, e in spans]
    runs += [("a", None, dt.date(2026, 1, 30), "success"), ("a", dt.date(2026, 1, 10), dt.date(2026, 1, 13), "error")]
    runs += [("a", dt.date(2026, 1, 22), dt.date(2026, 1, 23), "Success"), ("b", None, None, "error")]
    nodes = [("a", "incremental", begin), ("b", "incremental", begin), ("c", "incremental", None), ("d", "table", begin), ("e", "incremental", end)]
    names = ["node", "event_time_start", "event_time_end", "status"]
    got = plan.unbuilt_ranges(
        spark.createDataFrame(nodes, "node string, materialized string, begin date"),
        spark.createDataFrame([("a", "b")], "parent string, child string"),
        spark.createDataFrame(runs, "node string, event_time_start date, event_time_end date, status string"),
        end,
    )
    configs = {n: {"materialized": m, "begin": b} for n, m, b in nodes}
    expected = _expected_unbuilt(configs, {"a": 0, "b": 1}, [dict(zip(names, r)) for r in runs], end)
    assert len(expected) == 3
    _compare(got, UNBUILT, expected)


RADIUS = ["node", "direct_consumers", "downstream_models", "downstream_depth", "source_seeds"]


def _expected_radius(kinds: dict[str, str], edges: set[tuple[str, str]]) -> list[tuple]:
    adj = defaultdict(set)
    for p, c in edges:
        adj[p].add(c)
    below = {n: _reach(adj, n) for n in kinds}
    return [
        (
            n,
            len(adj[n] - {n}),
            sum(kinds.get(m) == "model" for m in found),
            max(found.values(), default=0),
            sum(kinds[s] == "seed" and n in below[s] for s in kinds),
        )
        for n, found in below.items()
    ]


def test_blast_radius_report(spark, data_dir):
    kinds = {n: c["kind"] for n, c in _configs(data_dir).items()}
    _compare(catalog.blast_radius_report(spark, data_dir), RADIUS, _expected_radius(kinds, _edges(data_dir)))


def test_blast_radius_with_cycles_and_shared_parents(spark):
    # Made-up graph: a diamond, a cycle, an edge to itself, and a node that the catalog lacks.
    edges = [("s", "a"), ("s", "b"), ("a", "c"), ("b", "c"), ("a", "c"), ("c", "d"), ("d", "a"), ("b", "b"), ("t", "x"), ("x", "b")]
    kinds = {"s": "seed", "t": "seed", "a": "model", "b": "model", "c": "model", "d": "model", "alone": "model"}
    got = plan.blast_radius(
        spark.createDataFrame(list(kinds.items()), "node string, kind string"),
        spark.createDataFrame(edges, "parent string, child string"),
    )
    _compare(got, RADIUS, _expected_radius(kinds, set(edges)))


OUTDATED = ["node", "range_start", "range_end", "days", "direct_days", "layer"]


def _expected_outdated(incremental: set[str], reads: dict, runs: list[dict], layers: dict) -> list[tuple]:
    built: dict = {}
    for r in runs:
        if r["status"] == "success" and r["node"] in incremental:
            for d in _run_days(r):
                built[r["node"], d] = max(r["finished_at"], built.get((r["node"], d), r["finished_at"]))

    def read_by(node, day):
        for (parent, child), (back, ahead) in reads.items():
            if child == node:
                yield from ((parent, day + dt.timedelta(days=k)) for k in range(-back, ahead + 1))

    inputs = {nd: [p for p in read_by(*nd) if p in built] for nd in built}
    direct = {nd for nd, found in inputs.items() if any(built[p] > built[nd] for p in found)}
    outdated = set(direct)
    while more := {nd for nd, found in inputs.items() if nd not in outdated and any(p in outdated for p in found)}:
        outdated |= more
    expected = []
    for node in {n for n, _ in outdated}:
        for start, stop in _stretches({d for n, d in outdated if n == node}):
            days = [start + dt.timedelta(days=k) for k in range((stop - start).days)]
            expected.append((node, start, stop, len(days), sum((node, d) in direct for d in days), layers.get(node)))
    return expected


def test_outdated_range_plan(spark, data_dir):
    layers = {r["node"]: r["layer"] for r in catalog.node_layers(spark, data_dir).collect()}
    incremental = {n for n, c in _configs(data_dir).items() if c["materialized"] == "incremental"}
    reads = {
        e: (w["lookback_days"], w["lookahead_days"])
        for e, w in _widening(data_dir).items()
        if w["status"] == "ok" and incremental.issuperset(e)
    }
    expected = _expected_outdated(incremental, reads, _rows(data_dir, "SELECT * FROM run_log"), layers)
    assert expected
    _compare(catalog.outdated_range_plan(spark, data_dir), OUTDATED, expected)
