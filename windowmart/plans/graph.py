"""Graph traversals over edge tables, as iterated DataFrame joins.

Lineage graphs are tables of edges, so every traversal here is a loop of
joins on the driver whose rounds equal the depth of the graph, never a
collect of the graph. Each round's result is written as Parquet into the
session's shared work folder and read back, which cuts the growing
lineage; visited rows are anti-joined away, so cycles end the loop instead
of extending it.

Writing files rather than checkpointing keeps real size statistics on
every round's result: a checkpointed DataFrame reports no size, so the
planner treats it as huge, plans shuffles for joins of a few hundred rows
and injects runtime Bloom filters sized for millions of rows into every
task. With file sizes known, small rounds get size-checked broadcast
joins and large ones keep sort-merge joins.

The rows found in a round are written every round. The accumulated set
(visited nodes, finished layers) is a union of those written pieces, so
its plan only widens by one scan per round; it is itself rewritten every
``COMPACT_EVERY`` rounds to keep that union short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windowmart.session import fresh_name, work_root

COMPACT_EVERY = 8


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared work folder and read it back."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/graph/{fresh_name('round')}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def reach(
    seeds: DataFrame,
    edges: DataFrame,
    group: Sequence[str],
    node: Sequence[str],
    src: Sequence[str],
    dst: Sequence[str],
    expandable: Column | None = None,
) -> DataFrame:
    """Every node reachable from each group's seed nodes, with the fewest edges.

    ``seeds`` has the ``group`` and ``node`` columns; ``edges`` maps the
    ``src`` columns to the ``dst`` columns, matched positionally with
    ``node``. Returns ``group + node + [depth]`` for depth >= 1; the seeds
    themselves are never listed, even when a cycle leads back to them.
    ``expandable`` (over ``node`` columns) stops the walk at nodes where it
    is false; such nodes are listed but not expanded. Keys compare
    null-safely.
    """
    group, node = list(group), list(node)
    keys = group + node
    visited = store(seeds.select(*keys).distinct().withColumn("depth", F.lit(0)))
    frontier = visited
    # Stored once: every round reads the edges again.
    renamed = store(
        edges.select(
            *[F.col(s).alias(f"_src{i}") for i, s in enumerate(src)],
            *[F.col(d).alias(n) for d, n in zip(dst, node)],
        ).distinct()
    )
    rounds = 0
    while True:
        rounds += 1
        if expandable is not None:
            frontier = frontier.where(expandable)
        f = frontier.select(
            *group, *[F.col(n).alias(f"_src{i}") for i, n in enumerate(node)], F.col("depth").alias("_d")
        )
        cond = [f[f"_src{i}"].eqNullSafe(renamed[f"_src{i}"]) for i in range(len(node))]
        # The depth comes from the frontier rows, not from a literal of the
        # round number, so every round runs the same plan and reuses its
        # generated code.
        step = f.join(renamed, cond).select(
            *[f[g] for g in group], *[renamed[n] for n in node], (f["_d"] + 1).alias("depth")
        ).distinct()
        fresh = store(step.join(visited, _null_safe(step, visited, keys), "left_anti"))
        if fresh.isEmpty():
            break
        visited = visited.unionByName(fresh)
        if rounds % COMPACT_EVERY == 0:
            visited = store(visited)
        frontier = fresh
    return visited.where(F.col("depth") > 0)


def kahn_layers(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Longest-path layer of every node, null for nodes on or below a cycle.

    ``nodes`` has ``node``; ``edges`` has distinct ``src`` and ``dst``
    among those nodes. Round ``k`` assigns layer ``k`` to the nodes whose
    parents all have layers, which is the longest path from a node with no
    parent. Nodes on a cycle, or reachable from one, never become ready.
    """
    result = layered_ranges(
        nodes.select(F.lit(0).alias("g"), "node", F.lit(None).cast("date").alias("begin")),
        edges.select(
            F.lit(0).alias("g"), "src", "dst", F.lit(0).alias("lb"), F.lit(0).alias("la")
        ),
        None,
        None,
    )
    return nodes.select("node").join(result.select("node", "layer"), "node", "left")


def layered_ranges(
    nodes: DataFrame,
    edges: DataFrame,
    seed_start,
    seed_end,
) -> DataFrame:
    """Kahn's rounds per group, carrying a date range along the edges.

    ``nodes``: ``g, node, begin``; ``edges``: distinct ``g, src, dst, lb, la``
    in processing order. Nodes without an incoming edge start at layer 0
    with ``[seed_start, seed_end)``. A node becomes ready once every
    incoming edge's source is done; its layer is one more than the largest
    of theirs, its start the earliest ``start - lb`` over those edges
    (clamped up to its ``begin``) and its end the latest ``end + la``.
    Returns ``g, node, layer, start, end`` for every node that became ready.
    """
    key = ["g", "node"]
    # Stored once: every round reads both again.
    nodes, edges = store(nodes), store(edges)
    indeg = edges.groupBy("g", F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("left"))
    roots = nodes.join(indeg, key, "left_anti").select(
        "g",
        "node",
        F.lit(0).alias("layer"),
        F.lit(seed_start).cast("date").alias("start"),
        F.lit(seed_end).cast("date").alias("end"),
    )
    done = store(roots)
    frontier = done
    remaining = store(indeg)
    layer = 0
    while True:
        out_edges = edges.join(frontier.select("g", F.col("node").alias("src")), ["g", "src"])
        dec = out_edges.groupBy("g", F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("d"))
        remaining = store(
            remaining.join(dec, key, "left").select(
                "g", "node", (F.col("left") - F.coalesce("d", F.lit(0))).alias("left")
            )
        )
        ready = remaining.where(F.col("left") == 0).select("g", F.col("node").alias("dst"))
        remaining = remaining.where(F.col("left") > 0)
        incoming = edges.join(ready, ["g", "dst"]).join(
            done.select("g", F.col("node").alias("src"), F.col("layer").alias("src_layer"), "start", "end"),
            ["g", "src"],
        )
        # A node is ready in the round after its last parent, so its layer
        # is one more than its parents' largest; taking it from the rows
        # keeps the round number out of the plan and its generated code.
        proposed = incoming.groupBy("g", F.col("dst").alias("node")).agg(
            (F.max("src_layer") + 1).alias("layer"),
            F.min(F.date_sub("start", F.coalesce("lb", F.lit(0)))).alias("s"),
            F.max(F.date_add("end", F.coalesce("la", F.lit(0)))).alias("e"),
        )
        fresh = store(
            proposed.join(nodes, key).select(
                "g",
                "node",
                F.col("layer").cast("int").alias("layer"),
                F.when(F.col("begin").isNotNull() & (F.col("s") < F.col("begin")), F.col("begin"))
                .otherwise(F.col("s"))
                .alias("start"),
                F.col("e").alias("end"),
            )
        )
        if fresh.isEmpty():
            break
        layer += 1
        done = done.unionByName(fresh)
        if layer % COMPACT_EVERY == 0:
            done = store(done)
        frontier = fresh
    return done


def cycle_components(edges: DataFrame) -> DataFrame:
    """Nodes on a directed cycle, grouped by strongly connected component.

    ``edges`` has ``src`` and ``dst``. Returns ``node, component, size``
    where ``component`` is the smallest node name of the component. Nodes
    that cannot lie on a cycle are first trimmed away; then each phase
    colours every node with the smallest name that reaches it, and the
    nodes of colour ``c`` that reach ``c`` back form the component of
    ``c``. Found components are removed and the phases repeat.
    """
    e = store(edges.select("src", "dst").distinct())
    self_loops = e.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node")).distinct()
    e = _trim(e)
    found: list[DataFrame] = []
    while not e.isEmpty():
        nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
        color = store(nodes.withColumn("color", F.col("node")))
        while True:
            pushed = e.join(color.select(F.col("node").alias("src"), "color"), "src").groupBy(
                F.col("dst").alias("node")
            ).agg(F.min("color").alias("c"))
            updated = store(
                color.join(pushed, "node", "left").select(
                    "node",
                    F.when(F.col("c").isNotNull() & (F.col("c") < F.col("color")), F.col("c"))
                    .otherwise(F.col("color"))
                    .alias("color"),
                    (F.col("c").isNotNull() & (F.col("c") < F.col("color"))).alias("changed"),
                )
            )
            color = updated.select("node", "color")
            if updated.where("changed").isEmpty():
                break
        same = (
            e.join(color.select(F.col("node").alias("src"), F.col("color").alias("cs")), "src")
            .join(color.select(F.col("node").alias("dst"), F.col("color").alias("cd")), "dst")
            .where(F.col("cs") == F.col("cd"))
            .select("src", "dst", F.col("cs").alias("color"))
        )
        roots = color.where(F.col("node") == F.col("color")).select(F.col("color").alias("g"), "node")
        # Walking edges backwards from a root stays inside its colour, since
        # every edge of ``same`` joins two nodes of one colour.
        members = reach(roots, same, ["g"], ["node"], ["dst"], ["src"])
        component = store(
            roots.unionByName(members.select("g", "node")).select(
                "node", F.col("g").alias("component")
            )
        )
        found.append(component)
        gone = component.select("node")
        e = e.join(gone.withColumnRenamed("node", "src"), "src", "left_anti").join(
            gone.withColumnRenamed("node", "dst"), "dst", "left_anti"
        )
        e = _trim(store(e))
    if not found:
        spark = edges.sparkSession
        return spark.createDataFrame([], "node string, component string, size bigint")
    allc = found[0]
    for c in found[1:]:
        allc = allc.unionByName(c)
    sizes = allc.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    sized = allc.join(sizes, "component")
    looped = sized.join(self_loops.withColumn("_self", F.lit(True)), "node", "left")
    return looped.where((F.col("size") >= 2) | F.col("_self").isNotNull()).select(
        "node", "component", F.col("size").cast("bigint")
    )


def _trim(e: DataFrame) -> DataFrame:
    """Drop edges touching nodes with no incoming or no outgoing edge, repeatedly."""
    while True:
        ins = e.select(F.col("dst").alias("n")).distinct()
        outs = e.select(F.col("src").alias("n")).distinct()
        live = ins.join(outs, "n")
        kept = store(
            e.join(live.withColumnRenamed("n", "src"), "src", "left_semi").join(
                live.withColumnRenamed("n", "dst"), "dst", "left_semi"
            )
        )
        if kept.count() == e.count():
            return kept
        e = kept
