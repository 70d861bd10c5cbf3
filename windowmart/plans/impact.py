"""Change impact: what a schema change breaks and what must be rebuilt.

A change is the difference between two column snapshots. Findings come
from joining the changes to the baseline's column lineage, one hop. The
gate passes when no finding is an error; the rebuild set is the changed
and impacted models, and nothing at all when the gate fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windowmart.plans.graph import reach

REMOVED_RULE = "column-removed-with-active-references"
NARROWED_RULE = "column-narrowed-with-active-references"
RETYPED_RULE = "column-retyped-with-active-references"


def normalized_type(col: str) -> Column:
    """Type names compare without case or edge spaces."""
    return F.lower(F.trim(F.col(col)))


def snapshot(snapshots: DataFrame, snapshot_id: int) -> DataFrame:
    """One snapshot's columns, one row per node and column."""
    return (
        snapshots.where(F.col("snapshot_id") == F.lit(snapshot_id))
        .select("node", "column_name", normalized_type("data_type").alias("data_type"))
        .dropDuplicates(["node", "column_name"])
    )


def _diff(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    b = before.select(*keys, F.col("data_type").alias("old_type"), F.lit(True).alias("_b"))
    a = after.select(*keys, F.col("data_type").alias("new_type"), F.lit(True).alias("_a"))
    joined = b.join(a, keys, "full")
    change = (
        F.when(F.col("_b").isNull(), "added")
        .when(F.col("_a").isNull(), "removed")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *keys, "change", "old_type", "new_type"
    )


def schema_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Columns added, removed or retyped between two snapshots."""
    return _diff(before, after, ["node", "column_name"])


def change_history(snapshots: DataFrame) -> DataFrame:
    """Every snapshot diffed against the one before it.

    Snapshot ids are few (one per capture), so pairing them is a window
    over the distinct ids; the column diff is one full outer join for all
    pairs at once.
    """
    ids = snapshots.select("snapshot_id").distinct()
    pairs = ids.select(
        "snapshot_id", F.lag("snapshot_id").over(Window.orderBy("snapshot_id")).alias("prev_snapshot_id")
    ).where(F.col("prev_snapshot_id").isNotNull())
    cols = snapshots.select(
        "snapshot_id", "node", "column_name", normalized_type("data_type").alias("data_type")
    ).dropDuplicates(["snapshot_id", "node", "column_name"])
    after = cols.join(pairs, "snapshot_id")
    before = cols.withColumnRenamed("snapshot_id", "prev_snapshot_id").join(pairs, "prev_snapshot_id")
    keys = ["snapshot_id", "prev_snapshot_id", "node", "column_name"]
    return _diff(before, after, keys)


def _decimal_part(col: str, index: int) -> Column:
    return F.regexp_extract(F.col(col), r"^decimal\((\d+),\s*(\d+)\)$", index).try_cast("int")


def narrows(old: str, new: str) -> Column:
    """Whether a retyping narrows a numeric column.

    bigint to integer; double to integer, bigint or any decimal; decimal
    to integer, bigint or a decimal with a smaller precision or scale.
    """
    o, n = F.col(old), F.col(new)
    ints = n.isin("integer", "bigint")
    new_dec = n.startswith("decimal")
    old_dec = o.startswith("decimal")
    smaller = (_decimal_part(new, 1) < _decimal_part(old, 1)) | (_decimal_part(new, 2) < _decimal_part(old, 2))
    return (
        ((o == "bigint") & (n == "integer"))
        | ((o == "double") & (ints | new_dec))
        | (old_dec & (ints | (new_dec & smaller)))
    )


def breaking_references(changes: DataFrame, column_edges: DataFrame) -> DataFrame:
    """One finding per baseline reference to a removed or retyped column."""
    refs = column_edges.select("parent", "parent_column", "child", "child_column").distinct()
    hits = changes.where(F.col("change").isin("removed", "retyped")).select(
        F.col("node").alias("parent"), F.col("column_name").alias("parent_column"), "change", "old_type", "new_type"
    )
    found = refs.join(hits, ["parent", "parent_column"])
    rule = (
        F.when(F.col("change") == "removed", REMOVED_RULE)
        .when(narrows("old_type", "new_type"), NARROWED_RULE)
        .otherwise(RETYPED_RULE)
    )
    severity = F.when(F.col("change") == "removed", "error").when(narrows("old_type", "new_type"), "error").otherwise("warning")
    return found.select(
        "parent", "parent_column", "child", "child_column", rule.alias("rule"), severity.alias("severity")
    )


def change_summary(changes: DataFrame, findings: DataFrame) -> DataFrame:
    """One row: changed models and columns, errors, warnings, and the verdict.

    Changes and findings are tagged and unioned so that a single aggregate
    produces the row; it is well-defined (all zeros, passing) when there
    are no changes.
    """
    tagged = changes.select(
        F.lit("c").alias("_t"), "node", F.lit(None).cast("string").alias("severity")
    ).unionByName(findings.select(F.lit("f").alias("_t"), F.lit(None).cast("string").alias("node"), "severity"))
    is_c = F.col("_t") == "c"
    is_f = F.col("_t") == "f"
    row = tagged.agg(
        F.count_distinct(F.when(is_c, F.col("node"))).alias("changed_models"),
        F.count_if(is_c).alias("changed_columns"),
        F.count_if(is_f & (F.col("severity") == "error")).alias("breaking"),
        F.count_if(is_f & (F.col("severity") == "warning")).alias("warnings"),
    )
    return row.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("changed_models", "changed_columns", "breaking", "warnings")],
        (F.col("breaking") == 0).alias("passes"),
    )


def rebuild_set(changes: DataFrame, findings: DataFrame, configs: DataFrame, layers: DataFrame) -> DataFrame:
    """Changed or impacted models with their layer; empty when any finding is an error.

    The error check is a semi-join against the error findings, so the set
    is computed without collecting anything.
    """
    changed = changes.select("node", F.lit("changed").alias("reason"))
    impacted = findings.select(F.col("child").alias("node"), F.lit("impacted").alias("reason"))
    union = changed.unionByName(impacted)
    chosen = union.groupBy("node").agg(F.min("reason").alias("reason"))
    models = configs.where(F.col("kind") == "model").select("node")
    # At most one row, so broadcasting it is bounded whatever the findings hold.
    any_error = F.broadcast(
        findings.where(F.col("severity") == "error").select(F.lit(1).alias("_k")).limit(1)
    )
    gated = (
        chosen.join(models, "node", "left_semi")
        .withColumn("_k", F.lit(1))
        .join(any_error, "_k", "left_anti")
        .drop("_k")
    )
    return gated.join(layers.select("node", "layer"), "node", "left").select(
        "node", "reason", F.col("layer").cast("int")
    )


def downstream_cone(changes: DataFrame, configs: DataFrame, edges: DataFrame) -> DataFrame:
    """Changed models plus every model reachable downstream of them, once each."""
    models = configs.where(F.col("kind") == "model").select("node")
    seeds = changes.select("node").distinct().join(models, "node", "left_semi").withColumn("g", F.lit(0))
    below = reach(seeds, edges.select("parent", "child"), ["g"], ["node"], ["parent"], ["child"])
    return seeds.select("node").unionByName(below.select("node")).distinct().join(models, "node", "left_semi")


def rebuild_savings(selected: DataFrame, cone: DataFrame) -> DataFrame:
    """Selected against cone counts, models saved and the floor percentage saved."""
    tagged = selected.select(F.lit("s").alias("_t"), "node").unionByName(cone.select(F.lit("c").alias("_t"), "node"))
    row = tagged.agg(
        F.count_distinct(F.when(F.col("_t") == "s", F.col("node"))).alias("selected"),
        F.count_distinct(F.when(F.col("_t") == "c", F.col("node"))).alias("cone"),
    )
    saved = F.col("cone") - F.col("selected")
    pct = F.when(F.col("cone") == 0, F.lit(0)).otherwise(F.floor(saved * 100 / F.col("cone")))
    return row.select(
        F.col("selected").cast("bigint"),
        F.col("cone").cast("bigint"),
        saved.cast("bigint").alias("saved"),
        pct.cast("int").alias("saved_pct"),
    )


def column_cone(changes: DataFrame, column_edges: DataFrame) -> DataFrame:
    """Every downstream column and node a removed or retyped column reaches.

    A reference with no child column (a join key or filter) reaches the
    child node with a null column, and the walk stops there.
    """
    starts = changes.where(F.col("change").isin("removed", "retyped")).select(
        F.col("node").alias("changed_node"),
        F.col("column_name").alias("changed_column"),
        F.col("node"),
        F.col("column_name"),
    )
    edges = column_edges.select("parent", "parent_column", "child", "child_column").distinct()
    found = reach(
        starts,
        edges,
        ["changed_node", "changed_column"],
        ["node", "column_name"],
        ["parent", "parent_column"],
        ["child", "child_column"],
        expandable=F.col("column_name").isNotNull(),
    )
    return found.select("changed_node", "changed_column", "node", "column_name", F.col("depth").cast("int"))
