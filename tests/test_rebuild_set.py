"""The rebuild set on small catalogs built here, with and without an error finding.

Every bundled catalog carries at least one error finding, so the selected
set there is always empty; these rows exercise the selection itself.
"""

from __future__ import annotations

from windowmart.jobs import catalog, marts
from windowmart.plans import impact
from windowmart.sources.sinks import Warehouse

CHANGES = "node string, column_name string, change string, old_type string, new_type string"
FINDINGS = "parent string, child string, severity string"
CONFIGS = "node string, kind string"
LAYERS = "node string, layer int"


def _frames(spark, findings):
    changes = spark.createDataFrame(
        [
            ("model.p.stg", "email", "added", None, "varchar"),
            ("model.p.stg", "phone", "retyped", "bigint", "varchar"),
            ("seed.p.raw", "id", "retyped", "int", "bigint"),
        ],
        CHANGES,
    )
    configs = spark.createDataFrame(
        [
            ("seed.p.raw", "seed"),
            ("model.p.stg", "model"),
            ("model.p.dim", "model"),
            ("model.p.fct", "model"),
            ("model.p.other", "model"),
        ],
        CONFIGS,
    )
    layers = spark.createDataFrame(
        [("seed.p.raw", 0), ("model.p.stg", 1), ("model.p.dim", 2), ("model.p.fct", 3), ("model.p.other", 1)],
        LAYERS,
    )
    return changes, spark.createDataFrame(findings, FINDINGS), configs, layers


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_changed_and_impacted_models_with_layers(spark):
    findings = [
        ("model.p.stg", "model.p.dim", "warning"),
        ("model.p.stg", "model.p.dim", "warning"),
        ("seed.p.raw", "model.p.stg", "warning"),
        ("model.p.dim", "model.p.fct", "warning"),
    ]
    out = impact.rebuild_set(*_frames(spark, findings))
    assert out.columns == ["node", "reason", "layer"]
    # The seed is changed but is not a model; stg is both changed and a
    # child of a finding, and "changed" wins; each node appears once.
    assert _rows(out) == [
        ("model.p.dim", "impacted", 2),
        ("model.p.fct", "impacted", 3),
        ("model.p.stg", "changed", 1),
    ]


def test_nothing_is_rebuilt_behind_an_error(spark):
    findings = [
        ("model.p.stg", "model.p.dim", "warning"),
        ("model.p.dim", "model.p.fct", "error"),
    ]
    assert impact.rebuild_set(*_frames(spark, findings)).count() == 0


def test_no_findings_rebuilds_only_changed_models(spark):
    out = impact.rebuild_set(*_frames(spark, []))
    assert _rows(out) == [("model.p.stg", "changed", 1)]


def test_selected_models_are_built_in_layer_order(spark, sf_small):
    # Made-up set: the staging model has code here, the others only declared columns.
    selected = spark.createDataFrame(
        [("model.p.fct", 3), ("model.p.stg", 1), ("model.p.dim", 2), ("model.p.gone", 1), ("model.p.loop", None)], LAYERS
    )
    columns = spark.createDataFrame(
        [
            ("model.p.fct", "Total", "DECIMAL(18,2)", 2),
            ("model.p.fct", "id", "bigint", 1),
            ("model.p.dim", "name", "varchar", 1),
            ("model.p.loop", "at", "timestamp", 1),
            ("model.p.stg", "unused", "varchar", 1),
        ],
        "node string, column_name string, data_type string, ordinal int",
    )
    wh = Warehouse.isolated(spark, "rebuild_order")
    code = {"model.p.stg": lambda _: marts.stg_customers(spark, sf_small)}
    built = catalog.build_selected(selected, columns, wh, code)
    assert built == ["model.p.stg", "model.p.dim", "model.p.fct", "model.p.loop"]
    assert {r["object_name"] for r in wh.tables().collect()} == {"model_p_stg", "model_p_dim", "model_p_fct", "model_p_loop"}
    assert wh.read("model_p_fct").dtypes == [("id", "bigint"), ("Total", "decimal(18,2)")]
    assert wh.read("model_p_stg").count() == marts.stg_customers(spark, sf_small).count() > 0


def test_a_change_decides_what_the_schema_holds(spark, sf_small, monkeypatch):
    schema = "rebuild_of_change"
    # The given change breaks references, so nothing is built.
    assert catalog.selective_rebuild(spark, sf_small, schema).isEmpty()
    assert spark.catalog.listTables(schema) == []
    # The same change with no column lineage breaks nothing.
    whole = catalog._findings
    monkeypatch.setattr(catalog, "_findings", lambda spark, data_dir: whole(spark, data_dir).limit(0))
    rows = catalog.selective_rebuild(spark, sf_small, schema).collect()
    assert rows and {r["reason"] for r in rows} == {"changed"}
    after = catalog._t(spark, sf_small, "column_snapshots").where(f"snapshot_id = {catalog.AFTER}")
    declared = {r["node"] for r in after.select("node").distinct().collect()}
    assert {t.name for t in spark.catalog.listTables(schema)} == {catalog.table_name(r["node"]) for r in rows if r["node"] in declared}
