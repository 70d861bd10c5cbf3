"""Selected models built into a schema of their own."""

from __future__ import annotations

import pytest

from windowmart.jobs import marts
from windowmart.session import fresh_name
from windowmart.sources.sinks import SchemaExists

SELECTED = "node string, reason string, layer int"


def landed(wh) -> set[tuple[str, ...]]:
    return {tuple(r) for r in marts.list_isolated(wh).collect()}


def test_listing_names_the_schema_and_what_landed(spark, sf_small):
    before = {t.name for t in spark.catalog.listTables("default")}
    for _ in range(2):
        rows = {tuple(r) for r in marts.isolated_schema_build(spark, sf_small).collect()}
        assert rows == {
            ("staging", "raw_customers", "seed", "table"),
            ("staging", "raw_orders", "seed", "table"),
            ("staging", "stg_customers", "model", "table"),
        }
    assert {t.name for t in spark.catalog.listTables("default")} == before
    built, expected = spark.table("staging.stg_customers"), marts.stg_customers(spark, sf_small)
    assert built.exceptAll(expected).isEmpty() and expected.exceptAll(built).isEmpty()


def test_additive_change_builds_one_model(spark, sf_small):
    schema = fresh_name("staging")
    assert "email_lower" in marts.additive_change_rebuild(spark, sf_small, schema).columns
    assert {t.name for t in spark.catalog.listTables(schema)} == {"raw_customers", "raw_orders", "stg_customers"}


def test_rebuild_set_builds_by_layer_with_its_inputs(spark, sf_small):
    selected = spark.createDataFrame([("fct_orders", "impacted", 3), ("dim_customers", "changed", 2)], SELECTED)
    wh = marts.rebuild_selected(spark, sf_small, selected, fresh_name("staging"))
    assert {r[1] for r in landed(wh) if r[2] == "model"} == {"stg_customers", "stg_orders", "dim_customers", "fct_orders"}
    assert wh.read("fct_orders").count() == marts.fct_orders(spark, sf_small).count()


def test_empty_rebuild_set_builds_nothing(spark, sf_small):
    wh = marts.rebuild_selected(spark, sf_small, spark.createDataFrame([], SELECTED), fresh_name("staging"))
    assert landed(wh) == set()


def test_foreign_schema_is_left_alone(spark, sf_small):
    schema = fresh_name("foreign")
    spark.sql(f"CREATE DATABASE {schema}")
    with pytest.raises(SchemaExists):
        marts.isolated_schema_build(spark, sf_small, schema=schema)
    assert not spark.catalog.listTables(schema)
