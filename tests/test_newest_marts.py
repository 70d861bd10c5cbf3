"""Marts of the newest versions: ties, nulls and row order. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest

from windowmart.jobs import marts
from windowmart.sources.sinks import Warehouse
from windowmart.sources.tables import read_table

CUSTOMERS = [
    (1, "Ann", "Old", "a@x", "2026-01-01"),
    (1, "Ann", None, "a@y", "2026-01-02"),  # An older version must not fill this null.
    (2, None, "Tie", "z", "2026-01-01"),
    (2, "Bo", "Tie", None, "2026-01-01"),
    (2, "Bo", "Tie", "b", "2026-01-01"),
    (2, "Bo", "Tie", "b", "2026-01-01"),
    (3, "Élan", "V", None, "2026-01-01"),
    (3, "Zoe", "V", None, "2026-01-01"),  # É comes after Z by code point.
]
ORDERS = [
    (10, 1, "2026-01-05", "pending", "5.00", "2026-01-05"),
    (10, 2, "2026-01-05", "completed", "5.00", "2026-01-06"),
    (11, 1, None, None, None, "2026-01-05"),
    (12, 3, "2026-01-05", "pending", "-1.00", "2026-01-05"),
    (13, None, "2026-01-05", "pending", "0.00", "2026-01-05"),
    (14, 99, "2026-01-05", "pending", "7.00", "2026-01-05"),
]


def test_load_applied_twice_changes_nothing(spark, odd):
    exports = [read_table(spark, odd, name) for name in ("raw_customers", "raw_orders")]
    wh = Warehouse.fresh(spark, "loads")
    old = [df.where("updated_at < '2026-03-01'") for df in exports]
    new = [df.where("updated_at >= '2026-03-01'") for df in exports]
    marts.refresh_newest_marts(wh, *old, 0)
    once = sorted(map(str, marts.refresh_newest_marts(wh, *new, 1).collect()))
    assert sorted(map(str, marts.refresh_newest_marts(wh, *new, 2).collect())) == once


@pytest.mark.parametrize("seed", [1, 2])
def test_one_row_per_key_whatever_the_row_order(spark, seed):
    rng = random.Random(seed)
    wh = Warehouse.fresh(spark, "versions")
    for name, rows, schema in (
        ("customers", CUSTOMERS, "id bigint, first_name string, last_name string, email string, at string"),
        ("orders", ORDERS, "id bigint, customer_id bigint, d string, status string, a string, at string"),
    ):
        df = spark.createDataFrame(rng.sample(rows, len(rows)), schema).repartition(3)
        casts = {"at": "timestamp_ntz", "d": "date", "a": "decimal(18,2)"}
        names = {"at": "updated_at", "d": "order_date", "a": "amount"}
        wh.replace_table(name, df.select(*[df[c].cast(casts.get(c, df.schema[c].dataType.simpleString())).alias(names.get(c, c)) for c in df.columns]))
    for _ in range(2):
        facts = marts.build_newest_marts(wh, wh.name("customers"), wh.name("orders")).collect()
        assert {(r.order_id, r.customer_id, r.customer_name, r.status) for r in facts} == {
            (10, 2, "Bo Tie", "completed"),
            (11, 1, None, None),
            (12, 3, "Élan V", "pending"),
            (13, None, None, "pending"),
            (14, 99, None, "pending"),
        }
        assert len(facts) == 5
        assert sorted((r.customer_id, r.email) for r in wh.read("dim_customers").collect()) == [(1, "a@y"), (2, "b"), (3, None)]
