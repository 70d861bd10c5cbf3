"""Customer and order marts: staging, dimension, fact table and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowmart.functions.rows import replicate
from windowmart.functions.windows import Widen, batch_window
from windowmart.operators import marts, quality
from windowmart.operators.reads import join_in_window
from windowmart.sources.sinks import Warehouse
from windowmart.sources.tables import read_table, table_path

ORDERS_BEGIN = dt.date(2026, 1, 1)


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers: ``id`` renamed to ``customer_id``."""
    return marts.stage_customers(_raw(spark, data_dir, "raw_customers"))


STG_CUSTOMERS_SQL = """
SELECT id AS customer_id, first_name, last_name, email FROM raw_customers
"""


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders: ``id`` renamed to ``order_id``."""
    return marts.stage_orders(_raw(spark, data_dir, "raw_orders"))


STG_ORDERS_SQL = """
SELECT id AS order_id, customer_id, order_date, status, amount FROM raw_orders
"""


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with ``full_name``."""
    return marts.customer_dimension(stg_customers(spark, data_dir))


DIM_CUSTOMERS_SQL = """
SELECT id AS customer_id, first_name, last_name, email,
       first_name || ' ' || last_name AS full_name
FROM raw_customers
"""


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact table: staged orders left-joined to the dimension."""
    return marts.order_facts(stg_orders(spark, data_dir), dim_customers(spark, data_dir))


FCT_ORDERS_SQL = """
SELECT o.id AS order_id, o.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       o.order_date, o.status, o.amount
FROM raw_orders o LEFT JOIN raw_customers c ON o.customer_id = c.id
"""


def build_marts(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """The whole marts job into ``wh``; returns the stored fact rows.

    Both raw tables are read with declared schemas, staging is published
    as views, and the dimension and fact tables are replaced in full. All
    output schemas are resolved before the first write.
    """
    raw_customers = _raw(spark, data_dir, "raw_customers")
    raw_orders = _raw(spark, data_dir, "raw_orders")
    planned = marts.customer_dimension(marts.stage_customers(raw_customers))
    _ = planned.schema, marts.order_facts(marts.stage_orders(raw_orders), planned).schema
    wh.replace_table("raw_customers", raw_customers)
    wh.replace_table("raw_orders", raw_orders)
    wh.create_view(
        "stg_customers",
        f"SELECT id AS customer_id, first_name, last_name, email FROM {wh.name('raw_customers')}",
    )
    wh.create_view(
        "stg_orders",
        "SELECT id AS order_id, customer_id, order_date, status, amount "
        f"FROM {wh.name('raw_orders')}",
    )
    dim = marts.customer_dimension(wh.read("stg_customers"))
    wh.replace_table("dim_customers", dim)
    fact = marts.order_facts(wh.read("stg_orders"), wh.read("dim_customers"))
    wh.replace_table("fct_orders", fact)
    return wh.read("fct_orders")


def customer_order_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the marts job in a fresh warehouse and return the fact table."""
    return build_marts(spark, data_dir, Warehouse.fresh(spark, "marts"))


CUSTOMER_ORDER_MARTS_BUILD_SQL = FCT_ORDERS_SQL


# Columns of the exports besides id and updated_at, in their order.
CUSTOMER_VALUES = ["first_name", "last_name", "email"]
ORDER_VALUES = ["customer_id", "order_date", "status", "amount"]


def build_newest_marts(wh: Warehouse, raw_customers: str, raw_orders: str) -> DataFrame:
    """The marts with one row per customer and one per order; returns the stored fact rows.

    ``raw_customers`` and ``raw_orders`` name the exports as SQL does. Staging
    views pick the newest version of each id, and the dimension and fact table
    are built from them and replaced in full.
    """
    customers = marts.newest_version_sql(raw_customers, "id", CUSTOMER_VALUES, "updated_at")
    orders = marts.newest_version_sql(raw_orders, "id", ORDER_VALUES, "updated_at")
    wh.create_view("stg_customers", f"SELECT id AS customer_id, first_name, last_name, email FROM ({customers})")
    wh.create_view("stg_orders", f"SELECT id AS order_id, customer_id, order_date, status, amount FROM ({orders})")
    wh.replace_table("dim_customers", marts.customer_dimension(wh.read("stg_customers")))
    wh.replace_table("fct_orders", marts.order_facts(wh.read("stg_orders"), wh.read("dim_customers")))
    return wh.read("fct_orders")


def customer_order_marts_as_described(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the newest version of each exported row; return the fact table."""
    exports = [f"parquet.`{table_path(data_dir, name)}`" for name in ("raw_customers", "raw_orders")]
    return build_newest_marts(Warehouse.fresh(spark, "newest"), *exports)


_NEWEST_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, {order}) AS rn FROM {table})
WHERE rn = 1
"""
CUSTOMER_ORDER_MARTS_AS_DESCRIBED_SQL = f"""
WITH c AS ({_NEWEST_SQL.format(table="raw_customers", order=", ".join(
    f"{k} DESC NULLS LAST" for k in ("first_name", "last_name", "email")))}),
o AS ({_NEWEST_SQL.format(table="raw_orders", order=", ".join(
    f"{k} DESC NULLS LAST" for k in ("customer_id", "order_date", "status", "amount")))})
SELECT o.id AS order_id, o.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       o.order_date, o.status, o.amount
FROM o LEFT JOIN c ON o.customer_id = c.id
"""


def refresh_newest_marts(wh: Warehouse, customers: DataFrame, orders: DataFrame, load: int) -> DataFrame:
    """Apply newly exported rows to the marts stored in ``wh``; the first load builds them.

    Only the new rows are read from the exports: they meet the newest version
    of each id that is stored so far, and the marts follow from these. Returns
    the stored fact rows; ``last_load`` is the latest load that added an order or
    changed one of its other columns. Applying a load again changes nothing.
    """
    for table, new, values in (("customer_versions", customers, CUSTOMER_VALUES), ("order_versions", orders, ORDER_VALUES)):
        if wh.exists(table):
            new = new.unionByName(wh.read(table))
        wh.replace_table(table, marts.newest_versions(new, "id", values, "updated_at"))
    wh.replace_table("dim_customers", marts.customer_dimension(marts.stage_customers(wh.read("customer_versions"))))
    facts = marts.order_facts(marts.stage_orders(wh.read("order_versions")), wh.read("dim_customers"))
    last_load = F.lit(load)
    columns = facts.columns
    if wh.exists("fct_orders"):
        before = wh.read("fct_orders").select("order_id", F.struct(*columns).alias("before"), F.col("last_load").alias("known"))
        facts = facts.join(before, "order_id", "left")
        last_load = F.when(F.struct(*columns).eqNullSafe(F.col("before")), F.col("known")).otherwise(last_load)
    wh.replace_table("fct_orders", facts.select(*columns, last_load.alias("last_load")))
    return wh.read("fct_orders")


# Exports up to the first date, then up to the second, then the rest.
LOADS = (dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 16))


def customer_order_marts_refresh(spark: SparkSession, data_dir: str, loads: tuple[dt.datetime, ...] = LOADS) -> DataFrame:
    """Build the marts from the first load of the exports and refresh them with each later one."""
    wh = Warehouse.fresh(spark, "refreshed")
    bounds = [None, *loads, None]
    for load, (start, end) in enumerate(zip(bounds, bounds[1:])):
        new = []
        for name in ("raw_customers", "raw_orders"):
            rows = _raw(spark, data_dir, name)
            at = F.col("updated_at")
            rows = rows if start is None else rows.where(at >= F.lit(start.isoformat()).cast("timestamp_ntz"))
            new.append(rows if end is None else rows.where(at < F.lit(end.isoformat()).cast("timestamp_ntz")))
        facts = refresh_newest_marts(wh, *new, load)
    return facts


def _exported_before(end: str) -> str:
    """The marts as described over what was exported before ``end``."""
    sql = CUSTOMER_ORDER_MARTS_AS_DESCRIBED_SQL
    for name in ("raw_customers", "raw_orders"):
        sql = sql.replace(f"FROM {name}", f"FROM (SELECT * FROM {name} WHERE updated_at < TIMESTAMP '{end}') {name}")
    return sql


CUSTOMER_ORDER_MARTS_REFRESH_SQL = f"""
WITH f0 AS ({_exported_before("2026-03-01")}), f1 AS ({_exported_before("2026-03-16")}),
f2 AS ({CUSTOMER_ORDER_MARTS_AS_DESCRIBED_SQL})
SELECT f2.*, CASE WHEN f1 IS DISTINCT FROM f2 THEN 2 WHEN f0 IS DISTINCT FROM f1 THEN 1 ELSE 0 END AS last_load
FROM f2 LEFT JOIN f1 ON f1.order_id = f2.order_id LEFT JOIN f0 ON f0.order_id = f2.order_id
"""


def view_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staged customers as the view ``stg_customers`` and read it by name.

    The view holds only its SQL definition over the files of the raw table,
    so it stores no data and reads show what the files hold at that time.
    """
    wh = Warehouse.fresh(spark, "views")
    wh.create_view(
        "stg_customers",
        f"SELECT id AS customer_id, first_name, last_name, email FROM parquet.`{data_dir}/raw_customers.parquet`",
    )
    return wh.read("stg_customers")


VIEW_MATERIALIZE_SQL = STG_CUSTOMERS_SQL


def table_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ``dim_customers`` as a table twice; the second run replaces the first."""
    wh = Warehouse.fresh(spark, "tables")
    for _ in range(2):
        wh.replace_table("dim_customers", dim_customers(spark, data_dir))
    return wh.read("dim_customers")


TABLE_MATERIALIZE_SQL = DIM_CUSTOMERS_SQL


MODELS = {
    "stg_customers": (("raw_customers",), lambda t: marts.stage_customers(t["raw_customers"])),
    "stg_orders": (("raw_orders",), lambda t: marts.stage_orders(t["raw_orders"])),
    "dim_customers": (("stg_customers",), lambda t: marts.customer_dimension(t["stg_customers"])),
    "fct_orders": (
        ("stg_orders", "dim_customers"),
        lambda t: marts.order_facts(t["stg_orders"], t["dim_customers"]),
    ),
}
SEEDS = ("raw_customers", "raw_orders")


def build_isolated(
    spark: SparkSession,
    data_dir: str,
    selection: list[str],
    schema: str,
    models: dict | None = None,
) -> Warehouse:
    """Build the selected models and both seeds into a new schema called ``schema``.

    Each model reads its inputs from the target schema, so nothing is read
    from or written to any other schema. Models build in the given order,
    which callers sort by dependency layer.
    """
    models = models or MODELS
    wh = Warehouse.isolated(spark, schema)
    for seed in SEEDS:
        wh.replace_table(seed, _raw(spark, data_dir, seed))
    for name in selection:
        inputs, build = models[name]
        wh.replace_table(name, build({i: wh.read(i) for i in inputs}))
    return wh


def rebuild_selected(
    spark: SparkSession,
    data_dir: str,
    selected: DataFrame,
    schema: str,
    models: dict | None = None,
) -> Warehouse:
    """Build a rebuild set (``node, layer``) into its own schema, lowest layer first.

    ``models`` says how each node is built from its inputs. Inputs outside
    the set are built first, so that the schema is complete in itself. An
    empty set, as behind a breaking change, leaves an empty schema.
    """
    models = models or MODELS
    # One short row for each model of a project.
    order = [r["node"] for r in selected.orderBy("layer", "node").select("node").collect()]
    if not order:
        return Warehouse.isolated(spark, schema)
    needed: list[str] = []

    def add(name: str) -> None:
        if name in SEEDS or name in needed:
            return
        for i in models[name][0]:
            add(i)
        needed.append(name)

    for name in order:
        add(name)
    return build_isolated(spark, data_dir, needed, schema, models)


def list_isolated(wh: Warehouse) -> DataFrame:
    """What landed in an isolated schema: one row per object, seeds apart from models."""
    found = [(t.namespace[0], t.name, t.tableType) for t in wh.spark.catalog.listTables(wh.database) if not t.isTemporary]
    return wh.spark.createDataFrame(found, "schema_name string, object_name string, table_type string").select(
        "schema_name",
        "object_name",
        F.when(F.col("object_name").isin(*SEEDS), "seed").otherwise("model").alias("kind"),
        F.when(F.col("table_type") == "VIEW", "view").otherwise("table").alias("object_type"),
    )


def isolated_schema_build(
    spark: SparkSession,
    data_dir: str,
    selection: tuple[str, ...] = ("stg_customers",),
    schema: str = "staging",
) -> DataFrame:
    """Build the selected models and the seeds into a schema of their own and list it."""
    return list_isolated(build_isolated(spark, data_dir, list(selection), schema))


def additive_change_rebuild(spark: SparkSession, data_dir: str, schema: str = "staging") -> DataFrame:
    """Rebuild only ``stg_customers``, with its new ``email_lower``, into a schema of its own."""
    changed = dict(MODELS)
    changed["stg_customers"] = (
        ("raw_customers",),
        lambda t: marts.add_email_lower(marts.stage_customers(t["raw_customers"])),
    )
    wh = build_isolated(spark, data_dir, ["stg_customers"], schema, changed)
    # The few objects of one schema.
    landed = {r["object_name"]: r["kind"] for r in list_isolated(wh).collect()}
    if landed != {**dict.fromkeys(SEEDS, "seed"), "stg_customers": "model"}:
        raise RuntimeError(f"schema {schema!r} should hold both seeds and stg_customers only, not {landed}")
    return wh.read("stg_customers")


ADDITIVE_CHANGE_REBUILD_SQL = """
SELECT id AS customer_id, first_name, last_name, email, lower(email) AS email_lower
FROM raw_customers
"""


def raw_orders_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders that fall in no day batch or find no customer."""
    return quality.order_problems(
        _raw(spark, data_dir, "raw_orders"), _raw(spark, data_dir, "raw_customers"), ORDERS_BEGIN
    )


RAW_ORDERS_VALIDATION_SQL = """
SELECT id AS order_id, 'null_order_date' AS reason FROM raw_orders WHERE order_date IS NULL
UNION ALL
SELECT id, 'before_begin' FROM raw_orders WHERE order_date < DATE '2026-01-01'
UNION ALL
SELECT id, 'unmatched_customer' FROM raw_orders o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.id = o.customer_id)
"""


def daily_revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per day and normalised status, over the order facts."""
    return marts.daily_revenue_by_status(stg_orders(spark, data_dir), dim_customers(spark, data_dir))


DAILY_REVENUE_BY_STATUS_SQL = f"""
SELECT order_date, lower(trim(status)) AS status, count(*) AS orders,
       CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
FROM ({FCT_ORDERS_SQL}) f
GROUP BY 1, 2
"""


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer order count, total and first and last order date."""
    return marts.customer_order_totals(stg_orders(spark, data_dir), dim_customers(spark, data_dir))


CUSTOMER_ORDER_TOTALS_SQL = f"""
SELECT customer_id, count(*) AS orders, CAST(sum(amount) AS DECIMAL(18,2)) AS amount_total,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ({FCT_ORDERS_SQL}) f
GROUP BY 1
"""


def window_bounded_join(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2026, 1, 10),
    end: dt.date = dt.date(2026, 1, 11),
    lookback: int = 6,
) -> DataFrame:
    """Customers left-joined to their orders inside the batch's widened window.

    Dimension rows are first reduced to one row per customer id with a
    repeat count, and orders to one per customer and day. These are joined and
    summed per customer, and the totals are repeated once per dimension row, so
    neither many versions nor many orders of one customer meet in the join.
    """
    window = batch_window(start, end, Widen(lookback=lookback, lookahead=0))
    orders = _raw(spark, data_dir, "raw_orders").select(
        "customer_id", F.col("order_date").cast("timestamp_ntz").alias("order_time"), "amount"
    )
    orders = orders.groupBy("customer_id", "order_time").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    customers = (
        dim_customers(spark, data_dir)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    joined = join_in_window(
        customers,
        orders,
        ["customer_id"],
        "order_time",
        window,
    )
    totals = joined.groupBy(F.col("l.customer_id").alias("customer_id"), F.col("l._rows").alias("_rows")).agg(
        F.coalesce(F.sum("r.orders"), F.lit(0)).alias("window_orders"),
        F.sum(F.col("r.amount")).cast("decimal(18,2)").alias("window_amount"),
    )
    # One output row per dimension row: repeat each customer's totals as
    # many times as the customer appears in the dimension.
    return replicate(totals, "_rows").select("customer_id", "window_orders", "window_amount")


WINDOW_BOUNDED_JOIN_SQL = """
SELECT c.id AS customer_id, count(o.id) AS window_orders,
       CAST(sum(o.amount) AS DECIMAL(18,2)) AS window_amount
FROM (SELECT id, row_number() OVER () AS rn FROM raw_customers) c
LEFT JOIN raw_orders o
  ON o.customer_id = c.id
 AND o.order_date >= DATE '2026-01-04' AND o.order_date < DATE '2026-01-11'
GROUP BY c.rn, c.id
"""
