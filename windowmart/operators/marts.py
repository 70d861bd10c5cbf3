"""Staging views, the customer dimension and the order fact table.

Text is carried exactly as delivered: no trimming, case change or Unicode
normalisation. Nothing is deduplicated; repeated raw rows and repeated
keys multiply through the join as SQL joins do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stage_customers(raw: DataFrame) -> DataFrame:
    """Rename ``id`` to ``customer_id``; keep both names and the email."""
    return raw.select(
        F.col("id").alias("customer_id"), "first_name", "last_name", "email"
    )


def newest_version_sql(table: str, key: str, columns: list[str], version: str) -> str:
    """SQL for one row per ``key`` of ``table``: the one with the largest ``version``.

    Among ties the greatest row stays, comparing ``columns`` left to right with
    nulls lowest. This is one aggregate over whole rows, so the order of the
    rows has no effect and no older version fills a null.
    """
    row = ", ".join([version, *columns])
    kept = ", ".join(f"newest.{c} AS {c}" for c in columns)
    return f"SELECT {key}, {kept} FROM (SELECT {key}, max(struct({row})) AS newest FROM {table} GROUP BY {key})"


def newest_versions(rows: DataFrame, key: str, columns: list[str], version: str) -> DataFrame:
    """The rows that :func:`newest_version_sql` picks, with their ``version``."""
    newest = rows.groupBy(key).agg(F.max(F.struct(version, *columns)).alias("newest"))
    return newest.select(key, "newest.*")


def stage_orders(raw: DataFrame) -> DataFrame:
    """Rename ``id`` to ``order_id``; keep customer, date, status and amount."""
    return raw.select(
        F.col("id").alias("order_id"), "customer_id", "order_date", "status", "amount"
    )


def customer_dimension(staged: DataFrame) -> DataFrame:
    """Staged customers plus ``full_name``.

    ``concat`` is null when either part is null, unlike ``concat_ws``
    which would skip the null part.
    """
    return staged.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
    )


def order_facts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every staged order left-joined to the dimension, adding ``customer_name``.

    The strategy is left to Spark: a broadcast when runtime statistics show
    the dimension under the broadcast threshold, else a sort-merge join
    whose skewed order partitions adaptive execution splits.
    """
    dim = customers.select("customer_id", F.col("full_name").alias("customer_name"))
    return orders.join(dim, "customer_id", "left").select(
        "order_id", "customer_id", "customer_name", "order_date", "status", "amount"
    )


def normalized_status(col: str = "status"):
    """Order status with edge spaces trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def _fact_totals(orders: DataFrame, dimension: DataFrame, *keys: Column) -> DataFrame:
    """Count and sum the order facts per customer and ``keys`` without building them.

    An order has one fact row for each dimension row of its customer, or one
    if there is none. Orders are reduced to their groups and the dimension
    to its number of rows before the two meet, so a customer with very many
    orders or dimension rows is one short row in the join.
    """
    grouped = orders.groupBy("customer_id", *keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    versions = dimension.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    rows = F.coalesce("_rows", F.lit(1).cast("bigint"))
    return (
        grouped.join(versions, "customer_id", "left")
        .withColumns({"orders": F.col("orders") * rows, "amount": F.col("amount") * rows})
        .drop("_rows")
    )


def daily_revenue_by_status(orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count and revenue of the order facts per order date and normalised status."""
    facts = _fact_totals(orders, dimension, F.col("order_date"), normalized_status().alias("status"))
    return facts.groupBy("order_date", "status").agg(
        F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(18,2)").alias("revenue")
    )


def customer_order_totals(orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per customer: order facts, total amount, first and last order date.

    A null ``customer_id`` is one group of its own.
    """
    return _fact_totals(orders, dimension).select(
        "customer_id",
        "orders",
        F.col("amount").cast("decimal(18,2)").alias("amount_total"),
        "first_order_date",
        "last_order_date",
    )


def add_email_lower(staged: DataFrame) -> DataFrame:
    """The additive change: ``email_lower`` beside the staged email."""
    return staged.withColumn("email_lower", F.lower(F.col("email")))
