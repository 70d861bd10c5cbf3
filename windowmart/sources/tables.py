"""Declared schemas of the raw and catalog tables, and typed readers.

Reading with a declared schema makes a column of the wrong physical type
fail the scan instead of silently changing the meaning of a query, and
lets Spark prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_at", T.TimestampNTZType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

EVENT_FIXES = T.StructType(
    [
        T.StructField("fix_id", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("event_at", T.TimestampNTZType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("fixed_at", T.TimestampNTZType()),
    ]
)

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

RAW_ORDERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

OVERRIDE = T.StructType(
    [
        T.StructField("upstream", T.StringType()),
        T.StructField("lookback", T.IntegerType()),
        T.StructField("lookahead", T.IntegerType()),
    ]
)

NODE_CONFIGS = T.StructType(
    [
        T.StructField("node", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("materialized", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("batch_size", T.StringType()),
        T.StructField("begin", T.DateType()),
        T.StructField("lookback", T.IntegerType()),
        T.StructField("lookahead", T.IntegerType()),
        T.StructField("lookback_unit", T.StringType()),
        T.StructField("lookahead_unit", T.StringType()),
        T.StructField("overrides", T.ArrayType(OVERRIDE)),
    ]
)

NODE_EDGES = T.StructType(
    [T.StructField("parent", T.StringType()), T.StructField("child", T.StringType())]
)

COLUMN_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("taken_at", T.TimestampNTZType()),
        T.StructField("node", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

COLUMN_EDGES = T.StructType(
    [
        T.StructField("parent", T.StringType()),
        T.StructField("parent_column", T.StringType()),
        T.StructField("child", T.StringType()),
        T.StructField("child_column", T.StringType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("node", T.StringType()),
        T.StructField("event_time_start", T.DateType()),
        T.StructField("event_time_end", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "raw_events": RAW_EVENTS,
    "event_fixes": EVENT_FIXES,
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "node_configs": NODE_CONFIGS,
    "node_edges": NODE_EDGES,
    "column_snapshots": COLUMN_SNAPSHOTS,
    "column_edges": COLUMN_EDGES,
    "run_log": RUN_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one raw table, a Parquet file or folder named ``name.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw or catalog table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
