"""Where models land: views, whole tables and day-partitioned tables.

A :class:`Warehouse` is one Spark database whose files live under a shared
folder. Day tables are partitioned by ``batch_date`` so that every read of
a window prunes to the days it needs and every rebuild replaces only the
days it owns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from windowmart.session import fresh_name, session_conf, work_root

DAY = "batch_date"


@dataclass(frozen=True)
class WriteResult:
    """What one write produced: rows and the partition days it holds."""

    rows: int
    days: tuple[dt.date, ...]


class SchemaExists(RuntimeError):
    """Raised rather than writing into a database that somebody else made."""


# Databases that ``Warehouse.isolated`` made in this process, by application.
_isolated: set[tuple[str, str]] = set()


class Warehouse:
    """A Spark database holding the tables of one deployment.

    ``Warehouse.fresh(spark, prefix)`` makes a new database under the
    session's shared work folder, so separate runs never share tables.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        # Whether all that the database holds was written through this object.
        self.made_here = False
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "windowmart") -> Warehouse:
        name = fresh_name(prefix)
        wh = cls(spark, name, f"{work_root(spark)}/warehouse/{name}")
        wh.made_here = True
        return wh

    @classmethod
    def isolated(cls, spark: SparkSession, database: str) -> Warehouse:
        """A new, empty database of the given name.

        One that an earlier call in this application made is replaced. Any
        other of that name is left alone and raises :class:`SchemaExists`.
        """
        key = (spark.sparkContext.applicationId, database)
        if spark.catalog.databaseExists(database):
            if key not in _isolated:
                raise SchemaExists(f"schema {database!r} exists and was not made by this application")
            spark.sql(f"DROP DATABASE `{database}` CASCADE")
        wh = cls(spark, database, f"{work_root(spark)}/warehouse/{fresh_name(database)}")
        _isolated.add(key)
        wh.made_here = True
        return wh

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{table}`")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def tables(self) -> DataFrame:
        """Objects in this database: name and whether it is a table or view."""
        return (
            self.spark.sql(f"SHOW TABLES IN `{self.database}`")
            .where(~F.col("isTemporary"))
            .select(F.col("tableName").alias("object_name"))
        )

    # -- whole tables -------------------------------------------------------

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Store ``df`` as ``table``, replacing any earlier content in full.

        The rows are written to a table of their own, which takes the name
        once it is complete, so a run that fails leaves the previous rows
        readable.
        """
        new, old = fresh_name(f"{table}_new"), fresh_name(f"{table}_old")
        try:
            df.write.format("parquet").saveAsTable(self.name(new))
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(new)}")
            raise
        replaced = self.exists(table)
        if replaced:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(old)}")
        self.spark.sql(f"ALTER TABLE {self.name(new)} RENAME TO {self.name(table)}")
        if replaced:
            self.spark.sql(f"DROP TABLE {self.name(old)}")

    def create_view(self, view: str, sql_text: str, properties: dict[str, str] | None = None) -> None:
        """Publish a stored SQL definition as a view of this database, with table properties if given."""
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or {}).items())
        listed = f" TBLPROPERTIES ({listed})" if listed else ""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)}{listed} AS {sql_text}")

    # -- day-partitioned tables --------------------------------------------

    def ensure_day_table(self, table: str, df: DataFrame, day: str = DAY) -> None:
        """Create an empty day-partitioned table shaped like ``df`` if absent."""
        if not self.exists(table):
            self.create_table(table, df.schema, day)

    def create_table(self, table: str, schema: StructType, *partition_by: str) -> None:
        """Create an empty Parquet table, which takes no Spark job."""
        # Any column may be null in a later write.
        columns = StructType([StructField(f.name, f.dataType) for f in schema]).toDDL()
        by = ", ".join(f"`{c}`" for c in partition_by)
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns}) USING parquet PARTITIONED BY ({by})")

    def replace_days(
        self,
        table: str,
        df: DataFrame,
        days: Iterable[dt.date],
        day: str = DAY,
        gathered: bool = False,
    ) -> WriteResult:
        """Replace exactly ``days`` of a day table with the rows of ``df``.

        ``df`` must hold only rows of those days. Days that receive rows are
        swapped in by a dynamic partition overwrite; days of the set that
        receive none are dropped, so a day that became empty really is
        empty. Days outside the set are never touched. Re-running with the
        same input leaves the same table.

        ``gathered`` says that each partition of ``df`` holds few days, as
        when it is read from a day table; its rows are then not shuffled.
        """
        wanted = sorted(set(days))
        self.ensure_day_table(table, df, day)
        columns = self.read(table).columns
        if not wanted:
            return WriteResult(0, ())
        lo, hi = wanted[0], wanted[-1]
        clipped = df.where(F.col(day).isin(wanted)) if _scattered(wanted) else df.where(
            (F.col(day) >= F.lit(lo)) & (F.col(day) <= F.lit(hi))
        )
        observation = Observation(fresh_name("write"))
        rows = clipped.select(*columns)
        out = (rows if gathered else rows.hint("rebalance", day)).observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.collect_set(F.col(day)).alias("days"),
        )
        with session_conf(self.spark, _DAY_WRITE_CONF):
            out.write.insertInto(self.name(table), overwrite=True)
        metrics = observation.get
        written = tuple(sorted(metrics.get("days") or ()))
        emptied = sorted(set(wanted) - set(written))
        self.drop_days(table, emptied, day)
        return WriteResult(int(metrics.get("rows") or 0), written)

    def drop_days(self, table: str, days: Iterable[dt.date], day: str = DAY) -> None:
        """Drop whole day partitions; days that do not exist are ignored."""
        specs = [f"PARTITION (`{day}` = DATE'{d.isoformat()}')" for d in days]
        for start in range(0, len(specs), 500):
            chunk = ", ".join(specs[start : start + 500])
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {chunk}")

    def read_days(
        self, table: str, start: dt.date, end: dt.date, day: str = DAY
    ) -> DataFrame:
        """Rows of days in ``[start, end)``, pruned to those partitions."""
        return self.read(table).where((F.col(day) >= F.lit(start)) & (F.col(day) < F.lit(end)))


# Settings for a day-partition rewrite. Dynamic overwrite replaces only the
# days present in the output. The rebalance by day sends each day to one
# writer (AQE splits a day only when it is skewed), so the number of files
# does not grow with the number of write tasks; merging small shuffle
# partitions down to 1 MB would only serialise the per-file cost of many
# small days into one task. Large writes are unaffected: their partitions
# are sized by the advisory partition size. Days are written again and again,
# which zstd makes smaller.
_DAY_WRITE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def _scattered(days: list[dt.date]) -> bool:
    return (days[-1] - days[0]).days + 1 != len(days)


def day_span(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every day of the half-open range ``[start, end)``."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days)]
