"""Headed CSV seed files loaded as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from windowmart.session import fresh_name, work_root

SEED_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Stands for a quoted empty field while it is read, to tell it from a missing one.
_EMPTY = "\x00"


def _with_empty_texts(df: DataFrame) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.replace(_EMPTY, "", texts) if texts else df


def load_seed(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Load a headed CSV seed file.

    With a schema, a value that cannot be read as its declared type or a
    line with the wrong number of fields fails the whole load
    (``FAILFAST``) instead of turning into a null. Quoted fields keep their
    edge spaces and embedded commas, quotes and line breaks; an empty
    quoted field is an empty text, an empty unquoted one is null. Without a schema the types are inferred, which
    costs an extra pass and should stay a development convenience.
    """
    reader = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY)
        .option("timestampNTZFormat", SEED_TIMESTAMP_FORMAT)
        .option("enforceSchema", False)
    )
    if schema is None:
        return _with_empty_texts(reader.option("inferSchema", True).csv(path))
    # Spark skips columns that a query does not read, and errors in them, so
    # the typed rows are stored first.
    stored = f"{work_root(spark)}/seeds/{fresh_name('typed')}"
    _with_empty_texts(reader.schema(schema).csv(path)).write.parquet(stored)
    return spark.read.schema(schema).parquet(stored)
