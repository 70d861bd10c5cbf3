"""Session helpers: the shared work folder and scoped configuration.

Jobs that write tables or cut lineage need a folder every executor can
reach. That folder is the cluster's checkpoint directory
(``spark.checkpoint.dir``), read from the running session; the library
never invents a machine-local one.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class WorkFolderMissing(RuntimeError):
    """Raised when the session names no shared checkpoint directory."""


def work_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The folder must be on storage that every executor and the driver can
    reach (HDFS, S3, a shared mount). Spark keeps its own checkpoints in a
    unique subfolder of it; tables written by jobs go beside them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise WorkFolderMissing(
            "set spark.checkpoint.dir to a folder shared by the whole cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_name(prefix: str) -> str:
    """A database or folder name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set SQL settings for the duration of a block and restore them after."""
    keys = dict(settings)
    previous = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
