"""windowmart: day-partitioned analytics tables on Spark.

Loads raw files into staging views and marts, computes rolling metrics
from reads that widen by a declared lookback and lookahead, backfills and
repairs chains of dependent day tables in batch or from a stream, and
uses schema snapshots and lineage tables to find what a column change
breaks and to rebuild only what it affects.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
