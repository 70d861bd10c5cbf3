"""Row helpers that stay distributed when one group is very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replicate(df: DataFrame, count_col: str, out_col: str = "_copy", chunk: int = 10_000) -> DataFrame:
    """Emit every row ``count_col`` times, numbering the copies from 1.

    A row whose count is huge (one repeated tuple may hold a third of a
    table) is first cut into chunks of at most ``chunk`` copies and the
    chunks are spread over all tasks before they are expanded, so no
    single task emits the whole group.
    """
    count = F.col(count_col).cast("bigint")
    last_chunk = F.floor((count - 1) / chunk)
    chunks = df.where(F.col(count_col) > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_chunk")
    )
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in chunks.columns]))
    first = F.col("_chunk") * chunk + 1
    last = F.least((F.col("_chunk") + 1) * chunk, count)
    return spread.select(
        *[c for c in df.columns], F.explode(F.sequence(first, last)).alias(out_col)
    )
