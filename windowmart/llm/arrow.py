"""Helpers for operators that run numpy over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import windowmart.llm
from windowmart.session import fresh_name, work_root

# Functions of this subpackage travel to the tasks whole, so executors need
# no copy of it. Spark broadcasts what they carry when it is large.
cloudpickle.register_pickle_by_value(windowmart.llm)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    The files cut the lineage and survive the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/llm/{fresh_name(name)}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """A stored table of one id column, marked for broadcast if it has at most ``most`` rows."""
    return F.broadcast(ids) if ids.count() <= most else ids


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str | T.StructType,
    rows: int = 1_000,
) -> DataFrame:
    """Apply ``transform`` to the Arrow batches of ``df``, at most ``rows`` at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, rows):
                yield from transform(batch.slice(k, rows))

    return df.mapInArrow(run, schema)


def shards(batch: pa.RecordBatch, text: int, size: int = 8_000_000, rows: int = 4_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``size`` bytes of its column ``text``, each at least one row and at most ``rows``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        read = ends[start - 1] if start else 0
        stop = min(max(start + 1, int(np.searchsorted(ends, read + size, "right"))), start + rows)
        yield batch.slice(start, stop - start)
        start = stop


def word_table(kept: bytes) -> bytes:
    """Table for ``bytes.translate``: A-Z become lower case, other ASCII characters not in ``kept`` become spaces."""
    return bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or b in kept else 32 for b in range(256))


def raw_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text, null as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [t or b"" for t in column.cast(kind).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """Each text as ``str``, null as empty; broken UTF-8 becomes U+FFFD."""
    return [t.decode("utf-8", "replace") for t in raw_texts(column)]


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-case A-Z and split at ASCII white space, leaving other letters alone."""
    return text.lower().split()


class WordCodes(dict):
    """A bounded memo from word to number, filled by ``code`` on first sight."""

    def __init__(self, code: Callable[[bytes], int], limit: int = 400_000):
        super().__init__()
        self.code, self.limit = code, limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.code(word)
        return value

    def array(self, words: list[bytes], dtype=np.uint64) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype, len(words))


def hashed_words() -> WordCodes:
    """Memo of stable 64-bit word hashes."""
    return WordCodes(xxhash.xxh3_64_intdigest)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def planes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, which compress well if most are small."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def from_planes(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()
