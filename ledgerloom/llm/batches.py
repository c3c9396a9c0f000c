"""Utilities that bound the memory usage of Python tasks regardless of partition size."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.session import setting

_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 10_000
_CONVERTED_ROWS = 256

T = TypeVar("T", bound=tuple)


class SharedBroadcast(Generic[T]):
    """A named tuple of bounded size, broadcast once to each executor and reused across stages."""

    def __init__(self, spark: SparkSession, value: T):
        self._kind = type(value)
        self._fields = spark.sparkContext.broadcast(tuple(value))

    @property
    def value(self) -> T:
        """The broadcast tuple, accessible on both the driver and the executors."""
        return self._kind(*self._fields.value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps Arrow batches sent to Python at a few megabytes.

    Each batch is held off-heap twice: in the JVM and in the Python worker. With wide rows and
    Spark's default limit, these copies dominate a task's memory usage.
    """
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``limit`` bytes, or list elements, of ``column``.

    Rows are never split, so a slice can exceed the limit by its last row.
    """
    for batch in filter(len, batches):
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy()
        _, starts, lengths = np.unique(
            (np.cumsum(sizes) - sizes) // limit, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts.tolist(), lengths.tolist())


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Combine batches until they reach ``limit`` bytes, for operations that are faster in bulk."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_freed_memory()
        buffer, size = [], 0
        for row in transform(_iter_rows(batches)):
            buffer.append(row)
            size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
            if size >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
        _release_freed_memory()

    return df.mapInArrow(map_partition, schema)


def _release_freed_memory() -> None:
    """Release memory that each allocator retains from earlier tasks in a reused worker."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _CONVERTED_ROWS):
            yield from zip(
                *(c.to_pylist() for c in batch.slice(start, _CONVERTED_ROWS).columns)
            )
