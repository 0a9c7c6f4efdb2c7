"""Helpers for processing DataFrame partitions in Python as Arrow batches with bounded memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.operators.rows import quoted

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20
SLICE_BYTES = 2**20
ROW_CONVERSION_BATCH_SIZE = 256


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quoted(name))


def as_utf8_column(name: str) -> Column:
    """Cast a column to valid UTF-8 for Python: nulls become empty, invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def as_id_column(name: str) -> Column:
    return column(name).cast("long")


def get_bytes_per_task(spark: SparkSession) -> int:
    """Return the maximum input bytes per task (``spark.sql.files.maxPartitionBytes``)."""
    return int(spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes())


def slice_batches(
    batches: Iterable[pa.RecordBatch], name: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of column ``name``, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
        slice_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and row offsets of a string or binary array that has no nulls."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), ROW_CONVERSION_BATCH_SIZE):
            columns = batch.slice(start, ROW_CONVERSION_BATCH_SIZE).columns
            yield from zip(*(values.to_pylist() for values in columns))


def map_arrow(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` while limiting executor memory usage.

    Sets a small Arrow batch byte limit on the session unless one is already configured. Python
    workers are reused across tasks, so freed memory is released to the OS after each task.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which takes Arrow batches and yields row tuples."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter(func(batches))
        while chunk := list(islice(rows, ROW_CONVERSION_BATCH_SIZE)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return map_arrow(df, process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes and yields row tuples."""
    return map_batches(df, lambda batches: func(iter_rows(batches)), schema)
